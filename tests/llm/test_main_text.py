"""Tests for main-text extraction on synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from signalmill.llm.main_text import extract_main_text, main_text
from signalmill.llm.queries import page_texts
from signalmill.llm.tables import read_table
from signalmill.sources.tables import create_local_table
from tests.llm.prose import with_conflicting_columns
from tests.support import collect_sorted_rows

LONG_PARAGRAPH = (
    "The river rose through the night, and by morning the lower fields were under water. "
    * 3
)
ARTICLE_HTML = f"<h1>Flood &amp; after</h1><p>{LONG_PARAGRAPH}</p><p>Short.</p><h2>Next</h2><p>See <a href=x>the map</a>.\n {LONG_PARAGRAPH}</p>"
EXPECTED_TEXT = f"Flood & after\n{LONG_PARAGRAPH.strip()}\nShort.\nNext\nSee the map. {LONG_PARAGRAPH.strip()}"
MENU_HTML = "<ul>" + "<li><a href=/>Section name</a></li>" * 8 + "</ul>"
COMMENT_TEXT = (
    "I live near there and I can tell you that nobody from the council has been seen all week. "
    * 2
)
COMMENTS_HTML = f"<div><div><a href=u>reader</a></div><p>{COMMENT_TEXT}</p></div>" * 6
HEADLINE, OPENING, ENDING = re.split("(?<=</h1>)|(?=<h2>)", ARTICLE_HTML)

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{LONG_PARAGRAPH}</aside><footer>End",
    "named": f"<div id=top>{MENU_HTML}</div><div class='post'>{ARTICLE_HTML}</div><div class='sideBar'><p>{LONG_PARAGRAPH * 9}</p></div>",
    "unnamed": f"<div>{MENU_HTML}</div><div>We use cookies.</div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div><div>2024 Site</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><b>Offer</b><br>Buy now<tr><td>Imprint</table>",
    "flat": f"{MENU_HTML}<div>Notice</div>{ARTICLE_HTML}<div>Small print</div>{MENU_HTML}",
    "wrapped in a form": f"<form><div class='page has-sidebar'>{MENU_HTML}<div>{ARTICLE_HTML}</div></div></form>",
    "furniture inside": (
        f"<main><article><div class=share>Share this</div>{ARTICLE_HTML}<div class='ad-slot'>{LONG_PARAGRAPH}</div>{MENU_HTML}"
        f"<form><p>Sign up</p></form><section id=comments><article>{COMMENTS_HTML * 9}</article></section></article></main>"
    ),
    "teasers": f"<div>{ARTICLE_HTML}</div><div>"
    + f"<article><h3>Also</h3><p>{COMMENT_TEXT}</p></article>" * 3,
    "unnamed inside main": f"<h1><a href=/>Site</a></h1><main><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div></main>",
    "sections": f"<main>{ARTICLE_HTML.replace('<p>The', '<section><p>The').replace('<h2>', '</section><section><h2>')}</main>",
    "unclosed adverts": f"<article><p class=ad>Buy<br>now</p><p><span class=ad>Sale</p>{ARTICLE_HTML}</article>",
    "hidden": f"<article><script>a='</p>'</script><style>p{{}}</style><!-- x --><p hidden>No</p>{ARTICLE_HTML}</article>",
    "own header": f"<header>Site</header><div id=content><header>{HEADLINE}</header>{OPENING}{ENDING}</div>",
    "own named header": f"<div><div class=post-header>{HEADLINE}</div><div class=post-body>{OPENING}{ENDING}</div>",
    "comments under a heading": f"<article>{ARTICLE_HTML}<section><h3>6 Comments</h3>{COMMENTS_HTML}</section></article>",
    "comments in a list": f"<div>{ARTICLE_HTML}</div><div><h2>Kommentare (12)</h2><ol>"
    + f"<li><p>{COMMENT_TEXT * 3}</p>" * 12,
    "labelled advert": f"<article>{ARTICLE_HTML}<div aria-label=Advertisement><p>Buy this now</p></div></article>",
    "split by an advert": f"{MENU_HTML}<div>{HEADLINE}<div>{OPENING}</div><div class=ad>Buy</div><div>{ENDING}</div></div>",
    "state in a class": f"<article class='post comments-open'>{ARTICLE_HTML}</article><div id=comments>{COMMENTS_HTML}</div>",
    "layout in a class": f"<div class=content-sidebar-wrap><div>{ARTICLE_HTML}</div></div><div id=comments>{COMMENTS_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(
            f"<!DOCTYPE html><html><head><title>T</title></head><body>{LAYOUTS[layout]}"
        )
        == EXPECTED_TEXT
    )


def test_handles_block_elements_entities_and_whitespace():
    page = "<article><header><h1>A</h1></header><p>b<button><div>x</div></button><b>c</b>&#100; \t e&lt;<br>f"
    page += "<ul><li>g<li>h</ul><pre>i\n  j</pre>"
    assert main_text(page) == "A\nbcd e<\nf\ng\nh\ni j"


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> <li> <td> <svg> </html> <![x <!-- &#9 9999 < text".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "\n\n" not in main_text("".join(fragments))


@pytest.mark.parametrize("unfinished", ["<a ", "<a href='x", "<!-- ", "</", "<?"])
def test_drops_unterminated_markup_without_rescanning(unfinished):
    assert main_text("<p>Fish &amp; chips" + unfinished * 50_000) == "Fish & chips"


def test_preserves_trailing_text():
    assert [main_text(page) for page in ("<p>R&D", "<p>a &lt", "<p>a <")] == [
        "R&D",
        "a <",
        "a <",
    ]


def test_handles_edge_case_pages(spark):
    pages = [
        None,
        "",
        "plain",
        "plain",
        f"<nav>{MENU_HTML}</nav>",
        "<div>" * 20_000 + "deep",
        "<p>word</p>" * 50_000,
    ]
    pages_df = with_conflicting_columns(
        create_local_table(spark, list(enumerate(pages)), "page_id bigint, html string")
    )
    expected_texts = [
        "",
        "",
        "plain",
        "plain",
        "",
        "deep",
        "\n".join(["word"] * 50_000),
    ]
    actual = collect_sorted_rows(
        extract_main_text(pages_df), "page_id", "text", "n_chars"
    )
    assert actual == [
        (page_id, text, len(text)) for page_id, text in enumerate(expected_texts)
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.sub("</?b>", "", re.search("<article>(.*)</article>", page, re.S)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_sorted_rows(
        read_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    assert collect_sorted_rows(page_texts(spark, sample_dir), "page_id", "text") == [
        (page_id, extract_article(page)) for page_id, page in pages
    ]
