"""Extract the main text of web pages using Content Extraction via Tag Ratios (Weninger, Hsu and Han, 2010).

Each line's text-to-tag ratio is smoothed over neighbouring lines and clustered into content and non-content. Content
line scores are then summed per container to select the article element, which preserves its headings and short
paragraphs. Link text and elements marked up as menus, adverts or comments do not count as text.
"""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from signalmill.llm.batches import map_texts
from signalmill.llm.page_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    SECTION_TAGS,
    Element,
    Line,
    parse_html_lines,
)
from signalmill.operators.columns import with_struct_fields

SMOOTHING_SIGMA = 1.0
SMOOTHING_RADIUS = 3
OUTSIDE_MAIN_WEIGHT = 0.01
BEFORE_HEADLINE_WEIGHT = 0.2
VOTE_HALVING_TAG_DISTANCE = 20
LINK_DENSITY_THRESHOLD = 0.7

# Matches comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:(?:readers?'? )?comments?|replies|leave a (?:reply|comment)|kommentare?|commentaires?|comentarios?)"
    r"[\W\d]*",
    re.IGNORECASE,
)


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at the page boundaries."""
    kernel = np.exp(
        -0.5
        * (np.arange(-SMOOTHING_RADIUS, SMOOTHING_RADIUS + 1) / SMOOTHING_SIGMA) ** 2
    )
    return np.convolve(ratios, kernel / kernel.sum())[
        SMOOTHING_RADIUS:-SMOOTHING_RADIUS
    ]


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Run k-means with two centroids, one fixed at 0, and return a mask of the values closer to the other."""
    mask = values > 0
    while (
        mask.any() and (mask != (next_mask := values > values[mask].mean() / 2)).any()
    ):
        mask = next_mask
    return mask


def _find_comment_sections(lines: list[Line]) -> set[Element]:
    """Find comment sections by their opening subheading, for pages whose markup does not identify them."""
    return {
        line.element.parent
        for i, line in enumerate(lines)
        if line.element.tag in HEADING_TAGS
        and line.element.tag != "h1"
        and line.element.parent.first == i > 0
        and _COMMENTS_HEADING.fullmatch(line.text)
    }


def _boilerplate_mask(lines: list[Line], elements: list[Element]) -> np.ndarray:
    """Return a mask of boilerplate lines. Forms and layout containers that wrap the article are not boilerplate."""
    cum_chars = np.cumsum(
        [0, *(len(line.text) * (1 - line.link_share) for line in lines)]
    )
    cum_headlines = np.cumsum([0, *(line.element.tag == "h1" for line in lines)])
    cum_paragraphs = np.cumsum([0, *(line.element.tag == "p" for line in lines)])
    main_elements = [
        element
        for element in elements
        if element.tag == "main" and element.end > element.first
    ][:1]
    boilerplate = _find_comment_sections(lines)
    for element in elements:
        if element.parent in boilerplate:
            boilerplate.add(element)
        elif element.furniture:
            first, end = element.first, element.end
            has_article = (
                cum_headlines[end] > cum_headlines[first]
                and cum_paragraphs[end] > cum_paragraphs[first]
            )
            is_wrapper = (
                has_article and cum_chars[end] - cum_chars[first] > cum_chars[-1] / 2
            )
            is_wrapper = is_wrapper or any(
                first <= main.first and main.end <= end and not element.in_main
                for main in main_elements
            )
            if not is_wrapper or element.tag in ("aside", "footer", "header", "nav"):
                boilerplate.add(element)
    return np.array([line.element in boilerplate for line in lines])


def _score_content_lines(
    lines: list[Line],
    elements: list[Element],
    is_candidate: np.ndarray,
    headline_idx: int | None,
) -> np.ndarray:
    """Score lines by text length, decayed by distance from the headline. Lines outside the content cluster score 0."""
    tag_counts = np.array([line.tags for line in lines])
    char_counts = (
        np.array([len(line.text) * (1 - line.link_share) for line in lines])
        * is_candidate
    )
    in_main = np.array([line.element.in_main for line in lines])
    content_roots = (
        element
        for element in elements
        if element.in_main and not element.parent.in_main
    )
    n_content_roots = sum(
        char_counts[element.first : element.end].any() for element in content_roots
    )
    # Multiple article elements that do not contain the headline are teasers or comments.
    if n_content_roots == 1 or headline_idx is not None and in_main[headline_idx]:
        char_counts[~in_main] *= OUTSIDE_MAIN_WEIGHT
    # The square root prevents one very long paragraph from raising the threshold above all other lines.
    scores = char_counts * upper_cluster_mask(
        smooth(np.sqrt(char_counts / np.maximum(tag_counts, 1))) * (char_counts > 0)
    )
    if headline_idx is not None:
        scores /= (
            1
            + np.abs(np.cumsum(tag_counts) - tag_counts[: headline_idx + 1].sum())
            / VOTE_HALVING_TAG_DISTANCE
        )
        scores[:headline_idx] *= BEFORE_HEADLINE_WEIGHT
    return scores


def _find_article_range(
    lines: list[Line],
    elements: list[Element],
    is_candidate: np.ndarray,
    headline_idx: int | None,
) -> range:
    """Return the line range of the top-scoring container, extended to sibling sections of the same article."""
    scores = _score_content_lines(lines, elements, is_candidate, headline_idx)
    if not scores.any():
        return range(0)
    containers, enclosing_articles = {}, {None: None}
    for element in elements:
        is_container = (
            element.is_article
            or element.tag in SECTION_TAGS
            and element.end - element.first > 1
        )
        containers[element] = (
            element
            if is_container or not element.parent
            else containers[element.parent]
        )
        enclosing_articles[element] = (
            element if element.is_article else enclosing_articles[element.parent]
        )
    container_scores = Counter()
    for line_idx in np.flatnonzero(scores):
        container_scores[containers[lines[line_idx].element]] += scores[line_idx]
    [(best, _)] = container_scores.most_common(1)
    if article := enclosing_articles[best]:
        return range(article.first, article.end)

    # Sibling div or td elements without a class are merged only if their parent starts with the headline.
    has_wrapper = best.parent and best.parent.tag not in ("html", "body")
    starts_with_headline = (
        has_wrapper
        and best.parent.first == headline_idx
        and lines[headline_idx].element.parent is best.parent
    )
    candidates = (
        [best]
        if best.kind in ("div.", "td.") and not starts_with_headline
        else container_scores
    )
    sections = [
        other
        for other in candidates
        if other.parent is best.parent and other.kind == best.kind
    ]
    first = min(section.first for section in sections)
    end = max(section.end for section in sections)
    if headline_idx is not None and headline_idx < first:
        headline_in_parent = has_wrapper and best.parent.first <= headline_idx
        first = (
            headline_idx
            if headline_in_parent or first - headline_idx <= SMOOTHING_RADIUS
            else first
        )
    # A generic container may hold more than the article, so trim the range to the first and last lines that are
    # prose or have the same tag and classes as the top-scoring line.
    body_kind = lines[first + scores[first:end].argmax()].element.kind
    candidate_indices = first + np.flatnonzero(is_candidate[first:end])
    body_indices = [
        i
        for i in candidate_indices
        if lines[i].element.tag in PROSE_TAGS or lines[i].element.kind == body_kind
    ]
    return range(min(body_indices, default=0), max(body_indices, default=-1) + 1)


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line."""
    lines, elements = parse_html_lines(html)
    if not lines:
        return ""
    is_candidate, tags = ~_boilerplate_mask(lines, elements), [
        line.element.tag for line in lines
    ]
    headline_indices = [
        i for i, line in enumerate(lines) if tags[i] == "h1" and is_candidate[i]
    ]
    headline_idx = min(
        headline_indices,
        key=lambda i: (not lines[i].element.in_main, lines[i].link_share),
        default=None,
    )
    # Keep an isolated link in its own paragraph as prose, but treat consecutive links as a menu.
    is_link = np.pad(
        is_candidate
        & [line.link_share >= LINK_DENSITY_THRESHOLD for line in lines]
        & ~np.isin(tags, [*HEADING_TAGS]),
        1,
    )
    is_candidate &= ~(
        is_link[1:-1] & (is_link[:-2] | is_link[2:] | ~np.isin(tags, [*PROSE_TAGS]))
    )
    return "\n".join(
        lines[i].text
        for i in _find_article_range(lines, elements, is_candidate, headline_idx)
        if is_candidate[i]
    )


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the article extracted from the full page, and ``n_chars``, its length in code points.

    Pages are processed independently without a shuffle, so duplicate rows get identical results. Null or empty
    pages, and pages without an article, yield an empty string. Malformed HTML is parsed on a best-effort basis.
    If two candidate articles tie, the first is selected.
    """

    def extract_batch(html_batch: pa.Array) -> tuple:
        texts = [main_text(html) for html in html_batch.to_pylist()]
        return texts, [len(text) for text in texts]

    return with_struct_fields(
        pages, map_texts(html_col, lambda: extract_batch, "text string, n_chars bigint")
    )
