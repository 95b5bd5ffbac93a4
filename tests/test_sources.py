from io import BytesIO
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from signalmill.sources.csv_files import read_csv
from signalmill.sources.html_tables import with_table_cells
from signalmill.sources.outputs import OutputStore
from signalmill.sources.services import (
    fetch_distinct_urls,
    http_get,
    build_live_service,
)
from signalmill.sources.tables import SCHEMAS
from signalmill.sources.topics import decode, from_kafka_records
from signalmill.workspace import CHECKPOINT_SETTING, get_shared_dir
from tests.support import at_hour, collect_sorted_rows

EDGE_CASE_STRINGS = [
    "a\r\nb",
    "\r",
    "x\n",
    " a ",
    "\\",
    '"',
    'a\\"b',
    '""',
    "#x",
    "\ufeffa",
    " ",
    "\t",
    "a,b",
    "null",
    "夜🌧",
    None,
]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text('a,"\\\n\r \t#é', min_size=1), st.floats(allow_nan=False)),
        min_size=30,
        max_size=60,
    )
)
def test_csv_round_trip(spark, values):
    rows = [
        (text, number, at_hour(1 / 7), text)
        for text, number in [*values, *((text, 0.1) for text in EDGE_CASE_STRINGS)]
    ]
    df = spark.createDataFrame(
        rows, "first string, number double, instant timestamp, last string"
    ).coalesce(2)
    assert collect_sorted_rows(
        OutputStore(spark).through_csv("rows", df)
    ) == collect_sorted_rows(df)


def test_overwrite_replaces_only_the_named_output(spark, out_dir):
    outputs = OutputStore(spark, out_dir)
    outputs.write_csv("kept", spark.range(2))
    outputs.write_csv("replaced", spark.range(5))
    assert collect_sorted_rows(outputs.through_csv("replaced", spark.range(1))) == [
        (0,)
    ]
    assert collect_sorted_rows(read_csv(spark, outputs.path("kept"))) == [(0,), (1,)]


def test_unmanaged_directory_is_not_overwritten(spark, tmp_path):
    existing_file = tmp_path / "forecasts" / "mine.txt"
    existing_file.parent.mkdir()
    existing_file.write_text("keep")
    with pytest.raises(FileExistsError):
        OutputStore(spark, str(tmp_path)).write_csv("forecasts", spark.range(1))
    assert existing_file.read_text() == "keep"


def test_shared_dir_uses_configured_checkpoint_dir(spark, tmp_path):
    original_dir = spark.conf.get(CHECKPOINT_SETTING, None) or get_shared_dir(spark)
    session = SimpleNamespace(
        sparkContext=spark.sparkContext,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
        conf={CHECKPOINT_SETTING: str(tmp_path)},
    )
    try:
        assert get_shared_dir(session).startswith(f"file:{tmp_path}/")
        assert get_shared_dir(session) == get_shared_dir(session)
    finally:
        spark.sparkContext.setCheckpointDir(original_dir)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_fetch_deduplicates_urls_and_tolerates_failures(spark, tmp_path):
    log_path = str(tmp_path / "requests")

    def fake_fetch(url):
        with open(log_path, "a") as log_file:
            log_file.write(f"{url}\n")
        if url == "down":
            raise ConnectionError("no route")
        return (200, url.upper()) if url == "up" else (503, "")

    urls_df = spark.createDataFrame(
        [("up",), ("up",), ("busy",), ("down",), (None,)], "link string"
    )
    responses_df = fetch_distinct_urls(
        urls_df, "link", build_live_service(fake_fetch, connections=2)
    )
    assert responses_df.count() == 3
    assert collect_sorted_rows(responses_df, "url", "status", "body") == [
        ("busy", 503, ""),
        ("down", None, None),
        ("up", 200, "UP"),
    ]
    assert sorted(Path(log_path).read_text().split()) == ["busy", "down", "up"]


def test_http_get_rejects_non_http_urls(tmp_path):
    with pytest.raises(ValueError, match="not a web address"):
        http_get(tmp_path.as_uri())


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 503, "Busy", {}, BytesIO("später".encode()))

    monkeypatch.setattr("signalmill.sources.services.urlopen", raise_http_error)
    assert http_get("https://wx.example/alerts") == (503, "später")


def test_kafka_records_convert_to_broker_log_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(
        spark.createDataFrame([(None, b'{"a": 1}', "t", 2, 7, at_hour(0))], schema)
    )
    assert messages_df.schema == StructType.fromDDL(SCHEMAS["broker_log"])
    assert collect_sorted_rows(
        decode(messages_df, "a int"), "shard", "msg_offset", "a"
    ) == [(2, 7, 1)]


def parse_cells(spark, html, **filters):
    [page] = with_table_cells(
        spark.createDataFrame([(html,)], "html string").coalesce(1), **filters
    ).collect()
    return page.n_tables, sorted(map(tuple, page.cells))


def test_ignores_tags_in_comments_scripts_and_attributes(spark):
    html = """<!-- <table><tr><td>no --><script>"<table>"</script><a title="<table> a > b">x</a>
        <TABLE><TR><TH>A &amp;amp; <b>B</b><br/>C&nbsp; <!-- <td> --><TD title='<td>'> 1 < 2 <script>no</script>
        <tr></tr><tr><td></table><td>outside</td>"""
    expected_cells = [
        (0, 0, 0, True, "A &amp; B C"),
        (0, 0, 1, False, "1 < 2"),
        (0, 2, 0, False, ""),
    ]
    assert parse_cells(spark, html) == (1, expected_cells)


def test_nested_rows_belong_to_innermost_table(spark):
    html = "<table><tr><td>a <table><tr><td>b</td></tr></table> c<td>d<tbody><td>e"
    outer_cells = [
        (0, 0, 0, False, "a b c"),
        (0, 0, 1, False, "d"),
        (0, 1, 0, False, "e"),
    ]
    assert parse_cells(spark, html) == (2, [*outer_cells, (1, 0, 0, False, "b")])
    assert parse_cells(spark, html, table=0, column=1) == (2, [outer_cells[1]])


def test_pages_without_tables(spark):
    for html in (None, "<p>Busy<!-- <table>", "<a " * 100_000):
        assert parse_cells(spark, html) == (0, [])
