"""Tests for streaming jobs under restarts, replays and late data. All messages are synthetic."""

import json
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from signalmill.catalog import jobs
from signalmill.sources.outputs import OutputStore
from signalmill.sources.tables import SCHEMAS
from signalmill.sources.topics import FolderTopic
from signalmill.streaming.alerts import asset_notice_publish, consume_notices
from signalmill.streaming.consumers import (
    stream_asset_notices,
    stream_play_outbox,
    stream_play_tail,
    stream_resume,
)
from signalmill.streaming.outbox import PostRefusedError, make_live_poster
from signalmill.streaming.plays import stream_play_publish
from signalmill.streaming.sinks import BatchTable
from tests.support import (
    assert_same_table,
    at_hour,
    collect_sorted_rows,
    run_sql,
    get_sql_statements,
)

STREAMED_TABLES = {
    "stream_alert_upsert": "alert_feeds",
    "stream_plant_warnings": "alert_feeds",
    "stream_asset_notices": "broker_log",
    "stream_play_outbox": "broker_log",
    "stream_play_publish": "play_pages",
    "play_alerts": "play_pages",
    "stream_hourly_upsert": "hourly_series",
    "stream_posting_rate": "posts",
    "stream_topic_sentiment": "posts",
}


def make_message(offset: int, topic: str = "game_plays", **fields) -> tuple:
    return offset, topic, 0, at_hour(0), json.dumps(fields).encode()


def delete_last_commits(out_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after the last batch was written."""
    for commits_dir in Path(out_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_sql_after_restarts_and_replays(
    spark, data_root, tables, out_dir, name
):
    data_dir = f"{data_root}/sf0.001"
    job = jobs()[name]
    source_table = STREAMED_TABLES[name]
    for table in SCHEMAS.keys() - {source_table}:
        tables.add(table, pq.read_table(f"{data_dir}/{table}.parquet"))
    rows = pq.read_table(f"{data_dir}/{source_table}.parquet")
    for batch_indices in np.array_split(
        np.random.default_rng(0).permutation(len(rows)), 3
    ):
        job(spark, tables.add(source_table, rows.take(batch_indices)).path, out_dir)
        delete_last_commits(out_dir)
    assert_same_table(
        job(spark, tables.path, out_dir).toArrow(),
        run_sql(data_dir, get_sql_statements()[name]),
    )


def test_tail_skips_backlog_only_on_first_run(spark, tables, out_dir):
    def run_tail(*messages):
        return collect_sorted_rows(
            stream_play_tail(spark, tables.add("broker_log", messages).path, out_dir),
            "msg_offset",
            "tweet",
        )

    assert run_tail(make_message(5, tweet="old")) == []
    assert run_tail(make_message(2, tweet="new"), make_message(3, "heartbeat")) == [
        (2, "new")
    ]
    assert run_tail(make_message(2, tweet="new"), make_message(9)) == [
        (2, "new"),
        (9, None),
    ]


def test_messages_are_stored_exactly_once_across_runs(spark, tables, out_dir):
    batches = [
        [make_message(1), make_message(1), (4, "game_plays", 0, at_hour(0), None)],
        [make_message(1), make_message(2)],
        [],
    ]
    for batch in batches:
        run_stats_df = stream_resume(
            spark, tables.add("broker_log", batch).path, out_dir
        )
    assert collect_sorted_rows(run_stats_df) == [
        ("game_plays", 0, 1, 2, 1, 1, 4),
        ("game_plays", 0, 2, 1, 0, 2, 2),
    ]


def test_tail_does_not_read_backlog_files(spark, tables, out_dir):
    # Intentionally invalid Parquet, so any attempt to read it fails.
    (tables.root / "broker_log.parquet" / "old.parquet").write_bytes(b"no parquet file")
    assert collect_sorted_rows(stream_play_tail(spark, tables.path, out_dir)) == []
    tables.add("broker_log", [make_message(1, tweet="new")])
    assert collect_sorted_rows(
        stream_play_tail(spark, tables.path, out_dir), "tweet"
    ) == [("new",)]


def test_every_published_play_reaches_the_outbox(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    topic = FolderTopic(f"{tmp_path}/game_plays", "game_plays")
    published = collect_sorted_rows(
        stream_play_publish(spark, data_dir, str(tmp_path)), "tweet", "n_messages"
    )
    assert max(count for _, count in published) > 1
    assert (
        collect_sorted_rows(
            stream_play_outbox(spark, data_dir, topic=topic).groupBy("tweet").count()
        )
        == published
    )


def test_notice_publish_is_idempotent_and_consumer_receives_all_notices(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.001"
    topic = FolderTopic(f"{tmp_path}/asset_notices", "asset_notices")
    first_run, second_run = (
        collect_sorted_rows(asset_notice_publish(spark, data_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert second_run == first_run and len(first_run) > 1
    assert (
        collect_sorted_rows(
            stream_asset_notices(spark, data_dir, topic=topic),
            "asset_name",
            "detailed_forecast",
        )
        == first_run
    )


def test_undecodable_messages_are_quarantined(spark, tables, out_dir):
    # These payloads are intentionally malformed.
    payloads = [None, b"", b'{"asset_name": "cut', b'{"asset_name": "\xff"}', b"[]"]
    malformed = [
        (offset, "asset_notices", 0, at_hour(0), payload)
        for offset, payload in enumerate(payloads)
    ]
    tables.add(
        "broker_log",
        [*malformed, make_message(9, "asset_notices", asset_name="NA", extra=1)],
    )
    assert collect_sorted_rows(stream_asset_notices(spark, tables.path, out_dir)) == [
        (0, 9, "NA", None)
    ]
    quarantined_df = spark.read.parquet(f"{out_dir}/delivered").filter(
        "decoded = 'false'"
    )
    assert collect_sorted_rows(quarantined_df, "msg_offset", "payload") == list(
        enumerate(payloads)
    )


def test_replayed_batch_is_not_posted_again(spark, tables, out_dir, tmp_path):
    log_path = str(tmp_path / "sent")

    def fake_send(tweet):
        if tweet == "again":
            raise PostRefusedError("duplicate")
        with open(log_path, "a") as log_file:
            log_file.write(f"{tweet}\n")

    play_types = {"score": "touchdown", "again": "Penalty", "punt": "other"}
    tables.add(
        "broker_log",
        [
            make_message(offset, tweet=tweet, type=play_types[tweet])
            for offset, tweet in enumerate(play_types)
        ],
    )
    for _ in range(2):
        outbox_df = stream_play_outbox(
            spark, tables.path, out_dir, poster=make_live_poster(fake_send)
        )
        delete_last_commits(out_dir)
    assert collect_sorted_rows(outbox_df, "type", "status", "error") == [
        ("penalty", "refused", "duplicate"),
        ("touchdown", "posted", None),
    ]
    assert Path(log_path).read_text() == "score\n"


def test_notices_round_trip_exactly_once(spark, out_dir):
    outputs = OutputStore(spark, out_dir)
    topic = FolderTopic(outputs.path("topic"), "asset_notices")
    notices = [("NA", None), ("NA", None), ('É "1"', "5°\n\\")]
    for batch in (notices[:1], notices[1:]):
        topic.publish(
            spark.createDataFrame(batch, "asset_name string, detailed_forecast string")
        )
        consume_notices(topic, outputs)
    assert collect_sorted_rows(consume_notices(topic, outputs)) == notices
    assert json.loads(collect_sorted_rows(topic.read(spark), "payload")[0][0]) == {
        "asset_name": "NA",
        "detailed_forecast": None,
    }


def test_batch_table_ignores_uncommitted_batches_and_compacts_changes(spark, out_dir):
    def make_batch(amount):
        return spark.range(2).withColumn("amount", lit(amount).cast("bigint"))

    table = BatchTable(
        spark,
        out_dir,
        make_batch(0).schema,
        lambda df: df.groupBy("id").agg(F.sum("amount").alias("amount")),
    )
    assert collect_sorted_rows(table.read()) == []
    make_batch(1000).write.parquet(f"{out_dir}/{1:012d}-changes")
    for batch_id in (0, 0, 1, 2, 2, 3, 4):
        table.write(make_batch(1), batch_id)
        assert collect_sorted_rows(table.read()) == [
            (0, batch_id + 1),
            (1, batch_id + 1),
        ]
    assert 1 < len(list(Path(out_dir).glob("*-snapshot"))) < 5
