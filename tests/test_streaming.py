"""Tests for streaming jobs and restart recovery. All messages, valid or not, are synthetic."""

import os
import random
from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from labelloop import schemas
from labelloop.operators import messages
from labelloop.operators.features import Featurizer, TermWeights
from labelloop.operators.scoring import LinearModel, Scorer
from labelloop.queries import topic as topic_queries
from labelloop.sources.csv_files import stream_lines
from labelloop.sources.journal import Journal
from labelloop.sources.keyed_table import KeyedTable
from labelloop.sources.replay import replay
from labelloop.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    resolve_topic,
)
from labelloop.streaming.consumer import PostConsumer
from labelloop.streaming.pool import LabelMatcher, ingest_arriving_files
from labelloop.streaming.runner import Progress, run_batches
from labelloop.streaming.scoring import RunningMetrics, Shortlist
from labelloop.streaming.search import RunningIndex
from labelloop.streaming.traffic import TrafficMonitor
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    make_posts,
    get_physical_plan,
    count_rows_read,
)
from tests.made_up import payload

# This hour does not exist in Los Angeles because of the daylight saving transition.
DST_GAP_HOUR = datetime(2022, 3, 13, 2)

# Every token contributes equally to the log odds, so shorter texts have higher uncertainty.
SCORER = Scorer(
    Featurizer(), TermWeights(1, np.zeros(1000)), LinearModel(0.0, np.full(1000, 0.1))
)


def batch(spark, *versions):
    """Build a DataFrame of messages from ``(message_id, post)`` pairs."""
    rows = [
        (message_id, None, DST_GAP_HOUR, payload(post)) for message_id, post in versions
    ]
    return make_dataframe(spark, rows, schemas.MESSAGES)


def test_restart_reprocesses_only_uncommitted_batch(spark, tmp_path):
    source = replay(spark.range(30).coalesce(1))
    config = Progress(str(tmp_path))
    calls = []

    def record_batch(batch_name, batch_df):
        calls.append((batch_name, sorted(row.id for row in batch_df.collect())))

    run_batches(source.stream, record_batch, replace(config, stop_after=1))
    assert len(calls) == 2
    for _ in range(2):
        run_batches(source.stream, record_batch, config)
    assert len(calls) == source.n_batches + 1 == 4
    assert calls[1] == calls[2]
    assert sorted(n for ids in dict(calls).values() for n in ids) == list(range(30))


def test_batch_error_is_propagated(spark, tmp_path):
    def fail_batch(batch_name, batch_df):
        raise OSError("disk full")

    with pytest.raises(StreamingQueryException, match="disk full"):
        run_batches(
            replay(spark.range(3)).stream,
            fail_batch,
            Progress(str(tmp_path), stop_after=0),
        )


def test_consumer_keeps_latest_version_after_checkpoint_loss(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    consumer = PostConsumer(spark, str(tmp_path / "t"))
    posts_by_run = {
        "first": [(1, "a"), (2, "b")],
        "second": [(1, "c"), (-1, "no valid id")],
    }
    for run_name, posts in posts_by_run.items():
        rows = [(post_id, 4.0, None, None, None, text) for post_id, text in posts]
        topic.publish(make_dataframe(spark, rows, schemas.LABELLED_POSTS))
        consumer.run(topic.subscribe(spark), Progress(str(tmp_path / run_name)))
    assert {row.id: row.text for row in consumer.read().collect()} == {1: "c", 2: "b"}
    assert [row.status for row in consumer.rejects.read().collect()] == ["bad_id"]


def test_ingests_new_file_with_old_mtime(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    config = Progress(str(tmp_path / "progress"))
    input_dir.mkdir()
    for post_id, mtime in (("1", 1_700_000_000), ("2", 1_000_000_000)):
        (input_dir / f"{post_id}.csv").write_text(f"4,{post_id},d,f,u,t\ntorn\n")
        os.utime(input_dir / f"{post_id}.csv", (mtime, mtime))
        lines_df = stream_lines(spark, str(input_dir))
        pool_df = ingest_arriving_files(
            lines_df, f"{tmp_path}/pool", f"{tmp_path}/bad", config
        )
    assert sorted(row[:2] for row in pool_df.collect()) == [
        ("1.csv", "1"),
        ("2.csv", "2"),
    ]
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 2


def test_consumes_message_file_with_old_mtime(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    consumer = PostConsumer(spark, str(tmp_path / "t"))
    for post_id, mtime in ((1, 1_700_000_000), (2, 1_000_000_000)):
        existing_files = set(tmp_path.glob("topic/part-*"))
        topic.publish(
            make_dataframe(
                spark, [(post_id, 4.0, None, None, None, "t")], schemas.LABELLED_POSTS
            )
        )
        for file in set(tmp_path.glob("topic/part-*")) - existing_files:
            os.utime(file, (mtime, mtime))
        consumer.run(topic.subscribe(spark), Progress(str(tmp_path / "progress")))
    assert sorted(row.id for row in consumer.read().collect()) == [1, 2]


@pytest.mark.parametrize("n_rows", [8000, 24_000])
def test_replay_batch_size_is_bounded_regardless_of_table_size(spark, tmp_path, n_rows):
    df = spark.range(0, n_rows, numPartitions=n_rows // 1000).selectExpr(
        "xxhash64(id) AS id"
    )
    source = replay(df, batch_bytes=20_000)
    batch_sizes = []
    run_batches(
        source.stream,
        lambda _, batch_df: batch_sizes.append(batch_df.count()),
        Progress(str(tmp_path)),
    )
    assert (
        sum(batch_sizes) == n_rows
        and max(batch_sizes) <= 2500
        and len(batch_sizes) >= source.n_batches
    )


def test_redelivered_invalid_message_is_rejected_once(spark, tmp_path):
    consumer = PostConsumer(spark, str(tmp_path))
    for batch_name in ("first", "second"):
        consumer.process(batch_name, batch(spark, (7, {"id": None}), (7, {"id": None})))
    assert consumer.rejects.read().collect() == [(7, "bad_id", '{"id": null}')]


def test_decode_requires_digit_only_ids(spark):
    expected_ids = {
        "0": 0,
        '"0"': 0,
        '"007"': 7,
        "-0": None,
        "1e3": None,
        "1.0": None,
        '"+1"': None,
    }
    df = make_dataframe(
        spark,
        [(raw_id, f'{{"id": {raw_id}}}') for raw_id in expected_ids],
        "key string, payload string",
    )
    assert {row.key: row.id for row in messages.decode(df).collect()} == expected_ids


def test_shortlist_matches_exact_top_k_after_every_batch(spark, tmp_path):
    rng, latest_by_id = random.Random(5), {}
    message_ids = iter(range(100, 1000))
    batches = [
        [(next(message_ids), post_id, post_id) for post_id in range(1, 21)],
        [(next(message_ids), 1, 30), (next(message_ids), 15, 2), (5, 20, 1)],
        [(next(message_ids), post_id, 40) for post_id in (2, 3, 4, 5, 15)],
        [
            (next(message_ids), rng.randrange(25), rng.randrange(1, 9))
            for _ in range(10)
        ],
    ]
    shortlist = Shortlist(spark, str(tmp_path), SCORER, size=3)
    for batch_id, versions in enumerate(batches):
        posts = [
            (message_id, {"id": post_id, "text": "w " * length})
            for message_id, post_id, length in versions
        ]
        shortlist.process(str(batch_id), batch(spark, *posts))
        for message_id, post_id, length in versions:
            latest_by_id[post_id] = max(
                latest_by_id.get(post_id, (0, 0)), (message_id, length)
            )
        top_ids = sorted(
            latest_by_id, key=lambda post_id: (latest_by_id[post_id][1], post_id)
        )[:3]
        expected = [
            (rank, post_id, latest_by_id[post_id][0])
            for rank, post_id in enumerate(top_ids, 1)
        ]
        assert sorted(row[:3] for row in shortlist.read().collect()) == expected


def test_running_metrics_retract_superseded_version_exactly_once(spark, tmp_path):
    metrics = RunningMetrics(spark, str(tmp_path), SCORER)
    metrics.process(
        "a", batch(spark, (1, {"id": 1, "target": 4}), (2, {"id": 2, "target": 0}))
    )
    for _ in range(2):
        metrics.process("b", batch(spark, (3, {"id": 1}), (4, {"id": 2, "target": 2})))
    metrics.process("nothing-valid", batch(spark, (5, {})))
    assert metrics.read().collect() == [(0, 0, 0, 0, 0, 0, None, 0, 0, None)]


def test_index_removes_replaced_terms_and_ignores_stale_versions(spark, tmp_path):
    index = RunningIndex(spark, str(tmp_path))
    for batch_name, message_id, text in [
        ("a", 2, "tea time"),
        ("b", 3, "tea tea"),
        ("c", 1, "stale"),
    ]:
        index.process(batch_name, batch(spark, (message_id, {"id": 1, "text": text})))
    assert index.read().collect() == [("tea", 1, 2, 3)]


def test_reprocessing_batch_after_compaction_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(KeyedTable.__init__.__kwdefaults__, "merge_every", 2)
    monitor = TrafficMonitor(spark, str(tmp_path))
    for message_id in (1, 2, 3, 1):
        monitor.process(str(message_id), batch(spark, (message_id, {"id": 1})))
    assert monitor.read().collect() == [(DST_GAP_HOUR, 3, 3, 0, 0)]


def test_traffic_hours_ignore_session_time_zone(spark, tmp_path):
    monitor = TrafficMonitor(spark, str(tmp_path))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        monitor.process("a", batch(spark, (1, {"id": 1}), (1, {"id": 1})))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert monitor.read().collect() == [(DST_GAP_HOUR, 2, 1, 0, 0)]


def test_matcher_joins_posts_and_labels_across_restart(spark, tmp_path):
    stream_schemas = {
        "posts": "id bigint, user_name string, text string",
        "labels": schemas.LABELS,
    }
    matcher = LabelMatcher(spark, str(tmp_path))
    config = Progress(str(tmp_path / "progress"))

    def append_to_stream(name, rows):
        make_dataframe(spark, rows, stream_schemas[name]).write.parquet(
            str(tmp_path / name), mode="append"
        )
        return spark.readStream.schema(stream_schemas[name]).parquet(
            str(tmp_path / name)
        )

    matcher.run(
        append_to_stream("posts", [(1, "a", None), (3, None, "anonymous")]),
        append_to_stream("labels", [(2, "b", 4.0), (2, "b", None), (3, None, 0.0)]),
        replace(config, stop_after=0),
    )
    matcher.run(
        append_to_stream("posts", [(2, "b", "late")]),
        append_to_stream("labels", [(1, "a", 0.0)]),
        config,
    )
    expected = [(1, 0.0, "a", None), (2, 4.0, "b", "late"), (2, None, "b", "late")]
    assert_same_rows(matcher.read().collect(), expected)


def test_matcher_joins_post_and_label_in_same_batch_once(spark, tmp_path, monkeypatch):
    joined_counts = []
    original_upsert = KeyedTable.upsert

    def upsert_spy(table, batch_name, df):
        if df.columns == ["id", "target", "user_name", "text"]:
            joined_counts.append(df.count())
        original_upsert(table, batch_name, df)

    monkeypatch.setattr(KeyedTable, "upsert", upsert_spy)
    posts_df, labels_df = (
        replay(make_posts(spark, 50, 1), batches=1).stream for _ in range(2)
    )
    matcher = LabelMatcher(spark, str(tmp_path))
    matcher.run(posts_df, labels_df, Progress(str(tmp_path / "progress")))
    assert joined_counts == [50] and matcher.read().count() == 50


def run_matcher_on_batch(spark, base_dir, posts, labels, stop_after=None):
    """Append posts and labels to their streams and run a new matcher from the last checkpoint."""
    streams = []
    for name, rows, schema in [
        ("posts", posts, "id bigint, user_name string, text string"),
        ("labels", labels, schemas.LABELS),
    ]:
        make_dataframe(spark, rows, schema).coalesce(1).write.parquet(
            str(base_dir / name), mode="append"
        )
        streams.append(spark.readStream.schema(schema).parquet(str(base_dir / name)))
    matcher = LabelMatcher(spark, str(base_dir))
    matcher.run(*streams, Progress(str(base_dir / "progress"), stop_after=stop_after))
    return matcher


def test_matcher_scans_per_batch_are_bounded(spark, tmp_path):
    scan_counts = []
    for ids in (range(1000), range(1000, 2000)):
        rows_read_before = count_rows_read(spark)
        run_matcher_on_batch(
            spark, tmp_path, [(n, "a", "t") for n in ids], [(n, "a", 4.0) for n in ids]
        )
        scan_counts.append((count_rows_read(spark) - rows_read_before) // len(ids))
    # Each side is scanned for the write and for the join. After the first batch, each is also
    # scanned to build its key ranges and its filter, and the labels are joined a second time.
    assert scan_counts[0] == 4 and scan_counts[1] <= 9


def test_matcher_handles_nulls_duplicates_one_sided_batches_and_retries(
    spark, tmp_path
):
    run_matcher_on_batch(
        spark, tmp_path, [], [(1, "a", 4.0), (1, "a", 4.0), (None, "a", 0.0)]
    )
    run_matcher_on_batch(spark, tmp_path, [(None, "a", "no id")], [])
    run_matcher_on_batch(
        spark, tmp_path, [(1, "a", None)] * 2 + [(2, "b", "")], [(1, "a", 4.0)]
    )
    run_matcher_on_batch(
        spark, tmp_path, [(1, "a", None)], [(2, "b", None), (2, "B", 0.0)], stop_after=3
    )
    matcher = run_matcher_on_batch(
        spark, tmp_path, [(3, None, "no name")], [(3, None, 0.0)]
    )
    assert_same_rows(
        matcher.read().collect(), [(1, 4.0, "a", None), (2, None, "b", "")]
    )


def test_join_output_is_written_without_extra_shuffle_or_sort(
    spark, tmp_path, monkeypatch
):
    plans, original_add = {}, Journal.add

    def add_spy(journal, name, df):
        plans[os.path.basename(journal.location)] = get_physical_plan(df)
        return original_add(journal, name, df)

    monkeypatch.setattr(Journal, "add", add_spy)
    matcher = run_matcher_on_batch(
        spark, tmp_path, [(1, "a", None)] * 500, [(1, "a", None)] * 500
    )
    post_join_plan, join_node, _ = plans["labelled"].partition("SortMergeJoin")
    assert (
        join_node and "Exchange" not in post_join_plan and "Sort" not in post_join_plan
    )
    assert spark.read.parquet(*map(str, tmp_path.glob("labelled/*"))).count() == 1
    assert_same_rows(matcher.read().collect(), [(1, None, "a", None)])


def test_kafka_records_convert_to_ordered_messages(spark):
    records_df = make_dataframe(
        spark,
        [
            (0, 1, DST_GAP_HOUR, 0, b"b"),
            (1, 0, DST_GAP_HOUR, 1, b"c"),
            (0, 0, DST_GAP_HOUR, 0, b"a"),
        ],
        "partition int, offset bigint, timestamp timestamp, timestampType int, value binary",
    )
    by_payload = {row.payload: row for row in from_kafka_records(records_df).collect()}
    assert (
        by_payload["a"].message_id
        < by_payload["c"].message_id
        < by_payload["b"].message_id
    )
    assert (by_payload["a"].sent_at, by_payload["c"].sent_at) == (DST_GAP_HOUR, None)
    assert resolve_topic("kafka://bus.example:9092/posts") == KafkaTopic(
        "bus.example:9092", "posts"
    )


def test_latency_quantiles_stay_within_bounds(spark, data_dir, tables):
    latencies_by_day = defaultdict(list)
    for message in {
        row["message_id"]: row for row in tables["topic_messages"]
    }.values():
        if message["sent_at"]:
            latency = (message["arrived_at"] - message["sent_at"]) // timedelta(
                microseconds=1
            )
            latencies_by_day[message["arrived_at"].date()].append(latency)
    rows = topic_queries.approx_delivery_latency(spark, data_dir).collect()
    assert_same_rows(
        [r[:3] for r in rows],
        [(day, len(v), max(v)) for day, v in latencies_by_day.items()],
    )
    for row in rows:
        latencies = latencies_by_day[row.arrival_day]
        for quantile, estimate in ((0.5, row.p50_us), (0.99, row.p99_us)):
            assert (
                sum(latency < estimate for latency in latencies)
                <= quantile * len(latencies) + 1
            )
            assert (
                sum(latency <= estimate for latency in latencies)
                >= quantile * len(latencies) - 1
            )
