"""Tests for journals, keyed tables, scratch storage, size limits and the search index."""

from collections import Counter
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from labelloop import folders, runtime, scratch
from labelloop.operators import labels, ranking, search
from labelloop.operators.lookup import prefilter_by_keys, lookup_by_keys
from labelloop.plans.labelling import move_to_request
from labelloop.queries.selection import label_next_batch
from labelloop.sources.journal import Journal
from labelloop.sources.keyed_table import KeyedTable, KeySummaryTable
from labelloop.sources.lexicon import read_lexicon
from labelloop.sources.tables import Table, read_table
from tests.helpers import assert_same_rows, make_dataframe, get_physical_plan

TABLE_SCHEMA = "id bigint, version bigint, text string, n bigint"


def create_keyed_table(spark, table_dir, **options):
    return KeyedTable(
        spark, str(table_dir), TABLE_SCHEMA, ["id"], "version", totals=["n"], **options
    )


def test_journal_ignores_uncommitted_and_duplicate_writes(spark, tmp_path):
    Journal(spark, str(tmp_path), "id bigint").add("first", spark.range(5))
    (success_marker,) = tmp_path.glob("*/_SUCCESS")
    success_marker.unlink()

    journal = Journal(spark, str(tmp_path), "id bigint")
    assert journal.read().count() == 0
    journal.add("first", spark.range(2))
    journal.add("second", spark.range(3))
    journal.add("first", spark.range(100))
    assert (journal.read().count(), journal.latest().count()) == (5, 3)


def test_journal_writes_are_visible_to_other_instances(spark, tmp_path):
    reader, writer = (Journal(spark, str(tmp_path), "id bigint") for _ in range(2))
    writer.add("a", spark.range(1))
    assert reader.has("a")
    writer.add("b-1", spark.range(1))
    writer.add("b-2", spark.range(1))
    assert [part.name for part in reader.parts()] == ["a", "b-1", "b-2"]


def test_upserts_across_compactions_and_retries(spark, tmp_path):
    delete_condition = "text <=> 'gone'"
    table = create_keyed_table(
        spark, tmp_path, merge_every=2, deleted_when=delete_condition, keep_history=True
    )
    batches = {
        "a": [
            (1, 5, "five", 1),
            (1, 2, "two", 1),
            (2, 1, "one", 1),
            (3, 1, "brief", 1),
        ],
        "b": [(1, 3, "late", 1), (2, 4, None, 1), (4, 1, "new", 1)],
        "c": [(3, 2, "gone", 1)],
        "d": [(4, 2, "newer", 1)],
        "e": [(3, 0, "older than its deletion", 1)],
    }
    for batch_name in "abacdeb":
        table.upsert(
            batch_name, make_dataframe(spark, batches[batch_name], TABLE_SCHEMA)
        )

    expected_rows = [(1, 5, "five", 3), (2, 4, None, 2), (4, 2, "newer", 2)]
    assert_same_rows(table.read().collect(), expected_rows)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert table.writes().count() == 9
    expected_changes = [((2, 4, None, 1), (2, 1, "one", 1)), ((4, 1, "new", 1), None)]
    assert_same_rows(table.changes("b").collect(), expected_changes)
    assert table.changes("e").isEmpty()


def list_data_dirs(table_dir):
    return {file.parent for file in table_dir.glob("*/part-*")}


def test_superseded_parts_are_deleted_without_breaking_restart(spark, tmp_path):
    table = create_keyed_table(spark, tmp_path, merge_every=2)
    for n in range(10):
        table.upsert(
            f"b{n}", make_dataframe(spark, [(n % 3, n, str(n), 1)], TABLE_SCHEMA)
        )
    assert len(list_data_dirs(tmp_path)) <= 7 < len(list(tmp_path.iterdir())) - 9

    reopened_table = create_keyed_table(spark, tmp_path, merge_every=2)
    for batch_name in ("b0", "b9"):
        reopened_table.upsert(
            batch_name,
            make_dataframe(spark, [(0, 99, "applied twice", 1)], TABLE_SCHEMA),
        )
    assert_same_rows(
        reopened_table.read().collect(),
        [(0, 9, "9", 4), (1, 7, "7", 3), (2, 8, "8", 3)],
    )
    assert reopened_table.changes("b9").collect() == [((0, 9, "9", 1), (0, 6, "6", 3))]
    with pytest.raises(ValueError, match="history"):
        reopened_table.writes()


def test_pool_retains_two_snapshots_after_ten_requests(spark, tmp_path):
    schema = "id bigint, uncertainty double"
    pool, requests = (
        Journal(spark, str(tmp_path / name), schema) for name in ("pool", "requests")
    )
    pool.add("scored", make_dataframe(spark, [(n, n / 100) for n in range(25)], schema))
    for n in range(10):
        move_to_request(pool, requests, f"r{n}", 2)
    assert len(list_data_dirs(tmp_path / "pool")) == 2
    assert sorted(row.id for row in pool.latest().collect()) == list(range(5))
    assert sorted(row.id for row in requests.read().collect()) == list(range(5, 25))


def test_journal_never_deletes_parts_written_by_other_instances(spark, tmp_path):
    for name in "abcd":
        Journal(spark, str(tmp_path), "id bigint").replace(name, spark.range(1))
    assert len(list_data_dirs(tmp_path)) == 4


def test_lookup_with_outlier_key_avoids_full_scan(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.range(0, 100_000, numPartitions=20).write.parquet(str(tmp_path / "stored"))
    lookup_ids = [3, *range(99_000, 100_000, 7)]
    matched_df = lookup_by_keys(
        session.read.parquet(str(tmp_path / "stored")),
        make_dataframe(
            session, [(n,) for n in [*lookup_ids, None, 2**62]], "id bigint"
        ),
    )
    assert sorted(row.id for row in matched_df.collect()) == lookup_ids
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 10_000


def test_prefilter_keeps_all_sparse_keys_with_few_false_positives(spark):
    lookup_ids = range(-50_000, 50_000, 20)
    keys_df = make_dataframe(spark, [(n,) for n in [*lookup_ids, None, 0]], "id int")
    candidate_ids = [
        row.id
        for row in prefilter_by_keys(spark.range(-50_000, 50_000), keys_df).collect()
    ]
    assert set(lookup_ids) <= set(candidate_ids) and len(set(candidate_ids)) == len(
        candidate_ids
    ) < 2 * len(lookup_ids)
    assert prefilter_by_keys(spark.range(10), keys_df.limit(0)).isEmpty()


def test_upsert_records_key_summary_for_latest_batch(spark, tmp_path):
    table = KeySummaryTable(spark, str(tmp_path), "id bigint", ["id"], merge_every=2)
    batches = {
        "a": ([1, 5, 5, 9], (3, 5)),
        "b": ([None], (1, None)),
        "c": ([], (0, None)),
    }
    for batch_name, (ids, expected_summary) in batches.items():
        table.upsert(
            batch_name, make_dataframe(spark, [(n,) for n in ids], "id bigint")
        )
        assert table.key_summary(batch_name) == expected_summary
    assert table.key_summary("a") is None
    assert_same_rows(table.read().collect(), [(1,), (5,), (9,), (None,)])


def test_unmerged_batches_are_deduplicated_on_read(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        TABLE_SCHEMA,
        ["id"],
        "version",
        merge_every=2,
        merge_batches=False,
    )
    for n in range(3):
        rows = [(1, n, None, 0), (1, n, None, 0), (None, -n, "x", 0)]
        table.upsert(f"batch-{n}", make_dataframe(spark, rows, TABLE_SCHEMA))
        assert_same_rows(table.read().collect(), [(1, n, None, 0), (None, 0, "x", 0)])
    with pytest.raises(ValueError, match="does not merge"):
        table.changes("batch-2")


def test_lexicon_size_limit_is_configurable(spark, data_dir):
    with pytest.raises(ValueError, match="at most 7 entries"):
        read_lexicon(spark, data_dir, max_entries=7)
    assert len(read_lexicon(spark, data_dir, max_entries=8).emoticons) == 8


def test_scratch_table_uses_shared_folder_and_is_deleted_on_exit(spark):
    with scratch.ScratchTable(spark.range(3), "numbers") as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(scratch.get_shared_folder(spark)).path)
        assert df.count() == 3
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_rejects_source_path_inside_destination(spark):
    folders.require_disjoint_paths(spark, "/data/pool", "/data/pool-2")
    with pytest.raises(ValueError, match="lies within"):
        folders.require_disjoint_paths(
            spark, "/data/pool/raw", "/data/pool-2", "/data/pool"
        )


def test_replace_overwrites_only_previous_output(spark, tmp_path):
    table = Table(str(tmp_path))
    unrelated_file = tmp_path / "notes.txt"
    assert [table.replace(spark.range(n)).count() for n in (3, 2)] == [3, 2]
    unrelated_file.write_text("not ours")
    for destination in (table, Table(str(unrelated_file))):
        with pytest.raises(ValueError, match="more than earlier output"):
            destination.replace(spark.range(1))
    assert unrelated_file.read_text() == "not ours"


def test_collect_bounded_rejects_oversized_input(spark):
    with pytest.raises(ValueError, match="at most 4 words"):
        runtime.collect_bounded(spark.range(5), 4, "words")


def test_excludes_held_out_posts_without_broadcast(spark, data_dir, world, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_KEYS", 0)
    pool_df, test_df = (
        read_table(spark, data_dir, name) for name in ("pool_posts", "test_posts")
    )
    held_out_ids = {post["id"] for post in world.test}
    expected = [post.values() for post in world.pool if post["id"] not in held_out_ids]
    assert_same_rows(labels.exclude_held_out(pool_df, test_df).collect(), expected)


def test_label_next_batch_is_unchanged_without_broadcast(spark, data_dir, monkeypatch):
    broadcast_result = label_next_batch(spark, data_dir).collect()
    monkeypatch.setattr(runtime, "MAX_BROADCAST_KEYS", 0)
    assert_same_rows(label_next_batch(spark, data_dir).collect(), broadcast_result)


def test_all_search_strategies_return_same_scores(spark, tmp_path, monkeypatch):
    texts = [
        (1, "good good day"),
        (2, "good night"),
        (2, "good night"),
        (3, "bad day"),
        (4, None),
    ]
    posts_df = make_dataframe(spark, texts, "id bigint, text string")
    requests_df = search.build_search_requests(spark, "GOOD, good!", "?")
    search.SearchIndex.build(posts_df).save(str(tmp_path))
    result_dfs = [
        search.search_posts(posts_df, requests_df),
        search.SearchIndex.load(spark, str(tmp_path)).search(
            search.Requests(requests_df)
        ),
    ]
    monkeypatch.setattr(search, "MAX_LISTED_TERMS", 0)
    for result_df in [*result_dfs, search.search_posts(posts_df, requests_df)]:
        actual = sorted(
            (r.rank_no, r.id, round(r.score, 6), r.n_matches)
            for r in result_df.collect()
        )
        assert actual == [(1, 1, 0.598186, 2), (2, 2, 0.499176, 2)]


def test_postings_are_grouped_into_lists_and_written_to_bounded_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "POSTINGS_PER_FILE", 200)
    texts = [
        (1, "b a b"),
        (1, "B, b A"),
        (2, "é"),
        (2, "é"),
        (3, "?"),
        (4, None),
        (None, "a"),
    ]
    hot_term_ids = range(10, 2000)
    posts_df = make_dataframe(
        spark, texts + [(n, "a") for n in hot_term_ids], "id bigint, text string"
    )
    index = search.SearchIndex.build(posts_df)
    index.save(str(tmp_path))
    assert len(list(tmp_path.glob("postings/*.parquet"))) == 10
    assert index.lists.count() < len(hot_term_ids) / 10

    loaded_index = search.SearchIndex.load(spark, str(tmp_path))
    doc_freq = len(hot_term_ids) + 2
    expected = [
        ("a", 1, 1, 3, doc_freq),
        ("b", 1, 2, 3, 1),
        ("é", 2, 1, 1, 1),
        ("a", None, 1, 1, doc_freq),
    ]
    assert_same_rows(
        loaded_index.postings.collect(),
        expected + [("a", n, 1, 1, doc_freq) for n in hot_term_ids],
    )
    assert (loaded_index.n_posts, loaded_index.total_length) == (
        len(hot_term_ids) + 3,
        len(hot_term_ids) + 5,
    )
    assert search.SearchIndex.build(posts_df.filter("id IN (3, 4)")).postings.isEmpty()


@pytest.mark.parametrize(
    ("texts", "statistics"),
    [
        ([], (0, 0)),
        ([(1, None), (2, ""), (3, "?")], (0, 0)),
        ([(1, "a b a"), (1, "a b a"), (1, "c"), (None, "a"), (2, None)], (3, 5)),
    ],
)
def test_corpus_statistics_are_computed_during_index_build(
    spark, side_outputs, texts, statistics
):
    in_memory_df = make_dataframe(spark, texts, "id bigint, text string")
    source_dfs = [in_memory_df, scratch.materialize(in_memory_df, "posts")]
    indexes = [search.SearchIndex.build(posts_df) for posts_df in source_dfs]
    assert side_outputs("documents") == []

    request = search.Requests(search.build_search_requests(spark, "a"))
    indexes += [
        search.SearchIndex.build_for(posts_df, request) for posts_df in source_dfs
    ]
    assert {(index.n_posts, index.total_length) for index in indexes} == {statistics}


def test_rare_term_counts_reuse_index_sort_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "POSTINGS_PER_FILE", 400)
    monkeypatch.setattr(ranking, "MAX_HOT_GROUPS", 100)
    # One term occurs in every post; the rest in 1 to 64, spanning the hot-term threshold of 41.
    texts = [(100 * k + n, f"all w{k}") for k in range(1, 65) for n in range(k)]
    texts.append((None, "all w2"))
    posts_df = make_dataframe(
        spark, [*texts, *texts[:9], (7, None), (8, "")], "id bigint, text string"
    )
    doc_freqs = Counter(term for _, text in texts for term in text.split())
    expected = [
        (term, post_id, 1, 2, doc_freqs[term])
        for post_id, text in texts
        for term in text.split()
    ]

    index = search.SearchIndex.build(posts_df)
    plan = get_physical_plan(index.postings)
    assert plan.count("FileScan parquet [term") == plan.count("Sort [") == 1
    assert (
        plan.count("Exchange rangepartitioning") == 1 and "hashpartitioning" not in plan
    )
    index.save(str(tmp_path))
    assert_same_rows(
        search.SearchIndex.load(spark, str(tmp_path)).postings.collect(), expected
    )
    terms_per_file = [
        pq.read_table(file)["term"] for file in tmp_path.glob("postings/*.parquet")
    ]
    assert sum("all" in terms.to_pylist() for terms in terms_per_file) >= 4

    unsorted_df = search.SearchIndex.build(posts_df, for_saving=False).postings
    assert "rangepartitioning" not in get_physical_plan(unsorted_df)
    assert_same_rows(unsorted_df.collect(), expected)


def test_index_is_sorted_and_hits_are_limited_before_shuffle(spark, data_dir, tmp_path):
    search.SearchIndex.build(read_table(spark, data_dir, "pool_posts")).save(
        str(tmp_path)
    )
    for file in tmp_path.glob("postings/*.parquet"):
        terms = pq.read_table(file)["term"].to_pylist()
        assert terms == sorted(terms)
    requests = search.Requests(search.build_search_requests(spark, "the"))
    plan = get_physical_plan(
        search.SearchIndex.load(spark, str(tmp_path)).search(requests)
    )
    assert "row_number(), 10, Partial" in plan


def test_index_files_are_range_partitioned_by_term(spark, data_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    search.SearchIndex.build(read_table(session, data_dir, "pool_posts")).save(
        str(tmp_path)
    )
    terms_per_file = [
        pq.read_table(file)["term"]
        for file in sorted(tmp_path.glob("postings/*.parquet"))
    ]
    assert len(terms_per_file) == 8
    assert all(
        prev[-1].as_py() <= curr[0].as_py() for prev, curr in pairwise(terms_per_file)
    )


def test_large_top_k_is_limited_per_partition_and_single_request_skips_materialization(
    spark, side_outputs
):
    texts = [(n, "tea " + "x " * (n % 50)) for n in range(6000)]
    request = search.Requests(search.build_search_requests(spark, "tea"))
    index = search.SearchIndex.build_for(
        make_dataframe(spark, texts, "id bigint, text string"), request
    )
    expected = list(enumerate(sorted(range(6000), key=lambda n: (n % 50, n))[:5000], 1))

    assert [row[:2] for row in index.best_hits(request, 5000).collect()] == expected
    assert side_outputs("matches") == []
    result_df = index.search(request, 5000)
    assert "SPARK_PARTITION_ID()" in get_physical_plan(result_df)
    assert sorted(row[1:3] for row in result_df.collect()) == expected
