"""Tests for CSV ingestion and dataset splits, using synthetic malformed and edge-case input."""

import csv
import json
import random
from collections import Counter

import pytest

from labelloop import schemas
from labelloop.operators import deliveries
from labelloop.plans import ingest, splitting
from labelloop.queries import deliveries as delivery_queries
from labelloop.queries import sets
from labelloop.sources import csv_files
from labelloop.sources.tables import Table, read_table
from tests.brute_force import parse_line, typed_post
from tests.helpers import assert_same_rows, make_dataframe
from tests.made_up import HEADER

CSV_EDGE_CASE_TOKENS = [*'"",\\ a\t#\'\x00\x85\ufeff\uffff', "null"]


@pytest.fixture(scope="module")
def valid_posts(tables):
    lines = sorted(tables["corpus_lines"], key=lambda line: line["line_id"])
    return [post for line in lines if (post := typed_post(line["raw_line"]))]


def read_csv_records(directory):
    """Read all CSV files in a directory with Python's ``csv`` module."""
    records = []
    for path in directory.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_parser_matches_reference_on_random_lines(spark):
    rng = random.Random(2)

    def random_field():
        value = "".join(rng.choices(CSV_EDGE_CASE_TOKENS, k=rng.randrange(4)))
        return rng.choice([value] + ['"' + value.replace('"', '""') + '"'] * 3)

    lines = [
        ",".join(random_field() for _ in range(rng.choice([5, 6, 6, 6])))
        for _ in range(5000)
    ]
    records_df = deliveries.parse_string_records(
        make_dataframe(spark, list(zip(lines)), "raw_line string")
    )
    assert_same_rows(records_df.collect(), filter(None, map(parse_line, lines)))


def test_csv_round_trip_preserves_random_posts(spark, tmp_path):
    rng = random.Random(2)

    def random_text():
        tokens = rng.choices(
            CSV_EDGE_CASE_TOKENS + ["\r", "\n", "\r\n"], k=rng.randrange(5)
        )
        return "".join(tokens) or None

    targets = [None, 0.0, 4.0, 0.1, -1e-300, 1.7e308]
    posts = [
        (
            n,
            rng.choice(targets),
            random_text(),
            random_text(),
            random_text(),
            random_text(),
        )
        for n in range(3000)
    ]
    csv_files.write_posts(
        make_dataframe(spark, posts, schemas.LABELLED_POSTS), str(tmp_path / "csv")
    )
    assert_same_rows(
        csv_files.read_posts(spark, str(tmp_path / "csv")).collect(), posts
    )
    stdlib_rows = [
        (int(row["id"]), row["text"] or None)
        for row in read_csv_records(tmp_path / "csv")
    ]
    assert_same_rows(stdlib_rows, [(post[0], post[-1]) for post in posts])


def test_load_pool_is_idempotent(spark, tmp_path):
    source = tmp_path / "posts.csv"
    source.write_text(f'{HEADER}\n4,n/a,d,f,u,""\n4,n/a,d,f,u,""\n\n4,2,torn\n')
    pool = Table(str(tmp_path / "pool"), "orc")
    quarantine = Table(str(tmp_path / "quarantine"))
    for _ in range(2):
        ingest.load_pool(csv_files.read_lines(spark, str(source)), pool, quarantine)
    assert pool.read(spark).collect() == [("n/a", "d", "f", "u", None)] * 2
    rejected = quarantine.read(spark).drop("line_id").collect()
    assert rejected == [("posts.csv", "4,2,torn", "malformed")]


def test_valid_lines_are_published_as_strict_json(spark, data_dir, valid_posts):
    rows = delivery_queries.publish_posts(spark, data_dir).collect()
    assert_same_rows([row[1:] for row in rows], valid_posts)
    for row in rows:
        assert json.loads(row.payload) == {
            k: row[c] for k, c in schemas.FIELD_COLUMNS.items()
        }


def test_default_split_assigns_lowest_ids_first(spark, data_dir, valid_posts):
    rows = sets.split_corpus(spark, data_dir).collect()
    n = len(valid_posts) // 16
    assert_same_rows([row[:2] for row in rows], [post[:2] for post in valid_posts])
    sizes = {"init": n, "test": n, "pool": 10 * n, "unused": len(valid_posts) - 12 * n}
    assert Counter(row.split for row in rows) == sizes
    expected_init = sorted(
        valid_posts, key=lambda post: (post[0], post[1] is None, post[1])
    )[:n]
    assert_same_rows(
        [row[:2] for row in rows if row.is_init], [post[:2] for post in expected_init]
    )


def test_whole_corpus_split_deduplicates_by_id_keeping_first(
    spark, data_dir, valid_posts
):
    first_by_id = {
        post[0]: (post[0], post[4], post[1]) for post in reversed(valid_posts)
    }
    rows = sets.split_whole_corpus(spark, data_dir).collect()
    n = len(first_by_id) // 12
    assert_same_rows([row[:3] for row in rows], first_by_id.values())
    assert Counter(row.split for row in rows) == {
        "init": n,
        "test": n,
        "pool": len(first_by_id) - 2 * n,
    }
    assert sorted(row.id for row in rows if row.is_init) == sorted(first_by_id)[:n]


def test_sample_sets_returns_one_full_row_per_sampled_row(spark, data_dir):
    posts_df = deliveries.parse_typed_posts(read_table(spark, data_dir, "corpus_lines"))
    assigned_df, sampled_df = splitting.sample_sets(
        posts_df, splitting.SetSizes(init=60, test=50, pool=200)
    )
    rows = sampled_df.collect()
    assert Counter(row.split for row in rows) == {"init": 60, "test": 50, "pool": 200}
    assert Counter(row[:-1] for row in rows) <= Counter(map(tuple, posts_df.collect()))
    assignments = assigned_df.filter("split != 'unused'").collect()
    assert_same_rows([(row.id, row.target, row.split) for row in rows], assignments)


def test_split_is_exact_and_deterministic_with_duplicates(spark, data_dir, tmp_path):
    posts_df = deliveries.parse_typed_posts(read_table(spark, data_dir, "corpus_lines"))
    sizes = splitting.SetSizes(init=60, test=50, pool=200)
    assigned_df = splitting.split_by_sizes(posts_df, sizes)
    rows = assigned_df.collect()
    assert_same_rows(
        rows, splitting.split_by_sizes(posts_df.repartition(5), sizes).collect()
    )

    splitting.write_sets(assigned_df.limit(3), str(tmp_path))
    balance_df = splitting.write_sets(assigned_df, str(tmp_path))
    selected = [row for row in rows if row.split != "unused"]
    assert {row[:2]: row.n_rows for row in balance_df.collect()} == Counter(
        (row.split, row.target) for row in selected
    )
    for name, size in sizes._asdict().items():
        written = csv_files.read_posts(spark, str(tmp_path / name)).collect()
        assert len(written) == size
        assert_same_rows(written, [row[:-1] for row in rows if row.split == name])
    labels = read_csv_records(tmp_path / "labels")
    assert list(labels[0]) == ["target", "id", "user"]
    assert Counter(int(label["id"]) for label in labels) == Counter(
        row.id for row in selected
    )


def test_split_sorts_null_targets_last(spark):
    posts_df = make_dataframe(
        spark, [(1, None), (1, 4.0), (1, 0.0), (2, 0.0)], "id bigint, target double"
    )
    init_df = splitting.split_by_sizes(posts_df, splitting.SetSizes(2, 0, 0)).filter(
        "split = 'init'"
    )
    assert_same_rows(init_df.collect(), [(1, 0.0, "init"), (1, 4.0, "init")])


def test_split_rejects_sizes_exceeding_row_count(spark):
    posts_df = make_dataframe(spark, [(1, 0.0), (2, 4.0)], "id bigint, target double")
    with pytest.raises(ValueError, match="from a corpus of 2 rows"):
        splitting.split_by_sizes(posts_df, splitting.SetSizes(1, 1, 1))
