"""Tests for top-k, ranking and sampling, with low thresholds to exercise large-table paths."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from labelloop.operators import ranking, sampling, selection
from labelloop.operators.ranking import Ordering
from labelloop.queries import scoring, sets
from labelloop.queries import selection as selection_queries
from labelloop.scratch import materialize
from tests.helpers import assert_same_rows, make_dataframe, get_physical_plan

SCORED_SCHEMA = "id bigint, user_name string, uncertainty double"


@pytest.fixture(autouse=True)
def tiny_thresholds(monkeypatch):
    monkeypatch.setattr(ranking, "HISTOGRAM_BINS", 8)
    monkeypatch.setattr(ranking, "FINAL_SORT_ROWS", 20)
    monkeypatch.setattr(ranking, "HOT_GROUP_ROWS", 50)
    monkeypatch.setattr(ranking, "MAX_HOT_GROUPS", 12)
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 7)


@pytest.fixture(scope="module")
def scored():
    """Return posts by descending uncertainty. About a third tie and a third share one author."""
    rng = random.Random(3)
    ids = [*range(500), *(10**18 + n for n in range(98)), -(2**63), 2**63 - 1]
    authors = ["feed"] * 10 + [None] * 5 + [f"user{n}" for n in range(15)]
    rows = [
        (i, rng.choice(authors), rng.choice([0.25, rng.random() / 2, rng.random() / 2]))
        for i in ids
    ]
    return sorted(rows, key=lambda row: (-row[2], row[0]))


def create_shuffled_df(spark, rows, schema=SCORED_SCHEMA, seed=0):
    return make_dataframe(spark, random.Random(seed).sample(rows, len(rows)), schema)


@pytest.mark.parametrize("count", [0, 1, 37, 300, 390, 599, 600, 700])
def test_top_k_is_exact_with_ties(spark, scored, count):
    posts_df = create_shuffled_df(spark, scored)
    selected_df = posts_df.filter(selection.most_uncertain_predicate(posts_df, count))
    assert_same_rows(selected_df.collect(), scored[:count])
    assert "Exchange" not in get_physical_plan(selected_df)


def test_top_k_tolerance_adds_only_next_ranked_rows(spark, scored):
    posts_df = create_shuffled_df(spark, scored)
    selected = posts_df.filter(
        selection.most_uncertain_predicate(posts_df, 300, Fraction(1, 4))
    ).collect()
    assert 300 <= len(selected) <= 375
    assert_same_rows(selected, scored[: len(selected)])


def test_ordering_rejects_non_unique_sort_key(spark):
    with pytest.raises(ValueError, match="share the same"):
        Ordering(spark.range(100), "id * 0").first(5)


def test_queue_ranks_are_contiguous_across_partitions(spark, scored):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        queue = selection.build_labelling_queue(
            create_shuffled_df(spark, scored), 250
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(
        queue, [(*row, n + 1, n // 250 + 1) for n, row in enumerate(scored)]
    )


def test_quota_selection_handles_skewed_and_null_keys(spark, scored):
    sizes = Counter(row[1] for row in scored)
    ranks = Counter()
    expected = []
    for row in scored:
        ranks[row[1]] += 1
        quota = math.ceil(Fraction(100 * sizes[row[1]], len(scored)))
        if ranks[row[1]] <= quota:
            expected.append((*row, ranks[row[1]], quota))
    selected_df = selection.select_by_quota(
        create_shuffled_df(spark, scored), "user_name", 100
    )
    assert_same_rows(selected_df.collect(), expected)


def test_group_sizes_are_exact_for_frequent_and_rare_keys(spark, scored):
    sizes = Counter(row[1] for row in scored)
    result_df = ranking.with_group_size(
        create_shuffled_df(spark, scored), len(scored), "user_name", "size"
    )
    assert_same_rows(result_df.collect(), [(*row, sizes[row[1]]) for row in scored])


def test_selects_proportional_quota_per_partition(spark, scored):
    strategy = selection.PartitionedUncertaintySampling()
    stored_df = materialize(create_shuffled_df(spark, scored), "slices")
    prepared_df = strategy.prepare(stored_df.withColumn("part", spark_partition_id()))
    assert "Exchange" not in get_physical_plan(prepared_df)
    rows = prepared_df.withColumn(
        "chosen", strategy.choose(prepared_df, 100, 600)
    ).collect()
    stored_order = [row.id for row in stored_df.collect()]
    assert [
        row.id for row in sorted(reversed(rows), key=lambda row: row.part)
    ] == stored_order
    rows.sort(key=lambda row: (-row.uncertainty, row.id))
    for partition_id in {row.part for row in rows}:
        partition_rows = [row for row in rows if row.part == partition_id]
        quota = math.ceil(Fraction(len(partition_rows), 6))
        assert [row.chosen for row in partition_rows] == [
            n < quota for n in range(len(partition_rows))
        ]


def test_sample_depends_on_seed_but_not_row_order(spark):
    posts = [(n,) for n in range(2000)] + [(5,)] * 1000

    def sample_ids(seed, shuffle_seed):
        sample_df = sampling.sample_exact(
            create_shuffled_df(spark, posts, "id bigint", shuffle_seed), 500, seed
        )
        return {row.id for row in sample_df.collect() if row.drawn}

    baseline_ids = sample_ids(seed=7, shuffle_seed=1)
    assert len(baseline_ids) == 500
    assert (
        baseline_ids
        == sample_ids(seed=7, shuffle_seed=2)
        != sample_ids(seed=8, shuffle_seed=1)
    )
    assert all(
        abs(n - 50) <= 20 for n in Counter(i // 200 for i in baseline_ids).values()
    )


def test_sample_rejects_size_exceeding_distinct_count(spark):
    with pytest.raises(ValueError, match="cannot draw 3 of 2"):
        sampling.sample_exact(make_dataframe(spark, [(1,), (1,), (2,)], "id bigint"), 3)


def test_samples_ten_percent_of_pool(spark, data_dir, world):
    rows = sets.sample_exact(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], {(p["id"], p["user_name"]) for p in world.pool}
    )
    assert sum(row.drawn for row in rows) == len(rows) // 10


def test_stratified_split_samples_duplicates_individually(spark):
    rows = (
        [(n, 0.0) for n in range(400)]
        + [(9, 0.0)] * 300
        + [(n, 4.0) for n in range(300)]
    )
    with_invalid_targets = rows + [(1, None), (2, 2.0)]
    first, second = (
        sampling.stratified_split(
            create_shuffled_df(
                spark, with_invalid_targets, "id bigint, target double", shuffle_seed
            )
        ).collect()
        for shuffle_seed in (1, 2)
    )
    assert_same_rows(first, second)
    assert_same_rows([row[:2] for row in first], rows)
    validation_rows = [row for row in first if row.is_validation]
    assert Counter((row.target, row.class_quota) for row in validation_rows) == {
        (0, 70): 70,
        (4, 30): 30,
    }
    assert 18 <= sum(row.id == 9 for row in validation_rows) <= 42


def test_initial_set_split_is_stratified_by_class(spark, data_dir, world):
    rows = sets.stratified_split(spark, data_dir).collect()
    expected = [
        (post["id"], post["target"]) for post in world.init if post["target"] in (0, 4)
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    validation_counts = Counter(row.target for row in rows if row.is_validation)
    assert validation_counts == {row.target: row.class_quota for row in rows}
    assert validation_counts.total() == math.ceil(len(expected) / 10)


@given(st.integers(0, 10**15), st.integers(1, 10**15))
def test_class_quotas_are_proportional_and_sum_to_sample_size(n_negative, n_positive):
    quotas = sampling.allocate_class_quotas(
        {0.0: n_negative, 4.0: n_positive}, Fraction(1, 10)
    )
    sample_size = -(-(n_negative + n_positive) // 10)
    assert quotas[0.0] + quotas[4.0] == sample_size
    exact_quota = Fraction(sample_size * n_negative, n_negative + n_positive)
    assert quotas[0.0] == math.floor(exact_quota + Fraction(1, 2))


def test_approximate_selection_and_cutoffs_stay_within_bounds(spark, data_dir):
    exact = {
        row.id: row.uncertainty for row in scoring.score_pool(spark, data_dir).collect()
    }
    sorted_scores = sorted(exact.values(), reverse=True)
    k = math.ceil(len(exact) / 20)

    rows = selection_queries.approx_select_uncertain(spark, data_dir).collect()
    assert {row.id: row.uncertainty for row in rows} == exact
    selected_scores = sorted(
        (row.uncertainty for row in rows if row.selected), reverse=True
    )
    assert k <= len(selected_scores) <= 1.05 * k
    assert selected_scores == sorted_scores[: len(selected_scores)]

    cutoffs = selection_queries.approx_uncertainty_cutoffs(spark, data_dir).collect()
    assert [row[:2] for row in cutoffs] == [(p, len(exact)) for p in (1, 5, 10, 25, 50)]
    for row in cutoffs:
        expected_count = len(exact) * row.budget_percent / 100
        assert sum(score > row.cutoff for score in sorted_scores) <= expected_count + 1
        assert sum(score >= row.cutoff for score in sorted_scores) >= expected_count - 1
