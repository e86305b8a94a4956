"""Test the batch and streaming active learning loops against a brute-force reference."""

import math

import pytest
from labelloop.operators.scoring import with_scores
from labelloop.operators.selection import RandomSampling, UncertaintySampling
from labelloop.plans import labelling
from labelloop.plans.ingest import validate_pool
from labelloop.sources.journal import Journal
from labelloop.sources.tables import Table, read_table
from tests.helpers import (
    make_dataframe,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    return read_table(spark, data_dir, "post_labels")


@pytest.fixture(scope="module")
def pool_size(world):
    return len(world.distinct_pool())


def collect_sorted_by_round(history_df):
    return sorted(history_df.collect(), key=lambda row: row.round_no)


def assert_history_matches(rows, expected):
    assert [row.round_no for row in rows] == list(range(len(rows)))
    for row, expected_row in zip(rows, expected, strict=True):
        assert row.n_remaining == expected_row["n_remaining"]
        assert row.n_new_samples == expected_row["n_new_samples"]
        assert row.loss == pytest.approx(expected_row["loss"], rel=1e-3)


def test_uncertainty_float_rounding_matches_decimal_rounding(spark):
    near_ties_expr = "ln((id + 0.5D) / (1e9D - id - 0.5D))"
    log_odds_expr = f"explode(array(id / 5000D - 10, {near_ties_expr}, id * 1D, -id * 1D, null)) AS log_odds"
    scored_df = with_scores(spark.range(100_000).selectExpr(log_odds_expr))
    assert "rint" in get_physical_plan(scored_df)
    decimal_round_expr = "round(least(p_positive, 1 - p_positive), 9)"
    assert scored_df.filter(f"NOT uncertainty <=> {decimal_round_expr}").isEmpty()


def test_move_to_request_is_idempotent(spark, tmp_path):
    schema = "id bigint, uncertainty double"
    pool, requests = (
        Journal(spark, str(tmp_path / name), schema) for name in ("pool", "requests")
    )
    pool.add("scored", make_dataframe(spark, [(n, n / 20) for n in range(10)], schema))
    counts = [
        labelling.move_to_request(pool, requests, name, 3) for name in ("a", "a", "b")
    ]
    assert counts == [(3, 7), (3, 7), (3, 4)]
    assert sorted(row.id for row in pool.latest().collect()) == [0, 1, 2, 3]
