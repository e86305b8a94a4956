"""Tests for selection queries on a pool that exceeds the 5,000-post labelling budget."""

import math
from collections import defaultdict

import pytest

from labelloop.queries import scoring, selection
from labelloop.schemas import LABELLED_COLUMNS
from tests import made_up
from tests.brute_force import ReferencePipeline
from tests.helpers import assert_same_rows, parametrize_queries

BUDGET = 5000


@pytest.fixture(scope="module")
def tables():
    large_tables = made_up.tables(n_pool=6000, n_corpus=6600)
    template = large_tables["topic_messages"][0]
    large_tables["topic_messages"] = [
        template | {"message_id": post["id"], "payload": made_up.payload(post)}
        for post in large_tables["pool_posts"]
    ]
    return large_tables


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    return made_up.write(tables, tmp_path_factory.mktemp("large"))


@pytest.fixture(scope="module")
def world(tables):
    return ReferencePipeline(tables)


def rank_by_uncertainty(examples, model):
    """Return (post, uncertainty) pairs sorted by descending uncertainty, then by id."""
    scored = [(example.post, model.uncertainty(example)) for example in examples]
    return sorted(scored, key=lambda pair: (-pair[1], pair[0]["id"]))


@pytest.fixture(scope="module")
def queue(world):
    return rank_by_uncertainty(world.distinct_pool(), world.current_model)


@pytest.fixture(scope="module")
def requested(queue):
    assert len(queue) > BUDGET
    return [post for post, _ in queue[:BUDGET]]


def assert_history_matches(history_df, world, c):
    rows = sorted(history_df.collect())
    expected = list(world.learn(c, BUDGET))
    assert [row.n_queried for row in rows] == [0, BUDGET, rows[0].n_remaining - BUDGET]
    assert [row.n_remaining for row in rows] == [
        step["n_remaining"] for step in expected
    ]
    assert rows[1].cutoff == pytest.approx(
        min(expected[1]["chosen"].values()), abs=1e-3
    )
    assert rows[2].n_new_samples == expected[2]["n_new_samples"]
    assert [row.loss for row in rows] == pytest.approx(
        [s["loss"] for s in expected], rel=5e-3
    )


@parametrize_queries(selection.select_most_uncertain)
def test_selects_most_uncertain_posts_up_to_budget(result, queue):
    assert_same_rows(
        result.collect(), [(*post.values(), score) for post, score in queue[:BUDGET]]
    )


@parametrize_queries(selection.label_next_batch)
def test_labels_only_requested_posts(result, world, requested):
    expected = [
        [post[name] for name in LABELLED_COLUMNS] for post in world.labelled(requested)
    ]
    assert_same_rows(result.collect(), expected)


@parametrize_queries(selection.select_by_quota)
def test_selects_proportional_quota_per_author(result, queue):
    by_author, expected = defaultdict(list), []
    for post, score in queue:
        by_author[post["user_name"]].append((post["id"], post["user_name"], score))
    for posts in by_author.values():
        quota = math.ceil(len(posts) * BUDGET / len(queue))
        expected += [(*post, rank, quota) for rank, post in enumerate(posts[:quota], 1)]
    assert_same_rows(result.collect(), expected)


@parametrize_queries(scoring.stream_most_uncertain)
def test_streaming_top_k_retains_most_uncertain_posts(result, world):
    expected = rank_by_uncertainty(
        world.distinct_pool(world.init), world.current_model
    )[:BUDGET]
    assert [row.id for row in sorted(result.collect())] == [
        post["id"] for post, _ in expected
    ]
