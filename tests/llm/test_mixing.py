import math
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import groupby

import pytest

from labelloop.llm.mixing import Mixture, MixtureConfig, solve_exponent
from labelloop.llm.queries import mixing_schedule
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, assert_jvm_only, documents, prose

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web"] * 14 + ["books"] * 3 + ["code"] * 2 + [None]
ROWS = [(i, prose(i, 5 + i % 11), SOURCES[i % 20]) for i in range(800)]
RECIPE = MixtureConfig(budget=1.2, target_entropy=0.95, max_epochs=6, block_tokens=100)
SIZES = {100: 2, 2000: 1, 50_000: 1}


def expected_weights(exponent):
    raw_weights = [
        size**exponent for size, count in SIZES.items() for _ in range(count)
    ]
    return [weight / sum(raw_weights) for weight in raw_weights]


@pytest.fixture(scope="module")
def mixture(spark):
    return Mixture(documents(spark, ROWS, SCHEMA), RECIPE)


@pytest.fixture(scope="module")
def schedule(mixture):
    return mixture.schedule().orderBy("position").collect()


def test_exponent_achieves_target_entropy():
    weights = expected_weights(
        solve_exponent(SIZES, MixtureConfig(target_entropy=0.8, max_epochs=math.inf))
    )
    assert -sum(w * math.log(w, 4) for w in weights) == pytest.approx(0.8)


def test_max_epochs_overrides_target_entropy():
    weights = expected_weights(
        solve_exponent(SIZES, MixtureConfig(target_entropy=1.0, max_epochs=3))
    )
    assert weights[0] * 52_200 / 100 == pytest.approx(3)


def test_exponent_is_one_when_no_rebalancing_is_needed():
    assert solve_exponent(SIZES, MixtureConfig(target_entropy=0.05)) == 1
    assert (
        solve_exponent({70: 5}, MixtureConfig())
        == solve_exponent({}, MixtureConfig())
        == 1
    )


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        MixtureConfig(budget=3, max_epochs=2)


def test_each_source_fills_its_token_quota(mixture, schedule):
    available_tokens = Counter()
    sampled_tokens = Counter()
    for _, text, source in ROWS:
        available_tokens[source] += len(text.split())
    for row in schedule:
        sampled_tokens[row.source] += len(ROWS[row.doc_id][1].split())
    total_weight = sum(size**mixture.exponent for size in available_tokens.values())
    for row in mixture.weights().collect():
        assert row.weight == pytest.approx(
            available_tokens.pop(row.source) ** mixture.exponent / total_weight
        )
        assert 0 <= row.quota - sampled_tokens[row.source] < 15
    assert not available_tokens
    assert sum(sampled_tokens.values()) == pytest.approx(
        1.2 * sum(len(r[1].split()) for r in ROWS), abs=60
    )


def test_epochs_are_different_permutations_of_whole_blocks(schedule):
    assert [row.position for row in schedule] == list(range(len(schedule)))
    block_keys = [
        key
        for key, _ in groupby(schedule, lambda row: (row.source, row.epoch, row.block))
    ]
    assert len(block_keys) == len(set(block_keys))
    epoch_doc_ids = defaultdict(list)
    for row in schedule:
        epoch_doc_ids[row.source, row.epoch].append(row.doc_id)
    assert (
        sorted(epoch_doc_ids[None, 0])
        == sorted(epoch_doc_ids[None, 1])
        == list(range(19, 800, 20))
    )
    assert epoch_doc_ids[None, 0] != epoch_doc_ids[None, 1]
    assert ("web", 1) not in epoch_doc_ids


def test_sources_are_interleaved_proportionally(schedule):
    total_counts = Counter(row.source for row in schedule)
    first_half_counts = Counter(row.source for row in schedule[: len(schedule) // 2])
    assert all(
        0.4 < first_half_counts[source] / total_counts[source] < 0.6
        for source in total_counts
    )


def test_mixed_documents_match_schedule(mixture, schedule):
    mixed_df = mixture.documents()
    assert_same_rows(
        [row[:3] for row in mixed_df.collect()], [ROWS[row.doc_id] for row in schedule]
    )
    assert_jvm_only(mixed_df)


def test_schedule_depends_on_seed_not_row_order_or_partitioning(spark, schedule):
    def collect_schedule(config):
        docs_df = documents(spark, ROWS[::-1], SCHEMA).repartition(3)
        return Mixture(docs_df, config).schedule().orderBy("position").collect()

    assert (
        collect_schedule(RECIPE)
        == schedule
        != collect_schedule(replace(RECIPE, seed=1))
    )


def test_edge_case_rows_are_sampled_once_per_epoch_unless_blank(spark):
    docs_df = documents(spark, [(*row, None) for row in EDGE_CASE_ROWS], SCHEMA)
    mixed_df = Mixture(docs_df, MixtureConfig(budget=2)).documents()
    assert mixed_df.columns == docs_df.columns
    non_blank_rows = [(i, text) for i, text in EDGE_CASE_ROWS if text and text.strip()]
    assert_same_rows([row[:2] for row in mixed_df.collect()], non_blank_rows * 2)


def test_empty_input_returns_empty_mixture(spark):
    mixture = Mixture(documents(spark, [], SCHEMA))
    assert mixture.schedule().collect() == mixture.documents().collect() == []


def test_query_upsamples_documents_within_epoch_limit(spark, sample_dir):
    doc_counts = Counter(
        row.doc_id for row in mixing_schedule(spark, str(sample_dir)).collect()
    )
    assert 2 <= max(doc_counts.values()) <= 4
