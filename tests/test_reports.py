"""Tests that compare reports and stored tables with plain Python reference implementations."""

import json
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from labelloop.operators import scoring as scoring_operators
from labelloop.queries import deliveries, features, scoring, sets, text, topic
from labelloop.schemas import FIELD_COLUMNS, LABELLED_COLUMNS
from tests.brute_force import (
    bucket,
    parse_line,
    typed_post,
    filter_labelled,
    strip_tags_and_urls,
)
from tests.helpers import assert_same_rows, parametrize_queries
from tests.made_up import HEADER


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


@pytest.fixture(scope="module")
def files(tables):
    by_file = group_by_key(tables["corpus_lines"], lambda line: line["file_name"])
    return {
        name: [line["raw_line"] for line in lines] for name, lines in by_file.items()
    }


@pytest.fixture(scope="module")
def latest_versions(tables):
    """Map each post id to (post, message_id) from its latest valid message."""

    class RawJsonNumber(str):
        """A JSON number preserved as its source text."""

    latest = {}
    for message in sorted(
        tables["topic_messages"], key=lambda message: message["message_id"]
    ):
        try:
            payload = json.loads(
                message["payload"] or "",
                parse_int=RawJsonNumber,
                parse_float=RawJsonNumber,
                parse_constant=int,
            )
        except ValueError:
            continue
        if isinstance(payload, dict) and re.fullmatch(
            "[0-9]{1,18}", str(payload.get("id"))
        ):
            target = (
                float(payload["target"])
                if type(payload.get("target")) is RawJsonNumber
                else None
            )
            strings = [payload.get(name) for name in ("date", "flag", "user", "text")]
            post = [
                int(payload["id"]),
                target,
                *(s if type(s) is str else None for s in strings),
            ]
            latest[post[0]] = dict(zip(LABELLED_COLUMNS, post)), message["message_id"]
    return latest


@parametrize_queries(deliveries.csv_load_report)
def test_load_report_counts_lines_by_first_matching_status(result, files):
    def classify_line(line):
        fields = parse_line(line)
        invalid_id = fields and not re.fullmatch("[0-9]{1,18}", fields[1])
        return [
            line in ("", HEADER),
            not fields,
            invalid_id,
            not typed_post(line),
            True,
        ].index(True)

    expected = [
        (name, len(lines), *(Counter(map(classify_line, lines))[n] for n in range(5)))
        for name, lines in files.items()
    ]
    assert_same_rows(result.collect(), expected)


@parametrize_queries(deliveries.infer_csv_types)
def test_infers_narrowest_type_per_field(result, files):
    patterns = {
        "bigint": "-?[0-9]{1,18}",
        "double": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
    }
    expected = []
    for name, lines in files.items():
        for position, field in enumerate(FIELD_COLUMNS):
            values = [r[position] for r in map(parse_line, lines) if r and r[position]]
            matching_types = [
                t
                for t in patterns
                if values and all(re.fullmatch(patterns[t], v) for v in values)
            ]
            expected.append((name, field, len(values), [*matching_types, "string"][0]))
    assert_same_rows(result.collect(), expected)


@parametrize_queries(sets.set_overlap)
def test_detects_leakage_between_datasets(result):
    assert sorted(result.collect()) == [(226, 0, 1, 1), (1031, 1, 0, 1)]


@parametrize_queries(sets.class_balance)
def test_class_balance_by_dataset(result, world):
    expected = []
    datasets = {
        "init": world.init,
        "test": world.test,
        "pool": world.labelled(world.pool),
    }
    for name, posts in datasets.items():
        counts = Counter(post["target"] for post in posts if post["target"] is not None)
        expected += [
            (name, target, n, n / counts.total()) for target, n in counts.items()
        ]
    assert_same_rows(result.collect(), expected)


@parametrize_queries(sets.label_coverage)
def test_label_coverage_by_author(result, world):
    keys = {(post["id"], post["user_name"]) for post in world.pool}
    expected = []
    for author, author_keys in group_by_key(keys, lambda key: key[1]).items():
        label_sets = [world.targets[key] & {0, 4} for key in author_keys]
        expected.append(
            (
                author,
                len(author_keys),
                *map(label_sets.count, ({0}, {4}, {0, 4}, set())),
            )
        )
    assert_same_rows(result.collect(), expected)


@parametrize_queries(sets.labelling_backlog)
def test_labelling_backlog_by_day(result, tables, world):
    arrivals_by_id = group_by_key(tables["pool_arrivals"], lambda row: row["id"])
    valid_labels = [row for row in tables["label_arrivals"] if row["target"] in (0, 4)]
    labels_by_key = group_by_key(
        valid_labels,
        lambda row: row["user_name"] is not None and (row["id"], row["user_name"]),
    )
    arrival_counts = Counter()
    wait_hours = defaultdict(list)
    for key in {
        (post["id"], post["user_name"])
        for post in world.pool
        if arrivals_by_id[post["id"]]
    }:
        arrived_at = min(row["arrived_at"] for row in arrivals_by_id[key[0]])
        arrival_counts[arrived_at.date()] += 1
        if labels_by_key[key]:
            labelled_at = max(
                arrived_at, min(row["arrived_at"] for row in labels_by_key[key])
            )
            wait_hours[labelled_at.date()].append(
                (labelled_at - arrived_at).total_seconds() / 3600
            )
    expected, n_pending = [], 0
    for day in sorted(arrival_counts.keys() | wait_hours.keys()):
        n_pending += arrival_counts[day] - len(wait_hours[day])
        mean_wait = np.mean(wait_hours[day]) if wait_hours[day] else None
        expected.append(
            (day, arrival_counts[day], len(wait_hours[day]), n_pending, mean_wait)
        )
    assert_same_rows(result.collect(), expected)


@parametrize_queries(sets.grow_training_set)
def test_appends_to_training_set_without_deduplication(result, world):
    posts_by_origin = {"init": world.init, "pool": world.labelled(world.pool)}
    expected = [
        (post["id"], post["target"], post["user_name"], post["text"], origin)
        for origin, posts in posts_by_origin.items()
        for post in posts
    ]
    assert_same_rows(result.collect(), expected)


@parametrize_queries(topic.upsert_test_index)
def test_upsert_applies_latest_message_per_post(result, world, latest_versions):
    expected = {post["id"]: (*post.values(), None, "kept") for post in world.test}
    for post_id, (post, message_id) in latest_versions.items():
        origin = "replaced" if post_id in expected else "inserted"
        expected[post_id] = (*post.values(), message_id, origin)
    assert_same_rows(result.collect(), expected.values())


@parametrize_queries(topic.audit_test_index)
def test_audit_reports_unsent_missing_and_stale_posts(result, world, latest_versions):
    stored = {post["id"]: post for post in world.test}
    expected = [
        (post_id, "unsent", None, None) for post_id in stored.keys() - latest_versions
    ]
    for post_id, (post, message_id) in latest_versions.items():
        if post_id not in stored:
            expected.append((post_id, "missing", None, message_id))
        elif changed_columns := [
            name for name in post if post[name] != stored[post_id][name]
        ]:
            expected.append((post_id, "stale", ",".join(changed_columns), message_id))
    assert {row[1] for row in expected} == {"unsent", "missing", "stale"}
    assert_same_rows(result.collect(), expected)


@parametrize_queries(text.lexicon_usage)
def test_lexicon_usage_counts_matches_in_replacement_order(result, tables, world):
    emoticons, slang_terms = (
        sorted(tuple(e.values()) for e in tables[n])
        for n in ("emoticons", "slang_terms")
    )
    last_id_by_term = {term: entry_id for entry_id, term, _ in slang_terms}
    hits = defaultdict(list)
    for post in world.pool:
        cleaned_text = strip_tags_and_urls(post["text"] or "")
        for entry_id, symbol, meaning in emoticons:
            hits["emoticon", entry_id].append(cleaned_text.count(symbol))
            cleaned_text = cleaned_text.replace(symbol, f"EMOJI{meaning}")
        slang_counts = Counter(
            last_id_by_term.get(word.upper()) for word in cleaned_text.split()
        )
        for entry_id, *_ in slang_terms:
            hits["slang", entry_id].append(slang_counts[entry_id])
    expected = [
        (*entry, sum(counts), sum(map(bool, counts))) for entry, counts in hits.items()
    ]
    assert_same_rows(result.collect(), expected)


@parametrize_queries(features.bucket_collisions)
def test_hash_collisions_by_bucket(result, world):
    counts = Counter(
        token for post in world.pool for token in world.tokens(post["text"])
    )
    by_bucket = group_by_key(sorted(counts), bucket)
    expected = []
    for bucket_id, weight in world.current_model.weights.items():
        tokens = by_bucket[bucket_id]
        top_token = max(tokens, key=counts.get, default=None)
        expected.append(
            (
                bucket_id,
                sum(map(counts.get, tokens)),
                len(tokens),
                top_token,
                counts[top_token],
                weight,
            )
        )
    assert_same_rows(result.collect(), expected)


@parametrize_queries(features.export_dense_features)
def test_dense_features(result, world):
    expected = [
        (
            post["id"],
            post["target"],
            np.float32([tfidf.get(n, 0) for n in range(1000)]).tolist(),
        )
        for post, tfidf in world.featurize(world.test)
    ]
    assert_same_rows(result.collect(), expected)


@parametrize_queries(scoring.accuracy_by_uncertainty)
def test_accuracy_by_uncertainty_bin(result, world):
    model, expected = world.current_model, []
    bins = group_by_key(
        filter_labelled(world.featurize(world.test)),
        lambda e: min(9, int(20 * model.uncertainty(e))),
    )
    for bin_id, examples in bins.items():
        n_correct = sum(
            (model.log_odds(e) > 0) == (e.post["target"] == 4) for e in examples
        )
        confidence = sum(1 - model.uncertainty(e) for e in examples) / len(examples)
        expected.append(
            (bin_id, len(examples), n_correct, n_correct / len(examples), confidence)
        )
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("per_pass", [1, scoring_operators.MODELS_PER_PASS])
def test_evaluation_and_comparison_are_independent_of_models_per_pass(
    spark, data_dir, world, monkeypatch, per_pass
):
    monkeypatch.setattr(scoring_operators, "MODELS_PER_PASS", per_pass)
    test = filter_labelled(world.featurize(world.test))
    pool = world.distinct_pool()
    metrics = []
    changes = []
    for model_id, model in world.models.items():
        counts = Counter((model.log_odds(e) > 0, e.post["target"] == 4) for e in test)
        confusion = [
            counts[pred, actual] for pred in (True, False) for actual in (True, False)
        ]
        metrics.append((model_id, len(test), *confusion, *model.metrics(test).values()))
    for (old_id, old), (new_id, new) in pairwise(world.models.items()):
        flips = Counter((old.log_odds(e) > 0, new.log_odds(e) > 0) for e in pool)
        shift = np.mean([abs(new.p_positive(e) - old.p_positive(e)) for e in pool])
        changes.append(
            (new_id, old_id, len(pool), flips[False, True], flips[True, False], shift)
        )
    assert_same_rows(scoring.evaluate_saved_models(spark, data_dir).collect(), metrics)
    assert_same_rows(scoring.prediction_changes(spark, data_dir).collect(), changes)
