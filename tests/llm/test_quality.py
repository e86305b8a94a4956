import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from labelloop.llm.decision_lists import Condition, Rule, learn_rules
from labelloop.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from labelloop.llm.queries import quality_verdicts
from tests.helpers import assert_same_rows, make_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, assert_jvm_only, documents, prose

LABELS_SCHEMA = "doc_id long, quality int"


def base_statistics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_statistics_match_brute_force(spark):
    rows = EDGE_CASE_ROWS + [
        (1, "a b c d e x a b c d e " + prose(1, 39)),
        (2, "a b c d e x a b c d e " + prose(2, 38)),
        (3, "same\n \n \nsame\nsame\r\n<#> 5% & $|*\n"),
        (4, prose(4, 9)),
        (5, prose(5, 10)),
        (6, "a a a a a a"),
    ]
    quality_df = evaluate_quality(documents(spark, rows), [])
    expected = [(i, *base_statistics(text)) for i, text in rows]
    assert_same_rows(
        quality_df.collect(), [(*row, not row[-1], None) for row in expected]
    )
    assert_jvm_only(quality_df)


def test_learn_rules_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(1)

    def generate_samples(n):
        features = {name: rng.random(n) for name in "abcd"}
        return features, (features["a"] > 0.7) & (features["b"] <= 0.4) | (
            features["c"] > 0.93
        )

    train_features, train_labels = generate_samples(4000)
    rules = learn_rules(train_features, train_labels ^ (rng.random(4000) < 0.02))
    test_features, test_labels = generate_samples(4000)
    predictions = np.any([rule.holds(test_features) for rule in rules], axis=0)
    assert (predictions == test_labels).mean() > 0.985
    assert {frozenset(c.statistic for c in rule.conditions) for rule in rules[:2]} == {
        frozenset("ab"),
        frozenset("c"),
    }


def test_learned_rules_generalise_to_unlabelled_documents(spark):
    styles = [str, str.upper, lambda text: text.replace(" ", " | ")]
    rows = [(i, styles[i % 3](prose(i, 30 + i))) for i in range(90)]
    # Uppercase text is labelled low quality and pipe-separated text high quality.
    # The trailing labels are null, conflicting or unmatched.
    labels = [(i, int(i % 3 != 1)) for i in range(45)] + [
        (50, None),
        (51, 0),
        (51, 1),
        (None, 0),
    ]
    docs_df = documents(spark, rows + rows[:5])
    rules = learn_quality_rules(docs_df, make_dataframe(spark, labels, LABELS_SCHEMA))
    filtered_df = drop_low_quality(docs_df, rules)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        i for i, _ in rows + rows[:5] if i % 3 != 1
    )
    assert_jvm_only(filtered_df)


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition(name, ">", 0.5),))
        for name in ("symbols_per_word", "capital_share")
    ]
    rows = [
        (1, prose(1, 20).upper().replace(" ", "# ")),
        (2, prose(2, 20).upper()),
        (3, prose(3, 20)),
    ]
    result = evaluate_quality(documents(spark, rows), rules).orderBy("doc_id").collect()
    assert [row.rule for row in result] == [
        "symbols_per_word > 0.5",
        "capital_share > 0.5",
        None,
    ]


def test_empty_inputs_return_no_rules_or_rows(spark):
    assert (
        learn_quality_rules(
            documents(spark, EDGE_CASE_ROWS), make_dataframe(spark, [], LABELS_SCHEMA)
        )
        == []
    )
    assert (
        learn_quality_rules(
            documents(spark, []), make_dataframe(spark, [(1, 0)], LABELS_SCHEMA)
        )
        == []
    )
    assert evaluate_quality(documents(spark, []), []).collect() == []


def test_query_predictions_match_labels(spark, sample_dir):
    dataset_dir = sample_dir.parent / "sf0.01"
    results_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, str(dataset_dir)).collect()
    }
    labels = pq.read_table(dataset_dir / "labels.parquet").to_pylist()
    labelled_results = [
        (results_by_id[row["doc_id"]], row["quality"]) for row in labels
    ]
    assert (
        np.mean(
            [
                row.kept == quality
                for row, quality in labelled_results
                if not row.base_failed
            ]
        )
        > 0.98
    )
