"""Tests for side outputs: tables that queries write in addition to the returned DataFrame."""

from collections import Counter

import pytest

from labelloop.operators.scoring import Scorer
from labelloop.plans.models import ModelLog
from labelloop.queries import deliveries, features, training
from labelloop.queries.inputs import load_featurizer
from labelloop.schemas import LABELLED_COLUMNS
from tests.brute_force import (
    Model,
    bucket,
    fit_exact_model,
    parse_line,
    typed_post,
    filter_labelled,
)
from tests.helpers import assert_same_rows
from tests.made_up import HEADER


@pytest.mark.parametrize(
    ("query", "accepts"),
    [
        (deliveries.read_posts_csv, typed_post),
        (deliveries.csv_load_report, typed_post),
        (deliveries.publish_posts, typed_post),
        (deliveries.ingest_pool, parse_line),
        (deliveries.export_search_corpus, parse_line),
    ],
)
def test_invalid_lines_are_quarantined(
    spark, data_dir, tables, side_outputs, query, accepts
):
    query(spark, data_dir)
    expected = [
        (line["file_name"], line["raw_line"])
        for line in tables["corpus_lines"]
        if line["raw_line"] not in ("", HEADER) and not accepts(line["raw_line"])
    ]
    quarantined_df = spark.read.parquet(*side_outputs("quarantine"))
    assert_same_rows(quarantined_df.select("file_name", "raw_line").collect(), expected)


def test_feature_table_includes_all_rows_and_stages(spark, data_dir, world, tmp_path):
    expected = []
    for post, tfidf in world.featurize(world.pool):
        tokens, buckets = world.tokens(post["text"]), sorted(tfidf)
        counts = Counter(map(bucket, tokens))
        stages = (
            None if post["text"] is None else world.clean(post["text"]),
            tokens,
            [token for token in tokens if token not in world.stop_words],
            buckets,
            [counts[bucket_id] for bucket_id in buckets],
            [tfidf[bucket_id] for bucket_id in buckets],
        )
        expected.append((*post.values(), *stages))
    features.featurize_posts(spark, data_dir, str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)).collect(), expected)
    assert_same_rows(
        features.build_feature_table(spark, data_dir, str(tmp_path)).collect(), expected
    )


@pytest.mark.parametrize(
    "query", [training.search_regularization, training.adaptive_regularization_search]
)
def test_hyperparameter_search_refits_best_model_on_all_rows(
    spark, data_dir, world, side_outputs, query
):
    best = query(spark, data_dir).filter("is_best").first()
    (stored,) = spark.read.parquet(*side_outputs("best-model")).collect()
    init = world.featurize(world.init)
    assert (stored.c, stored.n_new_samples) == (best.c, len(filter_labelled(init)))
    objective = Model(stored.intercept, dict(enumerate(stored.weights))).objective(
        init, best.c
    )
    assert objective == pytest.approx(
        fit_exact_model(init, best.c).objective(init, best.c), rel=1e-5
    )


def test_initial_model_and_metrics_are_logged(spark, data_dir, side_outputs):
    columns = ["n_new_samples", "acc", "f1_neg", "f1_pos", "loss"]
    returned_metrics = (
        training.train_initial_model(spark, data_dir).select(columns).collect()
    )
    log = ModelLog(spark, *side_outputs("initial-model"))
    assert log.metrics.read().select(columns).collect() == returned_metrics
    assert log.read().select(columns).collect() == returned_metrics


def test_classify_delivery_uses_saved_model(
    spark, data_dir, tables, world, side_outputs
):
    rows = training.classify_delivery(spark, data_dir).collect()
    valid = {
        line["line_id"]: dict(zip(LABELLED_COLUMNS, post))
        for line in tables["corpus_lines"]
        if (post := typed_post(line["raw_line"]))
    }
    assert_same_rows(
        [r[:3] for r in rows], [(n, p["id"], p["target"]) for n, p in valid.items()]
    )
    labelled = world.init + world.labelled(world.pool)
    reference_model = fit_exact_model(world.featurize(labelled), 0.01)
    expected = map(
        reference_model.p_positive, world.featurize(list(valid.values()), labelled)
    )
    assert {r.line_id: r.p_positive for r in rows} == pytest.approx(
        dict(zip(valid, expected)), abs=5e-3
    )
    assert all(row.prediction == 4 * (row.p_positive > 0.5) for row in rows)
    assert spark.read.parquet(*side_outputs("predictions")).count() == len(valid)
    saved_scorer = Scorer.load(spark, *side_outputs("classifier"))
    assert (
        saved_scorer.featurizer.fingerprint
        == load_featurizer(spark, data_dir).fingerprint
    )
