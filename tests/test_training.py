"""Tests for model training and hyperparameter search, validated against the exact optimum."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from labelloop import runtime
from labelloop.operators.features import (
    Featurized,
    Featurizer,
    fit_term_weights,
    with_vector_field,
)
from labelloop.operators.training import TrainingSet
from labelloop.queries import training
from labelloop.queries.inputs import load_featurized
from labelloop.sources.journal import VectorJournal
from tests.brute_force import Model, ReferencePipeline, fit_exact_model, filter_labelled
from tests.helpers import (
    assert_near_optimum,
    make_dataframe,
    make_posts,
    get_physical_plan,
    parametrize_queries,
)


@pytest.fixture(scope="module")
def init(world):
    return world.featurize(world.init)


@pytest.fixture(scope="module")
def held_out(world):
    return world.featurize(world.test)


@parametrize_queries(training.fit_classifier)
def test_fitted_weights_minimize_objective(result, init):
    rows = result.collect()
    weights = {row.bucket: row.weight for row in rows}
    assert sorted(weights) == list(range(-1, 1000))
    fitted_model = Model(weights.pop(-1), weights)
    min_objective = fit_exact_model(init, 0.01).objective(init, 0.01)
    assert fitted_model.objective(init, 0.01) == pytest.approx(min_objective, rel=1e-5)
    bucket_counts = Counter(
        bucket
        for example in filter_labelled(init)
        for bucket in [-1, *example.features]
    )
    assert {row.bucket: row.n_rows for row in rows if row.n_rows} == bucket_counts


def test_training_set_requires_both_classes(spark):
    posts_df = make_dataframe(
        spark, [(4.0, "good"), (2.0, "so so")], "target double, text string"
    )
    with pytest.raises(ValueError, match="0 negative and 1 positive"):
        TrainingSet(Featurizer().featurize(posts_df, "target"))


def test_union_with_small_table_preserves_training_parallelism(spark, solver_tasks):
    n_cores = spark.sparkContext.defaultParallelism
    small_set = Featurizer().featurize(
        make_posts(spark, 2 * n_cores, n_cores), "target"
    )
    large_counts_df = Featurizer().count_terms(
        make_posts(spark, 20_000 * n_cores, n_cores)
    )
    TrainingSet(
        small_set, Featurized(large_counts_df, small_set.weights).features()
    ).fit()
    assert max(solver_tasks[0]) == 20_000


def test_training_caps_rows_per_task_for_underpartitioned_input(
    spark, solver_tasks, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_TASK_ROWS", 15_000)
    n_rows = 30_000 * spark.sparkContext.defaultParallelism
    TrainingSet(
        fit_term_weights(Featurizer().count_terms(make_posts(spark, n_rows, 1)), 1000)
    ).fit()
    assert sum(solver_tasks[0]) == n_rows and max(solver_tasks[0]) == 15_000


def test_vector_journal_read_caps_rows_per_task_without_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_TASK_ROWS", 15_000)
    n_rows = 45_000 * spark.sparkContext.defaultParallelism
    journal = VectorJournal(
        spark, str(tmp_path / "50% a+b"), with_vector_field("id bigint", "counts")
    )
    assert journal.read_spread(n_rows).isEmpty()
    journal.add("all", Featurizer().count_terms(make_posts(spark, n_rows, 1)))
    vectors_df = journal.read_spread(n_rows)
    assert "Exchange" not in get_physical_plan(vectors_df)
    assert {
        n for _, n in vectors_df.groupBy(spark_partition_id()).count().collect()
    } == {15_000}
    assert vectors_df.count() == vectors_df.select("id").distinct().count() == n_rows


def test_pool_scores_match_exact_model(spark, data_dir, world, init, monkeypatch):
    monkeypatch.setattr(training, "DEFAULT_BATCH_SIZE", 40)
    rows = training.fit_and_select(spark, data_dir).collect()
    exact_model = fit_exact_model(init, 0.01)
    expected = {
        example.post["id"]: exact_model.p_positive(example)
        for example in world.distinct_pool()
    }
    assert {row.id: row.p_positive for row in rows} == pytest.approx(expected, abs=2e-3)
    ranked_rows = sorted(rows, key=lambda row: (-row.uncertainty, row.id))
    assert [row.selected for row in ranked_rows] == [
        n < 40 for n in range(len(expected))
    ]


@parametrize_queries(training.fit_on_all_labels)
def test_fit_on_all_labels_is_near_optimum(result, world, held_out):
    (row,) = result.collect()
    examples = world.featurize(world.init + world.labelled(world.pool))
    assert (row.n_train, row.n_test) == (
        len(filter_labelled(examples)),
        len(filter_labelled(held_out)),
    )
    assert_near_optimum(row, examples, held_out)
    assert row.acc > 0.7


@parametrize_queries(training.train_initial_model)
def test_initial_model_is_refitted_on_all_rows(result, init, held_out):
    (row,) = result.collect()
    n_labelled = len(filter_labelled(init))
    assert (row.n_new_samples, row.n_validation) == (
        n_labelled,
        math.ceil(n_labelled / 10),
    )
    assert_near_optimum(row, init, held_out, row.c)


@parametrize_queries(training.regularization_curve)
def test_regularization_curve_matches_exact_models(result, init, held_out):
    rows = result.collect()
    assert [row.ln_c for row in rows] == list(range(-6, 2))
    for row in rows:
        exact_model = assert_near_optimum(row, init, held_out, math.exp(row.ln_c))
        assert row.train_loss == pytest.approx(
            exact_model.metrics(init)["loss"], abs=1e-3
        )


def test_fit_converges_on_nearly_separable_data(spark, sample_dir, sample_tables):
    """Active buckets far outnumber the 100 posts, so weak regularization barely constrains the fit."""
    fit = TrainingSet(
        load_featurized(spark, str(sample_dir), "init_posts", "target")
    ).fit(math.e)
    examples = ReferencePipeline(sample_tables).featurize(sample_tables["init_posts"])
    min_objective = fit_exact_model(examples, math.e).objective(examples, math.e)
    assert fit.objective == pytest.approx(min_objective, rel=1e-5)


def test_fit_converges_on_large_dataset(spark, world):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(300)]
    posts = [
        {
            "target": target,
            "text": " ".join(rng.choices(words[: 200 + 25 * int(target)], k=6)),
        }
        for target in [0.0, 4.0] * 5500
    ]
    posts_df = make_dataframe(
        spark, [tuple(post.values()) for post in posts], "target double, text string"
    )
    fit = TrainingSet(Featurizer().featurize(posts_df, "target")).fit()
    examples = world.featurize(posts)
    assert fit.objective == pytest.approx(
        fit_exact_model(examples, 0.01).objective(examples, 0.01), rel=1e-6
    )


@parametrize_queries(training.compare_feature_settings)
def test_each_feature_setting_varies_one_parameter(result, world, init, held_out):
    def featurize_splits(**overrides):
        return world.featurize(world.init, **overrides), world.featurize(
            world.test, **overrides
        )

    expected = {
        "base": (init, held_out),
        "train_idf": (init, world.featurize(world.test, weighted_by=world.init)),
        "no_stop_words": featurize_splits(ignored=world.stop_words),
        "wide": featurize_splits(buckets=2**18),
    }
    rows = result.collect()
    assert {row.setting for row in rows} == set(expected)
    for row in rows:
        assert_near_optimum(row, *expected[row.setting])


def test_random_search_is_reproducible_and_selects_lowest_loss(spark, data_dir, init):
    rows, rerun_rows = (
        training.search_regularization(spark, data_dir).collect() for _ in range(2)
    )
    assert [row.c for row in rows] == [row.c for row in rerun_rows]
    assert [row.loss for row in rows] == pytest.approx([row.loss for row in rerun_rows])
    assert len({row.c for row in rows if -6 <= math.log(row.c) <= 1}) == 8
    assert {row.n_train + row.n_validation for row in rows} == {
        len(filter_labelled(init))
    }
    assert [row for row in rows if row.is_best] == [min(rows, key=lambda row: row.loss)]
    train_losses = [row.train_loss for row in sorted(rows, key=lambda row: row.c)]
    assert [math.log(2), *train_losses] == sorted(
        [math.log(2), *train_losses], reverse=True
    )


@parametrize_queries(training.adaptive_regularization_search)
def test_adaptive_search_narrows_range_around_best_trial(result):
    rows = result.collect()
    assert Counter(row.wave_no for row in rows) == {1: 4, 2: 4, 3: 4}
    for row in rows[4:]:
        previous_trials = [trial for trial in rows if trial.wave_no < row.wave_no]
        low, high = sorted(
            [row.c, min(previous_trials, key=lambda trial: trial.loss).c]
        )
        assert not [trial for trial in previous_trials if low < trial.c < high]
    assert [row for row in rows if row.is_best] == [min(rows, key=lambda row: row.loss)]
