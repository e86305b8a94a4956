"""Queries for training, tuning and comparing classifiers."""

from pyspark.sql import DataFrame, SparkSession

from labelloop.operators.features import fit_term_weights
from labelloop.operators.scoring import score_distinct
from labelloop.operators.selection import DEFAULT_BATCH_SIZE, flag_most_uncertain
from labelloop.operators.training import TrainingSet
from labelloop.operators.tuning import HIGHEST_LN_C, LOWEST_LN_C, Search
from labelloop.plans import experiments, models, serving
from labelloop.queries.deliveries import read_delivered_lines
from labelloop.queries.inputs import (
    load_featurized,
    featurize_init_and_test,
    load_featurizer,
    read_init_and_test,
    new_scratch_table,
)
from labelloop.queries.sets import attach_labels
from labelloop.runtime import run_in_parallel, create_small_dataframe
from labelloop.schemas import HAS_CLASS, METRICS
from labelloop.scratch import materialize, new_scratch_path
from labelloop.sources.lexicon import read_stop_words
from labelloop.sources.tables import read_table, read_texts

RANDOM_TRIALS = 8
ADAPTIVE_WAVES = 3
TRIALS_PER_WAVE = 4


def _to_result_row(result: models.EvaluationResult, **extra_fields: object) -> dict:
    return result.to_row() | {"n_train": result.fit.n_rows} | extra_fields


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the initial set and return each hash bucket's weight; bucket -1 is the intercept."""
    init = load_featurized(spark, data_dir, "init_posts", "target")
    fit, term_stats = run_in_parallel(
        spark,
        lambda: TrainingSet(init).fit(),
        lambda: fit_term_weights(
            init.rows.filter(HAS_CLASS), init.weights.buckets
        ).weights,
    )
    row_counts = [term_stats.n_rows, *term_stats.df.tolist()]
    weights = [fit.model.intercept, *fit.model.weights.tolist()]
    rows = [
        {"bucket": bucket, "n_rows": n, "weight": weight}
        for bucket, (n, weight) in enumerate(zip(row_counts, weights), -1)
    ]
    return create_small_dataframe(
        spark, rows, "bucket int, n_rows bigint, weight double"
    )


def fit_and_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the initial set, score the pool and flag the posts to label next as ``selected``."""
    featurizer = load_featurizer(spark, data_dir)
    init_posts = read_texts(spark, data_dir, "init_posts")
    pool_posts = read_texts(spark, data_dir, "pool_posts")
    fit, pool = run_in_parallel(
        spark,
        lambda: TrainingSet(featurizer.featurize(init_posts, "target")).fit(),
        lambda: featurizer.featurize(pool_posts, "id", "user_name"),
    )
    scored = score_distinct(pool, fit.model).drop("prediction")
    return flag_most_uncertain(scored, DEFAULT_BATCH_SIZE)


def fit_on_all_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a model trained on all available labels as the baseline for active learning."""
    init, test = read_init_and_test(spark, data_dir)
    labelled = init.unionByName(attach_labels(spark, data_dir))
    train_set, test_set = models.featurize_sets(
        load_featurizer(spark, data_dir), labelled, test
    )
    result = models.evaluate_fit(TrainingSet(train_set).fit(), test_set)
    schema = f"n_train bigint, n_test bigint, objective double, {METRICS}"
    return create_small_dataframe(spark, [_to_result_row(result)], schema)


def classify_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid delivered line's sentiment with a saved model trained on all labels."""
    model_dir = new_scratch_path(spark, "classifier")
    labelled = read_texts(spark, data_dir, "init_posts").unionByName(
        attach_labels(spark, data_dir)
    )
    lines, _ = run_in_parallel(
        spark,
        lambda: read_delivered_lines(spark, data_dir),
        lambda: serving.train_scorer(labelled, load_featurizer(spark, data_dir)).save(
            spark, model_dir
        ),
    )
    predictions = serving.classify(
        lines,
        model_dir,
        new_scratch_table(spark, "predictions"),
        new_scratch_table(spark, "quarantine"),
    )
    # The files lack the archive's line ids. Join on raw_line, as identical lines score the same.
    line_predictions = materialize(
        predictions.drop("file_name").distinct(), "line-predictions"
    )
    archive = read_table(spark, data_dir, "corpus_lines")
    return (
        archive.select("line_id", "raw_line")
        .join(line_predictions, "raw_line")
        .drop("raw_line")
    )


def train_initial_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, refit, evaluate and log the initial model for active learning."""
    init, test = featurize_init_and_test(spark, data_dir)
    search = models.random_search(init)
    result = models.evaluate_fit(search.refit_best(), test)
    models.ModelLog(spark, new_scratch_path(spark, "initial-model")).publish(
        "initial", result
    )
    return create_small_dataframe(
        spark,
        [_to_result_row(result, n_validation=search.best.validation.n_test)],
        f"c double, n_validation bigint, n_new_samples bigint, n_test bigint, {METRICS}",
    )


def _save_best_model(spark: SparkSession, search: Search) -> DataFrame:
    """Refit and save the best model from a search, and return the trial results."""
    model_rows = [search.refit_best().to_row()]
    schema = "c double, n_new_samples bigint, intercept double, weights array<double>"
    new_scratch_table(spark, "best-model").replace(
        create_small_dataframe(spark, model_rows, schema)
    )
    return search.report()


def search_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune regularisation strength with eight random trials, then refit the best on all rows."""
    init = load_featurized(spark, data_dir, "init_posts", "id", "target")
    return _save_best_model(spark, models.random_search(init, RANDOM_TRIALS))


def adaptive_regularization_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimise validation loss with adaptive waves of parallel trials, then refit the best."""
    init = load_featurized(spark, data_dir, "init_posts", "id", "target")
    trials = _save_best_model(
        spark, models.adaptive_search(init, ADAPTIVE_WAVES, TRIALS_PER_WAVE)
    )
    return trials.selectExpr(f"int(ceil(trial_no / {TRIALS_PER_WAVE})) AS wave_no", "*")


def regularization_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test loss over the full search range of regularisation strengths."""
    init, test = featurize_init_and_test(spark, data_dir)
    path = experiments.compute_regularization_path(
        init, test, range(LOWEST_LN_C, HIGHEST_LN_C + 1)
    )
    rows = [
        _to_result_row(point.result, ln_c=point.ln_c, train_loss=point.train_loss)
        for point in path
    ]
    return create_small_dataframe(
        spark,
        rows,
        "ln_c int, n_train bigint, objective double, train_loss double, acc double, loss double",
    )


def compare_feature_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model metrics with stop word removal, shared term weights or more hash buckets."""
    results = experiments.compare_featurizers(
        *read_init_and_test(spark, data_dir),
        load_featurizer(spark, data_dir),
        read_stop_words(spark, data_dir),
    )
    return create_small_dataframe(
        spark,
        [_to_result_row(result, setting=name) for name, result in results.items()],
        "setting string, n_train bigint, objective double, acc double, loss double",
    )
