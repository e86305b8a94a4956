"""Experiments that compare model quality across hyperparameters, features and strategies."""

import math
from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from labelloop.operators.evaluation import evaluate
from labelloop.operators.features import Featurized, Featurizer
from labelloop.operators.selection import SamplingStrategy
from labelloop.operators.training import DEFAULT_C, TrainingSet
from labelloop.plans.active_learning import (
    ActiveLearner,
    LearningSets,
    Settings,
    initial_result,
)
from labelloop.plans.models import EvaluationResult, evaluate_fit, featurize_sets
from labelloop.runtime import run_in_parallel

WIDE_BUCKETS = 2**18


class PathPoint(NamedTuple):
    """Training loss and evaluation result at one regularisation strength."""

    ln_c: float
    train_loss: float
    result: EvaluationResult


def compute_regularization_path(
    init: Featurized, test: Featurized, ln_c_values: Iterable[float]
) -> list[PathPoint]:
    """Compute training loss and test metrics for each ``ln c``. A gap indicates overfitting."""
    training_set = TrainingSet(init)

    def fit_and_evaluate(ln_c: float) -> PathPoint:
        fit = training_set.fit(math.exp(ln_c))
        return PathPoint(ln_c, evaluate(init, fit.model).loss, evaluate_fit(fit, test))

    return run_in_parallel(
        init.rows.sparkSession,
        *(partial(fit_and_evaluate, ln_c) for ln_c in ln_c_values),
    )


def compare_featurizers(
    init_posts: DataFrame,
    test_posts: DataFrame,
    baseline: Featurizer,
    stop_words: Collection[str],
    c: float = DEFAULT_C,
) -> dict[str, EvaluationResult]:
    """Evaluate the baseline featurizer (``base``) and variants that each change one setting.

    ``no_stop_words`` removes stop words, ``train_idf`` applies the training set's IDF weights to
    the test set, and ``wide`` uses enough buckets to make hash collisions rare.
    """

    def evaluate_variant(
        name: str, featurizer: Featurizer
    ) -> dict[str, EvaluationResult]:
        init, test = featurize_sets(featurizer, init_posts, test_posts)
        return {name: evaluate_fit(TrainingSet(init).fit(c), test)}

    def evaluate_idf_variants() -> dict[str, EvaluationResult]:
        init, test = featurize_sets(baseline, init_posts, test_posts)
        fit = TrainingSet(init).fit(c)
        return {
            "base": evaluate_fit(fit, test),
            "train_idf": evaluate_fit(fit, test.weighted_by(init.weights)),
        }

    idf_results, stop_word_results, wide_results = run_in_parallel(
        init_posts.sparkSession,
        evaluate_idf_variants,
        partial(
            evaluate_variant,
            "no_stop_words",
            replace(baseline, ignored_words=stop_words),
        ),
        partial(evaluate_variant, "wide", replace(baseline, buckets=WIDE_BUCKETS)),
    )
    return idf_results | stop_word_results | wide_results


def compare_strategies(
    datasets: LearningSets,
    labels: DataFrame,
    folder: str,
    settings: Settings,
    strategies: Mapping[str, SamplingStrategy],
) -> DataFrame:
    """Run each sampling strategy from the same initial model and union the run histories."""
    baseline_result = initial_result(datasets, settings)

    def run_strategy(name: str) -> DataFrame:
        run_settings = replace(settings, strategy=strategies[name])
        history = ActiveLearner(datasets, labels, f"{folder}/{name}", run_settings).run(
            baseline_result
        )
        return history.withColumn("strategy", lit(name))

    histories = run_in_parallel(
        labels.sparkSession, *(partial(run_strategy, name) for name in strategies)
    )
    return reduce(DataFrame.unionByName, histories)
