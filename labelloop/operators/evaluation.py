"""Accuracy, F1 and log loss. Only rows whose target is one of the two classes are evaluated.

Metrics are derived from additive counts that support retraction, so a stream can update them
incrementally without rescanning the test set.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, explode, expr, lit, map_from_arrays

from labelloop.operators.features import Featurized
from labelloop.operators.scoring import LinearModel, score, with_scores
from labelloop.runtime import create_small_dataframe
from labelloop.schemas import HAS_CLASS, NEGATIVE, POSITIVE

PROBABILITY_CLIP = 1e-15
REPORT_COLUMNS = ("n_test", "tp", "fp", "fn", "tn", "acc", "f1_neg", "f1_pos", "loss")

# Decimal sums are exact, so the loss doesn't depend on the order of rows or batches.
_LOSS_SUM_TYPE = "decimal(38, 18)"
METRIC_COUNTS_SCHEMA = (
    f"tp bigint, fp bigint, fn bigint, tn bigint, loss_sum {_LOSS_SUM_TYPE}"
)

# The (target, prediction) pair for each cell of the confusion matrix.
_CONFUSION_CELLS = {
    "tp": (POSITIVE, POSITIVE),
    "fp": (NEGATIVE, POSITIVE),
    "fn": (POSITIVE, NEGATIVE),
    "tn": (NEGATIVE, NEGATIVE),
}


class Metrics(NamedTuple):
    """Metrics for one model on one dataset. Without test rows, ``acc`` and ``loss`` are None."""

    n_test: int
    acc: float | None
    f1_neg: float
    f1_pos: float
    loss: float | None


def compute_metric_counts(scored: DataFrame, *keep: str, sign: str = "1") -> DataFrame:
    """Compute each scored row's ``METRIC_COUNTS_SCHEMA`` deltas; a ``sign`` of -1 retracts them."""
    cells = [
        f"IF(target = {target} AND prediction = {prediction}, {sign}, 0L) AS {cell}"
        for cell, (target, prediction) in _CONFUSION_CELLS.items()
    ]
    p_true = f"IF(target = {POSITIVE}, p_positive, 1 - p_positive)"
    loss = f"-ln(least(greatest({p_true}, {PROBABILITY_CLIP}), 1 - {PROBABILITY_CLIP}))"
    return scored.filter(HAS_CLASS).selectExpr(
        *keep, *cells, f"CAST({sign} * {loss} AS {_LOSS_SUM_TYPE}) AS loss_sum"
    )


def aggregate_metrics(metric_counts: DataFrame, *group_by: str) -> DataFrame:
    """Sum metric counts, per group or overall, and derive the ``REPORT_COLUMNS`` from them."""
    sums = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in (*_CONFUSION_CELLS, "loss_sum")
    ]
    return (
        metric_counts.groupBy(*group_by)
        .agg(*sums)
        .selectExpr("*", "tp + fp + fn + tn AS n_test")
        .selectExpr(
            "*",
            "try_divide(tp + tn, n_test) AS acc",
            "coalesce(try_divide(2 * tn, 2 * tn + fp + fn), 0) AS f1_neg",
            "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1_pos",
            "try_divide(CAST(loss_sum AS double), n_test) AS loss",
        )
    )


def evaluate(test: Featurized, model: LinearModel) -> Metrics:
    """Evaluate one model on the test set."""
    return Metrics(
        *aggregate_metrics(compute_metric_counts(score(test, model)))
        .select(*Metrics._fields)
        .first()
    )


def evaluate_models(test: Featurized, models: Mapping[int, LinearModel]) -> DataFrame:
    """Compute the ``REPORT_COLUMNS`` for each ``model_id`` in a single pass over the test set."""
    model_ids = create_small_dataframe(
        test.rows.sparkSession, [{"model_id": i} for i in models], "model_id bigint"
    )
    log_odds_by_model = map_from_arrays(
        lit(list(models)).cast("array<bigint>"),
        array(*(model.log_odds(test.weights) for model in models.values())).cast(
            "array<double>"
        ),
    )
    scored = with_scores(
        test.rows.select(
            "target", explode(log_odds_by_model).alias("model_id", "log_odds")
        )
    )
    # Union with the model ids so that every model is reported even when the test set is empty.
    metric_counts = compute_metric_counts(scored, "model_id").unionByName(
        model_ids, allowMissingColumns=True
    )
    return aggregate_metrics(metric_counts, "model_id").select(
        "model_id", *REPORT_COLUMNS
    )


def accuracy_by_uncertainty(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute accuracy and mean confidence per equal-width uncertainty bin; 0 is most confident."""
    bin_index = expr(
        f"int(least({n_bins - 1}, floor({2 * n_bins} * uncertainty))) AS band"
    )
    return (
        scored.filter(HAS_CLASS)
        .groupBy(bin_index)
        .agg(
            count("*").alias("n_posts"),
            expr("count_if(prediction = target) AS n_correct"),
            expr("count_if(prediction = target) / count(*) AS acc"),
            expr("avg(1 - uncertainty) AS mean_confidence"),
        )
    )
