"""Reports on the metrics recorded by learning runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from labelloop.operators.versions import latest_per_key

CURVE_POINTS = 11
TARGET_ACCURACY = 0.75


def learning_curve(
    metrics_history: DataFrame, n_points: int = CURVE_POINTS
) -> DataFrame:
    """Return the best recorded accuracy and F1 scores at each of the smallest training sizes."""
    max_metrics = [
        F.max(metric).alias(f"max_{metric}") for metric in ("acc", "f1_neg", "f1_pos")
    ]
    by_size = (
        metrics_history.filter("n_new_samples IS NOT NULL")
        .groupBy("n_new_samples")
        .agg(*max_metrics)
    )
    return by_size.orderBy("n_new_samples").limit(n_points)


def compare_runs(
    metrics_history: DataFrame, target_accuracy: float = TARGET_ACCURACY
) -> DataFrame:
    """Report each run's best accuracy and the additional labels it needed to reach the target."""
    valid_metrics = metrics_history.filter("n_new_samples IS NOT NULL")
    latest_metrics = latest_per_key(
        valid_metrics, ["run_id", "n_new_samples"], "write_id"
    )
    size, acc = col("n_new_samples"), col("acc")
    return latest_metrics.groupBy("run_id").agg(
        count("*").alias("n_rounds"),
        F.min(size).alias("first_size"),
        F.max(acc).alias("best_acc"),
        min_by(size, when(acc.isNotNull(), struct(-acc, size))).alias("size_at_best"),
        (F.min(when(acc >= target_accuracy, size)) - F.min(size)).alias(
            "labels_to_target"
        ),
    )
