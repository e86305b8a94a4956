"""Fit an L2-regularised logistic regression with MLlib."""

from dataclasses import dataclass
from functools import reduce
from typing import Any, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from labelloop.operators.features import Featurized
from labelloop.operators.scoring import LinearModel
from labelloop.runtime import choose_partition_count
from labelloop.schemas import HAS_CLASS, NEGATIVE, POSITIVE

DEFAULT_C = 0.01
MAX_ITERATIONS = 1000
MIN_TOLERANCE = 1e-6


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its ``c``, training set size and final objective value."""

    model: LinearModel
    c: float
    n_rows: int
    objective: float

    def to_row(self) -> dict[str, Any]:
        """Serialize the result to table columns; ``n_new_samples`` is the full training size."""
        summary = {
            "c": self.c,
            "n_new_samples": self.n_rows,
            "objective": self.objective,
        }
        return summary | self.model.to_row()


@dataclass(frozen=True)
class ClassCounts:
    """The number of training rows of each class."""

    negative: int
    positive: int

    @staticmethod
    def aggregates() -> list[Column]:
        """Return a count expression for each class, aliased to the matching field name."""
        labels = {"negative": NEGATIVE, "positive": POSITIVE}
        return [
            count_if(col("target") == label).alias(name)
            for name, label in labels.items()
        ]

    @classmethod
    def of(cls, *tables: DataFrame) -> Self:
        """Count the rows of each class across the given tables."""
        targets = reduce(DataFrame.union, [table.select("target") for table in tables])
        return cls(*targets.agg(*cls.aggregates()).first())

    @property
    def total(self) -> int:
        """The total row count across both classes."""
        return self.negative + self.positive

    def __add__(self, other: Self) -> Self:
        return type(self)(
            self.negative + other.negative, self.positive + other.positive
        )


class TrainingSet:
    """Positive and negative rows from ``labelled`` and ``extra_tables`` in the same feature space.

    Pass precomputed class ``counts`` to save a pass over the data.
    """

    def __init__(
        self,
        labelled: Featurized,
        *extra_tables: DataFrame,
        counts: ClassCounts | None = None,
    ):
        tables = [
            table.select("target", "features")
            for table in (labelled.features(), *extra_tables)
        ]
        rows = reduce(DataFrame.union, tables)
        examples = rows.filter(HAS_CLASS).selectExpr(
            f"CAST(target = {POSITIVE} AS double) AS label", "features"
        )
        counts = counts or ClassCounts.of(labelled.rows, *extra_tables)
        if not (counts.negative and counts.positive):
            raise ValueError(
                "training needs rows of both classes, but there are "
                f"{counts.negative} negative and {counts.positive} positive ones"
            )
        self.size = counts.total
        self._examples = _partition_for_training(examples, self.size)
        self._buckets = labelled.weights.buckets

    def fit(self, c: float = DEFAULT_C) -> FitResult:
        """Fit the model by minimising ``0.5 * ||w||^2 + c * sum(log_loss)``.

        MLlib minimises the mean loss plus a penalty, which equals this objective divided by
        ``c * size``.
        """
        if c <= 0:
            raise ValueError(f"c must be positive, not {c}")
        scale = c * self.size
        fitted = LogisticRegression(
            family="binomial",
            regParam=1 / scale,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=_solver_tolerance(self._buckets, c),
        ).fit(self._examples)
        model = LinearModel(fitted.intercept, fitted.coefficients.toArray())
        return FitResult(
            model, c, self.size, scale * fitted.summary.objectiveHistory[-1]
        )


def _partition_for_training(examples: DataFrame, n_rows: int) -> DataFrame:
    """Adjust the partition count to the size of the training set.

    Every solver iteration runs a job over all partitions, so small datasets are coalesced. A
    dataset that uses all cores keeps its evenly sized input splits: coalescing by count would
    merge large splits together, creating stragglers in every iteration. The data is shuffled only
    when its partitions are far too large.
    """
    spark = examples.sparkSession
    n_partitions = choose_partition_count(spark, n_rows)
    n_cores = spark.sparkContext.defaultParallelism
    if n_partitions < n_cores:
        return examples.coalesce(n_partitions)
    if n_partitions > n_cores and n_partitions >= 2 * examples.rdd.getNumPartitions():
        return examples.repartition(n_partitions)
    return examples


def _solver_tolerance(n_buckets: int, c: float) -> float:
    """Return a tolerance that leaves the objective within about 0.001% of its minimum at any size.

    The solver checks only the largest gradient component, so more weights require a tighter
    tolerance. Weak regularisation flattens the objective, which has the same effect.
    """
    return max(0.1 / max(n_buckets, 1000) * min(1, 0.03 / c), MIN_TOLERANCE)
