"""Score posts with a linear classifier. Weights are embedded in the query plan to avoid a join."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    zip_with,
)

from labelloop.functions.expressions import collection_literal
from labelloop.operators.features import (
    Featurized,
    Featurizer,
    TermWeights,
    vector_indices,
    vector_values,
)
from labelloop.runtime import create_small_dataframe
from labelloop.schemas import NEGATIVE, POSITIVE
from labelloop.scratch import materialize
from labelloop.sources.lexicon import Lexicon
from labelloop.sources.tables import Table

MODELS_PER_PASS = 100
SCORE_COLUMNS = ("p_positive", "prediction", "uncertainty")
# Rounding makes identical texts tie exactly, so the id acts as the tiebreaker.
UNCERTAINTY_DECIMALS = 9

_SCORER_SCHEMA = "word_lists string, n_rows bigint, df array<bigint>, intercept double, weights array<double>"


@dataclass(frozen=True, eq=False)
class LinearModel:
    """An intercept and one weight per bucket, giving the log odds of the positive class."""

    intercept: float
    weights: np.ndarray

    @classmethod
    def from_row(cls, row: Row | Mapping[str, Any]) -> Self:
        """Build a model from a model table row."""
        return cls(row["intercept"], np.array(row["weights"], dtype=float))

    def to_row(self) -> dict[str, Any]:
        """Serialize the model to model table columns."""
        return {"intercept": self.intercept, "weights": self.weights.tolist()}

    def log_odds(self, term_weights: TermWeights) -> Column:
        """Return the log odds of each row's ``counts``, with model weights pre-scaled by IDF."""
        if len(self.weights) != term_weights.buckets:
            raise ValueError(
                f"the model has {len(self.weights)} weights for {term_weights.buckets} buckets"
            )
        weights = collection_literal(
            (self.weights * term_weights.idf).tolist(), "array<double>"
        )
        weighted_counts = zip_with(
            vector_indices("counts"),
            vector_values("counts"),
            lambda bucket, tf: tf * get(weights, bucket),
        )
        return (
            aggregate(weighted_counts, lit(0.0), lambda acc, x: acc + x)
            + self.intercept
        )


@dataclass(frozen=True)
class Scorer:
    """An immutable bundle of a model and the featurizer and term weights it expects."""

    featurizer: Featurizer
    weights: TermWeights
    model: LinearModel

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load a self-contained scorer written by ``save``."""
        row = Table(location).read(spark, _SCORER_SCHEMA).first()
        word_lists = json.loads(row.word_lists)
        lexicon = Lexicon(
            [tuple(pair) for pair in word_lists["emoticons"]], word_lists["slang"]
        )
        featurizer = Featurizer(lexicon, len(row.df), word_lists["ignored_words"])
        return cls(
            featurizer,
            TermWeights(row.n_rows, np.array(row.df)),
            LinearModel.from_row(row),
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Overwrite a table with one row containing the word lists, term weights and model."""
        ignored = {"ignored_words": sorted(self.featurizer.ignored_words)}
        row = self.model.to_row() | {
            "word_lists": json.dumps(vars(self.featurizer.lexicon) | ignored),
            "n_rows": self.weights.n_rows,
            "df": self.weights.df.tolist(),
        }
        Table(location).replace(create_small_dataframe(spark, [row], _SCORER_SCHEMA))

    def score(self, posts: DataFrame) -> DataFrame:
        """Add term counts and scores, row by row."""
        return score(
            Featurized(self.featurizer.count_terms(posts), self.weights), self.model
        )


def report_on_models(
    models: DataFrame,
    report: Callable[[dict[int, LinearModel]], DataFrame],
    overlap: int = 0,
) -> DataFrame:
    """Apply ``report`` to a model table of any size, in batches ordered by ascending id.

    Each batch shares ``overlap`` models with the previous one.
    """
    model_ids = sorted(row.model_id for row in models.select("model_id").collect())
    starts = range(0, max(1, len(model_ids) - overlap), MODELS_PER_PASS)

    def report_batch(start: int) -> DataFrame:
        in_batch = col("model_id").isin(
            model_ids[start : start + MODELS_PER_PASS + overlap]
        )
        rows = models.filter(in_batch).collect()
        return report({row.model_id: LinearModel.from_row(row) for row in rows})

    batch_reports = [
        materialize(report_batch(start), "model-report") for start in starts[:-1]
    ]
    return reduce(DataFrame.union, [*batch_reports, report_batch(starts[-1])])


def current_model(models: DataFrame) -> LinearModel:
    """Return the model with the highest ``model_id``."""
    latest_row = models.orderBy(desc("model_id")).first()
    if latest_row is None:
        raise ValueError("the model table is empty")
    return LinearModel.from_row(latest_row)


def with_scores(rows: DataFrame) -> DataFrame:
    """Replace ``log_odds`` with ``SCORE_COLUMNS``. Zero log odds predict the negative class."""
    predictions = rows.selectExpr(
        "* EXCEPT (log_odds)",
        "1 / (1 + exp(-log_odds)) AS p_positive",
        f"IF(log_odds > 0, {POSITIVE}D, {NEGATIVE}D) AS prediction",
    )
    uncertainty = _round_expr("least(p_positive, 1 - p_positive)")
    return predictions.selectExpr("*", f"{uncertainty} AS uncertainty")


def _round_expr(probability: str) -> str:
    """Return SQL equivalent to ``round``, using its slow decimal string path only near a tie."""
    scale = f"1e{UNCERTAINTY_DECIMALS}D"
    scaled = f"{probability} * {scale}"
    fallback = f"round({probability}, {UNCERTAINTY_DECIMALS})"
    return f"IF(abs({scaled} - rint({scaled})) < 0.499D, rint({scaled}) / {scale}, {fallback})"


def score(posts: Featurized, model: LinearModel) -> DataFrame:
    """Add the ``SCORE_COLUMNS`` to every row."""
    return with_scores(posts.rows.withColumn("log_odds", model.log_odds(posts.weights)))


def score_distinct(posts: Featurized, model: LinearModel) -> DataFrame:
    """Score and deduplicate posts. Scoring runs first to avoid shuffling the vectors."""
    with_log_odds = posts.rows.withColumn(
        "log_odds", model.log_odds(posts.weights)
    ).drop("counts")
    return with_scores(with_log_odds.distinct())


def prediction_changes(
    posts: Featurized, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Compare the predictions of consecutive models on the distinct posts, in one pass."""
    model_ids = sorted(models)
    log_odds = array(
        *(models[model_id].log_odds(posts.weights) for model_id in model_ids)
    )
    changes = (
        posts.rows.select("id", log_odds.cast("array<double>").alias("odds"))
        .distinct()
        .selectExpr("odds", "posexplode_outer(odds) AS (step, now)")
        .selectExpr("step", "now", "get(odds, step - 1) AS before")
        .groupBy("step")
        .agg(
            count("*").alias("n_posts"),
            expr("count_if(before <= 0 AND now > 0) AS n_to_positive"),
            expr("count_if(before > 0 AND now <= 0) AS n_to_negative"),
            expr(
                "avg(abs(1 / (1 + exp(-now)) - 1 / (1 + exp(-before)))) AS mean_shift"
            ),
        )
    )
    model_pairs = create_small_dataframe(
        posts.rows.sparkSession,
        [
            {
                "step": step,
                "model_id": model_ids[step],
                "previous_model_id": model_ids[step - 1],
            }
            for step in range(1, len(model_ids))
        ],
        "step int, model_id bigint, previous_model_id bigint",
    )
    count_columns = ["n_posts", "n_to_positive", "n_to_negative"]
    return (
        model_pairs.join(changes, "step", "left").drop("step").fillna(0, count_columns)
    )
