"""Model serving: train a reusable classifier and run batch inference on new data."""

from pyspark.sql import DataFrame

from labelloop.operators.features import Featurizer
from labelloop.operators.scoring import Scorer
from labelloop.operators.training import DEFAULT_C, TrainingSet
from labelloop.plans.ingest import load_posts
from labelloop.sources.tables import Table


def train_scorer(
    labelled: DataFrame, featurizer: Featurizer, c: float = DEFAULT_C
) -> Scorer:
    """Fit a model on labelled posts and bundle it with their IDF weights and the featurizer."""
    featurized = featurizer.featurize(labelled, "target")
    return Scorer(featurizer, featurized.weights, TrainingSet(featurized).fit(c).model)


def classify(
    lines: DataFrame, model_path: str, destination: Table, quarantine: Table
) -> DataFrame:
    """Score valid lines with a saved ``Scorer``, overwrite ``destination`` and read it back."""
    scorer = Scorer.load(lines.sparkSession, model_path)
    scored = scorer.score(load_posts(lines, quarantine, "file_name", "raw_line"))
    return destination.replace(
        scored.select(
            "file_name", "raw_line", "id", "target", "p_positive", "prediction"
        )
    )
