"""Hashed TF-IDF features.

Counting terms is expensive and depends only on the text. IDF weighting is cheap and depends on
the corpus. The steps are separate so that a text is cleaned once and can then be weighted as part
of the pool, a batch or the training set.
"""

import hashlib
import json
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructType

from labelloop.functions import text as T
from labelloop.operators.cleaning import TextTokenizer
from labelloop.runtime import create_small_dataframe
from labelloop.scratch import materialize
from labelloop.sources.lexicon import Lexicon

DEFAULT_BUCKETS = 1000
TERM_WEIGHTS_SCHEMA = "bucket int, n_rows bigint, df bigint, idf double"

# Sentinel bucket added to every row, so that the same aggregation also counts the rows.
_ROW_COUNT_BUCKET = -1


def vector_indices(vector_col: str) -> Column:
    """Return the bucket indices of a sparse vector column, in ascending order."""
    return unwrap_udt(vector_col)["indices"]


def vector_values(vector_col: str) -> Column:
    """Return the values of a sparse vector column, in index order."""
    return unwrap_udt(vector_col)["values"]


def with_vector_field(schema: str, column: str) -> StructType:
    """Extend a schema with a vector column, which a DDL string cannot declare."""
    return StructType.fromDDL(schema).add(column, VectorUDT())


def document_frequencies(
    term_counts: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Count the rows whose ``counts`` contain each bucket, in a batch or streaming DataFrame.

    If given, ``weight_col`` holds the number of original rows that each row represents.
    """
    bucket = explode(concat(vector_indices("counts"), array(lit(_ROW_COUNT_BUCKET))))
    total = F.sum(weight_col) if weight_col else count("*")
    return (
        term_counts.withColumn("bucket", bucket)
        .groupBy("bucket")
        .agg(total.alias("df"))
    )


@dataclass(frozen=True, eq=False)
class TermWeights:
    """Document frequencies by bucket. Adding two tables' weights gives those of their union."""

    n_rows: int
    df: np.ndarray

    @classmethod
    def from_usage(cls, frequencies: Iterable[Row], n_buckets: int) -> Self:
        """Build weights from collected ``document_frequencies`` rows, at most one per bucket."""
        totals = np.zeros(n_buckets + 1, dtype=np.int64)
        for bucket, doc_freq in frequencies:
            totals[bucket] = doc_freq
        return cls(int(totals[_ROW_COUNT_BUCKET]), totals[:n_buckets])

    def __add__(self, other: Self) -> Self:
        return type(self)(self.n_rows + other.n_rows, self.df + other.df)

    @property
    def buckets(self) -> int:
        """The number of buckets."""
        return len(self.df)

    @property
    def idf(self) -> np.ndarray:
        """The smoothed inverse document frequency of each bucket."""
        return np.log((self.n_rows + 1) / (self.df + 1))

    def stage(self) -> ElementwiseProduct:
        """Build the pipeline stage that scales ``counts`` by IDF to produce ``features``."""
        return ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf), inputCol="counts", outputCol="features"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per bucket, including empty buckets."""
        rows = [
            {"bucket": bucket, "n_rows": self.n_rows, "df": doc_freq, "idf": idf}
            for bucket, (doc_freq, idf) in enumerate(
                zip(self.df.tolist(), self.idf.tolist())
            )
        ]
        return create_small_dataframe(spark, rows, TERM_WEIGHTS_SCHEMA)


@dataclass(frozen=True)
class Featurized:
    """Rows with a ``counts`` vector, and the weights that apply to them."""

    rows: DataFrame
    weights: TermWeights

    def features(self) -> DataFrame:
        """Return the rows with their TF-IDF ``features``."""
        return self.weights.stage().transform(self.rows)

    def where(self, condition: Column | str) -> Self:
        """Filter the rows, keeping the same weights."""
        return replace(self, rows=self.rows.filter(condition))

    def weighted_by(self, weights: TermWeights) -> Self:
        """Return a copy with the same rows and the given weights."""
        return replace(self, weights=weights)


def fit_term_weights(
    term_counts: DataFrame, n_buckets: int, weight_col: str | None = None
) -> Featurized:
    """Fit IDF weights on the ``counts`` column and return them together with the rows."""
    frequencies = document_frequencies(term_counts, weight_col).collect()
    return Featurized(term_counts, TermWeights.from_usage(frequencies, n_buckets))


@dataclass(frozen=True)
class Featurizer:
    """Cleans and tokenizes the ``text`` column, then counts the tokens in hash buckets.

    All tokens are kept by default, since stop words such as "not" carry sentiment.
    """

    lexicon: Lexicon = Lexicon()
    buckets: int = DEFAULT_BUCKETS
    ignored_words: Collection[str] = ()

    @property
    def fingerprint(self) -> str:
        """A short hash of the settings that affect term counts."""
        settings = [vars(self.lexicon), self.buckets, sorted(self.ignored_words)]
        return hashlib.sha256(
            json.dumps(settings, sort_keys=True).encode()
        ).hexdigest()[:16]

    def tokenize(self, posts: DataFrame) -> DataFrame:
        """Add ``text_clean`` and ``tokens``."""
        return self._tokenizing_stage().transform(posts)

    def hash_tokens(self, tokenized: DataFrame) -> DataFrame:
        """Hash ``tokens`` into the sparse term frequency vector ``counts``."""
        return self._hashing_stage().transform(tokenized)

    def count_terms(self, posts: DataFrame) -> DataFrame:
        """Add ``text_clean``, ``tokens`` and ``counts`` to a batch or streaming DataFrame."""
        return self.hash_tokens(self.tokenize(posts))

    def featurize(self, posts: DataFrame, *keep: str) -> Featurized:
        """Materialize the ``keep`` columns and term counts, and fit IDF weights on them."""
        term_counts = materialize(
            self.count_terms(posts).select(*keep, "counts"), "term-counts"
        )
        return fit_term_weights(term_counts, self.buckets)

    def freeze(self, weights: TermWeights) -> PipelineModel:
        """Build a persistable model that maps ``text`` to ``features`` with fixed weights."""
        return PipelineModel(
            [self._tokenizing_stage(), self._hashing_stage(), weights.stage()]
        )

    def _tokenizing_stage(self) -> TextTokenizer:
        return TextTokenizer(self.lexicon, self.ignored_words)

    def _hashing_stage(self) -> HashingTF:
        return HashingTF(
            numFeatures=self.buckets, inputCol="tokens", outputCol="counts"
        )


def feature_table(
    posts: DataFrame, featurizer: Featurizer, stop_words: Collection[str]
) -> DataFrame:
    """Return every post with the output of each featurization stage, fitting IDF on ``posts``.

    Adds ``text_clean``, ``tokens``, ``filtered`` (tokens without stop words), and three parallel
    arrays: the non-empty ``buckets``, ascending, their ``counts`` and their TF-IDF ``features``.
    """
    weighted = featurizer.featurize(posts, *posts.columns, "text_clean").features()
    # Tokenizing again is cheaper than materializing the tokens.
    tokens = T.tokens(col("text_clean"), featurizer.lexicon.slang)
    return vectors_to_arrays(weighted.withColumn("tokens", tokens)).select(
        *posts.columns,
        when(col("text").isNotNull(), col("text_clean")).alias("text_clean"),
        "tokens",
        T.without_stop_words(col("tokens"), stop_words).alias("filtered"),
        "buckets",
        "counts",
        "features",
    )


def vectors_to_arrays(df: DataFrame) -> DataFrame:
    """Convert the ``counts`` and ``features`` vectors to arrays and add their ``buckets``."""
    counts = vector_values("counts").cast("array<int>")
    return df.withColumns(
        {
            "buckets": vector_indices("counts"),
            "counts": counts,
            "features": vector_values("features"),
        }
    )


def explode_features(df: DataFrame) -> DataFrame:
    """Explode feature arrays to a row per id and non-empty bucket, with ``tf`` and ``feature``."""
    zipped = arrays_zip("buckets", "counts", "features")
    return df.select("id", inline(zipped).alias("bucket", "tf", "feature"))
