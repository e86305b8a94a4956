"""Detect personally identifiable information (PII) using weak supervision.

Email addresses, IP addresses, card numbers and international phone numbers that pass validation
are always treated as PII. Pattern, gazetteer and context labelers vote on these and on looser
candidates. Expectation-maximisation over the whole corpus's votes estimates each labeler's
reliability, and the resulting soft labels train a classifier that accepts or rejects candidates.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    concat,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from labelloop.functions.expressions import collection_literal, let
from labelloop.llm.documents import doc_id, doc_key, sample_by_hash, materialize, text
from labelloop.llm.pii_candidates import BASE_KINDS, KINDS, all_spans
from labelloop.llm.pii_labelers import LABELERS, Labeler
from labelloop.llm.weak_supervision import (
    estimate_reliabilities,
    fit_classifier,
    soft_labels,
)
from labelloop.runtime import broadcast_if_small

CONTEXT_CHARACTERS = 32
N_FEATURES = 1 << 14

_SPAN = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "valid": pa.bool_()}
    | dict.fromkeys(("value", "before", "after"), pa.string())
)
_KEY = pa.struct({"rank": pa.int64(), "tag": pa.int32()})
_CANDIDATES = pa.schema({"doc_id": pa.int64(), "doc": _KEY, "spans": pa.list_(_SPAN)})


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and the span classifier's weight for each hashed feature."""

    reliabilities: Mapping[str, float]
    weights: list[float]


def vote_on_spans(
    docs: DataFrame, labelers: Mapping[str, Labeler] = LABELERS
) -> DataFrame:
    """Materialize each row's spans with their ``votes`` and ``features``, storing no raw text."""

    def annotate_span(span: Column) -> Column:
        return let(
            array(*(labeler(span) for labeler in labelers.values())),
            lambda votes: struct(
                *(span[name].alias(name) for name in ("kind", "start", "end")),
                votes.alias("votes"),
                _span_features(span, votes).alias("features"),
            ),
        )

    candidates = docs.select(doc_id(), doc_key(), text().alias("text")).mapInArrow(
        _find_candidates, from_arrow_schema(_CANDIDATES)
    )
    return materialize(
        candidates.withColumn("spans", transform("spans", annotate_span)), "votes"
    ).rows


def train_span_model(
    votes_df: DataFrame,
    labelers: Mapping[str, Labeler] = LABELERS,
    prior: float = 0.3,
    max_examples: int = 20_000,
) -> SpanModel:
    """Estimate reliabilities from all votes; fit the classifier on at most ``max_examples`` spans.

    ``prior`` is the probability that a span with no votes is PII. Examples are sampled evenly
    across vote patterns so that rare kinds are represented in training.
    """
    spans = votes_df.select("doc", inline("spans"))
    with materialize(spans.groupBy("votes").count(), "vote-patterns") as patterns:
        pattern_rows = sorted(patterns.collect())
        bucket = pmod(xxhash64("doc", "start"), "count")
        balanced = spans.join(
            broadcast_if_small(patterns, len(pattern_rows)), "votes"
        ).filter(bucket < max(1, max_examples // max(1, len(pattern_rows))))
        examples = (
            sample_by_hash(balanced, max_examples, "doc", "start")
            .select("votes", "features")
            .collect()
        )

    def to_vote_matrix(rows: list) -> np.ndarray:
        return np.array([row.votes for row in rows]).reshape(-1, len(labelers))

    counts = np.array([row["count"] for row in pattern_rows])
    reliabilities = estimate_reliabilities(to_vote_matrix(pattern_rows), counts, prior)
    weights = np.zeros(N_FEATURES)
    if examples:
        targets = soft_labels(to_vote_matrix(examples), reliabilities, prior)
        weights = fit_classifier(
            np.array([row.features for row in examples]), targets, N_FEATURES
        )
    return SpanModel(
        dict(zip(labelers, reliabilities.tolist())), weights.round(6).tolist()
    )


def accept_spans(votes_df: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id``, the ``doc`` key and ``spans`` (base spans and accepted candidates)."""
    weights = collection_literal(model.weights, "array<double>")

    def is_pii(span: Column) -> Column:
        log_odds = aggregate(
            span["features"], lit(0.0), lambda acc, i: acc + weights[i]
        )
        return span["kind"].isin(*BASE_KINDS) | (log_odds > 0)

    spans = transform(
        F.filter("spans", is_pii), lambda span: span.dropFields("votes", "features")
    )
    return votes_df.withColumn("spans", spans)


def find_personal_data(
    docs: DataFrame, labelers: Mapping[str, Labeler] = LABELERS
) -> DataFrame:
    """Detect PII and return ``doc_id``, the ``doc`` key and ``spans`` for each row.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
    Spans are sorted by kind in ``KINDS`` order, then by start. Only base spans of different kinds
    can overlap. Texts are never truncated, and null text is treated as empty. Duplicate rows get
    identical spans, null ids are preserved, and empty input returns no rows. Other columns are
    ignored.
    """
    votes_df = vote_on_spans(docs, labelers)
    return accept_spans(votes_df, train_span_model(votes_df, labelers))


def redact(docs: DataFrame, detections: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, with each detected span replaced by its kind in brackets."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring("text", acc["end"] + 1, span["start"] - acc["end"])
        masked = concat(acc["text"], gap, lit("["), span["kind"], lit("]"))
        new_text = when(span["start"] >= acc["end"], masked).otherwise(acc["text"])
        return struct(
            new_text.alias("text"), greatest(acc["end"], span["end"]).alias("end")
        )

    sorted_spans = array_sort("spans", lambda a, b: a["start"] - b["start"])
    redacted = aggregate(
        sorted_spans,
        struct(lit("").alias("text"), lit(0).alias("end")),
        redact_span,
        lambda acc: concat(acc["text"], substr("text", acc["end"] + 1)),
    )
    spans = detections.select("doc", "spans").dropDuplicates(["doc"])
    joined = docs.select(doc_id(), doc_key(), "text").join(spans, "doc")
    return joined.select("doc_id", redacted.alias("text"))


def _span_features(span: Column, votes: Column) -> Column:
    """Hash the span's shape, context words and votes into features namespaced by its kind."""
    shape = span["value"]
    for pattern, replacement in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]+", "9")):
        shape = regexp_replace(shape, pattern, replacement)
    features = [
        lit(""),
        substring(shape, 1, 12),
        least(length(span["value"]), lit(64)),
        substring(span["value"], 1, 4),
        lower(regexp_extract(span["before"], r"\b(\w++)\W*$", 1)),
        lower(regexp_extract(span["after"], r"\w+", 0)),
        votes,
        aggregate(votes, lit(0), lambda acc, vote: acc + vote),
    ]
    hashes = [
        F.hash(lit(i), span["kind"], feature) for i, feature in enumerate(features)
    ]
    return array(*(pmod(feature_hash, N_FEATURES) for feature_hash in hashes))


def _find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def extract_spans(string: str) -> list[tuple]:
        return [
            (
                *span,
                string[span.start : span.end],
                string[max(0, span.start - CONTEXT_CHARACTERS) : span.start],
                string[span.end : span.end + CONTEXT_CHARACTERS],
            )
            for span in sorted(
                all_spans(string), key=lambda s: (KINDS.index(s.kind), s.start)
            )
        ]

    for batch in batches:
        spans = pa.array(
            [extract_spans(value.as_py()) for value in batch["text"]], pa.list_(_SPAN)
        )
        yield batch.drop_columns("text").append_column("spans", spans)
