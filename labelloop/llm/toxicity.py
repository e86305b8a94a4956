"""Toxicity scores from how much better a toxic zstandard dictionary compresses a text's windows.

Toxic text consists mostly of non-toxic words, so independently trained dictionaries differ mainly
by noise. Here both share a trained base, and only the toxic one adds the word stems that
distinguish toxic text. A window's compression gain is the number of bytes those stems save.
Logistic calibration maps the window counts at several gain thresholds to a probability.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    sqrt,
    transform,
    xxhash64,
)

from labelloop.functions.expressions import let
from labelloop.llm.documents import (
    doc_id,
    sample_by_hash,
    materialize,
    text,
    get_consistent_labels,
)

# Below 64 bytes zstandard skips Huffman coding, which would add noise to the compressed sizes.
WINDOW_BYTES = 60
# Windows overlap by the maximum stem length, so every stem fits entirely in some window.
WINDOW_STEP = 48
GAIN_THRESHOLDS = (1, 2, 3, 4, 6)

_STEM_BYTES = (5, 12)
_MIN_STEM_LIFT = 12
_MAX_STEMS = 4000
_BASE_BYTES = 4096
_EXCERPT_BYTES = 256
_MAX_EXCERPTS = 8000
_COMMON_SUBSTRING_SPACING = 200_000
_SEPARATOR = b"\x01"
# Padding makes every window compressible, so even a small gain changes its compressed size.
_PADDING = bytes(32)
_RIDGE_PENALTY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """The two compression dictionaries, and the calibration intercept and weights."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    weights: Sequence[float]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 4000,
) -> ToxicityModel:
    """Fit dictionaries and calibration on at most ``max_examples`` documents of each class.

    Null and conflicting labels are ignored, and texts are deduplicated. With fewer than two
    classes, the model scores every text at approximately the fraction of toxic labels.
    """
    with materialize(
        get_consistent_labels(docs, labels, label_col), "labelled"
    ) as labelled:
        class_sizes = dict(labelled.groupBy("label").count().collect())
        examples = materialize(_examples(docs, labelled, max_examples), "examples")
    with examples as df:
        dictionaries = _build_dictionaries(
            _find_toxic_stems(df), _sample_excerpts(df.filter("NOT label"))
        )
        gain_counts = _count_compression_gains(df, "label boolean", *dictionaries)
        training_rows = sorted(
            gain_counts.select("label", array(*_calibration_features())).collect()
        )
    return ToxicityModel(*dictionaries, _calibrate(training_rows, class_sizes))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), ``n_windows`` and ``worst_window``, if any.

    The score depends only on the text, which is never truncated. Null or empty text counts as one
    window with no gain. Duplicate rows get equal scores, null ids are preserved, and empty input
    returns no rows. Other columns are ignored.
    """
    gain_counts = _count_compression_gains(
        docs.select(doc_id(), _normalize_text(text()).alias("plain")),
        "doc_id long",
        model.toxic_dictionary,
        model.ordinary_dictionary,
    )
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.weights, _calibration_features())
    )
    score = (1 / (1 + exp(-log_odds))).alias("score")
    return gain_counts.select("doc_id", score, "n_windows", "worst_window")


def _normalize_text(text_col: Column) -> Column:
    """Normalize text to lowercase words with a single space between them and at both ends."""
    padded = concat(lit(" "), lower(text_col), lit(" "))
    return regexp_replace(padded, r"[^\p{L}\p{M}\p{N}]+", " ")


def _examples(docs: DataFrame, labelled: DataFrame, max_examples: int) -> DataFrame:
    """Sample texts from each class and drop near-duplicates by the MinHash of their shingles."""
    toxic, ordinary = (
        sample_by_hash(labelled.filter(c), max_examples, "doc_id")
        for c in ("label", "!label")
    )
    min_hash = let(
        split("plain", " "),
        lambda words: array_min(
            transform(words, lambda _, i: xxhash64(F.slice(words, i + 1, 5)))
        ),
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(toxic.union(ordinary)), "doc_id")
        .select("label", _normalize_text(text()).alias("plain"))
        .groupBy("label", min_hash.alias("family"))
        .agg(F.min("plain").alias("plain"))
        .drop("family")
    )


def _find_toxic_stems(examples: DataFrame) -> list[bytes]:
    """Return the word prefixes that are significantly overrepresented in toxic documents."""
    words = examples.selectExpr(
        "label", "array_distinct(split(trim(plain), ' ')) AS words"
    )
    prefixes = f"transform(sequence{_STEM_BYTES}, n -> string(left(binary(' ' || word || ' '), n)))"
    stem_counts = (
        words.selectExpr(
            "label",
            f"explode(array_distinct(flatten(transform(words, word -> {prefixes})))) AS stem",
        )
        .groupBy(col("stem").cast("binary").alias("stem"))
        .agg(
            count_if("label").alias("toxic"), count_if(~col("label")).alias("ordinary")
        )
    )
    toxic = col("toxic")
    ordinary = col("ordinary")
    with materialize(stem_counts, "stems") as counts:
        totals = counts.agg(F.sum(toxic), F.sum(ordinary), F.count("*"))
        n_toxic, n_ordinary, n_stems = totals.first()
        if not n_toxic or not n_ordinary:
            return []
        pooled_rate = (toxic + ordinary) / (n_toxic + n_ordinary)
        # Log-likelihood ratio (half the G statistic). Its threshold grows with the number of
        # stems to correct for multiple testing.
        llr = toxic * log(toxic / n_toxic / pooled_rate) + coalesce(
            ordinary * log(ordinary / n_ordinary / pooled_rate), lit(0)
        )
        candidates = counts.filter(
            toxic / n_toxic > _MIN_STEM_LIFT * ordinary / n_ordinary
        )
        candidates = candidates.filter((toxic > 2) & (llr > math.log(n_stems) - 2))
        stems = {
            bytes(row.stem) for row in candidates.orderBy(-llr, "stem").take(_MAX_STEMS)
        }
    return sorted(stems - {stem[:-1] for stem in stems})


def _sample_excerpts(examples: DataFrame) -> list[bytes]:
    chunks = regexp_extract_all("plain", lit(f".{{1,{_EXCERPT_BYTES}}}"), 0)
    excerpts = examples.select(explode(chunks).alias("excerpt"))
    return [
        row.excerpt.encode()
        for row in sample_by_hash(excerpts, _MAX_EXCERPTS, "excerpt").collect()
    ]


def _build_dictionaries(
    stems: list[bytes], ordinary: list[bytes]
) -> tuple[bytes, bytes]:
    """Build the toxic and non-toxic dictionaries, with all shared content at the same offsets."""
    try:
        base = zstandard.train_dictionary(
            _BASE_BYTES, ordinary, k=64, d=6, level=3
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train a dictionary, so fall back to the raw samples.
        base = b"".join(ordinary)[:_BASE_BYTES]
    toxic_only = _SEPARATOR.join([b"", *stems, b""])
    shared = _SEPARATOR.join(_common_substrings(stems, b"".join(ordinary)))
    # Pad so that the match offset of every stem and substring costs the same to encode.
    shared += bytes(1 << len(toxic_only + shared + _PADDING).bit_length())
    return base + toxic_only + shared, base + bytes(len(toxic_only)) + shared


def _common_substrings(stems: list[bytes], ordinary: bytes) -> list[bytes]:
    """Return substrings of toxic stems that are also common in non-toxic text.

    These are added to both dictionaries, so they produce no compression gain.
    """
    if not stems:
        return []
    automaton = ahocorasick.Automaton()
    for stem in stems:
        for substring in (
            stem[start:end] for end in range(len(stem) + 1) for start in range(end - 3)
        ):
            automaton.add_word(substring.decode("latin-1"), substring)
    automaton.make_automaton()
    counts = Counter(
        substring for _, substring in automaton.iter(ordinary.decode("latin-1"))
    )
    min_count = max(2, len(ordinary) // _COMMON_SUBSTRING_SPACING)
    substrings = {
        substring for substring, count in counts.items() if count >= min_count
    }
    return sorted(
        substrings - {s[1:] for s in substrings} - {s[:-1] for s in substrings}
    )


def _count_compression_gains(
    df: DataFrame, passthrough_schema: str, toxic: bytes, ordinary: bytes
) -> DataFrame:
    schema = f"{passthrough_schema}, n_windows long, n_above array<long>, worst_window string"
    return df.mapInArrow(partial(_compress_windows, toxic, ordinary), schema)


def _compress_windows(
    toxic: bytes, ordinary: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compress_toxic = _build_compressor(toxic).compress
    compress_ordinary = _build_compressor(ordinary).compress

    def compute_window_stats(data: bytes) -> tuple[int, list[int], str | None]:
        starts = range(0, max(1, len(data) - WINDOW_BYTES + WINDOW_STEP), WINDOW_STEP)
        windows = (data[start : start + WINDOW_BYTES] + _PADDING for start in starts)
        gains = [
            len(compress_ordinary(window)) - len(compress_toxic(window))
            for window in windows
        ]
        nonzero_gains = list(filter(None, gains))
        n_above = [
            sum(gain >= threshold for gain in nonzero_gains)
            for threshold in GAIN_THRESHOLDS
        ]
        worst_start = starts[gains.index(max(gains))]
        worst_window = data[worst_start : worst_start + WINDOW_BYTES].decode(
            errors="ignore"
        )
        return len(gains), n_above, worst_window if n_above[0] else None

    for batch in filter(len, batches):
        n_windows, n_above, worst_windows = zip(
            *(compute_window_stats(value.as_py().encode()) for value in batch["plain"])
        )
        yield (
            batch.drop_columns("plain")
            .append_column("n_windows", pa.array(n_windows))
            .append_column("n_above", pa.array(n_above))
            .append_column("worst_window", pa.array(worst_windows, pa.string()))
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        7, source_size=WINDOW_BYTES, dict_size=max(len(content), 8192), min_match=5
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _calibration_features() -> list[Column]:
    """Build features for the intercept, length, and count and fraction of windows per threshold."""
    columns = [lit(1.0), log("n_windows")]
    for threshold_index in range(len(GAIN_THRESHOLDS)):
        n_above = col("n_above")[threshold_index]
        columns += [log1p(n_above), 4 * sqrt(n_above / col("n_windows"))]
    return columns


def _calibrate(
    training_rows: list[tuple[bool, list[float]]], class_sizes: dict[bool, int]
) -> list[float]:
    """Fit ridge logistic regression by Newton's method, reweighting classes to their priors."""
    weights = np.zeros(2 + 2 * len(GAIN_THRESHOLDS))
    prior_odds = (class_sizes.get(True, 0) + 0.1) / (class_sizes.get(False, 0) + 1)
    weights[0] = math.log(prior_odds)
    is_toxic = np.array([label for label, _ in training_rows], bool)
    if is_toxic.all() or not is_toxic.any():
        return weights.tolist()
    features = np.array([row for _, row in training_rows])
    sample_weights = np.where(
        is_toxic, prior_odds / is_toxic.mean(), 1 / (1 - is_toxic.mean())
    ) / (1 + prior_odds)
    ridge = _RIDGE_PENALTY * np.eye(len(weights))
    for _ in range(50):
        scores = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (sample_weights * (scores - is_toxic)) + ridge @ weights
        hessian = (
            features.T * sample_weights * scores * (1 - scores)
        ) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return weights.tolist()
