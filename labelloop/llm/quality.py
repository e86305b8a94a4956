"""Filter documents by quality using a decision list learned from labelled examples.

The statistics and rules are column expressions, so evaluating a corpus takes a single scan.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from labelloop.functions.expressions import let
from labelloop.llm.decision_lists import Rule, first_match, learn_rules
from labelloop.llm.documents import (
    WORD,
    doc_id,
    sample_by_hash,
    text,
    get_consistent_labels,
    words,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL = r"[#*$%&|<>]"

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Statistics available to rules, each defined by its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
) -> list[Rule]:
    """Learn ordered rules that reject documents similar to those labelled 0.

    Rules are fitted on at most ``max_examples`` labelled documents, excluding those that already
    fail the base check. Null and conflicting labels are ignored, and rows are deduplicated. No
    rules are returned unless both classes have examples.
    """
    sampled_labels = sample_by_hash(
        get_consistent_labels(docs, labels, label_col), max_examples, "doc_id"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", text_counts(text()).alias("counts"))
        .groupBy("doc_id", "label")
        .agg(F.min("counts").alias("counts"))
        .filter(~_fails_base_check(col("counts")))
        .select("doc_id", "label", _ratios(col("counts")).alias("ratios"))
    )
    rows = sorted(examples.collect())
    statistics = {name: np.array([row.ratios[name] for row in rows]) for name in RATIOS}
    return learn_rules(statistics, np.array([not row.label for row in rows], bool))


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, ``BASE_COUNTS``, ``base_failed``, ``kept`` and the matched ``rule``.

    The base check rejects texts with fewer than ten words, including null and empty ones, and texts
    with over 20% of their words in repeated n-grams. Each row is evaluated independently on its
    full text, so duplicate rows get identical results, null ids are preserved, and empty input
    returns no rows. Other columns are ignored.
    """
    counts = col("counts")
    rule = first_match(rules, _ratios(counts))
    return docs.select(doc_id(), text_counts(text()).alias("counts")).select(
        "doc_id",
        *(counts[name].alias(name) for name in BASE_COUNTS),
        _fails_base_check(counts).alias("base_failed"),
        _passes_quality_checks(counts, rules).alias("kept"),
        rule.alias("rule"),
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, preserving all columns."""
    return docs.filter(
        let(text_counts(text()), lambda counts: _passes_quality_checks(counts, rules))
    )


def text_counts(text_col: Column) -> Column:
    """Build a struct of the counts used by all statistics. Words are compared by 64-bit hash."""

    def build_counts(parsed: Column) -> Column:
        hashes, lines = parsed["hashes"], parsed["lines"]
        consecutive_repeats = F.filter(
            hashes, lambda word, i: word == get(hashes, i - 1)
        )
        counts = {
            "n_words": size(hashes),
            "word_chars": parsed["word_chars"],
            "n_symbols": regexp_count(text_col, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_window_hashes(hashes), _words_in_repeated_windows),
            "n_lines": size(lines),
            "n_marks": regexp_count(text_col, lit("[!?]")),
            "n_capitals": regexp_count(text_col, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text_col, lit("[0-9]")),
            "n_distinct_words": size(array_distinct(hashes)),
            "n_stutters": size(consecutive_repeats),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def parse_text(all_words: Column) -> Column:
        return struct(
            transform(all_words, lambda word: xxhash64(word)).alias("hashes"),
            length(concat_ws("", all_words)).alias("word_chars"),
            F.filter(split(text_col, "\n"), lambda line: line.rlike(WORD)).alias(
                "lines"
            ),
        )

    return let(let(words(text_col), parse_text), build_counts)


def _window_hashes(hashes: Column) -> Column:
    first_hashes = F.slice(
        hashes, 1, greatest(size(hashes) - REPEAT_WINDOW + 1, lit(0))
    )
    return transform(
        first_hashes,
        lambda first, i: xxhash64(
            first, *(hashes[i + k] for k in range(1, REPEAT_WINDOW))
        ),
    )


def _words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting by hash to avoid a quadratic search."""

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(ordered, i - 1)["hash"], get(ordered, i + 1)["hash"]
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed = transform(windows, lambda x, i: struct(x.alias("hash"), i.alias("start")))
    n_covered = let(
        let(sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(0)


def _ratios(counts: Column) -> Column:
    return struct(
        *(
            (counts[numerator] / greatest(counts[denominator], lit(1))).alias(name)
            for name, (numerator, denominator) in RATIOS.items()
        )
    )


def _fails_base_check(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _passes_quality_checks(counts: Column, rules: Sequence[Rule]) -> Column:
    return ~_fails_base_check(counts) & first_match(rules, _ratios(counts)).isNull()
