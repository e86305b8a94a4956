"""Text cleaning pipeline stages and a lexicon usage report."""

from collections.abc import Collection

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_repeat,
    col,
    concat,
    count,
    inline,
    octet_length,
    replace,
    struct,
    transform,
    when,
)

from labelloop.functions import text as T
from labelloop.functions.expressions import collection_literal, let, value_counts
from labelloop.runtime import create_small_dataframe
from labelloop.sources.lexicon import MAX_ENTRIES, Lexicon, collect_ordered_entries


class TextCleaner(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a cleaned copy of a text column. The lexicon is persisted with the stage."""

    emoticons = Param(Params._dummy(), "emoticons", "(symbol, meaning) pairs, in order")
    slang = Param(Params._dummy(), "slang", "expansions by upper-case term")

    def __init__(
        self,
        lexicon: Lexicon = Lexicon(),
        *,
        inputCol: str = "text",
        outputCol: str = "text_clean",
    ):
        super().__init__()
        self._set(
            emoticons=lexicon.emoticons,
            slang=lexicon.slang,
            inputCol=inputCol,
            outputCol=outputCol,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cleaned = T.clean(
            dataset[self.getInputCol()],
            self.getOrDefault(self.emoticons),
            self.getOrDefault(self.slang),
        )
        return dataset.withColumn(self.getOutputCol(), cleaned)


class TextTokenizer(TextCleaner):
    """Adds the cleaned text and its ``tokens``, treating null text as empty."""

    ignoredWords = Param(Params._dummy(), "ignoredWords", "words that give no token")

    def __init__(
        self, lexicon: Lexicon = Lexicon(), ignored_words: Collection[str] = ()
    ):
        super().__init__(lexicon)
        self._set(ignoredWords=sorted(ignored_words))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cleaned = super()._transform(dataset).fillna("", [self.getOutputCol()])
        tokens = T.tokens(cleaned[self.getOutputCol()], self.getOrDefault(self.slang))
        if ignored := self.getOrDefault(self.ignoredWords):
            tokens = T.without_stop_words(tokens, ignored)
        return cleaned.withColumn("tokens", tokens)


def lexicon_usage(
    posts: DataFrame,
    emoticons: DataFrame,
    slang_terms: DataFrame,
    max_entries: int = MAX_ENTRIES,
) -> DataFrame:
    """Count the replacements made and rows affected by each lexicon entry during cleaning."""
    symbols, terms = (
        collect_ordered_entries(table, max_entries)
        for table in (emoticons, slang_terms)
    )
    # Both lists share one index sequence ("turn"); a text yields one entry index per replacement.
    entries = [("emoticon", entry) for entry in symbols] + [
        ("slang", entry) for entry in terms
    ]
    index_by_term = {
        entry.term: index for index, entry in enumerate(terms, len(symbols))
    }
    emoticon_pairs = [(entry.symbol, entry.meaning) for entry in symbols]

    def append_slang_indices(trace: Column) -> Column:
        slang_indices = transform(
            T.words(trace["text"]),
            lambda word: T.look_up_word(word, index_by_term, "int"),
        )
        return concat(trace["turns"], array_compact(slang_indices))

    stripped = T.strip_tags_and_urls(col("text"))
    entry_indices = let(
        let(stripped, lambda text: _trace_emoticons(text, emoticon_pairs)),
        append_slang_indices,
    )
    usage = (
        posts.select(inline(value_counts(entry_indices)))
        .groupBy(col("value").alias("turn"))
        .agg(F.sum("n").alias("n_hits"), count("*").alias("n_rows"))
    )
    entries_df = create_small_dataframe(
        posts.sparkSession,
        [
            {"turn": index, "kind": kind, "entry_id": entry.entry_id}
            for index, (kind, entry) in enumerate(entries)
        ],
        "turn int, kind string, entry_id bigint",
    )
    return (
        entries_df.join(usage, "turn", "left")
        .drop("turn")
        .fillna(0, ["n_hits", "n_rows"])
    )


def _trace_emoticons(text: Column, emoticons: T.Emoticons) -> Column:
    """Replace emoticons; return a struct of the ``text`` and matched entry indices (``turns``)."""

    def build_state(current_text: Column, entry_indices: Column) -> Column:
        return struct(current_text.alias("text"), entry_indices.alias("turns"))

    def apply_replacement(state: Column, replacement: Column) -> Column:
        current_text = state["text"]
        symbol = replacement["symbol"]
        matched_bytes = octet_length(current_text) - octet_length(
            replace(current_text, symbol)
        )
        hits = array_repeat(
            replacement["turn"], (matched_bytes / octet_length(symbol)).cast("int")
        )
        next_state = build_state(
            replace(current_text, symbol, replacement["word"]),
            concat(state["turns"], hits),
        )
        return when(current_text.contains(symbol), next_state).otherwise(state)

    initial_state = build_state(text, collection_literal([], "array<int>"))
    final_state = aggregate(
        T.emoticon_replacements(emoticons), initial_state, apply_replacement
    )
    return when(T.has_emoticon(text, emoticons), final_state).otherwise(initial_state)
