"""Word lists used for text cleaning."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from labelloop.runtime import collect_bounded, run_in_parallel
from labelloop.sources.tables import read_table

MAX_ENTRIES = 50_000


@dataclass(frozen=True)
class Lexicon:
    """Emoticon ``(symbol, meaning)`` pairs in replacement order, and slang expansions by term."""

    emoticons: list[tuple[str, str]] = field(default_factory=list)
    slang: dict[str, str] = field(default_factory=dict)


# A starter list of common emoticons and chat abbreviations, none of which is an ordinary word.
STARTER_LEXICON = Lexicon(
    emoticons=[
        (":'(", "tears"),
        (":-(", "unhappy"),
        (":(", "unhappy"),
        (":-)", "happy"),
        (":)", "happy"),
        (":-D", "laughter"),
        (":D", "laughter"),
        (";-)", "joking"),
        (";)", "joking"),
        ("<3", "love"),
    ],
    slang={
        "IDK": "i do not know",
        "IKR": "i know right",
        "NGL": "not going to lie",
        "NVM": "never mind",
        "PLS": "please",
        "SMH": "shaking my head",
        "TBH": "to be honest",
        "TMRW": "tomorrow",
    },
)


def collect_ordered_entries(
    table: DataFrame, max_entries: int = MAX_ENTRIES
) -> list[Row]:
    """Collect a word list sorted by ``entry_id``, limiting its size to fit in a query plan."""
    entries = collect_bounded(table, max_entries, "entries in a word list")
    return sorted(entries, key=lambda entry: entry.entry_id)


def read_lexicon(
    spark: SparkSession, data_dir: str, max_entries: int = MAX_ENTRIES
) -> Lexicon:
    """Read the ``emoticons`` and ``slang_terms`` tables, keeping the last entry per slang term."""
    emoticons, slang = run_in_parallel(
        spark,
        lambda: collect_ordered_entries(
            read_table(spark, data_dir, "emoticons"), max_entries
        ),
        lambda: collect_ordered_entries(
            read_table(spark, data_dir, "slang_terms"), max_entries
        ),
    )
    return Lexicon(
        [(entry.symbol, entry.meaning) for entry in emoticons],
        {entry.term: entry.expansion for entry in slang},
    )


def read_stop_words(
    spark: SparkSession, data_dir: str, max_entries: int = MAX_ENTRIES
) -> list[str]:
    """Read the ``stop_words`` table as a list of words."""
    rows = collect_bounded(
        read_table(spark, data_dir, "stop_words"), max_entries, "stop words"
    )
    return [row.word for row in rows]
