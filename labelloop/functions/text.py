"""Text cleaning and tokenization. Null text propagates as null."""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    try_element_at,
    upper,
    when,
)

from labelloop.functions.expressions import collection_literal, let

Emoticons = Sequence[Sequence[str]]

# Unicode White_Space plus the separators U+001C to U+001F, for use inside a character class.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
URL = rf"(?:https?://|www\.)[^{WHITE_SPACE}]+"
# The second alternative consumes an unclosed tag in one match, which keeps matching linear-time.
TAG_OR_UNCLOSED = r"<[^>\n]*+>|(<[^>\n]*+)"
SEARCH_TERM = r"[\p{L}\p{Nd}]+"
EMOTICON_PREFIX = "EMOJI"

_CONTROL_SPACE = r"[\t-\r]"


def strip_tags(text: Column) -> Column:
    """Remove each span from ``<`` through the next ``>``, unless it contains a line feed."""
    return when(
        text.contains("<"), regexp_replace(text, TAG_OR_UNCLOSED, "$1")
    ).otherwise(text)


def strip_urls(text: Column) -> Column:
    """Remove URLs up to the next whitespace, including those that start mid-word."""
    may_have_url = text.contains("://") | text.contains("www.")
    return when(may_have_url, regexp_replace(text, URL, "")).otherwise(text)


def strip_tags_and_urls(text: Column) -> Column:
    """Remove tags, then URLs. These first two cleaning steps need no lexicon."""
    return let(strip_tags(text), strip_urls)


def has_emoticon(text: Column, emoticons: Emoticons) -> Column:
    """Return whether the text contains the symbol of any ``(symbol, meaning)`` pair."""
    if not emoticons:
        return lit(False)
    first_chars = _escape_for_regex(sorted({symbol[0] for symbol, _ in emoticons}))
    symbols = "|".join(_escape_for_regex(symbol) for symbol, _ in emoticons)
    return text.rlike(f"(?=[{first_chars}])(?:{symbols})")


def emoticon_replacements(emoticons: Emoticons) -> Column:
    """Return the emoticon replacements as a literal array of ``(turn, symbol, word)`` structs."""
    replacements = [
        {"turn": position, "symbol": symbol, "word": EMOTICON_PREFIX + meaning}
        for position, (symbol, meaning) in enumerate(emoticons)
    ]
    return collection_literal(
        replacements, "array<struct<turn: int, symbol: string, word: string>>"
    )


def replace_emoticons(text: Column, emoticons: Emoticons) -> Column:
    """Replace emoticons with their names, applying the ``(symbol, meaning)`` pairs in order.

    An earlier replacement can remove or create a match for a later one, so a single regex is not
    enough. A one-pass pre-check skips the replacements for the many texts with no emoticons.
    """
    replaced = aggregate(
        emoticon_replacements(emoticons),
        text,
        lambda acc, replacement: replace(
            acc, replacement["symbol"], replacement["word"]
        ),
    )
    return when(has_emoticon(text, emoticons), replaced).otherwise(text)


def words(text: Column) -> Column:
    """Split text on whitespace, dropping empty strings."""
    # Splitting on a plain space avoids compiling a regex for each row.
    normalized = regexp_replace(text, rf"[[^ -~]&&[{WHITE_SPACE}]]", " ")
    return array_remove(split(normalized, " "), "")


def look_up_word(word: Column, lookup: Mapping[str, object], value_type: str) -> Column:
    """Look up the uppercased word, returning null if it is not found."""
    key = upper(word)
    # Check membership first: isin uses a hash set, while a map lookup is a linear scan.
    return when(
        key.isin(list(lookup)),
        try_element_at(collection_literal(lookup, f"map<string, {value_type}>"), key),
    )


def expand_slang(text: Column, slang: Mapping[str, str]) -> Column:
    """Expand whole-word slang non-recursively and join the words with single spaces."""
    expanded = transform(
        words(text), lambda word: coalesce(look_up_word(word, slang, "string"), word)
    )
    return array_join(expanded, " ")


def strip_punctuation(text: Column) -> Column:
    """Remove the 32 ASCII punctuation characters, preserving all others."""
    return regexp_replace(text, r"\p{Punct}", "")


def clean(text: Column, emoticons: Emoticons, slang: Mapping[str, str]) -> Column:
    """Strip tags and URLs, replace emoticons, expand slang, strip punctuation, then lowercase."""
    replaced = let(
        strip_tags_and_urls(text),
        lambda stripped: replace_emoticons(stripped, emoticons),
    )
    return lower(strip_punctuation(expand_slang(replaced, slang)))


def tokens(cleaned: Column, slang: Mapping[str, str]) -> Column:
    """Split cleaned text on each ASCII whitespace character, matching MLlib's ``Tokenizer``.

    Only trailing empty tokens are dropped. An empty string yields a single empty token.
    """
    # Cleaning leaves only plain spaces, unless a slang expansion introduces other whitespace.
    if any(re.search(_CONTROL_SPACE, expansion) for expansion in slang.values()):
        cleaned = regexp_replace(cleaned, _CONTROL_SPACE, " ")
    trimmed = rtrim(cleaned)
    is_blank = (trimmed == "") & (cleaned != "")
    return when(is_blank, array()).otherwise(split(trimmed, " "))


def without_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove tokens that equal a lowercased stop word, preserving order."""
    lowercase_stop_words = sorted({word.lower() for word in stop_words})
    return F.filter(tokens, lambda token: ~token.isin(lowercase_stop_words))


def search_terms(text: Column) -> Column:
    """Extract sequences of letters and decimal digits from the lowercased text."""
    return regexp_extract_all(lower(text), lit(SEARCH_TERM), 0)


def _escape_for_regex(characters: Iterable[str]) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in characters)
