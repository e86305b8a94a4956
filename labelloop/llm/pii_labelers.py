"""Labeling functions that vote on spans: 1 for PII, -1 for not PII, 0 to abstain.

Each labeler takes a struct of ``kind``, ``valid``, ``value`` and the text ``before`` and ``after``
the span, and returns a vote. Labelers may be noisy, since their reliability is estimated.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, regexp_count, when

type Labeler = Callable[[Column], Column]

# Common given and family names in English, Spanish, French and German.
GIVEN_NAMES = """Alice Ana Andreas Anna Barbara Carlos Carmen Charles Claire Daniel David Elizabeth
    Emily Emma Hans James Jane Jean Jennifer John Jose José Juan Julia Klaus Laura Linda Luis Maria
    María Marie Mark Mary Michael Patricia Paul Peter Pierre Richard Robert Sarah Sophie Stefan
    Susan Thomas William""".split()
FAMILY_NAMES = """Anderson Becker Bernard Brown Davis Dubois Durand Fernández Fischer Garcia García
    González Johnson Jones Lee López Martin Martínez Meyer Miller Moore Moreau Müller Petit Pérez
    Rodríguez Schmidt Schneider Smith Sánchez Taylor Wagner Weber Williams Wilson""".split()
# Words indicating that a capitalised phrase is not a person's name.
IMPERSONAL_WORDS = (
    """Association Bank City Commons Company Corporation Department Foundation Inc
    Institute Licence License Ltd National Public Republic States Street United
    University""".split()
)
STREET_TYPES = (
    """Ave Avenue Blvd Boulevard Court Dr Drive Lane Ln Place Rd Road St Street
    Way""".split()
)
# Prefixes of API keys issued by public services.
KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ glpat- sk- sk_live_ xoxb- xoxp-".split()
# Context keywords that precede PII, keyed by the span kinds they apply to.
PERSONAL_CUES = {
    ("email", "mailbox"): "e-?mail|contact|write to",
    ("ip", "host"): "ip|host|client|address",
    ("card", "account", "number"): "account|card|iban|passport|ssn",
    ("phone", "number"): "call|fax|mobile|phone|tel",
    ("address",): "address|lives?|living|resides?|ship to",
    ("date",): "birth|birthday|born|dob",
    ("secret",): "bearer|key|apikey|passwd|password|pwd|secret|token",
    ("name",): "dear|dr|mr|mrs|ms|name|patient|regards|signed|sincerely",
}
# Context keywords that precede non-personal identifiers.
IMPERSONAL_CUES = (
    "build|checksum|commit|doi|invoice|isbn|md5|order|release|sha[0-9]*|sku|version"
)


def _vote(positive: Column, negative: Column) -> Column:
    return when(positive, 1).when(negative, -1).otherwise(0)


def _has_word(
    text_col: Column, words: list[str], suffix_pattern: str = r"(?: |$)"
) -> Column:
    return text_col.rlike(f"(?:^| )(?:{'|'.join(words)}){suffix_pattern}")


def _preceded_by_cue(span: Column, cues: str) -> Column:
    return span["before"].rlike(
        rf"(?i)(?<!\p{{L}})(?:{cues})(?: (?:at|by|is|me|no|number|on))*\W*$"
    )


def check_digits(span: Column) -> Column:
    """Pattern: vote on whether the span passes its kind's range, length or checksum validation."""
    return _vote(span["valid"], ~span["valid"])


def known_format(span: Column) -> Column:
    """Pattern: vote for known PII formats and against other numbers or dates with no PII cue."""
    pattern = (
        r"^(?:(?:\+1 )?(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}|\d{3}-\d{2}-\d{4})$"
    )
    matches_format = span["value"].rlike(pattern) | span["kind"].isin(
        "email", "mailbox", "host"
    )
    return _vote(
        matches_format, span["kind"].isin("number", "date") & (personal_cue(span) == 0)
    )


def looks_random(span: Column) -> Column:
    """Pattern: vote for long tokens that alternate between digits and letters.

    Vote against other tokens unless they have a PII cue or a known key prefix.
    """
    transitions = regexp_count(span["value"], lit("[0-9][A-Za-z]"))
    is_token = span["kind"] == "secret"
    is_random = (length(span["value"]) >= 16) & (transitions > 2)
    lacks_evidence = (personal_cue(span) == 0) & (key_prefix(span) == 0)
    return _vote(is_token & is_random, is_token & lacks_evidence)


def key_prefix(span: Column) -> Column:
    """Gazetteer: vote for tokens that start with a known API key prefix."""
    has_prefix = span["value"].rlike(f"^(?:{'|'.join(KEY_PREFIXES)}).{{12}}")
    return _vote((span["kind"] == "secret") & has_prefix, lit(False))


def given_name(span: Column) -> Column:
    """Gazetteer: vote for capitalised phrases with a known given name before the last word.

    Vote against other phrases unless they have a known family name or a PII cue.
    """
    is_phrase = span["kind"] == "name"
    has_given_name = _has_word(span["value"], GIVEN_NAMES, " ")
    lacks_evidence = ~_has_word(span["value"], FAMILY_NAMES) & (personal_cue(span) == 0)
    return _vote(is_phrase & has_given_name, is_phrase & lacks_evidence)


def family_name(span: Column) -> Column:
    """Gazetteer: vote for phrases ending in a family name and against institutions or places."""
    is_phrase = span["kind"] == "name"
    has_surname = _has_word(span["value"], FAMILY_NAMES, "$")
    return _vote(
        is_phrase & has_surname, is_phrase & _has_word(span["value"], IMPERSONAL_WORDS)
    )


def street_type(span: Column) -> Column:
    """Gazetteer: vote on whether an address candidate contains a street type."""
    is_address = span["kind"] == "address"
    return _vote(is_address & _has_word(span["value"], STREET_TYPES), is_address)


def personal_cue(span: Column) -> Column:
    """Context: vote for spans preceded by a PII cue for their kind."""
    has_cue = lit(False)
    for kinds, cues in PERSONAL_CUES.items():
        has_cue |= span["kind"].isin(*kinds) & _preceded_by_cue(span, cues)
    return _vote(has_cue, lit(False))


def impersonal_cue(span: Column) -> Column:
    """Context: vote against spans preceded by a non-PII cue such as "version" or "order"."""
    return _vote(lit(False), _preceded_by_cue(span, IMPERSONAL_CUES))


LABELERS: Mapping[str, Labeler] = {
    labeler.__name__: labeler
    for labeler in (
        check_digits,
        known_format,
        looks_random,
        key_prefix,
        given_name,
        family_name,
        street_type,
        personal_cue,
        impersonal_cue,
    )
}
