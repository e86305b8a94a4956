"""Validation and parsing of individual CSV lines.

Spark's CSV reader silently repairs stray quotes, so a corrupt record would load as an incorrect
post. Lines are therefore validated against a strict record pattern before being split into fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from labelloop.schemas import FIELD_COLUMNS

HEADER = ",".join(FIELD_COLUMNS)
ID_DIGITS = "[0-9]{1,18}"

SKIPPED = "skipped"
MALFORMED = "malformed"
BAD_ID = "bad_id"
BAD_TARGET = "bad_target"
VALID = "valid"
LINE_STATUSES = (SKIPPED, MALFORMED, BAD_ID, BAD_TARGET, VALID)

# Column types, ordered from narrowest to widest.
TYPES = ("bigint", "double", "string")

# Possessive quantifiers prevent a regex stack overflow on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
_RECORD = rf"^{_FIELD}(?:,{_FIELD}){{{len(FIELD_COLUMNS) - 1}}}\z"
_VALID_ID = rf'^{_FIELD},("?){ID_DIGITS}\1,'
_VALID_TARGET = rf'^("?)(?:{_DECIMAL})?\1,'


def verdict(line: Column, *, typed: bool) -> Column:
    """Return the first match in ``LINE_STATUSES``, validating id and target only if ``typed``."""
    status = when(line.isin("", HEADER), SKIPPED).when(~line.rlike(_RECORD), MALFORMED)
    if typed:
        status = status.when(~line.rlike(_VALID_ID), BAD_ID)
        status = status.when(~line.rlike(_VALID_TARGET), BAD_TARGET)
    return status.otherwise(VALID)


def fields(line: Column) -> Column:
    """Split a well-formed line into unquoted field values, preserving whitespace."""

    def unquote(field: Column) -> Column:
        inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), inner).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"), 1)
    return transform(raw_fields, unquote)


def narrowest_type_index(value: Column) -> Column:
    """Return the index in ``TYPES`` of the narrowest type that can represent the value."""
    return (
        when(value.rlike(rf"^-?{ID_DIGITS}\z"), 0)
        .when(value.rlike(rf"^-?{_DECIMAL}(?:[eE][+-]?[0-9]+)?\z"), 1)
        .otherwise(2)
    )
