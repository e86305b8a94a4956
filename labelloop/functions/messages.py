"""Serialization and deserialization of posts as JSON messages."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    get_json_object,
    lit,
    replace,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from labelloop.functions.csv_lines import ID_DIGITS
from labelloop.functions.expressions import let
from labelloop.schemas import CONTENT_COLUMNS, FIELD_COLUMNS

OK = "ok"
MALFORMED = "malformed"
BAD_ID = "bad_id"

_PAYLOAD_SCHEMA = (
    "struct<" + ", ".join(f"`{name}`: variant" for name in FIELD_COLUMNS) + ">"
)
_END_SENTINEL = uuid.uuid4().hex


def encode_post() -> Column:
    """Serialize the post columns as single-line JSON, including null fields."""
    fields = [col(column).alias(name) for name, column in FIELD_COLUMNS.items()]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def decode_post(payload: Column) -> Column:
    """Parse a payload into a struct of ``status`` and the six post columns (null unless ok).

    A payload must be exactly one strict JSON object whose id, number or string, is 1 to 18 digits.
    Fields are read as variants, so a value of the wrong type becomes null instead of being coerced.
    """

    def build_post(fields: Column, post_id: Column) -> Column:
        is_valid = post_id.isNotNull()
        status = when(is_valid, OK).when(fields.isNull(), MALFORMED).otherwise(BAD_ID)
        content = [
            when(is_valid, _parse_string(fields[name])).alias(column)
            for name, column in FIELD_COLUMNS.items()
            if column in CONTENT_COLUMNS
        ]
        target = when(is_valid, _parse_number(fields["target"]))
        return struct(
            status.alias("status"),
            post_id.alias("id"),
            target.alias("target"),
            *content,
        )

    return let(
        _parse_json_fields(payload),
        lambda fields: let(
            _parse_id(fields["id"], payload),
            lambda post_id: build_post(fields, post_id),
        ),
    )


def _parse_json_fields(payload: Column) -> Column:
    # Spark's parser ignores anything after the first value. Wrap the payload in an array ending in
    # a sentinel unknown to producers, so trailing content fails to parse or shifts the sentinel.
    wrapped = try_parse_json(concat(lit("["), payload, lit(f',"{_END_SENTINEL}"]')))
    return let(
        wrapped,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == _END_SENTINEL,
            try_variant_get(pair, "$[0]", _PAYLOAD_SCHEMA),
        ),
    )


def _parse_id(field: Column, payload: Column) -> Column:
    id_string = field.try_cast("string")
    is_digits = id_string.rlike(rf"^{ID_DIGITS}\z")
    has_valid_type = schema_of_variant(field).isin("BIGINT", "STRING")
    # Parsing drops the sign of -0, so detect it by re-parsing with every "-0" replaced by "-1".
    signed_id = get_json_object(replace(payload, lit("-0"), lit("-1")), "$.id")
    is_unsigned = (id_string != "0") | (signed_id == "0")
    return when(is_digits & has_valid_type & is_unsigned, id_string.try_cast("bigint"))


def _parse_string(field: Column) -> Column:
    return when(schema_of_variant(field) == "STRING", field.try_cast("string"))


def _parse_number(field: Column) -> Column:
    is_number = schema_of_variant(field).rlike("^(?:BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, field.try_cast("double"))
