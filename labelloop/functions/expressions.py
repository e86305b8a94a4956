"""General helpers for building column expressions."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


def collection_literal(value: Any, data_type: str) -> Column:
    """Build one literal from a list or dict; ``F.lit`` would create an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def value_counts(values: Column) -> Column:
    """Count each distinct array element without a shuffle; return sorted ``(value, n)`` structs."""

    def run_length_encode(sorted_values: Column) -> Column:
        run_ends = array_compact(
            transform(
                sorted_values,
                lambda value, i: when(~value.eqNullSafe(get(sorted_values, i + 1)), i),
            )
        )
        return let(
            run_ends,
            lambda ends: transform(
                ends,
                lambda end, i: struct(
                    get(sorted_values, end).alias("value"),
                    (end - coalesce(get(ends, i - 1), lit(-1))).alias("n"),
                ),
            ),
        )

    return let(sort_array(values), run_length_encode)
