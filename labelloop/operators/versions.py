"""Deduplicate versioned rows, keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    version_col: str | None,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key, summing ``sum_cols`` over the key.

    Rows with the same key and version must be exact duplicates. This uses an aggregation rather
    than a window, so each task reduces a frequently updated key to one row before the shuffle.
    """

    def build_agg_expr(column: str) -> str:
        if column in sum_cols:
            return f"sum({column})"
        return (
            f"max_by({column}, {version_col})"
            if version_col
            else f"any_value({column})"
        )

    agg_exprs = [
        expr(f"{build_agg_expr(name)} AS {name}")
        for name in rows.columns
        if name not in keys
    ]
    return (
        rows.groupBy(*keys).agg(*agg_exprs).selectExpr(*rows.columns)
        if agg_exprs
        else rows.distinct()
    )
