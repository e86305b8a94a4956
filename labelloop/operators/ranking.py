"""Exact top-k, ranks and group sizes without sending a whole table or a hot group to one task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from labelloop.scratch import materialize

HISTOGRAM_BINS = 2048
# Maximum number of rows sorted in a single task to find the cutoff key.
FINAL_SORT_ROWS = 20_000
# Groups with more rows than this are split across tasks.
HOT_GROUP_ROWS = 200_000
MAX_HOT_GROUPS = 100_000


class _KeyRange(NamedTuple):
    """A contiguous range of an ordering, with its row count and each key's minimum and maximum."""

    size: int
    lows: Row
    highs: Row


class Ordering:
    """An ascending row order defined by non-null, jointly unique numeric SQL expressions.

    ``orderBy().limit(k)`` ends in a single task, which fails once k scales with the table size.
    Instead the k-th key is located with histograms, each pass narrowing the search by a factor of
    about ``HISTOGRAM_BINS``, and the result is a filter predicate. No rows are shuffled, but the
    keys are scanned several times, so the input should be materialized. Passing ``bounds`` for
    the first key saves a pass.
    """

    def __init__(
        self, rows: DataFrame, *keys: str, bounds: tuple[float, float] | None = None
    ):
        self._keys = keys
        self._names = [f"key_{position}" for position in range(len(keys))]
        self._rows = rows.selectExpr(*keys).toDF(*self._names)
        self._spans = self._histogram(
            self._rows, _bin_expr("key_0", *bounds) if bounds else "true"
        )
        self.size = sum(key_range.size for key_range in self._spans)

    def first(self, count: int, max_extra_rows: int = 0) -> Column:
        """Return a predicate matching exactly the first ``count`` rows, or all if there are fewer.

        Up to ``max_extra_rows`` subsequent rows may also match if that saves a pass.
        """
        if count <= 0 or count >= self.size:
            return lit(count > 0)
        key_range, rank = _locate_rank(self._spans, count)
        while key_range.size - rank > max_extra_rows:
            bounds = list(zip(self._names, key_range.lows, key_range.highs))
            rows = self._rows.filter(
                " AND ".join(
                    f"{name} BETWEEN {_sql_literal(low)} AND {_sql_literal(high)}"
                    for name, low, high in bounds
                )
            )
            if key_range.size <= FINAL_SORT_ROWS:
                return self._up_to(rows.orderBy(*self._names).offset(rank - 1).first())
            varying_keys = [
                (name, low, high) for name, low, high in bounds if low != high
            ]
            if not varying_keys:
                raise ValueError(
                    f"{key_range.size} rows share the same {', '.join(self._keys)}"
                )
            key_range, rank = _locate_rank(
                self._histogram(rows, _bin_expr(*varying_keys[0])), rank
            )
        return self._up_to(key_range.highs)

    def _histogram(self, rows: DataFrame, bin_expr: str) -> list[_KeyRange]:
        min_max_exprs = [
            expr(
                "struct("
                + ", ".join(f"{agg_func}({name})" for name in self._names)
                + ")"
            )
            for agg_func in ("min", "max")
        ]
        bins = (
            rows.groupBy(expr(bin_expr)).agg(expr("count(*)"), *min_max_exprs).collect()
        )
        return [_KeyRange(*summary) for _, *summary in sorted(bins)]

    def _up_to(self, last: Row) -> Column:
        condition = "true"
        for key, value in reversed(list(zip(self._keys, map(_sql_literal, last)))):
            condition = f"(({key}) < {value} OR ({key}) = {value} AND {condition})"
        return expr(condition)


def _locate_rank(spans: Sequence[_KeyRange], place: int) -> tuple[_KeyRange, int]:
    """Return the key range containing the 1-based rank ``place``, and the rank within it."""
    for key_range in spans:
        if place <= key_range.size:
            return key_range, place
        place -= key_range.size
    raise ValueError("the rows changed while they were being ordered")


def _bin_expr(key: str, low: float, high: float) -> str:
    if isinstance(low, int):
        return f"bigint({key}) div {(high - low) // HISTOGRAM_BINS + 1}L"
    return f"floor(({key} - {_sql_literal(low)}) / {_sql_literal(high - low)} * {HISTOGRAM_BINS})"


def _sql_literal(number: float) -> str:
    return f"bigint('{number}')" if isinstance(number, int) else f"double('{number}')"


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based global row number, in ascending order of jointly unique SQL expressions.

    Each task sorts and numbers one range partition. The partitions are materialized to fix their
    boundaries, and each is then offset by the number of preceding rows.
    """
    keys = [expr(key) for key in order_by]
    partitioned = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    partitioned = materialize(
        partitioned.withColumns(
            {"range_no": spark_partition_id(), "serial": monotonically_increasing_id()}
        ),
        "ranges",
    )
    # One row per task, so the window and the broadcast are bounded by the task count.
    offsets = (
        partitioned.groupBy("range_no")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last_serial"))
        .selectExpr(
            "range_no", "sum(size) OVER (ORDER BY range_no) - last_serial AS shift"
        )
    )
    row_number = col("serial") + col("shift")
    return partitioned.join(broadcast(offsets), "range_no").select(
        *rows.columns, row_number.alias(name)
    )


class ShuffleLayout(NamedTuple):
    """A function that shuffles by group and a secondary key, and the key that splits hot groups."""

    shuffle: Callable[[DataFrame, Column], DataFrame]
    split_by: Column


def with_group_size(
    rows: DataFrame,
    n_rows: int,
    group_col: str,
    name: str,
    weight: str | None = None,
    layout: ShuffleLayout | None = None,
) -> DataFrame:
    """Add each row's group size to a materialized DataFrame of at most ``n_rows`` rows.

    Hot groups get their size from a broadcast join. Only the long tail is shuffled, and none of
    its groups exceeds ``n_rows // MAX_HOT_GROUPS`` rows. The optional ``weight`` column gives the
    number of rows that each row represents, in which case ``n_rows`` must be weighted too.

    A caller that would shuffle all rows next can pass that shuffle as ``layout``. The tail is then
    counted within it, avoiding a separate scan and shuffle.
    """
    size = F.sum(weight) if weight else F.count("*")
    hot_groups = _find_hot_groups(rows, n_rows, group_col, size, 0)
    tagged = _join_hot_groups(rows, group_col, hot_groups)
    if layout:
        # Tail rows use their own weight, which never exceeds the hot group threshold.
        size_or_weight = coalesce("hot_size", weight or lit(1)).alias(name)
        is_hot = col(name) > n_rows // MAX_HOT_GROUPS
        split_key = when(is_hot, layout.split_by)
        shuffled = layout.shuffle(
            tagged.select(*rows.columns, size_or_weight), split_key
        )
        tail_size = F.sum(name).over(Window.partitionBy(group_col, split_key))
        return shuffled.withColumn(name, when(is_hot, col(name)).otherwise(tail_size))

    with_size = tagged.select(*rows.columns, col("hot_size").alias(name))
    in_tail = col(name).isNull()
    tail = with_size.filter(in_tail).withColumn(
        name, size.over(Window.partitionBy(group_col))
    )
    return with_size.filter(~in_tail).union(tail)


def with_group_rank(
    rows: DataFrame, n_rows: int, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``group_size`` and a 1-based ``group_rank`` to each row.

    The input must be materialized and have at most ``n_rows`` rows. Regular groups are ranked with
    a window function and hot groups with a distributed sort. Null keys form their own group.
    """
    group_window = Window.partitionBy(group_col).orderBy(*map(expr, order_by))
    window_columns = {
        "group_size": F.count("*").over(
            group_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
        "group_rank": F.row_number().over(group_window).cast("bigint"),
    }
    hot_groups = _find_hot_groups(rows, n_rows, group_col, F.count("*"), HOT_GROUP_ROWS)
    if hot_groups.isEmpty():
        return rows.withColumns(window_columns)

    offset_expr = "sum(hot_size) OVER (ORDER BY hot_group) - hot_size AS rows_before"
    tagged = _join_hot_groups(rows, group_col, hot_groups.selectExpr("*", offset_expr))
    regular_rows = (
        tagged.filter("hot_size IS NULL")
        .select(*rows.columns)
        .withColumns(window_columns)
    )
    hot_rows = with_global_row_number(
        tagged.filter("hot_size IS NOT NULL"), [group_col, *order_by], "position"
    )
    return regular_rows.unionByName(
        hot_rows.selectExpr(
            *rows.columns,
            "hot_size AS group_size",
            "position - rows_before AS group_rank",
        )
    )


def _find_hot_groups(
    rows: DataFrame, n_rows: int, group_col: str, size: Column, min_threshold: int
) -> DataFrame:
    """Return hot groups and their sizes. At most ``MAX_HOT_GROUPS`` can exceed the threshold."""
    threshold = max(min_threshold, n_rows // MAX_HOT_GROUPS)
    sizes = rows.groupBy(col(group_col).alias("hot_group")).agg(size.alias("hot_size"))
    return materialize(sizes.filter(col("hot_size") > threshold), "hot-groups")


def _join_hot_groups(
    rows: DataFrame, group_col: str, hot_groups: DataFrame
) -> DataFrame:
    return rows.join(broadcast(hot_groups), expr(f"{group_col} <=> hot_group"), "left")
