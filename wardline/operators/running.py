"""Running totals, ranks and medians for groups too large for a single task.

A window function shuffles each group to one task. To avoid that, each group is split into range
buckets on its order column. A window runs within each bucket, and its result is combined with the
accumulated subtotals of the preceding buckets. Results are exact regardless of bucket boundaries.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    rint,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from wardline.functions.logic import bit_mask
from wardline.sources.scratch import Scratch

RangeBucketer = Callable[[Column], Column]
"""Maps an order value to its range bucket. Must be monotonically non-decreasing."""


class RunningAggregate(NamedTuple):
    """An aggregate function and a null-safe function that merges two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = RunningAggregate(F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))
MIN = RunningAggregate(F.min, least)
MAX = RunningAggregate(F.max, greatest)

# For distinct 64-bit integers, no window partition at any of the three levels exceeds 2 ** 24 rows.
INTEGER_RANGES: tuple[RangeBucketer, ...] = (
    lambda value: shiftright(value, 16),
    lambda value: shiftright(value, 24),
)


def fixed_width_ranges(width: float) -> tuple[RangeBucketer]:
    """Return a fixed-width range bucketer for values of a known scale."""
    return (lambda value: rint(value / width),)


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: str,
    ranges: Sequence[RangeBucketer],
    how: RunningAggregate = SUM,
    total: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``value`` over the preceding rows in each group.

    ``order`` must be unique within a group; keys may be null. The first entry of ``ranges`` buckets
    the order column, and each further entry buckets the previous level. If set, ``total`` names an
    extra column for the whole group's aggregate. With no preceding rows, a sum is 0 and a minimum
    or maximum is null.
    """
    if not ranges:
        group_window = Window.partitionBy(*keys)
        null_offset = lit(None)
        new_columns = {
            output_col: how.combine(
                _aggregate_preceding(value, group_window.orderBy(order), how),
                null_offset,
            )
        }
        if total:
            new_columns[total] = how.aggregate(value).over(group_window)
        return df.withColumns(new_columns)

    # A struct key makes the join null-safe and lets the window reuse the join's shuffle.
    partition_key = struct(*keys, ranges[0](col(order)).alias("_range"))
    bucketed_df = df.withColumn("_part", partition_key)
    subtotals_df = bucketed_df.groupBy("_part").agg(
        how.aggregate(value).alias("_subtotal")
    )
    offset_col = f"_carried_{len(ranges)}"
    offsets_df = with_running_aggregate(
        subtotals_df.select("_part.*", "_subtotal"),
        offset_col,
        col("_subtotal"),
        keys=keys,
        order="_range",
        ranges=ranges[1:],
        how=how,
        total=total,
    ).withColumn("_part", struct(*keys, "_range"))
    bucket_agg = _aggregate_preceding(
        value, Window.partitionBy("_part").orderBy(order), how
    )
    return (
        bucketed_df.join(offsets_df.drop(*keys, "_range", "_subtotal"), "_part")
        .withColumn(output_col, how.combine(bucket_agg, col(offset_col)))
        .drop("_part", offset_col)
    )


def _aggregate_preceding(
    value: Column, window: WindowSpec, how: RunningAggregate
) -> Column:
    return how.aggregate(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def with_group_row_number(
    subset_df: DataFrame,
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order: str,
) -> DataFrame:
    """Add to each row of ``subset_df`` its 1-based row number within its group in ``df``.

    ``order`` is a unique integer column and may have gaps. The remaining rows are not shuffled or
    sorted: each task pre-aggregates them into bitmaps, one word per 64 order values. ``subset_df``
    may omit keys that are functionally dependent on the other keys; these are added to the result.
    """
    word_index = shiftright(order, 6).alias("_word")
    bit_index = col(order).bitwiseAND(63)
    bitmaps_df = df.groupBy(*keys, word_index).agg(
        bit_or(bit_mask(bit_index)).alias("_bits")
    )
    offsets_df = with_running_aggregate(
        bitmaps_df,
        output_col,
        bit_count("_bits"),
        keys=keys,
        order="_word",
        ranges=INTEGER_RANGES,
    )
    prefix_bits = call_function("shiftleft", col("_bits"), (63 - bit_index).cast("int"))
    join_keys = [key for key in keys if key in subset_df.columns]
    # A struct key makes the join null-safe.
    offsets_df = offsets_df.withColumn("_word", struct(*join_keys, "_word")).drop(
        *join_keys
    )
    joined_df = subset_df.withColumn("_word", struct(*join_keys, word_index)).join(
        offsets_df, "_word"
    )
    return joined_df.withColumn(
        output_col, col(output_col) + bit_count(prefix_bits)
    ).drop("_word", "_bits")


def with_running_totals(
    df: DataFrame, order: Sequence[str | Column], scratch: Scratch, **values: Column
) -> DataFrame:
    """Add a global cumulative sum by ``order`` for each of ``values``, including the current row.

    Spark's range partitioner picks the boundaries, so ``order`` may have any type and distribution.
    The partitioned rows are materialized because recomputing them would produce different
    boundaries. The offsets table has one row per shuffle partition.
    """
    partitioned_df = df.withColumns(values).repartitionByRange(*order)
    partitioned_df = scratch.keep(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    subtotals_df = partitioned_df.groupBy("_range").agg(
        *[F.sum(name).alias(name) for name in values]
    )
    offset_exprs = [
        _aggregate_preceding(col(name), Window.orderBy("_range"), SUM).alias(name)
        for name in values
    ]
    offsets_df = subtotals_df.select("_range", struct(*offset_exprs).alias("_carried"))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(window) + zeroifnull(f"_carried.{name}")
        for name in values
    }
    joined_df = partitioned_df.join(broadcast(offsets_df), "_range")
    return joined_df.withColumns(totals).drop("_range", "_carried")


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranges: Sequence[RangeBucketer]
) -> DataFrame:
    """Return ``rows_below``, ``rows_at`` and ``group_rows`` for each group and distinct value.

    Duplicate values are counted before the shuffle, so a heavily skewed value reduces to one row.
    """
    counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("rows_at"))
    return with_running_aggregate(
        counts_df,
        "rows_below",
        col("rows_at"),
        keys=keys,
        order=value_col,
        ranges=ranges,
        total="group_rows",
    )


def _covers_position(position: Column) -> Column:
    return (position - col("rows_below")).between(1, col("rows_at"))


def is_lower_median() -> Column:
    """Return whether a :func:`value_ranks` row holds the value at position ceiling(n / 2)."""
    return _covers_position(ceil(col("group_rows") / 2))


def is_upper_median() -> Column:
    """Return whether a :func:`value_ranks` row holds the value at position floor(n / 2) + 1."""
    return _covers_position(floor(col("group_rows") / 2) + 1)
