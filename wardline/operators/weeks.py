"""Build the calendar of a weekly table and find runs of consecutive weeks (gaps and islands)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    datediff,
    lag,
    posexplode,
    sort_array,
    when,
)

DAYS_PER_WEEK = 7


def build_week_calendar(
    df: DataFrame, week_col: str, **column_builders: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return one row per distinct week, with a column for each of ``column_builders``.

    Each builder takes the sorted array of all weeks and the current week's 0-based index in it.
    The result grows by 52 rows a year regardless of table size, so it has a broadcast hint.
    """
    weeks_df = (
        df.select(week_col)
        .distinct()
        .agg(sort_array(collect_list(week_col)).alias("_weeks"))
    )
    indexed_df = weeks_df.select(
        "_weeks", posexplode("_weeks").alias("_index", week_col)
    )
    columns = [
        build(col("_weeks"), col("_index")).alias(name)
        for name, build in column_builders.items()
    ]
    return broadcast(indexed_df.select(week_col, *columns))


def with_run_start(
    df: DataFrame, output_col: str, keys: Sequence[str], week_col: str, value: Column
) -> DataFrame:
    """Add ``output_col``, the first week of the row's run of consecutive weeks of equal ``value``.

    Expects one row per key and week, so window partitions are bounded by the number of weeks.
    """
    window = Window.partitionBy(*keys).orderBy(week_col)
    is_consecutive = datediff(week_col, lag(week_col).over(window)).eqNullSafe(
        DAYS_PER_WEEK
    )
    continues_run = is_consecutive & value.eqNullSafe(lag(value).over(window))
    run_starts_df = df.withColumn(output_col, when(~continues_run, col(week_col)))
    return run_starts_df.withColumn(output_col, F.max(output_col).over(window))
