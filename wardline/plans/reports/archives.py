"""Report data precomputed for all weeks, so that switching weeks only requires a lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, posexplode, sort_array

from wardline.operators.reshape import union_by_name
from wardline.operators.weeks import build_week_calendar
from wardline.plans.reports import weekly
from wardline.schema import WEEK


def build_filter_options(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the week and state filter options. The latest week comes first and is the default."""
    weeks = _rank_distinct_values("week", facts.select(WEEK), ascending=False)
    states = _rank_distinct_values("state", locations.select("state"), ascending=True)
    is_default = (col("filter_name") == "week") & (col("list_position") == 1)
    return weeks.union(states).withColumn("is_default", is_default)


def _rank_distinct_values(
    filter_name: str, df: DataFrame, ascending: bool
) -> DataFrame:
    """Rank a column's distinct values. Cardinality must be low, as they go into a single array."""
    sorted_values = sort_array(collect_list(df.columns[0]), ascending).alias("menu")
    options = (
        df.distinct()
        .agg(sorted_values)
        .select(posexplode("menu").alias("index", "option"))
    )
    return options.select(
        lit(filter_name).alias("filter_name"),
        col("option").cast("string").alias("option_value"),
        (col("index") + 1).alias("list_position"),
    )


def build_all_bed_summaries(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Build every loaded week's bed summary, aggregating once and exploding only the totals."""
    calendar = build_week_calendar(
        facts,
        WEEK,
        shown_in=lambda weeks, index: F.slice(weeks, index + 1, weekly.SUMMARY_WEEKS),
    )
    totals = weekly.sum_beds_by_state_week(facts, states)
    exploded_weeks = posexplode("shown_in").alias("weeks_back", "selected_week")
    measures = [name for name in totals.columns if name not in ("state", WEEK)]
    return (
        totals.join(calendar, WEEK)
        .select("*", exploded_weeks)
        .select(
            "selected_week", "state", col(WEEK).alias("week"), "weeks_back", *measures
        )
    )


def build_chart_series(facts: DataFrame, latest_quality: DataFrame) -> DataFrame:
    """Build the ``occupancy`` and ``beds_used`` series of all loaded weeks in long format."""
    charts = {
        "occupancy": (
            weekly.mean_occupancy(facts, latest_quality, WEEK, "quality_rating"),
            weekly.OCCUPANCY_SERIES,
        ),
        "beds_used": (
            weekly.sum_beds_used(facts).withColumn(
                "quality_rating", lit(None).cast("string")
            ),
            weekly.BEDS_USED_SERIES,
        ),
    }
    return union_by_name(
        df.withColumnsRenamed(series).unpivot(
            [lit(chart).alias("chart"), WEEK, "quality_rating"],
            list(series.values()),
            "bed_type",
            "value",
        )
        for chart, (df, series) in charts.items()
    )
