"""Quality snapshot history: point-in-time ratings and changes between snapshots."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lag,
    lead,
    when,
)

from wardline.functions.beds import ADULT, ICU
from wardline.plans.views import get_latest_quality
from wardline.schema import SNAPSHOT_DATE, WEEK


def _snapshot_window() -> WindowSpec:
    return Window.partitionBy("hospital_pk").orderBy(SNAPSHOT_DATE)


def occupancy_by_as_of_rating(facts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute weekly occupancy by the rating in effect that week.

    ``rerated`` counts facts whose hospital's latest rating differs from that one. Snapshots are
    converted to non-overlapping validity intervals, so each fact matches at most one.
    """
    rating_intervals = snapshots.select(
        col("hospital_pk").alias("rated_pk"),
        "quality_rating",
        col(SNAPSHOT_DATE).alias("since"),
        lead(SNAPSHOT_DATE).over(_snapshot_window()).alias("until"),
    )
    as_of_condition = (
        (col("hospital_pk") == col("rated_pk"))
        & (col(WEEK) >= col("since"))
        & (isnull("until") | (col(WEEK) < col("until")))
    )
    latest_ratings = get_latest_quality(snapshots, "quality_rating").withColumnRenamed(
        "quality_rating", "today"
    )
    is_rerated = isnotnull("today") & ~col("today").eqNullSafe(col("quality_rating"))
    return (
        facts.join(rating_intervals, as_of_condition, "left")
        .join(latest_ratings, "hospital_pk", "left")
        .groupBy(WEEK, "quality_rating")
        .agg(
            count("*").alias("num_hospitals"),
            *[
                avg(bed_type.occupancy()).alias(bed_type.name)
                for bed_type in (ADULT, ICU)
            ],
            count_if(is_rerated).alias("rerated"),
        )
    )


def count_rating_transitions(snapshots: DataFrame) -> DataFrame:
    """Count hospitals per snapshot date and transition, with their share of the prior rating."""
    group_cols = [SNAPSHOT_DATE, "from_rating"]
    from_rating_total = F.sum("hospitals").over(Window.partitionBy(*group_cols))
    return (
        snapshots.withColumn(
            "from_rating", lag("quality_rating").over(_snapshot_window())
        )
        .filter(isnotnull("from_rating"))
        .groupBy(*group_cols, col("quality_rating").alias("to_rating"))
        .agg(count("*").alias("hospitals"))
        .withColumn("share", col("hospitals") / from_rating_total)
    )


def find_ownership_changes(
    facts: DataFrame, snapshots: DataFrame, window_days: int = 56
) -> DataFrame:
    """Find ownership changes, with mean adult occupancy in the ``window_days`` before and after."""
    changes = (
        snapshots.filter(isnotnull("type_of_ownership"))
        .select(
            "hospital_pk",
            col(SNAPSHOT_DATE).alias("changed_on"),
            lag("type_of_ownership").over(_snapshot_window()).alias("from_ownership"),
            col("type_of_ownership").alias("to_ownership"),
        )
        .filter(col("from_ownership") != col("to_ownership"))
    )
    weekly_occupancy = facts.select(
        col("hospital_pk").alias("reporter"), WEEK, ADULT.occupancy().alias("occupancy")
    )
    offset = datediff(WEEK, "changed_on")
    join_condition = (col("hospital_pk") == col("reporter")) & offset.between(
        -window_days, window_days - 1
    )
    occupancy_by_period = {
        "before": when(offset < 0, col("occupancy")),
        "after": when(offset >= 0, col("occupancy")),
    }
    return (
        changes.join(weekly_occupancy, join_condition, "left")
        .groupBy(*changes.columns)
        .agg(
            *[
                count(value).alias(f"weeks_{period}")
                for period, value in occupancy_by_period.items()
            ],
            *[
                avg(value).alias(f"occupancy_{period}")
                for period, value in occupancy_by_period.items()
            ],
        )
    )
