"""Transformations that build the weekly report tables.

``facts`` holds rows of ``weekly_logs``; ``states`` and ``latest_quality`` are the lookups from
:mod:`wardline.plans.views`. ``week`` is the selected week as a column expression, and filters on it
are pushed down to the scan. Hospitals are grouped by their latest rating, even for past weeks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    isnotnull,
    lit,
    zeroifnull,
)

from wardline.functions.beds import (
    ADULT,
    PEDIATRIC,
    BED_TYPES,
    total_occupancy,
    total_occupied,
)
from wardline.functions.parsing import rating_to_int
from wardline.functions.text import yes_no
from wardline.operators.reshape import melt
from wardline.schema import COVID_INPATIENTS, WEEK
from wardline.sources.tables import TableSource

# Number of loaded weeks in the bed summary, up to and including the selected week.
SUMMARY_WEEKS = 5

OCCUPANCY_SERIES = {
    name: name for name in (*[bed_type.name for bed_type in BED_TYPES], "total")
}
BEDS_USED_SERIES = {"all_beds": "all", "covid_beds": "covid"}


def selected_week(tables: TableSource, week: date | None = None) -> Column:
    """Return ``week`` as a date literal, defaulting to the latest loaded week."""
    return lit(week or max(tables.weeks(), default=None)).cast("date")


def end_week(week: date | None = None) -> Column:
    """Return a series' upper bound. The ``date.max`` default avoids looking up the latest week."""
    return lit(week or date.max)


def get_loaded_weeks(facts: DataFrame) -> DataFrame:
    """Return the distinct weeks in ``facts`` in descending order."""
    return facts.select(WEEK).distinct().orderBy(desc(WEEK))


def count_records_per_week(facts: DataFrame) -> DataFrame:
    """Count the facts in each loaded week, oldest week first."""
    return facts.groupBy(WEEK).agg(count("*").alias("records_loaded")).orderBy(WEEK)


def sum_beds_by_state_week(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Sum available and used beds by state and week. Each sum ignores nulls independently."""
    measures = {}
    for bed_type in (ADULT, PEDIATRIC):
        measures[f"{bed_type.name}_beds_available"] = bed_type.available
        measures[f"{bed_type.name}_beds_used"] = bed_type.occupied
    measures["covid_beds_used"] = COVID_INPATIENTS
    by_state = facts.join(states, "hospital_pk").groupBy("state", WEEK)
    return by_state.agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )


def build_bed_summary(
    facts: DataFrame,
    states: DataFrame,
    loaded_weeks: list[date],
    report_week: date | None = None,
) -> DataFrame:
    """Sum beds by state for the last ``SUMMARY_WEEKS`` up to ``report_week``, latest first."""
    summary_weeks = [
        week for week in loaded_weeks if week <= (report_week or date.max)
    ][-SUMMARY_WEEKS:]
    totals = sum_beds_by_state_week(facts.filter(col(WEEK).isin(summary_weeks)), states)
    return totals.withColumnRenamed(WEEK, "week").orderBy("state", desc("week"))


def mean_occupancy(
    facts: DataFrame, latest_quality: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute unweighted mean occupancy per group, so small and large hospitals count equally."""
    return (
        facts.join(latest_quality, "hospital_pk")
        .groupBy(*group_cols)
        .agg(
            *[avg(bed_type.occupancy()).alias(bed_type.name) for bed_type in BED_TYPES],
            avg(total_occupancy()).alias("total"),
            count("*").alias("num_hospitals"),
        )
    )


def occupancy_by_rating(
    facts: DataFrame, latest_quality: DataFrame, week: Column
) -> DataFrame:
    """Compute mean occupancy by rating for the selected week, with unrated hospitals last."""
    rating_col = "quality_rating"
    return mean_occupancy(
        facts.filter(col(WEEK) == week), latest_quality, rating_col
    ).orderBy(rating_col)


def sum_beds_used(facts: DataFrame) -> DataFrame:
    """Sum beds in use per week. A fact missing a bed type contributes only to ``covid_beds``."""
    return facts.groupBy(WEEK).agg(
        F.sum(total_occupied()).alias("all_beds"),
        F.sum(COVID_INPATIENTS).alias("covid_beds"),
    )


def sum_beds_used_until(facts: DataFrame, week: Column) -> DataFrame:
    """Sum beds in use for each week up to and including the selected week, oldest first."""
    return sum_beds_used(facts.filter(col(WEEK) <= week)).orderBy(WEEK)


def rating_by_state(states: DataFrame, latest_quality: DataFrame) -> DataFrame:
    """Average the latest ratings by state, highest first, over hospitals that have a snapshot."""
    numeric_rating = rating_to_int(col("quality_rating"))
    return (
        states.join(latest_quality, "hospital_pk")
        .groupBy("state")
        .agg(
            avg(numeric_rating).alias("avg_quality_rating"),
            count(numeric_rating).alias("num_hospitals_rated"),
            count("*").alias("total_hospitals"),
        )
        .orderBy(desc_nulls_last("avg_quality_rating"), "state")
    )


def covid_by_ownership(
    facts: DataFrame, latest_quality: DataFrame, week: Column
) -> DataFrame:
    """Sum COVID inpatients by week and latest ownership type, up to the selected week."""
    return (
        facts.filter(col(WEEK) <= week)
        .join(latest_quality, "hospital_pk")
        .groupBy(WEEK, "type_of_ownership")
        .agg(F.sum(COVID_INPATIENTS).alias("covid_cases"))
        .orderBy(WEEK, asc_nulls_last("type_of_ownership"))
    )


def emergency_by_state(
    facts: DataFrame, states: DataFrame, latest_quality: DataFrame, week: Column
) -> DataFrame:
    """Sum the week's beds in use by state and emergency services status, keeping the null group."""
    return (
        facts.filter(col(WEEK) == week)
        .join(states, "hospital_pk")
        .join(latest_quality, "hospital_pk")
        .groupBy("state", yes_no(col("emergency_services")).alias("emergency_group"))
        .agg(
            *[
                F.sum(bed_type.occupied).alias(f"{bed_type.name}_beds_in_use")
                for bed_type in BED_TYPES
            ],
            F.sum(COVID_INPATIENTS).alias("covid_beds_in_use"),
        )
        .orderBy("state", desc_nulls_first("emergency_group"))
    )


def emergency_chart(by_state: DataFrame) -> DataFrame:
    """Sum :func:`emergency_by_state` to national totals and unpivot, excluding the null group."""
    labels = {f"{bed_type.name}_beds_in_use": bed_type.label for bed_type in BED_TYPES}
    national_totals = (
        by_state.filter(isnotnull("emergency_group"))
        .groupBy("emergency_group")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in labels])
    )
    return melt(national_totals, ["emergency_group"], labels, "bed_type", "beds_in_use")


def occupancy_chart(by_rating: DataFrame) -> DataFrame:
    """Unpivot :func:`occupancy_by_rating` into one series per bed type."""
    return melt(
        by_rating, ["quality_rating"], OCCUPANCY_SERIES, "bed_type", "avg_fraction_used"
    )


def beds_used_chart(by_week: DataFrame) -> DataFrame:
    """Unpivot :func:`sum_beds_used_until` into the ``all`` and ``covid`` series."""
    return melt(by_week, [WEEK], BEDS_USED_SERIES, "bed_type", "beds_used")
