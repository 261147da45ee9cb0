"""Weekly occupancy, ICU strain and COVID load trends for hospitals and states."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    get,
    isnotnull,
    lag,
    struct,
    try_divide,
    unix_date,
)

from wardline.functions.beds import ADULT, ICU, STRAIN_THRESHOLD
from wardline.operators.weeks import build_week_calendar, with_run_start
from wardline.schema import COVID_INPATIENTS, WEEK

# Round sums before comparing them, so that floating-point summation order cannot break a tie.
_LOAD_DECIMALS = 6


def compute_rolling_occupancy(facts: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute each fact's pooled occupancy and mean COVID load over trailing ``window_days``."""
    rolling_window = (
        Window.partitionBy("hospital_pk")
        .orderBy("day")
        .rangeBetween(1 - window_days, 0)
    )
    occupancy_cols = []
    for bed_type in (ADULT, ICU):
        used, available = (
            F.sum(column).over(rolling_window) for column in bed_type.paired()
        )
        occupancy_cols.append(
            try_divide(used, available).alias(f"{bed_type.name}_occupancy")
        )
    return facts.withColumn("day", unix_date(WEEK)).select(
        "hospital_pk",
        WEEK,
        count("*").over(rolling_window).alias("weeks_in_span"),
        *occupancy_cols,
        avg(COVID_INPATIENTS).over(rolling_window).alias("covid_mean"),
    )


def find_strain_episodes(
    facts: DataFrame, threshold: float = STRAIN_THRESHOLD
) -> DataFrame:
    """Find each hospital's consecutive weeks of ICU occupancy >= ``threshold``, and their peaks."""
    occupancy = col("occupancy")
    weekly_occupancy = facts.select(
        "hospital_pk", WEEK, ICU.occupancy().alias("occupancy")
    )
    return (
        with_run_start(
            weekly_occupancy,
            "first_week",
            ["hospital_pk"],
            WEEK,
            occupancy >= threshold,
        )
        .filter(occupancy >= threshold)
        .groupBy("hospital_pk", "first_week")
        .agg(
            F.max(WEEK).alias("last_week"),
            count("*").alias("weeks"),
            F.max(occupancy).alias("peak_occupancy"),
            _peak_week(occupancy).alias("peak_week"),
        )
    )


def _peak_week(value: Column) -> Column:
    """Return an aggregate expression for the earliest week with the maximum ``value``."""
    return F.min(struct(-value, WEEK))[WEEK]


def compute_covid_growth(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Compute each state's COVID inpatient growth ratio relative to the previous loaded week.

    Only hospitals that reported a value in both weeks are included.
    """
    calendar = build_week_calendar(
        facts, WEEK, previous_week=lambda weeks, index: get(weeks, index - 1)
    )
    hospital_window = Window.partitionBy("hospital_pk").orderBy(WEEK)
    return (
        facts.filter(isnotnull(COVID_INPATIENTS))
        .withColumn("last_report", lag(WEEK).over(hospital_window))
        .withColumn("last_count", lag(COVID_INPATIENTS).over(hospital_window))
        .join(calendar, WEEK)
        .filter(col("last_report") == col("previous_week"))
        .join(states, "hospital_pk")
        .groupBy("state", WEEK, "previous_week")
        .agg(
            count("*").alias("hospitals"),
            F.sum(COVID_INPATIENTS).alias("covid_now"),
            F.sum("last_count").alias("covid_before"),
        )
        .withColumn("growth", try_divide("covid_now", "covid_before"))
    )


def find_covid_peaks(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Find each state's COVID peak, weeks at or above half of it, and lag behind the national peak."""
    state_totals = (
        facts.filter(isnotnull(COVID_INPATIENTS))
        .join(states, "hospital_pk")
        .groupBy("state", WEEK)
        .agg(F.sum(COVID_INPATIENTS).alias("inpatients"))
    )
    covid_load = F.round("inpatients", _LOAD_DECIMALS)
    national_totals = state_totals.groupBy(WEEK).agg(
        F.sum("inpatients").alias("inpatients")
    )
    national_peak_week = national_totals.agg(_peak_week(covid_load)).scalar()
    return (
        state_totals.withColumn(
            "peak", F.max(covid_load).over(Window.partitionBy("state"))
        )
        .groupBy("state")
        .agg(
            _peak_week(covid_load).alias("peak_week"),
            F.max(covid_load).alias("peak_load"),
            count_if(covid_load >= col("peak") / 2).alias("weeks_above_half"),
        )
        .withColumn("days_after_nation", datediff("peak_week", national_peak_week))
    )
