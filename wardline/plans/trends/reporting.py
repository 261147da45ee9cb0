"""Completeness and plausibility of hospital reporting, using the loaded weeks as the calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    get,
    isnotnull,
    last,
    lead,
    lit,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from wardline.functions.beds import total_occupied
from wardline.operators.weeks import build_week_calendar, with_run_start
from wardline.schema import (
    ADULT_AVAILABLE,
    ADULT_OCCUPIED,
    COVID_INPATIENTS,
    ICU_OCCUPIED,
    MEASURES,
    WEEK,
)


def find_reporting_gaps(facts: DataFrame) -> DataFrame:
    """Find the ranges of loaded weeks that each hospital missed after its first report."""
    calendar = build_week_calendar(
        facts,
        WEEK,
        weeks_left=lambda weeks, index: size(weeks) - index,
        week_before=lambda weeks, index: get(weeks, index - 1),
        first_missed=lambda weeks, index: get(weeks, index + 1),
        newest=lambda weeks, _: array_max(weeks),
    )
    hospital_window = Window.partitionBy("hospital_pk").orderBy(WEEK)
    next_weeks_left = lead("weeks_left", default=0).over(hospital_window)
    return (
        facts.join(calendar, WEEK)
        .select(
            "hospital_pk",
            "first_missed",
            coalesce(lead("week_before").over(hospital_window), "newest").alias(
                "last_missed"
            ),
            (col("weeks_left") - next_weeks_left - 1)
            .cast("bigint")
            .alias("weeks_missed"),
            (next_weeks_left == 0).alias("ongoing"),
        )
        .filter(col("weeks_missed") > 0)
    )


def compute_reporting_coverage(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the share of each state's hospitals seen so far that reported in each week."""
    first_week = F.min(WEEK).over(Window.partitionBy("hospital_pk"))
    weekly_counts = (
        facts.select(
            "hospital_pk", WEEK, total_occupied().isNotNull().alias("complete")
        )
        .withColumn("is_first", col(WEEK) == first_week)
        .join(states, "hospital_pk")
        .groupBy("state", WEEK)
        .agg(
            count("*").alias("reporting"),
            count_if("is_first").alias("first_time"),
            count_if("complete").alias("with_totals"),
        )
        .withColumn(
            "expected",
            F.sum("first_time").over(Window.partitionBy("state").orderBy(WEEK)),
        )
    )
    count_cols = [
        when(col("reported"), col(name)).otherwise(0).alias(name)
        for name in ("reporting", "first_time", "with_totals")
    ]
    return (
        _fill_missing_weeks(weekly_counts, "state", facts, to_the_end=True)
        .select("state", WEEK, "expected", *count_cols)
        .withColumn("coverage", col("reporting") / col("expected"))
    )


def forward_fill_measures(facts: DataFrame) -> DataFrame:
    """Forward-fill each hospital's missing weeks and null measures with the last known values."""
    hospital_window = Window.partitionBy("hospital_pk").orderBy(WEEK)
    measures = {
        "adult_beds_used": ADULT_OCCUPIED,
        "icu_beds_used": ICU_OCCUPIED,
        "covid_beds_used": COVID_INPATIENTS,
    }
    last_adult_week = F.max(when(isnotnull(ADULT_OCCUPIED), col(WEEK))).over(
        hospital_window
    )
    last_known = facts.select(
        "hospital_pk",
        WEEK,
        *[
            last(measures[name], ignorenulls=True).over(hospital_window).alias(name)
            for name in measures
        ],
        last_adult_week.alias("adult_week"),
    )
    staleness_days = datediff(WEEK, "adult_week").alias("adult_age_days")
    filled = _fill_missing_weeks(last_known, "hospital_pk", facts, to_the_end=False)
    return filled.select("hospital_pk", WEEK, "reported", *measures, staleness_days)


def _fill_missing_weeks(
    df: DataFrame, key: str, facts: DataFrame, to_the_end: bool
) -> DataFrame:
    """Forward-fill each key's rows into its missing loaded weeks; ``reported`` flags originals.

    A key's last row is filled through the latest loaded week only if ``to_the_end`` is true.
    """
    calendar = build_week_calendar(
        facts, WEEK, weeks_left=lambda weeks, index: size(weeks) - index
    )
    next_weeks_left = lead("weeks_left").over(Window.partitionBy(key).orderBy(WEEK))
    fill_until = coalesce(
        next_weeks_left + 1, lit(1) if to_the_end else col("weeks_left")
    )
    return (
        df.join(calendar, WEEK)
        .withColumn("until", fill_until)
        .withColumn("weeks_left", explode(sequence("weeks_left", "until")))
        .withColumnRenamed(WEEK, "source_week")
        .join(calendar, "weeks_left")
        .withColumn("reported", col(WEEK) == col("source_week"))
    )


def find_unchanged_runs(facts: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Find consecutive weeks in which a hospital with adult patients reported identical values."""
    runs = with_run_start(facts, "first_week", ["hospital_pk"], WEEK, struct(*MEASURES))
    return (
        runs.filter(col(ADULT_OCCUPIED) > 0)
        .groupBy("hospital_pk", "first_week")
        .agg(
            F.max(WEEK).alias("last_week"),
            count("*").alias("weeks"),
            F.max(ADULT_OCCUPIED).alias(ADULT_OCCUPIED),
        )
        .filter(col("weeks") >= min_weeks)
    )


def find_size_outliers(
    facts: DataFrame, factor: float = 3.0, min_weeks: int = 5
) -> DataFrame:
    """Find adult bed counts more than ``factor`` times above or below a hospital's lower median."""
    beds = col("reported_beds")
    median_beds = col("usual_beds")
    rank_window = Window.partitionBy("hospital_pk").orderBy(beds)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_weeks = count("*").over(full_window)
    is_median = (row_number().over(rank_window) == ceil(num_weeks / 2)) & (
        num_weeks >= min_weeks
    )
    direction = when(beds > median_beds * factor, "high").when(
        beds * factor < median_beds, "low"
    )
    return (
        facts.select("hospital_pk", WEEK, col(ADULT_AVAILABLE).alias("reported_beds"))
        .filter(beds > 0)
        .withColumn("usual_beds", when(is_median, beds))
        .withColumn("usual_beds", F.max(median_beds).over(full_window))
        .withColumn("direction", direction)
        .filter(isnotnull("direction"))
    )
