"""Streaming monitors for the capacity feed: totals by state, reject rates, and ICU alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    last,
    lead,
    lit,
    to_date,
    when,
)

from wardline.functions.beds import ICU, STRAIN_THRESHOLD
from wardline.functions.rules import RULE_NAMES
from wardline.operators.keys import (
    bloom_semi_join,
    first_per_key,
    last_per_key,
    prune_date_partitions,
)
from wardline.operators.reshape import union_by_name
from wardline.plans.feeds.cleaning import check, is_well_formed, get_valid_rows
from wardline.plans.views import get_hospital_states
from wardline.schema import (
    ADULT_OCCUPIED,
    CAPACITY,
    COVID_INPATIENTS,
    FEED_ORDER,
    ICU_OCCUPIED,
    WEEK,
    WEEKLY_LOGS,
    Table,
)
from wardline.sources.scratch import Scratch
from wardline.sources.store import Change
from wardline.streaming.landing import Landing
from wardline.streaming.runner import StreamJob

# Hysteresis: an alert clears only well below the threshold that raised it, to prevent flapping.
CLEAR_THRESHOLD = 0.8

_TOTALS = {
    "adult_beds_used": ADULT_OCCUPIED,
    "icu_beds_used": ICU_OCCUPIED,
    "covid_beds_used": COVID_INPATIENTS,
}
_FACT_KEY = {"hospital_pk": "string", WEEK: "date"}

LATEST_REPORTS = Table(
    "standing_reports",
    _FACT_KEY
    | dict.fromkeys(FEED_ORDER, "bigint")
    | dict.fromkeys(_TOTALS.values(), "double"),
    partition=WEEK,
)
LIVE_TOTALS = Table(
    "live_state_week_totals",
    {"state": "string", WEEK: "date", "hospitals": "bigint"}
    | dict.fromkeys(_TOTALS, "double"),
)
REJECT_RATES = Table(
    "reject_rates",
    {"window_start": "date"}
    | dict.fromkeys(("rows_seen", "malformed", "rejected"), "bigint")
    | {"bad_share": "double"},
)
ALERT_STATE = Table(
    "icu_alert_state", _FACT_KEY | {"alerting": "boolean"}, key=("hospital_pk",)
)
ALERTS = Table(
    "icu_alerts",
    _FACT_KEY | {"event": "string", "icu_occupancy": "double", "record_id": "bigint"},
)


def totals_job(landing: Landing) -> StreamJob:
    """Build a job that totals beds by state and week from the latest report per hospital-week."""
    reports = get_valid_rows(CAPACITY, landing.stream()).select(*LATEST_REPORTS.columns)
    return StreamJob("state_week_totals", reports, _update_totals)


def _update_totals(change: Change, scratch: Scratch, batch: DataFrame) -> None:
    """Recompute totals for the affected weeks so that revised reports replace earlier values."""
    store = change.store
    batch_df = scratch.keep(batch)
    candidates = prune_date_partitions(
        store.read(LATEST_REPORTS), batch_df, WEEK
    ).union(batch_df)
    change.replace_partitions(
        LATEST_REPORTS, last_per_key(candidates, WEEKLY_LOGS.key, FEED_ORDER)
    )
    recomputed = (
        prune_date_partitions(change.written(LATEST_REPORTS), batch_df, WEEK)
        .join(get_hospital_states(store), "hospital_pk")
        .groupBy("state", WEEK)
        .agg(
            count("*").alias("hospitals"),
            *[F.sum(measure).alias(name) for name, measure in _TOTALS.items()],
        )
    )
    unchanged = store.read(LIVE_TOTALS).join(
        batch_df.select(WEEK).distinct(), WEEK, "left_anti"
    )
    change.replace(LIVE_TOTALS, recomputed.unionByName(unchanged))


def reject_rates_job(landing: Landing) -> StreamJob:
    """Build a job that tracks the invalid row rate over 28-day sliding windows of arrival time.

    A window starts every Monday. Spark's state store holds one row per window, so it grows by 52
    rows a year. Rows are not deduplicated, so a file that is delivered twice counts twice.
    """
    # Windows align to the Unix epoch, a Thursday, so a four-day offset starts them on Mondays.
    window = F.window("received_at", "28 days", "7 days", startTime="4 days")
    counts = (
        check(CAPACITY, landing.stream())
        .groupBy(window)
        .agg(
            count("*").alias("rows_seen"),
            count_if(~is_well_formed()).alias("malformed"),
            count_if(col("defect").isin(*RULE_NAMES)).alias("rejected"),
        )
        .withColumn("window_start", to_date("window.start"))
        .withColumn(
            "bad_share", (col("malformed") + col("rejected")) / col("rows_seen")
        )
    )
    return StreamJob(
        "reject_rates",
        counts,
        lambda change, _, batch: change.replace(REJECT_RATES, batch),
        output_mode="complete",
    )


def alerts_job(landing: Landing) -> StreamJob:
    """Build a job that raises and clears alerts as a hospital's ICU occupancy crosses thresholds."""
    readings = (
        get_valid_rows(CAPACITY, landing.stream())
        .select(*WEEKLY_LOGS.key, *FEED_ORDER, ICU.occupancy().alias("icu_occupancy"))
        .filter(isnotnull("icu_occupancy"))
    )
    return StreamJob("icu_alerts", readings, _update_alerts)


def _update_alerts(change: Change, scratch: Scratch, batch: DataFrame) -> None:
    readings = scratch.keep(batch)
    state = bloom_semi_join(change.store.read(ALERT_STATE), readings, ALERT_STATE.key)
    steps = scratch.keep(compute_alert_steps(state, readings))
    event = when(col("alerting"), "raised").otherwise("cleared")
    change.append(ALERTS, steps.filter("switched").withColumn("event", event))
    change.revise(
        ALERT_STATE, steps.filter(col("is_last") & isnotnull("icu_occupancy"))
    )


def compute_alert_steps(state: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each hospital's saved state and its readings for weeks later than any seen before.

    Each row flags whether the hospital is ``alerting``, whether that status ``switched``, and
    whether the row ``is_last``. Only the first reading of a week can qualify, so readings are
    deduplicated before the shuffle, bounding each window partition by the number of weeks.
    """
    arrival_window = Window.partitionBy("hospital_pk").orderBy(*FEED_ORDER)
    preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    is_stale = col(WEEK) <= F.max(WEEK).over(preceding_window)
    occupancy = col("icu_occupancy")
    signal = coalesce(
        "alerting",
        when(occupancy >= STRAIN_THRESHOLD, True).when(
            occupancy < CLEAR_THRESHOLD, False
        ),
    )
    was_alerting = coalesce(
        last(signal, ignorenulls=True).over(preceding_window), lit(False)
    )
    return (
        union_by_name([state, first_per_key(readings, WEEKLY_LOGS.key, FEED_ORDER)])
        .withColumn("stale", is_stale)
        .filter(~col("stale").eqNullSafe(True))
        .withColumns(
            {
                "alerting": coalesce(signal, was_alerting),
                "switched": occupancy.isNotNull() & (signal != was_alerting),
                "is_last": lead(WEEK).over(arrival_window).isNull(),
            }
        )
    )
