"""Upsert re-sent and revised reports into the fact table and incrementally refresh its summary.

Only the week partitions affected by a correction are read and rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit

from wardline.operators.keys import last_per_key, prune_date_partitions
from wardline.operators.merge import upsert
from wardline.plans.feeds.cleaning import get_valid_rows
from wardline.plans.views import get_hospital_states
from wardline.schema import (
    ADULT_OCCUPIED,
    CAPACITY,
    COVID_INPATIENTS,
    FEED_ORDER,
    WEEK,
    WEEKLY_LOGS,
    Table,
)
from wardline.sources.scratch import Scratch
from wardline.sources.store import Change, Store

# The action taken by the most recent merge for each fact that had a source row.
LAST_CORRECTIONS = Table(
    "last_corrections",
    {"hospital_pk": "string", WEEK: "date", "record_id": "bigint", "action": "string"},
    key=WEEKLY_LOGS.key,
)

STATE_WEEK_TOTALS = Table(
    "state_week_totals",
    {
        "state": "string",
        WEEK: "date",
        "records": "bigint",
        "adult_beds_used": "double",
        "covid_beds_used": "double",
        "refreshed": "boolean",
    },
    key=("state", WEEK),
)


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate cleaned capacity rows by hospital and week, keeping the last in feed order."""
    projected = reports.select(*WEEKLY_LOGS.columns, *FEED_ORDER)
    return last_per_key(projected, WEEKLY_LOGS.key, FEED_ORDER)


def _aggregate_state_week_totals(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Sum facts by state and week; a fact with a ``record_id`` marks its total as refreshed."""
    return (
        facts.join(states, "hospital_pk")
        .groupBy(*STATE_WEEK_TOTALS.key)
        .agg(
            count("*").alias("records"),
            F.sum(ADULT_OCCUPIED).alias("adult_beds_used"),
            F.sum(COVID_INPATIENTS).alias("covid_beds_used"),
            bool_or(isnotnull("record_id")).alias("refreshed"),
        )
    )


def rebuild_totals(store: Store) -> None:
    """Rebuild the summary table from all stored facts. Required after a load or a backfill."""
    facts = store.facts.withColumn("record_id", lit(None))
    with store.change() as change:
        change.replace(
            STATE_WEEK_TOTALS,
            _aggregate_state_week_totals(facts, get_hospital_states(store)),
        )


def apply_corrections(store: Store, raw_rows: DataFrame) -> None:
    """Upsert the latest valid capacity row per existing hospital and week into the fact table.

    If the summary table exists, it is refreshed in the same commit.
    """
    reports = get_latest_reports(get_valid_rows(CAPACITY, raw_rows)).join(
        store.hospitals, "hospital_pk", "semi"
    )
    with Scratch(store.spark) as scratch, store.change() as change:
        reports = scratch.keep(reports)
        affected_partitions = prune_date_partitions(store.facts, reports, WEEK)
        merged = scratch.keep(upsert(affected_partitions, reports, WEEKLY_LOGS.key))
        changed_rows = merged.filter(col("action") != "unchanged")
        change.replace_partitions(
            WEEKLY_LOGS, prune_date_partitions(merged, changed_rows, WEEK)
        )
        change.replace(LAST_CORRECTIONS, merged.filter(isnotnull("record_id")))
        if STATE_WEEK_TOTALS.name in store.table_names:
            _refresh_totals(change, merged)


def _refresh_totals(change: Change, merged: DataFrame) -> None:
    """Recompute the totals affected by a report. Unlike applying deltas, this is idempotent."""
    refreshed_totals = _aggregate_state_week_totals(
        merged, get_hospital_states(change.store)
    ).filter("refreshed")
    totals = upsert(
        change.store.read(STATE_WEEK_TOTALS), refreshed_totals, STATE_WEEK_TOTALS.key
    )
    change.replace(STATE_WEEK_TOTALS, totals)
