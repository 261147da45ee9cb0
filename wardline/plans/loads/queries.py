"""Entry points for the jobs that write to a store.

Each runs on a fresh working copy of the stored tables and reads its result back from that copy, so
the data directory is never modified. The CLI runs the same jobs against a persistent store.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.reshape import union_by_name
from wardline.plans import dimensions
from wardline.plans.feeds import cleaning
from wardline.plans.loads import corrections, merges, quarantine, routine
from wardline.plans.reports import publishing, weekly
from wardline.plans.views import get_latest_quality
from wardline.schema import (
    CAPACITY,
    FEEDS,
    HOSPITAL,
    LOCATIONS,
    QUALITY,
    STORED_TABLES,
    WEEK,
    WEEKLY_LOGS,
    Feed,
)
from wardline.sources.scratch import generate_output_path
from wardline.sources.store import (
    Store,
    open_tables,
    open_output_store,
    overwrite_table,
    create_working_copy,
)


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a copy of the store to four empty tables, and list their columns and row counts."""
    store = create_working_copy(open_tables(spark, data_dir), *STORED_TABLES)
    return routine.reset_store(spark, store.root)


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending files of both feeds in arrival order, then publish the weekly report."""
    source = open_tables(spark, data_dir)
    store = create_working_copy(source, *STORED_TABLES)
    return publishing.unpivot_report(routine.load_and_report(store, source))


def backfill_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the capacity feed in one batch, quarantine bad rows, and return row outcomes."""
    source = open_tables(spark, data_dir)
    store = create_working_copy(source, LOCATIONS, HOSPITAL, WEEKLY_LOGS)
    quarantine.backfill(store, {CAPACITY: source.read(CAPACITY.raw)})
    return quarantine.read_row_outcomes(store, CAPACITY)


def merge_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert complete new locations from either feed, and report which load added each one."""
    source = open_tables(spark, data_dir)
    store = create_working_copy(source, LOCATIONS)
    cleaned_rows = union_by_name(
        cleaning.clean(feed, source.read(feed.raw)) for feed in FEEDS.values()
    )
    merges.merge_locations(store, cleaned_rows)
    return store.locations.join(store.read(merges.LOCATION_ORIGINS), "zipcode", "left")


def _upsert_hospitals(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    source = open_tables(spark, data_dir)
    store = create_working_copy(source, HOSPITAL)
    merges.upsert_hospitals(store, feed, cleaning.read_well_formed_rows(source, feed))
    return store.read(merges.LAST_UPSERT)


def upsert_hospital_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all attributes of each hospital from the latest capacity file that contains it."""
    return _upsert_hospitals(spark, data_dir, CAPACITY)


def upsert_hospital_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert names, addresses and ZIPs from the quality files; preserve coordinates and county."""
    return _upsert_hospitals(spark, data_dir, QUALITY)


def hospital_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the version history of each hospital's name, address and ZIP, which upserts discard."""
    source = open_tables(spark, data_dir)
    well_formed_rows = union_by_name(
        cleaning.read_well_formed_rows(source, feed) for feed in FEEDS.values()
    )
    versions = dimensions.build_hospital_versions(source.hospitals, well_formed_rows)
    return overwrite_table(
        open_output_store(spark, output), "hospital_history", versions
    )


def apply_capacity_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert re-sent and revised reports, and return each fact with its merge action."""
    source = open_tables(spark, data_dir)
    store = create_working_copy(source, HOSPITAL, WEEKLY_LOGS)
    corrections.apply_corrections(store, source.read(CAPACITY.raw))
    merge_actions = store.read(corrections.LAST_CORRECTIONS)
    facts = store.facts.join(merge_actions, list(WEEKLY_LOGS.key), "left")
    return facts.fillna({"action": "unchanged"})


def refresh_state_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bed totals by state and week, then refresh those affected by the capacity feed."""
    source = open_tables(spark, data_dir)
    store = create_working_copy(source, LOCATIONS, HOSPITAL, WEEKLY_LOGS)
    corrections.rebuild_totals(store)
    corrections.apply_corrections(store, source.read(CAPACITY.raw))
    return store.read(corrections.STATE_WEEK_TOTALS)
