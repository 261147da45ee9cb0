"""Read-only entry points for the data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.reshape import union_by_name
from wardline.plans.audits import constraints, previews, profiles
from wardline.plans.feeds.cleaning import (
    check,
    clean,
    read_pending_rows,
    read_well_formed_rows,
)
from wardline.schema import CAPACITY, FEED_FILES, FEEDS, QUALITY
from wardline.sources.store import open_tables


def audit_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending field values that are missing, unparseable, too long or negative."""
    tables = open_tables(spark, data_dir)
    return constraints.find_capacity_field_errors(tables.read(CAPACITY.raw)).union(
        constraints.find_quality_field_errors(
            tables.read(QUALITY.raw), tables.read(FEED_FILES)
        )
    )


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact and snapshot keys that are duplicated in the feeds or already in the store."""
    tables = open_tables(spark, data_dir)
    cleaned = {
        feed: clean(feed, read_pending_rows(tables, feed)) for feed in FEEDS.values()
    }
    return union_by_name(
        constraints.find_duplicate_keys(feed, df, tables.read(feed.target))
        for feed, df in cleaned.items()
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIPs and hospitals missing from the store, and whether the feeds can supply them."""
    tables = open_tables(spark, data_dir)
    checked = {
        feed: check(feed, read_pending_rows(tables, feed)) for feed in FEEDS.values()
    }
    return constraints.find_missing_parent_keys(tables, checked)


def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each constraint. All counts are zero for a valid store."""
    return constraints.count_constraint_violations(open_tables(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the required columns of each pending capacity file."""
    return profiles.profile_columns(open_tables(spark, data_dir).read(CAPACITY.raw))


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag and count late-arriving rows for past weeks, per capacity file."""
    tables = open_tables(spark, data_dir)
    cleaned = clean(CAPACITY, tables.read(CAPACITY.raw))
    return profiles.measure_lateness(cleaned, tables.read(FEED_FILES), tables.facts)


def repeat_reject_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals that repeatedly fail the row rules, and the rule each fails most often."""
    return profiles.find_repeatedly_rejected_hospitals(
        read_well_formed_rows(open_tables(spark, data_dir), CAPACITY)
    )


def frequent_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIPs in at least 0.2% of capacity rows, such as a head office ZIP used for all sites."""
    return profiles.frequent_zips(
        clean(CAPACITY, open_tables(spark, data_dir).read(CAPACITY.raw))
    )


def hospital_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which stored hospitals each capacity file would change, and in which columns."""
    tables = open_tables(spark, data_dir)
    return previews.preview_field_changes(
        read_well_formed_rows(tables, CAPACITY), tables.hospitals
    )


def relocation_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how much history would move between states when capacity files relocate hospitals."""
    tables = open_tables(spark, data_dir)
    return previews.preview_relocations(read_well_formed_rows(tables, CAPACITY), tables)


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals that appear in only one feed or have conflicting values across feeds."""
    tables = open_tables(spark, data_dir)
    return previews.compare_feeds(
        read_well_formed_rows(tables, CAPACITY), read_well_formed_rows(tables, QUALITY)
    )


def zip_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ZIPs with conflicting states or cities, where the first value seen may be wrong."""
    tables = open_tables(spark, data_dir)
    cleaned = union_by_name(
        clean(feed, tables.read(feed.raw)) for feed in FEEDS.values()
    )
    return previews.zip_conflicts(cleaned, tables.locations)
