"""Entry points for the reports. Any ``week`` parameter defaults to the latest loaded week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardline.concurrency import run_concurrently
from wardline.plans.reports import archives, breakdowns, listings, publishing, weekly
from wardline.plans.reports.weekly import selected_week
from wardline.plans.views import get_hospital_states, get_latest_quality
from wardline.schema import WEEK
from wardline.sources.scratch import generate_output_path
from wardline.sources.store import (
    open_tables,
    open_output_store,
    overwrite_week_partitions,
)


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    week: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish every table of one week's report, and return all their measures in long format."""
    tables = open_tables(spark, data_dir)
    output = output or generate_output_path(spark, "reports")
    return publishing.unpivot_report(publishing.publish_report(tables, output, week))


def weekly_records_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records loaded for each week."""
    return weekly.count_records_per_week(open_tables(spark, data_dir).facts)


def bed_summary_5_weeks(
    spark: SparkSession, data_dir: str, week: date | None = None
) -> DataFrame:
    """Summarize each state's beds for the selected week and the four preceding loaded weeks."""
    tables = open_tables(spark, data_dir)
    return weekly.build_bed_summary(
        tables.facts, get_hospital_states(tables), tables.weeks(), week
    )


def beds_fraction_by_quality(
    spark: SparkSession, data_dir: str, week: date | None = None
) -> DataFrame:
    """Compute mean occupancy in the selected week by bed type and latest rating."""
    tables = open_tables(spark, data_dir)
    facts = tables.facts
    latest_quality = get_latest_quality(tables.snapshots, "quality_rating")
    return weekly.occupancy_by_rating(
        facts, latest_quality, selected_week(tables, week)
    )


def occupancy_long(
    spark: SparkSession, data_dir: str, week: date | None = None
) -> DataFrame:
    """Return occupancy by rating in long format for a grouped bar chart."""
    return weekly.occupancy_chart(beds_fraction_by_quality(spark, data_dir, week))


def beds_used_over_time(
    spark: SparkSession, data_dir: str, week: date | None = None
) -> DataFrame:
    """Sum all beds and COVID beds in use for each week up to the selected one."""
    return weekly.sum_beds_used_until(
        open_tables(spark, data_dir).facts, weekly.end_week(week)
    )


def beds_used_long(
    spark: SparkSession, data_dir: str, week: date | None = None
) -> DataFrame:
    """Return beds in use per week in long format for a line chart."""
    return weekly.beds_used_chart(beds_used_over_time(spark, data_dir, week))


def avg_quality_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the states by the mean of their hospitals' latest ratings."""
    tables = open_tables(spark, data_dir)
    latest_quality = get_latest_quality(tables.snapshots, "quality_rating")
    return weekly.rating_by_state(get_hospital_states(tables), latest_quality)


def covid_by_ownership(
    spark: SparkSession, data_dir: str, week: date | None = None
) -> DataFrame:
    """Sum COVID inpatients by week and type of ownership, up to the selected week."""
    tables = open_tables(spark, data_dir)
    latest_quality = get_latest_quality(tables.snapshots, "type_of_ownership")
    return weekly.covid_by_ownership(
        tables.facts, latest_quality, weekly.end_week(week)
    )


def beds_by_emergency_services(
    spark: SparkSession, data_dir: str, week: date | None = None
) -> DataFrame:
    """Sum the selected week's beds in use by state and emergency services status."""
    tables = open_tables(spark, data_dir)
    facts = tables.facts
    latest_quality = get_latest_quality(tables.snapshots, "emergency_services")
    states = get_hospital_states(tables)
    return weekly.emergency_by_state(
        facts, states, latest_quality, selected_week(tables, week)
    )


def emergency_national(
    spark: SparkSession, data_dir: str, week: date | None = None
) -> DataFrame:
    """Return chart data for national beds in use by bed type and emergency services status."""
    return weekly.emergency_chart(beds_by_emergency_services(spark, data_dir, week))


def report_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the week and state filter options, and flag the default week."""
    tables = open_tables(spark, data_dir)
    return archives.build_filter_options(tables.facts, tables.locations)


def state_week_drilldown(
    spark: SparkSession,
    data_dir: str,
    week: date | None = None,
    state: str | None = None,
) -> DataFrame:
    """List hospital-level facts for a week and state (default: the one with the most hospitals)."""
    tables = open_tables(spark, data_dir)
    state_and_week = run_concurrently(
        spark,
        lambda: state or listings.get_largest_state(tables),
        lambda: week or publishing.resolve_report_week(tables.weeks()),
    )
    return listings.get_state_week_facts(tables, *state_and_week)


def hospital_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every hospital with its location and latest quality snapshot."""
    return listings.build_hospital_directory(open_tables(spark, data_dir))


def export_weekly_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the facts with hospital, location and latest quality data, partitioned by week."""
    wide_facts = listings.denormalize_facts(open_tables(spark, data_dir))
    return overwrite_week_partitions(
        open_output_store(spark, output), "weekly_facts", wide_facts, WEEK
    )


def bed_summary_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the five-week bed summary of every loaded week, partitioned by selected week."""
    tables = open_tables(spark, data_dir)
    summaries = archives.build_all_bed_summaries(
        tables.facts, get_hospital_states(tables)
    )
    return overwrite_week_partitions(
        open_output_store(spark, output), "bed_summaries", summaries, "selected_week"
    )


def chart_series_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupancy and beds-used chart series for every loaded week."""
    tables = open_tables(spark, data_dir)
    return archives.build_chart_series(
        tables.facts, get_latest_quality(tables.snapshots, "quality_rating")
    )


def bed_rollup_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly bed usage to county, state and national level."""
    tables = open_tables(spark, data_dir)
    return breakdowns.build_geography_rollup(
        tables.facts, get_hospital_states(tables, "fips_code")
    )


def occupancy_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate occupancy by every combination of type, ownership and emergency services."""
    tables = open_tables(spark, data_dir)
    latest_quality = get_latest_quality(tables.snapshots, *breakdowns.CUBE_FLAGS)
    return breakdowns.occupancy_cube(tables.facts, latest_quality)


def top_strained_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five ICUs by occupancy for each state and week."""
    tables = open_tables(spark, data_dir)
    return breakdowns.get_top_icus_by_occupancy(
        tables.facts, get_hospital_states(tables, "hospital_name")
    )


def occupancy_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hospital's weekly adult occupancy among hospitals of the same type."""
    tables = open_tables(spark, data_dir)
    return breakdowns.compute_peer_ranks(
        tables.facts, get_latest_quality(tables.snapshots, "type_of_hospital")
    )
