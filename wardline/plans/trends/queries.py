"""Entry points for the trend queries."""

from pyspark.sql import DataFrame, SparkSession

from wardline.plans.trends import pressure, ratings, reporting
from wardline.plans.views import get_hospital_states
from wardline.sources.store import open_tables


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of weeks that each hospital missed after its first report."""
    return reporting.find_reporting_gaps(open_tables(spark, data_dir).facts)


def reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each state's hospitals seen so far that reported in each week."""
    tables = open_tables(spark, data_dir)
    return reporting.compute_reporting_coverage(
        tables.facts, get_hospital_states(tables)
    )


def fill_missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps in each hospital's weekly bed usage."""
    return reporting.forward_fill_measures(open_tables(spark, data_dir).facts)


def frozen_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals that reported identical measures for three or more consecutive weeks."""
    return reporting.find_unchanged_runs(open_tables(spark, data_dir).facts)


def capacity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored bed counts far from a hospital's median, such as decimal point errors."""
    return reporting.find_size_outliers(open_tables(spark, data_dir).facts)


def rolling_hospital_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's rolling four-week occupancy and mean COVID load."""
    return pressure.compute_rolling_occupancy(open_tables(spark, data_dir).facts)


def icu_strain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hospital's runs of consecutive weeks with ICU occupancy of at least 90%."""
    return pressure.find_strain_episodes(open_tables(spark, data_dir).facts)


def state_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly COVID growth by state over the hospitals that reported in both weeks."""
    tables = open_tables(spark, data_dir)
    return pressure.compute_covid_growth(tables.facts, get_hospital_states(tables))


def covid_peak_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's COVID peak, weeks at or above half of it, and lag behind the national peak."""
    tables = open_tables(spark, data_dir)
    return pressure.find_covid_peaks(tables.facts, get_hospital_states(tables))


def occupancy_by_rating_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly occupancy by point-in-time rating rather than by latest rating."""
    tables = open_tables(spark, data_dir)
    return ratings.occupancy_by_as_of_rating(tables.facts, tables.snapshots)


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating transitions between each hospital's consecutive snapshots."""
    return ratings.count_rating_transitions(open_tables(spark, data_dir).snapshots)


def ownership_change_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a hospital's occupancy in the eight weeks before and after an ownership change."""
    tables = open_tables(spark, data_dir)
    return ratings.find_ownership_changes(tables.facts, tables.snapshots)
