"""Entry points for the statistical summaries."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.sampling import stratified_sample
from wardline.plans.estimates import imputation, regression, sketches
from wardline.plans.feeds.cleaning import clean_capacity
from wardline.plans.views import get_hospital_states, get_latest_quality
from wardline.schema import ADULT_OCCUPIED, CAPACITY, WEEK, WEEKLY_LOGS
from wardline.sources.store import open_tables, open_output_store, overwrite_table


def approx_reporting_hospitals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sketches of reporting hospitals per state and month, then estimate distinct counts."""
    cleaned = clean_capacity(open_tables(spark, data_dir).read(CAPACITY.raw))
    store = open_output_store(spark, output)
    stored_sketches = overwrite_table(
        store, "reporter_sketches", sketches.build_reporter_sketches(cleaned)
    )
    return sketches.estimate_distinct_reporters(stored_sketches)


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly occupancy quantiles to show the variation across hospitals."""
    return sketches.estimate_occupancy_quantiles(open_tables(spark, data_dir).facts)


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible, weighted 1% sample of facts per state and week for manual review."""
    tables = open_tables(spark, data_dir)
    facts = tables.facts.join(get_hospital_states(tables), "hospital_pk")
    projected = facts.select(*WEEKLY_LOGS.key, "state", ADULT_OCCUPIED)
    return stratified_sample(
        projected, ["state", WEEK], WEEKLY_LOGS.key, one_in=100, seed=seed
    )


def icu_demand_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hospital's increase in occupied ICU beds per additional COVID inpatient."""
    return regression.fit_icu_demand(open_tables(spark, data_dir).facts)


def adjusted_occupancy_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly occupancy index adjusted for the mix of reporting hospitals."""
    return regression.fit_occupancy_index(open_tables(spark, data_dir).facts)


def impute_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed and missing measures from each hospital's other weeks and its peers."""
    tables = open_tables(spark, data_dir)
    return imputation.impute(
        tables.facts, get_latest_quality(tables.snapshots, "type_of_hospital")
    )


def imputed_bed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much excluding incomplete facts understates weekly occupied bed totals."""
    return imputation.compute_imputed_totals(impute_missing_measures(spark, data_dir))
