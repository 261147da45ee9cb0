"""Entry points for geospatial queries. Each takes a ``week``, which defaults to the latest."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardline.plans.geography import access
from wardline.plans.reports.weekly import selected_week
from wardline.schema import WEEK
from wardline.sources.scratch import Scratch, run_with_scratch
from wardline.sources.store import open_tables


def _run_spatial_search(
    search: Callable[[DataFrame, DataFrame, Scratch], DataFrame],
    spark: SparkSession,
    data_dir: str,
    week: date | None,
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    facts = tables.facts.filter(col(WEEK) == selected_week(tables, week))
    return run_with_scratch(spark, partial(search, tables.hospitals, facts))


def nearest_free_icu(
    spark: SparkSession, data_dir: str, week: date | None = None
) -> DataFrame:
    """Find the three nearest ICUs with spare capacity for each hospital with a nearly full ICU."""
    return _run_spatial_search(access.nearest_free_icus, spark, data_dir, week)


def icu_beds_within_reach(
    spark: SparkSession, data_dir: str, week: date | None = None
) -> DataFrame:
    """Count the ICU beds within 25 km of each ZIP's centre to identify underserved areas."""
    return _run_spatial_search(access.icu_beds_in_reach, spark, data_dir, week)


def hospital_service_areas(
    spark: SparkSession, data_dir: str, week: date | None = None
) -> DataFrame:
    """Assign hospitals to regional hubs via chains of nearest larger neighbours within 50 km."""
    return _run_spatial_search(access.service_areas, spark, data_dir, week)
