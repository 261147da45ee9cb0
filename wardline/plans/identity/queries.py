"""Entry points for hospital entity resolution."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardline.plans.identity import duplicates, renumbering
from wardline.sources.scratch import run_with_scratch
from wardline.sources.store import open_tables


def similar_hospital_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: hospitals in the same ZIP with names within edit distance two."""
    hospitals = open_tables(spark, data_dir).hospitals
    return run_with_scratch(spark, partial(duplicates.similar_names, hospitals))


def hospital_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hospital keys that are transitively linked by shared names or addresses."""
    hospitals = open_tables(spark, data_dir).hospitals
    return run_with_scratch(spark, partial(duplicates.identity_groups, hospitals))


def link_renumbered_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each hospital that stopped reporting to its most likely successor key."""
    tables = open_tables(spark, data_dir)
    return run_with_scratch(
        spark, partial(renumbering.link_successors, tables.hospitals, tables.facts)
    )
