"""Entry points for reading, cleaning and validating feeds."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardline.plans.feeds import cleaning
from wardline.schema import CAPACITY, HOSPITAL_SITE_COLUMNS, INBOX_FILES, QUALITY, Feed
from wardline.sources.files import Folder
from wardline.sources.scratch import Scratch
from wardline.sources.store import open_tables, open_output_store, overwrite_table

log = logging.getLogger(__name__)


def clean_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pending capacity rows, normalizing nulls, codes, coordinates, weeks and measures."""
    return cleaning.clean_capacity(
        cleaning.read_pending_rows(open_tables(spark, data_dir), CAPACITY)
    )


def clean_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pending quality rows, adding snapshot dates and parsing ratings and emergency flags."""
    return cleaning.clean_quality(
        cleaning.read_pending_rows(open_tables(spark, data_dir), QUALITY)
    )
