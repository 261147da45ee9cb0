"""Entry points that replay pending files through a streaming job and return its tables.

The backlog arrives in two deliveries. The job stops after the first and restarts for the
second, using only its persisted state.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardline.concurrency import run_concurrently
from wardline.operators.reshape import union_by_name
from wardline.plans.feeds.cleaning import read_pending_rows
from wardline.plans.loads.quarantine import origins_table
from wardline.schema import (
    CAPACITY,
    FEED_FILES,
    HOSPITAL,
    INBOX_FILES,
    LOCATIONS,
    MEASURES,
    QUALITY,
    WEEKLY_LOGS,
    Feed,
)
from wardline.sources.files import Folder, tune_for_small_files
from wardline.sources.scratch import generate_output_path
from wardline.sources.store import (
    Store,
    open_tables,
    open_output_store,
    create_working_copy,
)
from wardline.sources.tables import TableSource
from wardline.streaming import ingest, matching, monitors
from wardline.streaming.landing import Landing


def _midpoint_split_filters(
    rows: DataFrame, split_column: str
) -> tuple[Column, Column]:
    midpoint = rows.agg(F.min(split_column) / 2 + F.max(split_column) / 2).first()[0]
    return col(split_column) <= lit(midpoint), col(split_column) > lit(midpoint)


def _read_backlog(source: TableSource, *feeds: Feed) -> dict[Feed, DataFrame]:
    return {feed: read_pending_rows(source, feed) for feed in feeds}
