"""End-to-end operational jobs: reset the store, load pending files, and ingest a CSV inbox."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from wardline.operators.reshape import union_by_name
from wardline.plans.feeds import inbox
from wardline.plans.feeds.cleaning import read_pending_rows
from wardline.plans.loads.files import load_files
from wardline.plans.loads.quarantine import DimensionSourcePolicy, ingest_batch
from wardline.plans.reports.publishing import REPORTS, publish_report
from wardline.schema import FEED_FILES, FEEDS, STORED_TABLES, Feed, Table
from wardline.sources.csv import CsvFiles
from wardline.sources.scratch import Scratch
from wardline.sources.store import Store
from wardline.sources.tables import TableSource

REFUSED_FILES = "refused_files"
INBOX_PATHS = Table("inbox_paths", {"file_id": "bigint", "file_path": "string"})


def reset_store(spark: SparkSession, root: str) -> DataFrame:
    """Drop and recreate the four tables at ``root``, and return their schemas and row counts."""
    old_store = Store(spark, root)
    Store.create(spark, root)
    new_store = Store(spark, root)
    return union_by_name(
        _describe_table(table, old_store.read(table), new_store.table(table.name))
        for table in STORED_TABLES
    )


def _describe_table(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    column_metadata = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            lit(name in table.required).alias("required"),
            lit(name in table.key).alias("in_key"),
        )
        for name, data_type in new_df.dtypes
    ]
    flagged_rows = old_df.select(lit(True).alias("old")).union(
        new_df.select(lit(False))
    )
    counts = flagged_rows.agg(
        count_if("old").alias("rows_dropped"), count_if(~col("old")).alias("rows_now")
    )
    return counts.select(
        lit(table.name).alias("table_name"), inline(array(*column_metadata)), "*"
    )


def load_waiting(
    store: Store,
    source: TableSource,
    feeds: Iterable[Feed] = FEEDS.values(),
    **options: Any
) -> DataFrame:
    """Load the pending files in ``source`` in arrival order, and return the load ledger.

    ``options`` are passed to :func:`wardline.plans.loads.files.load_files`.
    """
    raw_by_feed = {feed: read_pending_rows(source, feed) for feed in feeds}
    return load_files(store, source.read(FEED_FILES), raw_by_feed, **options)


def load_and_report(store: Store, source: TableSource) -> Store:
    """Load all pending files, then publish the latest week's report under the store directory."""
    load_waiting(store, source)
    return publish_report(store, store.folder / REPORTS)


def load_inbox(store: Store, files: CsvFiles) -> None:
    """Load raw CSV files of both feeds in one commit, updating dimensions from valid rows only.

    Files missing a required column are listed in the ``refused_files`` table. Rejected rows are
    quarantined with their file ID and position in the file; ``inbox_paths`` maps IDs to paths.
    """
    parsed = [
        inbox.as_feed_rows(inbox.read_records(files, feed), feed)
        for feed in FEEDS.values()
    ]
    rejected_files = inbox.refused_files(files)
    with Scratch(store.spark) as scratch, store.change() as change:
        change.append(Table.like(REFUSED_FILES, rejected_files), rejected_files)
        change.append(INBOX_PATHS, files.files)
        raw_by_feed = dict(zip(FEEDS.values(), scratch.keep_all(*parsed), strict=True))
        ingest_batch(
            change, scratch, raw_by_feed, DimensionSourcePolicy(rejected_rows=False)
        )
