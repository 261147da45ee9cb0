"""Match capacity reports with recent quality snapshots, whichever of the two arrives first.

A stream-stream join would need a watermark to bound its state, and would then drop late matches.
Instead, both sides are appended to tables partitioned into periods the length of the match
window. Each micro-batch is joined only with the partitions it affects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    unix_date,
)

from wardline.functions.beds import ADULT
from wardline.operators.keys import prune_date_partitions
from wardline.operators.reshape import union_by_name
from wardline.operators.skew import salted_join
from wardline.plans.feeds.cleaning import get_valid_rows
from wardline.schema import CAPACITY, QUALITY, SNAPSHOT_DATE, WEEK, Table
from wardline.sources.scratch import Scratch
from wardline.sources.store import Change, Store
from wardline.streaming.landing import Landing
from wardline.streaming.runner import StreamJob

# A snapshot matches the weeks from its own date to this many days later.
MATCH_WINDOW_DAYS = 90

_JOIN_KEY = {"hospital_pk": "string", "period": "date"}
_SEEN_COLUMNS = _JOIN_KEY | {"load_id": "bigint"}
SEEN_REPORTS = Table(
    "reports_to_match",
    _SEEN_COLUMNS
    | {"capacity_record_id": "bigint", WEEK: "date", "adult_occupancy": "double"},
    key=(*_SEEN_COLUMNS, "capacity_record_id"),
    partition="period",
)
SEEN_SNAPSHOTS = Table(
    "snapshots_to_match",
    _SEEN_COLUMNS
    | {
        "quality_record_id": "bigint",
        SNAPSHOT_DATE: "date",
        "quality_rating": "string",
    },
    key=(*_SEEN_COLUMNS, "quality_record_id"),
    partition="period",
)
RATED_REPORTS = Table(
    "rated_reports",
    {
        "capacity_record_id": "bigint",
        "quality_record_id": "bigint",
        "hospital_pk": "string",
        WEEK: "date",
        SNAPSHOT_DATE: "date",
        "quality_rating": "string",
        "adult_occupancy": "double",
    },
)


def _period_start(day: Column) -> Column:
    """Return the first day of the period containing ``day``."""
    return date_sub(day, pmod(unix_date(day), lit(MATCH_WINDOW_DAYS + 1)))


def matching_job(capacity: Landing, quality: Landing) -> StreamJob:
    """Build a job that appends each hospital's valid report-snapshot pairs in the match window."""
    reports = get_valid_rows(CAPACITY, capacity.stream()).withColumns(
        {
            "period": _period_start(col(WEEK)),
            "capacity_record_id": col("record_id"),
            "adult_occupancy": ADULT.occupancy(),
        }
    )
    periods = [
        _period_start(date_add(SNAPSHOT_DATE, days)) for days in (0, MATCH_WINDOW_DAYS)
    ]
    snapshots = (
        get_valid_rows(QUALITY, quality.stream())
        .withColumnRenamed("record_id", "quality_record_id")
        .withColumn("period", explode(array_distinct(array(*periods))))
    )
    streams = [
        reports.select(*SEEN_REPORTS.columns),
        snapshots.select(*SEEN_SNAPSHOTS.columns),
    ]
    return StreamJob("rated_reports", union_by_name(streams), _match_batch)


def _match_batch(change: Change, scratch: Scratch, batch: DataFrame) -> None:
    """Join new reports to all snapshots, and existing reports to the new snapshots only."""
    store = change.store
    batch_df = scratch.keep(batch)
    reports, snapshots = scratch.keep_all(
        _deduplicate_records(store, SEEN_REPORTS, batch_df.filter(isnotnull(WEEK))),
        _deduplicate_records(store, SEEN_SNAPSHOTS, batch_df.filter(isnull(WEEK))),
    )
    change.append(SEEN_REPORTS, reports)
    change.append(SEEN_SNAPSHOTS, snapshots)
    existing_reports = prune_date_partitions(
        store.read(SEEN_REPORTS), snapshots, "period"
    )
    existing_snapshots = prune_date_partitions(
        store.read(SEEN_SNAPSHOTS), reports, "period"
    )
    change.append(
        RATED_REPORTS,
        _join_reports_to_snapshots(reports, existing_snapshots.unionByName(snapshots)),
    )
    change.append(
        RATED_REPORTS, _join_reports_to_snapshots(existing_reports, snapshots)
    )


def _deduplicate_records(store: Store, seen_table: Table, df: DataFrame) -> DataFrame:
    """Return distinct records not already in ``seen_table``, scanning only their partitions."""
    existing = prune_date_partitions(store.read(seen_table), df, "period")
    return (
        df.select(*seen_table.columns)
        .distinct()
        .join(existing, list(seen_table.key), "anti")
    )


def _join_reports_to_snapshots(reports: DataFrame, snapshots: DataFrame) -> DataFrame:
    joined = salted_join(
        reports, snapshots.drop("load_id"), [*_JOIN_KEY], ["capacity_record_id"]
    )
    return joined.filter(datediff(WEEK, SNAPSHOT_DATE).between(0, MATCH_WINDOW_DAYS))
