"""Streaming results are independent of batching, arrival order, duplicates and restarts."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    capacity_row,
    hospital,
    location,
    quality_row,
    collect_sorted,
    run_sql,
    snapshot,
    build_feed_tables,
    week,
)
from wardline.concurrency import run_concurrently
from wardline.plans.audits.constraints import count_constraint_violations
from wardline.plans.feeds.cleaning import read_pending_rows
from wardline.plans.loads import quarantine
from wardline.schema import CAPACITY, FEED_FILES, INBOX_FILES, QUALITY
from wardline.sources.store import Store, open_tables
from wardline.statements import statement
from wardline.streaming import ingest, matching, monitors
from wardline.streaming.landing import Landing


class StreamHarness:
    """Delivers filtered rows from a data folder, running a job to completion after each batch."""

    def __init__(self, store: Store, data_dir: str, job, *feeds):
        self.spark = store.spark
        self.root = store.root
        self.job = job
        self.source = open_tables(self.spark, data_dir)
        self.landings = [
            Landing(self.spark, store.folder / feed.name, feed) for feed in feeds
        ]

    def deliver(self, condition: str) -> None:
        arrivals_df = self.source.read(FEED_FILES).select("load_id", "received_at")
        for landing in self.landings:
            pending_df = read_pending_rows(self.source, landing.feed).join(
                arrivals_df, "load_id"
            )
            landing.deliver(pending_df.filter(condition))

    def run(self, *conditions: str) -> Store:
        for condition in conditions or ["false"]:
            self.deliver(condition)
            self.job(*self.landings).start(self.root).awaitTermination()
        return Store(self.spark, self.root)


@pytest.fixture
def data(folder) -> str:
    return folder(**generate_edge_case_tables(seed=4))


def expected_rows(data_dir: str, query_name: str) -> list[tuple]:
    return run_sql(data_dir, statement(query_name))[1]


def test_both_feeds_stream_into_one_store_concurrently(spark, store, data):
    harnesses = [
        StreamHarness(store, data, ingest.ingest_job, feed)
        for feed in (QUALITY, CAPACITY)
    ]
    run_concurrently(spark, *[partial(harness.run, "true") for harness in harnesses])
    loaded_store = Store(spark, store.root)
    assert count_constraint_violations(loaded_store).filter("violations > 0").isEmpty()
    for feed in (QUALITY, CAPACITY):
        assert not loaded_store.read(feed.target).isEmpty()
        assert (
            quarantine.read_row_outcomes(loaded_store, feed).count()
            == harnesses[0].source.read(feed.raw).count()
        )


def test_streamed_row_does_not_use_location_from_later_file(store, folder):
    feed_tables = build_feed_tables(
        [capacity_row("a", 0, city=None)], [capacity_row("a", 0), capacity_row("a", 0)]
    )
    store = StreamHarness(
        store, folder(**feed_tables), ingest.ingest_job, CAPACITY
    ).run("true")
    outcomes = collect_sorted(
        quarantine.read_row_outcomes(store, CAPACITY), "load_id", "outcome"
    )
    assert outcomes == [(1, "no_location"), (2, "inserted"), (2, "repeat")]


OUT_OF_ORDER_FILTERS = (
    "load_id > 6 AND record_id % 2 = 1",
    "record_id % 2 = 0",
    "load_id <= 8",
)


def test_alert_stays_open_across_restarts(store, folder):
    def make_icu_row(week_index: int, occupied: float) -> dict:
        return capacity_row("a", week_index, ia=10, io=occupied)

    feed_tables = build_feed_tables(
        [make_icu_row(0, 5), make_icu_row(1, 9)],
        [make_icu_row(1, 1), make_icu_row(0, 1), make_icu_row(3, 8)],
        [
            make_icu_row(2, 1),
            make_icu_row(4, 10),
            make_icu_row(7, 7.9),
            make_icu_row(6, 10),
            make_icu_row(8, 8.9),
        ],
    )
    harness = StreamHarness(store, folder(**feed_tables), monitors.alerts_job, CAPACITY)
    alerts_df = harness.run(*[f"load_id = {load_id}" for load_id in (1, 2, 3, 1)]).read(
        monitors.ALERTS
    )
    events = collect_sorted(alerts_df, "collection_week", "event")
    assert events == [(week(1), "raised"), (week(7), "cleared")]


def test_running_job_picks_up_deliveries_and_reprocesses_after_reset(
    spark, store, folder
):
    feed_tables = build_feed_tables(
        [capacity_row("a", 0, ia=1, io=1)], [capacity_row("b", 0, ia=1, io=1)]
    )
    harness = StreamHarness(store, folder(**feed_tables), monitors.alerts_job, CAPACITY)
    query = monitors.alerts_job(*harness.landings).start(
        store.root, interval="100 milliseconds"
    )
    try:
        for load_id in (1, 2):
            harness.deliver(f"load_id = {load_id}")
            query.processAllAvailable()
    finally:
        query.stop()
    assert harness.run().read(monitors.ALERTS).count() == 2
    Store.create(spark, store.root)
    assert harness.run().read(monitors.ALERTS).count() == 2


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(spark, store, data):
    job = monitors.alerts_job(
        *StreamHarness(store, data, monitors.alerts_job, CAPACITY).landings
    )
    with store.change() as txn:
        txn.record_progress(job.name, 5)
    with pytest.raises(RuntimeError, match="ahead of the saved progress"):
        job.commit_batch(spark.range(1), 0, store)


def test_different_file_with_reused_load_id_is_quarantined_once(store, folder):
    first_dir, second_dir = (
        folder(**build_feed_tables([capacity_row(key)])) for key in "ab"
    )
    harnesses = [
        StreamHarness(store, path, ingest.ingest_job, CAPACITY)
        for path in (first_dir, second_dir)
    ]
    harnesses[0].deliver("true")
    store = harnesses[1].run("true", "true")
    assert collect_sorted(store.facts, "hospital_pk") == [("a",)]
    quarantined_df = store.read(quarantine.quarantine_table(CAPACITY))
    assert collect_sorted(quarantined_df, "hospital_pk", "outcome") == [
        ("b", ingest.LOAD_ID_TAKEN)
    ]


def test_quarantine_preserves_remarks(spark, store, folder):
    source = open_tables(
        spark, folder(**build_feed_tables([capacity_row("a", aa=-1, remarks="sorry")]))
    )
    quarantine.backfill(store, {CAPACITY: source.read(CAPACITY.raw)})
    assert collect_sorted(
        store.read(quarantine.quarantine_table(CAPACITY)), "remarks"
    ) == [("sorry",)]


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (ingest.ingest_job, CAPACITY),
        (ingest.ingest_job, QUALITY),
        (ingest.hospital_job, CAPACITY),
        (monitors.alerts_job, CAPACITY),
    ],
)
def test_single_hospital_delivery_writes_only_that_hospital(store, folder, job, feed):
    def make_feed_file(week_index: int, keys: str):
        if feed is QUALITY:
            return str(week(week_index)), [
                quality_row(key, address=f"{week_index} ST") for key in keys
            ]
        return [
            capacity_row(key, week_index, address=f"{week_index} ST", ia=1, io=1)
            for key in keys
        ]

    seed_tables = {
        "locations": [location()],
        "hospital": [hospital(key) for key in "abcd"],
    }
    seed_tables["hospital_quality"] = [snapshot(key, week(0)) for key in "ad"]
    harness = StreamHarness(
        store,
        folder(
            **seed_tables,
            **build_feed_tables(make_feed_file(1, "abc"), make_feed_file(2, "a")),
        ),
        job,
        feed,
    )
    store.import_tables(harness.source)
    harness.run("load_id = 1")
    files_before = set(Path(store.root).glob("*/write=*/**/*.parquet"))
    # Corrupt the earlier snapshots so that the job fails if it reads them.
    for part_file in Path(store.root).glob("hospital_quality/**/*.parquet"):
        part_file.write_bytes(b"not to be read")

    store = harness.run("load_id = 2")
    new_tables = map(
        pq.read_table,
        set(Path(store.root).glob("*/write=*/**/*.parquet")) - files_before,
    )
    assert {
        row.get("hospital_pk", "a") for table in new_tables for row in table.to_pylist()
    } == {"a"}
    if feed is QUALITY:
        current = collect_sorted(
            store.read(ingest.CURRENT_QUALITY), "date_updated", "snapshots"
        )
        assert current == [(week(0), 1), (week(1), 1), (week(1), 1), (week(2), 3)]


def inbox_file(file_id: int, feed: str, body: str) -> dict:
    return {
        "file_id": file_id,
        "feed": feed,
        "file_path": "inbox/_2023-05.csv",
        "body": body,
    }
