"""Store commits are atomic and never delete data files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.support import fact, hospital, location, collect_sorted, snapshot, week
from wardline.concurrency import run_concurrently
from wardline.plans.audits.queries import audit_store
from wardline.plans.loads.queries import create_store
from wardline.plans.loads.routine import reset_store
from wardline.schema import HOSPITAL, LOCATIONS, STORED_TABLES, WEEK, WEEKLY_LOGS
from wardline.sources.scratch import Scratch, get_checkpoint_dir
from wardline.sources.store import (
    StaleStoreError,
    Store,
    run_with_conflict_retry,
    open_tables,
)
from wardline.sources.tables import create_small_df


def facts(spark, *rows):
    return create_small_df(spark, WEEKLY_LOGS, rows)


def list_parquet_files(root: str) -> set[Path]:
    return set(Path(root.removeprefix("file:")).rglob("*.parquet"))


def test_failed_write_rolls_back_transaction(spark, store):
    failing_df = facts(spark, fact("a", 0)).withColumn(
        "hospital_pk", raise_error("disk full")
    )
    with pytest.raises(PySparkException), store.change() as txn:
        txn.append(LOCATIONS, create_small_df(spark, LOCATIONS, [location()]))
        txn.append(WEEKLY_LOGS, failing_df)
    assert Store(spark, store.root).locations.isEmpty()
    assert "locations" in {
        Path(folder).parent.name for folder in store.unused_folders()
    }


def test_reader_keeps_snapshot_and_stale_writer_is_rejected(spark, store):
    stale_store = Store(spark, store.root)
    with store.change() as txn:
        txn.append(WEEKLY_LOGS, facts(spark, fact("a", 0)))
    assert stale_store.facts.isEmpty()
    with pytest.raises(StaleStoreError), stale_store.change() as txn:
        txn.append(WEEKLY_LOGS, facts(spark, fact("b", 0)))
    assert collect_sorted(open_tables(spark, store.root).facts, "hospital_pk") == [
        ("a",)
    ]


def test_concurrent_writers_do_not_lose_commits(spark, store):
    def increment_count(latest_store: Store) -> None:
        with latest_store.change() as txn:
            txn.record_progress("count", latest_store.progress.get("count", 0) + 1)

    run_concurrently(
        spark,
        *[lambda: run_with_conflict_retry(spark, store.root, increment_count)] * 12,
    )
    assert Store(spark, store.root).progress == {"count": 12}


def test_replace_partitions_preserves_other_weeks(spark, store):
    with store.change() as txn:
        txn.append(WEEKLY_LOGS, facts(spark, fact("a", 0), fact("a", 1)))
        txn.append(WEEKLY_LOGS, facts(spark, fact("b", 1)))
    with store.change() as txn:
        txn.replace_partitions(WEEKLY_LOGS, facts(spark, fact("c", 1), fact("c", 2)))
    actual = collect_sorted(store.facts, "hospital_pk", WEEK)
    assert actual == [("a", week(0)), ("c", week(1)), ("c", week(2))]
    unused_files = {
        file for folder in store.unused_folders() for file in list_parquet_files(folder)
    }
    active_files = {
        Path(file.removeprefix("file://")) for file in store.facts.inputFiles()
    }
    assert (
        len(unused_files) == 2
        and unused_files == list_parquet_files(store.root) - active_files
    )


def test_self_import_compacts_small_files(spark, store):
    for key in "abc":
        with store.change() as txn:
            txn.append(WEEKLY_LOGS, facts(spark, fact(key, 0)))
    store.import_tables(store)
    assert store.facts.count() == 3 and len(store.facts.inputFiles()) == 1


def test_reset_empties_tables_without_deleting_files(spark, store):
    with store.change() as txn:
        txn.append(WEEKLY_LOGS, facts(spark, fact("a", 0), fact("a", 1)))
        txn.record_progress("stream", 4)
    files_before = list_parquet_files(store.root)
    counts_df = reset_store(spark, store.root).filter("column_name = 'collection_week'")
    assert collect_sorted(counts_df, "rows_dropped", "rows_now") == [(2, 0)]
    assert Store(spark, store.root).progress == {}
    assert list_parquet_files(store.root) == files_before


def test_create_store_describes_schema(spark, folder, tmp_path):
    data_dir = folder(locations=[location()], hospital=[hospital("a"), hospital("b")])
    schema_rows = collect_sorted(create_store(spark, data_dir))
    assert len(schema_rows) == sum(len(table.columns) for table in STORED_TABLES) == 26
    assert ("hospital", "zipcode", "string", True, False, 2, 0) in schema_rows
    assert ("hospital", "latitude", "double", False, False, 2, 0) in schema_rows
    assert ("weekly_logs", "collection_week", "date", True, True, 0, 0) in schema_rows
    missing_store_rows = collect_sorted(reset_store(spark, str(tmp_path / "absent")))
    assert [row[:5] for row in missing_store_rows] == [row[:5] for row in schema_rows]


def test_audit_store_counts_each_violation_type(spark, folder):
    data_dir = folder(
        locations=[location(), location(), location("123456", city=None)],
        hospital=[hospital("a", zipcode="55555")],
        weekly_logs=[fact("a", 0, ia=1, io=2), fact("b", 0, ch=-1), fact("b", 1)],
        hospital_quality=[snapshot("a", date(2022, 1, 1), "6")],
    )
    assert collect_sorted(audit_store(spark, data_dir).filter("violations > 0")) == [
        ("hospital", "zipcode is in locations", 1),
        ("hospital_quality", "quality_rating is a rating", 1),
        ("locations", "city is not null", 1),
        ("locations", "key is unique", 1),
        ("locations", "zipcode has at most 5 characters", 1),
        ("weekly_logs", "confirmed_covid_hospitalized_avg is not negative", 1),
        ("weekly_logs", "hospital_pk is in hospital", 2),
        ("weekly_logs", "icu_beds_occupied_avg is at most icu_beds_available_avg", 1),
    ]


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    retained_df = Scratch(spark).keep(spark.range(3))
    with Scratch(spark) as scratch:
        file, *_ = scratch.keep(spark.range(3)).inputFiles()
        assert get_checkpoint_dir(spark).removeprefix("file:") in file
    assert not Path(file.removeprefix("file://")).exists()
    assert retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_revisions_upsert_by_key_and_are_periodically_compacted(spark, store):
    expected = {}
    for revision in range(12):
        rows = [
            hospital(key, address=str(revision))
            for key in ("always", f"only {revision % 10}")
        ]
        expected |= {row["hospital_pk"]: row["address"] for row in rows}
        with store.change() as txn:
            txn.revise(HOSPITAL, create_small_df(spark, HOSPITAL, rows))
    hospitals_df = Store(spark, store.root).hospitals
    assert collect_sorted(hospitals_df, "hospital_pk", "address") == sorted(
        expected.items()
    )
    assert len(store.unused_folders()) == 8


def test_conflict_retry_raises_after_max_retries(spark, store, monkeypatch):
    delays = []
    monkeypatch.setattr(
        "wardline.sources.store.time", SimpleNamespace(sleep=delays.append)
    )

    def raise_conflict(_: Store) -> None:
        raise StaleStoreError

    with pytest.raises(StaleStoreError):
        run_with_conflict_retry(spark, store.root, raise_conflict)
    assert len(delays) == 10
