"""Test that atomic file loads produce the same results as loading files sequentially."""

import random
from pathlib import Path

import pytest

from tests.row_by_row import Database
from tests.support import (
    assert_same_rows,
    capacity_row,
    fact,
    hospital,
    location,
    quality_row,
    read_folder,
    run_sql,
    sample_folder,
    build_feed_tables,
)
from wardline.plans.loads import queries
from wardline.plans.loads.routine import load_waiting
from wardline.schema import HOSPITAL, STORED_TABLES
from wardline.sources.store import open_tables
from wardline.statements import statement


def test_report_after_loading_both_feeds(spark, folder):
    tables = read_folder(sample_folder("sf0.01"))
    reference_db = Database(tables).load_waiting(tables, "capacity", "quality")
    _, expected = run_sql(folder(**reference_db.tables()), statement("weekly_report"))
    assert_same_rows(queries.load_and_report(spark, sample_folder("sf0.01")), expected)


def generate_conflicting_files(seed: int, num_files: int) -> dict[str, list[dict]]:
    """Generate small files for both feeds with frequent key and ZIP code collisions."""
    rng = random.Random(seed)

    def generate_address_fields() -> dict:
        return {
            "address": rng.choice([None, "1 ST"]),
            "city": rng.choice(["X", "Y", "Y", None]),
        }

    def generate_file(file_index: int):
        keys = [rng.choice("abcdefgh") for _ in range(rng.randrange(4))]
        zipcodes = [
            str(rng.randrange(file_index // 3, file_index // 3 + 3)) for _ in keys
        ]
        if rng.random() < 0.3:
            rows = [
                quality_row(key, zip_code=zipcode, **generate_address_fields())
                for key, zipcode in zip(keys, zipcodes, strict=True)
            ]
            return (
                rng.choice(
                    ["2022-1-1", "2022-04-01", "2022-07-01", "2022-10-01", "soon"]
                ),
                rows,
            )
        capacity_fields = {
            "ia": 5,
            "io": rng.choice([1, 1, 1, 1, 9, -1]),
            "fips_code": rng.choice("12"),
        }
        return [
            capacity_row(
                key,
                rng.randrange(8),
                zip=zipcode,
                **generate_address_fields(),
                **capacity_fields
            )
            for key, zipcode in zip(keys, zipcodes, strict=True)
        ]

    return build_feed_tables(*map(generate_file, range(num_files))) | {
        "locations": [location()],
        "hospital": [hospital("a", longitude=1.0), hospital("z")],
        "weekly_logs": [fact("a", 0), fact("z", 1)],
    }


def test_rejects_load_id_reused_for_different_file(spark, folder, store):
    feed_tables = build_feed_tables([])
    load_waiting(store, open_tables(spark, folder(**feed_tables)))
    feed_tables["feed_files"][0]["file_path"] = "another.csv"
    with pytest.raises(ValueError, match="not another.csv"):
        load_waiting(store, open_tables(spark, folder(**feed_tables)))


def test_quality_load_writes_reject_log_only_when_location_is_skipped(
    spark, folder, store
):
    rows = [quality_row("a", city=None), quality_row("b")]
    feed_tables = build_feed_tables(("2022-01-01", rows), ("2022-04-01", rows))
    load_waiting(store, open_tables(spark, folder(**feed_tables)))
    (part_file,) = Path(store.root, "reject_logs").glob("log=*/part-*")
    assert part_file.parent.name.startswith("log=quality-1-")
    assert (
        part_file.read_text()
        == "Skipped row 1: zipcode=10001, state=AA, city=None (missing value)\n"
    )
