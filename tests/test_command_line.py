"""End-to-end CLI tests, from CSV files to every report, using a small hand-computed example."""

import csv
import os
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    capacity_row,
    quality_row,
    collect_sorted,
    build_feed_tables,
    week,
)
from wardline.cli import main
from wardline.schema import CAPACITY, QUALITY, Feed
from wardline.sources.store import Store

REPORT_WEEK = week(3)
COLUMNS = ("zip", "state", "city", "aa", "ao", "pa", "po", "ia", "io", "ch", "ci")
CAPACITY_VALUES = {
    "010001": (801, "VI", "ALPHA", 100, 50, 10, 5, 20, 10, 8, 2),
    "01L002": (801, "VI", "BETA", 40, 40, 0, 0, 10, 5, 4, 4),
    "020003": (70791, "LA", None, 80, 20, -999999, -999999, 8, 2, 6, 1),
    "020004": (70791, "LA", "GAMMA", 10, 12, 0, 0, 4, 5, 1, 0),
    "020005": (70791, "LA", "GAMMA", 0, 13.5, 0, 0, 0, 0, 0, 0),
    "020006": (70791, "LA", "GAMMA", 10, 5, -1, 0, 0, 0, 0, 0),
    "020007": (70791, "LA", "GAMMA", 10, 5, 0, 0, 4, 3, 2, 3),
}
EXPECTED_REPORTS = {
    "weekly_records_summary": [(REPORT_WEEK, 3)],
    "bed_summary_5_weeks": [
        ("LA", REPORT_WEEK, 80, 20, None, None, 6),
        ("VI", REPORT_WEEK, 140, 90, 10, 5, 12),
    ],
    "beds_fraction_by_quality": [
        ("4", 0.75, 0.5, 0.5, 0.7, 2),
        ("Not Available", 0.25, None, 0.25, None, 1),
    ],
    "beds_used_over_time": [(REPORT_WEEK, 110, 18)],
    "beds_used_long": [(REPORT_WEEK, "all", 110), (REPORT_WEEK, "covid", 18)],
    "avg_quality_by_state": [("VI", 4, 2, 2), ("LA", None, 0, 1)],
    "covid_by_ownership": [(REPORT_WEEK, "Private", 14), (REPORT_WEEK, "Public", 4)],
    "beds_by_emergency_services": [
        ("LA", None, 20, None, 2, 6),
        ("VI", "Yes", 50, 5, 10, 8),
        ("VI", "No", 40, 0, 5, 4),
    ],
    "emergency_national": [
        *[("No", "Adult", 40), ("Yes", "Adult", 50)],
        *[("No", "Pediatric", 0), ("Yes", "Pediatric", 5)],
        *[("No", "ICU", 5), ("Yes", "ICU", 10)],
    ],
}


def write_csv(path: Path, feed: Feed, rows: list[dict], without: str = "") -> str:
    """Write rows as CSV with the column order reversed and an extra unused column."""
    columns = [name for name in reversed(feed.headers) if name != without]
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        lines = [
            [feed.headers[name] for name in columns],
            *[map(row.get, columns) for row in rows],
        ]
        csv.writer(file).writerows(["unused", *line] for line in lines)
    return str(path)


def make_rating_row(key: str, rating: str, ownership: str, emergency: str) -> dict:
    attributes = {"hospital_ownership": ownership, "emergency_services": emergency}
    return quality_row(key, rating, zip_code=str(CAPACITY_VALUES[key][0]), **attributes)


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("example")
    root = str(base_dir / "store")
    rows = [
        capacity_row(key, 3, **dict(zip(COLUMNS, values, strict=True)))
        for key, values in CAPACITY_VALUES.items()
    ]
    new_quality_rows = [
        make_rating_row("010001", "4", "Private", "Yes"),
        make_rating_row("01L002", " 4 ", "Public", " no "),
        make_rating_row("020003", "Not Available", "Private", "Y"),
    ]
    old_quality_path = write_csv(
        base_dir / "old-2023-01.csv",
        QUALITY,
        [make_rating_row("010001", "2", "Public", "No")],
    )
    assert main(["create-store", root]) == 0
    assert (
        main(["load-capacity", root, write_csv(base_dir / "week.csv", CAPACITY, rows)])
        == 0
    )
    assert (
        main(
            [
                "load-quality",
                root,
                write_csv(base_dir / "new-2022-10.csv", QUALITY, new_quality_rows),
            ]
        )
        == 0
    )
    assert main(["load-quality", root, old_quality_path, "--date", "2021-07-01"]) == 0
    assert main(["report", root]) == 0
    return root


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_published_report_matches_expected_rows(spark, example, name):
    report_store = Store(spark, f"{example}/reports/{REPORT_WEEK}")
    assert_same_rows(report_store.table(name), EXPECTED_REPORTS[name], in_order=True)


def test_reject_log_lists_skipped_rows(example):
    (log_dir,) = Path(example, "reject_logs").glob("log=*")
    lines = "".join(
        part_file.read_text() for part_file in sorted(log_dir.glob("part-*"))
    ).splitlines()

    def format_label(key: str) -> str:
        return f"HOSPITAL {key} | None | GAMMA, LA 70791 | pk={key}"

    assert lines == [
        "Skipped row 3: zipcode=70791, state=LA, city=None (missing value)",
        f"[SKIP ROW 4] ICU occupied > available for {format_label('020004')} (5.0 > 4.0)",
        f"[SKIP ROW 5] Adult beds occupied > available for {format_label('020005')} (13.5 > 0.0)",
        f"[SKIP ROW 6] Pediatric beds occupied > available for {format_label('020006')} (0.0 > -1.0)",
        f"[SKIP ROW 7] COVID ICU > COVID hospitalized for {format_label('020007')} (3.0 > 2.0)",
    ]


def test_runs_sql_and_named_queries(spark, example, capsys, tmp_path):
    assert (
        main(["sql", example, "SELECT city FROM locations WHERE state = ?", "LA"]) == 0
    )
    positional_output = capsys.readouterr().out
    main(
        [
            "sql",
            example,
            "SELECT city FROM locations WHERE state = :s",
            "--set",
            "s",
            "LA",
        ]
    )
    assert capsys.readouterr().out == positional_output and "GAMMA" in positional_output

    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "state_week_drilldown",
                example,
                "--state",
                "VI",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(output_path), "hospital_pk") == [
        ("010001",),
        ("01L002",),
    ]
    assert main(["queries"]) == 0 and "weekly_report" in capsys.readouterr().out


def test_invalid_arguments_print_error_messages(example, capsys, tmp_path):
    assert main(["report", example, "--week", "2020-01-03"]) == 2
    assert main(["run", "zip_conflicts", example, "--week", "2020-01-03"]) == 2
    assert main(["report", str(tmp_path / "nowhere")]) == 2
    assert main(["load-capacity", example, str(tmp_path / "lost.csv")]) == 2
    stderr = capsys.readouterr().err
    assert all(
        message in stderr
        for message in ("No facts", "take --week", "no store", "lost.csv")
    )


def test_feed_tables_can_be_loaded_backfilled_and_corrected(spark, store, folder):
    rows = [capacity_row("a", 0, aa=1), capacity_row("a", 0, aa=2)]
    data_dir = folder(**build_feed_tables(rows))

    def read_available_beds() -> list[tuple]:
        return collect_sorted(
            Store(spark, store.root).facts, "adult_beds_available_avg"
        )

    assert (
        main(["load-waiting", store.root, data_dir]) == 1
        and read_available_beds() == []
    )
    assert main(["load-waiting", store.root, data_dir, "--report"]) == 0
    assert main(
        ["backfill", store.root, "capacity", data_dir]
    ) == 0 and read_available_beds() == [(1.0,)]
    assert main(["correct", store.root, data_dir]) == 0 and read_available_beds() == [
        (2.0,)
    ]


def test_streaming_jobs_ingest_delivered_files(store, tmp_path, capsys):
    landing_dir = str(tmp_path / "landing")
    rows = [capacity_row("007", 0, ia=10, io=9.5)]
    valid_path = write_csv(tmp_path / "a.csv", CAPACITY, rows)
    missing_zip_path = write_csv(tmp_path / "b.csv", CAPACITY, rows, without="zip")
    assert main(["deliver", landing_dir, "capacity", "1", valid_path]) == 0
    assert main(["deliver", landing_dir, "capacity", "2", missing_zip_path]) == 1
    for job, table, value in (
        ("alerts", "icu_alerts", "raised"),
        ("capacity", "hospital", "007"),
    ):
        assert main(["stream", store.root, job, landing_dir]) == 0
        capsys.readouterr()
        assert (
            main(["show", store.root, table]) == 0 and value in capsys.readouterr().out
        )
