"""Tests for report week selection, republishing and SQL parameter binding."""

from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    fact,
    hospital,
    location,
    collect_sorted,
    run_sql,
    week,
)
from wardline.catalog import QUERIES
from wardline.plans.reports import queries
from wardline.plans.reports.publishing import WeekNotLoadedError
from wardline.sources.store import Store, open_tables
from wardline.statements import statement

MINIMAL_TABLES = {"locations": [location()], "hospital": [hospital("007")]}


@pytest.mark.parametrize(
    "name",
    [
        "bed_summary_5_weeks",
        "beds_fraction_by_quality",
        "beds_used_over_time",
        "covid_by_ownership",
        "beds_by_emergency_services",
        "emergency_national",
        "state_week_drilldown",
        "nearest_free_icu",
    ],
)
def test_historical_report_ignores_later_weeks(spark, folder, name):
    tables = generate_edge_case_tables(seed=2)
    report_week = week(7)
    facts_to_date = [
        row for row in tables["weekly_logs"] if row["collection_week"] <= report_week
    ]
    _, expected = run_sql(
        folder(**tables | {"weekly_logs": facts_to_date}), statement(name)
    )
    assert_same_rows(QUERIES[name](spark, folder(**tables), week=report_week), expected)


def test_report_raises_for_week_without_facts(spark, folder, tmp_path):
    data_dir = folder(**MINIMAL_TABLES, weekly_logs=[fact("007", 0), fact("007", 2)])
    with pytest.raises(WeekNotLoadedError):
        queries.weekly_report(spark, data_dir, week(1), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_report_rerun_overwrites_only_requested_week(spark, folder, tmp_path):
    output_dir = str(tmp_path / "out")
    original_dir = folder(
        **MINIMAL_TABLES, weekly_logs=[fact("007", 0, ch=1), fact("007", 1, ch=2)]
    )
    revised_dir = folder(
        **MINIMAL_TABLES, weekly_logs=[fact("007", 0, ch=5), fact("007", 1, ch=6)]
    )
    for data_dir, week_index in (
        (original_dir, 0),
        (original_dir, 1),
        (revised_dir, 1),
    ):
        queries.weekly_report(spark, data_dir, week(week_index), output_dir)

    def read_covid_beds(week_index: int) -> list[tuple]:
        report = Store(spark, f"{output_dir}/{week(week_index)}")
        return collect_sorted(report.table("beds_used_over_time"), "covid_beds")

    assert read_covid_beds(0) == [(1.0,)] and read_covid_beds(1) == [(5.0,), (6.0,)]


def test_export_overwrites_week_partitions_without_duplicates(spark, folder, tmp_path):
    output_dir = str(tmp_path / "out")
    original_dir = folder(
        **MINIMAL_TABLES, weekly_logs=[fact("007", 0, aa=1), fact("007", 1, aa=2)]
    )
    queries.export_weekly_facts(spark, original_dir, output_dir)
    revised_dir = folder(**MINIMAL_TABLES, weekly_logs=[fact("007", 1, aa=3)])
    exported_df = queries.export_weekly_facts(spark, revised_dir, output_dir)
    actual = collect_sorted(exported_df, "hospital_pk", "adult_beds_available_avg")
    assert actual == [("007", 1.0), ("007", 3.0)]
    partitions = {Path(file).parent.name for file in exported_df.inputFiles()}
    assert partitions == {f"collection_week={week(0)}", f"collection_week={week(1)}"}


def test_parameter_binding_prevents_sql_injection(spark, folder):
    # The second location's state is a synthetic SQL injection payload.
    payload = "x' OR '1' = '1"
    tables = open_tables(
        spark, folder(locations=[location(), location("20002", payload)])
    )
    named_df = tables.sql(
        "SELECT zipcode FROM locations WHERE state = :state", {"state": payload}
    )
    positional_df = tables.sql(
        "SELECT zipcode FROM locations WHERE state = ?", [payload]
    )
    assert collect_sorted(named_df) == collect_sorted(positional_df) == [("20002",)]
