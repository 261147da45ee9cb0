"""Test trends and audits against hand-computed results, and check invariants across reports."""

from collections import Counter
from datetime import timedelta

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    capacity_row,
    fact,
    hospital,
    location,
    quality_row,
    snapshot,
    build_feed_tables,
    week,
    write_folder,
)
from wardline.catalog import QUERIES

# Week 3 has no reports. Hospital a has a decimal-point error in week 5, and b has reporting gaps.
FACTS = [
    *[fact("a", offset, aa=100, ao=50, ia=10, io=9, ch=10) for offset in (0, 1, 2)],
    fact("a", 4, aa=100, ao=80, ia=10, io=10, ch=40),
    fact("a", 5, aa=1000, ao=100, po=0, ia=10, io=1, ch=19),
    fact("b", 1, aa=10, ao=2, ch=50),
    fact("b", 4, ch=5),
]
OWNERSHIP_CHANGE_DATE = week(2) + timedelta(days=1)
SNAPSHOTS = [
    snapshot("a", week(1), "2", type_of_ownership="Church"),
    snapshot("a", OWNERSHIP_CHANGE_DATE, "4", type_of_ownership="Private"),
    snapshot("b", week(0), "2"),
    snapshot("b", OWNERSHIP_CHANGE_DATE, "2"),
]
FILES = build_feed_tables(
    [capacity_row("a", 0, aa=-1, ao=-999999), capacity_row("n", 1, zip="77", ia="x")],
    [capacity_row("n", 1, zip="123456"), capacity_row("n", 1, zip="88")],
    ("soon", [quality_row("q", facility_name="NA")]),
)

EXPECTED_RESULTS = {
    "reporting_gaps": [
        ("b", week(2), week(2), 1, False),
        ("b", week(5), week(5), 1, True),
    ],
    "reporting_coverage": [
        *[
            ("AA", week(offset), 1, 1, int(offset == 0), int(offset == 5), 1.0)
            for offset in (0, 1, 2, 4, 5)
        ],
        *[("BB", week(offset), 1, 1, int(offset == 1), 0, 1.0) for offset in (1, 4)],
        *[("BB", week(offset), 1, 0, 0, 0, 0.0) for offset in (2, 5)],
    ],
    "fill_missing_weeks": [
        *[("a", week(offset), True, 50.0, 9.0, 10.0, 0) for offset in (0, 1, 2)],
        ("a", week(4), True, 80.0, 10.0, 40.0, 0),
        ("a", week(5), True, 100.0, 1.0, 19.0, 0),
        ("b", week(1), True, 2.0, None, 50.0, 0),
        ("b", week(2), False, 2.0, None, 50.0, 7),
        ("b", week(4), True, 2.0, None, 5.0, 21),
    ],
    "frozen_reports": [("a", week(0), week(2), 3, 50.0)],
    "capacity_outliers": [("a", week(5), 1000.0, 100.0, "high")],
    "rolling_hospital_occupancy": [
        *[("a", week(offset), offset + 1, 0.5, 0.9, 10.0) for offset in (0, 1, 2)],
        ("a", week(4), 3, 180 / 300, 28 / 30, 20.0),
        ("a", week(5), 3, 230 / 1200, 20 / 30, 23.0),
        ("b", week(1), 1, 0.2, None, 50.0),
        ("b", week(4), 2, 0.2, None, 27.5),
    ],
    "icu_strain_episodes": [
        ("a", week(0), week(2), 3, 0.9, week(0)),
        ("a", week(4), week(4), 1, 1.0, week(4)),
    ],
    "state_week_over_week": [
        *[
            ("AA", week(offset), week(offset - 1), 1, 10.0, 10.0, 1.0)
            for offset in (1, 2)
        ],
        ("AA", week(4), week(2), 1, 40.0, 10.0, 4.0),
        ("AA", week(5), week(4), 1, 19.0, 40.0, 0.475),
    ],
    "covid_peak_by_state": [("AA", week(4), 40.0, 1, 21), ("BB", week(1), 50.0, 1, 0)],
    "occupancy_by_rating_as_of": [
        (week(0), None, 1, 0.5, 0.9, 1),
        (week(1), "2", 2, 0.35, 0.9, 1),
        (week(2), "2", 1, 0.5, 0.9, 1),
        (week(4), "2", 1, None, None, 0),
        (week(4), "4", 1, 0.8, 1.0, 0),
        (week(5), "4", 1, 0.1, 0.1, 0),
    ],
    "rating_transitions": [
        (OWNERSHIP_CHANGE_DATE, "2", "2", 1, 0.5),
        (OWNERSHIP_CHANGE_DATE, "2", "4", 1, 0.5),
    ],
    "ownership_change_occupancy": [
        ("a", OWNERSHIP_CHANGE_DATE, "Church", "Private", 3, 2, 0.5, 0.45)
    ],
    "audit_field_values": [
        ("capacity", 999_000_000, "adult_beds_available_avg", 1, "negative"),
        ("capacity", 999_000_003, "icu_beds_available_avg", 1, "unreadable"),
        ("capacity", 998_000_000, "zipcode", 2, "too_long"),
        ("quality", 997_000_000, "date_updated", 3, "unreadable"),
        ("quality", 997_000_000, "hospital_name", 3, "missing"),
    ],
    "audit_unique_keys": [
        ("capacity", "a", week(0), 1, 1, 1, True),
        ("capacity", "n", week(1), 3, 2, 2, False),
    ],
    "audit_foreign_keys": [
        ("capacity_feed", "hospital", "n", 3, True),
        ("capacity_feed", "locations", "00077", 1, False),
        ("capacity_feed", "locations", "00088", 1, True),
        ("capacity_feed", "locations", "123456", 1, False),
        ("quality_feed", "hospital", "q", 1, False),
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_folder(
        tmp_path_factory.mktemp("by-hand"),
        locations=[location(), location("20002", "BB")],
        hospital=[hospital("a"), hospital("b", zipcode="20002")],
        weekly_logs=FACTS,
        hospital_quality=SNAPSHOTS,
        **FILES,
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_result(spark, data, name):
    assert_same_rows(QUERIES[name](spark, data), EXPECTED_RESULTS[name])


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    edge_case_dir = write_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=9)
    )
    return lambda name: QUERIES[name](spark, edge_case_dir)


def test_county_totals_roll_up_to_state_and_national_totals(ask):
    rows = ask("bed_rollup_by_geography").collect()
    for measure in ("hospitals", "adult_beds_used", "covid_beds_used"):
        child_sums, parent_totals = Counter(), {}
        for row in rows:
            if row.geo_level != "nation":
                parent_key = row.state if row.geo_level == "county" else None
                child_sums[row.collection_week, parent_key] += row[measure] or 0
            if row.geo_level != "county":
                parent_totals[row.collection_week, row.state] = row[measure] or 0
        assert parent_totals and parent_totals == pytest.approx(dict(child_sums))


def test_latest_archives_match_current_reports(ask):
    summary_df = ask("bed_summary_5_weeks")
    latest_week = max(row.week for row in summary_df.collect())
    archive_df = ask("bed_summary_archive")
    latest_df = archive_df.filter(archive_df.selected_week == latest_week).select(
        *summary_df.columns
    )
    assert_same_rows(latest_df, summary_df.collect())
    charts_df = ask("chart_series_archive")
    occupancy_df = charts_df.filter(
        (charts_df.collection_week == latest_week) & (charts_df.chart == "occupancy")
    )
    assert_same_rows(
        occupancy_df.drop("chart", "collection_week"), ask("occupancy_long").collect()
    )


def test_cube_grouping_sets_have_equal_fact_counts(ask):
    totals_df = (
        ask("occupancy_cube")
        .groupBy("by_type", "by_ownership", "by_emergency")
        .sum("facts")
    )
    assert list(Counter(row[-1] for row in totals_df.collect()).values()) == [8]


def test_transition_shares_sum_to_one(ask):
    sums = (
        ask("rating_transitions")
        .groupBy("date_updated", "from_rating")
        .sum("share")
        .collect()
    )
    assert sums and all(row[-1] == pytest.approx(1) for row in sums)
