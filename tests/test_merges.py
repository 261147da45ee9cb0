"""Test that backfills, merges and corrections preserve data integrity and are idempotent."""

from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    capacity_row,
    fact,
    hospital,
    location,
    collect_sorted,
    build_feed_tables,
    week,
)
from wardline.plans.audits.constraints import count_constraint_violations
from wardline.plans.feeds import cleaning
from wardline.plans.loads import corrections, merges, quarantine
from wardline.schema import CAPACITY, FEEDS
from wardline.sources.store import open_tables


@pytest.fixture
def source(spark, folder):
    return open_tables(spark, folder(**generate_edge_case_tables(seed=3)))


def test_backfill_inserts_or_quarantines_each_row_exactly_once(store, source):
    raw_df = source.read(CAPACITY.raw)
    quarantine.backfill(store, {CAPACITY: raw_df})
    assert count_constraint_violations(store).filter("violations > 0").isEmpty()
    quarantined_df = store.read(quarantine.quarantine_table(CAPACITY))
    inserted_df = store.read(quarantine.origins_table(CAPACITY))
    assert_same_rows(
        quarantined_df.drop("outcome"),
        raw_df.join(inserted_df, "record_id", "left_anti").collect(),
    )
    facts = collect_sorted(store.facts)
    assert len(facts) == inserted_df.count() > 0

    quarantine.backfill(store, {CAPACITY: raw_df})
    assert collect_sorted(store.facts) == facts


@pytest.mark.parametrize("feed", FEEDS.values(), ids=FEEDS)
def test_upsert_is_idempotent(store, source, feed):
    store.import_tables(source)
    actions = []
    for _ in range(2):
        merges.upsert_hospitals(
            store, feed, cleaning.read_well_formed_rows(source, feed)
        )
        actions.append(
            {
                action
                for (action,) in collect_sorted(
                    store.read(merges.LAST_UPSERT), "action"
                )
            }
        )
    assert actions[0] >= {"inserted", "updated"} and actions[1] == {"unchanged"}


def test_merge_locations_inserts_first_complete_row_and_never_overwrites(
    spark, store, folder
):
    rows = [
        capacity_row("a", city="RIVAL"),
        capacity_row("a", city=None),
        capacity_row("a", zip="2", city=None),
        capacity_row(None, zip="02", city="FIRST"),
        capacity_row("a", zip="00002", city="SECOND"),
        capacity_row("a", zip="123456"),
        capacity_row("a", zip=None),
    ]
    source = open_tables(
        spark, folder(locations=[location()], **build_feed_tables(rows))
    )
    store.import_tables(source)
    for expected_skipped in (
        [(None, "AA", "ALPHA"), ("00002", "AA", None)],
        [(None, "AA", "ALPHA")],
    ):
        merges.merge_locations(
            store, cleaning.clean_capacity(source.read(CAPACITY.raw))
        )
        assert collect_sorted(store.locations) == [
            ("00002", "AA", "FIRST"),
            ("10001", "AA", "ALPHA"),
        ]
        assert collect_sorted(store.read(merges.SKIPPED_LOCATIONS)) == expected_skipped


def test_corrections_rewrite_only_changed_partitions(spark, store, folder):
    incoming_rows = [
        capacity_row("a", 1, ao=2),
        capacity_row("a", 2, ao=7),
        capacity_row("a", 2, ao=-1),
    ]
    existing_facts = [
        fact("a", 0, ao=1),
        fact("a", 1, ao=2),
        fact("a", 2, ao=3),
        fact("b", 2, ao=10),
    ]
    tables = {"locations": [location()], "hospital": [hospital("a"), hospital("b")]}
    source = open_tables(
        spark,
        folder(
            **tables, weekly_logs=existing_facts, **build_feed_tables(incoming_rows)
        ),
    )
    store.import_tables(source)
    corrections.rebuild_totals(store)
    rewritten_partitions = []
    for _ in range(2):
        files_before = set(store.facts.inputFiles())
        corrections.apply_corrections(store, source.read(CAPACITY.raw))
        rewritten_partitions.append(
            {
                Path(file).parent.name
                for file in files_before - set(store.facts.inputFiles())
            }
        )
        assert collect_sorted(store.read(corrections.STATE_WEEK_TOTALS)) == [
            ("AA", week(0), 1, 1.0, None, False),
            ("AA", week(1), 1, 2.0, None, True),
            ("AA", week(2), 2, 17.0, None, True),
        ]
    assert rewritten_partitions == [{f"collection_week={week(2)}"}, set()]
