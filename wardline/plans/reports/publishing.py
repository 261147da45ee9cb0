"""Atomically publish all tables of a weekly report from a single version of the store."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardline.concurrency import run_concurrently
from wardline.operators.reshape import union_by_name
from wardline.plans.reports import weekly
from wardline.plans.views import get_hospital_states, get_latest_quality
from wardline.schema import WEEK, Table
from wardline.sources.scratch import Scratch
from wardline.sources.store import Store
from wardline.sources.tables import TableSource

# Subdirectory of a store where its reports are published.
REPORTS = "reports"

# Key columns of each report. The two chart tables omitted here only reshape listed reports.
REPORT_KEYS = {
    "weekly_records_summary": (WEEK,),
    "bed_summary_5_weeks": ("state", "week"),
    "beds_fraction_by_quality": ("quality_rating",),
    "beds_used_over_time": (WEEK,),
    "avg_quality_by_state": ("state",),
    "covid_by_ownership": (WEEK, "type_of_ownership"),
    "beds_by_emergency_services": ("state", "emergency_group"),
    "emergency_national": ("emergency_group", "bed_type"),
}

# Tables derived from an already written table: name -> (source table, reshape function).
_CHARTS = {
    "occupancy_long": ("beds_fraction_by_quality", weekly.occupancy_chart),
    "beds_used_long": ("beds_used_over_time", weekly.beds_used_chart),
    "emergency_national": ("beds_by_emergency_services", weekly.emergency_chart),
}


class WeekNotLoadedError(ValueError):
    """Raised when a report is requested for a week with no facts."""


def resolve_report_week(
    loaded_weeks: list[date], week: date | None = None
) -> date | None:
    """Validate that ``week`` is loaded and return it, defaulting to the latest week, if any."""
    if week and week not in loaded_weeks:
        raise WeekNotLoadedError(f"No facts are loaded for the week of {week}")
    return week or max(loaded_weeks, default=None)


def publish_report(tables: TableSource, output: str, week: date | None = None) -> Store:
    """Write the report's tables to a store at ``<output>/<week>``, and return that store.

    The tables are published in one commit, and a rerun overwrites them. The latest quality and
    hospital state lookups are computed once for all reports, which are then written concurrently.
    """
    facts = tables.facts
    with Scratch(tables.spark) as scratch:
        loaded_weeks, states, latest_quality = run_concurrently(
            tables.spark,
            tables.weeks,
            lambda: scratch.keep(get_hospital_states(tables)),
            lambda: scratch.keep(get_latest_quality(tables.snapshots)),
        )
        report_week = resolve_report_week(loaded_weeks, week)
        store = Store(tables.spark, f"{output}/{report_week or 'no-week'}")
        with store.change() as transaction:
            written_tables = {}
            for name, df in _build_reports(
                facts, states, latest_quality, loaded_weeks, report_week
            ):
                written_tables[name] = Table.like(name, df)
                transaction.replace(written_tables[name], df)
            for name, (source, reshape) in _CHARTS.items():
                df = reshape(transaction.written(written_tables[source]))
                transaction.replace(Table.like(name, df), df)
    return store


def _build_reports(
    facts: DataFrame,
    states: DataFrame,
    latest_quality: DataFrame,
    loaded_weeks: list[date],
    report_week: date | None,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and DataFrame of each report computed directly from the stored tables."""
    week = lit(report_week).cast("date")
    yield "beds_by_emergency_services", weekly.emergency_by_state(
        facts, states, latest_quality, week
    )
    yield "beds_fraction_by_quality", weekly.occupancy_by_rating(
        facts, latest_quality, week
    )
    yield "beds_used_over_time", weekly.sum_beds_used_until(facts, week)
    yield "bed_summary_5_weeks", weekly.build_bed_summary(
        facts, states, loaded_weeks, report_week
    )
    yield "covid_by_ownership", weekly.covid_by_ownership(facts, latest_quality, week)
    yield "avg_quality_by_state", weekly.rating_by_state(states, latest_quality)
    yield "weekly_records_summary", weekly.count_records_per_week(facts)


def unpivot_report(store: Store) -> DataFrame:
    """Unpivot a published report into rows of report name, two string keys, measure and value."""
    return union_by_name(
        _unpivot_table(name, store.table(name), keys)
        for name, keys in REPORT_KEYS.items()
    )


def _unpivot_table(name: str, df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    first_key, second_key, *_ = [*map(col, keys), lit(None)]
    id_cols = [
        lit(name).alias("report"),
        first_key.cast("string").alias("key_1"),
        second_key.cast("string").alias("key_2"),
    ]
    value_cols = [
        col(column).cast("double").alias(column) for column in df.drop(*keys).columns
    ]
    return df.unpivot(id_cols, value_cols, "measure", "value")
