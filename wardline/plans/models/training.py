"""Shared model utilities: holdout weeks, lookback windows and versioned model persistence."""

from datetime import UTC, date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window, WindowSpec

from wardline.plans.reports.weekly import get_loaded_weeks
from wardline.schema import WEEK
from wardline.sources.store import Store

# Number of most recent weeks held out for testing. Weekly models train only on earlier weeks.
TEST_WEEKS = 4


def get_test_weeks(facts: DataFrame) -> list[date]:
    """Return the holdout weeks in descending order."""
    return [row[WEEK] for row in get_loaded_weeks(facts).take(TEST_WEEKS)]


def lookback_window(num_rows: int | None = None) -> WindowSpec:
    """Return a per-hospital window over the preceding ``num_rows`` rows (default: all of them)."""
    start = -num_rows if num_rows else Window.unboundedPreceding
    return Window.partitionBy("hospital_pk").orderBy(WEEK).rowsBetween(start, -1)


def save_model(store: Store, name: str, model: PipelineModel) -> None:
    """Save a model as a new version under ``models/<name>/<timestamp>``."""
    model.save(store.folder / f"models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}")


def load_model(store: Store, name: str) -> PipelineModel:
    """Load the latest saved version of a model."""
    versions = store.folder.names_in(f"models/{name}")
    if not versions:
        raise FileNotFoundError(f"{store.root} holds no model named {name}")
    return PipelineModel.load(store.folder / f"models/{name}/{versions[-1]}")
