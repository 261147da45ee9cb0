"""Lookups shared by most fact queries: each hospital's state and latest quality snapshot."""

from pyspark.sql import DataFrame

from wardline.operators.keys import last_per_key
from wardline.schema import SNAPSHOT_DATE
from wardline.sources.tables import TableSource


def get_hospital_states(tables: TableSource, *extra_cols: str) -> DataFrame:
    """Return each hospital's key, the state of its current ZIP code, and any ``extra_cols``."""
    hospital_locations = tables.hospitals.join(tables.locations, "zipcode")
    return hospital_locations.select("hospital_pk", "state", *extra_cols)


def get_latest_quality(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return each hospital's latest snapshot, optionally pruned to ``columns``. Nulls are kept."""
    projected = (
        snapshots.select("hospital_pk", SNAPSHOT_DATE, *columns)
        if columns
        else snapshots
    )
    return last_per_key(projected, ["hospital_pk"], [SNAPSHOT_DATE])
