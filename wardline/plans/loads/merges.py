"""Update the location or hospital dimension on its own, without loading the history tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from wardline.functions.rules import has_complete_location
from wardline.operators.merge import upsert
from wardline.plans import dimensions
from wardline.schema import HOSPITAL, LOCATIONS, LOCATION_COLUMNS, Feed, Table
from wardline.sources.scratch import Scratch
from wardline.sources.store import Store

# Lineage: the load that added each merged ZIP.
LOCATION_ORIGINS = Table(
    "locations_origins", {"zipcode": "string", "added_by_load": "bigint"}
)

# Incomplete locations for new ZIPs, skipped by the most recent merge.
SKIPPED_LOCATIONS = Table("skipped_locations", LOCATIONS.columns)

# Every hospital as of the most recent upsert, with the action applied to it.
LAST_UPSERT = Table("last_hospital_upsert", {**HOSPITAL.columns, "action": "string"})


def merge_locations(store: Store, cleaned_rows: DataFrame) -> None:
    """Insert new ZIPs from cleaned rows with a complete location, even if other checks fail."""
    with Scratch(store.spark) as scratch, store.change() as change:
        candidates = scratch.keep(
            dimensions.find_location_candidates(cleaned_rows, store.locations)
        )
        new_locations = dimensions.select_new_locations(candidates).withColumnRenamed(
            "load_id", "added_by_load"
        )
        change.append(LOCATIONS, new_locations)
        change.append(LOCATION_ORIGINS, new_locations)
        skipped = (
            candidates.filter(~has_complete_location())
            .select(*LOCATION_COLUMNS)
            .distinct()
        )
        change.replace(SKIPPED_LOCATIONS, skipped)


def upsert_hospitals(store: Store, feed: Feed, well_formed_rows: DataFrame) -> None:
    """Upsert the attributes that ``feed`` owns from its well-formed rows. Nulls also overwrite."""
    updates = dimensions.select_highest_precedence_rows(
        well_formed_rows, feed.overwrites
    )
    with store.change() as change:
        change.replace(LAST_UPSERT, upsert(store.hospitals, updates, HOSPITAL.key))
        change.replace(HOSPITAL, change.written(LAST_UPSERT))


def count_records_per_hospital(store: Store) -> DataFrame:
    """Return each hospital with its location and its counts of stored weeks and snapshots."""
    summary = store.hospitals.join(store.locations, "zipcode", "left")
    for history, count_column in (
        (store.facts, "weeks_stored"),
        (store.snapshots, "snapshots_stored"),
    ):
        counts = history.groupBy("hospital_pk").agg(count("*").alias(count_column))
        summary = summary.join(counts, "hospital_pk", "left").fillna({count_column: 0})
    return summary.select(
        *HOSPITAL.columns, "city", "state", "weeks_stored", "snapshots_stored"
    )
