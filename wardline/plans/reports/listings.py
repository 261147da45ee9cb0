"""Row-level listings: the hospital directory, denormalized facts and state-week drill-downs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from wardline.plans.views import get_hospital_states, get_latest_quality
from wardline.schema import (
    HOSPITAL_IDENTITY_COLUMNS,
    HOSPITAL_QUALITY,
    MEASURES,
    WEEKLY_LOGS,
)
from wardline.sources.tables import TableSource

STATE_WEEK_FACTS_SQL = f"""
    SELECT hospital_pk, hospital_name, city, state, collection_week, {", ".join(MEASURES)}
    FROM weekly_logs
    JOIN (SELECT * FROM hospital JOIN locations USING (zipcode)) USING (hospital_pk)
    WHERE state = :state AND collection_week = :week
"""


def build_hospital_directory(tables: TableSource) -> DataFrame:
    """List every hospital with its location and latest quality snapshot, where available."""
    quality_cols = [name for name in HOSPITAL_QUALITY.columns if name != "hospital_pk"]
    latest_quality = get_latest_quality(tables.snapshots)
    return (
        _join_hospital_locations(tables)
        .join(latest_quality, "hospital_pk", "left")
        .select(
            "hospital_pk", *HOSPITAL_IDENTITY_COLUMNS, "city", "state", *quality_cols
        )
    )


def denormalize_facts(tables: TableSource) -> DataFrame:
    """Join facts with hospital, location and latest quality data into a wide table for analysts."""
    enriched_facts = tables.facts.join(
        _join_hospital_locations(tables), "hospital_pk", "left"
    )
    return enriched_facts.join(
        get_latest_quality(tables.snapshots), "hospital_pk", "left"
    ).select(
        *WEEKLY_LOGS.columns,
        *("hospital_name", "fips_code", "zipcode", "city", "state"),
        *("quality_rating", "type_of_ownership", "emergency_services"),
    )


def _join_hospital_locations(tables: TableSource) -> DataFrame:
    return tables.hospitals.join(tables.locations, "zipcode", "left")


def get_largest_state(tables: TableSource) -> str | None:
    """Return the state with the most hospitals, breaking ties alphabetically."""
    hospital_counts = get_hospital_states(tables).groupBy("state").count()
    largest = hospital_counts.orderBy(desc("count"), "state").first()
    return largest.state if largest else None


def get_state_week_facts(
    tables: TableSource, state: str | None, week: date | None
) -> DataFrame:
    """Return the hospital-level facts for the given state and week."""
    return tables.sql(STATE_WEEK_FACTS_SQL, {"state": state, "week": week})
