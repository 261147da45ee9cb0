"""Derive the location and hospital dimensions from feed rows and merge them with stored data.

Locations are insert-only: each ZIP comes from its first complete row. Hospital attributes come from
the hospital's first row in a file, and later files take precedence regardless of reporting dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bitwise_not,
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    length,
    lit,
    row_number,
    struct,
    when,
)

from wardline.functions.rules import has_complete_location
from wardline.operators.keys import first_per_key, last_per_key, probably_among
from wardline.operators.reshape import conform_to_schema, union_by_name
from wardline.schema import (
    CODE_LENGTH,
    FEED_ORDER,
    HOSPITAL,
    HOSPITAL_IDENTITY_COLUMNS,
    HOSPITAL_SITE_COLUMNS,
    LOCATION_COLUMNS,
    QUALITY,
)


def find_location_candidates(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each distinct (ZIP, state, city) per file for new ZIPs, with its first record ID."""
    feed_locations = df.groupBy("load_id", *LOCATION_COLUMNS).agg(
        F.min("record_id").alias("record_id")
    )
    return feed_locations.join(locations, "zipcode", "left_anti")


def select_new_locations(candidates: DataFrame) -> DataFrame:
    """Select the first complete, valid row per ZIP from :func:`find_location_candidates`."""
    valid_candidates = candidates.filter(
        has_complete_location() & (length("zipcode") == CODE_LENGTH)
    )
    return first_per_key(valid_candidates, ["zipcode"], FEED_ORDER)


def find_skipped_locations(
    candidates: DataFrame, new_locations: DataFrame
) -> DataFrame:
    """Return incomplete :func:`find_location_candidates` rows whose ZIP no earlier file added."""
    inserted_zips = new_locations.select(
        "zipcode", col("load_id").alias("added_by_load")
    )
    incomplete = candidates.filter(~has_complete_location()).join(
        inserted_zips, "zipcode", "left"
    )
    not_yet_inserted = isnull("added_by_load") | (
        col("added_by_load") >= col("load_id")
    )
    return incomplete.filter(not_yet_inserted).drop("added_by_load")


def row_precedence() -> Column:
    """Return a sort key that ranks the last file's first row highest and stored rows lowest."""
    return struct("load_id", bitwise_not("record_id").alias("earliness"))


def get_first_row_per_file(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each hospital's first row in each file."""
    projected = df.select(*FEED_ORDER, "hospital_pk", *columns)
    return first_per_key(projected, ["hospital_pk", "load_id"], ["record_id"])


def select_highest_precedence_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each hospital's first row in the last file that contains it."""
    projected = df.select(*FEED_ORDER, "hospital_pk", *columns)
    return last_per_key(projected, ["hospital_pk"], [row_precedence()]).drop(
        *FEED_ORDER
    )


def _has_site_attributes() -> Column:
    return ~col("feed").eqNullSafe(QUALITY.name)


def build_attribute_candidates(df: DataFrame) -> DataFrame:
    """Build ``identity`` and ``site`` candidates from stored hospitals or checked feed rows.

    Each is a struct with ``rank`` as its first field, so ``max`` selects the highest precedence.
    ``site`` is null for quality rows.
    """
    rank = row_precedence().alias("rank")
    columns = {
        **HOSPITAL.columns,
        "feed": "string",
        **dict.fromkeys(FEED_ORDER, "bigint"),
    }
    return conform_to_schema(df, columns).select(
        "hospital_pk",
        struct(rank, *HOSPITAL_IDENTITY_COLUMNS).alias("identity"),
        when(_has_site_attributes(), struct(rank, *HOSPITAL_SITE_COLUMNS)).alias(
            "site"
        ),
    )


def resolve_attribute_candidates(candidates: DataFrame) -> DataFrame:
    """Select each hospital's top-ranked candidates, regardless of input order or duplicates."""
    return candidates.groupBy("hospital_pk").agg(
        F.max("identity").alias("identity"), F.max("site").alias("site")
    )


def build_hospital_dimension(resolved: DataFrame) -> DataFrame:
    """Flatten the output of :func:`resolve_attribute_candidates` into the hospital schema."""
    return resolved.select("hospital_pk", "identity.*", "site.*").select(
        *HOSPITAL.columns
    )


def find_changed_hospitals(hospitals: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return hospitals to upsert, given a batch's :func:`resolve_attribute_candidates` output."""
    existing = probably_among(hospitals, incoming, HOSPITAL.key)
    return build_hospital_dimension(
        resolve_attribute_candidates(
            build_attribute_candidates(existing).union(incoming)
        )
    ).subtract(existing)


def _load_order_window() -> WindowSpec:
    """Order each hospital's rows by load, stored row first. Expects at most one row per file."""
    return Window.partitionBy("hospital_pk").orderBy(asc_nulls_first("load_id"))


def build_hospital_changelog(hospitals: DataFrame, first_rows: DataFrame) -> DataFrame:
    """Return each hospital's row after every insert (``added``) or update, applying files in order.

    ``first_rows`` is the output of :func:`get_first_row_per_file`, including the ``feed`` column.
    """
    preceding_window = _load_order_window().rowsBetween(Window.unboundedPreceding, -1)
    identity = struct(*HOSPITAL_IDENTITY_COLUMNS)
    site = when(_has_site_attributes(), struct(*HOSPITAL_SITE_COLUMNS))
    null_site = struct(
        *[
            lit(None).cast(HOSPITAL.columns[name]).alias(name)
            for name in HOSPITAL_SITE_COLUMNS
        ]
    )
    prev_identity = lag(identity).over(_load_order_window())
    prev_site = coalesce(last(site, ignorenulls=True).over(preceding_window), null_site)
    compared = union_by_name(
        [probably_among(hospitals, first_rows, HOSPITAL.key), first_rows]
    ).select(
        *("load_id", "hospital_pk", *HOSPITAL_IDENTITY_COLUMNS),
        coalesce(site, prev_site).alias("site"),
        prev_identity.isNull().alias("added"),
        ((identity != prev_identity) | (site != prev_site)).alias("differs"),
    )
    changes = compared.filter(isnotnull("load_id") & (col("added") | col("differs")))
    return changes.select(
        "load_id", "hospital_pk", *HOSPITAL_IDENTITY_COLUMNS, "site.*", "added"
    )


def build_hospital_versions(hospitals: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of hospital name, address and ZIP, bounded by load IDs.

    The stored row is version 1 and has a null ``from_load``. Reverting to earlier values creates a
    new version.
    """
    identity = struct(*HOSPITAL_IDENTITY_COLUMNS)
    history = union_by_name(
        [hospitals, get_first_row_per_file(feed_rows, HOSPITAL_IDENTITY_COLUMNS)]
    )
    is_new_version = ~identity.eqNullSafe(lag(identity).over(_load_order_window()))
    versions = history.withColumn("opens", is_new_version).filter("opens")
    return versions.select(
        "hospital_pk",
        row_number().over(_load_order_window()).alias("version"),
        *HOSPITAL_IDENTITY_COLUMNS,
        col("load_id").alias("from_load"),
        lead("load_id").over(_load_order_window()).alias("to_load"),
    ).withColumn("is_current", isnull("to_load"))
