"""Load valid rows and quarantine the rest, so that a bad row never fails a whole file.

Every row is either inserted or quarantined. An inserted row goes to its history table, and its
lineage is recorded in an origins table. Any other row goes to its feed's quarantine table in raw
form, with the first outcome that applies: ``malformed``, ``no_location``, a row rule's name,
``negative``, ``already_stored`` or ``repeat``.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from wardline.functions.rules import has_complete_location
from wardline.operators.keys import (
    probably_among,
    prune_date_partitions,
    bloom_anti_filter,
)
from wardline.operators.reshape import conform_to_schema, union_by_name
from wardline.operators.skew import hash_salt
from wardline.plans.dimensions import (
    find_changed_hospitals,
    build_attribute_candidates,
    resolve_attribute_candidates,
)
from wardline.plans.feeds.cleaning import check, is_valid, is_well_formed
from wardline.plans.loads.admission import ALREADY_STORED, NO_LOCATION, REPEAT
from wardline.schema import FEED_ORDER, HOSPITAL, LOCATIONS, Feed, Table
from wardline.sources.scratch import Scratch
from wardline.sources.store import Change, Store

INSERTED = "inserted"

_KEY_HASH_COLUMN = "key_hash"


@dataclass(frozen=True)
class DimensionSourcePolicy:
    """Controls which rows may populate the location and hospital dimensions."""

    rejected_rows: bool = True
    """Whether to use well-formed rows whose metrics are inconsistent or negative."""
    later_files: bool = True
    """Whether a row may reference a ZIP whose location is only complete in a later batch file."""


def quarantine_table(feed: Feed) -> Table:
    """Define the table that holds a feed's rejected raw rows and the ``outcome`` of each."""
    return Table(f"{feed.name}_quarantine", {**feed.raw.columns, "outcome": "string"})


def origins_table(feed: Feed) -> Table:
    """Define the lineage table that maps each inserted key to its source row in the feed."""
    key_schema = {name: feed.target.columns[name] for name in feed.target.key}
    return Table(
        f"{feed.target.name}_origins", key_schema | dict.fromkeys(FEED_ORDER, "bigint")
    )


def read_row_outcomes(store: Store, feed: Feed) -> DataFrame:
    """Return ``record_id``, ``load_id`` and ``outcome`` for every inserted or quarantined row."""
    inserted = store.read(origins_table(feed)).withColumn("outcome", lit(INSERTED))
    outcomes = union_by_name([inserted, store.read(quarantine_table(feed))])
    return outcomes.select("record_id", "load_id", "outcome")


def ingest_batch(
    change: Change,
    scratch: Scratch,
    raw_by_feed: Mapping[Feed, DataFrame],
    policy: DimensionSourcePolicy = DimensionSourcePolicy(),
) -> None:
    """Ingest one batch of raw rows as part of ``change``. Existing history is never modified."""
    store = change.store
    staged = scratch.keep_all(*[check(feed, df) for feed, df in raw_by_feed.items()])
    checked_by_feed = dict(zip(raw_by_feed, staged, strict=True))
    is_eligible = is_well_formed() if policy.rejected_rows else is_valid()

    location_candidate = when(
        is_eligible & has_complete_location(), struct(*FEED_ORDER, "state", "city")
    )
    grouped_by_zip = (
        union_by_name(checked_by_feed.values())
        .filter(is_well_formed())
        .groupBy("zipcode")
    )
    new_zips = grouped_by_zip.agg(F.min(location_candidate).alias("offer")).join(
        store.locations, "zipcode", "anti"
    )
    new_zips = scratch.keep(new_zips)
    change.append(
        LOCATIONS, new_zips.filter(isnotnull("offer")).select("zipcode", "offer.*")
    )

    flagged_by_feed = {
        feed: _with_located_flag(df, new_zips, policy)
        for feed, df in checked_by_feed.items()
    }
    dimension_rows = union_by_name(flagged_by_feed.values()).filter(
        is_eligible & col("located")
    )
    duplicate_hashes = [
        _find_duplicate_key_hashes(store, feed, df)
        for feed, df in checked_by_feed.items()
    ]
    resolved_attributes = resolve_attribute_candidates(
        build_attribute_candidates(_filter_to_latest_files(dimension_rows))
    )
    incoming_hospitals, *duplicate_hashes = scratch.keep_all(
        resolved_attributes, *duplicate_hashes
    )
    change.revise(HOSPITAL, find_changed_hospitals(store.hospitals, incoming_hospitals))

    for (feed, df), hashes in zip(
        flagged_by_feed.items(), duplicate_hashes, strict=True
    ):
        outcomes = scratch.keep(_assign_outcomes(store, feed, df, hashes, scratch))
        inserted = outcomes.filter(col("outcome") == INSERTED)
        change.append(feed.target, inserted)
        change.append(origins_table(feed), inserted)
        rejected = outcomes.filter(col("outcome") != INSERTED).select(
            *FEED_ORDER, "outcome"
        )
        raw_candidates = probably_among(
            conform_to_schema(raw_by_feed[feed], feed.raw.columns), rejected, FEED_ORDER
        )
        change.append(
            quarantine_table(feed), raw_candidates.join(rejected, list(FEED_ORDER))
        )


def _with_located_flag(
    df: DataFrame, new_zips: DataFrame, policy: DimensionSourcePolicy
) -> DataFrame:
    """Add ``located``: whether the row's ZIP is stored or is added by a file ``policy`` allows."""
    zip_lookup = new_zips.select("zipcode", lit(True).alias("unstored"), "offer")
    has_candidate = isnotnull("offer")
    if not policy.later_files:
        has_candidate &= col("offer.load_id") <= col("load_id")
    has_location = isnull("unstored") | has_candidate
    return df.join(zip_lookup, "zipcode", "left").select(
        *df.columns, has_location.alias("located")
    )


def _filter_to_latest_files(df: DataFrame) -> DataFrame:
    """Keep each hospital's rows from its latest file per feed. A few false positives may remain."""
    latest_loads = df.groupBy("hospital_pk", "feed").agg(
        F.max("load_id").alias("load_id")
    )
    return probably_among(df, latest_loads, ["hospital_pk", "load_id"])


def _with_key_hash(feed: Feed, df: DataFrame) -> DataFrame:
    return df.withColumn(_KEY_HASH_COLUMN, xxhash64(*feed.target.key))


def _find_duplicate_key_hashes(store: Store, feed: Feed, df: DataFrame) -> DataFrame:
    """Return the key hashes that occur more than once across valid incoming and stored rows."""
    existing = prune_date_partitions(store.read(feed.target), df, feed.date_column)
    hashes = union_by_name(
        _with_key_hash(feed, side).select(_KEY_HASH_COLUMN)
        for side in (df.filter(is_valid()), existing)
    )
    return (
        hashes.groupBy(_KEY_HASH_COLUMN).count().filter(col("count") > 1).drop("count")
    )


def _find_conflicting_keys(feed: Feed, df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return keys that are already stored or duplicated in the batch, one row per key and salt."""
    key_columns = list(feed.target.key)
    return (
        df.filter(is_valid() & col("located"))
        .groupBy(*key_columns)
        .agg(
            F.min(struct(*FEED_ORDER)).alias("winner"),
            count("*").alias("claims"),
            collect_set(hash_salt(FEED_ORDER)).alias("salts"),
        )
        .join(
            existing.select(*key_columns, lit(True).alias("stored")),
            key_columns,
            "left",
        )
        .filter(col("stored") | (col("claims") > 1))
        .select(*key_columns, explode("salts").alias("salt"), "winner", "stored")
    )


def _assign_outcomes(
    store: Store,
    feed: Feed,
    df: DataFrame,
    duplicate_hashes: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Return each row's history table columns and its ``outcome``.

    Only rows whose key may be in ``duplicate_hashes`` are shuffled. The join is salted to avoid
    skew from heavily duplicated keys.
    """

    def with_outcome(subset: DataFrame, outcome: Column) -> DataFrame:
        return subset.select(*columns, outcome.otherwise(INSERTED).alias("outcome"))

    columns = [*FEED_ORDER, *feed.target.columns]
    location_outcome = when(is_well_formed() & ~col("located"), NO_LOCATION)
    validation_outcome = location_outcome.when(~is_valid(), col("defect"))
    existing_key_outcome = validation_outcome.when(col("stored"), ALREADY_STORED)
    dedup_outcome = existing_key_outcome.when(
        col("winner") != struct(*FEED_ORDER), REPEAT
    )

    df = _with_key_hash(feed, df.select(*columns, "defect", "located"))
    possible_duplicates = scratch.keep(
        probably_among(df, duplicate_hashes, [_KEY_HASH_COLUMN])
    )
    existing = _with_key_hash(
        feed,
        prune_date_partitions(
            store.read(feed.target), possible_duplicates, feed.date_column
        ),
    )
    conflicts = _find_conflicting_keys(
        feed,
        possible_duplicates,
        probably_among(existing, duplicate_hashes, [_KEY_HASH_COLUMN]),
    )
    salted = possible_duplicates.withColumn("salt", hash_salt(FEED_ORDER))
    joined = salted.join(conflicts, [*feed.target.key, "salt"], "left")
    return with_outcome(
        bloom_anti_filter(df, duplicate_hashes, [_KEY_HASH_COLUMN]), validation_outcome
    ).union(with_outcome(joined, dedup_outcome))


def backfill(store: Store, raw_by_feed: Mapping[Feed, DataFrame]) -> None:
    """Load a whole backlog as one batch, in a single commit."""
    with Scratch(store.spark) as scratch, store.change() as change:
        ingest_batch(change, scratch, raw_by_feed)
