"""Streaming ingestion of incoming files into the stored tables."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    lit,
    max_by,
    row_number,
    struct,
    xxhash64,
)

from wardline.operators.keys import bloom_semi_join
from wardline.operators.reshape import union_by_name
from wardline.plans import dimensions
from wardline.plans.feeds.cleaning import check, is_well_formed
from wardline.plans.loads.quarantine import (
    DimensionSourcePolicy,
    ingest_batch,
    quarantine_table,
)
from wardline.schema import (
    FEED_ORDER,
    HOSPITAL,
    HOSPITAL_QUALITY,
    QUALITY,
    SNAPSHOT_DATE,
    Feed,
    Table,
)
from wardline.sources.scratch import Scratch
from wardline.sources.store import Change
from wardline.streaming.landing import Landing
from wardline.streaming.runner import StreamJob

# The latest snapshot and the snapshot count for each hospital.
CURRENT_QUALITY = Table(
    "current_quality",
    {**HOSPITAL_QUALITY.columns, "snapshots": "bigint"},
    key=HOSPITAL.key,
)

# Quarantine outcome for rows of a file that reuses a different file's load ID.
LOAD_ID_TAKEN = "load_id_taken"

_ATTRIBUTE_GROUPS = ("identity", "site")

# For each hospital, the ranks of the feed rows that supplied its identity and site attributes.
HOSPITAL_SOURCES = Table(
    "hospital_sources",
    {
        "hospital_pk": "string",
        **{
            f"{group}_rank": "struct<load_id: bigint, earliness: bigint>"
            for group in _ATTRIBUTE_GROUPS
        },
    },
    key=HOSPITAL.key,
)


def ingest_job(landing: Landing) -> StreamJob:
    """Build a job that ingests a feed's files on arrival, atomically and in ``load_id`` order.

    Invalid rows are quarantined without failing the file. Locations, hospitals and history commit
    together to preserve referential integrity. Redelivered files are skipped, and a different file
    that reuses a load ID is quarantined. The quality job also maintains ``current_quality``.
    """
    feed = landing.feed
    return StreamJob(
        f"{feed.name}_ingest", landing.stream(), partial(_ingest_micro_batch, feed)
    )


def _ingest_micro_batch(
    feed: Feed, change: Change, scratch: Scratch, batch: DataFrame
) -> None:
    ingest_log = Table(
        f"ingested_{feed.name}_files", {"load_id": "bigint", "content": "bigint"}
    )
    batch = batch.drop("received_at")
    file_key = ["load_id", "delivery"]
    new_files_df = scratch.keep(
        _deduplicate_files(batch, change.store.read(ingest_log))
    )
    change.append(ingest_log, new_files_df)
    if not (conflicts_df := new_files_df.filter("id_taken")).isEmpty():
        df = batch.join(conflicts_df, file_key, "semi").withColumn(
            "outcome", lit(LOAD_ID_TAKEN)
        )
        change.append(quarantine_table(feed), df)
    df = batch.join(new_files_df.filter(~col("id_taken")), file_key, "semi").drop(
        "delivery"
    )
    # A row must not use dimensions from later files, or its outcome would depend on batch boundaries.
    ingest_batch(change, scratch, {feed: df}, DimensionSourcePolicy(later_files=False))
    if feed is QUALITY:
        _update_current_quality(change)


def _deduplicate_files(batch: DataFrame, ingested_df: DataFrame) -> DataFrame:
    """Return the first delivery per new (load ID, content hash); ``id_taken`` flags ID reuse."""
    content_hash = bit_xor(xxhash64(*batch.drop("delivery").columns)).alias("content")
    files_df = union_by_name(
        [ingested_df, batch.groupBy("load_id", "delivery").agg(content_hash)]
    )
    first_delivery = F.min(coalesce("delivery", lit(""))).alias("delivery")
    row_num = row_number().over(Window.partitionBy("load_id").orderBy("delivery"))
    deduped_df = (
        files_df.groupBy("load_id", "content")
        .agg(first_delivery)
        .withColumn("id_taken", row_num > 1)
    )
    return deduped_df.filter(col("delivery") != "")


def _update_current_quality(change: Change) -> None:
    """Update ``current_quality``, reading only snapshots added by any job since the last update."""
    snapshots_df, is_full_refresh = change.catch_up(
        HOSPITAL_QUALITY, CURRENT_QUALITY.name
    )
    df = snapshots_df.withColumn("snapshots", lit(1))
    if not is_full_refresh:
        df = union_by_name(
            [
                df,
                bloom_semi_join(
                    change.store.read(CURRENT_QUALITY), snapshots_df, HOSPITAL.key
                ),
            ]
        )
    latest = max_by(struct(*HOSPITAL_QUALITY.columns), SNAPSHOT_DATE).alias("latest")
    current_df = df.groupBy("hospital_pk").agg(
        latest, F.sum("snapshots").alias("snapshots")
    )
    write = change.replace if is_full_refresh else change.revise
    write(CURRENT_QUALITY, current_df.select("latest.*", "snapshots"))


def hospital_job(*landings: Landing) -> StreamJob:
    """Build a job that upserts hospitals from several feeds, each overwriting its own columns.

    Every value is stored with the rank of its source row, so feed order determines precedence
    regardless of late arrivals, redeliveries or batch boundaries.
    """
    validated_streams = [check(landing.feed, landing.stream()) for landing in landings]
    valid_df = union_by_name(validated_streams).filter(is_well_formed())
    columns = [
        name
        for name in ("feed", *FEED_ORDER, *HOSPITAL.columns)
        if name in valid_df.columns
    ]
    return StreamJob("hospital_upsert", valid_df.select(*columns), _upsert_hospitals)


def _upsert_hospitals(change: Change, scratch: Scratch, batch: DataFrame) -> None:
    store = change.store
    incoming_df = scratch.keep(
        dimensions.resolve_attribute_candidates(
            dimensions.build_attribute_candidates(batch)
        )
    )
    existing_df, sources_df = (
        bloom_semi_join(store.read(table), incoming_df, HOSPITAL.key)
        for table in (HOSPITAL, HOSPITAL_SOURCES)
    )
    existing_candidates_df = dimensions.build_attribute_candidates(existing_df).join(
        sources_df, "hospital_pk", "left"
    )
    ranked_columns = [
        col(group).withField("rank", col(f"{group}_rank")).alias(group)
        for group in _ATTRIBUTE_GROUPS
    ]
    candidates_df = union_by_name(
        [existing_candidates_df.select("hospital_pk", *ranked_columns), incoming_df]
    )
    resolved_df = scratch.keep(dimensions.resolve_attribute_candidates(candidates_df))
    ranks = {f"{group}_rank": col(group)["rank"] for group in _ATTRIBUTE_GROUPS}
    change.revise(
        HOSPITAL, dimensions.build_hospital_dimension(resolved_df).subtract(existing_df)
    )
    change.revise(HOSPITAL_SOURCES, resolved_df.withColumns(ranks))
