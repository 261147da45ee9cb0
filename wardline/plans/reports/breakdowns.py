"""Bed usage by geography and hospital attributes, and hospital occupancy rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    grouping,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from wardline.functions.beds import ADULT, ICU
from wardline.operators import running
from wardline.operators.skew import salted_join
from wardline.schema import COVID_INPATIENTS, WEEK
from wardline.sources.scratch import materialize

# Maps each cube dimension to the flag column that indicates whether a row is grouped by it.
CUBE_FLAGS = {
    "type_of_hospital": "by_type",
    "type_of_ownership": "by_ownership",
    "emergency_services": "by_emergency",
}


def build_geography_rollup(facts: DataFrame, counties: DataFrame) -> DataFrame:
    """Roll up weekly bed usage to county, state and national level.

    ``counties`` maps each hospital to its state and FIPS code. Facts are pre-aggregated by county,
    so only the county totals are expanded across the grouping sets.
    """
    measures = {
        "hospitals": lit(1),
        "adult_beds_used": ADULT.occupied,
        "icu_beds_available": ICU.available,
        "icu_beds_used": ICU.occupied,
        "covid_beds_used": COVID_INPATIENTS,
    }
    county_keys = [WEEK, "state", "fips_code"]
    geo_level = (
        when(grouping("state") == 1, "nation")
        .when(grouping("fips_code") == 1, "state")
        .otherwise("county")
    )
    return (
        facts.join(counties, "hospital_pk")
        .groupBy(*county_keys)
        .agg(*[F.sum(value).alias(name) for name, value in measures.items()])
        .groupingSets([county_keys, county_keys[:2], county_keys[:1]], *county_keys)
        .agg(
            geo_level.alias("geo_level"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .select(WEEK, "geo_level", "state", "fips_code", *measures)
    )


def occupancy_cube(facts: DataFrame, latest_quality: DataFrame) -> DataFrame:
    """Build a cube of pooled occupancy over hospital type, ownership and emergency services.

    Each hospital has one latest snapshot, so pre-aggregating by hospital avoids a distinct count,
    and the cube expands only one row per combination of dimensions.
    """
    measures = {"facts": lit(1)}
    for bed_type in (ADULT, ICU):
        measures[f"{bed_type.name}_used"], measures[f"{bed_type.name}_beds"] = (
            bed_type.paired()
        )
    totals = [F.sum(name).alias(name) for name in (*measures, "hospitals")]
    flags = [
        (grouping(dimension) == 0).alias(flag) for dimension, flag in CUBE_FLAGS.items()
    ]
    occupancy_cols = [
        try_divide(f"{bed_type.name}_used", f"{bed_type.name}_beds").alias(
            f"{bed_type.name}_occupancy"
        )
        for bed_type in (ADULT, ICU)
    ]
    return (
        facts.groupBy("hospital_pk")
        .agg(*[F.sum(value).alias(name) for name, value in measures.items()])
        .withColumn("hospitals", lit(1))
        .join(latest_quality, "hospital_pk")
        .groupBy(*CUBE_FLAGS)
        .agg(*totals)
        .cube(*CUBE_FLAGS)
        .agg(*flags, *totals)
        .select(
            *CUBE_FLAGS.values(), *CUBE_FLAGS, "facts", "hospitals", *occupancy_cols
        )
    )


def get_top_icus_by_occupancy(
    facts: DataFrame, hospitals: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` ICUs by occupancy for each state and week.

    ``hospitals`` provides each hospital's state and name. Spark applies the limit within each task
    before the shuffle, so large states stay cheap to rank.
    """
    rank_window = Window.partitionBy("state", WEEK).orderBy(
        desc("icu_occupancy"), desc(ICU.available), "hospital_pk"
    )
    return (
        facts.withColumn("icu_occupancy", ICU.occupancy())
        .filter(isnotnull("icu_occupancy"))
        .join(hospitals, "hospital_pk")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("state", WEEK, "place", "hospital_pk", "hospital_name", "icu_occupancy")
    )


def compute_peer_ranks(facts: DataFrame, latest_quality: DataFrame) -> DataFrame:
    """Compute each fact's exact adult occupancy percentile within its week and hospital type.

    The data is skewed toward one hospital type, so this avoids a window over a whole peer group:
    distinct values are ranked in buckets of half a percentage point and joined back.
    """
    value_col = "adult_occupancy"
    peers = materialize(
        facts.select("hospital_pk", WEEK, ADULT.occupancy().alias(value_col))
        .filter(isnotnull(value_col))
        .join(latest_quality, "hospital_pk")
        .select(
            "hospital_pk",
            struct(WEEK, "type_of_hospital").alias("peer_group"),
            value_col,
        )
    )
    ranks = materialize(
        running.value_ranks(
            peers, ["peer_group"], value_col, running.fixed_width_ranges(0.005)
        )
    )
    median_rows = ranks.filter(running.is_lower_median() | running.is_upper_median())
    medians = materialize(
        median_rows.groupBy("peer_group").agg(avg(value_col).alias("peer_median"))
    )
    cume_dist = (col("rows_below") + col("rows_at")) / col("group_rows")
    ranked = salted_join(
        peers,
        ranks.join(medians, "peer_group"),
        ["peer_group", value_col],
        ["hospital_pk"],
        sizes=ranks.withColumnRenamed("rows_at", "size"),
    )
    return ranked.select(
        "hospital_pk",
        "peer_group.*",
        value_col,
        col("group_rows").alias("peers"),
        cume_dist.alias("share_at_or_below"),
        "peer_median",
    )
