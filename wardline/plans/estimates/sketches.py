"""Approximate distinct counts and quantiles using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    trunc,
)

from wardline.functions.beds import BED_TYPES
from wardline.schema import WEEK

# 2 ** 14 registers give a standard error below 1% in a sketch of at most 16 kB.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_reporter_sketches(cleaned: DataFrame) -> DataFrame:
    """Count capacity rows and build a HyperLogLog sketch of hospital keys per state and month."""
    return (
        cleaned.dropna(subset=["hospital_pk", "state"])
        .groupBy("state", trunc(WEEK, "month").alias("month_start"))
        .agg(
            count("*").alias("feed_rows"),
            hll_sketch_agg("hospital_pk", _SKETCH_BITS).alias("sketch"),
        )
        .filter(isnotnull("month_start"))
    )


def estimate_distinct_reporters(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct hospitals by state, by month, by both and overall."""
    return sketches.cube("state", "month_start").agg(
        F.sum("feed_rows").alias("feed_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("hospitals"),
    )


def estimate_occupancy_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate hospital occupancy quantiles per week and bed type, without interpolation."""
    occupancies = [bed_type.occupancy().alias(bed_type.name) for bed_type in BED_TYPES]
    quantiles = percentile_approx(
        "occupancy", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        facts.unpivot(WEEK, occupancies, "bed_type", "occupancy")
        .filter(isnotnull("occupancy"))
        .groupBy(WEEK, "bed_type")
        .agg(
            count("*").alias("hospitals"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
