"""Measure access to beds in a single week, by great-circle distance.

Co-located hospitals are collapsed to one point on both sides of a spatial search, so thousands of
sites geocoded to the same head office cost no more than a single hospital.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    rank,
    row_number,
    struct,
    when,
)

from wardline.concurrency import run_concurrently
from wardline.functions.beds import ADULT, ICU, STRAIN_THRESHOLD
from wardline.functions.geo import has_valid_coordinates
from wardline.operators import running
from wardline.operators.graph import find_roots
from wardline.operators.keys import first_per_key
from wardline.operators.reshape import union_by_name
from wardline.operators.skew import salted_join
from wardline.operators.spatial import SpatialIndex
from wardline.sources.scratch import Scratch

COORDINATE_COLUMNS = ["longitude", "latitude"]


def _filter_geocoded(hospitals: DataFrame) -> DataFrame:
    return hospitals.filter(has_valid_coordinates()).select(
        "hospital_pk", "zipcode", *COORDINATE_COLUMNS
    )


def nearest_free_icus(
    hospitals: DataFrame, week_facts: DataFrame, scratch: Scratch, wanted: int = 3
) -> DataFrame:
    """Find the ``wanted`` nearest available ICUs per strained ICU, breaking ties by lowest key."""
    free_beds = col(ICU.available) - col(ICU.occupied)
    icus = scratch.keep(
        week_facts.join(_filter_geocoded(hospitals), "hospital_pk").select(
            "hospital_pk",
            *COORDINATE_COLUMNS,
            (ICU.occupancy() >= STRAIN_THRESHOLD).alias("strained"),
            free_beds.alias("free_icu_beds"),
        )
    )
    strained = icus.filter("strained").select("hospital_pk", *COORDINATE_COLUMNS)
    # Co-located ICUs tie on distance, so only the lowest keys at each point can be selected.
    key_window = Window.partitionBy(COORDINATE_COLUMNS).orderBy("hospital_pk")
    candidate = struct(col("hospital_pk").alias("target_pk"), "free_icu_beds")
    candidates = (
        icus.filter(~col("strained"))
        .withColumn("turn", row_number().over(key_window))
        .filter(col("turn") <= wanted)
        .groupBy(COORDINATE_COLUMNS)
        .agg(
            collect_list(candidate).alias("offers"),
            F.min("hospital_pk").alias("lowest"),
        )
    )
    index = SpatialIndex(candidates, {"lowest": F.min}, scratch)
    min_pk = col("lowest")
    distance_window = Window.partitionBy(COORDINATE_COLUMNS).orderBy(
        "distance_m", "target_pk"
    )
    nearest = (
        index.nearest(
            strained.select(COORDINATE_COLUMNS).distinct(), wanted, min_pk, min_pk
        )
        .select(*COORDINATE_COLUMNS, "distance_m", inline("offers"))
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= wanted)
    )
    return salted_join(strained, nearest, COORDINATE_COLUMNS, ["hospital_pk"]).select(
        "hospital_pk", "place", "target_pk", "distance_m", "free_icu_beds"
    )


def compute_zip_centres(hospitals: DataFrame) -> DataFrame:
    """Compute each ZIP's centre as the lower median longitude and latitude, to resist outliers."""
    coordinates = _filter_geocoded(hospitals).unpivot(
        "zipcode", COORDINATE_COLUMNS, "axis", "degrees"
    )
    ranks = running.value_ranks(
        coordinates, ["zipcode", "axis"], "degrees", running.fixed_width_ranges(0.001)
    )
    medians = ranks.filter(running.is_lower_median())
    return medians.groupBy("zipcode").agg(
        *[
            F.max(when(col("axis") == axis, col("degrees"))).alias(axis)
            for axis in COORDINATE_COLUMNS
        ]
    )


def icu_beds_in_reach(
    hospitals: DataFrame,
    week_facts: DataFrame,
    scratch: Scratch,
    radius_m: int = 25_000,
) -> DataFrame:
    """Count ICUs and their beds within ``radius_m`` of the centre of each ZIP with a hospital."""
    metrics = {
        "hospitals": lit(1),
        "icu_beds_available": ICU.available,
        "icu_beds_used": ICU.occupied,
    }
    icus = (
        week_facts.filter((col(ICU.available) > 0) & isnotnull(ICU.occupied))
        .join(_filter_geocoded(hospitals), "hospital_pk")
        .groupBy(COORDINATE_COLUMNS)
        .agg(*[F.sum(value).alias(name) for name, value in metrics.items()])
    )
    index, centres = run_concurrently(
        hospitals.sparkSession,
        lambda: SpatialIndex(icus, dict.fromkeys(metrics, F.sum), scratch),
        lambda: scratch.keep(compute_zip_centres(hospitals)),
    )
    return index.sums_within(centres, radius_m).select("zipcode", *metrics).fillna(0)


def service_areas(
    hospitals: DataFrame,
    week_facts: DataFrame,
    scratch: Scratch,
    radius_m: int = 50_000,
) -> DataFrame:
    """Find each hospital's parent (nearest larger neighbour within ``radius_m``) and root hub.

    Size is the number of adult beds. Parents are strictly larger, so the graph is acyclic.
    """
    hospital_beds = scratch.keep(
        week_facts.filter(col(ADULT.available) > 0)
        .join(_filter_geocoded(hospitals), "hospital_pk")
        .select("hospital_pk", *COORDINATE_COLUMNS, col(ADULT.available).alias("beds"))
    )
    parents = _find_nearest_larger(hospital_beds, scratch, radius_m)
    linked = scratch.keep(
        salted_join(
            hospital_beds,
            parents,
            [*COORDINATE_COLUMNS, "beds"],
            ["hospital_pk"],
            "left",
        )
    )
    roots = find_roots(
        linked.select("hospital_pk", "parent_pk").toDF("node", "parent"), scratch
    )
    members = linked.join(roots.toDF("hospital_pk", "hub_pk", "hops"), "hospital_pk")
    areas = members.groupBy("hub_pk").agg(F.sum("beds").alias("area_beds"))
    return salted_join(members, areas, ["hub_pk"], ["hospital_pk"]).select(
        "hospital_pk", "parent_pk", "hub_pk", "hops", "area_beds"
    )


def _find_nearest_larger(
    hospital_beds: DataFrame, scratch: Scratch, radius_m: int
) -> DataFrame:
    """Find the nearest larger hospital (``parent_pk``), if any, for each point and bed count."""
    origin_keys = [*COORDINATE_COLUMNS, "beds"]
    target_keys = ["target_longitude", "target_latitude"]
    sizes = hospital_beds.groupBy(origin_keys).agg(
        F.min("hospital_pk").alias("lowest_pk")
    )
    sites = hospital_beds.groupBy(COORDINATE_COLUMNS).agg(
        F.min(struct("hospital_pk", "beds")).alias("lowest"),
        F.max(struct("beds", "hospital_pk")).alias("largest"),
    )
    lowest = col("lowest")
    largest = col("largest")
    larger_pks = [
        when(target.beds > col("beds"), target.hospital_pk)
        for target in (lowest, largest)
    ]
    index = SpatialIndex(sites, {"lowest": F.min, "largest": F.max}, scratch)
    nearest = scratch.keep(
        index.nearest(
            sizes.select(origin_keys),
            1,
            lowest.hospital_pk,
            coalesce(*larger_pks),
            radius_m,
        )
        .withColumn(
            "rank", rank().over(Window.partitionBy(origin_keys).orderBy("distance_m"))
        )
        .filter(col("rank") == 1)
        .select(*origin_keys, *target_keys)
    )
    # At the nearest point, find the lowest key among hospitals larger than the origin. This is a
    # running minimum over the combined target and origin bed counts, in descending order.
    bed_counts = (
        union_by_name(
            [
                sizes.toDF(*target_keys, "beds", "lowest_pk"),
                nearest.select(*target_keys, "beds"),
            ]
        )
        .groupBy(*target_keys, "beds")
        .agg(F.min("lowest_pk").alias("lowest_pk"))
        .withColumn("descent", -col("beds"))
    )
    parents_by_size = running.with_running_aggregate(
        bed_counts,
        "parent_pk",
        col("lowest_pk"),
        keys=target_keys,
        order="descent",
        ranges=running.fixed_width_ranges(1),
        how=running.MIN,
    )
    candidates = nearest.join(parents_by_size, [*target_keys, "beds"]).select(
        *origin_keys, "parent_pk"
    )
    return first_per_key(candidates, origin_keys, ["parent_pk"])
