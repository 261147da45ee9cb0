"""Exact geospatial nearest-neighbour and radius searches, implemented as a chain of equi-joins.

Targets are aggregated into a hierarchical grid of cubic cells. A search pairs each origin with the
few top-level cells, prunes irrelevant ones, and joins the rest to their children, down to
individual points. Each origin visits a few dozen cells per level regardless of target density or
distance, whereas a fixed grid would effectively cross join all points in a city.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    isnull,
    least,
    lit,
    nth_value,
    pmod,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from wardline.functions.geo import arc_m, to_cartesian, chord_m, distance_m
from wardline.operators.skew import repartition_for_fanout
from wardline.sources.scratch import Scratch

_AXES = ("x", "y", "z")

# Level 0 cells are wider than the Earth's radius, and each level divides the width by four, down
# to 8 mm. Deeper levels split each cell into sixteen hash buckets.
_MAX_CELL_SIZE_M = 2.0**23
_LAST_SPATIAL_LEVEL = 15

# Levels are built in these batches until no cell is oversized. The first batch goes down to 8 m.
_LEVEL_GROUPS = (range(11), range(11, 16), range(16, 20), range(20, 31))

# A search starts at the finest level with at most this many cells, and stops at the first level
# with at most this many points per cell.
_FAN_OUT = 32

# Joins on coarse levels are skewed because most origins share a few cells, so levels with at most
# this many cells are broadcast. Larger levels have enough distinct keys for a balanced shuffle.
_MAX_BROADCAST_CELLS = 100_000

# Distances are rounded to whole metres, so testing a cell against a radius needs a safety margin.
_MARGIN_M = 2.0

# Well above the rounding error of a distance in double precision.
_TOLERANCE_M = 1e-6


def _cell_id(level: Column) -> Column:
    """Return the non-negative ID of the cell at ``level`` that contains the row's point."""
    cell_size = _MAX_CELL_SIZE_M / F.pow(4, least(level, lit(_LAST_SPATIAL_LEVEL)))
    num_buckets = F.pow(16, greatest(level - _LAST_SPATIAL_LEVEL, lit(0))).cast(
        "bigint"
    )
    bucket = pmod(xxhash64("longitude", "latitude"), num_buckets)
    grid_coords = [floor(col(axis) / cell_size) for axis in _AXES]
    return shiftrightunsigned(xxhash64(*grid_coords, bucket), 1)


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return sqrt(sum(F.pow(component, 2) for component in components))


def _bounding_sphere_aggs() -> list[Column]:
    """Return aggregates for the ``centre`` and ``radius`` of a sphere bounding a cell's points."""
    centre = [
        ((F.max(axis) + F.min(axis)) / 2).alias(f"centre_{axis}") for axis in _AXES
    ]
    return [
        *centre,
        (_euclidean_norm([F.max(axis) - F.min(axis) for axis in _AXES]) / 2).alias(
            "radius"
        ),
    ]


@cache
def _distance_bounds() -> dict[str, Column]:
    """Return ``near`` and ``far`` Euclidean distance bounds from an origin to a cell's points."""
    centre_distance = _euclidean_norm(
        [col(axis) - col(f"centre_{axis}") for axis in _AXES]
    )
    return {
        "near": centre_distance - col("radius"),
        "far": centre_distance + col("radius"),
    }


def _distance() -> Column:
    coord_cols = ("longitude", "latitude", "target_longitude", "target_latitude")
    return distance_m(*map(col, coord_cols))


def _with_cartesian_coords(df: DataFrame) -> DataFrame:
    return df.withColumns(to_cartesian(col("longitude"), col("latitude")))


class SpatialIndex:
    """An index of distinct target points with ``longitude``, ``latitude`` and any other columns.

    ``aggregations`` maps each column used in searches to the aggregate that rolls it up from points
    to cells. Origins must be distinct rows with the same two coordinate columns, and must not share
    any other column name with the targets.
    """

    def __init__(
        self,
        targets_df: DataFrame,
        aggregations: Mapping[str, Callable[[str], Column]],
        scratch: Scratch,
    ):
        self._summaries = list(aggregations)
        points_df = scratch.keep(_with_cartesian_coords(targets_df))
        summary_aggs = [
            aggregate(name).alias(name) for name, aggregate in aggregations.items()
        ]
        cell_id = _cell_id(col("level")).alias("cell")
        parent_id = _cell_id(col("level") - 1).alias("parent")
        level_dfs, level_stats = {}, []
        for level_group in _LEVEL_GROUPS:
            cells_df = scratch.keep(
                points_df.withColumn("level", explode(lit(list(level_group))))
                .groupBy("level", cell_id, parent_id)
                .agg(
                    count("*").alias("points"), *_bounding_sphere_aggs(), *summary_aggs
                )
                .sortWithinPartitions("level")
            )
            level_dfs |= {
                level: cells_df.filter(col("level") == level) for level in level_group
            }
            level_stats += (
                cells_df.groupBy("level").agg(count("*"), F.max("points")).collect()
            )
            sparse_levels = [
                level for level, _, max_points in level_stats if max_points <= _FAN_OUT
            ]
            if sparse_levels or not level_stats:
                break
        first_level = max(
            (level for level, num_cells, _ in level_stats if num_cells <= _FAN_OUT),
            default=0,
        )
        last_level = max(
            first_level,
            min(sparse_levels, default=max(level_dfs) if level_stats else 0),
        )

        self._top = level_dfs[first_level].agg(collect_list("cell")).scalar()
        level_dfs[first_level] = level_dfs[first_level].withColumn(
            "parent", col("cell")
        )
        broadcast_levels = {
            level
            for level, num_cells, _ in level_stats
            if num_cells <= _MAX_BROADCAST_CELLS
        }
        self._levels = [
            (
                broadcast(level_dfs[level])
                if level in broadcast_levels
                else level_dfs[level]
            )
            for level in range(first_level, last_level + 1)
        ]
        renames = {"longitude": "target_longitude", "latitude": "target_latitude"}
        leaves_df = points_df.withColumn("parent", _cell_id(lit(last_level)))
        self._points = leaves_df.drop(*_AXES).withColumnsRenamed(renames)

    def _start(self, origins_df: DataFrame) -> DataFrame:
        frontier_df = _with_cartesian_coords(
            repartition_for_fanout(origins_df)
        ).withColumn("parent", self._top)
        return frontier_df.withColumn("parent", explode_outer("parent"))

    def nearest(
        self,
        origins_df: DataFrame,
        k: int,
        min_key: Column,
        representative_key: Column,
        max_distance_m: int | None = None,
    ) -> DataFrame:
        """Return candidate origin-target pairs with their ``distance_m``, for the caller to rank.

        The candidates include each origin's top ``k`` targets by distance and then by key. For a
        cell or point, ``representative_key`` is the key of any one of its targets that is eligible
        for the origin, or null if there is none, and ``min_key`` is a lower bound on those keys.
        Keys are used for pruning because in dense clusters most distances round to the same metre.
        """
        nearest_m = arc_m(col("near") - _TOLERANCE_M)
        farthest_m = arc_m(col("far") + _TOLERANCE_M)
        lower_bound = struct(nearest_m.alias("metres"), min_key.alias("key"))
        upper_bound = struct(
            farthest_m.alias("metres"), representative_key.alias("key")
        )
        is_candidate = representative_key.isNotNull()
        if max_distance_m is not None:
            is_candidate &= col("near") <= chord_m(max_distance_m) + _MARGIN_M
        # Prune cells whose lower bound exceeds the k-th smallest upper bound.
        origin_window = Window.partitionBy(*origins_df.columns).orderBy("for_sure")
        kth_upper_bound = nth_value("for_sure", k).over(origin_window)

        frontier_df = self._start(origins_df)
        for cells_df in self._levels:
            frontier_df = (
                frontier_df.join(cells_df, "parent")
                .withColumns(_distance_bounds())
                .filter(is_candidate)
                .withColumns({"at_best": lower_bound, "for_sure": upper_bound})
                .withColumn("bound", kth_upper_bound)
                .filter(isnull("bound") | (col("at_best") <= col("bound")))
                .select(*origins_df.columns, *_AXES, col("cell").alias("parent"))
            )
        pairs_df = frontier_df.join(self._points, "parent").filter(
            representative_key.isNotNull()
        )
        pairs_df = pairs_df.drop("parent", *_AXES).withColumn("distance_m", _distance())
        return (
            pairs_df
            if max_distance_m is None
            else pairs_df.filter(col("distance_m") <= max_distance_m)
        )

    def sums_within(self, origins_df: DataFrame, radius_m: int) -> DataFrame:
        """Sum the summary columns over the targets within the radius of each origin; null if none.

        Cells fully inside the radius use their pre-aggregated totals. Only boundary cells are
        expanded, so the cost per origin grows with the square root of the targets in range.
        """
        is_inside = col("far") <= chord_m(radius_m) - _MARGIN_M
        is_boundary = ~is_inside & (col("near") <= chord_m(radius_m) + _MARGIN_M)
        # Carry partial sums between levels under a per-origin sentinel key that matches no cell.
        sentinel_key = xxhash64(*origins_df.columns).bitwiseOR(-(1 << 63))
        next_parent = (
            when(is_boundary, col("cell")).otherwise(sentinel_key).alias("parent")
        )
        partial_sum_cols = {f"{name}_so_far": name for name in self._summaries}

        def build_sum_aggs(condition: Column) -> list[Column]:
            return [
                F.sum(coalesce(sum_col, when(condition, col(name)))).alias(sum_col)
                for sum_col, name in partial_sum_cols.items()
            ]

        frontier_df = self._start(origins_df).withColumns(
            dict.fromkeys(partial_sum_cols, lit(None))
        )
        for cells_df in self._levels:
            joined_df = frontier_df.join(cells_df, "parent", "left").withColumns(
                _distance_bounds()
            )
            frontier_df = joined_df.groupBy(
                *origins_df.columns, *_AXES, next_parent
            ).agg(*build_sum_aggs(is_inside))
        joined_df = frontier_df.join(self._points, "parent", "left")
        totals_df = joined_df.groupBy(*origins_df.columns).agg(
            *build_sum_aggs(_distance() <= radius_m)
        )
        return totals_df.withColumnsRenamed(partial_sum_cols)
