"""Salting and repartitioning helpers for hot keys and small, compute-heavy inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode_outer,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Hot keys are hashed into this many slots, which bounds the size of the hot key table.
_HASH_SLOTS = 1 << 20

# Using more salts than cluster cores would replicate matching rows without adding parallelism.
_MAX_SALTS = 8192

# Maximum row count for broadcasting a table with a few numeric columns.
MAX_BROADCAST_ROWS = 200_000

# Sorting or grouping this many feed or fact rows takes tens of megabytes.
ROWS_PER_TASK = 250_000

TILE_COLUMNS = ("tile_row", "tile_column")


def hash_salt(salt_cols: Sequence[str], num_salts: Column | int = _MAX_SALTS) -> Column:
    """Return a salt in [0, ``num_salts``), hashed from the row to be stable across task retries."""
    return pmod(xxhash64(*salt_cols), lit(num_salts))


def get_parallelism(df: DataFrame) -> int:
    """Return the greater of the session's shuffle partition count and default parallelism."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_num_partitions(df: DataFrame) -> int:
    """Count ``df`` and return enough partitions for its size, at least :func:`get_parallelism`."""
    return max(get_parallelism(df), 1 + df.count() // ROWS_PER_TASK)


def repartition_for_fanout(df: DataFrame) -> DataFrame:
    """Repartition across all cores before a step that multiplies the row count.

    By default Spark sizes tasks by their input, so a small input would run in a single task.
    """
    return df.repartition(get_parallelism(df), *df.columns)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = 50_000,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the keys that are skewed in ``left_df``.

    Each key with more than ``rows_per_salt`` rows gets a salt count proportional to its size, and
    only its matching rows in ``right_df`` are replicated. Counting keys takes an extra scan of
    ``left_df``, unless ``sizes`` provides the keys and their ``size``.
    """
    if left_df.select(*join_keys).dtypes != right_df.select(*join_keys).dtypes:
        raise TypeError(
            "Hot keys are known by their hash, so both sides need the same key types"
        )
    key_hash = xxhash64(*join_keys)
    if sizes is None:
        sizes = left_df.groupBy(key_hash.alias("key")).agg(count("*").alias("size"))
    else:
        sizes = sizes.select(key_hash.alias("key"), "size")
    required_salts = least(ceil(F.max("size") / rows_per_salt), lit(_MAX_SALTS))
    hot_keys_df = (
        sizes.filter(col("size") > rows_per_salt)
        .groupBy(pmod("key", lit(_HASH_SLOTS)).alias("_slot"))
        .agg(required_salts.alias("_salts"))
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_slot", pmod(key_hash, lit(_HASH_SLOTS)))
        return hashed_df.join(broadcast(hot_keys_df), "_slot", "left")

    num_salts = coalesce("_salts", lit(1))
    salted_df = with_salt_count(left_df).withColumn(
        "_salt", hash_salt(salt_cols, num_salts)
    )
    replicated_df = with_salt_count(right_df).withColumn(
        "_salt", explode_outer(sequence(lit(0), num_salts - 1))
    )
    salted_df, replicated_df = (
        df.drop("_slot", "_salts") for df in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Join possibly skewed rows to a narrow lookup table: broadcast if small, otherwise salted.

    Triggers a count of ``lookup_df`` unless ``table_rows`` provides an upper bound.
    """
    if (lookup_df.count() if table_rows is None else table_rows) <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, df.columns, how)


def add_tile_columns(
    left_df: DataFrame,
    right_df: DataFrame,
    sizes: tuple[Column, Column],
    salt_cols: Sequence[str],
    tile_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_COLUMNS`` to split each group's cross join into ``tile_size``-row square tiles.

    ``sizes`` holds the group's left and right row counts. Each left-right pair in a group falls in
    exactly one tile, and a group that fits in a single tile is not replicated.
    """
    num_blocks = [ceil(size / tile_size) for size in sizes]

    def assign_tiles(df: DataFrame, axis: int) -> DataFrame:
        salted_df = df.withColumn(
            TILE_COLUMNS[axis], hash_salt(salt_cols, num_blocks[axis])
        )
        other_axis_blocks = explode_outer(sequence(lit(0), num_blocks[1 - axis] - 1))
        return salted_df.withColumn(TILE_COLUMNS[1 - axis], other_axis_blocks)

    return assign_tiles(left_df, 0), assign_tiles(right_df, 1)
