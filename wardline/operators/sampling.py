"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

# Each stratum is split into 2 ** _HASH_BUCKET_BITS equally likely hash buckets.
_HASH_BUCKET_BITS = 10


def stratified_sample(
    df: DataFrame, strata: Sequence[str], row_key: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Sample ceiling(n / ``one_in``) of each stratum's n rows; add ``stratum_rows`` and ``weight``.

    The rows with the lowest hash of the seed and row key are selected, so the sample does not
    depend on partitioning or task retries. Rows are first counted per hash bucket, so only buckets
    that contain sampled rows are sorted, each independently.
    """
    hashed_df = df.withColumn("_ticket", xxhash64(lit(seed), *row_key)).withColumns(
        {
            "_stratum": struct(*strata),
            "_lot": shiftright("_ticket", 64 - _HASH_BUCKET_BITS),
        }
    )
    stratum_window = Window.partitionBy("_stratum")
    selected_buckets_df = (
        hashed_df.groupBy("_stratum", "_lot")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn(
            "_before",
            F.sum("count").over(stratum_window.orderBy("_lot")) - col("count"),
        )
        .withColumn("_drawn", ceil(col("stratum_rows") / one_in))
        .filter(col("_before") < col("_drawn"))
        .drop("count")
    )
    bucket_window = Window.partitionBy("_stratum", "_lot").orderBy("_ticket", *row_key)
    return (
        hashed_df.join(selected_buckets_df, ["_stratum", "_lot"])
        .withColumn("_place", col("_before") + row_number().over(bucket_window))
        .filter(col("_place") <= col("_drawn"))
        .withColumn("weight", col("stratum_rows") / col("_drawn"))
        .select(*df.columns, "stratum_rows", "weight")
    )
