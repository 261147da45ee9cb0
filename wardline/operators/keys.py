"""Deduplicate and filter rows by key.

First and last rows are selected with aggregations rather than window functions: partial aggregation
reduces each task's rows to one per key before the shuffle, so a hot key costs no more than others.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    broadcast,
    col,
    collect_set,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from wardline.functions.logic import bit_mask

# Number of 64-bit words in the Bloom filter. Only nonzero words are broadcast.
_BLOOM_FILTER_WORDS = 1 << 20


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the entire first row per key by ``order_by``, including its null values."""
    return _select_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the entire last row per key by ``order_by``, including its null values."""
    return _select_per_key(df, keys, order_by, max_by)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*non_key_cols), struct(*order_by)).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(*df.columns)


def prune_date_partitions(
    target: DataFrame, source: DataFrame, date_col: str
) -> DataFrame:
    """Filter ``target`` to the dates in ``source`` without scanning other date partitions.

    The set of distinct dates stays small regardless of the row count.
    """
    dates = source.agg(collect_set(date_col)).scalar()
    return target.filter(array_contains(dates, col(date_col)))


def probably_among(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    Use as a prefilter before a selective join on a wide table. The Bloom filter has a fixed maximum
    size, so its false positive rate rises once ``keys_df`` has tens of millions of keys.
    """
    return _probe_bloom_filter(df, keys_df, keys, passing=True)


def bloom_anti_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that :func:`probably_among` drops, also without shuffling ``df``."""
    return _probe_bloom_filter(df, keys_df, keys, passing=False)


def _probe_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], passing: bool
) -> DataFrame:
    if df.select(*keys).dtypes != keys_df.select(*keys).dtypes:
        raise TypeError(
            "Keys are known by their hash, so both sides need the same key types"
        )
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 12), lit(_BLOOM_FILTER_WORDS)).alias("_word")
    mask = bit_mask(key_hash.bitwiseAND(63)).bitwiseOR(
        bit_mask(shiftright(key_hash, 6).bitwiseAND(63))
    )
    bloom_filter = keys_df.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    how = "inner" if passing else "left"
    is_candidate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    probed = df.select("*", word_index).join(broadcast(bloom_filter), "_word", how)
    return probed.filter(is_candidate if passing else ~is_candidate).drop(
        "_word", "_bits"
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows whose key is in ``keys_df``, shuffling very few unmatched rows."""
    keys_df = keys_df.select(*keys).distinct()
    return probably_among(df, keys_df, keys).join(keys_df, list(keys), "semi")
