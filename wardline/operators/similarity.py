"""Find all pairs of strings within an edit distance of two, without a cross join.

Strings are bucketed so that every matching pair shares at least one bucket. Small buckets are
compared pairwise. Strings in oversized buckets are rebucketed with a more selective but more
expensive strategy, and the final strategy only groups near-duplicates. No matches are missed.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    overlay,
    regexp_replace,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardline.functions.logic import pushdown_barrier
from wardline.operators.reshape import union_by_name
from wardline.operators.skew import repartition_for_fanout
from wardline.sources.scratch import Scratch

MAX_EDITS = 2

# Uppercase letters by descending frequency, then digits, so round-robin classes are balanced.
_ALPHABET = "EAOIRNTSLHCUDMPGYBVKFWZJQX0123456789"
_NUM_LETTER_CLASSES = 8

_MAX_SHORT_TEXT_LENGTH = 32


def _bucket_by_block(texts: DataFrame) -> DataFrame:
    """Assign one bucket per block."""
    return texts.withColumn("bucket", xxhash64("block"))


def _bucket_by_letter_classes(texts: DataFrame) -> DataFrame:
    """Assign each string to 70 buckets, regardless of its length.

    An edit affects at most two letter classes, so two matching strings have identical subsequences
    in at least four of the eight classes. Each combination of four classes defines a bucket.
    """
    class_hashes = {}
    for index in range(_NUM_LETTER_CLASSES):
        subsequence = regexp_replace(
            "text", f"[^{_ALPHABET[index::_NUM_LETTER_CLASSES]}]+", ""
        )
        class_hashes[f"class_{index}"] = xxhash64(lit(index), subsequence)
    class_combinations = combinations(class_hashes, _NUM_LETTER_CLASSES - 2 * MAX_EDITS)
    buckets_sql = ", ".join(
        f"xxhash64(block, {', '.join(classes)})" for classes in class_combinations
    )
    hashed_df = repartition_for_fanout(texts).withColumns(class_hashes)
    return hashed_df.selectExpr(
        "block", "text", f"explode(array({buckets_sql})) AS bucket"
    )


def _bucket_by_deletions(texts: DataFrame) -> DataFrame:
    """Bucket by each variant with up to two characters deleted; matches share a variant."""
    variants_df = repartition_for_fanout(texts).withColumns(
        {"rest": col("text"), "at": lit(1)}
    )
    for _ in range(MAX_EDITS):
        # Deleting at the position past the end is a no-op.
        positions = explode(sequence("at", length("rest") + 1))
        variants_df = variants_df.withColumn("at", positions).withColumn(
            "rest", overlay("rest", lit(""), "at", 1)
        )
    return variants_df.select(
        "block", "text", xxhash64("block", "rest").alias("bucket")
    ).distinct()


def _find_candidate_buckets(bucketed_df: DataFrame, bucket_size: int) -> DataFrame:
    """Return buckets with multiple strings, flagged ``crowded`` if too large to compare pairwise.

    The number of deletion variants is quadratic in string length, so the size limit for pairwise
    comparison is raised for long strings.
    """
    size_factor = greatest(
        F.pow(F.min(length("text")) / _MAX_SHORT_TEXT_LENGTH, 2), lit(1)
    )
    is_oversized = when(count("*") > 1, count("*") > bucket_size * size_factor)
    return bucketed_df.groupBy("bucket").agg(is_oversized.alias("crowded")).dropna()


def find_similar_pairs(
    texts: DataFrame, scratch: Scratch, bucket_size: int = 100
) -> DataFrame:
    """Return matching pairs in both directions as ``block``, ``text``, ``other`` and ``edits``.

    ``texts`` must be unique on ``block`` and ``text``; strings are only paired within a block.
    ``bucket_size`` tunes how work is split between strategies and does not affect the result.
    """
    remaining_df = texts.select("block", "text")
    small_bucket_dfs = []
    for strategy in (_bucket_by_block, _bucket_by_letter_classes):
        bucketed_df = strategy(remaining_df)
        candidates_df = scratch.keep(
            bucketed_df.join(
                _find_candidate_buckets(bucketed_df, bucket_size), "bucket"
            )
        )
        small_bucket_dfs.append(candidates_df.filter(~col("crowded")).drop("crowded"))
        remaining_df = (
            candidates_df.filter("crowded").select("block", "text").distinct()
        )
    bucketed_df = union_by_name([*small_bucket_dfs, _bucket_by_deletions(remaining_df)])

    text, other = col("text"), col("other")
    is_candidate = (text < other) & (F.abs(length(text) - length(other)) <= MAX_EDITS)
    symmetric_pairs = array(
        struct(text, other), struct(other.alias("text"), text.alias("other"))
    )
    return (
        bucketed_df.join(
            bucketed_df.withColumnRenamed("text", "other"), ["bucket", "block"]
        )
        .filter(is_candidate)
        .select("block", text, other)
        .distinct()
        .withColumn("edits", pushdown_barrier(levenshtein(text, other, MAX_EDITS)))
        .filter(col("edits") >= 0)
        .select("block", inline(symmetric_pairs), "edits")
    )
