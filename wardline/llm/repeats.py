"""Shared helpers for operators that deduplicate text segments, keeping the first occurrence.

An *occurrence* has the ``digest`` of its text and a ``place``: a struct of the ``document`` key
and the segment's position in that document. Sorting by ``place`` gives corpus order. Only this
metadata is shuffled for each segment; text is fetched for segments that need exact verification.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    floor,
    log2,
    monotonically_increasing_id,
    shiftleft,
    struct,
    xxhash64,
)

from wardline.llm.buckets import with_representative
from wardline.llm.documents import document_key, pack_columns, sanitize_text
from wardline.operators.keys import bloom_semi_join, probably_among
from wardline.operators.skew import salted_join
from wardline.sources.scratch import Scratch, materialize


def deduplicate_segments(
    occurrences: DataFrame, scratch: Scratch, *extra_aggs: Column
) -> DataFrame:
    """Return one ``node`` per digest, with its ``first`` location, ``copies`` and ``extra_aggs``.

    More frequent segments get lower node ids. They are likely the originals of their near
    duplicates, and the minimum node in a bucket is always one of its pivots.
    """
    # Spark sorts much faster by a numeric key than by a struct.
    sort_prefix = xxhash64("digest").alias("leading")
    segments = occurrences.groupBy(sort_prefix, "digest").agg(
        F.min("place").alias("first"), count("*").alias("copies"), *extra_aggs
    )
    frequency_offset = shiftleft(floor(log2("copies")), 56)
    node_id = monotonically_increasing_id() - frequency_offset
    return scratch.keep(segments.drop("leading").withColumn("node", node_id))


def get_source_texts(
    docs: DataFrame, segments: DataFrame, members: DataFrame, scratch: Scratch
) -> DataFrame:
    """Fetch the ``text`` of each document in which a node of ``members`` first occurs.

    ``wanted`` lists those nodes with their digests and locations.
    """
    first_location = col("first").alias("place")
    segments_by_doc = scratch.keep(
        bloom_semi_join(segments, members, ["node"])
        .groupBy("first.document")
        .agg(collect_list(struct("node", "digest", first_location)).alias("wanted"))
    )
    texts = docs.select(document_key(), sanitize_text().alias("text"))
    candidates = probably_among(texts, segments_by_doc, ["document"])
    return candidates.join(segments_by_doc.hint("shuffle_hash"), "document").select(
        "text", "wanted"
    )


def with_duplicates(
    docs: DataFrame,
    occurrences: DataFrame,
    segments: DataFrame,
    clusters: DataFrame,
    duplicate_expr: Column,
    scratch: Scratch,
) -> DataFrame:
    """Return the packed documents with their set of duplicates in ``repeats`` (null if none).

    ``leader`` is the earliest ``place`` in a segment's cluster. Every other occurrence is a
    duplicate and is recorded as ``duplicate_expr``, an expression over those two columns. The
    result remains readable after ``scratch`` is cleaned up.
    """
    near_duplicates = bloom_semi_join(
        segments.filter(col("copies") == 1), clusters, ["node"]
    )
    duplicated = segments.filter(col("copies") > 1).unionByName(near_duplicates)
    duplicated = scratch.keep(
        duplicated.select("node", "digest", "first", col("copies").alias("size"))
    )
    matched_occurrences = salted_join(
        probably_among(occurrences.select("digest", "place"), duplicated, ["digest"]),
        with_representative(duplicated, clusters, scratch)
        .select("digest", "leader")
        .hint("shuffle_hash"),
        ["digest"],
        ["place"],
        sizes=duplicated,
    )
    duplicates_by_doc = (
        matched_occurrences.filter(col("place") != col("leader"))
        .groupBy("place.document")
        .agg(collect_set(duplicate_expr).alias("repeats"))
    )
    packed_docs = pack_columns(docs, document_key())
    return packed_docs.join(
        materialize(duplicates_by_doc).hint("shuffle_hash"), "document", "left"
    )
