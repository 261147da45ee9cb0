"""Cluster near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Candidates are generated from deletion variants (Zhang et al., 2013). If fingerprints that differ in
at most k bits are split into k // 2 + 1 segments, some segment differs in at most one bit. Each
segment is indexed once per bit, with that bit masked out, so an equi-join finds the candidates. For
k = 3 the join keys have 31 bits, compared with 16 for four exact-match blocks.
"""

from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bit_xor,
    col,
    count,
    lit,
    posexplode,
    xxhash64,
)

from wardline.llm.buckets import (
    cluster_candidates,
    find_shared_buckets,
    with_representative,
)
from wardline.llm.documents import (
    document_key,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from wardline.operators.skew import salted_join
from wardline.sources.scratch import materialize, workspace

_SEED = 42


def compute_fingerprint(text: Column | str, shingle_size: int = 3) -> Column:
    """Compute the SimHash of a text's word shingles as a signed 64-bit integer.

    Words are split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, counting duplicates. A text with fewer than
    ``shingle_size`` words forms a single shingle. Null text and text without words hash to 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return simhash(sanitize_text(text).cast("binary"))


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_size, len(words)))]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def variant_masks(max_distance: int) -> list[int]:
    """Return 64 bitmasks, each selecting one segment with one bit cleared.

    Fingerprints within ``max_distance`` bits of each other are equal under at least one mask.
    """
    num_segments = max_distance // 2 + 1
    bounds = [64 * segment // num_segments for segment in range(num_segments + 1)]
    return [
        (1 << stop) - (1 << start) - (1 << cleared_bit)
        for start, stop in pairwise(bounds)
        for cleared_bit in range(start, stop)
    ]


def group_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Add ``leader``, the cluster's minimum document key, to (``document``, ``fingerprint``) rows.

    Identical fingerprints collapse into one node, so exact duplicates add no search cost.
    """
    signed_masks = [mask - (mask >> 63 << 64) for mask in variant_masks(max_distance)]
    masks = array(*[lit(mask).cast("long") for mask in signed_masks])
    with workspace(fingerprints.sparkSession) as scratch:
        doc_nodes = scratch.keep(
            fingerprints.select("document", col("fingerprint").alias("node"))
        )
        nodes = doc_nodes.groupBy("node").agg(
            F.min("document").alias("first"), count("*").alias("size")
        )
        nodes = scratch.keep(nodes)
        node_masks = nodes.select("node", posexplode(masks))
        bucket_key = xxhash64("pos", col("node").bitwiseAND(col("col")))
        # Most two-node buckets are false positives; an XOR aggregate gives their Hamming distance.
        is_candidate = (count("*") > 2) | (bit_count(bit_xor("node")) <= max_distance)
        members = find_shared_buckets(
            node_masks.select(bucket_key.alias("bucket"), "node"), scratch, is_candidate
        )
        payloads = nodes.select("node", col("node").alias("payload"))
        clusters = cluster_candidates(
            members, payloads, partial(_within, max_distance), scratch
        )
        representatives = with_representative(nodes, clusters, scratch).select(
            "node", "leader"
        )
        clustered = salted_join(
            doc_nodes, representatives, ["node"], ["document"], sizes=nodes
        )
        return materialize(
            clustered.select("document", col("node").alias("fingerprint"), "leader")
        )


def _within(max_distance: int, a: Column, b: Column) -> Column:
    return bit_count(a.bitwiseXOR(b)) <= max_distance


def _group_documents(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    fingerprints = docs.select(
        document_key(), compute_fingerprint("text", shingle_size).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance)


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and a ``kept`` flag for each row.

    Documents within a Hamming distance of ``max_distance`` are linked. Each connected component is
    identified by its minimum id (nulls last), and that document is kept. Texts without words have
    fingerprint 0 and are linked like any other. Rows with the same id and text are treated as one
    document and get the same result.
    """
    return _group_documents(docs, shingle_size, max_distance).select(
        "document.doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("document") == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`near_duplicate_groups` cluster."""
    clusters = _group_documents(docs, shingle_size, max_distance)
    representatives = (
        clusters.filter(col("document") == col("leader")).select("document").distinct()
    )
    # Spark also applies the window group limit before the shuffle, so duplicates cannot cause skew.
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy("document.content")
    )
    deduped = (
        pack_columns(docs, document_key())
        .withColumn("number", row_number)
        .filter(col("number") == 1)
    )
    return unpack_columns(deduped.join(representatives, "document", "semi"))
