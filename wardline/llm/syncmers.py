"""Fingerprint texts by their closed syncmers (Edgar, 2021), without Python UDFs.

A k-mer is a substring of k characters. It is a closed syncmer if its minimum s-mer, by hash, is its
first or last. Selection depends only on the k-mer itself, so a passage yields the same anchors
wherever it appears. About 2 / (k - s + 1) of all k-mers are anchors, and any k - s consecutive
k-mers include at least one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    call_function,
    col,
    count,
    encode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wardline.functions.logic import let
from wardline.llm.documents import pack_columns, unpack_columns, sanitize_text
from wardline.operators.skew import salted_join

# UTF-32 is fixed-width, which allows random access to characters.
_CHARACTER_BYTES = 4

# Long texts are scanned in overlapping chunks of this many k-mers to bound intermediate array size.
_CHUNK_SIZE = 4096


def anchors(text: Column | str, k: int = 32, s: int = 7) -> Column:
    """Return the zero-based ``position`` and the ``hash`` of each closed syncmer, in text order.

    Positions are in code points. A tie for the minimum s-mer qualifies if it includes the first or
    last s-mer. A text shorter than k, or too short to contain a syncmer, yields a single anchor
    covering the whole text. Null text is treated as empty.
    """
    if not 0 < s < k:
        raise ValueError("The inner length s must be positive and less than k")

    def find_anchors(utf32: Column) -> Column:
        last_start = greatest(_utf32_length(utf32) - k, lit(0))
        anchors_by_chunk = transform(
            sequence(lit(0), last_start, lit(_CHUNK_SIZE)),
            lambda start: let(
                _utf32_substring(utf32, start, _CHUNK_SIZE + k - 1),
                lambda chunk: _chunk_anchors(chunk, start, k, s),
            ),
        )
        fallback = array(_anchor(lit(0), utf32))
        text_anchors = let(
            flatten(anchors_by_chunk),
            lambda arr: when(size(arr) > 0, arr).otherwise(fallback),
        )
        return when(_utf32_length(utf32) >= k, text_anchors).otherwise(fallback)

    return let(encode(sanitize_text(text), "UTF-32"), find_anchors)


def _utf32_length(utf32: Column) -> Column:
    return (F.length(utf32) / _CHARACTER_BYTES).cast("int")


def _utf32_substring(utf32: Column, start: Column, length: int) -> Column:
    return substring(utf32, start * _CHARACTER_BYTES + 1, length * _CHARACTER_BYTES)


def _anchor(position: Column, characters: Column) -> Column:
    return struct(position.alias("position"), xxhash64(characters).alias("hash"))


def _chunk_anchors(chunk: Column, start: Column, k: int, s: int) -> Column:
    smer_bytes = s * _CHARACTER_BYTES
    offsets = sequence(lit(1), F.length(chunk) - smer_bytes + 1, lit(_CHARACTER_BYTES))
    smer_hashes = transform(
        offsets, lambda offset: xxhash64(substring(chunk, offset, smer_bytes))
    )
    syncmer_starts = let(
        smer_hashes, lambda hashes: _closed_syncmer_starts(hashes, k - s + 1)
    )
    return transform(
        syncmer_starts,
        lambda pos: _anchor(start + pos, _utf32_substring(chunk, pos, k)),
    )


def _closed_syncmer_starts(values: Column, window_size: int) -> Column:
    """Return the start indices of the sliding windows whose minimum is their first or last value.

    Every window covers two full blocks, each a third of its length. Their minimum is precomputed,
    so a single comparison rules out most windows.
    """
    block_size = (window_size + 1) // 3

    def range_min(start: Column, length: int) -> Column:
        rest = [values[start + offset] for offset in range(1, length)]
        return least(values[start], *rest) if rest else values[start]

    def select_starts(pair_minima: Column) -> Column:
        def is_closed(start: Column) -> Column:
            endpoint_min = least(values[start], values[start + (window_size - 1)])
            first_full_block = call_function(
                "div", start + (block_size - 1), lit(block_size)
            )
            return (endpoint_min <= pair_minima[first_full_block]) & (
                endpoint_min <= range_min(start, window_size)
            )

        return F.filter(sequence(lit(0), size(values) - window_size), is_closed)

    def pairwise_min(minima: Column) -> Column:
        return transform(
            minima, lambda block_min, i: least(block_min, get(minima, i + 1))
        )

    block_starts = sequence(lit(0), size(values) - block_size, lit(block_size))
    return let(
        let(
            transform(block_starts, lambda start: range_min(start, block_size)),
            pairwise_min,
        ),
        select_starts,
    )


def compute_fingerprint(text_anchors: Column) -> Column:
    """Return a text's distinct anchor hashes, in order of first occurrence."""
    return array_distinct(text_anchors["hash"])


def jaccard_similarity(a: Column, b: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints, in [0, 1]."""
    return let(
        size(array_intersect(a, b)),
        lambda overlap: overlap / (size(a) + size(b) - overlap),
    )


def with_anchors(docs: DataFrame, k: int = 32, s: int = 7) -> DataFrame:
    """Add or replace the ``anchors`` column with the :func:`anchors` of each row's ``text``."""
    return unpack_columns(pack_columns(docs), anchors=anchors("row.text", k, s))


def align_passages(anchored_docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Locate the text shared by each (``left_id``, ``right_id``) document pair in ``pairs``.

    ``anchored_docs`` is the output of :func:`with_anchors`. Shared anchors with the same offset
    form one alignment, so there is one row per pair and ``shift`` (right minus left position), with
    the ``shared`` anchor count and the ``first`` and ``last`` anchor positions in the left text. An
    anchor that repeats within a text is matched at its first occurrence. Unknown and null ids
    produce no rows.
    """
    id_cols = ["left_id", "right_id"]
    pairs = pairs.select(*id_cols).distinct()

    def get_anchor_positions(side: str) -> DataFrame:
        side_anchors = anchored_docs.select(
            col("doc_id").alias(f"{side}_id"), "anchors"
        )
        exploded = salted_join(pairs, side_anchors, [f"{side}_id"], id_cols).select(
            *id_cols, inline("anchors")
        )
        return exploded.groupBy(*id_cols, "hash").agg(F.min("position").alias(side))

    matches = get_anchor_positions("left").join(
        get_anchor_positions("right"), [*id_cols, "hash"]
    )
    return matches.groupBy(*id_cols, (col("right") - col("left")).alias("shift")).agg(
        count("*").alias("shared"),
        F.min("left").alias("first"),
        F.max("left").alias("last"),
    )
