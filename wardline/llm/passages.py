"""Remove duplicate passages across a corpus using paragraph-level MinHash LSH.

Each paragraph gets a MinHash signature over its word shingles, split into bands. Paragraphs sharing
a band are compared by exact Jaccard similarity, and the first in each connected component is kept.

A passage pasted into the middle of a paragraph barely changes that paragraph's signature, so texts
are also split into overlapping *excerpts* at content-defined positions by winnowing (Schleimer,
Wilkerson and Aiken, 2003). Excerpts are clustered like paragraphs, but match only when their
shingles are identical. Each full text is also treated as an excerpt, regardless of length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    explode,
    first,
    least,
    make_valid_utf8,
    size,
    sort_array,
    struct,
)

from wardline.llm.batches import (
    Words,
    to_list_array,
    lengths_to_offsets,
    code_points,
    concat_ranges,
    rolling_hashes,
    hash_int64,
    iter_slices,
    split_words,
    segment_sums,
)
from wardline.llm.buckets import cluster_candidates, find_shared_buckets
from wardline.llm.documents import document_key, sanitize_text, unpack_with_fields
from wardline.llm.repeats import deduplicate_segments, get_source_texts, with_duplicates
from wardline.sources.scratch import Scratch, workspace


@dataclass(frozen=True)
class PassageMatchConfig:
    """Settings for duplicate passage detection. Words are whitespace-delimited and case-insensitive.

    Paragraphs are split on line feeds. Two match if their ``shingle_words``-word shingles reach a
    Jaccard similarity of ``min_similarity``; such pairs share a band with probability at least
    ``recall``. A paragraph shorter than a shingle is only removed with its enclosing passage or text.

    Excerpts are ``min_words`` long. An exact duplicate of ``sure_words`` words is always detected,
    though up to ``sure_words - min_words`` words may remain at either end.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 128
    min_words: int = 32
    sure_words: int = 50
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.min_words <= self.sure_words:
            raise ValueError(
                "shingle_words, min_words and sure_words must be in ascending order"
            )

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) for the longest bands meeting ``recall`` in ``max_hashes``."""
        for rows in range(self.max_hashes, 0, -1):
            miss_probability = 1 - self.min_similarity**rows
            for bands in range(1, self.max_hashes // rows + 1):
                if miss_probability**bands <= 1 - self.recall:
                    return bands, rows
        raise ValueError("This recall needs more hashes")


def deduplicate_passages(
    docs: DataFrame, matching: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove duplicate paragraphs and passages from ``text``, keeping the first occurrence.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position. All rows are returned, with
    ``removed_chars``, ``removed`` and ``short_chars`` added or replaced. ``removed`` lists the
    removed spans: ``start`` and ``end`` are code point offsets into the original text, and
    ``kept_doc_id`` and ``kept_start`` identify the retained occurrence of the span's first segment.

    ``short_chars`` is the portion of ``removed_chars`` due solely to paragraphs shorter than
    ``min_words``, such as boilerplate lines. It is 0 if all words in the text are removed.

    Null text stays null. Rows with the same id and text count as one document with the same result.
    """
    with workspace(docs.sparkSession) as scratch:
        occurrences, segments = _build_passage_tables(docs, matching, scratch)
        members = find_shared_buckets(
            segments.select(explode("bands").alias("bucket"), "node"), scratch
        )
        shingle_sets = get_source_texts(docs, segments, members, scratch).mapInArrow(
            partial(_shingle_sets, matching=matching), "node long, payload array<long>"
        )
        is_match = partial(_is_similar, min_similarity=matching.min_similarity)
        clusters = cluster_candidates(
            members, scratch.keep(shingle_sets.distinct()), is_match, scratch
        )
        annotated = with_duplicates(
            docs, occurrences, segments, clusters, _duplicate_span(), scratch
        )
    docs_with_spans = annotated.withColumn(
        "spans", coalesce(sort_array("repeats"), array())
    )
    spans_type = docs_with_spans.schema["spans"].dataType.simpleString()

    @arrow_udf(
        f"text string, removed_chars long, removed {spans_type}, short_chars long"
    )
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans_batch(texts, spans, matching.min_words)

    return unpack_with_fields(
        docs_with_spans, remove_spans_udf(make_valid_utf8("row.text"), "spans")
    )


def _build_passage_tables(
    docs: DataFrame, matching: PassageMatchConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return all paragraph and repeated excerpt occurrences, and distinct segments with ``bands``."""
    with Scratch(docs.sparkSession) as scan_scratch:
        passages = scan_scratch.keep(_scan(docs, matching))
        is_excerpt = size("bands") == 0
        # Most excerpts are unique, so filter them out by count before comparing locations.
        excerpts = passages.filter(is_excerpt).select(
            col("digest.a").alias("bucket"), col("digest.b").alias("node"), "place"
        )
        digest = struct(col("bucket").alias("a"), col("node").alias("b")).alias(
            "digest"
        )
        excerpts = find_shared_buckets(excerpts, scan_scratch).select("place", digest)
        occurrences = passages.filter(~is_excerpt).unionByName(
            excerpts, allowMissingColumns=True
        )
        segments = deduplicate_segments(
            occurrences, scratch, first("bands", True).alias("bands")
        )
        return scratch.keep(occurrences.drop("bands")), segments


def _scan(docs: DataFrame, matching: PassageMatchConfig) -> DataFrame:
    """Return each segment's ``place`` and ``digest``. Full texts are excerpts and have no bands."""
    texts = docs.select(document_key(), sanitize_text().alias("text"))
    key_type = texts.schema["document"].dataType.simpleString()

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield _extract_passages(batch[row_slice], matching)

    passages = texts.mapInArrow(
        extract_partition,
        f"document {key_type}, start long, end long, a long, b long, bands array<long>",
    )
    location = struct("document", "start", "end")
    digest = struct("a", "b")
    return passages.select(location.alias("place"), digest.alias("digest"), "bands")


def _extract_passages(
    batch: pa.RecordBatch, matching: PassageMatchConfig
) -> pa.RecordBatch:
    chars, text_offsets = code_points(batch["text"])
    words = split_words(chars, text_offsets)
    shingles = rolling_hashes(words.hashes, matching.shingle_words)
    overlap = matching.shingle_words - 1
    # A digest is two sums over a segment's shingles, so prefix sums give it in constant time.
    prefix_sums = [
        np.cumsum(np.insert(hashes, 0, 0))
        for hashes in (shingles, hash_int64(~shingles))
    ]

    has_shingles = np.diff(words.line_bounds) >= matching.shingle_words
    starts, stops = (
        words.line_bounds[:-1][has_shingles],
        words.line_bounds[1:][has_shingles],
    )
    bands = _band_keys(shingles, starts, stops - overlap - starts, matching)
    excerpt_starts = _excerpt_starts(words, prefix_sums[0], matching)
    doc_bounds = np.unique(words.text_bounds)
    band_counts = np.repeat(
        [bands.shape[1], 0], [len(starts), len(excerpt_starts) + len(doc_bounds) - 1]
    )
    starts = np.concatenate([starts, excerpt_starts, doc_bounds[:-1]])
    stops = np.concatenate([stops, excerpt_starts + matching.min_words, doc_bounds[1:]])

    doc_indices = np.searchsorted(words.text_bounds, starts, "right") - 1
    a, b = (
        sums[np.maximum(stops - overlap, starts)] - sums[starts] for sums in prefix_sums
    )
    is_short = stops - starts < matching.shingle_words
    a[is_short], b[is_short] = _word_digests(
        words, starts[is_short], (stops - starts)[is_short]
    )
    return pa.record_batch(
        {
            "document": batch["document"].take(doc_indices),
            "start": words.starts[starts] - text_offsets[doc_indices],
            "end": words.ends[stops - 1] - text_offsets[doc_indices],
            "a": a.view(np.int64),
            "b": b.view(np.int64),
            "bands": to_list_array(bands.ravel(), lengths_to_offsets(band_counts)),
        }
    )


def _word_digests(
    words: Words, starts: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Compute digests for texts shorter than a shingle, as two sums of (word, position) hashes."""
    positions = concat_ranges(np.ones_like(starts), counts).view(np.uint64)
    hashes = hash_int64(
        words.hashes[concat_ranges(starts, counts)] + hash_int64(positions)
    )
    return [
        segment_sums(values, lengths_to_offsets(counts), np.uint64)
        for values in (hashes, hash_int64(~hashes))
    ]


def _band_keys(
    shingles: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    matching: PassageMatchConfig,
) -> np.ndarray:
    """Hash the band index and its MinHash values into a key for each paragraph and band."""
    bands, rows = matching.banding()
    values = shingles[concat_ranges(starts, counts)].astype(np.uint32)
    paragraph_offsets = lengths_to_offsets(counts)[:-1]
    coefficients = np.random.default_rng(matching.seed).integers(
        0, 2**32, (bands, rows, 2), np.uint32
    )
    keys = np.empty((len(starts), bands), np.uint64)
    for band, permutations in enumerate(coefficients):
        key = np.full(len(starts), band << 32, np.uint64)
        for factor, offset in permutations:
            key = hash_int64(
                key
                + np.minimum.reduceat(values * (factor | 1) + offset, paragraph_offsets)
            )
        keys[:, band] = key
    return keys.view(np.int64)


def _excerpt_starts(
    words: Words, prefix_sums: np.ndarray, matching: PassageMatchConfig
) -> np.ndarray:
    """Return the start of the lowest-digest ``min_words`` excerpt in each ``sure_words`` window."""
    window_counts = np.maximum(np.diff(words.text_bounds) - matching.sure_words + 1, 0)
    window_starts = concat_ranges(words.text_bounds[:-1], window_counts)
    if not len(window_starts):
        return window_starts
    shingles_per_excerpt = matching.min_words - matching.shingle_words + 1
    digests = prefix_sums[shingles_per_excerpt:] - prefix_sums[:-shingles_per_excerpt]
    windows = sliding_window_view(digests, matching.sure_words - matching.min_words + 1)
    chunks = np.array_split(window_starts, math.ceil(len(window_starts) / 2**16))
    selected_starts = np.concatenate(
        [chunk + windows[chunk].argmin(axis=1) for chunk in chunks]
    )
    return selected_starts[np.diff(selected_starts, prepend=-1) > 0]


def _shingle_sets(
    rows: Iterator[pa.RecordBatch], matching: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for row_slice in iter_slices(batch["text"]):
            paragraphs = {
                segment["node"]: row["text"][
                    segment["place"]["start"] : segment["place"]["end"]
                ]
                for row in batch[row_slice].to_pylist()
                for segment in row["wanted"]
            }
            words = split_words(
                *code_points(pa.array(paragraphs.values(), pa.string()))
            )
            shingles = rolling_hashes(words.hashes, matching.shingle_words).view(
                np.int64
            )
            starts, stops = words.text_bounds[:-1], words.text_bounds[1:]
            shingle_sets = [
                np.unique(shingles[start : stop - matching.shingle_words + 1])
                for start, stop in zip(starts, stops, strict=True)
            ]
            yield pa.record_batch({"node": list(paragraphs), "payload": shingle_sets})


def _is_similar(a: Column, b: Column, min_similarity: float) -> Column:
    """Check whether Jaccard similarity reaches ``min_similarity``, short-circuiting on set sizes."""
    min_overlap = (size(a) + size(b)) * (min_similarity / (1 + min_similarity)) - 1e-9
    return (least(size(a), size(b)) >= min_overlap) & (
        size(array_intersect(a, b)) >= min_overlap
    )


def _duplicate_span() -> Column:
    return struct(
        "place.start",
        "place.end",
        col("leader.document.doc_id").alias("kept_doc_id"),
        col("leader.start").alias("kept_start"),
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array, min_words: int) -> pa.Array:
    fields = {
        "text": pa.string(),
        "removed_chars": pa.int64(),
        "removed": spans.type,
        "short_chars": pa.int64(),
    }
    remove_spans = partial(_remove_spans, min_words=min_words)
    chunks = []
    for row_slice in iter_slices(texts.fill_null("")):
        rows = map(
            remove_spans, texts[row_slice].to_pylist(), spans[row_slice].to_pylist()
        )
        chunks.append(pa.array(rows, pa.struct(fields)))
    return pa.concat_arrays(chunks)


def _remove_spans(
    text: str | None, spans: list[dict], min_words: int
) -> tuple[str | None, int, list[dict], int]:
    """Remove ``spans`` and return the text, ``removed_chars``, merged spans and ``short_chars``."""
    if not spans:
        return text, 0, [], 0
    merged = _merge_spans(text, spans)
    starts = [0, *[span["end"] for span in merged]]
    ends = [*[span["start"] for span in merged], None]
    deduped_text = "".join(
        text[start:end] for start, end in zip(starts, ends, strict=True)
    )
    removed_chars = len(text) - len(deduped_text)
    if not deduped_text.strip():
        return deduped_text, removed_chars, merged, 0
    long_spans = [
        span
        for span in spans
        if len(text[span["start"] : span["end"]].split()) >= min_words
    ]
    long_span_chars = sum(
        span["end"] - span["start"] for span in _merge_spans(text, long_spans)
    )
    return deduped_text, removed_chars, merged, removed_chars - long_span_chars


def _merge_spans(text: str, spans: list[dict]) -> list[dict]:
    """Merge sorted spans that overlap or are separated only by whitespace."""
    merged = []
    for span in spans:
        if not merged or text[merged[-1]["end"] : span["start"]].strip():
            merged.append(dict(span))
        else:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
    return merged
