"""Interpolated Kneser-Ney models of character n-grams (Chen and Goodman, 1998).

Texts are lowercased, and each run of non-letters becomes one boundary symbol. An n-gram's hash
packs one 16-bit symbol per character, with the last in the lowest bits. No symbol is 0, so n-grams
of all lengths share one sorted array. A shift gives an n-gram's context and a mask gives its suffix.

Counting and smoothing run in Spark over all training texts. Only the final tables are collected.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, shiftrightunsigned, when

from wardline.llm.batches import (
    lengths_to_offsets,
    code_points,
    map_characters,
    iter_slices,
    segment_sums,
)
from wardline.sources.scratch import Scratch

ORDER = 4
_SYMBOL_BITS = 16
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
_BOUNDARY_SYMBOL = 1


def _encode_character(character: str) -> int:
    return (
        2 + ord(character.lower()[0]) % (_SYMBOL_MASK - 1)
        if character.isalpha()
        else _BOUNDARY_SYMBOL
    )


def ngram_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram ending at each symbol, and each text's offsets.

    Each text is left-padded with boundary symbols and ends with one. A text without letters has no
    symbols.
    """
    points, offsets = code_points(texts)
    symbols = map_characters(points, _encode_character, np.uint16)
    is_letter = symbols != _BOUNDARY_SYMBOL
    keep_mask = is_letter | np.roll(is_letter, 1)
    symbols = symbols[keep_mask]
    offsets = lengths_to_offsets(segment_sums(keep_mask, offsets, np.int64))
    ngrams = np.empty((len(symbols), ORDER), "<u2")
    for lag in range(ORDER):
        ngrams[:, lag] = symbols
        symbols = np.roll(symbols, 1)
        symbols[offsets[offsets < len(symbols)]] = _BOUNDARY_SYMBOL
    return ngrams.view("<u8").ravel(), offsets


class SortedTable(NamedTuple):
    """A hash-to-value lookup table, sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash by binary search, returning ``default`` if it is missing."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharacterModel(NamedTuple):
    """The discounted probability of each n-gram and the backoff weight of each context."""

    shares: SortedTable
    backoffs: SortedTable

    def bits(self, hashes: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of the last symbol of each n-gram."""
        probability = np.full(len(hashes), 1 / _SYMBOL_MASK)
        for length in range(1, ORDER + 1):
            suffixes = hashes & np.uint64(_mask(length))
            backoff = self.backoffs.get(suffixes >> _SYMBOL_BITS, 1.0)
            probability = self.shares.get(suffixes, 0.0) + backoff * probability
        return -np.log2(probability)


def _mask(length: int) -> int:
    return (1 << _SYMBOL_BITS * length) - 1


def cross_entropies(
    texts: pa.Array, models: list[CharacterModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per symbol for each text and model, and each text's symbol count."""
    hashes, offsets = ngram_hashes(texts)
    encoded = pa.array(hashes).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    bits = np.empty((len(texts), len(models)))
    for i, model in enumerate(models):
        bits[:, i] = segment_sums(model.bits(distinct)[inverse], offsets)
    lengths = np.diff(offsets)
    return bits / np.maximum(lengths, 1)[:, None], lengths


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Return partial counts of the n-grams in ``text``, by integer ``model`` id and ``hash``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model_ids = batch["model"].to_numpy()
            for model_id in np.unique(model_ids):
                model_texts = batch["text"].filter(model_ids == model_id)
                parts = [
                    np.unique_counts(ngram_hashes(model_texts[s])[0])
                    for s in iter_slices(model_texts)
                ]
                hashes, inverse = np.unique_inverse(
                    np.concatenate([part.values for part in parts])
                )
                counts = np.bincount(
                    inverse, np.concatenate([part.counts for part in parts])
                )
                columns = {
                    "hash": hashes.view(np.int64),
                    "count": counts.astype(np.int64),
                }
                yield pa.record_batch(
                    {"model": np.full(len(hashes), model_id), **columns}
                )

    return texts.select("model", "text").mapInArrow(
        count_partition, "model int, hash long, count long"
    )


def estimate_models(
    counts: DataFrame, num_models: int, scratch: Scratch
) -> list[CharacterModel]:
    """Estimate models 0 to ``num_models - 1`` from partial counts of their highest-order n-grams.

    Rare n-grams are not pruned.
    """
    highest_order = counts.groupBy("model", "hash").agg(F.sum("count").alias("count"))
    ngrams = scratch.keep(_with_continuation_counts(scratch.keep(highest_order)))
    discounts = _compute_discounts(ngrams)
    # Window partitions have at most one row per symbol; the broadcast has one per model and length.
    context_window = Window.partitionBy(
        "model", shiftrightunsigned("hash", _SYMBOL_BITS)
    )
    prob = (col("count") - col("discount")) / F.sum("count").over(context_window)
    discounted = ngrams.join(broadcast(discounts), ["model", "length"]).withColumn(
        "share", prob
    )
    table = discounted.select("model", "hash", "share")
    model_ids, hashes, prob = (column.to_numpy() for column in table.toArrow().columns)
    return [
        _build_model(hashes[model_ids == i], prob[model_ids == i])
        for i in range(num_models)
    ]


def _with_continuation_counts(highest_order: DataFrame) -> DataFrame:
    """Add n-grams of every shorter ``length``, each counted by its distinct preceding symbols."""
    levels = [highest_order.withColumn("length", lit(ORDER))]
    for length in range(ORDER - 1, 0, -1):
        suffix = col("hash").bitwiseAND(_mask(length)).alias("hash")
        levels.append(
            levels[-1].groupBy("model", suffix).count().select("*", lit(length))
        )
    return reduce(DataFrame.union, levels)


def _compute_discounts(ngrams: DataFrame) -> DataFrame:
    """Compute the discount for each model and n-gram length from the counts of counts.

    There are few distinct counts: on the order of the square root of the total symbol count.
    """
    histogram = ngrams.groupBy("model", "length", "count").agg(
        count("*").alias("ngrams")
    )
    n1, n2 = (
        F.sum(when(col("count") == n, col("ngrams")).otherwise(0)) for n in (1, 2)
    )
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    return histogram.groupBy("model", "length").agg(discount.alias("discount"))


def _build_model(signed_hashes: np.ndarray, probs: np.ndarray) -> CharacterModel:
    order = np.argsort(signed_hashes.view(np.uint64))
    hashes = signed_hashes.view(np.uint64)[order]
    probs = probs[order]
    contexts, inverse = np.unique(hashes >> _SYMBOL_BITS, return_inverse=True)
    backoffs = np.maximum(1 - np.bincount(inverse, probs), 1e-15)
    return CharacterModel(SortedTable(hashes, probs), SortedTable(contexts, backoffs))
