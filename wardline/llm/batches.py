"""NumPy views of Arrow text batches, for operators that run in Python workers.

Texts are concatenated into one flat array. ``bounds`` holds ``n + 1`` offsets for ``n`` texts,
so text ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 1 << 20


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes``, never splitting an individual text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    splits = np.flatnonzero(np.diff(np.cumsum(lengths) // target_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(texts)])
    )


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` one slice at a time to limit peak memory, and concatenate the results."""
    return pa.concat_arrays(
        [func(texts[batch_slice]) for batch_slice in iter_slices(texts)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    non_empty = np.diff(bounds) > 0
    totals = np.zeros(len(non_empty), dtype)
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return totals


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and text offsets, appending a newline to each text."""
    joined = "\n".join([*texts.to_pylist(), ""])
    char_codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
    return char_codes, lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)


def map_characters(
    char_codes: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over the characters, calling it once per distinct character."""
    counts = np.bincount(char_codes)
    distinct_codes = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes.tolist()]
    return lookup[char_codes]


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers."""
    # The shifts and multipliers come from the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window starting at each element, zero-padding the end of the input."""
    padded = np.concatenate([hashes, np.zeros(window_size - 1, np.uint64)])
    window_hashes = np.zeros(len(hashes), np.uint64)
    for offset in range(window_size):
        window_hashes = hash_int64(
            window_hashes + padded[offset : offset + len(hashes)]
        )
    return window_hashes


class Words(NamedTuple):
    """Offsets and hashes of the whitespace-delimited words in a flat array of code points."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text_bounds: np.ndarray
    line_bounds: np.ndarray


def split_words(char_codes: np.ndarray, bounds: np.ndarray) -> Words:
    """Split on whitespace and hash each word, ignoring case. Blank lines are skipped."""
    lowercased = map_characters(
        char_codes, lambda c: 0 if c.isspace() else 1 + ord(c.lower()[0]), np.uint32
    )
    in_word = lowercased > 0
    word_edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = word_edges[::2], word_edges[1::2]
    positions = concat_ranges(np.zeros_like(starts), ends - starts).view(np.uint64)
    hashes = segment_sums(
        hash_int64(positions << 32 | lowercased[in_word]),
        lengths_to_offsets(ends - starts),
        np.uint64,
    )
    line_ends = np.searchsorted(starts, np.flatnonzero(char_codes == ord("\n")))
    return Words(
        starts, ends, hashes, np.searchsorted(starts, bounds), np.union1d(0, line_ends)
    )
