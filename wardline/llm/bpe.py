"""Encode texts as byte-level BPE tokens and decode them, with the tokenizers library.

The library works on characters, so each byte is mapped to a printable character. Decoding reverses
this mapping. A character may span several tokens, so token bytes are concatenated before they are
decoded as UTF-8.

Most words in a batch are repeats. Words are dictionary-encoded with Arrow, only the distinct ones
are tokenised, and their token ids are mapped back to the original positions.
"""

import base64
import codecs
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from wardline.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    iter_slices,
)
from wardline.llm.documents import pack_columns, unpack_columns, sanitize_text

# Byte-level vocabularies map these bytes to themselves, and the rest to code points 256 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_CHARACTER = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

# Bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Words are deduplicated within each slice and passed to the tokenizer in small chunks.
_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 512

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer without special tokens, with an id-to-bytes lookup table.

    The library's byte-level pre-tokenizer first splits texts into contractions, runs of letters,
    digits or other symbols (each with one leading space) and whitespace.
    """

    tokenizer: Tokenizer
    token_bytes: pa.Array

    @classmethod
    def from_ranks(cls, path: str | Path) -> Self:
        """Load a file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {
            _to_characters(base64.b64decode(token)): int(rank) for token, rank in lines
        }
        # Rank-based BPE merges any adjacent pair that forms a token, so each such split is a merge.
        merges = [
            (token[:split], token[split:])
            for token in sorted(ranks, key=ranks.get)
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        return cls._of(models.BPE(ranks, merges, ignore_merges=True))

    @classmethod
    def from_json(cls, path: str | Path) -> Self:
        """Load the vocabulary and merges from a byte-level ``tokenizers`` JSON file."""
        model = json.loads(Path(path).read_bytes())["model"]
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        return cls._of(models.BPE(model["vocab"], merges))

    @classmethod
    def _of(cls, model: models.BPE) -> Self:
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        tokens = {
            token_id: _to_bytes(token)
            for token, token_id in tokenizer.get_vocab().items()
        }
        token_bytes = [
            tokens.get(token_id, _REPLACEMENT) for token_id in range(max(tokens) + 2)
        ]
        return cls(tokenizer, pa.array(token_bytes, pa.binary()))

    def encode(self, docs: DataFrame, offsets: bool = False) -> DataFrame:
        """Replace the ``text`` column with its token ``ids``. Null text is treated as empty.

        If ``offsets`` is set, ``starts`` and ``ends`` give each token's code point range, so tokens
        that split a character overlap. Output columns overwrite existing columns of the same name.
        """

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = self._ids(texts)
            return [ids, *self._offsets(texts, ids)] if offsets else [ids]

        output_cols = ["ids", "starts", "ends"] if offsets else ["ids"]
        return _map_text_batches(
            docs, encode_batch, dict.fromkeys(output_cols, "array<int>")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Like :meth:`encode`, but also add the bytes ``decoded`` from the ids in the same pass."""

        def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
            ids = self._ids(texts)
            return [ids, self._bytes(ids)]

        return _map_text_batches(
            docs, round_trip_batch, {"ids": "array<int>", "decoded": "binary"}
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids into a struct of raw ``bytes``, ``text`` and ``pending`` bytes.

        If a sequence ends mid-character, the incomplete bytes are returned in ``pending``, to be
        prepended to the next sequence's bytes. Other invalid bytes and null or unknown ids decode
        to U+FFFD. A null sequence is treated as empty.
        """

        @arrow_udf("bytes binary, text string, pending binary")
        def decode_batch(sequences: pa.Array) -> pa.Array:
            raw_bytes = self._bytes(sequences)
            texts, pending = [], []
            for data in raw_bytes.to_pylist():
                text, consumed = codecs.utf_8_decode(data, "replace", False)
                texts.append(text)
                pending.append(data[consumed:])
            columns = [
                raw_bytes,
                pa.array(texts, pa.string()),
                pa.array(pending, pa.binary()),
            ]
            return pa.StructArray.from_arrays(columns, ["bytes", "text", "pending"])

        return decode_batch(coalesce(ids, array()))

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = _split_before_spaces(texts)
        encoded = words.dictionary_encode()
        ids_per_word = self._word_ids(encoded.dictionary).take(encoded.indices)
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[word_offsets]
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        parts = [np.empty(0, np.int32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            parts.append(
                np.array(
                    self.tokenizer.encode(chunk, is_pretokenized=True).ids, np.int32
                )
            )
        ids = np.concatenate(parts)
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return to_list_array(ids, np.searchsorted(self._byte_bounds(ids), word_offsets))

    def _byte_bounds(self, ids: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(pc.binary_length(self.token_bytes).to_numpy()[ids])

    def _offsets(self, texts: pa.Array, ids: pa.ListArray) -> list[pa.ListArray]:
        data, text_offsets = _to_utf8_buffer(texts)
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        id_offsets = ids.offsets.to_numpy()
        token_offsets = self._byte_bounds(ids.values.to_numpy())
        base = char_offsets[text_offsets[segment_ids(id_offsets)]]
        starts = char_offsets[token_offsets[:-1] + 1] - 1
        ends = char_offsets[token_offsets[1:]]
        return [
            to_list_array((pos - base).astype(np.int32), id_offsets)
            for pos in (starts, ends)
        ]

    def _bytes(self, sequences: pa.Array) -> pa.Array:
        unknown_id = len(self.token_bytes) - 1
        ids = sequences.flatten().fill_null(-1).to_numpy()
        tokens = self.token_bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        token_lists = to_list_array(
            tokens, lengths_to_offsets(sequences.value_lengths().to_numpy())
        )
        return pc.binary_join(token_lists, pa.scalar(b""))


def _to_characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _to_bytes(token: str) -> bytes:
    return token.translate(_CHARACTER_TO_BYTE).encode("latin-1")


def _to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = b"".join(texts.cast(pa.large_binary()).to_pylist())
    return np.frombuffer(data, np.uint8), lengths_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it with each text's offsets into it.

    Splitting before a space followed by non-whitespace is safe, as no token crosses that boundary.
    """
    data, text_offsets = _to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    splits = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return words, np.searchsorted(splits, text_offsets)


def _map_text_batches(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], list[pa.Array]],
    output_types: dict[str, str],
) -> DataFrame:
    """Apply ``batch_fn`` to the texts, yielding one slice at a time because the output is large."""
    packed = pack_columns(docs, sanitize_text().alias("text"))
    packed = packed.withColumn("row", col("row").withField("text", lit(False)))
    fields = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in output_types.items())
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                columns = [batch["row"][row_slice], *batch_fn(batch["text"][row_slice])]
                yield pa.record_batch(columns, ["row", *output_types])

    result = packed.mapInArrow(
        process_partition, StructType([packed.schema["row"], *fields])
    )
    return unpack_columns(result, **{name: col(name) for name in output_types}).drop(
        "text"
    )
