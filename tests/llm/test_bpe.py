"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import base64
import hashlib
import os
from pathlib import Path

import pytest
import tiktoken

from tests.llm.support import (
    create_documents_df,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import sample_folder
from wardline.llm import queries
from wardline.llm.bpe import ByteBpe

# The pre-tokenization regex that the BPE rank files were built for.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_STRINGS = [
    *"    \n\t\r\x00\x1c\x85\xa0\u1680\u2003\u3000aaé漢😀Ж1٣'.—",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def vocabulary(filename: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


def load_tiktoken_encoding(
    filename: str = "byte_bpe_multi_50k.tiktoken",
) -> tiktoken.Encoding:
    lines = map(bytes.split, vocabulary(filename).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        filename, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return queries.load_multilingual_bpe()


@pytest.fixture
def texts(rng) -> list[str | None]:
    mixed = [
        "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(14)))
        for _ in range(4000)
    ]
    runs = [
        character * length for character in "a=. 0é" for length in (*range(1, 40), 3000)
    ]
    return [None, "", *mixed, *runs, random_text(rng, 20_000, "cc")]


def test_token_ids_match_tiktoken_and_round_trip(spark, bpe, texts):
    docs_df = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    result_df = bpe.round_trip(docs_df)
    reference = load_tiktoken_encoding()
    assert set(result_df.columns) == {*docs_df.columns, "ids", "decoded"} - {"text"}
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.ids, row.decoded) == (
            reference.encode_ordinary(text),
            text.encode(),
        )


def test_json_tokenizer_matches_reference_ids_and_offsets(spark, texts):
    bpe = ByteBpe.from_json(vocabulary("byte_bpe_50k.json"))
    reference = load_tiktoken_encoding("byte_bpe_50k.tiktoken")
    for row in bpe.encode(
        create_documents_df(spark, enumerate(texts)), offsets=True
    ).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text)
        assert (
            list(zip(row.starts, row.ends, strict=True))
            == bpe.tokenizer.encode(text).offsets
        )


def test_decode_buffers_incomplete_utf8_sequences(spark, bpe):
    utf8_bytes = "a𝄞".encode()
    ids = [
        load_tiktoken_encoding().encode_single_token(bytes([byte]))
        for byte in utf8_bytes
    ]
    sequences = [ids, ids[:3], ids[3:], None, [None, -1, 10**6]]
    decoded_df = create_df(
        spark, [(seq,) for seq in sequences], "ids array<int>"
    ).select(bpe.decode("ids"))
    assert [decoded for (decoded,) in decoded_df.collect()] == [
        (utf8_bytes, "a𝄞", b""),
        (utf8_bytes[:3], "a", utf8_bytes[1:3]),
        (utf8_bytes[3:], "\ufffd" * 2, b""),
        (b"", "", b""),
        ("\ufffd".encode() * 3, "\ufffd" * 3, b""),
    ]


def test_round_trip_checksums_match_on_sample_data(spark):
    data_dir = sample_folder("sf0.001")
    reference = load_tiktoken_encoding()
    docs_df = queries.read_table(spark, data_dir, "documents")
    for row in (
        queries.token_round_trip(spark, data_dir)
        .join(docs_df, "doc_id", "right")
        .collect()
    ):
        ids = reference.encode_ordinary(row.text)
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_handles_empty_input_and_all_null_texts(spark, bpe):
    assert bpe.encode(create_documents_df(spark, [])).collect() == []
    encoded_df = bpe.encode(
        create_documents_df(spark, [(None, None)] * 2), offsets=True
    )
    assert encoded_df.collect() == [(None, [], [], [])] * 2
