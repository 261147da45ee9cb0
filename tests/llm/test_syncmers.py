"""Test closed syncmers against a direct implementation of their definition."""

import pytest
import xxhash

from tests.llm.support import (
    assert_no_python_udfs,
    create_documents_df,
    create_df,
    random_text,
    signed,
    with_conflicting_columns,
)
from wardline.llm import syncmers


def hash_text(text: str) -> int:
    return signed(xxhash.xxh64_intdigest(text.encode("utf-32-be"), 42))


def closed_syncmers(text: str, k: int, s: int) -> list[tuple[int, int]]:
    smer_hashes = [
        hash_text(text[start : start + s]) for start in range(len(text) - s + 1)
    ]
    anchors = [
        (start, hash_text(text[start : start + k]))
        for start in range(len(text) - k + 1)
        if min(smer_hashes[start : start + k - s + 1])
        in (smer_hashes[start], smer_hashes[start + k - s])
    ]
    return anchors or [(0, hash_text(text))]


@pytest.mark.parametrize(("k", "s"), [(32, 7), (9, 4), (4, 3), (6, 3)])
def test_anchors_match_reference_closed_syncmers(spark, rng, k, s):
    long_text = random_text(rng, 4000, "bb")
    texts = [
        None,
        "",
        "a" * 90,
        "ab" * 70,
        "😀漢 \n" * 3 + random_text(rng, 30),
        long_text,
        long_text,
    ]
    texts += [
        long_text[:length] for length in (k - 1, k, k + 1, 4095 + k, 4096 + k, 4097 + k)
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    anchored_df = syncmers.with_anchors(docs_df, k, s)
    assert anchored_df.columns == [*docs_df.columns, "anchors"]
    assert_no_python_udfs([anchored_df])
    for row in anchored_df.collect():
        assert row.anchors == closed_syncmers(row.text or "", k, s)


def test_jaccard_similarity_reflects_text_overlap(spark, rng):
    first, second, third = (
        random_text(rng, 500, language) for language in ("aa", "bb", "cc")
    )
    pairs = [
        (first, first),
        (first + second, first + third),
        (first, second),
        (None, ""),
    ]
    fingerprints = [
        syncmers.compute_fingerprint(syncmers.anchors(column)) for column in "ab"
    ]
    actual = (
        create_df(spark, pairs, "a string, b string")
        .select(syncmers.jaccard_similarity(*fingerprints))
        .collect()
    )
    assert [similarity for (similarity,) in actual] == [
        1,
        pytest.approx(1 / 3, abs=0.08),
        0,
        1,
    ]


def test_alignment_locates_shared_passage_in_both_texts(spark, rng):
    passage = random_text(rng, 80)
    left_prefix = random_text(rng, 40, "bb")
    right_prefix = random_text(rng, 90, "cc")
    docs_df = create_documents_df(
        spark,
        [
            (1, left_prefix + passage),
            (2, right_prefix + passage + " end"),
            (None, passage),
        ],
    )
    pairs_df = create_df(
        spark, [(1, 2), (1, 2), (1, None), (1, 9)], "left_id long, right_id long"
    )
    (alignment,) = syncmers.align_passages(
        syncmers.with_anchors(docs_df), pairs_df
    ).collect()
    assert alignment.shift == len(right_prefix) - len(left_prefix)
    assert 0 <= alignment.first - len(left_prefix) <= 25
    assert 0 <= len(left_prefix + passage) - (alignment.last + 32) <= 25


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert syncmers.with_anchors(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="less than k"):
        syncmers.anchors("text", 5, 5)
