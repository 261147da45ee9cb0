"""Test SimHash grouping against a brute-force pairwise comparison."""

from itertools import combinations

import pytest
import xxhash

from tests.llm import support
from tests.llm.support import (
    create_documents_df,
    create_df,
    reference_components,
    random_text,
    replace_random_words,
    signed,
)
from wardline.llm import simhash


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    return support.majority_bits(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 7])
def test_fingerprints_within_hamming_distance_share_a_variant(rng, distance):
    masks = simhash.variant_masks(distance)
    for _ in range(1000):
        difference = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(difference & mask == 0 for mask in masks)


def test_groups_match_brute_force_reference(spark, rng):
    fingerprints = [rng.getrandbits(64) for _ in range(20)] + [
        rng.getrandbits(18) for _ in range(300)
    ]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(0, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    doc_ids = range(len(fingerprints))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() < 4
    ]
    fingerprints_df = create_df(
        spark,
        list(enumerate(map(signed, fingerprints))),
        "document long, fingerprint long",
    )
    actual = (
        simhash.group_fingerprints(fingerprints_df)
        .select("document", "leader")
        .collect()
    )
    assert dict(actual) == reference_components(doc_ids, edges)


@pytest.fixture
def odd_rows(rng) -> list[tuple[int | None, str | None, int]]:
    """Return edge cases as (document ID, text, expected component) tuples."""
    long_text = random_text(rng, 20_000, "cc")
    return [
        (1, None, 1),
        (2, "", 1),
        (3, " \t\x0b\x0c\r\n", 1),
        (4, "One", 4),
        (4, "One", 4),
        (5, "one TWO", 5),
        (6, "É\xa0b c d", 6),
        (7, "é\xa0b c d", 7),
        (8, long_text, 8),
        (9, replace_random_words(rng, long_text), 8),
        (None, "ONE\ntwo", 5),
    ]


def test_fingerprints_and_groups_for_edge_cases(spark, odd_rows):
    groups_df = simhash.near_duplicate_groups(
        create_documents_df(spark, [row[:2] for row in odd_rows])
    )
    expected = [
        (doc_id, signed(reference_simhash(text)), group_id, doc_id == group_id)
        for doc_id, text, group_id in odd_rows
    ]
    assert sorted(map(tuple, groups_df.collect()), key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_row_per_group(spark, odd_rows):
    docs_df = support.with_conflicting_columns(
        create_documents_df(spark, [row[:2] for row in odd_rows])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 4, 5, 6, 7, 8]


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).collect() == []
