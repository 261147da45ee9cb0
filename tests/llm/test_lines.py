"""Test fuzzy line deduplication against brute-force pairwise comparison."""

from collections import defaultdict
from itertools import combinations, product

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, raise_error, when

from tests.llm import support
from tests.llm.support import create_documents_df, random_text, replace_random_words
from wardline.llm.lines import (
    LineSimilarityConfig,
    _find_candidates,
    _is_near_duplicate,
    _build_payloads,
    _extract_phrases,
    _minhash_signatures,
    deduplicate_lines,
)
from wardline.sources.scratch import Scratch


def normalised(line: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower()))


def edit_distance(a: str, b: str) -> int:
    """Compute Levenshtein distance with Myers' algorithm, storing a DP column as two bit vectors."""
    position_masks = defaultdict(int)
    for index, character in enumerate(a):
        position_masks[character] |= 1 << index
    full_mask = (1 << len(a)) - 1
    vert_pos, vert_neg = full_mask, 0
    for character in b:
        match_mask = position_masks[character]
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(b) + vert_pos.bit_count() - vert_neg.bit_count()


def is_near_duplicate(a: str, b: str) -> bool:
    max_edits = max(len(a), len(b)) // 5
    return abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits


def reference_line_dedup(texts: list[str]) -> list[str]:
    normalised_lines = {
        normalised(line) for text in texts for line in text.split("\n")
    } - {""}
    edges = [
        (a, b) for a, b in combinations(normalised_lines, 2) if is_near_duplicate(a, b)
    ]
    assert len(edges) > 50
    components = support.reference_components(normalised_lines, edges)
    seen = set()
    results = []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            component = components.get(normalised(line))
            if component is None or component not in seen:
                retained_lines.append(line)
            seen.add(component)
        results.append("\n".join(retained_lines))
    return results


def add_typos(rng, line: str, num_typos: int) -> str:
    characters = list(line)
    for index in rng.sample(range(len(line)), num_typos):
        characters[index] = rng.choice(["", "7", f"{line[index]}7"])
    return "".join(characters)


def test_recall_against_exact_edit_similarity(spark, rng):
    mutations = [
        lambda line: add_typos(rng, line, 1),
        lambda line: add_typos(rng, line, len(line) // 20 + 1),
        lambda line: replace_random_words(rng, line, len(line.split()) // 8 + 1),
    ]
    texts, duplicate_ids = [], defaultdict(list)
    for word_range, mutate in product([(2, 4), (5, 12), (13, 31), (32, 80)], mutations):
        while len(duplicate_ids[word_range, mutate]) < 50:
            line = random_text(
                rng, rng.randint(*word_range), rng.choice(["aa", "bb", "cc"])
            )
            variant = mutate(line)
            if is_near_duplicate(normalised(line), normalised(variant)):
                texts += [line, variant]
                duplicate_ids[word_range, mutate].append(len(texts) - 1)
    deduplicated = dict(
        deduplicate_lines(create_documents_df(spark, enumerate(texts))).collect()
    )
    recalls = [
        sum(not deduplicated[doc_id] for doc_id in doc_ids) / len(doc_ids)
        for doc_ids in duplicate_ids.values()
    ]
    assert min(recalls) >= 0.9


def test_deduplication_matches_brute_force(spark, rng, intermediate):
    lines = [
        random_text(rng, rng.randint(3, 70), rng.choice(["aa", "bb"]))
        for _ in range(40)
    ]
    lines += [random_text(rng, 60), random_text(rng, 40) + " " + "z" * 200]
    for _ in range(200):
        lines.append(
            replace_random_words(rng, rng.choice([*lines[40:42], rng.choice(lines)]))
        )
    lines += [" ".join(sorted(line.split())) for line in lines[:10]]
    lines += [f"  {line.upper()}!\r" for line in lines[10:20]] + ["", "---"] * 5
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 5)]

    result_df = deduplicate_lines(create_documents_df(spark, enumerate(texts)))
    assert [row.text for row in sorted(result_df.collect())] == reference_line_dedup(
        texts
    )
    support.assert_no_python_udfs([result_df, *intermediate])


def test_handles_edge_case_rows(spark):
    long_line = " ".join(f"w{index}" for index in range(70_000))
    repeated_lines = "\n".join(["again"] * 20_000)
    cases = [
        (1, "one\n\ntwo\none", "one\n\ntwo", 1),
        (1, "one\n\ntwo\none", "one\n\ntwo", 1),
        (2, None, None, 0),
        (3, "", "", 0),
        (3, "Two.", "", 1),
        (4, long_line, long_line, 0),
        (5, f"{long_line}\n{repeated_lines}", "again", 20_000),
        (None, "again\nlast", "last", 1),
    ]
    docs_df = support.with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    result_df = deduplicate_lines(docs_df, count_as="lost")
    assert result_df.columns == [*docs_df.columns, "lost"]
    actual = [(row.doc_id, row.text, row.lost) for row in result_df.collect()]
    assert sorted(actual, key=str) == sorted(
        [(case[0], *case[2:]) for case in cases], key=str
    )


def test_removes_very_long_near_duplicates(spark, rng):
    line = random_text(rng, 150_000)
    docs_df = create_documents_df(
        spark, [(1, line), (2, replace_random_words(rng, line, edits=20))]
    )
    assert sorted(deduplicate_lines(docs_df).collect()) == [(1, line), (2, "")]


def test_word_insertions_and_deletions_count_as_edits(spark, rng):
    texts = []
    for _ in range(60):
        words = support.random_words(rng, rng.randint(40, 60))
        index = rng.randrange(len(words))
        shorter = words[:index] + words[index + 1 :]
        longer = [*words, *support.random_words(rng, 1)]
        texts += map(" ".join, (words, shorter, longer))
    result_df = deduplicate_lines(create_documents_df(spark, enumerate(texts)))
    assert [row.text for row in sorted(result_df.collect())] == reference_line_dedup(
        texts
    )


def test_handles_empty_input(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).collect() == []


def test_signatures_avoid_shuffle_and_collide_at_half_ngram_overlap(spark, rng, capsys):
    def random_cjk_text(length: int) -> str:
        return "".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(length))

    texts = []
    for prefix_length, suffix_length in [(18, 6), (44, 18), (68, 28), (400, 190)] * 200:
        prefix = random_cjk_text(prefix_length)
        texts += [
            prefix + random_cjk_text(suffix_length),
            prefix + random_cjk_text(suffix_length),
        ]
    lines_df = support.create_df(
        spark, list(enumerate(texts)), "node long, text string"
    )
    signatures_df = _minhash_signatures(lines_df, LineSimilarityConfig())
    signatures_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    bands = {row.node: set(enumerate(row.bands)) for row in signatures_df.collect()}
    collisions = [
        bool(bands[node] & bands[node + 1]) for node in range(0, len(texts), 2)
    ]
    assert min(sum(collisions[size_index::4]) for size_index in range(4)) >= 190


def test_candidate_search_does_not_broadcast_bucket_filter(spark, rng, monkeypatch):
    monkeypatch.setattr("wardline.llm.buckets.probably_among", None)
    line = random_text(rng, 40)
    texts = [line, replace_random_words(rng, line), random_text(rng, 40)]
    lines_df = support.create_df(
        spark, list(enumerate(texts)), "node long, text string"
    )
    with Scratch(spark) as scratch:
        members_df, _ = _find_candidates(lines_df, LineSimilarityConfig(), scratch)
        assert {row.node for row in members_df.collect()} == {0, 1}


def evaluate_pairs(
    spark, pairs: list[tuple[str, str]], config: LineSimilarityConfig
) -> list[bool]:
    def build_side_payloads(side: int):
        texts = [(node, pair[side]) for node, pair in enumerate(pairs)]
        return _build_payloads(
            support.create_df(spark, texts, "node long, text string")
        )

    pairs_df = (
        build_side_payloads(0)
        .toDF("node", "a")
        .join(build_side_payloads(1).toDF("node", "b"), "node")
    )
    result_df = pairs_df.select("node", _is_near_duplicate(config, col("a"), col("b")))
    return [is_match for _, is_match in sorted(result_df.collect())]


@pytest.mark.parametrize("percent", [20, 80, 95, 100])
def test_edit_distance_bounds_do_not_change_match_results(spark, rng, percent):
    # Synthetic lines, deliberately corrupted to fall on both sides of each threshold.
    pairs = []
    for _ in range(400):
        line = random_text(rng, rng.choice([4, 12, 30, 90, 350]), "bb").replace(
            "ç", "𐐨"
        )
        prefix, suffix = (
            random_text(rng, rng.randrange(len(line) // 40 + 1)) for _ in range(2)
        )
        variant = normalised(
            f"{prefix} {add_typos(rng, line, rng.randrange(len(line) // 5))} {suffix}"
        )
        pairs.append(tuple(rng.sample([line, variant], 2)))
    pairs += [(line, line), ("a" * 300, "b" * 300)]
    expected = [
        100 * edit_distance(a, b) <= (100 - percent) * max(len(a), len(b))
        for a, b in pairs
    ]
    assert set(expected) == {True, False}
    assert evaluate_pairs(spark, pairs, LineSimilarityConfig(percent / 100)) == expected


def test_shared_quotations_and_shifted_words_skip_full_line_comparison(
    spark, rng, monkeypatch
):
    original_call_function = call_function

    def call_with_length_guard(name, text, *args):
        guarded_text = when(F.length(text) < 600, text).otherwise(
            raise_error("a whole line")
        )
        return original_call_function(name, guarded_text, *args)

    monkeypatch.setattr(F, "call_function", call_with_length_guard)
    line = random_text(rng, 200)
    quotation = random_text(rng, 100)
    left_text, right_text = (
        random_text(rng, 100, language)[:500] for language in ("aa", "cc")
    )
    pairs = [
        (f"{quotation} {left_text}", f"{quotation} {right_text}"),
        (f"{left_text} {quotation}", f"{right_text} {quotation}"),
        # A near-duplicate with synthetic typos.
        (line, f"{random_text(rng, 1)} {add_typos(rng, line, 70)}"),
    ]
    assert evaluate_pairs(spark, pairs, LineSimilarityConfig()) == [False, False, True]


def refuse(*arguments):
    return raise_error("a needless comparison").cast("boolean")


def test_prefix_suffix_check_rejects_unrelated_lines_of_any_length(
    spark, rng, monkeypatch
):
    monkeypatch.setattr("wardline.llm.lines._within", refuse)
    monkeypatch.setattr("wardline.llm.lines._sections_within", refuse)
    lengths = [40, 64, 100, 250, 800] * 40
    pairs = [
        (random_text(rng, length)[:length], random_text(rng, length)[:length])
        for length in lengths
    ]
    assert not any(is_near_duplicate(a, b) for a, b in pairs)
    assert evaluate_pairs(spark, pairs, LineSimilarityConfig()) == [False] * len(pairs)


def test_lines_edited_at_both_ends_match_up_to_max_edit_distance(spark, rng):
    # Synthetic lines, deliberately corrupted by prepending characters and truncating the end.
    pairs = []
    for length in [1, 4, 5, 10, 15, 30, 64, 65, 100, 400]:
        line = random_text(rng, length)[:length]
        for insertions, deletions in product(
            {0, 1, length // 10, length // 5, length // 5 + 1}, repeat=2
        ):
            variant = "7" * insertions + line[: length - deletions]
            pairs += (
                [(line, variant), (variant, line), (line[::-1], variant[::-1])]
                if variant
                else []
            )
    expected = [is_near_duplicate(a, b) for a, b in pairs]
    assert set(expected) == {True, False}
    assert evaluate_pairs(spark, pairs, LineSimilarityConfig()) == expected


def test_long_near_duplicates_match_without_prefix_suffix_check(
    spark, rng, monkeypatch
):
    monkeypatch.setattr("wardline.llm.lines._an_end_differs", refuse)
    line = random_text(rng, 2000)
    assert evaluate_pairs(
        spark, [(f"1 {line} 2", f"3 {line} 4")], LineSimilarityConfig()
    ) == [True]


def test_similarity_predicate_is_pushed_into_join(spark, capsys):
    with Scratch(spark) as scratch:
        lines_df = scratch.keep(
            _build_payloads(
                support.create_df(spark, [(1, "a")], "node long, text string")
            )
        )
        pairs_df = lines_df.toDF("node", "a").join(lines_df.toDF("node", "b"), "node")
        pairs_df.filter(
            _is_near_duplicate(LineSimilarityConfig(), col("a"), col("b"))
        ).explain()
    (plan_node,) = [
        plan_node
        for plan_node in capsys.readouterr().out.split("\n")
        if "levenshtein" in plan_node
    ]
    assert "Join" in plan_node


def test_phrase_normalisation_matches_word_normalisation(spark, rng):
    # Synthetic lines: every five-character sequence of a few letters, digits, marks and separators.
    edge_cases = [
        "".join(characters) for characters in product("a É𐐀7\u0301,😀", repeat=5)
    ]
    texts = [random_text(rng, 100_000), "", "a    b\t c\u00a0d \r", *edge_cases]
    phrases_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", _extract_phrases(col("text"))
    )
    actual = [phrases for _, phrases in sorted(phrases_df.collect())]
    assert [" ".join(phrases) for phrases in actual] == list(map(normalised, texts))
    assert len(actual[0]) == 1
