"""Test paragraph and passage deduplication against brute-force pairwise comparison."""

from itertools import combinations

import pytest

from tests.llm.support import (
    create_documents_df,
    reference_components,
    random_text,
    replace_random_words,
    with_conflicting_columns,
)
from wardline.llm.passages import PassageMatchConfig, deduplicate_passages
from wardline.llm.queries import passage_dedup


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def test_banding_maximises_rows_per_band_within_recall_target():
    num_bands, rows_per_band = PassageMatchConfig().banding()
    assert (
        (1 - 0.8**rows_per_band) ** num_bands
        <= 0.001
        < (1 - 0.8 ** (rows_per_band + 1)) ** (128 // (rows_per_band + 1))
    )
    with pytest.raises(ValueError, match="more hashes"):
        PassageMatchConfig(max_hashes=2).banding()


def test_paragraph_clusters_match_brute_force(spark, rng):
    texts = [random_text(rng, rng.randint(40, 160)) for _ in range(30)]
    for _ in range(220):
        texts.append(
            replace_random_words(
                rng, rng.choice([texts[0], rng.choice(texts)]), rng.randint(0, 3)
            )
        )
    shingle_sets = [shingles(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = reference_components(range(len(texts)), edges)

    paragraph_only_config = PassageMatchConfig(sure_words=1000)
    result_df = deduplicate_passages(
        create_documents_df(spark, enumerate(texts)), paragraph_only_config
    )
    kept_doc_ids = {
        row.doc_id: [span.kept_doc_id for span in row.removed]
        for row in result_df.collect()
    }
    assert kept_doc_ids == {
        doc_id: [] if components[doc_id] == doc_id else [components[doc_id]]
        for doc_id in components
    }


def test_removes_duplicate_passages_and_preserves_edge_case_rows(spark, rng):
    passage = random_text(rng, 50, "bb")
    short_text = random_text(rng, 31)
    long_text = random_text(rng, 60_000, "cc")
    passage_docs = [
        f"{random_text(rng, 60)} 😀{n} {passage} é{n} {random_text(rng, 70)}"
        for n in range(20)
    ]
    passage_docs[5] = passage_docs[5].replace(
        passage, passage.upper().replace(" ", "\n")
    )
    boilerplate_docs = [
        f"{random_text(rng, 80)} {n}\n{short_text}\n{n} {random_text(rng, 80)}"
        for n in range(5)
    ]
    rows = [
        *enumerate([*passage_docs, *boilerplate_docs, long_text, None, "", " \n"]),
        (0, passage_docs[0]),
        (None, long_text),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = deduplicate_passages(docs_df)
    assert result_df.columns == [
        *docs_df.columns,
        "removed_chars",
        "removed",
        "short_chars",
    ]

    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        text = dict(rows)[row.doc_id]
        if row.doc_id is None:
            assert (row.text, row.removed) == ("", [(0, len(long_text), 25, 0)])
        elif 0 < row.doc_id < len(passage_docs):
            ((start, end, kept_doc_id, kept_start),) = row.removed
            removed_text = " ".join(text[start:end].lower().split())
            assert removed_text in passage and len(removed_text.split()) >= 32
            assert kept_doc_id < row.doc_id
            assert (
                passage_docs[kept_doc_id][kept_start:].lower().split()[:32]
                == removed_text.split()[:32]
            )
            assert (row.text, row.removed_chars) == (
                text[:start] + text[end:],
                end - start,
            )
        elif text in boilerplate_docs[1:]:
            start = text.index(short_text)
            assert row.removed == [
                (
                    start,
                    start + len(short_text),
                    20,
                    boilerplate_docs[0].index(short_text),
                )
            ]
            assert row.text == text.replace(short_text, "")
            assert row.removed_chars == row.short_chars == len(short_text)
        else:
            assert (row.text, row.removed_chars, row.removed) == (text, 0, [])


def test_removes_short_duplicates_without_flagging_boilerplate(spark, rng, tmp_path):
    footer, short_text, long_text, unique_text = (
        random_text(rng, num_words) for num_words in (5, 30, 40, 60)
    )
    short_lines = "\n".join(random_text(rng, 3, "bb") for _ in range(12))
    first_doc = f"{long_text}\n{short_text}\n{footer}"
    cases = [
        (first_doc, first_doc, False, 0),
        (f"{unique_text}\n{footer}", f"{unique_text}\n", False, len(footer)),
        (f"{short_text} more\nnews", "\nnews", False, len(f"{short_text} more")),
        (f"{footer}\nnews\n{long_text}", "\nnews\n", True, len(footer)),
        (short_text, "", True, 0),
        (short_lines, short_lines, False, 0),
        (short_lines, "", True, 0),
        ("two words", "two words", False, 0),
        ("words two", "words two", False, 0),
        ("Two  words", "", True, 0),
    ]
    docs_df = create_documents_df(spark, enumerate(case[0] for case in cases))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(passage_dedup(spark, str(tmp_path)).collect())
    assert [row.text for row in actual] == [case[1] for case in cases]
    assert [(row.has_repeats, row.short_chars) for row in actual] == [
        case[2:] for case in cases
    ]


def test_handles_empty_input(spark):
    assert deduplicate_passages(create_documents_df(spark, [])).collect() == []
