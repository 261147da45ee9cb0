"""Test Kneser-Ney models against a recursive reference, and language identification on unseen text."""

import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import sample_folder
from wardline.llm import kneser_ney, queries
from wardline.llm.language import fit_language_identifier
from wardline.sources.scratch import Scratch

LABELLED_SCHEMA = "text string, lang string"


def ngrams(text: str) -> list[str]:
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def probability(ngram: str, counts: Counter) -> float:
    if not ngram:
        return 1 / 65535
    lower_order_prob = probability(ngram[1:], Counter(seen[1:] for seen in counts))
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def fit_model(spark, texts: list[str]) -> kneser_ney.CharacterModel:
    training_df = create_df(
        spark, [(0, text) for text in texts], "model int, text string"
    )
    with Scratch(spark) as scratch:
        return kneser_ney.estimate_models(
            kneser_ney.count_ngrams(training_df), 1, scratch
        )[0]


def test_cross_entropy_matches_recursive_reference(spark, rng):
    training = [random_text(rng, 40, "bb") for _ in range(6)] + ["", "12, Éau!"]
    counts = Counter(ngram for text in training for ngram in ngrams(text))
    texts = [random_text(rng, 12, "bb"), "Unseen, 漢字 7 times", "é"]
    actual, _ = kneser_ney.cross_entropies(
        pa.array(texts), [fit_model(spark, training)]
    )
    expected = [
        -np.mean([np.log2(probability(ngram, counts)) for ngram in ngrams(text)])
        for text in texts
    ]
    assert actual[:, 0] == pytest.approx(expected)


def test_model_retains_all_ngrams_and_sums_to_one_with_many_languages(spark, rng):
    # Synthetic random letters give one language many rare n-grams.
    text = "".join(rng.choices(string.ascii_lowercase, k=20_000))
    training = [(text, "a"), *[("word", f"b{index}") for index in range(199)]]
    model = fit_language_identifier(create_df(spark, training, LABELLED_SCHEMA)).models[
        0
    ]
    seen = {
        ngram[start:] for ngram in ngrams(text) for start in range(kneser_ney.ORDER)
    }
    assert len(model.shares.hashes) == len(seen)
    for ngram in kneser_ney.ngram_hashes(pa.array([text[:20]]))[0]:
        continuations = ngram >> 16 << 16 | np.arange(1, 65536, dtype=np.uint64)
        assert np.exp2(-model.bits(continuations)).sum() == pytest.approx(1)


def test_accepts_known_languages_and_rejects_others(spark, rng):
    training = [
        (random_text(rng, 80, lang), lang) for lang in ("aa", "bb") for _ in range(80)
    ]
    training += [
        (None, "aa"),
        ("123", "digits"),
        (random_text(rng, 80, "cc"), None),
        training[0],
    ]
    identifier = fit_language_identifier(create_df(spark, training, LABELLED_SCHEMA))
    assert identifier.languages == ["aa", "bb"]

    unseen = [
        (random_text(rng, size, lang), lang)
        for lang in SYLLABLES
        for size in (15, 300, 200_000)
    ]
    unseen += [(text, "und") for text in (None, "", "12 + 3 = 15 😀")]
    docs_df = with_conflicting_columns(create_df(spark, unseen, LABELLED_SCHEMA))
    for row in identifier.identify(docs_df).collect():
        assert row.rejected == (row.lang in ("cc", "und"))
        assert row.lang_pred == row.lang or row.lang == "cc"
        assert row.score == 0 if row.lang == "und" else 0.5 <= row.score <= 1
    accepted_df = identifier.drop_rejected(docs_df)
    assert accepted_df.columns == docs_df.columns and accepted_df.count() == 6


def test_identifies_held_out_sample_documents(spark):
    data_dir = sample_folder("sf0.01")
    predictions_df = queries.language_predictions(spark, data_dir).filter("held_out")
    rows = predictions_df.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    assert np.mean([row.rejected for row in rows]) < 0.03


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    identifier = fit_language_identifier(create_df(spark, [], LABELLED_SCHEMA))
    actual = identifier.identify(
        create_documents_df(spark, [(1, "words"), (2, "42")])
    ).collect()
    assert [(row.lang_pred, row.rejected) for row in actual] == [
        ("und", False),
        ("und", True),
    ]
    assert identifier.identify(create_documents_df(spark, [])).collect() == []
