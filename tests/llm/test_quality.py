"""Test text features on known values, trees against a manual traversal, and held-out accuracy."""

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import sample_folder
from wardline.llm import quality, queries
from wardline.llm.boosting import GradientBooster

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_features_are_independent_of_adjacent_rows(spark):
    text = "The the cat.\n\n42 !!\n42 !!"
    docs_df = create_documents_df(spark, enumerate(["the\n", "", text, "!! x", None]))
    rows = [
        row[0]
        for row in docs_df.coalesce(1)
        .select(quality.extract_features("text"))
        .collect()
    ]
    actual = dict(zip(quality.FEATURE_NAMES, rows[2], strict=True))
    expected = {
        "characters": 25,
        "digit_share": 4 / 26,
        "words": 7,
        "mean_word_length": 18 / 7,
        "letterless_word_share": 4 / 7,
        "capitalised_word_share": 1 / 7,
        "doubled_word_share": 1 / 7,
        "top_word_share": 2 / 7,
        "distinct_word_share": 4 / 7,
        "distinct_pair_share": 5 / 6,
        "lines": 3,
        "stopped_line_share": 1 / 3,
        "distinct_line_share": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert rows[1] == rows[4]


def test_booster_learns_interaction_and_matches_manual_traversal():
    rows = np.random.default_rng(3).normal(size=(3000, 5)).astype(np.float32)
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 3] > -0.2)
    model = GradientBooster(trees=30).fit(rows[:2000], labels[:2000].astype(float))
    probabilities = model.probabilities(rows[2000:])
    assert ((probabilities >= 0.5) == labels[2000:]).mean() > 0.97

    for row, probability in zip(rows[2000:2020], probabilities, strict=False):
        margin = model.base
        for features, thresholds, leaves in zip(*model[1:], strict=True):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_predicts_held_out_sample_labels(spark):
    data_dir = sample_folder("sf0.01")
    scored_df = queries.quality_scores(spark, data_dir).filter("held_out")
    rows = scored_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.8
        )


def test_scores_edge_cases_with_capped_training_sample(spark, rng):
    # Odd-numbered IDs contain synthetic low-quality text.
    texts = [
        random_text(rng, 60).replace(" ", "### " if doc_id % 2 else " ")
        for doc_id in range(200)
    ]
    edge_cases = [
        (300, None),
        (301, ""),
        (None, texts[0]),
        (0, texts[0]),
        (302, random_text(rng, 200_000)),
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(150)] + [
        (0, 1),
        (1, None),
        (None, 0),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), *edge_cases])
    )
    rows = quality.score_quality(
        docs_df, create_df(spark, labels, LABELS_SCHEMA), max_examples=60
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == 205 and all(
        row.predicted == (0.5 <= row.score <= 1) for row in rows
    )
    assert all((scores[doc_id] < 0.5) == doc_id % 2 for doc_id in range(200))
    assert scores[300] == scores[301] and scores[None] == scores[0]


def test_handles_empty_labels_and_documents(spark):
    empty_labels_df = create_df(spark, [], LABELS_SCHEMA)
    assert quality.score_quality(
        create_documents_df(spark, [(1, "a")]), empty_labels_df
    ).collect() == [(1, 0.5, 1)]
    assert (
        quality.score_quality(create_documents_df(spark, []), empty_labels_df).collect()
        == []
    )
