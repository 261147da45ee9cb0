"""Test source mixing by fair queueing against iteratively computed reference targets."""

from collections import Counter
from itertools import cycle

import pytest

from tests.llm.support import (
    assert_no_python_udfs,
    create_df,
    random_text,
    with_conflicting_columns,
)
from wardline.llm.mixing import MixConfig, mix_sources, plan_mix

DOCS_SCHEMA = "doc_id long, source string, text string"


def reference_targets(source_sizes: dict[str | None, int]) -> dict[str | None, float]:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, cycle([5, 2, 1]))), {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(capped.values())
        uncapped = {
            source: weights[source] for source in sources if source not in capped
        }
        allocations = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped
            if allocations[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return allocations | capped
        capped |= newly_capped


def test_sources_meet_targets_regardless_of_partitioning(
    spark, rng, configure, intermediate
):
    sources = [
        "b",
        "b",
        "b",
        "b",
        "B",
        "é",
        "😀",
        "\uffff",
        "",
        None,
        None,
        "a10",
        "a9",
        "a9",
    ]
    rows = [
        (doc_id, rng.choice(sources), random_text(rng, rng.randint(1, 30)))
        for doc_id in range(1500)
    ]
    rows += [
        rows[0],
        (None, "b", "a\x0bb\xa0c"),
        (1, "b", "twin"),
        (-1, "0", None),
        (-2, "b", ""),
    ]
    docs_df = create_df(spark, rows, DOCS_SCHEMA)
    plan_df = plan_mix(docs_df)
    assert_no_python_udfs([plan_df, *intermediate])
    plan_rows = sorted(plan_df.collect(), key=str)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert sorted(plan_mix(docs_df.repartition(5)).collect(), key=str) == plan_rows

    source_sizes, sampled_sizes = Counter(), Counter()
    for _, source, text in rows:
        source_sizes[source] += len((text or "").encode().split())
    targets = reference_targets(source_sizes)
    assert len(plan_rows) == len(rows) and {row.repeats for row in plan_rows} == {
        0,
        1,
        2,
    }
    for row in plan_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        sampled_sizes[row.source] += row.size * row.repeats
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 60 for source in source_sizes
    )
    assert 0 <= 1.5 * source_sizes.total() - sampled_sizes.total() <= 60


def test_each_output_window_matches_source_weights(spark):
    rows = [
        (doc_id, ["x", "y", None, "left out"][doc_id % 4], "word")
        for doc_id in range(800)
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA))
    mixed_df = mix_sources(
        docs_df, MixConfig({"x": 3, "y": 1, None: 1}, budget_share=0.625)
    )
    actual = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns and len(actual) == 500
    for start in range(0, 500, 50):
        window_counts = Counter(row.source for row in actual[start : start + 50])
        assert window_counts == {"x": 30, "y": 10, None: 10}
    first_epoch = [row.doc_id for row in actual if row.source == "x"][:200]
    assert first_epoch != sorted(first_epoch) == list(range(0, 800, 4))


def test_handles_empty_input_and_rejects_empty_weights(spark):
    assert plan_mix(create_df(spark, [], DOCS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights=())
