"""Test that bucketed clustering matches brute-force pairwise comparison at much lower cost."""

from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.support import create_df, reference_components
from wardline.llm import buckets
from wardline.sources.scratch import Scratch


def collect_components(entries_df, payloads_df, predicate, **options) -> dict[int, int]:
    with Scratch(entries_df.sparkSession) as scratch:
        members = buckets.find_shared_buckets(entries_df, scratch)
        clusters = buckets.cluster_candidates(
            members, payloads_df, predicate, scratch, **options
        )
        labelled_df = buckets.with_representative(
            payloads_df.withColumn("first", col("node")), clusters, scratch
        )
        return dict(labelled_df.select("node", "leader").collect())


def test_finds_all_sparse_edges_in_large_buckets(spark, rng):
    values = {node: rng.randrange(1500) for node in range(400)}
    buckets_by_node = {
        node: {rng.randrange(3), 3 + rng.randrange(120)} for node in values
    }
    edges = [
        (a, b)
        for a, b in combinations(values, 2)
        if buckets_by_node[a] & buckets_by_node[b] and abs(values[a] - values[b]) <= 9
    ]
    entries = [(bucket, node) for node in values for bucket in buckets_by_node[node]]
    actual = collect_components(
        create_df(spark, entries, "bucket long, node long"),
        create_df(spark, list(values.items()), "node long, payload long"),
        lambda a, b: F.abs(a - b) <= 9,
        side=16,
    )
    assert actual == reference_components(values, edges)


def test_large_bucket_avoids_all_pairs_comparison_when_pivot_is_an_outlier(spark):
    """A brute-force comparison would evaluate 1.8 billion pairs."""
    nodes_df = spark.range(60_000).toDF("node")
    payloads_df = nodes_df.withColumn("payload", col("node") > 0)
    actual = collect_components(
        nodes_df.withColumn("bucket", lit(1)), payloads_df, lambda a, b: a & b
    )
    assert actual.pop(0) == 0 and set(actual.values()) == {1}


def test_preserves_edges_that_pass_prefilter(spark, rng):
    values = {node: rng.randrange(600) for node in range(150)}
    entries_df = create_df(
        spark, [(node % 2, node) for node in values], "bucket long, node long"
    )
    payloads_df = create_df(spark, list(values.items()), "node long, payload long")
    prefilter = buckets.Prefilter(payloads_df, lambda a, b: F.abs(a - b) <= 6)
    actual = collect_components(
        entries_df,
        payloads_df,
        lambda a, b: F.abs(a - b) <= 3,
        side=16,
        screen=prefilter,
    )
    pairs = [(a, b) for a, b in combinations(values, 2) if a % 2 == b % 2]
    edges = [(a, b) for a, b in pairs if abs(values[a] - values[b]) <= 3]
    assert actual == reference_components(values, edges)


def test_emits_no_false_positives_or_duplicate_edges_across_buckets(spark, monkeypatch):
    emitted_edges = []
    original_bridges = buckets._bridges

    def spy_bridges(*args):
        edges_df = original_bridges(*args)
        emitted_edges.extend(frozenset([row.a, row.b]) for row in edges_df.collect())
        return edges_df

    monkeypatch.setattr(buckets, "_bridges", spy_bridges)
    nodes = range(200)
    entries = [
        (bucket, node) for node in nodes for bucket in range(7) if bucket != node % 7
    ]
    entries_df = create_df(spark, entries, "bucket long, node long")
    payloads_df = create_df(
        spark, [(node, node // 2) for node in nodes], "node long, payload long"
    )
    prefilter = buckets.Prefilter(payloads_df, lambda a, b: a + b >= 0)
    actual = collect_components(
        entries_df, payloads_df, lambda a, b: a == b, side=16, screen=prefilter
    )
    assert actual == {node: node - node % 2 for node in nodes}
    assert 50 < len(emitted_edges) == len(set(emitted_edges)) <= 100


def test_non_matching_pivot_pairs_are_not_materialised(spark, monkeypatch):
    materialised_pairs = []
    original_keep = Scratch.keep

    def spy_keep(scratch, df):
        materialised_df = original_keep(scratch, df)
        if materialised_df.columns == ["a", "b"]:
            materialised_pairs.extend(materialised_df.collect())
        return materialised_df

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    nodes = range(400)
    entries_df = create_df(
        spark, [(0, node) for node in nodes], "bucket long, node long"
    )
    payloads_df = create_df(
        spark, [(node, node // 2) for node in nodes], "node long, payload long"
    )
    prefilter = buckets.Prefilter(payloads_df, lambda a, b: a == b)
    actual = collect_components(
        entries_df, payloads_df, prefilter.check, screen=prefilter
    )
    assert actual == {node: node - node % 2 for node in nodes}
    assert materialised_pairs and all(a // 2 == b // 2 for a, b in materialised_pairs)
