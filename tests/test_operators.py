"""Test the generic operators against brute-force results on deliberately skewed inputs."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, collect_list, desc, expr, spark_partition_id

from tests.support import assert_same_rows, collect_sorted
from wardline.operators import running
from wardline.operators.graph import connected_components, find_roots
from wardline.operators.keys import (
    bloom_semi_join,
    first_per_key,
    last_per_key,
    probably_among,
)
from wardline.operators.merge import upsert
from wardline.operators.sampling import stratified_sample
from wardline.operators.skew import salted_join
from wardline.sources.scratch import Scratch


def test_first_and_last_per_key_preserve_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("a", 2, "x"), ("a", 3, None), (None, 5, "y")],
        "k string, n int, v string",
    )
    assert collect_sorted(first_per_key(df, ["k"], ["n"])) == [
        (None, 5, "y"),
        ("a", 1, None),
    ]
    assert collect_sorted(last_per_key(df, ["k"], ["n"])) == [
        (None, 5, "y"),
        ("a", 3, None),
    ]


def test_upsert_overwrites_with_nulls_and_keeps_other_columns(spark):
    existing_df = spark.createDataFrame(
        [(1, "x", "kept"), (2, None, "kept"), (3, "z", "kept")],
        "k int, v string, w string",
    )
    incoming_df = spark.createDataFrame(
        [(1, None), (2, None), (4, None)], "k int, v string"
    )
    merged_df = upsert(existing_df, incoming_df, ["k"])
    assert collect_sorted(merged_df) == [
        (1, None, "kept", "updated"),
        (2, None, "kept", "unchanged"),
        (3, "z", "kept", "unchanged"),
        (4, None, None, "inserted"),
    ]
    rerun_df = upsert(merged_df.drop("action"), incoming_df, ["k"])
    assert set(collect_sorted(rerun_df, "action")) == {("unchanged",)}


def test_row_numbers_are_consecutive_across_all_range_levels(spark):
    rng = random.Random(3)
    ids = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (4, 22, 44, 63)
        for _ in range(150)
    }
    groups = {key: sorted(rng.sample(sorted(ids), 300)) for key in ("a", "b", None)}
    rows = [(key, row_id) for key, members in groups.items() for row_id in members]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "k string, id bigint")
    assert_same_rows(
        running.with_group_row_number(df, df, "position", ["k"], "id"),
        [
            (key, row_id, row_number)
            for key, members in groups.items()
            for row_number, row_id in enumerate(members, 1)
        ],
    )


def test_running_minimum_carries_across_ranges(spark):
    values = [None, None, 9, None, 7, 8, None, None, None, None, 3, 5]
    df = spark.createDataFrame(list(enumerate(values)), "n int, v int")
    result_df = running.with_running_aggregate(
        df,
        "low",
        col("v"),
        keys=[],
        order="n",
        ranges=running.fixed_width_ranges(3),
        how=running.MIN,
    )
    running_minima = accumulate(
        values, lambda acc, x: min(acc or x, x or acc) if acc or x else None
    )
    assert [minimum for _, minimum in collect_sorted(result_df, "n", "low")] == [
        None,
        *running_minima,
    ][:-1]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(
    spark, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left_df = spark.range(6000).withColumn(
        "k", expr("nullif(if(id < 4000, 0, id % 50), 7)")
    )
    right_df = spark.range(80).selectExpr("id % 40 AS k", "id AS partner")
    joined_df = salted_join(left_df, right_df, ["k"], ["id"], how, rows_per_salt=100)
    assert_same_rows(joined_df, left_df.join(right_df, "k", how).collect())
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1999, i) for i in range(1000, 1500)]
    cycles = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    edges_df = spark.createDataFrame(chain + star + cycles, "a int, b int")
    components = collect_sorted(connected_components(edges_df, Scratch(spark)))
    assert all(node // 1000 == component // 1000 for node, component in components)
    assert sorted(Counter(component for _, component in components).values()) == [
        3,
        301,
        501,
    ]


def test_connected_components_of_random_graph(spark):
    rng = random.Random(4)
    edges = [tuple(rng.sample(range(900), 2)) for _ in range(500)]
    expected: dict[int, frozenset[int]] = {}
    for a, b in edges:
        component = frozenset({a, b}).union(expected.get(a, ()), expected.get(b, ()))
        expected |= dict.fromkeys(component, component)
    result_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), Scratch(spark)
    )
    members = result_df.groupBy("component").agg(collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in members} == set(expected.values())


def test_find_roots_in_deep_tree(spark):
    forest = [(node, node - 1) for node in range(1, 200)] + [
        (0, None),
        (500, None),
        (501, 70),
    ]
    result_df = find_roots(
        spark.createDataFrame(forest, "node int, parent int"), Scratch(spark)
    )
    assert collect_sorted(result_df) == [(node, 0, node) for node in range(200)] + [
        (500, 500, 0),
        (501, 0, 71),
    ]


def test_stratified_sample_has_exact_sizes_and_is_independent_of_partitioning(spark):
    sizes = {None: 1, "small": 100, "odd": 101, "large": 30_000}
    rows = [(stratum, i) for stratum, size in sizes.items() for i in range(size)]
    df = spark.createDataFrame(rows, "stratum string, id int")

    def collect_sample(source_df, seed):
        return collect_sorted(
            stratified_sample(source_df, ["stratum"], ["stratum", "id"], 100, seed)
        )

    sample = collect_sample(df, 1)
    assert Counter(row[0] for row in sample) == {
        None: 1,
        "small": 1,
        "odd": 2,
        "large": 300,
    }
    assert sum(row[3] for row in sample) == pytest.approx(len(rows))
    assert 110 < sum(row[0] == "large" and row[1] < 15_000 for row in sample) < 190
    assert collect_sample(df.repartition(13).orderBy(desc("id")), 1) == sample
    assert collect_sample(df, 2) != sample


def test_salted_join_salts_all_hot_keys(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left_df = spark.range(60_000).withColumn("k", col("id") % 300)
    right_df = spark.range(300).toDF("k")
    joined_df = salted_join(left_df, right_df, ["k"], ["id"], rows_per_salt=10)
    partitions_per_key = Counter(
        key for key, _ in set(joined_df.select("k", spark_partition_id()).collect())
    )
    assert len(partitions_per_key) == 300 and min(partitions_per_key.values()) > 1


def test_running_totals_carry_across_sorted_ranges(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(500).withColumn("name", col("id").cast("string"))
    result_df = running.with_running_totals(
        df, ["name"], Scratch(spark), total=col("id")
    )
    totals = [total for _, total in collect_sorted(result_df, "name", "total")]
    assert totals == list(accumulate(sorted(range(500), key=str)))


def test_bloom_filter_keeps_matches_with_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 10)
    assert 20_000 <= probably_among(df, keys_df, ["id"]).count() < 20_100
    assert bloom_semi_join(df, keys_df, ["id"]).count() == 20_000
