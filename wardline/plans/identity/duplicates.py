"""Detect hospital keys within a ZIP that likely refer to the same institution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)

from wardline.functions.text import normalize
from wardline.operators.graph import connected_components
from wardline.operators.similarity import find_similar_pairs
from wardline.operators.skew import salted_join
from wardline.sources.scratch import Scratch


def similar_names(hospitals: DataFrame, scratch: Scratch) -> DataFrame:
    """Find each hospital's best name match and match count in its ZIP, within edit distance two.

    Exact duplicates are counted rather than expanded into pairs, and only distinct names are
    compared.
    """
    name_keys = ["block", "text"]
    normalized = hospitals.select(
        "hospital_pk", "zipcode", normalize(col("hospital_name"))
    )
    hospital_names = scratch.keep(normalized.toDF("hospital_pk", *name_keys))
    # Hospitals sharing a name match its lowest key, which itself matches the second lowest.
    row_number = F.row_number().over(
        Window.partitionBy(name_keys).orderBy("hospital_pk")
    )
    second_rows = hospital_names.withColumn("turn", row_number).filter(col("turn") == 2)
    distinct_names = scratch.keep(
        hospital_names.groupBy(name_keys)
        .agg(count("*").alias("bearers"), F.min("hospital_pk").alias("first_pk"))
        .join(
            second_rows.select(*name_keys, col("hospital_pk").alias("second_pk")),
            name_keys,
            "left",
        )
    )
    fuzzy_matches = (
        find_similar_pairs(distinct_names, scratch)
        .join(distinct_names.withColumnRenamed("text", "other"), ["block", "other"])
        .groupBy(name_keys)
        .agg(
            F.sum("bearers").alias("near"),
            F.min(struct("edits", "first_pk")).alias("nearest"),
        )
    )
    matched = (
        distinct_names.join(fuzzy_matches, name_keys, "left")
        .withColumn("matches", col("bearers") - 1 + zeroifnull("near"))
        .filter(col("matches") > 0)
    )
    exact_match_pk = coalesce(nullif("first_pk", "hospital_pk"), "second_pk")
    return salted_join(hospital_names, matched, name_keys, ["hospital_pk"]).select(
        "hospital_pk",
        coalesce(exact_match_pk, "nearest.first_pk").alias("match_pk"),
        when(exact_match_pk.isNull(), col("nearest.edits")).otherwise(0).alias("edits"),
        "matches",
    )


def identity_groups(hospitals: DataFrame, scratch: Scratch) -> DataFrame:
    """Group hospitals into connected components linked by a shared name or address within a ZIP.

    Each hospital links to the lowest key with the same name and the lowest key with the same
    address. Only hospitals linked to two different keys add edges that need to be traversed.
    """
    match_keys = ["zipcode", "field", "text"]
    normalized_columns = [
        normalize(col(name)).alias(name) for name in ("hospital_name", "address")
    ]
    attributes = scratch.keep(
        hospitals.unpivot(
            ["hospital_pk", "zipcode"], normalized_columns, "field", "text"
        )
    )
    attributes = attributes.filter(col("text") != "")
    shared_attributes = (
        attributes.groupBy(match_keys)
        .agg(F.min("hospital_pk").alias("lowest"), count("*").alias("bearers"))
        .filter(col("bearers") > 1)
    )
    edges = scratch.keep(
        salted_join(attributes, shared_attributes, match_keys, ["hospital_pk"])
        .groupBy("hospital_pk")
        .agg(F.min("lowest").alias("a"), F.max("lowest").alias("b"))
    )
    components = connected_components(edges, scratch).withColumnRenamed("node", "a")
    nodes = scratch.keep(
        edges.groupBy("a")
        .agg(count("*").alias("tied"))
        .join(components, "a", "left")
        .withColumn("component", coalesce("component", "a"))
    )
    groups = nodes.groupBy("component").agg(
        F.min("a").alias("group_pk"), F.sum("tied").alias("group_size")
    )
    node_groups = salted_join(nodes, groups, ["component"], ["a"])
    members = salted_join(edges, node_groups, ["a"], ["hospital_pk"])
    return hospitals.join(members, "hospital_pk", "left").select(
        "hospital_pk",
        coalesce("group_pk", "hospital_pk").alias("group_pk"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
