"""Link a hospital that stopped reporting to its successor, the same hospital under a new key.

A pair's score depends only on which features match and on the time gap. Successors are therefore
grouped by blocking key (one per feature combination) and by first week. Each predecessor probes
these groups for its best score, which avoids a pairwise join with the thousands of hospitals that
may share a head office's address. Within a group, predecessors and successors are matched by rank,
and unmatched predecessors are retried against the remaining successors.
"""

import math
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    explode_outer,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    map_from_arrays,
    nullif,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from wardline.functions.geo import to_cartesian, has_valid_coordinates
from wardline.functions.logic import all_of
from wardline.functions.text import normalize
from wardline.operators.keys import first_per_key
from wardline.operators.reshape import union_by_name
from wardline.operators.running import with_running_totals
from wardline.operators.similarity import find_similar_pairs
from wardline.operators.skew import salted_join
from wardline.operators.weeks import DAYS_PER_WEEK
from wardline.schema import ADULT_AVAILABLE, WEEK
from wardline.sources.scratch import Scratch

# Weights total 100, including timing. Size is weighted low because bed counts often change with
# a new owner.
FEATURE_WEIGHTS = {"name": 35, "address": 25, "position": 20, "size": 5}
TIMING_WEIGHT = 15
MISSPELLING_PENALTY = 7

# Positions match within 100 m, and sizes within a factor of 1.5. _AXES lists each one's columns.
TOLERANCES = {"position": 100.0, "size": math.log(1.5)}
_AXES = {"position": ("x", "y", "z"), "size": ("log_beds",)}

# A successor's first report must fall from 2 weeks before to 13 weeks after its predecessor's last.
GAP_DAYS = (-14, 91)

# Words that the feeds often abbreviate, mapped to the canonical form used for comparison.
_ABBREVIATIONS = {
    "HOSPITAL": "HOSP",
    "CENTER": "CTR",
    "MEDICAL": "MED",
    "SAINT": "ST",
    "STREET": "ST",
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "ROAD": "RD",
    "DRIVE": "DR",
}


def _normalize_text(column_name: str) -> Column:
    """Normalize a text column, stripping punctuation and abbreviating words; null if empty."""
    abbreviation_map = map_from_arrays(
        lit(list(_ABBREVIATIONS)), lit(list(_ABBREVIATIONS.values()))
    )
    words = split(normalize(translate(column_name, ".,", "")), " ")
    abbreviated = transform(
        words, lambda word: coalesce(try_element_at(abbreviation_map, word), word)
    )
    return nullif(array_join(abbreviated, " "), lit(""))


def _compute_reporting_spans(hospitals: DataFrame, facts: DataFrame) -> DataFrame:
    """Return spans and features of hospitals that stopped or started reporting mid-dataset."""
    spans = facts.groupBy("hospital_pk").agg(
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
        avg(log(ADULT_AVAILABLE)).alias("log_beds"),
    )
    position = to_cartesian(col("longitude"), col("latitude"))
    return (
        spans.withColumn("left", col("last_week") < facts.agg(F.max(WEEK)).scalar())
        .withColumn("arrived", col("first_week") > facts.agg(F.min(WEEK)).scalar())
        .filter(col("left") | col("arrived"))
        .join(hospitals, "hospital_pk")
        .select(
            *spans.columns,
            *("left", "arrived", "zipcode"),
            _normalize_text("hospital_name").alias("name"),
            _normalize_text("address").alias("address"),
            *[
                when(has_valid_coordinates(), metres).alias(axis)
                for axis, metres in position.items()
            ],
        )
    )


def _uses_feature(feature: str) -> Column:
    return array_contains("traits", feature)


def _explode_blocking_keys(df: DataFrame, probing: bool) -> DataFrame:
    """Explode each row into one blocking ``key`` per usable combination of its non-null features.

    Size alone is not selective, and names and addresses are only compared within a ZIP. Numeric
    features are bucketed into grid cells twice their tolerance wide. With ``probing``, the two
    nearest cells on each axis are emitted.
    """
    subsets = chain.from_iterable(
        combinations(FEATURE_WEIGHTS, size) for size in (1, 2, 3, 4)
    )
    feature_sets = [list(subset) for subset in subsets if subset != ("size",)]
    has_features = all_of(
        ~_uses_feature(feature) | isnotnull(_AXES.get(feature, [feature])[0])
        for feature in FEATURE_WEIGHTS
    )
    df = df.withColumn("traits", explode(lit(feature_sets))).filter(has_features)
    key_parts = [
        when(_uses_feature(feature), struct("zipcode", feature))
        for feature in ("name", "address")
    ]
    for feature, axes in _AXES.items():
        for axis in axes:
            scaled = col(axis) / (2 * TOLERANCES[feature])
            cells = [
                floor(scaled + offset) for offset in ((-0.5, 0.5) if probing else (0,))
            ]
            cell = explode_outer(when(_uses_feature(feature), array(*cells)))
            df = df.withColumn(f"cell_{axis}", cell)
            key_parts.append(struct(lit(axis), f"cell_{axis}"))
    points = sum(
        _uses_feature(feature).cast("int") * weight
        for feature, weight in FEATURE_WEIGHTS.items()
    )
    return df.withColumns({"key": xxhash64("traits", *key_parts), "points": points})


def _expand_name_variants(
    predecessors: DataFrame, spans: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add a ``misspelled`` copy of each predecessor per name in its ZIP within edit distance 2."""
    names = spans.select("zipcode", "name").dropna().distinct().toDF("block", "text")
    variants = find_similar_pairs(names, scratch).withColumnsRenamed(
        {"block": "zipcode", "text": "name"}
    )
    variant_rows = predecessors.join(variants, ["zipcode", "name"]).withColumn(
        "name", col("other")
    )
    return predecessors.withColumn("misspelled", lit(False)).union(
        variant_rows.select(*predecessors.columns, lit(True))
    )


def link_successors(
    hospitals: DataFrame, facts: DataFrame, scratch: Scratch, least_score: float = 35
) -> DataFrame:
    """Return one-to-one links from ``old_pk`` to ``new_pk`` that score at least ``least_score``.

    ``score`` is out of 100, ``agrees_on`` lists the matching features, and ``equally_good`` counts
    the candidates that score at least as high as the chosen one. Above 1, review the link manually.
    """
    spans = scratch.keep(_compute_reporting_spans(hospitals, facts))
    successors = _explode_blocking_keys(spans.filter("arrived"), probing=False)
    successors = successors.withColumn("group", xxhash64("key", "first_week"))
    probes = _explode_blocking_keys(
        _expand_name_variants(spans.filter("`left`"), spans, scratch), probing=True
    )
    probes = scratch.keep(probes.filter(~col("misspelled") | _uses_feature("name")))
    candidates = scratch.keep(
        _score_candidates(probes, successors).filter(col("score") >= least_score)
    )
    unmatched_successors = successors.select(
        "group", col("hospital_pk").alias("new_pk")
    )

    links = []
    while not links or not candidates.isEmpty():
        unmatched_successors = scratch.keep(
            unmatched_successors.join(
                candidates.select("group").distinct(), "group", "semi"
            )
        )
        links.append(
            scratch.keep(_assign_matches(candidates, unmatched_successors, scratch))
        )
        unmatched_successors = unmatched_successors.join(links[-1], "new_pk", "anti")
        remaining = candidates.join(links[-1], "old_pk", "anti")
        candidates = scratch.keep(
            remaining.join(
                unmatched_successors.select("group").distinct(), "group", "semi"
            )
        )
    return union_by_name(links).select(
        "old_pk",
        "new_pk",
        "old_last_week",
        "new_first_week",
        "score",
        "agrees_on",
        "equally_good",
    )


def _score_candidates(probes: DataFrame, successors: DataFrame) -> DataFrame:
    """Score each predecessor against every candidate ``group`` of successors.

    Numeric features are compared with the group's bounding box. Most groups have a single member.
    """
    axes = list(chain.from_iterable(_AXES.values()))
    bounds = [array(F.min(axis), F.max(axis)).alias(f"box_{axis}") for axis in axes]
    groups = successors.groupBy(
        "key", "group", col("first_week").alias("new_first_week")
    )
    groups = groups.agg(count("*").alias("members"), *bounds)

    def distance_to_box(axis: str) -> Column:
        box = col(f"box_{axis}")
        return greatest(box[0] - col(axis), col(axis) - box[1], lit(0))

    within_tolerance = all_of(
        ~_uses_feature(feature)
        | (sum(distance_to_box(axis) ** 2 for axis in _AXES[feature]) <= tolerance**2)
        for feature, tolerance in TOLERANCES.items()
    )
    gap = datediff("new_first_week", "last_week")
    timing_score = TIMING_WEIGHT * (1 - F.abs(gap - DAYS_PER_WEEK) / GAP_DAYS[1])
    score = (
        col("points")
        - col("misspelled").cast("int") * MISSPELLING_PENALTY
        + timing_score
    )
    score_window = Window.partitionBy("old_pk").orderBy(desc("score"))
    return (
        salted_join(probes, groups, ["key"], ["hospital_pk"])
        .filter(
            within_tolerance
            & gap.between(*GAP_DAYS)
            & (col("new_first_week") > col("first_week"))
        )
        .select(
            *("group", "members", "new_first_week"),
            col("hospital_pk").alias("old_pk"),
            col("last_week").alias("old_last_week"),
            F.round(score, 2).alias("score"),
            col("traits").alias("agrees_on"),
        )
        .withColumn("equally_good", F.sum("members").over(score_window))
    )


def _assign_matches(
    candidates: DataFrame, unmatched_successors: DataFrame, scratch: Scratch
) -> DataFrame:
    """Match each predecessor to the unmatched successor of equal rank in its top-scoring group.

    Within a group, predecessors are ranked by score and successors by key. A successor matched
    through several groups is assigned to the highest-scoring predecessor.
    """
    score_order = [-col("score"), "old_pk"]
    top_candidates = first_per_key(candidates, ["old_pk"], [-col("score"), "group"])
    partition_key = struct("group", isnull("new_pk").alias("old"))
    combined = union_by_name([top_candidates, unmatched_successors]).withColumn(
        "queue", partition_key
    )
    numbered = with_running_totals(
        combined, ["queue", *score_order, "new_pk"], scratch, turn=lit(1)
    )
    partition_stats = numbered.groupBy("queue").agg(
        F.min("turn").alias("head"), count("*").alias("size")
    )
    ranked = salted_join(
        numbered, partition_stats, ["queue"], ["turn"], sizes=partition_stats
    )
    ranked = scratch.keep(ranked.withColumn("rank", col("turn") - col("head")))
    ranked_successors = ranked.filter(~col("queue.old")).select(
        "group", "rank", "new_pk"
    )
    matches = (
        ranked.filter("queue.old")
        .drop("new_pk")
        .join(ranked_successors, ["group", "rank"])
    )
    return first_per_key(matches, ["new_pk"], score_order)
