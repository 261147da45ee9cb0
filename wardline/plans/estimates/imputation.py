"""Impute missing measures so that bed totals can include incomplete facts.

A missing value is estimated from the hospital's previous and next reports, adjusted by a weekly
seasonal factor for its hospital type. If the hospital has never reported the measure, the estimate
comes from its peers, scaled by size. Reported values are never modified, and imputed values never
violate a row rule.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from wardline.functions.beds import BED_TYPES, total_occupied
from wardline.functions.rules import ROW_RULES
from wardline.operators import skew
from wardline.schema import ADULT_AVAILABLE, ADULT_OCCUPIED, MEASURES, WEEK, WEEKLY_LOGS
from wardline.sources.scratch import materialize

# Best predictor of each measure: the bed type's capacity, falling back to hospital size.
_REFERENCE_MEASURES = (
    dict.fromkeys(MEASURES, ADULT_AVAILABLE)
    | {rule.value: rule.limit for rule in ROW_RULES}
    | {ADULT_AVAILABLE: ADULT_OCCUPIED}
)

# Join key for peer statistics: a struct of hospital type and week.
_PEER_GROUP_KEY = "type_and_week"


def impute(facts: DataFrame, hospital_types: DataFrame) -> DataFrame:
    """Return all facts with missing measures imputed, using ``hospital_types`` to group peers.

    ``imputed`` lists the estimated measures, and ``from_peers`` lists the subset that the hospital
    has never reported. A measure stays null only if neither the hospital nor any of its peers
    reported it.
    """
    series = _build_hospital_series(facts, hospital_types)
    peer_stats = materialize(_compute_peer_stats(series))
    joined = skew.lookup_join(series, peer_stats, [_PEER_GROUP_KEY])
    estimated = joined.withColumns(
        {f"estimate_{name}": _impute_measure(name) for name in MEASURES}
    )
    clamped = _clamp_to_row_rules()
    is_imputed = {
        name: isnull(name) & isnotnull(f"estimate_{name}") for name in MEASURES
    }
    is_from_peers = {
        name: is_imputed[name] & isnull(f"usual_{name}") for name in MEASURES
    }
    return estimated.select(
        *WEEKLY_LOGS.key,
        *[clamped[name].alias(name) for name in MEASURES],
        _names_where(is_imputed).alias("imputed"),
        _names_where(is_from_peers).alias("from_peers"),
    )


def compute_imputed_totals(imputed: DataFrame) -> DataFrame:
    """Sum weekly occupied beds from :func:`impute`, with and without facts with imputed counts."""
    has_imputed_beds = arrays_overlap(
        "imputed", lit([bed_type.occupied for bed_type in BED_TYPES])
    )
    return (
        imputed.groupBy(WEEK)
        .agg(
            count("*").alias("facts"),
            count_if(has_imputed_beds).alias("facts_completed"),
            F.sum(when(~has_imputed_beds, total_occupied())).alias("reported_beds"),
            F.sum(total_occupied()).alias("estimated_beds"),
        )
        .orderBy(WEEK)
    )


def _build_hospital_series(facts: DataFrame, hospital_types: DataFrame) -> DataFrame:
    """Add per-hospital medians and the peer group key to facts sorted by hospital and week.

    Sorting happens while the rows are still narrow, and later windows reuse the ordering.
    """
    hospital_window = Window.partitionBy("hospital_pk")
    if facts.count() > skew.ROWS_PER_TASK:
        # Repartition both sides, or the join falls back to the session's shuffle partition count.
        num_partitions = skew.estimate_num_partitions(facts)
        facts, hospital_types = (
            df.repartition(num_partitions, "hospital_pk")
            for df in (facts, hospital_types)
        )
    return (
        facts.join(hospital_types.hint("shuffle_hash"), "hospital_pk", "left")
        .sortWithinPartitions("hospital_pk", WEEK)
        .withColumns(
            {f"usual_{name}": F.median(name).over(hospital_window) for name in MEASURES}
        )
        .withColumn(_PEER_GROUP_KEY, struct("type_of_hospital", WEEK))
    )


def _compute_peer_stats(series: DataFrame) -> DataFrame:
    """Compute each measure's seasonal factor, ratio to its reference and mean per peer group."""
    agg_exprs = []
    for name, reference in _REFERENCE_MEASURES.items():
        median_sum = F.sum(when(isnotnull(name), col(f"usual_{name}")))
        measure_sum = F.sum(when(isnotnull(f"usual_{reference}"), col(name)))
        reference_sum = F.sum(when(isnotnull(name), col(f"usual_{reference}")))
        agg_exprs += [
            # Add-one smoothing stabilizes the ratio for small counts.
            coalesce(try_divide(F.sum(name) + 1, median_sum + 1), lit(1)).alias(
                f"season_{name}"
            ),
            try_divide(measure_sum, reference_sum).alias(f"ratio_{name}"),
            avg(name).alias(f"mean_{name}"),
        ]
    return series.groupBy(_PEER_GROUP_KEY).agg(*agg_exprs)


def _impute_measure(name: str) -> Column:
    """Return the reported value, or else an estimate from the hospital's history or its peers."""
    seasonal_factor = col(f"season_{name}")
    median = col(f"usual_{name}")
    adjusted_sql = f"try_divide({name}, season_{name})"
    window = Window.partitionBy("hospital_pk").orderBy(WEEK)
    last_non_null = last(expr(adjusted_sql), ignorenulls=True)
    current_value = last_non_null.over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    # Using lead avoids a second, descending sort. Only its SQL form supports IGNORE NULLS.
    next_non_null = expr(f"lead({adjusted_sql}) IGNORE NULLS").over(window)
    before = coalesce(last_non_null.over(window), median)
    after = coalesce(current_value, next_non_null, median)
    # Take the median of both neighbours and the hospital median so one outlier cannot propagate.
    # At either end of a series, the hospital median replaces the missing neighbour.
    history_estimate = (
        greatest(least(before, after), least(greatest(before, after), median))
        * seasonal_factor
    )
    peer_estimate = col(f"ratio_{name}") * col(f"usual_{_REFERENCE_MEASURES[name]}")
    return coalesce(
        name, rint(coalesce(history_estimate, peer_estimate, f"mean_{name}") * 10) / 10
    )


def _clamp_to_row_rules() -> dict[str, Column]:
    """Return the final measures, clamping any estimate that violates a rule to its counterpart."""
    clamped = {}
    for rule in ROW_RULES:
        value = col(f"estimate_{rule.value}")
        limit = col(f"estimate_{rule.limit}")
        bound = when(value > limit, coalesce(rule.value, limit))
        clamped[rule.value] = coalesce(rule.value, bound, value)
        clamped[rule.limit] = coalesce(rule.limit, bound, limit)
    return clamped


def _names_where(conditions: dict[str, Column]) -> Column:
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
