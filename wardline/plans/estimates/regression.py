"""Least-squares fits from sufficient statistics aggregated in a fixed number of Spark passes."""

from datetime import date

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    size,
    sort_array,
    transform,
    when,
)

from wardline.functions.beds import ADULT
from wardline.schema import COVID_INPATIENTS, ICU_OCCUPIED, WEEK, Table
from wardline.sources.tables import create_small_df

# Coefficients below this magnitude are treated as floating-point noise.
_EPSILON = 1e-9

OCCUPANCY_INDEX = Table(
    "occupancy_index",
    {
        WEEK: "date",
        "hospitals": "bigint",
        "raw_mean": "double",
        "adjusted_level": "double",
    },
)


def fit_icu_demand(facts: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Fit a linear regression of occupied ICU beds on COVID inpatients for each hospital."""
    x, y = COVID_INPATIENTS, ICU_OCCUPIED
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    regr_funcs = {
        "slope": regr_slope,
        "intercept": regr_intercept,
        "r_squared": regr_r2,
    }
    return (
        facts.filter(isnotnull(x) & isnotnull(y))
        .groupBy("hospital_pk")
        .agg(
            F.count("*").alias("weeks"),
            *[
                when(has_variance, _snap_to_zero(func(y, x))).alias(name)
                for name, func in regr_funcs.items()
            ],
        )
        .filter((col("weeks") >= min_weeks) & isnotnull("slope"))
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)


def fit_occupancy_index(facts: DataFrame) -> DataFrame:
    """Estimate weekly adult occupancy as if the same hospitals reported every week.

    Fits a two-way fixed effects model: occupancy = weekly level + hospital effect. The optimal
    hospital effect is its mean residual, which leaves one linear equation per week. Spark sums the
    coefficients over all hospitals; only the weeks-by-weeks system is solved on the driver.
    """
    observations = facts.select(
        "hospital_pk", WEEK, ADULT.occupancy().alias("value")
    ).dropna()
    weekly_stats = sorted(
        observations.groupBy(WEEK).agg(F.count("*"), F.sum("value")).collect()
    )
    rows = []
    if weekly_stats:
        weeks, counts, sums = zip(*weekly_stats, strict=True)
        overlap, mean_sums = _build_weekly_equations(observations, list(weeks))
        levels = _solve_weekly_levels(
            np.array(counts, float), np.array(sums), overlap, mean_sums
        )
        rows = [
            {
                WEEK: week,
                "hospitals": count,
                "raw_mean": total / count,
                "adjusted_level": level,
            }
            for (week, count, total), level in zip(
                weekly_stats, levels.tolist(), strict=True
            )
        ]
    return create_small_df(facts.sparkSession, OCCUPANCY_INDEX, rows)


def _build_weekly_equations(
    observations: DataFrame, weeks: list[date]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted week overlap matrix and each week's sum of reporting hospitals' means.

    In the matrix, each hospital is weighted by the inverse of its number of reported weeks.
    Hospitals that reported in the same weeks are pre-aggregated before the explode.
    """
    reported_weeks = col("attended")
    week_indicators = transform(
        lit(weeks), lambda week: array_contains(reported_weeks, week)
    )
    equations = (
        observations.groupBy("hospital_pk")
        .agg(
            sort_array(collect_list(WEEK)).alias("attended"), avg("value").alias("mean")
        )
        .groupBy(reported_weeks)
        .agg(
            (F.count("*") / size(reported_weeks)).alias("share"),
            F.sum("mean").alias("means"),
        )
        .withColumn(
            "attendance", array_to_vector(week_indicators.cast("array<double>"))
        )
        .withColumn(WEEK, explode(reported_weeks))
        .groupBy(WEEK)
        .agg(Summarizer.sum(col("attendance"), col("share")), F.sum("means"))
    )
    _, overlaps, mean_sums = zip(*sorted(equations.collect()), strict=True)
    return np.array([row.toArray() for row in overlaps]), np.array(mean_sums)


def _solve_weekly_levels(
    counts: np.ndarray, sums: np.ndarray, overlap: np.ndarray, mean_sums: np.ndarray
) -> np.ndarray:
    """Solve for weekly levels, centring each connected component of weeks on its overall mean."""
    connected = overlap > 0
    while not np.array_equal(connected, expanded := connected @ connected):
        connected = expanded
    constraint = connected * (counts / (connected @ counts))[:, None]
    return np.linalg.solve(
        np.diag(counts) - overlap + constraint * counts,
        sums - mean_sums + constraint @ sums,
    )
