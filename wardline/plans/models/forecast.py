"""Forecast each hospital's occupied adult beds one report ahead.

Weekly values are modelled as a per-hospital baseline plus mean-reverting noise. The model learns
how far the next value moves from the previous one towards the means of several lookback windows.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, isnotnull, isnull, lit

from wardline.plans.models.training import (
    lookback_window,
    get_test_weeks,
    load_model,
    save_model,
)
from wardline.schema import ADULT_OCCUPIED, WEEK
from wardline.sources.scratch import materialize
from wardline.sources.store import Store, overwrite_week_partitions

MODEL_NAME = "adult_beds"
FORECAST_TABLE_NAME = "adult_bed_forecasts"

# Each feature is the mean of this many prior reports (None for all) minus the previous value.
_MEAN_REVERSION_WINDOWS = {
    "to_last_2": 2,
    "to_last_4": 4,
    "to_last_8": 8,
    "to_all": None,
}


def _build_examples(facts: DataFrame, test_weeks: list[date]) -> DataFrame:
    """Build features for each report with a prior one, plus next week for active hospitals."""
    reports = facts.select(
        "hospital_pk", WEEK, col(ADULT_OCCUPIED).alias("actual")
    ).dropna()
    next_week = test_weeks[0] + timedelta(weeks=1) if test_weeks else None
    active_hospitals = (
        reports.filter(col(WEEK).isin(test_weeks)).select("hospital_pk").distinct()
    )
    previous = avg("actual").over(lookback_window(1))
    means = {
        name: avg("actual").over(lookback_window(window_size))
        for name, window_size in _MEAN_REVERSION_WINDOWS.items()
    }
    return (
        reports.union(active_hospitals.select("hospital_pk", lit(next_week), lit(None)))
        .withColumns({name: mean - previous for name, mean in means.items()})
        .withColumn("previous", previous)
        .filter(isnotnull("previous"))
    )


def forecast_adult_beds(facts: DataFrame, store: Store) -> DataFrame:
    """Fit and save the model, write next week's forecasts, and return those for the test weeks.

    Falls back to the previous value if the training set is empty or all of its labels are zero.
    """
    test_weeks = get_test_weeks(facts)
    examples = materialize(_build_examples(facts, test_weeks))
    is_held_out = col(WEEK) >= lit(min(test_weeks, default=None))
    # Errors grow with hospital size, so weight by inverse size to stop the largest from dominating.
    train_df = examples.filter(~is_held_out).withColumns(
        {
            "label": col("actual") - col("previous"),
            "weight": 1 / (F.abs(col("previous") + col("to_all")) + 1),
        }
    )
    if train_df.filter(col("label") != 0).isEmpty():
        predictions = examples.withColumn("prediction", lit(0.0))
    else:
        assembler = VectorAssembler(
            inputCols=list(_MEAN_REVERSION_WINDOWS), outputCol="features"
        )
        regression = LinearRegression(
            weightCol="weight", regParam=1e-3, solver="normal"
        )
        save_model(
            store, MODEL_NAME, Pipeline(stages=[assembler, regression]).fit(train_df)
        )
        predictions = load_model(store, MODEL_NAME).transform(examples)

    predicted_beds = greatest(col("previous") + col("prediction"), lit(0.0)).alias(
        "predicted"
    )
    forecasts = predictions.filter(is_held_out).select(
        "hospital_pk", WEEK, "actual", "previous", predicted_beds
    )
    overwrite_week_partitions(
        store,
        FORECAST_TABLE_NAME,
        forecasts.filter(isnull("actual")).drop("actual"),
        WEEK,
    )
    return forecasts.filter(isnotnull("actual"))
