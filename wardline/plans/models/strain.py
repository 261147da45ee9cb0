"""Predict whether a hospital's ICU will be nearly full at its next report."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from wardline.functions.beds import ICU, STRAIN_THRESHOLD
from wardline.plans.models.training import (
    lookback_window,
    get_test_weeks,
    load_model,
    save_model,
)
from wardline.schema import WEEK
from wardline.sources.scratch import materialize
from wardline.sources.store import Store

MODEL_NAME = "icu_strain"

# Window sizes, in prior reports (None for all), for the mean occupancy and strain rate features.
_LOOKBACK_WINDOWS = {"last": 1, "recent": 4, "usual": None}
_FEATURE_COLUMNS = [
    f"{window_name}_{metric}"
    for window_name in _LOOKBACK_WINDOWS
    for metric in ("occupancy", "strain")
]


def _build_examples(facts: DataFrame) -> DataFrame:
    """Build an example per ICU report after a hospital's first, with features from prior ones."""
    strain = (col("occupancy") >= STRAIN_THRESHOLD).cast("double")
    features = {
        f"{window_name}_{metric}": avg(metric).over(lookback_window(window_size))
        for window_name, window_size in _LOOKBACK_WINDOWS.items()
        for metric in ("occupancy", "strain")
    }
    reports = facts.select(
        "hospital_pk", WEEK, ICU.occupancy().alias("occupancy")
    ).dropna()
    return reports.withColumn("strain", strain).withColumns(features).dropna()


def predict_icu_strain(facts: DataFrame, store: Store) -> DataFrame:
    """Fit and save a logistic regression, and return its probabilities for the test weeks.

    Falls back to the hospital's historical strain rate if the training set is empty.
    """
    is_held_out = col(WEEK).isin(get_test_weeks(facts))
    examples = materialize(_build_examples(facts))
    train_df = examples.filter(~is_held_out)
    test_df = examples.filter(is_held_out)
    probability = col("usual_strain")
    if not train_df.isEmpty():
        assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
        regression = LogisticRegression(labelCol="strain", regParam=1e-3, tol=1e-4)
        save_model(
            store, MODEL_NAME, Pipeline(stages=[assembler, regression]).fit(train_df)
        )
        test_df = load_model(store, MODEL_NAME).transform(test_df)
        probability = vector_to_array(col("probability"))[1]
    return test_df.select(
        "hospital_pk",
        WEEK,
        col("strain").cast("boolean").alias("strained"),
        col("last_strain").cast("boolean").alias("was_strained"),
        probability.alias("probability"),
    )
