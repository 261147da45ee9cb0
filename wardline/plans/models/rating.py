"""Predict a hospital's quality rating from its bed utilization, type and state."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    tanh,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wardline.concurrency import run_concurrently
from wardline.functions.beds import ADULT, BED_TYPES
from wardline.functions.parsing import rating_to_int
from wardline.operators.reshape import union_by_name
from wardline.plans.models.training import save_model
from wardline.schema import COVID_INPATIENTS
from wardline.sources.scratch import materialize
from wardline.sources.store import Store

MODEL_NAME = "quality_rating"
NUM_FOLDS = 5
CATEGORICAL_COLUMNS = (
    "state",
    "type_of_hospital",
    "type_of_ownership",
    "emergency_services",
)

# (center, scale) of each numeric feature. After scaling, nulls are imputed as 0, the typical value.
_FEATURE_SCALES = {
    "adult": (0.65, 0.15),
    "pediatric": (0.45, 0.2),
    "icu": (0.7, 0.2),
    "log_beds": (4.0, 1.2),
    "covid_share": (0.1, 0.05),
}

# Ridge penalty as a pseudo-count of hospitals, to stabilize rare states and ownership types.
_PRIOR_HOSPITALS = 4
_MIDDLE_RATING = 3.0

# The maximum vocabulary size that MLlib accepts, so that no category is dropped.
_ALL_TAGS = 2**31 - 1


def build_hospital_features(
    facts: DataFrame, states: DataFrame, latest_quality: DataFrame
) -> DataFrame:
    """Build features and the ``actual_rating`` label for hospitals with facts and a snapshot."""
    numeric_features = facts.groupBy("hospital_pk").agg(
        *[avg(bed_type.occupancy()).alias(bed_type.name) for bed_type in BED_TYPES],
        avg(log(ADULT.available)).alias("log_beds"),
        try_divide(avg(COVID_INPATIENTS), avg(ADULT.occupied)).alias("covid_share"),
    )
    # tanh soft-clips scaled outliers to [-5, 5] and leaves typical values almost unchanged.
    scaled_features = [
        zeroifnull(5 * tanh((col(name) - center) / (5 * scale))).alias(name)
        for name, (center, scale) in _FEATURE_SCALES.items()
    ]
    tags = [
        concat_ws("=", lit(name), col(name).cast("string"))
        for name in CATEGORICAL_COLUMNS
    ]
    return (
        numeric_features.join(latest_quality, "hospital_pk")
        .join(states, "hospital_pk", "left")
        .select(
            "hospital_pk",
            rating_to_int(col("quality_rating")).alias("actual_rating"),
            array(*tags).alias("tags"),
            *scaled_features,
        )
    )


def predict_ratings(features: DataFrame, store: Store) -> DataFrame:
    """Predict each hospital's rating with a model that was not trained on that hospital's label.

    Rated hospitals are hashed into folds by key and receive out-of-fold predictions. Unrated
    hospitals are scored by the model fitted on all folds, which is saved.
    """
    is_rated = isnotnull("actual_rating")
    fold = col("fold")
    hash_bucket = pmod(xxhash64("hospital_pk"), lit(NUM_FOLDS))
    examples = materialize(features.withColumn("fold", when(is_rated, hash_bucket)))
    fold_sizes = dict(examples.filter(is_rated).groupBy(fold).count().collect())
    predictions = examples.withColumn("prediction", lit(_MIDDLE_RATING))
    if fold_sizes:
        encoder = _build_feature_pipeline().fit(examples)
        encoded = encoder.transform(examples)

        def predict_fold(held_out_fold: int | None) -> DataFrame:
            is_held_out = fold.eqNullSafe(held_out_fold)
            train_size = sum(fold_sizes.values()) - fold_sizes.get(held_out_fold, 0)
            if not train_size:
                return examples.filter(is_held_out).withColumn(
                    "prediction", lit(_MIDDLE_RATING)
                )
            model = _fit_ridge_regression(
                encoded.filter(is_rated & ~is_held_out), train_size
            )
            if held_out_fold is None:
                save_model(store, MODEL_NAME, PipelineModel([*encoder.stages, model]))
            return model.transform(encoded.filter(is_held_out)).select(
                *examples.columns, "prediction"
            )

        tasks = [
            partial(predict_fold, held_out_fold)
            for held_out_fold in (None, *fold_sizes)
        ]
        predictions = union_by_name(run_concurrently(store.spark, *tasks))
    clipped = least(greatest("prediction", lit(1.0)), lit(5.0))
    return predictions.select(
        "hospital_pk", "actual_rating", clipped.alias("predicted_rating")
    )


def _build_feature_pipeline() -> Pipeline:
    """Build the feature encoding pipeline. It uses no labels, so all folds can share it."""
    vectorizer = CountVectorizer(
        inputCol="tags", outputCol="tagged", vocabSize=_ALL_TAGS, binary=True
    )
    assembler = VectorAssembler(
        inputCols=["tagged", *_FEATURE_SCALES], outputCol="features"
    )
    return Pipeline(stages=[vectorizer, assembler])


def _fit_ridge_regression(
    train_df: DataFrame, train_size: int
) -> LinearRegressionModel:
    """Fit a ridge regression. MLlib uses normal equations for few features, otherwise L-BFGS."""
    return LinearRegression(
        labelCol="actual_rating",
        regParam=_PRIOR_HOSPITALS / train_size,
        standardization=False,
        solver="auto",
    ).fit(train_df)
