"""Cluster hospitals into peer groups by size, occupancy and COVID burden."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, isnotnull, lit, log

from wardline.functions.beds import ADULT
from wardline.schema import COVID_INPATIENTS
from wardline.sources.scratch import materialize

FEATURE_COLUMNS = ("mean_beds", "occupancy", "covid_share")


def build_peer_features(facts: DataFrame) -> DataFrame:
    """Compute each hospital's size, pooled occupancy and COVID share over weeks with patients."""
    has_beds_and_patients = (col(ADULT.available) > 0) & (col(ADULT.occupied) > 0)
    return (
        facts.filter(has_beds_and_patients & isnotnull(COVID_INPATIENTS))
        .groupBy("hospital_pk")
        .agg(
            avg(ADULT.available).alias("mean_beds"),
            (F.sum(ADULT.occupied) / F.sum(ADULT.available)).alias("occupancy"),
            (F.sum(COVID_INPATIENTS) / F.sum(ADULT.occupied)).alias("covid_share"),
        )
    )


def assign_peer_groups(
    features: DataFrame, num_groups: int = 6, seed: int = 0
) -> DataFrame:
    """Assign each hospital a ``peer_group`` using k-means, numbered by ascending hospital size.

    Size is log-transformed, and all three features are standardized.
    """
    model_input = materialize(features).withColumn("log_beds", log("mean_beds"))
    if model_input.isEmpty():
        return features.withColumn("peer_group", lit(0))
    stages = [
        VectorAssembler(
            inputCols=["log_beds", "occupancy", "covid_share"], outputCol="point"
        ),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=num_groups, seed=seed, maxIter=50, tol=0.01),
    ]
    model = Pipeline(stages=stages).fit(model_input)
    centroids = [tuple(centroid) for centroid in model.stages[-1].clusterCenters()]
    cluster_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    peer_group = get(cluster_ranks, "prediction").alias("peer_group")
    return model.transform(model_input).select(*features.columns, peer_group)


def profile_peer_groups(clustered: DataFrame) -> DataFrame:
    """Return the hospital count and feature means for each peer group."""
    means = [avg(name).alias(name) for name in FEATURE_COLUMNS]
    profiles = clustered.groupBy("peer_group").agg(
        count("*").alias("hospitals"), *means
    )
    return profiles.orderBy("peer_group")
