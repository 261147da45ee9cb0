"""Entry points for the models. ``output`` is where models and their auxiliary tables are saved."""

from pyspark.sql import DataFrame, SparkSession

from wardline.plans.models import forecast, peers, rating, strain
from wardline.plans.views import get_hospital_states, get_latest_quality
from wardline.sources.store import open_tables, open_output_store, overwrite_table


def forecast_adult_beds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast occupied adult beds one report ahead; return a backtest of the latest four weeks."""
    facts = open_tables(spark, data_dir).facts
    return forecast.forecast_adult_beds(facts, open_output_store(spark, output))


def predict_icu_strain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability of a nearly full ICU one report ahead, for the latest four weeks."""
    facts = open_tables(spark, data_dir).facts
    return strain.predict_icu_strain(facts, open_output_store(spark, output))


def predict_quality_rating(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict ratings for unrated hospitals, and for rated ones to cross-validate the model."""
    tables = open_tables(spark, data_dir)
    latest_quality = get_latest_quality(tables.snapshots)
    features = rating.build_hospital_features(
        tables.facts, get_hospital_states(tables), latest_quality
    )
    return rating.predict_ratings(features, open_output_store(spark, output))


def hospital_peer_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster hospitals into six peer groups, and write a profile of each group."""
    clustered = peers.assign_peer_groups(
        peers.build_peer_features(open_tables(spark, data_dir).facts)
    )
    overwrite_table(
        open_output_store(spark, output),
        "peer_group_profiles",
        peers.profile_peer_groups(clustered),
    )
    return clustered
