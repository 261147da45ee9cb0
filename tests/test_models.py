"""Test that models outperform their baselines on held-out data without target leakage."""

import numpy as np
import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    fact,
    collect_sorted,
    sample_folder,
    snapshot,
    week,
)
from wardline.plans.models import forecast, peers, queries, rating
from wardline.plans.models.training import load_model
from wardline.plans.views import get_hospital_states, get_latest_quality
from wardline.schema import ADULT_OCCUPIED, ICU_OCCUPIED, WEEK
from wardline.sources.store import Store, open_tables


@pytest.fixture(scope="module")
def sample() -> str:
    return sample_folder("sf0.01")


def test_forecast_outperforms_persistence_baseline(spark, sample, tmp_path):
    result_pdf = queries.forecast_adult_beds(spark, sample, str(tmp_path)).toPandas()
    assert (
        len(result_pdf) > 1000
        and result_pdf[WEEK].nunique() == 4
        and (result_pdf.predicted >= 0).all()
    )
    mae_scores = [
        (result_pdf[name] - result_pdf.actual).abs().mean()
        for name in ("predicted", "previous")
    ]
    assert mae_scores[0] < 0.9 * mae_scores[1]

    forecast_pdf = (
        Store(spark, str(tmp_path)).table(forecast.FORECAST_TABLE_NAME).toPandas()
    )
    assert {(day - result_pdf[WEEK].max()).days for day in forecast_pdf[WEEK]} == {7}
    assert (
        set(forecast_pdf.hospital_pk) >= set(result_pdf.hospital_pk)
        and forecast_pdf.hospital_pk.is_unique
    )


def test_strain_model_outperforms_persistence_and_constant_baselines(spark, sample):
    result_pdf = queries.predict_icu_strain(spark, sample).toPandas()
    brier_score = ((result_pdf.probability - result_pdf.strained) ** 2).mean()
    assert len(result_pdf) > 1000 and result_pdf.probability.between(0, 1).all()
    assert brier_score < 0.75 * (result_pdf.was_strained != result_pdf.strained).mean()
    assert brier_score < 0.6 * result_pdf.strained.var(ddof=0)


@pytest.mark.parametrize(
    "query", [queries.forecast_adult_beds, queries.predict_icu_strain]
)
def test_weekly_predictions_have_no_target_leakage(spark, folder, query):
    facts = generate_edge_case_tables(seed=7)["weekly_logs"]
    target_week = week(12)

    def halve_occupancy(row: dict) -> dict:
        return row | {
            column: row[column] / 2
            for column in (ADULT_OCCUPIED, ICU_OCCUPIED)
            if row.get(column)
        }

    def collect_predictions(rows: list[dict]) -> list[tuple]:
        result_df = query(spark, folder(weekly_logs=rows)).where(
            f"{WEEK} <= '{target_week}'"
        )
        return collect_sorted(result_df, "hospital_pk", WEEK, *result_df.columns[-2:])

    original_predictions = collect_predictions(facts)
    assert len(original_predictions) > 30
    revised_facts = [
        halve_occupancy(row) if row[WEEK] == target_week else row for row in facts
    ]
    assert_same_rows(collect_predictions(revised_facts), original_predictions)


def test_predictions_fall_back_to_history_without_training_data(spark, folder):
    facts = [
        fact("a", 0, ao=5, ia=1, io=1),
        fact("a", 1),
        fact("a", 2, ao=7, ia=2, io=1),
    ]
    data_dir = folder(weekly_logs=[*facts, fact("first report", 2, ao=1, ia=1, io=1)])
    assert collect_sorted(queries.forecast_adult_beds(spark, data_dir)) == [
        ("a", week(2), 7, 5, 5)
    ]
    assert collect_sorted(queries.predict_icu_strain(spark, data_dir)) == [
        ("a", week(2), False, True, 1)
    ]


def test_models_handle_zero_variance_inputs(spark, folder):
    measures = {"aa": 10, "ao": 5, "ia": 4, "io": 1, "ch": 1}
    data_dir = folder(
        weekly_logs=[
            fact(key, week_index, **measures)
            for key in "abcdefgh"
            for week_index in range(8)
        ],
        hospital_quality=[snapshot(key, week(0), "4") for key in "abcdefgh"],
    )
    assert set(
        collect_sorted(queries.forecast_adult_beds(spark, data_dir), "predicted")
    ) == {(5,)}
    assert set(
        collect_sorted(queries.predict_icu_strain(spark, data_dir), "probability")
    ) == {(0,)}
    assert set(
        collect_sorted(
            queries.predict_quality_rating(spark, data_dir), "predicted_rating"
        )
    ) == {(4,)}
    assert set(
        collect_sorted(queries.hospital_peer_groups(spark, data_dir), "peer_group")
    ) == {(0,)}


def test_rating_model_outperforms_baseline_and_is_saved(spark, sample, tmp_path):
    result_df = queries.predict_quality_rating(spark, sample, str(tmp_path))
    result_pdf = result_df.toPandas()
    rmse = np.sqrt(
        ((result_pdf.predicted_rating - result_pdf.actual_rating) ** 2).mean()
    )
    assert result_pdf.predicted_rating.between(1, 5).all()
    assert rmse < 0.72 * result_pdf.actual_rating.std(ddof=0)

    tables = open_tables(spark, sample)
    inputs = (
        tables.facts,
        get_hospital_states(tables),
        get_latest_quality(tables.snapshots),
    )
    unrated_df = rating.build_hospital_features(*inputs).where("actual_rating IS NULL")
    rescored_df = load_model(Store(spark, str(tmp_path)), rating.MODEL_NAME).transform(
        unrated_df
    )
    assert_same_rows(
        result_df.where("actual_rating IS NULL").select(
            "hospital_pk", "predicted_rating"
        ),
        [
            (key, min(max(score, 1.0), 5.0))
            for key, score in collect_sorted(rescored_df, "hospital_pk", "prediction")
        ],
    )


def test_rating_predictions_have_no_target_leakage(spark, folder):
    tables = generate_edge_case_tables(seed=8)
    predictions = []
    for stars in "15":
        snapshots = [*tables["hospital_quality"], snapshot("010", week(99), stars)]
        data_dir = folder(**tables | {"hospital_quality": snapshots})
        result_df = queries.predict_quality_rating(spark, data_dir)
        predictions.append(
            dict(collect_sorted(result_df, "hospital_pk", "predicted_rating"))
        )
    assert predictions[0]["010"] == pytest.approx(predictions[1]["010"], abs=1e-9)
    assert predictions[0] != predictions[1]


def test_peer_groups_are_compact_and_ordered_by_bed_count(spark, sample, tmp_path):
    result_pdf = queries.hospital_peer_groups(spark, sample, str(tmp_path)).toPandas()
    features = np.column_stack(
        [np.log(result_pdf.mean_beds), result_pdf.occupancy, result_pdf.covid_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = result_pdf.peer_group.to_numpy()
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(6)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.97
    assert ((features - centroids[labels]) ** 2).sum() < 0.35 * (features**2).sum()
    assert centroids[0, 0] < centroids[5, 0]

    profiles_pdf = Store(spark, str(tmp_path)).table("peer_group_profiles").toPandas()
    group_means = result_pdf.groupby("peer_group")[list(peers.FEATURE_COLUMNS)].mean()
    assert np.allclose(profiles_pdf[list(peers.FEATURE_COLUMNS)], group_means)
    assert profiles_pdf.hospitals.sum() == len(result_pdf)


def test_high_cardinality_ownership_is_fully_encoded(spark, tmp_path):
    numeric_exprs = [
        f"0D AS {name}"
        for name in ("adult", "pediatric", "icu", "log_beds", "covid_share")
    ]
    features_df = spark.range(5000).selectExpr(
        "string(id) AS hospital_pk",
        "int(1 + id % 5) AS actual_rating",
        "array(string(id)) AS tags",
        *numeric_exprs,
    )
    store = Store(spark, str(tmp_path))
    assert rating.predict_ratings(features_df, store).count() == 5000
    assert len(load_model(store, rating.MODEL_NAME).stages[0].vocabulary) == 5000
