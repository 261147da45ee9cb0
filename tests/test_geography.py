"""Compare spatial searches with brute force on deeply subdivided, dense and distant cells."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand

from tests.support import assert_same_rows, fact, hospital, run_sql, write_folder
from wardline.catalog import QUERIES
from wardline.operators.spatial import SpatialIndex
from wardline.sources.scratch import Scratch
from wardline.statements import statement

SPATIAL_QUERIES = [
    "nearest_free_icu",
    "icu_beds_within_reach",
    "hospital_service_areas",
]

# (longitude, latitude, spread) in degrees. Covers a single point, a campus, a city, a region,
# both sides of the antimeridian, the North Pole and the whole globe.
CLUSTERS = [
    *[(-75.0, 40.0, spread) for spread in (0, 0, 0.0002, 0.02, 0.4, 0.4)],
    (180.0, -17.0, 0.3),
    (10.0, 89.9, 0.3),
    (0.0, 0.0, 180),
]


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    rng, hospitals, facts = random.Random(5), [], []
    for i in range(1800):
        key, (lon, lat, spread) = f"h{rng.random():.9f}", rng.choice(CLUSTERS)
        position = {
            "longitude": (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
            "latitude": min(90, lat + rng.uniform(-spread, spread) / 2),
        }
        hospitals.append(hospital(key, zipcode=f"{lon:.0f}-{i % 90}", **position))
        icu_occupied = rng.choice([10, 10, 10] if spread > 1 else [1, 5, 9])
        facts.append(fact(key, 0, aa=rng.randrange(1, 400) / 4, ia=10, io=icu_occupied))
    return write_folder(
        tmp_path_factory.mktemp("map"), hospital=hospitals, weekly_logs=facts
    )


@pytest.mark.parametrize("name", SPATIAL_QUERIES)
def test_search_with_dense_and_sparse_clusters(spark, crowded, name):
    assert_same_rows(
        QUERIES[name](spark, crowded), run_sql(crowded, statement(name))[1]
    )


@pytest.mark.parametrize("name", SPATIAL_QUERIES)
def test_search_at_radius_boundary_with_too_few_targets(spark, folder, name):
    degrees_per_metre = 1 / 111_194.926_644_558_7
    offsets = [0, 25_000.4, -25_000.6, 75_000.8, -75_001.2]
    hospitals = [
        hospital(
            str(i), zipcode=str(i), longitude=0.0, latitude=offset * degrees_per_metre
        )
        for i, offset in enumerate(offsets)
    ]
    facts = [fact(str(i), 0, aa=i + 1, ia=10, io=10 if i < 3 else 0) for i in range(5)]
    data_dir = folder(hospital=hospitals, weekly_logs=facts)
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, statement(name))[1]
    )


@pytest.mark.parametrize("name", SPATIAL_QUERIES)
def test_search_with_near_duplicate_coordinates(spark, folder, name):
    rng, hospitals, facts = random.Random(6), [], []
    for _ in range(900):
        key, spread = f"h{rng.random():.9f}", rng.choice([3e-5, 3e-5, 1e-10])
        lon_offset, lat_offset = (rng.uniform(0, spread) for _ in "xy")
        hospitals.append(
            hospital(key, longitude=lon_offset - 75, latitude=lat_offset + 40)
        )
        facts.append(
            fact(key, 0, aa=rng.randrange(1, 400), ia=10, io=rng.choice([1, 10]))
        )
    data_dir = folder(hospital=hospitals, weekly_logs=facts)
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, statement(name))[1]
    )


def test_candidates_per_origin_are_bounded_in_dense_cluster(spark):
    def create_jittered_points(seed: int):
        lon = rand(seed) * 3e-5 - 75
        lat = rand(seed + 100) * 3e-5 + 40
        return spark.range(20_000).withColumns({"longitude": lon, "latitude": lat})

    index = SpatialIndex(create_jittered_points(0), {"id": F.min}, Scratch(spark))
    key = col("id")
    assert (
        3
        <= index.nearest(create_jittered_points(1000).drop("id"), 3, key, key).count()
        / 20_000
        < 100
    )
