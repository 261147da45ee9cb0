"""Tests for column-level parsing, padding, validation rules and number formatting."""

import math
from datetime import date

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests import row_by_row
from tests.support import capacity_row
from wardline.functions import geo, parsing
from wardline.plans.feeds import cleaning
from wardline.schema import CAPACITY, Table
from wardline.sources.tables import create_small_df

spark_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = create_small_df(
        spark,
        Table("values", {"value": data_type}),
        [{"value": value} for value in values],
    )
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def create_raw_capacity_df(spark, rows):
    rows_with_ids = [
        {**row, "load_id": 1, "record_id": i} for i, row in enumerate(rows)
    ]
    return create_small_df(spark, CAPACITY.raw, rows_with_ids)


def test_validation_reports_first_defect(spark):
    cases = [
        ({"aa": 10, "ao": 10, "ia": None, "io": 5, "pa": -999999, "po": 3}, None),
        ({"aa": 10, "ao": 12, "ia": 4, "io": 5}, "icu"),
        ({"aa": 0, "ao": 0.1}, "adult"),
        ({"pa": -1, "po": 0}, "pediatric"),
        ({"ch": 2, "ci": 3}, "covid"),
        ({"ch": 4, "ci": -1}, "negative"),
        ({"ia": 4, "io": 5, "zip": "123456"}, "malformed"),
        ({"fips_code": "123456"}, "malformed"),
        ({"hospital_name": "N/A"}, "malformed"),
    ]
    raw_df = create_raw_capacity_df(
        spark, [capacity_row("a", **values) for values, _ in cases]
    )
    actual = [row.defect for row in cleaning.check(CAPACITY, raw_df).collect()]
    assert actual == [defect for _, defect in cases]


def test_parses_latitude_first_points(spark):
    raw_df = create_raw_capacity_df(
        spark, [capacity_row("a", geocoded_hospital_address="POINT (31 -85)")]
    )
    row = cleaning.clean_capacity(raw_df, latitude_first=True).first()
    assert (row.longitude, row.latitude) == (-85, 31)


field_strategy = st.one_of(
    st.none(),
    st.sampled_from(parsing.MISSING_TOKENS),
    st.text("0123456789.-+eE d\n", max_size=6),
    st.from_regex(r"\A[0-9]{4}-[01]?[0-9]-[0-3]?[0-9]\Z"),
    st.from_regex(r"\APOINT \([-0-9.e]{1,4} [-0-9.]{1,4}\)\Z"),
)


@spark_settings
@given(
    st.lists(
        st.fixed_dictionaries(dict.fromkeys(CAPACITY.headers, field_strategy)),
        min_size=12,
    )
)
def test_cleaning_matches_python_reference(spark, rows):
    for raw_row, cleaned_row in zip(
        rows, cleaning.clean_capacity(create_raw_capacity_df(spark, rows)).collect()
    ):
        expected = row_by_row.clean_capacity_row(raw_row)
        del expected["defect"]
        assert {name: cleaned_row[name] for name in expected} == expected


def test_distance_across_antimeridian(spark):
    def distance_from_origin(longitude):
        return geo.distance_m(lit(179.5), lit(0.0), longitude, lit(0.0))

    metres_per_degree = math.pi * geo.EARTH_RADIUS_M / 180
    distances = evaluate(spark, distance_from_origin, [179.5, -179.5, -0.5], "double")
    assert distances == [0, round(metres_per_degree), round(180 * metres_per_degree)]
