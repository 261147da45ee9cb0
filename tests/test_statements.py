"""Test that each query with a reference SQL statement matches DuckDB's result for it."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, run_sql, sample_folder, write_folder
from wardline.catalog import QUERIES
from wardline.plans.reports.publishing import REPORT_KEYS
from wardline.statements import statement, list_statement_names

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]
ORDERED_QUERIES = {*REPORT_KEYS, "occupancy_long", "beds_used_long"}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_folder("sf0.01")
    return write_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(data, answer, name):
    expected_columns, expected_rows = run_sql(data, statement(name))
    columns, rows = answer(name)
    assert columns == expected_columns
    assert expected_rows
    assert_same_rows(rows, expected_rows, in_order=name in ORDERED_QUERIES)
