"""Test that every query runs against an empty store."""

import pytest

from tests.support import write_folder
from wardline.catalog import QUERIES

# These two queries return rows of table metadata: 26 columns and 34 constraints.
EMPTY_INPUT_ROW_COUNTS = {"create_store": 26, "audit_store": 34}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(answer, name):
    _, rows = answer(name)
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
