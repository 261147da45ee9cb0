"""Helpers for building small test datasets and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wardline import schema
from wardline.schema import CAPACITY, MEASURE_HEADERS, MEASURES, QUALITY

TABLES = {
    table.name: table
    for table in (
        *schema.STORED_TABLES,
        schema.FEED_FILES,
        schema.INBOX_FILES,
        CAPACITY.raw,
        QUALITY.raw,
    )
}

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Aliases for the eight measures: available and occupied beds by ward, then COVID counts.
MEASURE_ALIASES = dict(
    zip(("aa", "pa", "ao", "po", "ia", "io", "ch", "ci"), MEASURES, strict=True)
)


def sample_folder(name: str) -> str:
    """Return the path to the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def week(week_offset: int) -> date:
    """Return the Friday ``week_offset`` weeks after 2 September 2022."""
    return date(2022, 9, 2) + timedelta(weeks=week_offset)


def location(zipcode: str = "10001", state: str = "AA", city: str = "ALPHA") -> dict:
    return {"zipcode": zipcode, "state": state, "city": city}


def hospital(key: str, **values) -> dict:
    return {
        "hospital_pk": key,
        "hospital_name": f"HOSPITAL {key}",
        "zipcode": "10001",
        **values,
    }


def fact(key: str, week_offset: int, **values: float | None) -> dict:
    measures = {
        MEASURE_ALIASES[alias]: None if value is None else float(value)
        for alias, value in values.items()
    }
    return {"hospital_pk": key, "collection_week": week(week_offset), **measures}


def snapshot(key: str, snapshot_date: date, rating: str = "3", **values) -> dict:
    return {
        "hospital_pk": key,
        "date_updated": snapshot_date,
        "quality_rating": rating,
        **values,
    }


def capacity_row(key: str | None, week_offset: int = 0, **values) -> dict:
    """Build a well-formed raw capacity row, with measures passed by alias."""
    row = {
        "hospital_pk": key,
        "hospital_name": f"HOSPITAL {key}",
        "zip": "10001",
        "state": "AA",
        "city": "ALPHA",
        "collection_week": str(week(week_offset)),
    }
    for name, value in values.items():
        header = (
            MEASURE_HEADERS[MEASURE_ALIASES[name]] if name in MEASURE_ALIASES else name
        )
        row[header] = None if value is None else str(value)
    return row


def quality_row(key: str | None, rating: str | None = "3", **values) -> dict:
    """Build a well-formed raw quality row."""
    location_fields = {"zip_code": "10001", "state": "AA", "city": "ALPHA"}
    facility_fields = {"facility_id": key, "facility_name": f"HOSPITAL {key}"}
    return {
        **facility_fields,
        **location_fields,
        "hospital_overall_rating": rating,
        **values,
    }


def build_feed_tables(
    *files: list[dict] | tuple[str | None, list[dict]]
) -> dict[str, list[dict]]:
    """Build the three feed tables from files given in load order.

    Each file is either a list of capacity rows or a (date, quality rows) tuple.
    """
    tables = {"feed_files": [], "capacity_feed": [], "quality_feed": []}
    for load_id, file in enumerate(files, start=1):
        feed, date_arg, rows = (
            (QUALITY, *file) if type(file) is tuple else (CAPACITY, None, file)
        )
        tables["feed_files"].append(
            {
                "load_id": load_id,
                "feed": feed.name,
                "file_path": f"drop/file-{load_id}.csv",
                "date_arg": date_arg,
                "received_at": datetime(2022, 10, 3) + timedelta(days=3 * load_id),
            }
        )
        # Record IDs have gaps and decrease across files, so they alone do not give the load order.
        tables[feed.raw.name] += [
            {
                **row,
                "load_id": load_id,
                "record_id": (1000 - load_id) * 10**6 + 3 * position,
            }
            for position, row in enumerate(rows)
        ]
    return tables


def write_folder(path: Path, **tables: Sequence[Mapping]) -> str:
    """Write all eight tables as Parquet, leaving omitted tables empty."""
    path.mkdir(parents=True, exist_ok=True)
    for name, table in TABLES.items():
        arrow_schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in table.columns.items()]
        )
        arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), arrow_schema)
        pq.write_table(arrow_table, path / f"{name}.parquet")
    return str(path)


def read_folder(path: str, *table_names: str) -> dict[str, list[dict]]:
    """Read the named Parquet tables (all eight by default) as lists of dicts."""
    return {
        name: pq.read_table(f"{path}/{name}.parquet").to_pylist()
        for name in table_names or TABLES
    }


def run_sql(path: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{path}/{name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def delete_last_stream_commit(root: str) -> None:
    """Simulate a stream crash between the store commit and Spark's checkpoint commit."""
    (commits_dir,) = Path(root, "_streams").glob("*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (0,) if value is None or type(value) is float else (1, value)
            for value in row
        ]
        return exact_values, [
            round(value, 6) if type(value) is float else -math.inf for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    in_order: bool = False,
) -> None:
    """Assert that rows match, tolerating floating-point differences caused by summation order."""
    normalize = (lambda rows: list(map(tuple, rows))) if in_order else _sort_rows
    actual_rows = normalize(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = normalize(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
