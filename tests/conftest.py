"""Shared Spark session and factory fixtures for small data directories and stores."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import write_folder
from wardline.catalog import QUERIES
from wardline.session import start_session
from wardline.sources.scratch import Scratch
from wardline.sources.store import Store


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny one-off jobs, so the optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def answer(
    request, spark, data
) -> Iterator[Callable[[str], tuple[list[str], list[Row]]]]:
    """Look up the result columns and rows of a named query run on the module's ``data``.

    Small jobs are latency-bound, so the queries for all selected tests in the module run concurrently.
    """

    def run_query(name: str) -> tuple[list[str], list[Row]]:
        result_df = QUERIES[name](spark, data)
        return result_df.columns, result_df.collect()

    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {name: pool.submit(run_query, name) for name in query_names}
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def folder(tmp_path) -> Callable[..., str]:
    """Return a factory that writes tables to a new data directory and returns its path."""
    counter = count()
    return lambda **tables: write_folder(tmp_path / f"data-{next(counter)}", **tables)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Create a store with four empty tables."""
    return Store.create(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def intermediate(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to scratch storage during the test."""
    captured_dfs, original_keep = [], Scratch.keep

    def spy_keep(scratch: Scratch, df: DataFrame) -> DataFrame:
        captured_dfs.append(df)
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    return captured_dfs
