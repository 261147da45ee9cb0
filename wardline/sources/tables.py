"""Table readers that always apply the declared schemas."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardline import schema
from wardline.schema import Table


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame with the table's schema that the optimizer recognizes as empty."""
    columns = [
        lit(None).cast(dtype).alias(name) for name, dtype in table.columns.items()
    ]
    return spark.range(0).select(*columns).limit(0)


def create_small_df(
    spark: SparkSession, table: Table, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    if not rows:
        return create_empty_df(spark, table)
    columns = {name: [row.get(name) for row in rows] for name in table.columns}
    return spark.createDataFrame(pa.table(columns), table.ddl)


class TableSource(ABC):
    """Base class for readers of the stored tables."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read a table, with its columns in their declared order."""

    @property
    def locations(self) -> DataFrame:
        """The location dimension, with one row per ZIP code."""
        return self.read(schema.LOCATIONS)

    @property
    def hospitals(self) -> DataFrame:
        """The hospital dimension, with one row per hospital."""
        return self.read(schema.HOSPITAL)

    @property
    def facts(self) -> DataFrame:
        """The bed capacity fact table, with one row per hospital and week."""
        return self.read(schema.WEEKLY_LOGS)

    @property
    def snapshots(self) -> DataFrame:
        """The quality rating snapshots, with one row per hospital and date."""
        return self.read(schema.HOSPITAL_QUALITY)

    def weeks(self) -> list[date]:
        """Return the fact table's distinct weeks, oldest first. There are few enough to collect."""
        return sorted(
            week for (week,) in self.facts.select(schema.WEEK).distinct().collect()
        )

    def sql(
        self, query: str, parameters: dict[str, Any] | list[Any] | None = None
    ) -> DataFrame:
        """Register the four tables as temporary views of the same name and run ``query``.

        Pass a dict for ``:name`` markers or a list for ``?`` markers. Parameters are always
        bound as values, which prevents SQL injection.
        """
        for table in schema.STORED_TABLES:
            self.read(table).createOrReplaceTempView(table.name)
        return self.spark.sql(query, args=parameters)


class ParquetFolder(TableSource):
    """A read-only directory that stores each table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, table: Table) -> DataFrame:
        df = self.spark.read.schema(table.ddl).parquet(
            f"{self.path}/{table.name}.parquet"
        )
        return df.select(*table.columns)
