"""Union DataFrames, conform them to a schema, and unpivot them from wide to long format."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in ``schema``, adding missing ones as nulls of the given type."""
    existing_cols = set(df.columns)
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in schema.items()
        if name not in existing_cols
    }
    return df.withColumns(missing_cols).select(*schema)


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    labels: Mapping[str, str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot the columns in ``labels``, keeping nulls; sort by label position, then ``id_cols``."""
    labelled_cols = [col(column).alias(label) for column, label in labels.items()]
    label_position = array_position(lit(list(labels.values())), col(label_col))
    return df.unpivot(list(id_cols), labelled_cols, label_col, value_col).orderBy(
        label_position, *id_cols
    )
