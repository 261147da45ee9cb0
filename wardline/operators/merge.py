"""Merge source rows into a target table by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    struct,
    when,
)

from wardline.functions.logic import all_of, any_of


def _pack_non_key_columns(
    df: DataFrame, keys: Sequence[str], struct_name: str
) -> DataFrame:
    """Pack non-key columns into a struct to distinguish a missing row from an all-null row."""
    non_key_cols = [column for column in df.columns if column not in keys]
    return df.select(*keys, struct(*non_key_cols).alias(struct_name))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and update existing ones. Each side must have at most one row per key.

    Columns on both sides take the source value, even if it is null. Columns on only one side keep
    that side's value, and are null where it has no row. ``action`` records whether the row was
    ``inserted``, ``updated`` or ``unchanged``.
    """
    old, new = col("_old"), col("_new")
    common_cols = [
        name for name in target.columns if name in source.columns and name not in keys
    ]
    exprs = {name: old[name] for name in target.columns if name not in keys}
    exprs |= {name: new[name] for name in source.columns if name not in target.columns}
    exprs |= {
        name: when(new.isNull(), old[name]).otherwise(new[name]) for name in common_cols
    }
    is_unchanged = new.isNull() | all_of(
        old[name].eqNullSafe(new[name]) for name in common_cols
    )
    exprs["action"] = (
        when(old.isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        _pack_non_key_columns(target, keys, "_old")
        .join(_pack_non_key_columns(source, keys, "_new"), list(keys), "full")
        .select(*keys, *[expr.alias(name) for name, expr in exprs.items()])
    )


def find_changed_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return source rows that differ from their matching target row, using null-safe comparison.

    Adds ``changed_columns``, and ``erases_value`` to flag a non-null value that would become null.
    """
    old = col("_old")
    changed_cols = [when(~old[name].eqNullSafe(col(name)), name) for name in columns]
    erases_value = any_of(old[name].isNotNull() & isnull(name) for name in columns)
    return (
        source.join(
            _pack_non_key_columns(target.select(*keys, *columns), keys, "_old"),
            list(keys),
        )
        .filter(coalesce(*changed_cols).isNotNull())
        .withColumn("changed_columns", array_compact(array(*changed_cols)))
        .withColumn("erases_value", erases_value)
        .drop("_old")
    )
