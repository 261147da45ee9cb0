"""Helpers shared by all operators for text cleaning, document keys and pass-through columns."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    translate,
    xxhash64,
)

from wardline.functions.logic import pushdown_barrier


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def assign_fold(num_folds: int) -> Column:
    """Assign each document a holdout fold in ``[0, num_folds)``, or null if its id is null."""
    return crc32(col("doc_id").cast("string")) % num_folds


def document_key() -> Column:
    """Build the key that identifies documents and orders them by ``doc_id``, nulls last.

    Rows with the same id but different texts are different documents. Rows with the same id and
    text are the same document.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        xxhash64(coalesce("text", lit(""))).alias("content"),
    ).alias("document")


def pack_columns(rows: DataFrame, *working_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name clashes with ``working_cols``."""
    return rows.select(struct("*").alias("row"), *working_cols)


def unpack_columns(rows: DataFrame, /, **output_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct and add ``output_cols``, overwriting columns of the same name."""
    row = col("row")
    for name, column in output_cols.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def unpack_with_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Unpack ``rows`` and add the fields of the ``result`` struct, evaluating it only once."""
    with_result = rows.select("row", pushdown_barrier(result).alias("result"))
    field_names = with_result.schema["result"].dataType.names
    return unpack_columns(
        with_result, **{name: col("result")[name] for name in field_names}
    )
