"""Constraint checks for the store. Parquet enforces no constraints, so these report violations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from wardline.functions.rules import ROW_RULES, has_complete_location
from wardline.operators.reshape import union_by_name
from wardline.plans.feeds import cleaning
from wardline.schema import (
    CODE_LENGTH,
    HOSPITAL,
    HOSPITAL_QUALITY,
    LOCATIONS,
    MEASURES,
    RATINGS,
    SNAPSHOT_DATE,
    STORED_TABLES,
    WEEK,
    WEEKLY_LOGS,
    Feed,
    Table,
)
from wardline.sources.tables import TableSource

# (child, parent) table pairs, where the child references the parent's primary key.
FOREIGN_KEYS = (
    (HOSPITAL, LOCATIONS),
    (WEEKLY_LOGS, HOSPITAL),
    (HOSPITAL_QUALITY, HOSPITAL),
)

_CODE_COLUMNS = ("zipcode", "fips_code")


def find_capacity_field_errors(raw_df: DataFrame) -> DataFrame:
    """Return one row per invalid field in the raw capacity records."""
    cleaned_df = cleaning.parse_capacity(raw_df)
    checks = {}
    for name in (WEEK, *MEASURES):
        parse_error = when(col("unreadable")[name], "unreadable")
        if name == WEEK:
            checks[name] = parse_error.when(isnull(name), "missing")
        else:
            checks[name] = parse_error.when(col(name) < 0, "negative")
    return _find_field_errors("capacity", cleaned_df, checks)


def find_quality_field_errors(raw_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return one row per invalid field in the raw quality records, including the file's date."""
    dates_df = cleaning.with_snapshot_date(files_df).select(
        "load_id", "date_arg", SNAPSHOT_DATE
    )
    cleaned_df = cleaning.clean_quality(raw_df.join(dates_df, "load_id", "left"))
    error_reason = when(isnull("date_arg"), "missing").otherwise("unreadable")
    checks = {SNAPSHOT_DATE: when(isnull(SNAPSHOT_DATE), error_reason)}
    return _find_field_errors("quality", cleaned_df, checks)


def _find_field_errors(
    feed_name: str, cleaned_df: DataFrame, feed_checks: Mapping[str, Column]
) -> DataFrame:
    """Apply ``feed_checks`` and the shared hospital field checks, returning one row per error."""
    checks = [(name, when(isnull(name), "missing")) for name in HOSPITAL.required]
    checks += [
        (name, when(length(name) > CODE_LENGTH, "too_long"))
        for name in _CODE_COLUMNS
        if name in cleaned_df.columns
    ]
    error_structs = [
        when(error.isNotNull(), struct(lit(name).alias("name"), error.alias("problem")))
        for name, error in (*checks, *feed_checks.items())
    ]
    errors_df = cleaned_df.withColumn("found", explode(array(*error_structs))).filter(
        isnotnull("found")
    )
    return errors_df.select(
        lit(feed_name).alias("feed"),
        "record_id",
        col("found.name").alias("column_name"),
        "load_id",
        "found.problem",
    )


def find_duplicate_keys(
    feed: Feed, cleaned_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the (hospital, date) keys that are duplicated in a feed or already stored."""
    key_cols = list(feed.target.key)
    return (
        cleaned_df.groupBy(*key_cols, "load_id")
        .count()
        .dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            F.sum("count").alias("feed_rows"),
            count("*").alias("files"),
            F.max("count").alias("most_in_one_file"),
        )
        .join(
            stored_df.select(*key_cols, lit(True).alias("already_stored")),
            key_cols,
            "left",
        )
        .fillna({"already_stored": False})
        .filter(col("already_stored") | (col("feed_rows") > 1))
        .withColumnRenamed(feed.date_column, "key_date")
        .select(lit(feed.name).alias("feed"), "*")
    )


def find_missing_parent_keys(
    tables: TableSource, validated_feeds: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return ZIPs and hospitals referenced by stored or pending rows but missing from the store.

    A key is ``resolvable`` if a well-formed pending row could supply it. Parent and child keys are
    unioned and aggregated once instead of using seven joins, so each table is read once and hot
    keys are pre-aggregated before the shuffle.
    """
    reference_dfs = [
        tables.read(child).select(
            lit(child.name).alias("child"), _parent_reference(parent).alias("of")
        )
        for child, parent in FOREIGN_KEYS
    ]
    for parent in (LOCATIONS, HOSPITAL):
        reference_dfs.append(
            tables.read(parent).select(_parent_reference(parent).alias("of"))
        )
    is_well_formed = cleaning.is_well_formed()
    parent_refs = array(
        _parent_reference(LOCATIONS, is_well_formed & has_complete_location()),
        _parent_reference(HOSPITAL, is_well_formed),
    )
    reference_dfs += [
        df.select(lit(feed.raw.name).alias("child"), explode(parent_refs).alias("of"))
        for feed, df in validated_feeds.items()
    ]
    child_names = [child.name for child, _ in FOREIGN_KEYS] + [
        feed.raw.name for feed in validated_feeds
    ]
    key_cols = ["parent_table", "key_value"]
    return (
        union_by_name(reference_dfs)
        .select("child", "of.*")
        .filter(isnotnull("key_value"))
        .groupBy(*key_cols)
        .agg(
            bool_or(isnull("child")).alias("stored"),
            bool_or("supplies").alias("resolvable"),
            *[count_if(col("child") == name).alias(name) for name in child_names],
        )
        .filter(~col("stored"))
        .unpivot([*key_cols, "resolvable"], child_names, "child_table", "child_rows")
        .filter(col("child_rows") > 0)
        .select("child_table", *key_cols, "child_rows", "resolvable")
    )


def _parent_reference(parent: Table, supplies_parent: Column | bool = False) -> Column:
    return struct(
        lit(parent.name).alias("parent_table"),
        col(parent.key[0]).alias("key_value"),
        lit(supplies_parent).alias("supplies"),
    )


def count_constraint_violations(tables: TableSource) -> DataFrame:
    """Count the rows that violate each constraint of the four stored tables."""
    result_dfs = []
    for table in STORED_TABLES:
        checks = _row_checks(table)
        violation_aggs = [
            count_if(is_violated).alias(name) for name, is_violated in checks.items()
        ]
        key_counts_df = (
            tables.read(table)
            .groupBy(*table.key)
            .agg(count("*").alias("rows"), *violation_aggs)
        )
        totals_df = key_counts_df.agg(
            F.sum(col("rows") - 1).alias("key is unique"),
            *[F.sum(name).alias(name) for name in checks],
        )
        result_dfs.append(_unpivot_violations(table, totals_df))
    for child, parent in FOREIGN_KEYS:
        key_counts_df = tables.read(child).groupBy(*parent.key).count()
        orphans_df = key_counts_df.join(
            tables.read(parent), list(parent.key), "left_anti"
        )
        name = f"{parent.key[0]} is in {parent.name}"
        result_dfs.append(
            _unpivot_violations(child, orphans_df.agg(F.sum("count").alias(name)))
        )
    return union_by_name(result_dfs)


def _row_checks(table: Table) -> dict[str, Column]:
    """Map each row-level constraint name to a predicate that is true when it is violated."""
    checks = {f"{name} is not null": isnull(name) for name in table.required}
    for name in table.columns:
        if name in _CODE_COLUMNS:
            checks[f"{name} has at most {CODE_LENGTH} characters"] = (
                length(name) > CODE_LENGTH
            )
        elif name in MEASURES:
            checks[f"{name} is not negative"] = col(name) < 0
        elif name == "quality_rating":
            checks[f"{name} is a rating"] = ~col(name).isin(*RATINGS)
    for rule in ROW_RULES:
        if rule.value in table.columns:
            checks[f"{rule.value} is at most {rule.limit}"] = col(rule.value) > col(
                rule.limit
            )
    return checks


def _unpivot_violations(table: Table, totals_df: DataFrame) -> DataFrame:
    table_name = lit(table.name).alias("table_name")
    return totals_df.fillna(0).unpivot(
        [table_name], totals_df.columns, "requirement", "violations"
    )
