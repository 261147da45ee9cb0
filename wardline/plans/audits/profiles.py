"""Data quality and timeliness profiles for capacity files and reporting hospitals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lit,
    posexplode,
    struct,
    to_date,
    when,
)

from wardline.functions import parsing
from wardline.functions.rules import RULE_NAMES
from wardline.operators import running
from wardline.operators.keys import last_per_key
from wardline.operators.skew import estimate_num_partitions
from wardline.schema import CAPACITY, FEED_ORDER, MEASURE_HEADERS, WEEK, WEEKLY_LOGS
from wardline.session import configured
from wardline.sources.scratch import materialize


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Count missing, suppressed, unparseable and distinct values per file and required column.

    Rows are first grouped by raw value, so the distinct count is exact and each value is parsed
    once instead of once per row. A task holds all its distinct values in memory, at many times
    their compressed size, so partitions are sized by row count and the profile is computed eagerly.
    """
    headers = list(CAPACITY.headers)
    position = col("position")
    text = col("text")
    number = col("number")
    frequency = col("count")
    is_measure = position.isin(*map(headers.index, MEASURE_HEADERS.values()))
    is_week = position == headers.index(WEEK)
    is_present = isnotnull(parsing.null_if_missing("text"))
    is_unparseable = ~parsing.is_finite(number) | (
        is_week & parsing.parse_date(text).isNull()
    )
    conditions = {
        "row_count": lit(True),
        "missing": ~is_present,
        "suppressed": number == parsing.SUPPRESSED,
        "unreadable": is_present & is_unparseable,
    }
    profile_df = (
        raw_df.select("load_id", posexplode(array(*headers)).alias("position", "text"))
        .groupBy("load_id", "position", "text")
        .count()
        .withColumn("number", when(is_measure, parsing.parse_number("text")))
        .groupBy("load_id", "position")
        .agg(
            *[
                F.sum(when(conditions[name], frequency).otherwise(0)).alias(name)
                for name in conditions
            ],
            count_if(is_present).alias("distinct_values"),
            F.min(parsing.clean_measure(number)).alias("min_value"),
            F.max(parsing.clean_measure(number)).alias("max_value"),
        )
        .withColumn("position", lit(headers)[position])
        .withColumnRenamed("position", "column_name")
    )
    with configured(raw_df.sparkSession, _small_partition_settings(raw_df)):
        return materialize(profile_df)


def _small_partition_settings(df: DataFrame) -> dict[str, str]:
    """Return Spark settings that scale input and shuffle partitions with the row count."""
    num_partitions = str(estimate_num_partitions(df))
    return {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }


def measure_lateness(
    cleaned_df: DataFrame, files_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Compute the arrival lag and the number of late-arriving rows for each capacity file.

    A row is late if its week precedes the high-water mark (``frontier``): the latest week in the
    store or in any earlier file. All work after the first aggregation is on one row per file.
    """
    week_counts_df = cleaned_df.groupBy("load_id", WEEK).count().filter(isnotnull(WEEK))
    arrivals_df = week_counts_df.join(
        files_df.select("load_id", "received_at"), "load_id", "left"
    )
    lag_days = datediff(to_date("received_at"), WEEK)
    file_stats_df = arrivals_df.groupBy("load_id").agg(
        F.sum("count").alias("dated_rows"),
        F.min(WEEK).alias("oldest_week"),
        F.max(WEEK).alias("newest_week"),
        collect_list(struct(WEEK, "count")).alias("weeks"),
        (F.sum(lag_days * col("count")) / F.sum("count")).alias("mean_lag_days"),
        F.max(lag_days).alias("max_lag_days"),
    )
    running_max_df = running.with_running_aggregate(
        file_stats_df,
        "seen",
        col("newest_week"),
        keys=[],
        order="load_id",
        ranges=(),
        how=running.MAX,
    )
    late_weeks = F.filter("weeks", lambda week: week[WEEK] < col("frontier"))
    late_rows = aggregate(
        late_weeks["count"], lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return running_max_df.withColumn(
        "frontier", greatest("seen", facts_df.agg(F.max(WEEK)).scalar())
    ).select(
        *("load_id", "dated_rows", "oldest_week", "newest_week", "frontier"),
        late_rows.alias("late_rows"),
        *("mean_lag_days", "max_lag_days"),
    )


def find_repeatedly_rejected_hospitals(
    well_formed_df: DataFrame, min_weeks: int = 2
) -> DataFrame:
    """Return hospitals with at least ``min_weeks`` weeks whose latest record fails a row rule."""
    projected_df = well_formed_df.select(*WEEKLY_LOGS.key, *FEED_ORDER, "defect")
    is_rejected = col("defect").isin(*RULE_NAMES)
    # Struct ordering selects the rule with the most failures; ties go to the earliest rule.
    rule_failures = [
        struct(
            count_if(col("defect") == name).alias("failures"),
            lit(-index).alias("earliness"),
            lit(name).alias("name"),
        )
        for index, name in enumerate(RULE_NAMES)
    ]
    return (
        last_per_key(projected_df, WEEKLY_LOGS.key, FEED_ORDER)
        .groupBy("hospital_pk")
        .agg(
            count("*").alias("weeks_sent"),
            count_if(is_rejected).alias("weeks_rejected"),
            (count_if(is_rejected) / count("*")).alias("reject_share"),
            greatest(*rule_failures)["name"].alias("main_rule"),
            F.max(when(is_rejected, col(WEEK))).alias("last_rejected_week"),
        )
        .filter(col("weeks_rejected") >= min_weeks)
    )


def frequent_zips(cleaned_df: DataFrame, one_in: int = 500) -> DataFrame:
    """Return ZIPs that account for at least 1 / ``one_in`` of the rows with a non-null ZIP.

    The counts are exact. ZIP cardinality is low enough that each task's partial counts are as
    small as an approximate sketch would be.
    """
    counts_df = cleaned_df.filter(isnotnull("zipcode")).groupBy("zipcode").count()
    return counts_df.select(
        "zipcode",
        col("count").alias("estimated_rows"),
        counts_df.agg(F.sum("count")).scalar().alias("total_rows"),
    ).filter(col("estimated_rows") * one_in >= col("total_rows"))
