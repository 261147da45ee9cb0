"""Preview how pending files would change hospitals and locations, and report conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardline.functions.rules import has_complete_location
from wardline.operators.merge import find_changed_rows
from wardline.operators.reshape import union_by_name
from wardline.plans.dimensions import (
    select_highest_precedence_rows,
    get_first_row_per_file,
)
from wardline.plans.views import get_hospital_states
from wardline.schema import (
    ADULT_OCCUPIED,
    COVID_INPATIENTS,
    HOSPITAL,
    HOSPITAL_ATTRIBUTES,
    HOSPITAL_IDENTITY_COLUMNS,
    LOCATION_COLUMNS,
)
from wardline.sources.tables import TableSource


def preview_field_changes(
    well_formed_df: DataFrame, hospitals_df: DataFrame
) -> DataFrame:
    """Return the stored hospitals and columns that each capacity file would change."""
    first_rows_df = get_first_row_per_file(well_formed_df, HOSPITAL_ATTRIBUTES)
    changed_df = find_changed_rows(
        hospitals_df, first_rows_df, HOSPITAL.key, HOSPITAL_ATTRIBUTES
    )
    return changed_df.select(
        "load_id", "hospital_pk", "changed_columns", "erases_value"
    )


def preview_relocations(well_formed_df: DataFrame, tables: TableSource) -> DataFrame:
    """Summarize the facts that would move between states, as they roll up by the current ZIP."""
    new_locations_df = select_highest_precedence_rows(well_formed_df, ["zipcode"]).join(
        tables.locations, "zipcode"
    )
    relocations_df = (
        get_hospital_states(tables)
        .withColumnRenamed("state", "from_state")
        .join(new_locations_df.withColumnRenamed("state", "to_state"), "hospital_pk")
        .filter(col("from_state") != col("to_state"))
    )
    fact_totals_df = tables.facts.groupBy("hospital_pk").agg(
        count("*").alias("facts"),
        F.sum(ADULT_OCCUPIED).alias("adult_bed_weeks"),
        F.sum(COVID_INPATIENTS).alias("covid_bed_weeks"),
    )
    return (
        relocations_df.join(fact_totals_df, "hospital_pk", "left")
        .groupBy("from_state", "to_state")
        .agg(
            count("*").alias("hospitals"),
            zeroifnull(F.sum("facts")).alias("facts"),
            *[
                F.sum(name).alias(name)
                for name in ("adult_bed_weeks", "covid_bed_weeks")
            ],
        )
    )


def compare_feeds(capacity_df: DataFrame, quality_df: DataFrame) -> DataFrame:
    """Reconcile each hospital's highest-precedence well-formed records across the two feeds."""
    feed_dfs = [
        select_highest_precedence_rows(df, HOSPITAL_IDENTITY_COLUMNS).select(
            "hospital_pk", struct(*HOSPITAL_IDENTITY_COLUMNS).alias(name)
        )
        for name, df in (("capacity", capacity_df), ("quality", quality_df))
    ]
    left, right = col("capacity"), col("quality")
    in_both = left.isNotNull() & right.isNotNull()
    presence = (
        when(in_both, "both")
        .when(right.isNull(), "capacity_only")
        .otherwise("quality_only")
    )
    match_flags = zip(
        ("same_name", "same_address", "same_zip"),
        HOSPITAL_IDENTITY_COLUMNS,
        strict=True,
    )
    return (
        feed_dfs[0]
        .join(feed_dfs[1], "hospital_pk", "full")
        .select(
            "hospital_pk",
            presence.alias("presence"),
            left["hospital_name"].alias("capacity_name"),
            right["hospital_name"].alias("quality_name"),
            *[
                when(in_both, left[name].eqNullSafe(right[name])).alias(flag)
                for flag, name in match_flags
            ],
        )
    )


def zip_conflicts(cleaned_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Return ZIPs with conflicting states or cities, with the most frequent and stored variants."""
    incoming_df = cleaned_df.filter(has_complete_location()).select(
        *LOCATION_COLUMNS, lit(False).alias("stored")
    )
    variants_df = (
        union_by_name([incoming_df, locations_df.withColumn("stored", lit(True))])
        .groupBy(*LOCATION_COLUMNS)
        .agg(count_if(~col("stored")).alias("rows"), bool_or("stored").alias("stored"))
    )
    top_variant = F.min(struct(-col("rows"), "state", "city"))
    stored_variant = F.max(when(col("stored"), struct("state", "city")))
    return (
        variants_df.groupBy("zipcode")
        .agg(
            count("*").alias("variants"),
            F.sum("rows").alias("feed_rows"),
            top_variant["state"].alias("top_state"),
            top_variant["city"].alias("top_city"),
            F.max("rows").alias("top_rows"),
            stored_variant["state"].alias("stored_state"),
            stored_variant["city"].alias("stored_city"),
        )
        .filter(col("variants") > 1)
    )
