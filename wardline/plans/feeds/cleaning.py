"""Parse and validate raw rows from the capacity and quality feeds.

Cleaning and validation are row-level transformations and need no shuffle. Columns outside the
feed's raw schema, such as a quality file's snapshot date, pass through unchanged.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from wardline.functions import parsing
from wardline.functions.logic import pushdown_barrier
from wardline.functions.parsing import null_if_missing
from wardline.functions.rules import failed_rule, has_negative_measure
from wardline.schema import (
    CAPACITY,
    CODE_LENGTH,
    FEED_FILES,
    HOSPITAL,
    MEASURE_HEADERS,
    MEASURES,
    QUALITY,
    SNAPSHOT_DATE,
    WEEK,
    Feed,
)
from wardline.sources.tables import TableSource

MALFORMED = "malformed"
NEGATIVE = "negative"


def with_snapshot_date(files: DataFrame) -> DataFrame:
    """Add each file's snapshot date, derived from its ``date_arg`` and ``file_path``."""
    date = parsing.snapshot_date(col("date_arg"), col("file_path"))
    return files.withColumn(SNAPSHOT_DATE, date)


def read_pending_rows(tables: TableSource, feed: Feed) -> DataFrame:
    """Read a feed's raw rows, adding the file's snapshot date to quality rows."""
    raw = tables.read(feed.raw)
    if feed is CAPACITY:
        return raw
    dates = with_snapshot_date(tables.read(FEED_FILES)).select("load_id", SNAPSHOT_DATE)
    return raw.join(dates, "load_id", "left")


def _passthrough_columns(raw: DataFrame, feed: Feed) -> list[str]:
    return [name for name in raw.columns if name not in feed.raw.columns]


def parse_capacity(raw: DataFrame, latitude_first: bool = False) -> DataFrame:
    """Parse raw capacity rows into the target column names and types.

    The ``unreadable`` struct flags whether the week and each measure is present but unparseable.
    Set ``latitude_first`` for sources that write ``POINT (latitude longitude)``.
    """
    columns = _capacity_columns(latitude_first)
    return raw.select(
        "record_id", "load_id", *columns, *_passthrough_columns(raw, CAPACITY)
    )


@cache
def _capacity_columns(latitude_first: bool) -> tuple[Column, ...]:
    """Build all capacity cleaning expressions as a single projection.

    Within one projection, subexpression elimination evaluates a repeated expression once, in its
    own method. With several projections, the generated code exceeds the JVM's compilation limit.
    """
    measures = {
        name: parsing.parse_number(header) for name, header in MEASURE_HEADERS.items()
    }
    week = parsing.parse_date(col(WEEK))
    point = parsing.parse_point(col("geocoded_hospital_address"))
    longitude, latitude = reversed(point) if latitude_first else point
    parse_errors = [(week.isNull() & parsing.is_present(WEEK)).alias(WEEK)]
    parse_errors += [
        (~parsing.is_finite(value)).alias(name) for name, value in measures.items()
    ]
    text_columns = ("hospital_pk", "state", "hospital_name", "address", "city")
    return (
        *[null_if_missing(name).alias(name) for name in text_columns],
        parsing.pad_code(null_if_missing("zip")).alias("zipcode"),
        parsing.parse_fips(null_if_missing("fips_code")).alias("fips_code"),
        longitude.alias("longitude"),
        latitude.alias("latitude"),
        week.alias(WEEK),
        *[parsing.clean_measure(value).alias(name) for name, value in measures.items()],
        struct(*parse_errors).alias("unreadable"),
    )


def clean_capacity(raw: DataFrame, latitude_first: bool = False) -> DataFrame:
    """Apply :func:`parse_capacity` and collapse ``unreadable`` into one flag per row."""
    has_parse_error = greatest(
        lit(False), *[f"unreadable.{name}" for name in (WEEK, *MEASURES)]
    )
    return parse_capacity(raw, latitude_first).withColumn("unreadable", has_parse_error)


def clean_quality(raw: DataFrame) -> DataFrame:
    """Parse raw quality rows into the target column names and types, dropping the county."""
    return raw.select(
        "record_id",
        "load_id",
        null_if_missing("facility_id").alias("hospital_pk"),
        null_if_missing("facility_name").alias("hospital_name"),
        *[null_if_missing(name).alias(name) for name in ("address", "city", "state")],
        parsing.pad_code(null_if_missing("zip_code")).alias("zipcode"),
        null_if_missing("hospital_type").alias("type_of_hospital"),
        null_if_missing("hospital_ownership").alias("type_of_ownership"),
        parsing.parse_yes_no(col("emergency_services")).alias("emergency_services"),
        parsing.parse_rating(col("hospital_overall_rating")).alias("quality_rating"),
        *_passthrough_columns(raw, QUALITY),
    )


def clean(feed: Feed, raw: DataFrame) -> DataFrame:
    """Clean the raw rows of either feed."""
    return clean_capacity(raw) if feed is CAPACITY else clean_quality(raw)


def check(feed: Feed, raw: DataFrame) -> DataFrame:
    """Clean and validate raw rows, adding ``feed``, ``defect`` and ``flaw`` columns.

    ``defect`` is the first applicable rejection reason: ``malformed``, the name of a failed row
    rule, or ``negative``. It is null for valid rows. ``flaw`` describes why a row is malformed.
    """
    flagged = (
        clean(feed, raw).withColumn("flaw", _malformed_reason(feed)).drop("unreadable")
    )
    return flagged.select(
        "*", _rejection_reason(feed).alias("defect"), lit(feed.name).alias("feed")
    )


@cache
def _malformed_reason(feed: Feed) -> Column:
    reasons = [when(isnull(name), f"no {name}") for name in HOSPITAL.required]
    reasons.append(when(isnull(feed.date_column), f"no readable {feed.date_column}"))
    reasons.append(when(length("zipcode") > CODE_LENGTH, "zipcode too long"))
    if feed is CAPACITY:
        reasons.append(when(length("fips_code") > CODE_LENGTH, "fips_code too long"))
        reasons.append(when(col("unreadable"), "unreadable measure"))
    return coalesce(*reasons)


@cache
def _rejection_reason(feed: Feed) -> Column:
    reasons = [when(isnotnull("flaw"), MALFORMED)]
    if feed is CAPACITY:
        reasons += [failed_rule(), when(has_negative_measure(), NEGATIVE)]
    return pushdown_barrier(coalesce(*reasons))


def is_well_formed() -> Column:
    """Return a predicate for checked rows that parse and have a hospital, location and date."""
    return ~col("defect").eqNullSafe(MALFORMED)


def is_valid() -> Column:
    """Return a predicate for checked rows that passed validation and can be stored."""
    return isnull("defect")


def read_well_formed_rows(tables: TableSource, feed: Feed) -> DataFrame:
    """Read a feed's well-formed pending rows, including those that fail a row rule."""
    return check(feed, read_pending_rows(tables, feed)).filter(is_well_formed())


def get_valid_rows(feed: Feed, raw: DataFrame) -> DataFrame:
    """Clean ``raw`` and return the rows that pass validation."""
    return check(feed, raw).filter(is_valid())
