"""Schemas and column names for the four stored tables and the two raw feeds that populate them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Table:
    """A table definition: column names and Spark types, constraints and partition column."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition: str | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame, partition: str | None = None) -> "Table":
        """Build a table definition from the schema of ``df``."""
        return cls(name, dict(df.dtypes), partition=partition)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, for reading without schema inference."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())


WEEK = "collection_week"
SNAPSHOT_DATE = "date_updated"

# Unique key and sort order of feed rows: file arrival order, then position within the file.
FEED_ORDER = ("load_id", "record_id")

ADULT_AVAILABLE = "adult_beds_available_avg"
PEDIATRIC_AVAILABLE = "pediatric_beds_available_avg"
ADULT_OCCUPIED = "adult_beds_occupied_avg"
PEDIATRIC_OCCUPIED = "pediatric_beds_occupied_avg"
ICU_AVAILABLE = "icu_beds_available_avg"
ICU_OCCUPIED = "icu_beds_occupied_avg"
COVID_INPATIENTS = "confirmed_covid_hospitalized_avg"
COVID_ICU = "confirmed_covid_icu_avg"

# Maps the stored column name of each seven-day average to its header in a capacity file.
MEASURE_HEADERS = {
    ADULT_AVAILABLE: "all_adult_hospital_beds_7_day_avg",
    PEDIATRIC_AVAILABLE: "all_pediatric_inpatient_beds_7_day_avg",
    ADULT_OCCUPIED: "all_adult_hospital_inpatient_bed_occupied_7_day_avg",
    PEDIATRIC_OCCUPIED: "all_pediatric_inpatient_bed_occupied_7_day_avg",
    ICU_AVAILABLE: "total_icu_beds_7_day_avg",
    ICU_OCCUPIED: "icu_beds_used_7_day_avg",
    COVID_INPATIENTS: "inpatient_beds_used_covid_7_day_avg",
    COVID_ICU: "staffed_icu_adult_patients_confirmed_covid_7_day_avg",
}
MEASURES = tuple(MEASURE_HEADERS)

# The quality ratings, in report order.
NOT_RATED = "Not Available"
RATINGS = ("1", "2", "3", "4", "5", NOT_RATED)

# Fixed width of stored ZIP and county FIPS codes.
CODE_LENGTH = 5

# Both feeds provide the identity columns; only the capacity feed provides the site columns.
HOSPITAL_IDENTITY_COLUMNS = ("hospital_name", "address", "zipcode")
HOSPITAL_SITE_COLUMNS = ("longitude", "latitude", "fips_code")

LOCATIONS = Table(
    "locations",
    {"zipcode": "string", "state": "string", "city": "string"},
    key=("zipcode",),
    required=("zipcode", "state", "city"),
)
LOCATION_COLUMNS = tuple(LOCATIONS.columns)

HOSPITAL = Table(
    "hospital",
    {
        "hospital_pk": "string",
        "hospital_name": "string",
        "address": "string",
        "longitude": "double",
        "latitude": "double",
        "fips_code": "string",
        "zipcode": "string",
    },
    key=("hospital_pk",),
    required=("hospital_pk", "hospital_name", "zipcode"),
)
HOSPITAL_ATTRIBUTES = tuple(
    name for name in HOSPITAL.columns if name not in HOSPITAL.key
)

WEEKLY_LOGS = Table(
    "weekly_logs",
    {"hospital_pk": "string", WEEK: "date", **dict.fromkeys(MEASURES, "double")},
    key=("hospital_pk", WEEK),
    required=("hospital_pk", WEEK),
    partition=WEEK,
)

HOSPITAL_QUALITY = Table(
    "hospital_quality",
    {
        "hospital_pk": "string",
        SNAPSHOT_DATE: "date",
        "quality_rating": "string",
        "type_of_hospital": "string",
        "type_of_ownership": "string",
        "emergency_services": "boolean",
    },
    key=("hospital_pk", SNAPSHOT_DATE),
    required=("hospital_pk", SNAPSHOT_DATE, "quality_rating"),
    partition=SNAPSHOT_DATE,
)

STORED_TABLES = (LOCATIONS, HOSPITAL, WEEKLY_LOGS, HOSPITAL_QUALITY)

FEED_FILES = Table(
    "feed_files",
    {
        "load_id": "bigint",
        "feed": "string",
        "file_path": "string",
        "date_arg": "string",
        "received_at": "timestamp_ntz",
    },
    key=("load_id",),
)

INBOX_FILES = Table(
    "inbox_files",
    {"file_id": "bigint", "feed": "string", "file_path": "string", "body": "string"},
    key=("file_id",),
)


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed: its required headers, target table and the attributes it may update."""

    name: str
    headers: Mapping[str, str]
    """Maps each raw column name to its required CSV header."""
    target: Table
    """The history table that the feed is loaded into."""
    overwrites: tuple[str, ...]
    """The hospital attributes that the feed overwrites."""

    @property
    def raw(self) -> Table:
        """The raw table, with source fields as strings. ``remarks`` is kept only in quarantine."""
        fields = dict.fromkeys([*self.headers, "remarks"], "string")
        return Table(
            f"{self.name}_feed", {"record_id": "bigint", "load_id": "bigint", **fields}
        )

    @property
    def date_column(self) -> str:
        """The date column in the target table's composite key."""
        return self.target.key[1]


# The required headers of a capacity file.
_CAPACITY_HEADERS = (
    "hospital_pk",
    "state",
    "hospital_name",
    "address",
    "city",
    "zip",
    "fips_code",
    "geocoded_hospital_address",
    "collection_week",
    *MEASURE_HEADERS.values(),
)

# The required headers of a quality file, keyed by raw column name.
_QUALITY_HEADERS = {
    "facility_id": "Facility ID",
    "facility_name": "Facility Name",
    "address": "Address",
    "city": "City",
    "state": "State",
    "zip_code": "ZIP Code",
    "county_name": "County Name",
    "hospital_type": "Hospital Type",
    "hospital_ownership": "Hospital Ownership",
    "emergency_services": "Emergency Services",
    "hospital_overall_rating": "Hospital overall rating",
}

CAPACITY = Feed(
    "capacity",
    {name: name for name in _CAPACITY_HEADERS},
    WEEKLY_LOGS,
    HOSPITAL_ATTRIBUTES,
)
QUALITY = Feed("quality", _QUALITY_HEADERS, HOSPITAL_QUALITY, HOSPITAL_IDENTITY_COLUMNS)
FEEDS = {feed.name: feed for feed in (CAPACITY, QUALITY)}
