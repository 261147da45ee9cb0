"""Sequential pure-Python reference implementation of the load rules, used to verify Spark output."""

import csv
import io
import math
import re
from collections import defaultdict
from datetime import date

from wardline.functions.parsing import MISSING_TOKENS
from wardline.schema import (
    CAPACITY,
    FEEDS,
    HOSPITAL,
    HOSPITAL_ATTRIBUTES,
    MEASURE_HEADERS,
    MEASURES,
    LOCATION_COLUMNS,
    Feed,
)

NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def to_date(text: str | None) -> date | None:
    date_match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
    try:
        return date(*map(int, date_match.groups())) if date_match else None
    except ValueError:
        return None


def to_number(text: str | None) -> float | None:
    is_valid = (
        text
        and re.fullmatch(f" *{NUMBER_PATTERN} *", text)
        and math.isfinite(float(text))
    )
    return float(text) if is_valid else None


def parse_date_from_path(path: str) -> date | None:
    month_match = re.search(r"-([0-9]{4}-[0-9]{2})\.csv\Z", path)
    return to_date(f"{month_match[1]}-15") if month_match else None


def _pad_code(code: str | None) -> str | None:
    return code and "0" * (5 - len(code)) + code


def _drop_missing_values(raw_row: dict) -> dict:
    return {
        name: value
        for name, value in raw_row.items()
        if value not in (None, *MISSING_TOKENS)
    }


def clean_capacity_row(raw_row: dict) -> dict:
    """Clean a raw capacity row and record any validation failure in ``defect``."""
    values = _drop_missing_values(raw_row)
    row = {
        column: values.get(column)
        for column in ("hospital_pk", "hospital_name", "address", "city", "state")
    }
    row["zipcode"] = _pad_code(values.get("zip"))
    row["fips_code"] = values.get("fips_code") and _pad_code(
        values["fips_code"].removesuffix(".0")
    )
    point_match = re.fullmatch(
        rf"POINT \(({NUMBER_PATTERN}) ({NUMBER_PATTERN})\)",
        values.get("geocoded_hospital_address", ""),
    )
    coordinates = (
        [to_number(text) for text in point_match.groups()] if point_match else [None]
    )
    row["longitude"], row["latitude"] = (
        (None, None) if None in coordinates else coordinates
    )
    row["collection_week"] = to_date(values.get("collection_week"))
    row["unreadable"] = "collection_week" in values and not row["collection_week"]
    for name, header in MEASURE_HEADERS.items():
        number = to_number(values.get(header))
        row["unreadable"] |= header in values and number is None
        row[name] = None if number == -999999 else number

    (
        adult_beds,
        pediatric_beds,
        adult_used,
        pediatric_used,
        icu_beds,
        icu_used,
        covid_total,
        covid_icu,
    ) = (row[name] for name in MEASURES)
    limit_checks = {
        "icu": (icu_used, icu_beds),
        "adult": (adult_used, adult_beds),
        "pediatric": (pediatric_used, pediatric_beds),
        "covid": (covid_icu, covid_total),
    }
    defects = [
        name
        for name, pair in limit_checks.items()
        if None not in pair and pair[0] > pair[1]
    ]
    defects += ["negative" for name in MEASURES if (row[name] or 0) < 0]
    has_invalid_values = row["unreadable"] or len(row["fips_code"] or "") > 5
    is_malformed = has_invalid_values or _has_invalid_required_fields(
        row, "collection_week"
    )
    return row | {"defect": "malformed" if is_malformed else next(iter(defects), None)}


def quality(raw_row: dict, snapshot_date: date | None) -> dict:
    """Clean a raw quality row and record any validation failure in ``defect``."""
    values = _drop_missing_values(raw_row)
    rating = values.get("hospital_overall_rating", "").strip()
    emergency_flag = values.get("emergency_services", "").strip().lower()
    row = {column: values.get(column) for column in ("address", "city", "state")} | {
        "hospital_pk": values.get("facility_id"),
        "hospital_name": values.get("facility_name"),
        "zipcode": _pad_code(values.get("zip_code")),
        "type_of_hospital": values.get("hospital_type"),
        "type_of_ownership": values.get("hospital_ownership"),
        "emergency_services": {"yes": True, "no": False}.get(emergency_flag),
        "quality_rating": rating if rating in set("12345") else "Not Available",
        "date_updated": snapshot_date,
    }
    return row | {
        "defect": (
            "malformed" if _has_invalid_required_fields(row, "date_updated") else None
        )
    }


def _has_invalid_required_fields(row: dict, date_column: str) -> bool:
    required_values = [
        row[name] for name in ("hospital_pk", "hospital_name", "zipcode", date_column)
    ]
    return None in required_values or len(row["zipcode"]) > 5


def parse_csv_records(body: str) -> list[list[str]]:
    """Parse CSV text with the standard library, skipping empty lines."""
    buffer = io.StringIO(body.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline="")
    return [record for record in csv.reader(buffer) if record]


def read_csv(body: str, feed: Feed) -> list[dict]:
    """Return each row's required fields by raw column name, or no rows if a header is missing."""
    header, *records = parse_csv_records(body) or [[]]
    if not set(feed.headers.values()) <= set(header):
        return []
    column_indexes = {
        name: header.index(header_name) for name, header_name in feed.headers.items()
    }
    return [
        {
            name: record[index] or None if index < len(record) else None
            for name, index in column_indexes.items()
        }
        for record in records
    ]


class Database:
    """In-memory model of the four tables, indexed by primary key, with a ledger of file loads."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.locations = {row["zipcode"]: row for row in tables.get("locations", [])}
        self.hospitals = {
            row["hospital_pk"]: dict.fromkeys(HOSPITAL.columns) | row
            for row in tables.get("hospital", [])
        }
        self.history = {
            feed: {_key(feed, row): row for row in tables.get(feed.target.name, [])}
            for feed in FEEDS.values()
        }
        self.ledger: list[tuple] = []
        self.failures: list[tuple] = []

    def tables(self) -> dict[str, list[dict]]:
        indexed_tables = {"locations": self.locations, "hospital": self.hospitals}
        indexed_tables |= {
            feed.target.name: rows for feed, rows in self.history.items()
        }
        return {name: list(rows.values()) for name, rows in indexed_tables.items()}

    def load_waiting(
        self, tables: dict[str, list[dict]], *feed_names: str
    ) -> "Database":
        for file in sorted(tables["feed_files"], key=lambda row: row["load_id"]):
            if file["feed"] in feed_names:
                feed = FEEDS[file["feed"]]
                raw_rows = [
                    row
                    for row in tables[feed.raw.name]
                    if row["load_id"] == file["load_id"]
                ]
                raw_rows.sort(key=lambda row: row["record_id"])
                date_arg = file["date_arg"]
                snapshot_date = (
                    parse_date_from_path(file["file_path"])
                    if date_arg is None
                    else to_date(date_arg)
                )
                self._record(file["load_id"], feed, raw_rows, snapshot_date)
        return self

    def load_inbox(self, files: list[dict]) -> "Database":
        for file in sorted(files, key=lambda row: row["file_id"]):
            feed = FEEDS[file["feed"]]
            snapshot_date = parse_date_from_path(file["file_path"])
            if set(feed.headers.values()) <= set(
                next(iter(parse_csv_records(file["body"])), [])
            ):
                self._record(
                    file["file_id"], feed, read_csv(file["body"], feed), snapshot_date
                )
            else:
                self.ledger.append((file["file_id"], "refused", *[None] * 7))
        return self

    def _record(
        self, load_id: int, feed: Feed, raw_rows: list[dict], snapshot_date: date | None
    ) -> None:
        rows = [
            clean_capacity_row(row) if feed is CAPACITY else quality(row, snapshot_date)
            for row in raw_rows
        ]
        for cause, row_indexes in self._causes(feed, rows).items():
            first_row = rows[row_indexes[0]]
            identifiers = (*_key(feed, first_row), first_row["zipcode"])
            self.failures.append(
                (load_id, cause, len(row_indexes), row_indexes[0] + 1, *identifiers)
            )
        counters = self._load(feed, rows)
        status = "loaded" if counters else "failed"
        self.ledger.append((load_id, status, len(rows), *(counters or [None] * 6)))

    def _causes(self, feed: Feed, rows: list[dict]) -> dict[str, list[int]]:
        well_formed_rows = [row for row in rows if row["defect"] != "malformed"]
        known_zipcodes = self.locations.keys() | {
            row["zipcode"] for row in well_formed_rows if row["state"] and row["city"]
        }
        causes = defaultdict(list)
        seen_hospitals = set()
        seen_keys = set()
        for row_index, row in enumerate(rows):
            failure_flags = {
                name: row["defect"] == name for name in ("malformed", "negative")
            }
            if row["defect"] != "malformed":
                is_first = row["hospital_pk"] not in seen_hospitals
                failure_flags["no_location"] = (
                    is_first and row["zipcode"] not in known_zipcodes
                )
                seen_hospitals.add(row["hospital_pk"])
            if row["defect"] in (None, "negative"):
                failure_flags["already_stored"] = _key(feed, row) in self.history[feed]
                failure_flags["repeat"] = _key(feed, row) in seen_keys
                seen_keys.add(_key(feed, row))
            for cause in filter(failure_flags.get, failure_flags):
                causes[cause].append(row_index)
        return causes

    def _load(self, feed: Feed, rows: list[dict]) -> tuple[int, ...] | None:
        new_locations = {}
        skipped_locations = set()
        first_row_by_hospital = {}
        for row in rows:
            first_row_by_hospital.setdefault(row["hospital_pk"], row)
            location = tuple(row[name] for name in LOCATION_COLUMNS)
            if row["zipcode"] not in self.locations and None in location:
                skipped_locations.add(location)
            elif row["zipcode"] not in self.locations:
                new_locations.setdefault(
                    row["zipcode"], dict(zip(LOCATION_COLUMNS, location, strict=True))
                )
        valid_rows = [row for row in rows if row["defect"] is None]
        rows_by_key = {_key(feed, row): row for row in valid_rows}
        if (
            any(row["defect"] in ("malformed", "negative") for row in rows)
            or {row["zipcode"] for row in first_row_by_hospital.values()}
            - self.locations.keys()
            - new_locations.keys()
            or len(rows_by_key) < len(valid_rows)
            or rows_by_key.keys() & self.history[feed].keys()
        ):
            return None

        inserted = updated = 0
        for key, row in first_row_by_hospital.items():
            existing_row = self.hospitals.get(key)
            default_row = {"hospital_pk": key, **dict.fromkeys(HOSPITAL_ATTRIBUTES)}
            self.hospitals[key] = (existing_row or default_row) | {
                name: row[name] for name in feed.overwrites
            }
            inserted += existing_row is None
            updated += existing_row not in (None, self.hospitals[key])
        self.locations |= new_locations
        self.history[feed] |= rows_by_key
        return (
            len(new_locations),
            len(skipped_locations),
            inserted,
            updated,
            len(rows_by_key),
            len(rows) - len(rows_by_key),
        )


def _key(feed: Feed, row: dict) -> tuple:
    return tuple(row[name] for name in feed.target.key)
