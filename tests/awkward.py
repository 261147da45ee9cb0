"""A small edge-case dataset with frequent ties, nulls, duplicates and boundary values.

All data is synthetic, and much of it is deliberately malformed.
"""

import random
from datetime import timedelta

from tests.support import (
    capacity_row,
    fact,
    hospital,
    location,
    quality_row,
    snapshot,
    build_feed_tables,
    week,
)
from wardline.schema import RATINGS

HOSPITAL_KEYS = [f"{number:03d}" for number in range(36)] + [
    "0L1",
    "a",
    "B",
    "é",
    "\U0001f3e5",
    "ｚ",
]
ZIPS = ["00801", "10001", "10001", "10001", "20002", "30003", "40004"]
NAMES = [
    "MERCY",
    " mercy\t",
    "MERCY  ",
    "MERCI",
    'St. Luke\'s, "East"',
    "TWO\nLINES",
    "CAFÉ",
    " ",
]
ADDRESSES = [
    None,
    "",
    " ",
    "1 MAIN ST",
    "1  main st",
    *[f"{number} SIDE RD" for number in range(9)],
]
COORDINATES = [
    *[
        (179.9, 51.0),
        (-179.9, 51.0),
        (180.0, 51.1),
        (-180.0, 51.1),
        (0.0, 90.0),
        (77.0, 90.0),
    ],
    *[(-80.0, 35.0)] * 4,
    *[(-80.1, 35.0), (-79.9, 35.0), (-80.0, 35.3), (-80.0, 35.6), (100.0, -35.0)],
    *[(0.0, 0.0), (-0.0, 0.0), (None, 3.0), (None, None), (200.0, 10.0)],
]
VALID_MEASURE_STRINGS = ["10"] * 9 + [
    None,
    "NA",
    "",
    "-999999",
    "-9.99999e5",
    " 9 ",
    "1e1",
    "8",
    "0",
    "7.9",
]
INVALID_MEASURE_STRINGS = [
    "-1",
    "11",
    "<4",
    "inf",
    "1e999",
    "7d",
    "0x1p3",
    "\t3",
    "3\n",
    "1,2",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate stored tables and pending files, including orphan rows and misaligned week dates."""
    rng = random.Random(seed)
    states = {
        "00801": "VI",
        "10001": "AA",
        "20002": "aa",
        "30003": "O'K",
        "99999": "ÉÉ",
    }
    hospitals = [
        hospital(
            key,
            hospital_name=rng.choice(NAMES),
            address=rng.choice(ADDRESSES),
            zipcode=rng.choice(ZIPS),
            fips_code=rng.choice([None, "01001", "01003"]),
            **dict(
                zip(("longitude", "latitude"), rng.choice(COORDINATES), strict=True)
            ),
        )
        for key in HOSPITAL_KEYS[2:]
    ]
    snapshots = [
        snapshot(
            key,
            week(week_number),
            rng.choice(RATINGS),
            type_of_hospital=rng.choice([None, "Acute", "Acute", "Rural"]),
            type_of_ownership=rng.choice([None, "Public", "public", "Private"]),
            emergency_services=rng.choice([None, True, False]),
        )
        for key in HOSPITAL_KEYS
        for week_number in (-9, 2, 8, 20)
        if rng.random() < 0.5
    ]
    return _generate_pending_files(rng) | {
        "locations": [location(zipcode, state) for zipcode, state in states.items()],
        "hospital": hospitals,
        "weekly_logs": [
            row for key in HOSPITAL_KEYS[1:-1] for row in _generate_history(rng, key)
        ],
        "hospital_quality": snapshots,
    }


def _generate_history(rng: random.Random, hospital_key: str) -> list[dict]:
    rows, measures = [], {}
    for week_number in range(rng.choice([0, 0, 0, 6]), rng.choice([14, 14, 14, 14, 9])):
        if not measures or rng.random() < 0.6:
            for limit_key, used_key in (
                ("aa", "ao"),
                ("pa", "po"),
                ("ia", "io"),
                ("ch", "ci"),
            ):
                measures[limit_key] = rng.choice(
                    [None, 0, 10, 10, 10, 10, 10, 30, 31, 3]
                )
                used = rng.choice([None, 0, -0.0, 2.5, 8, 9, 9, 10])
                measures[used_key] = (
                    min(used, measures[limit_key])
                    if used and measures[limit_key]
                    else used
                )
        if week_number != 4 and rng.random() < 0.9:
            rows.append(fact(hospital_key, week_number, **measures))
        if week_number == 10 and rng.random() < 0.2:
            rows.append(
                fact(hospital_key, week_number)
                | {"collection_week": week(week_number) + timedelta(days=3)}
            )
    return rows


def _generate_pending_files(rng: random.Random) -> dict[str, list[dict]]:
    def sample_value(rare_values: list, common_values: list):
        return rng.choice(rare_values if rng.random() < 0.04 else common_values)

    def random_hospital_key() -> str | None:
        return sample_value([None, "NA", ""], [*HOSPITAL_KEYS, "new", *["005"] * 20])

    def random_address_fields() -> dict:
        return {
            "address": rng.choice(ADDRESSES),
            "city": rng.choice(["ALPHA", "Alpha", "BETA", None]),
            "state": sample_value([None, "null"], ["AA", "BB"]),
        }

    def random_zipcode() -> str | None:
        return sample_value(
            [None, "10001-22", "N/A"], [*ZIPS, "801", str(rng.randrange(60))]
        )

    def random_capacity_row() -> dict:
        measure_names = ("aa", "ao", "pa", "po", "ia", "io", "ch", "ci")
        limit_values = {
            name: ["10"] * 6 + [None, "0"] for name in ("aa", "pa", "ia", "ch")
        }
        points = [
            None,
            "POINT (-80 35.0)",
            "POINT (1e1 -.5)",
            "POINT (1  2)",
            "POINT (1e999 2)",
        ]
        weeks = [str(week(week_number)) for week_number in range(10, 30)]
        edge_case_weeks = [None, "2022-02-30", "2022-12", " 2022-12-02", "2023-1-6"]
        return capacity_row(
            random_hospital_key(),
            hospital_name=sample_value([None, "nan"], NAMES),
            zip=random_zipcode(),
            fips_code=sample_value(
                ["123456", "1.00"], [None, "1001", "1001.0", "01003"]
            ),
            geocoded_hospital_address=rng.choice(points),
            collection_week=sample_value(edge_case_weeks, weeks),
            **{
                name: sample_value(
                    INVALID_MEASURE_STRINGS,
                    limit_values.get(name, VALID_MEASURE_STRINGS),
                )
                for name in measure_names
            },
            **random_address_fields(),
        )

    def random_quality_row() -> dict:
        return quality_row(
            random_hospital_key(),
            rng.choice([None, "1", "\t2", "3\u00a0", "\u20034", "5", "3.0", "04", "6"]),
            facility_name=sample_value([None], NAMES),
            zip_code=random_zipcode(),
            hospital_ownership=rng.choice([None, "Public", "n/a"]),
            emergency_services=rng.choice([None, " YES ", "no\u00a0", "Y", "true"]),
            **random_address_fields(),
        )

    boundary_date = str(week(20) - timedelta(days=90))
    dates = [boundary_date, str(week(20)), "2022-12-2", str(week(20)), "soon", None]
    files = [
        [random_capacity_row() for _ in range(size)]
        for size in (90, 0, 300, 60, 120, 1)
    ]
    files += [(day, [random_quality_row() for _ in range(40)]) for day in dates]
    rng.shuffle(files)
    return build_feed_tables(*files)
