"""Test fuzzy name matching against brute force and record linkage against synthetic ID changes."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from tests.support import (
    assert_same_rows,
    fact,
    hospital,
    read_folder,
    collect_sorted,
    sample_folder,
)
from wardline.operators.similarity import find_similar_pairs
from wardline.plans.identity.queries import (
    hospital_identity_groups,
    link_renumbered_hospitals,
    similar_hospital_names,
)
from wardline.sources.scratch import Scratch


def bounded_edit_distance(a: str, b: str, limit: int = 2) -> int:
    """Return the edit distance if it is at most ``limit``, otherwise a value above ``limit``."""
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not (a and b and limit):
        return max(len(a), len(b))
    suffix_pairs = ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    return 1 + min(bounded_edit_distance(*pair, limit - 1) for pair in suffix_pairs)


def reference_best_matches(hospitals: list[dict]) -> list[tuple]:
    by_zip = defaultdict(list)
    matches = defaultdict(list)
    for row in hospitals:
        upper_name = re.sub(
            "[a-z]", lambda match: match[0].upper(), row["hospital_name"]
        )
        name = re.sub("[ \t\r\n]+", " ", upper_name).strip(" ")
        by_zip[row["zipcode"]].append((row["hospital_pk"], name))
    for members in by_zip.values():
        for (key, name), (other_key, other_name) in combinations(members, 2):
            if (distance := bounded_edit_distance(name, other_name)) <= 2:
                matches[key].append((distance, other_key))
                matches[other_key].append((distance, key))
    return [
        (key, min(candidates)[1], min(candidates)[0], len(candidates))
        for key, candidates in matches.items()
    ]


def generate_misspelled_names(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic names with up to three random typos each."""
    base_names = [
        "",
        "AB",
        "MERCY GENERAL HOSPITAL",
        "ÉCOLE DE SANTÉ",
        "市立病院",
        "\U0001f3e5 CARE 12",
    ]
    names = []
    for _ in range(count):
        name = rng.choice([*base_names, "SAINT " * 12 + "CLINIC"])
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(name) + 1)
            replacement = rng.choice(
                ["", "E", "x", "Z", "7", " ", "é", "院", "\U0001f3e5"]
            )
            name = name[:position] + replacement + name[position + rng.randrange(2) :]
        names.append(name)
    return names


@pytest.mark.parametrize("bucket_size", [1, 20, 1000])
def test_finds_all_similar_pairs_for_each_bucket_size(spark, bucket_size):
    texts = sorted(set(generate_misspelled_names(random.Random(bucket_size), 400)))
    pairs = [
        (a, b, bounded_edit_distance(a, b)) for a in texts for b in texts if a != b
    ]
    df = spark.createDataFrame(
        [(0, text) for text in texts] + [(1, "AB")], ["block", "text"]
    )
    result_df = find_similar_pairs(df, Scratch(spark), bucket_size)
    assert_same_rows(result_df, [(0, *pair) for pair in pairs if pair[2] <= 2])


def test_similar_names_with_skewed_zip_codes(spark, folder):
    rng = random.Random(9)
    hospitals = [
        hospital(f"k{rng.random()}", hospital_name=name, zipcode=rng.choice("11112"))
        for name in generate_misspelled_names(rng, 600)
    ]
    long_prefix = "".join(rng.choices("ABCDEFGH ", k=5000))
    hospitals += [
        hospital(key, hospital_name=long_prefix + key, zipcode="1")
        for key in ("X", "YZ", "UVW")
    ]
    result_df = similar_hospital_names(spark, folder(hospital=hospitals))
    assert_same_rows(result_df, reference_best_matches(hospitals))


def test_similar_names_on_sample_data(spark):
    expected = reference_best_matches(
        read_folder(sample_folder("sf0.1"), "hospital")["hospital"]
    )
    assert_same_rows(similar_hospital_names(spark, sample_folder("sf0.1")), expected)


def test_high_frequency_name_is_counted_without_enumerating_pairs(spark, folder):
    same_name_hospitals = [
        hospital(f"m{i:06d}", hospital_name="Mercy", address=f"{i} ST")
        for i in range(100_000)
    ]
    random_names = [random.Random(seed).randbytes(8).hex() for seed in range(100)]
    chained_hospitals = [
        hospital(
            f"c{i:03d}", hospital_name=random_names[i // 2], address=f"{-i // 2} st"
        )
        for i in range(200)
    ]
    data_dir = folder(
        hospital=[*same_name_hospitals, *chained_hospitals, hospital("alone")]
    )
    groups_df = (
        hospital_identity_groups(spark, data_dir)
        .groupBy("group_pk", "group_size")
        .count()
    )
    assert collect_sorted(groups_df) == [("alone", 1, 1), ("c000", 100_200, 100_200)]
    matches_df = similar_hospital_names(spark, data_dir).filter("matches > 1")
    assert collect_sorted(matches_df.groupBy("match_pk", "matches").count()) == [
        ("m000000", 99_999, 99_999),
        ("m000001", 99_999, 1),
    ]


def test_linkage_detects_synthetic_id_changes(spark, folder):
    tables = read_folder(sample_folder("sf0.01"), "hospital", "weekly_logs")
    rng = random.Random(11)
    history = defaultdict(list)
    for row in sorted(
        tables["weekly_logs"], key=lambda record: record["collection_week"]
    ):
        history[row["hospital_pk"]].append(row)
    eligible = [
        record
        for record in tables["hospital"]
        if len(history[record["hospital_pk"]]) > 36
    ]
    expected_links = {}
    sampled = rng.sample(eligible, 160)
    closed_keys = {record["hospital_pk"] for record in sampled[120:]}
    dropped_row_ids = {
        id(row)
        for key in sorted(closed_keys)
        for row in history[key][rng.randrange(5, 30) :]
    }
    tables["weekly_logs"] = [
        row for row in tables["weekly_logs"] if id(row) not in dropped_row_ids
    ]
    for original in sampled[:120]:
        key, name = original["hospital_pk"], original["hospital_name"]
        expected_links[key] = f"new-{key}"
        changes = [
            {"hospital_name": name[:3] + name[4:]},
            {"hospital_name": name.lower().replace("hospital", "hosp.")},
            {"hospital_name": f"RENAMED {key[::-1]}"},
            {"address": "1 NEW ROAD", "longitude": None},
        ]
        tables["hospital"].append(
            original | {"hospital_pk": expected_links[key]} | rng.choice(changes)
        )
        for row in history[key][rng.randrange(5, 30) :]:
            row["hospital_pk"] = expected_links[key]

    links = collect_sorted(
        link_renumbered_hospitals(spark, folder(**tables)), "old_pk", "new_pk"
    )
    assert len(links) == len(dict(links)) == len({new_pk for _, new_pk in links})
    is_correct = [
        expected_links[old_pk] == new_pk
        for old_pk, new_pk in links
        if old_pk in expected_links
    ]
    assert all(is_correct) and len(is_correct) >= 0.95 * len(expected_links)
    assert len(closed_keys & dict(links).keys()) <= 0.05 * len(closed_keys)


def test_linkage_selects_successor_by_matching_attributes_and_timing(spark, folder):
    shared_location = {"address": "1 HEAD OFFICE", "longitude": 1.0, "latitude": 1.0}
    cases = {
        "old": (range(4), {"hospital_name": "Mercy Medical Center", **shared_location}),
        "heir": (range(5, 30), {"hospital_name": "MERCI MED. CTR", **shared_location}),
        "too late": (
            range(25, 30),
            {"hospital_name": "Mercy Medical Center", **shared_location},
        ),
        "elsewhere": (
            range(4, 30),
            {"hospital_name": "Mercy Medical Center", "zipcode": "2"},
        ),
        "vague": (range(9), shared_location),
        "tenant one": (range(9, 30), shared_location),
        "tenant two": (range(9, 30), shared_location),
        "closed": (range(4), {}),
    }
    data_dir = folder(
        hospital=[
            hospital(key, **attributes) for key, (_, attributes) in cases.items()
        ],
        weekly_logs=[
            fact(key, week_index, aa=50)
            for key, (weeks, _) in cases.items()
            for week_index in weeks
        ],
    )
    links_df = link_renumbered_hospitals(spark, data_dir)
    assert collect_sorted(
        links_df, "old_pk", "new_pk", "agrees_on", "equally_good"
    ) == [
        ("old", "heir", ["name", "address", "position", "size"], 1),
        ("vague", "tenant one", ["address", "position", "size"], 2),
    ]


def test_linkage_assigns_tied_successors_one_to_one(spark, folder):
    shared_attributes = {"hospital_name": "Mercy", "address": "1 ST"}
    weeks_by_key = {f"old {i}": range(5) for i in range(3)} | {"new 0": range(5, 20)}
    weeks_by_key |= {"new 1": range(5, 20), "new 2": range(7, 20)}
    data_dir = folder(
        hospital=[hospital(key, **shared_attributes) for key in weeks_by_key],
        weekly_logs=[
            fact(key, week_index)
            for key in weeks_by_key
            for week_index in weeks_by_key[key]
        ],
    )
    links = collect_sorted(
        link_renumbered_hospitals(spark, data_dir), "old_pk", "new_pk"
    )
    assert links == [(f"old {i}", f"new {i}") for i in range(3)]


def test_linkage_applies_distance_and_size_ratio_thresholds(spark, folder):
    degrees_per_metre = 1 / 111_195
    cases = {
        "near": (0.0005 - degrees_per_metre / 2, degrees_per_metre, 1.01),
        "far": (1.0, 101 * degrees_per_metre, 1.51),
    }
    hospitals, facts = [], []
    for name, (base_lat, lat_offset, size_ratio) in cases.items():
        for version, (lat, beds) in enumerate(
            [(base_lat, 45), (base_lat + lat_offset, 45 * size_ratio)]
        ):
            hospitals += [
                hospital(
                    f"{name}{version}", hospital_name=name, longitude=0.0, latitude=lat
                )
            ]
            facts += [
                fact(f"{name}{version}", 5 * version + i, aa=beds) for i in range(5)
            ]
    links_df = link_renumbered_hospitals(
        spark, folder(hospital=hospitals, weekly_logs=facts)
    )
    assert collect_sorted(links_df, "agrees_on") == [
        (["name"],),
        (["name", "position", "size"],),
    ]
