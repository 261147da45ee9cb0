"""Test URL rules against known results and the Bloom filter against exact set membership."""

import pytest
from pyspark.sql.functions import col, format_string, lit

from tests.llm.support import create_df, with_conflicting_columns
from wardline.llm.urls import Blocklist, UrlRule, canonicalize_url, classify_urls

PAGES_SCHEMA = "page_id long, url string"


def generate_urls(spark, start: int, stop: int):
    url = format_string("https://site%d.example/%d", col("id") % 7, "id")
    return spark.range(start, stop).select(col("id").alias("page_id"), url.alias("url"))


def test_canonicalizes_urls(spark):
    # The username and password are dummy test values.
    cases = {
        " HTTPS://me:pw@WWW.Example.COM.:443/A/?b=2&utm_source=x&a=1#z\n": "example.com/A?a=1&b=2",
        "example.com/A//?&gclid=1": "example.com/A",
        "http://example.com:8080?to=http://other/": "example.com:8080?to=http://other/",
        "http://a.www.example.com/@me": "a.www.example.com/@me",
        "http:///path": None,
        "": None,
        None: None,
    }
    urls_df = create_df(spark, [(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == cases


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    rules = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/")]
    blocklist_urls = [
        "http://example.net/en/listed",
        "bad.org/x",
        "bad.org/x",
        None,
        "",
    ]
    long_path = "/" + "a" * 100_000
    cases = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        (
            "http://example.net/en/listed",
            "example.net",
            "/en/listed",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        (f"x://Éplanet{long_path}", "Éplanet", long_path, None, "allow"),
        ("https://www.BAD.org/x/#top", "www.bad.org", "/x/", None, "block"),
        ("https://www.BAD.org/x/#top", "www.bad.org", "/x/", None, "block"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [(None, case[0]) for case in cases], PAGES_SCHEMA)
    )
    blocklist = Blocklist(
        create_df(spark, [(url,) for url in blocklist_urls], "url string")
    )
    classified_df = classify_urls(pages_df.withColumn("host", lit(1)), blocklist, rules)
    actual = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(cases, key=str)


@pytest.mark.parametrize(
    ("max_bytes", "false_hits"), [(1 << 20, (0, 0.005)), (640, (0.9, 1))]
)
def test_exact_join_removes_false_positives_at_any_filter_saturation(
    spark, max_bytes, false_hits
):
    blocklist = Blocklist(generate_urls(spark, 0, 5000), max_bytes=max_bytes)
    unlisted_df = generate_urls(spark, 5000, 30_000).withColumn(
        "canonical", canonicalize_url(col("url"))
    )
    false_positive_count = blocklist.probe(unlisted_df).filter("possible").count()
    assert false_hits[0] <= false_positive_count / 25_000 <= false_hits[1]
    classified_df = classify_urls(generate_urls(spark, 0, 30_000), blocklist)
    verdict_counts_df = classified_df.groupBy(col("page_id") < 5000, "verdict").count()
    assert sorted(verdict_counts_df.collect()) == [
        (False, "allow", 25_000),
        (True, "block", 5000),
    ]


def test_handles_empty_pages_and_blocklist(spark):
    empty_df = create_df(spark, [], PAGES_SCHEMA)
    blocklist = Blocklist(empty_df)
    assert classify_urls(empty_df, blocklist).collect() == []
    assert (
        classify_urls(generate_urls(spark, 0, 1), blocklist).first().verdict == "allow"
    )
