"""Classify URLs using a small set of site rules and a blocklist of any size.

Very few URLs are on the blocklist, so a blocked Bloom filter (Putze, Sanders and Singler, 2007)
rules out most of them map-side. Only candidate matches are shuffled, into an exact hash join with
the blocklist that eliminates false positives.
"""

import math
from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftright,
    sort_array,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from wardline.functions.logic import all_of, pushdown_barrier, bit_mask
from wardline.llm.documents import ascii_lower, pack_columns, unpack_columns
from wardline.operators.skew import salted_join
from wardline.sources.scratch import Scratch

# Query parameters that track the visitor and do not change the page.
_TRACKING_PARAM_PATTERN = "^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

# A block is one cache line of eight 64-bit words. A URL sets one bit in each word.
_BLOOM_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_BLOOM_WORD_COLUMNS)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.com/de/``."""
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing dot or slash, tracking parameters
    and fragment. Lowercases the host and sorts the remaining query parameters.
    """
    stripped = regexp_replace(
        trim(url, lit(" \t\r\n")), "(?s)^[A-Za-z0-9+.-]*://|#.*", ""
    )
    authority = ascii_lower(regexp_extract(stripped, "^(?:[^/?]*@)?([^/?]*)", 1))
    host = regexp_replace(authority, r"^www\.|\.?(:(80|443)?)?\z", "")
    path = rtrim(regexp_extract(stripped, "^[^/?]*([^?]*)", 1), lit("/"))
    params = split(regexp_extract(stripped, r"(?s)\?(.*)", 1), "&")
    canonical_params = sort_array(
        F.filter(params, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN))
    )
    query = rtrim(concat(lit("?"), array_join(canonical_params, "&")), lit("?"))
    return concat(nullif(host, lit("")), path, query)


class Blocklist:
    """The canonicalized URLs from a table's ``url`` column, with a Bloom filter over them.

    The filter allocates ``bits_per_url`` bits per URL; 16 gives a false positive rate of about
    0.1%. Because it is broadcast, its size is capped at ``max_bytes``. A larger blocklist only
    sends more URLs to the exact join.
    """

    def __init__(
        self, listed: DataFrame, bits_per_url: int = 16, max_bytes: int = 64 << 20
    ):
        scratch = Scratch(listed.sparkSession)
        canonical_urls = listed.select(
            pushdown_barrier(canonicalize_url(col("url"))).alias("canonical")
        )
        self.urls = scratch.keep(canonical_urls.dropna().distinct())
        required_blocks = math.ceil(self.urls.count() * bits_per_url / _BLOCK_BITS)
        self._block_count = max(1, min(required_blocks, 8 * max_bytes // _BLOCK_BITS))
        word_aggs = [
            bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items()
        ]
        self._blocks = scratch.keep(self.urls.groupBy(self._block()).agg(*word_aggs))

    def _block(self) -> Column:
        return pmod(xxhash64("canonical"), lit(self._block_count)).alias("block")

    def probe(self, df: DataFrame) -> DataFrame:
        """Add a ``possible`` flag, false only if the ``canonical`` URL is definitely not listed."""
        joined = df.select("*", self._block()).join(
            broadcast(self._blocks), "block", "left"
        )
        all_bits_set = all_of(
            col(word).bitwiseAND(mask) != 0 for word, mask in _bloom_bit_masks().items()
        )
        is_candidate = isnotnull("canonical") & coalesce(all_bits_set, lit(False))
        return joined.select(*df.columns, is_candidate.alias("possible"))

    def mark(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Add an exact ``listed`` flag, salting the join on ``salt_col`` to handle skewed URLs."""
        probed = self.probe(df)
        listed = self.urls.withColumn("listed", lit(True)).hint("shuffle_hash")
        verified = salted_join(
            probed.filter("possible"), listed, ["canonical"], [salt_col], "left"
        )
        negatives = probed.filter(~col("possible"))
        combined = verified.unionByName(negatives, allowMissingColumns=True)
        return combined.select(*df.columns, isnotnull("listed").alias("listed"))


def _bloom_bit_masks() -> dict[str, Column]:
    """Return a single-bit mask per word, each selected by six bits of a hash of ``canonical``."""
    url_hash = xxhash64(lit("bits"), "canonical")
    return {
        word: bit_mask(shiftright(url_hash, 6 * i).bitwiseAND(63))
        for i, word in enumerate(_BLOOM_WORD_COLUMNS)
    }


def _match_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    cases = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("site"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
        )
    ]
    return coalesce(*cases, lit(None).cast("struct<site: string, verdict: string>"))


def classify_urls(
    pages: DataFrame, blocklist: Blocklist, rules: Iterable[UrlRule] = ()
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ...) as allowed or blocked.

    Adds or replaces ``host``, ``path``, ``rule``, ``verdict`` and ``listed``. The longest matching
    rule applies, and block rules win ties. If no rule matches, a URL is blocked if it is on the
    blocklist. A null URL is never listed, and duplicate rows get the same verdict.
    """
    canonical_url = pushdown_barrier(canonicalize_url(col("row.url")))
    packed_pages = pack_columns(pages, col("page_id")).withColumn(
        "canonical", canonical_url
    )
    url = col("row.url")
    host = col("host")
    path = col("path")
    flagged = blocklist.mark(packed_pages, "page_id")
    parsed = flagged.withColumns({"host": extract_host(url), "path": extract_path(url)})
    return unpack_columns(
        parsed.withColumn("rule", _match_rule(host, path, rules)),
        host=host,
        path=path,
        rule=col("rule.site"),
        verdict=coalesce(
            "rule.verdict", when(col("listed"), "block").otherwise("allow")
        ),
        listed=col("listed"),
    )
