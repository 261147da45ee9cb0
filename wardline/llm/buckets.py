"""Cluster near duplicates from hash buckets without enumerating all pairs in a cluster.

Near-duplicate operators assign each *node* (a distinct text, fingerprint or vector) to several
*buckets*. Two nodes are linked if they share a bucket and pass an exact check. The implementation
uses only the DataFrame API and handles arbitrarily skewed buckets.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    log2,
    max_by,
    pmod,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardline.operators.graph import connected_components, relabel
from wardline.operators.keys import probably_among
from wardline.operators.skew import (
    TILE_COLUMNS,
    lookup_join,
    salted_join,
    add_tile_columns,
)
from wardline.sources.scratch import Scratch

PairPredicate = Callable[[Column, Column], Column]
"""A predicate that tests whether two payloads are near duplicates. It must be symmetric."""


class Prefilter(NamedTuple):
    """A check on small payloads that a pair must pass before its full payloads are joined in."""

    payloads: DataFrame
    check: PairPredicate


def find_shared_buckets(
    entries: DataFrame,
    scratch: Scratch,
    having: Column | None = None,
    mostly_alone: bool = True,
) -> DataFrame:
    """Return the entries (``bucket``, ``node``, ...) of buckets with more than one entry.

    Adds the bucket's ``size`` and minimum node (``least``). ``having`` is an aggregate condition
    that further filters the buckets. Set ``mostly_alone`` if most entries are in singleton buckets,
    so that a broadcast filter drops them before the join. On other data the filter would use a lot
    of memory and remove nothing.
    """
    stats = entries.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("node").alias("least"),
        (lit(True) if having is None else having).alias("wanted"),
    )
    shared = scratch.keep(
        stats.filter((col("size") > 1) & col("wanted")).drop("wanted")
    )
    candidates = (
        probably_among(entries, shared, ["bucket"]) if mostly_alone else entries
    )
    hinted = shared.hint("shuffle_hash")
    return scratch.keep(
        salted_join(candidates, hinted, ["bucket"], entries.columns, sizes=shared)
    )


def cluster_candidates(
    members: DataFrame,
    payloads: DataFrame,
    check: PairPredicate,
    scratch: Scratch,
    side: int = 512,
    screen: Prefilter | None = None,
) -> DataFrame:
    """Return each linked ``node`` and its ``component``, as if all pairs in a bucket were checked.

    ``members`` comes from :func:`find_shared_buckets`; ``payloads`` maps ``node`` to ``payload``.
    Each member is first compared with a few pivots in its bucket, which connects n near duplicates
    in n log n checks. Any other pair matters only if it merges two of the resulting components, so
    only members outside their bucket's largest component are then compared with the whole bucket.
    That step runs in tiles of ``side`` by ``side`` members, and each tile emits only matches.

    Pass a ``screen`` prefilter when ``check`` is expensive. Pivot pairs are emitted only if they
    pass it. Tiles already have their payloads loaded, so they instead save work by checking each
    pair in only one of its buckets.
    """
    pairs = scratch.keep(_pivot_pairs(members, screen))
    edges = _verify_pairs(pairs, payloads, check)
    initial_components = scratch.keep(connected_components(edges, scratch))
    non_pivots = members.filter((col("size") > 2) & ~_is_pivot())
    non_pivots = non_pivots.select("bucket", "node", col("node").alias("component"))
    unresolved = _find_unresolved_members(
        relabel(non_pivots, "component", initial_components), scratch
    )
    if screen:
        with_payloads = _with_buckets(unresolved, payloads)
        check = partial(_check_pair_once, check)
    else:
        with_payloads = unresolved.join(payloads, "node")
    cross_edges = _bridges(scratch.keep(with_payloads), check, side)
    merged = scratch.keep(
        connected_components(cross_edges.select("a", "b").distinct(), scratch)
    )
    return scratch.keep(
        relabel(initial_components, "component", merged).union(merged).distinct()
    )


def _is_pivot() -> Column:
    """Return true for a bucket's minimum node and about log2(size) - 1 others sampled by hash."""
    uniform = shiftrightunsigned(xxhash64("node", lit("pivot")), 11) / 2**53
    return (col("node") == col("least")) | (uniform * col("size") < log2("size") - 1)


def _pivot_pairs(members: DataFrame, screen: Prefilter | None) -> DataFrame:
    """Pair each member with its bucket's pivots, applying the ``screen`` prefilter if given.

    Bucket collisions between unrelated nodes grow with the number of nodes. The small payloads are
    therefore joined to the members first, so that such pairs are neither shuffled nor written.
    """
    sizes = members.filter(col("node") == col("least"))
    condition = ~col("both") | (col("a") < col("b"))
    if screen:
        members = members.join(screen.payloads, "node")
        condition &= screen.check(col("payload_a"), col("payload_b"))

    def endpoint_columns(name: str) -> list[Column]:
        payload_cols = [col("payload").alias(f"payload_{name}")] if screen else []
        return [col("node").alias(name), *payload_cols]

    pivots = members.filter(_is_pivot()).select("bucket", *endpoint_columns("a"))
    candidates = members.select(
        "bucket", *endpoint_columns("b"), _is_pivot().alias("both")
    )
    pairs = salted_join(candidates, pivots, ["bucket"], ["b"], sizes=sizes).filter(
        condition
    )
    return pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, payloads: DataFrame, check: PairPredicate
) -> DataFrame:
    with_payloads = pairs
    for key in ("a", "b"):
        sizes = pairs.groupBy(key).agg(count("*").alias("size"))
        lookup = payloads.select(
            col("node").alias(key), col("payload").alias(f"payload_{key}")
        )
        with_payloads = salted_join(
            with_payloads, lookup, [key], ["a", "b"], sizes=sizes
        )
    return with_payloads.filter(check(col("payload_a"), col("payload_b"))).select(
        "a", "b"
    )


def _find_unresolved_members(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of buckets that span several components.

    ``main`` is the bucket's largest component, and ``strays`` counts the members outside it.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        max_by("component", "count").alias("main"),
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("strays"),
    )
    buckets = scratch.keep(buckets.filter(col("strays") > 0))
    return salted_join(members, buckets, ["bucket"], ["node"], sizes=buckets)


def _with_buckets(members: DataFrame, payloads: DataFrame) -> DataFrame:
    """Add a ``payload`` struct of ``node``, its ``buckets`` and its original payload (``own``)."""
    entry = struct("bucket", *members.drop("bucket", "node").columns)
    by_node = members.groupBy("node").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    buckets = col("entries.bucket").alias("buckets")
    original = col("payload").alias("own")
    payload = struct("node", buckets, original).alias("payload")
    with_payloads = by_node.join(payloads, "node").select("node", "entries", payload)
    return with_payloads.select("node", inline("entries"), "payload")


def _check_pair_once(check: PairPredicate, a: Column, b: Column) -> Column:
    """Apply ``check`` in only one of a pair's shared buckets, chosen by hash to balance load."""
    shared = array_intersect(a.buckets, b.buckets)
    index = pmod(F.hash(a.node.bitwiseXOR(b.node)), size(shared))
    is_only_bucket = (least(size(a.buckets), size(b.buckets)) == 1) | (
        size(shared) == 1
    )
    should_check = when(is_only_bucket, True).otherwise(shared[index] == col("bucket"))
    return when(should_check, check(a.own, b.own)).otherwise(False)


def _bridges(members: DataFrame, check: PairPredicate, side: int) -> DataFrame:
    """Find edges between components by comparing members outside ``main`` with their bucket."""
    non_main = members.filter(col("component") != col("main"))
    non_main, members = add_tile_columns(
        non_main, members, (col("strays"), col("size")), ["node"], side
    )
    join_keys = ["bucket", *TILE_COLUMNS]
    non_main = non_main.select(*join_keys, "component", "payload").toDF(
        *join_keys, "a", "payload_a"
    )
    members = members.select(*join_keys, "main", "component", "payload")
    pairs = non_main.join(members.toDF(*join_keys, "main", "b", "payload_b"), join_keys)
    is_canonical = (col("b") == col("main")) | (col("a") < col("b"))
    edges = pairs.filter(is_canonical & check(col("payload_a"), col("payload_b")))
    return edges.select("bucket", "a", "b")


def with_representative(
    nodes: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``leader``, the minimum ``first`` in each ``node``'s component, including singletons."""
    clustered = scratch.keep(components.join(nodes.select("node", "first"), "node"))
    leaders = clustered.groupBy("component").agg(F.min("first").alias("leader"))
    node_leaders = lookup_join(
        clustered.drop("first"), leaders, ["component"], table_rows=clustered.count()
    )
    joined = nodes.join(node_leaders.drop("component"), "node", "left")
    return joined.withColumn("leader", coalesce("leader", "first"))
