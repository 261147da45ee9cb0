"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, so query plans stay small and a lost executor
costs at most the current iteration. Joins on high-degree nodes are salted until the graph is small
enough to broadcast.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from wardline.operators.skew import lookup_join, get_parallelism
from wardline.sources.scratch import Scratch

# The graph shrinks on every iteration, so the number of tasks and files is scaled down with it.
_NODES_PER_TASK = 50_000

# Number of additional pointers each node follows per iteration.
_POINTER_JUMPS = 3


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an (``a``, ``b``) edge to another node.

    Each component is identified by one of its nodes. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): each iteration merges nodes by a reseeded hash, until no edges remain.
    """
    directions = [struct(col(a).alias("a"), col(b).alias("b")) for a, b in ("ab", "ba")]
    edges = scratch.keep(
        input_edges.filter(col("a") != col("b")).select(inline(array(*directions)))
    )
    contractions = []
    num_partitions = get_parallelism(input_edges)
    for iteration in count():
        min_neighbour = min_by("b", xxhash64(lit(iteration), "b")).alias("at")
        pointers = edges.groupBy(col("a").alias("node")).agg(min_neighbour)
        pointers = scratch.keep(pointers.coalesce(num_partitions))
        if not (num_nodes := pointers.count()):
            break
        num_partitions = 1 + num_nodes // _NODES_PER_TASK
        mapping = scratch.keep(_contract_nodes(pointers, num_nodes))
        contractions.append((mapping, num_nodes))
        contracted = relabel(
            relabel(edges, "a", mapping, num_nodes), "b", mapping, num_nodes
        )
        edges = scratch.keep(
            contracted.filter(col("a") != col("b")).distinct().coalesce(num_partitions)
        )

    components = edges.toDF("node", "component").limit(0)
    num_labelled = 0
    for mapping, num_nodes in reversed(contractions):
        components = relabel(mapping, "component", components, num_labelled)
        num_labelled = num_nodes
    return components


def _contract_nodes(pointers: DataFrame, num_nodes: int) -> DataFrame:
    """Follow each node's pointer to its minimum-hash neighbour, merging nodes whose walks converge.

    A walk quickly ends in a two-node cycle, so it is labelled with the smaller of its last two
    nodes. A star graph of any size contracts in one iteration.
    """
    walks = pointers
    for _ in range(_POINTER_JUMPS):
        walks = relabel(
            walks.withColumn("before", col("at")), "at", pointers, num_nodes
        )
    return walks.select("node", least("before", "at").alias("component"))


def relabel(
    df: DataFrame, column: str, components: DataFrame, max_nodes: int | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged.

    ``max_nodes`` is an upper bound on the row count of ``components``, if known.
    """
    joined = lookup_join(
        df, components.toDF(column, "_into"), [column], "left", max_nodes
    )
    return joined.withColumn(column, coalesce("_into", column)).select(*df.columns)


def find_roots(forest: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` with its ``root`` and the number of ``hops`` to it.

    ``forest`` has ``node`` and ``parent`` (null for roots). Uses pointer jumping: each iteration
    moves an unresolved node's pointer to its target's target, doubling the distance covered.
    """
    is_root = isnull("parent")
    pointers = forest.select(
        "node",
        coalesce("parent", "node").alias("root"),
        (~is_root).cast("int").alias("hops"),
        is_root.alias("arrived"),
    )
    num_nodes = pointers.count()
    while not (unresolved := pointers.filter(~col("arrived"))).isEmpty():
        next_pointers = pointers.toDF("root", "next_root", "more_hops", "next_arrived")
        advanced = lookup_join(
            unresolved, next_pointers, ["root"], table_rows=num_nodes
        ).select("node", "next_root", col("hops") + col("more_hops"), "next_arrived")
        pointers = scratch.keep(pointers.filter("arrived").union(advanced))
    return pointers.drop("arrived")
