"""Mix sources to target weights using weighted fair queueing. No Python code runs on executors.

Each source is a shuffled queue of its documents, repeated once per allowed epoch. A document's
virtual finish time is its source's cumulative word count, including that document, divided by the
source's target. Sorting by finish time interleaves the sources proportionally throughout the mix,
which is truncated when the budget is reached.

All running totals are computed over sorted range partitions, so no source has to fit in a single
task and there can be as many sources as documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wardline.llm.documents import (
    document_key,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from wardline.operators.running import with_running_totals
from wardline.operators.skew import lookup_join
from wardline.sources.scratch import Scratch, materialize, workspace


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a mix.

    ``weights`` maps source names to weights; unlisted sources are excluded. If it is a sequence,
    weights are assigned cyclically to the sources in code point order, nulls last. The budget is
    ``budget_share`` times the total word count. Each source is capped at ``max_epochs`` times its
    size, and any shortfall is redistributed by weight.
    """

    weights: dict[str | None, float] | Sequence[float] = (5, 2, 1)
    budget_share: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, dict) else self.weights
        )
        if min(values, default=-1) < 0 or self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "A recipe needs weights and a budget of at least 0, and an epoch"
            )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(sanitize_text(text), lit(r"\S+")).cast("long")


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``repeats`` per row.

    Sizes and targets are word counts. The mix never exceeds the budget, and no source falls short
    of its target by more than one document. Null is treated as a separate source, and null text has
    size 0. Rows with the same id, text and source are all counted and are sampled together.
    """
    schedule = _build_schedule(docs, config)
    exploded = schedule.withColumn("copy", explode(sequence(lit(1), "rows")))
    return exploded.select(
        "item.document.doc_id",
        "item.source",
        "size",
        "source_size",
        "target",
        size("turns").alias("repeats"),
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the rows sampled by :func:`plan_mix`, each repeated as planned, in mix order."""
    sampled = (
        _build_schedule(docs, config).filter(size("turns") > 0).select("item", "turns")
    )
    sampled_docs = pack_columns(docs, _item_key()).join(
        sampled.hint("shuffle_hash"), "item"
    )
    return unpack_columns(
        sampled_docs.select("row", explode("turns").alias("turn")).orderBy("turn")
    )


def _item_key() -> Column:
    return struct("source", document_key()).alias("item")


def _build_schedule(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per distinct ``item``, with its positions in the mix as ``turns``."""
    with workspace(docs.sparkSession) as scratch:
        doc_sizes = docs.select(_item_key(), word_count("text").alias("size"))
        items = doc_sizes.groupBy("item", "size").agg(count("*").alias("rows"))
        items = scratch.keep(
            items.withColumns(
                {
                    "queue": struct(
                        isnull("item.source").alias("unnamed"), "item.source"
                    ),
                    "words": col("size") * col("rows"),
                    "draw": xxhash64(lit(config.seed), "item"),
                }
            )
        )
        sources = scratch.keep(_weighted_sources(items, config, scratch))
        budget = config.budget_share * (
            sources.agg(F.sum("source_size")).first()[0] or 0
        )
        sources = _with_targets(sources, budget, config.max_epochs, scratch)

        sort_keys = ["queue", "draw", "item"]
        queued_items = with_running_totals(
            items, sort_keys, scratch, through=col("words")
        )
        queued_items = scratch.keep(lookup_join(queued_items, sources, ["queue"]))
        positions = _sample_within_budget(
            queued_items, budget, config.max_epochs, scratch
        )
        positions = positions.groupBy("item").agg(collect_list("turn").alias("turns"))
        schedule = queued_items.select("item", "rows", "size", "source_size", "target")
        schedule = schedule.join(positions, "item", "left")
        return materialize(schedule.withColumn("turns", coalesce("turns", array())))


def _weighted_sources(
    items: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    """Return each ``queue``'s ``source_size``, ``weight`` and ``before`` (words in prior sources)."""
    sizes = items.groupBy("queue").agg(F.sum("words").alias("source_size"))
    ranked = with_running_totals(
        sizes, ["queue"], scratch, rank=lit(1), end=col("source_size")
    )
    if isinstance(config.weights, dict):
        cases = [
            when(col("queue.source").eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        ]
        weight = coalesce(*cases, lit(0.0))
    else:
        weight_cycle = lit([float(weight) for weight in config.weights])
        weight = weight_cycle[(col("rank") - 1) % len(config.weights)]
    word_offset = col("end") - col("source_size")
    return ranked.select(
        "queue", "source_size", weight.alias("weight"), word_offset.alias("before")
    )


def _with_targets(
    sources: DataFrame, budget: float, max_epochs: int, scratch: Scratch
) -> DataFrame:
    """Add ``target``: the source's weight times a shared scale factor, limited to its cap.

    This is water-filling: sources reach their caps in order of cap / weight. Each possible number
    of capped sources implies a scale at which the rest exhaust the budget; the largest is correct.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    # Sort by cap / weight descending so the running totals cover the uncapped sources.
    sort_keys = [-(cap / weight), "queue"]
    active_sources = sources.filter(weight > 0)
    candidates = with_running_totals(
        active_sources, sort_keys, scratch, free_cap=cap, free_weight=weight
    )
    total_cap = active_sources.agg(F.sum(cap)).first()[0] or 0
    candidate_scale = (budget - (total_cap - col("free_cap"))) / col("free_weight")
    scale = candidates.agg(F.max(candidate_scale)).first()[0] or 0.0
    return sources.withColumn("target", least(cap.cast("double"), weight * scale))


def _sample_within_budget(
    queued_items: DataFrame, budget: float, max_epochs: int, scratch: Scratch
) -> DataFrame:
    """Return one row per ``item`` occurrence within the budget, with its position as ``turn``."""
    item_epochs = queued_items.filter(col("target") > 0)
    item_epochs = item_epochs.withColumn("epoch", explode(lit(list(range(max_epochs)))))
    cumulative_words = (
        col("epoch") * col("source_size") + col("through") - col("before")
    )
    finish_time = (cumulative_words / col("target")).alias("finish")
    candidates = item_epochs.select("item", "words", "draw", "epoch", finish_time)
    sort_keys = ["finish", "epoch", "draw", "item"]
    scheduled = with_running_totals(
        candidates, sort_keys, scratch, spent=col("words"), turn=lit(1)
    )
    return scheduled.filter(col("spent") <= budget)
