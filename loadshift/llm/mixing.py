"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in random order, repeated up to ``max_epochs`` times. A copy's virtual
finish time is the source's cumulative size divided by its target size. All copies are range-sorted by finish
time and truncated at the budget, so every prefix of the mix preserves the source proportions.
Texts are read once to count words; only ids and sizes are shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.llm.corpus import WORD_PATTERN, deduplicate_by_id, text_or_empty
from loadshift.llm.partitioning import with_running_total
from loadshift.llm.scratch import ScratchTables
from loadshift.operators.relational import join_lookup

# Adds a ``weight`` column to a DataFrame of ``(source, source_size)``.
WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixResult:
    """The candidate documents and the copies sampled from them.

    ``offered`` is ``(doc_id, source, size, source_size, target)``. ``draws`` is ``(doc_id, epoch, mix_offset)``
    with one row per copy; ``mix_offset`` is the number of words that precede the copy in the mix.
    """

    offered: DataFrame
    draws: DataFrame

    def per_document(self) -> DataFrame:
        """Return ``offered`` with each document's number of sampled ``copies`` and their total word count, ``taken``."""
        copy_counts = self.draws.groupBy("doc_id").agg(F.count("*").alias("copies"))
        with_counts = self.offered.join(copy_counts, "doc_id", "left").fillna(
            {"copies": 0}
        )
        return with_counts.withColumn("taken", F.col("copies") * F.col("size"))


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Assign weights by source name. Unlisted and null sources get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *(
                F.lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            )
        )
        return sources.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "source"), F.lit(default))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources in code point order, with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_running_total(
            sources, "number", F.lit(1), [F.col("source").asc_nulls_last()]
        )
        weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        ).drop("number")

    return add_weights


def mix_sources(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 42,
) -> MixResult:
    """Sample about ``budget`` words from ``(doc_id, text, source)``. The budget defaults to the corpus word count.

    The budget is allocated to sources by weight. Each target is capped at ``max_epochs`` times the source's size
    and the excess is redistributed. The result depends on the rows and the seed, not on row order or partitioning.

    A null source is treated as a separate source. Null, empty and blank texts have size 0 and are never sampled,
    nor are sources with weight 0. Documents are never truncated: the mix ends at the document boundary nearest to
    the budget. Ties in finish time are broken by ``doc_id``. Rows are deduplicated by id and null ids are dropped.
    Empty input returns an empty mix.
    """
    scratch = ScratchTables("mix")
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = deduplicate_by_id(
        scratch.store(documents.select("doc_id", "source", word_count.alias("size")))
    )
    sources = scratch.store(
        weight_fn(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = sources.withColumn(
        "target", _source_target_size(sources, budget, max_epochs)
    )
    queues = with_running_total(targets, "queue_end", F.col("source_size"), ["source"])

    # Wrap the source in an array to make the join key null-safe.
    queues = queues.withColumn("queue", F.array("source")).drop("source")
    candidates = scratch.store(
        join_lookup(
            doc_sizes.withColumn("queue", F.array("source")),
            queues,
            ["queue"],
            "doc_id",
        )
    )
    finish_times = _compute_finish_times(candidates, max_epochs, seed)
    scheduled = with_running_total(
        finish_times, "served", F.col("size"), ["finish", "doc_id", "epoch"]
    )
    mix_offset = (F.col("served") - F.col("size")).alias("mix_offset")
    sampled = scheduled.where(F.col("served") - F.col("size") / 2 <= budget).select(
        "doc_id", "epoch", mix_offset
    )
    return MixResult(
        candidates.select("doc_id", "source", "size", "source_size", "target"), sampled
    )


def _source_target_size(sources: DataFrame, budget: int, max_epochs: int) -> Column:
    """Allocate the budget by water-filling: raise the words per unit weight until uncapped sources absorb the rest."""
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        sums = F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        capped_words, uncapped_weight = sources.where(weight > 0).agg(*sums).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return F.least(
                capacity.cast("double"), F.greatest(weight * level, F.lit(0.0))
            )
        level = next_level


def _compute_finish_times(
    candidates: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Compute virtual finish times from one running total over all queues, so a large source spans many tasks."""
    copies = (
        candidates.where("size > 0")
        .drop("queue")
        .withColumn("epoch", F.explode(F.lit(list(range(max_epochs)))))
    )
    hashed = copies.withColumn("lot", F.xxhash64("doc_id", "epoch", F.lit(seed)))
    queued = with_running_total(
        hashed, "queued", F.col("size"), ["source", "epoch", "lot", "doc_id"]
    )
    cumulative = (
        F.col("queued") - (F.col("queue_end") - F.col("source_size")) * max_epochs
    )
    return queued.where("target > 0").select(
        "doc_id", "epoch", "size", (cumulative / F.col("target")).alias("finish")
    )
