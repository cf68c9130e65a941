"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents that repeats once per epoch. A document's virtual
finish time is the cumulative size of its queue, up to and including that document, divided by the
source's target. The queues are merged by a global sort on finish time and truncated at the budget,
so every prefix of the mix contains the sources in their target proportions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.execution import repartition_if_small
from tapelake.llm.frames import (
    document_key,
    alias_columns,
    reliable_checkpoint,
    join_results,
    with_running_total,
)
from tapelake.llm.words import word_count
from tapelake.operators.hot_keys import join_lookup

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A mix plan: ``queued`` has one row per document, ``turns`` one per occurrence in the mix."""

    docs: DataFrame
    key: Mapping[str, Column]
    id_column: str
    queued: DataFrame
    turns: DataFrame

    def report(self) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, ``target``, ``taken`` and ``source``."""
        join_keys = ["queue", "served", "size"]
        sampled_sizes = self.turns.groupBy(*join_keys).agg(F.sum("size").alias("taken"))
        return self.queued.join(sampled_sizes, join_keys, "left").select(
            F.col("id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "queue.source",
        )

    def documents(self) -> DataFrame:
        """Return the input rows, once per occurrence in the mix, with a ``position`` column.

        ``position`` is the cumulative size of the preceding rows and overwrites any existing column
        of that name. Sort by it to train in the planned order.
        """
        positions = self.turns.groupBy(*self.key).agg(
            F.collect_list("position").alias("position")
        )
        docs_with_positions = join_results(
            self.docs,
            positions,
            self.key,
            lambda result: F.struct(result["position"].alias("position")),
        )
        mixed_docs = docs_with_positions.withColumn("position", F.explode("position"))
        # Rows with the same id, text and source also match each other's positions, so deduplicate.
        duplicate_keys = self.queued.groupBy(*self.key).count().filter("count > 1")
        return (
            mixed_docs
            if duplicate_keys.isEmpty()
            else mixed_docs.dropDuplicates(["position"])
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix with a budget of ``budget_share`` times the total corpus size.

    ``weights`` either maps source names to weights (unlisted sources get zero) or is a sequence
    cycled over the sources in code point order, nulls last. The budget is allocated by weight. Each
    target is capped at ``max_epochs`` times its source's size, and the excess is redistributed to
    the other sources. The mix never exceeds the budget, and each source deviates from its target
    by less than one of its documents.

    ``size`` defaults to the word count; pass a column of token counts to mix by tokens. Documents
    with a null or zero size are never sampled. A null source is treated as a separate source.
    Duplicate rows count as separate documents, ids may be null, and empty input gives an empty mix.
    The order depends only on ``seed``, ids and texts, with ties in finish time broken by source.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "A mix needs weights and a budget that are not negative, and an epoch."
        )
    key = document_key(id_column, text_column)
    key["queue"] = F.struct(F.col(source_column).cast("string").alias("source"))
    size = F.greatest(word_count(text_column) if size is None else size, F.lit(0)).cast(
        "long"
    )
    doc_sizes = reliable_checkpoint(
        repartition_if_small(docs).select(
            F.col(id_column).alias("id"), *alias_columns(key), size.alias("size")
        )
    )
    sources = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    targets, budget = _allocate_budget(
        reliable_checkpoint(_assign_weights(sources, weights)), budget_share, max_epochs
    )

    shuffle_order = [
        F.xxhash64(F.lit(seed), "doc", "version"),
        "doc",
        "version",
        "size",
    ]
    queued = with_running_total(
        doc_sizes, "served", F.col("size"), shuffle_order, per=["queue"]
    )
    queued = reliable_checkpoint(
        join_lookup(queued, targets, ["queue"], spread_by=["served"])
    )
    return MixPlan(
        docs, key, id_column, queued, _schedule_documents(queued, budget, max_epochs)
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("queue.source")
    if isinstance(weights, Mapping):
        names = [name for name in weights if name is not None]
        weight_map = F.map_from_arrays(
            F.lit(names).cast("array<string>"),
            F.lit([float(weights[name]) for name in names]),
        )
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            F.coalesce(F.try_element_at(weight_map, source), F.lit(0.0))
        )
        return sources.withColumn("weight", weight)
    ranked = with_running_total(sources, "rank", F.lit(1), [source.asc_nulls_last()])
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return per-source targets and the budget, water-filling until no more sources saturate."""
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    capacity = max_epochs * F.col("source_size")
    level = 0.0
    while True:
        is_saturated = capacity <= level * F.col("weight")
        saturated_size, remaining_weight = sources.agg(
            F.sum(F.when(is_saturated, capacity)),
            F.sum(F.when(~is_saturated, F.col("weight"))),
        ).first()
        next_level = (
            (budget - (saturated_size or 0)) / remaining_weight
            if remaining_weight
            else level
        )
        if next_level <= level:
            target = F.least(capacity.cast("double"), level * F.col("weight"))
            return (
                sources.select("queue", "source_size", target.alias("target")),
                budget,
            )
        level = next_level


def _schedule_documents(queued: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Return the document occurrences that fit the budget, with their ``position`` in the mix."""
    cumulative_size = F.col("epoch") * F.col("source_size") + F.col("served")
    candidates = (
        queued.filter("size > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        # Truncate each queue after the last document that brings it closer to its target.
        .filter(cumulative_size - F.col("size") / 2 <= F.col("target"))
        .withColumn("finish", cumulative_size / F.col("target"))
        .select("doc", "version", "queue", "served", "size", "finish")
    )
    merged = with_running_total(
        candidates, "position", F.col("size"), ["finish", "queue", "served"]
    )
    within_budget = merged.filter(F.col("position") <= budget)
    return within_budget.withColumn("position", F.col("position") - F.col("size"))
