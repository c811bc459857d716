"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents, reshuffled every epoch. A document's virtual *finish time* is its
source's cumulative word count, including that document, divided by the source's target. Sorting all queues by
finish time interleaves them so that every contiguous range of the mix has the target proportions. The mix is
then truncated at the budget.

Only ids and sizes are sorted. Both running sums are computed over range-partitioned blocks to avoid skew, so a
source with a third of all documents is spread over a third of the tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.rows import (
    packed,
    text_or_empty,
    text_variant_hash,
    unpack_with_results,
)
from tallymill.operators.joins import lookup
from tallymill.operators.ordering import with_global_row_number, with_running_sum
from tallymill.sources.scratch import materialize

_DOC_KEY = ["doc_id", "source", "variant"]


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`."""

    docs: DataFrame
    sizes: DataFrame
    schedule: DataFrame

    def documents(self, offset_column: str | None = None) -> DataFrame:
        """Return the mixed corpus, with one unchanged copy of an input row for each time it is sampled.

        If ``offset_column`` is given, it holds the number of words that precede each row in the mix, and the
        output is sorted by it. Otherwise the sort is skipped, since no downstream step could preserve the order.
        """
        rows = packed(
            self.docs,
            doc_id=F.col("doc_id"),
            source=F.col("source"),
            variant=text_variant_hash(),
        )
        sampled = lookup(rows, self.schedule, _DOC_KEY, "inner", nulls_match=True)
        if offset_column:
            return unpack_with_results(
                sampled.orderBy("offset").withColumn(offset_column, F.col("offset")),
                offset_column,
            )
        return unpack_with_results(sampled)

    def report(self) -> DataFrame:
        """Return each input row's ``size``, its source's ``source_size`` and ``target``, and the words ``taken``."""
        sample_counts = self.schedule.groupBy(*_DOC_KEY).agg(
            F.count("*").alias("times")
        )
        rows = lookup(self.sizes, sample_counts, _DOC_KEY, nulls_match=True).fillna(
            {"times": 0}
        )
        rows = rows.withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
        return rows.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * times AS taken",
            "source",
            "times",
        )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    numbered = with_global_row_number(sources, ["unnamed", "source"], "position")
    weight_index = (F.col("position") % len(weight_cycle)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(weight_cycle)), weight_index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixResult:
    """Sample up to ``budget`` words from ``docs``, allocated in proportion to the ``weight`` of each ``source``.

    The budget defaults to the corpus size. Documents are never truncated or sampled more than ``max_epochs``
    times; a source's shortfall is redistributed among the others by weight. Each source's total is within one of
    its own documents of its target. Pass ``size`` to measure documents in a unit other than words, such as tokens.

    A null source is treated like any other. A source without a positive weight is excluded, and one with
    duplicate entries uses the maximum weight. Zero-size documents, such as null and empty texts, are never
    sampled. Rows with the same id, source and text are queued together and sampled equally often. Ties are broken
    by source and id, so the mix is deterministic for a given ``seed``. Other columns do not affect the mix, and
    empty input produces an empty mix.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    size = (
        F.regexp_count(text_or_empty(), F.lit(r"\S+"))
        if size is None
        else F.greatest(size, F.lit(0))
    )
    rows = docs.select(
        "doc_id", "source", text_variant_hash(), size.cast("bigint").alias("size")
    )
    sizes = rows.groupBy(*_DOC_KEY).agg(
        F.max("size").alias("size"), F.count("*").alias("repeats")
    )
    sizes = materialize(sizes.withColumn("words", F.expr("size * repeats")), "sizes")

    source_sizes = sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    valid_weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        lookup(source_sizes, valid_weights, ["source"], nulls_match=True).fillna(
            {"weight": 0}
        ),
        "sources",
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = _allocate_budget(sources, budget, max_epochs)
    sizes = lookup(
        sizes, targets, ["source"], "inner", nulls_match=True, salt_by="doc_id"
    )
    return MixResult(docs, sizes, _build_schedule(sizes, budget, seed))


def _allocate_budget(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Compute each source's ``target`` by water-filling: allocate the budget by weight, up to each one's capacity."""
    capacity = max_epochs * sources.source_size
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * sources.weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, sources.weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.select(
                "source",
                "source_size",
                F.least(capacity, words_per_weight * sources.weight).alias("target"),
            )
        words_per_weight = (budget - capped_words) / uncapped_weight


def _build_schedule(sizes: DataFrame, budget: int, seed: int) -> DataFrame:
    """Return one row for each time a document is sampled, with its ``offset`` in the mix."""
    epochs = F.sequence(
        F.lit(1), F.ceil(F.try_divide("target", "source_size")).cast("int")
    )
    queues = sizes.where("words > 0 AND target > 0").withColumn(
        "epoch", F.explode(epochs)
    )
    shuffle_key = F.xxhash64(F.lit(seed), "epoch", *_DOC_KEY)
    queues = queues.select(
        *_DOC_KEY, "words", "target", "epoch", shuffle_key.alias("draw")
    )
    order_columns = ["epoch", "draw", "doc_id", "variant"]
    queues = with_running_sum(
        queues, ["source"], order_columns, "words", "served", "queued"
    )
    # End each queue at the document that reaches its target, so no source absorbs the others' rounding error.
    selected = queues.where("served - words < target")
    finish_times = selected.selectExpr(
        *_DOC_KEY, "words", "served", "served / target AS finish_time"
    )
    merged = with_running_sum(
        finish_times,
        [],
        ["finish_time", "source", "served"],
        "words",
        "mixed",
        "queued",
    )
    return merged.where(F.col("mixed") <= budget).selectExpr(
        *_DOC_KEY, "mixed - words AS offset"
    )
