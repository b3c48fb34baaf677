"""Mix data sources to exact target weights.

Every document gets a pseudo-random hash key, and the corpus is range-sorted by source and key, so a
large source is distributed across many tasks. Prefix sums of the sizes then give each document's
offset within its source. A source's budget is a number of full epochs plus a remainder, and the
last epoch is truncated where the prefix sum reaches that remainder, mid-document if necessary.

Only keys and sizes are sorted. Each source's cutoff is a single key, and comparing a document's key
with it determines how many times the document is sampled, so the texts need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    format_string,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_substr,
    when,
    xxhash64,
)

from examsieve.llm.prefix_sums import with_prefix_sums
from examsieve.llm.rows import text_or_empty, unpack_with_text, pack_row
from examsieve.operators.grouping import attach, derive_columns, summarize
from examsieve.sources.scratch import stage


@dataclass(frozen=True)
class MixBudget:
    """Size limits and sampling seed for a data mix.

    ``share`` is the mix size as a multiple of the corpus size. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed to the other sources by weight.
    ``seed`` determines the sampling order.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "A budget needs a share of at least 0, and at least one epoch."
            )


def word_count(column: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(column), lit(r"\S+")).cast("long")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``.

    Sources are ordered by code point, nulls last.
    """
    sources = docs.select("source").distinct()
    ranked_sources = with_prefix_sums(
        sources, [asc_nulls_last("source")], {"sources": lit(1)}
    )
    cycle_index = (col("sources_before") % len(cycle)).cast("int")
    return ranked_sources.select(
        "source", lit([float(w) for w in cycle])[cycle_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: MixBudget = MixBudget(),
    size: Column | None = None,
) -> DataFrame:
    """Compute how many tokens each document contributes to the mix, without shuffling any text.

    ``weights`` has a ``weight`` per ``source``; ``size`` is a document's token count and defaults
    to its word count. Returns one row per input row: ``doc_id``, ``size``, ``source_size``, the
    source's ``target``, ``taken`` (including repeats) and ``source``. For each source, ``taken``
    sums to the rounded target. The result is independent of input partitioning.

    A null source is treated as a separate source, a null size or text counts as 0, and a source
    without a positive weight contributes nothing. Duplicate rows and rows with a null id are
    treated as ordinary documents. Other columns are ignored, and empty input gives an empty plan.
    """
    size = word_count() if size is None else greatest(size, lit(0))
    taken_expr = "epochs * size + last_epoch AS taken"
    return _allocate_epochs(docs, size, weights, budget).selectExpr(
        "doc_id", "size", "source_size", "target", taken_expr, "source"
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, sized in words, with the columns of ``docs``.

    A document appears once per epoch that includes it, with its original id. At most one copy per
    source is truncated, after the word that fills the budget. If rows with the same id and text tie
    at the cutoff, one is used to represent them all. Documents with no words are dropped.
    """
    plan = _allocate_epochs(docs, word_count(), weights, budget)
    cutoffs = summarize(
        plan,
        ["source"],
        epochs="int(max(epochs))",
        last_lot="max(if(last_epoch > 0, lot, NULL))",
    )
    packed_docs = docs.filter(text_or_empty().rlike(r"\S")).select(
        pack_row(), "source", _sampling_hash(budget)
    )
    docs_with_cutoffs = attach(
        packed_docs, stage(cutoffs, "cuts"), ["source"], match_nulls=True
    )
    full_copies = docs_with_cutoffs.selectExpr(
        "row", "explode(array_repeat(0, epochs + if(lot < last_lot, 1, 0)))"
    )

    cutoff_docs = docs_with_cutoffs.filter("lot = last_lot").dropDuplicates(["source"])
    cutoff_docs = stage(cutoff_docs.select("row", "source", "lot"), "cut-documents")
    cutoff_copies = attach(
        plan.filter("last_epoch > 0"), cutoff_docs, ["source", "lot"], match_nulls=True
    )
    # Use possessive quantifiers so the regex engine does not recurse once per word.
    prefix_pattern = format_string(r"^(?:\s*+\S++){%d}+", "last_epoch")
    text = when(col("last_epoch") == col("size"), col("row.text")).otherwise(
        regexp_substr("row.text", prefix_pattern)
    )
    return full_copies.select("row.*").union(unpack_with_text(cutoff_copies, text))


def _sampling_hash(budget: MixBudget) -> Column:
    return xxhash64(lit(budget.seed), "doc_id", "text").alias("lot")


def _allocate_epochs(
    docs: DataFrame, size: Column, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Compute each document's number of full ``epochs`` and its tokens in the ``last_epoch``."""
    # The row id is only a tiebreaker, so the sort can spread identical rows across partitions.
    row_id = monotonically_increasing_id().alias("number")
    doc_sizes = stage(
        docs.select(
            "doc_id", "source", _sampling_hash(budget), size.alias("size"), row_id
        ),
        "lots",
    )
    doc_offsets = with_prefix_sums(
        doc_sizes, ["source", "lot", "size", "number"], {"size": col("size")}
    )
    sources = summarize(
        doc_offsets, ["source"], source_size="sum(size)", start="min(size_before)"
    )
    weighted_sources = attach(
        sources,
        summarize(
            weights.filter("weight > 0"), ["source"], weight="double(max(weight))"
        ),
        ["source"],
        "left",
        match_nulls=True,
    )
    targets = _with_targets(
        stage(weighted_sources.fillna(0.0, ["weight"]), "sources"), budget
    )
    target_tokens_expr = "bigint(round(target))"
    remaining_tokens_expr = (
        f"{target_tokens_expr} % source_size - (size_before - start)"
    )
    return derive_columns(
        attach(doc_offsets, targets, ["source"], match_nulls=True),
        epochs=f"if(source_size = 0, 0, {target_tokens_expr} div source_size)",
        last_epoch=f"if(size = 0, 0, greatest(0, least(size, {remaining_tokens_expr})))",
    )


def _with_targets(sources: DataFrame, budget: MixBudget) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capacity = col("source_size") * budget.max_epochs
    tokens_per_weight = 0.0
    while True:
        is_capped = capacity <= col("weight") * tokens_per_weight
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * budget.share
            - F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= tokens_per_weight
        ):
            target = least(capacity.cast("double"), col("weight") * tokens_per_weight)
            return sources.withColumn("target", target)
        tokens_per_weight = remaining_budget / uncapped_weight
