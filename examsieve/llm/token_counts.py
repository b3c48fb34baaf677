"""Exact token statistics from a histogram of encoded lengths.

The corpus is encoded once and aggregated by length. Suffix sums over that histogram give, for any
context limit, how many documents exceed it and how many tokens they contain. Totals, quantiles
and truncated totals are all derived from those two numbers. A corpus of T tokens has at most about
sqrt(2T) distinct lengths, so histogram queries are very cheap.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, explode, expr, inline, lit, struct

from examsieve.llm.bpe import Tokenizer
from examsieve.llm.prefix_sums import with_prefix_sums
from examsieve.operators.grouping import summarize
from examsieve.sources.scratch import stage


class LengthHistogram:
    """Document counts by encoded length.

    Every row is counted, including duplicates, and texts are encoded without truncation. A null
    text has length 0. Only the text column is read. Empty input gives totals of 0 and empty
    result tables.
    """

    def __init__(
        self, docs: DataFrame, tokenizer: Tokenizer, text: str = "text"
    ) -> None:
        lengths = tokenizer.count(docs.select(text), text)
        counts = stage(
            summarize(lengths, ["n_tokens"], documents="count(*)"), "lengths"
        )
        totals = counts.selectExpr(
            "sum(documents)", "sum(documents * n_tokens)"
        ).first()
        self.total_documents: int = totals[0] or 0
        self.total_tokens: int = totals[1] or 0
        sum_cols = {
            "documents": col("documents"),
            "tokens": expr("documents * n_tokens"),
        }
        self._sums = with_prefix_sums(
            counts, [desc("n_tokens")], sum_cols
        ).withColumnsRenamed(
            {"documents_before": "longer_documents", "tokens_before": "longer_tokens"}
        )

    def table(self) -> DataFrame:
        """Return one row per distinct length ``n_tokens``.

        ``longer_documents`` and ``longer_tokens`` are the suffix sums, ``quantile`` is the fraction
        of documents at or below this length, and ``truncated_tokens`` is the corpus size after
        truncating to it. Between rows, ``truncated_tokens`` grows by ``longer_documents`` for each
        token added to the context limit, so the table covers every limit.
        """
        return self._sums.selectExpr(
            "n_tokens",
            "documents",
            "longer_documents",
            "longer_tokens",
            f"try_divide({self.total_documents}L - longer_documents, {self.total_documents}L)"
            " AS quantile",
            f"{self._truncated_at('n_tokens')} AS truncated_tokens",
            f"{self.total_documents}L AS total_documents",
            f"{self.total_tokens}L AS total_tokens",
        )

    def quantiles(self, shares: Sequence[float]) -> DataFrame:
        """Return the smallest length ``n_tokens`` that covers each ``share`` of the documents."""
        if not shares or not all(0 <= share <= 1 for share in shares):
            raise ValueError("Give one or more shares from 0 to 1.")
        thresholds = (
            struct(
                lit(float(share)).alias("share"),
                # Use Fraction because 0.07 * 100 is slightly above 7 in floating point.
                lit(
                    math.floor((1 - Fraction(str(share))) * self.total_documents)
                ).alias("over"),
            )
            for share in shares
        )
        candidates = self._sums.select("*", inline(array(*thresholds)))
        return summarize(
            candidates.filter("longer_documents <= over"),
            ["share"],
            n_tokens="min(n_tokens)",
        )

    def truncated_totals(self, limits: Sequence[int]) -> DataFrame:
        """Count truncated documents, retained tokens and lost tokens per ``context_limit``."""
        if not limits or min(limits) < 0:
            raise ValueError("Give one or more limits, none of them negative.")
        limit_col = explode(lit(list(limits)).cast("array<long>")).alias(
            "context_limit"
        )
        over_limit_totals = summarize(
            self._sums.select("*", limit_col),
            ["context_limit"],
            longer_documents="max(if(n_tokens > context_limit, longer_documents + documents, 0))",
            longer_tokens="max(if(n_tokens > context_limit, longer_tokens + tokens, 0))",
        )
        return over_limit_totals.selectExpr(
            "context_limit",
            "longer_documents",
            f"{self._truncated_at('context_limit')} AS truncated_tokens",
            "longer_tokens - context_limit * longer_documents AS lost_tokens",
        )

    def _truncated_at(self, limit: str) -> str:
        return f"{self.total_tokens}L - longer_tokens + {limit} * longer_documents"
