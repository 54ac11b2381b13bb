"""Exact corpus token statistics, all derived from a single histogram of document lengths."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from faretrail.llm.encoding import token_count
from faretrail.operators.slicing import SLICE, with_running_aggregates
from faretrail.runtime import materialize

LENGTHS_PER_SLICE = 256


def length_histogram(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with reverse cumulative sums.

    ``n_docs`` counts documents of exactly that length. ``docs_at_least`` counts those of that length or longer,
    and ``tokens_at_least`` sums their tokens. ``truncated_tokens`` is the corpus size after truncating every
    document to that length, and ``share_at_most`` is the fraction of documents that fit without truncation.

    Null and empty texts have length 0, long texts are counted in full, duplicate rows are all counted, and empty
    input returns no rows. The corpus is scanned once, and only each task's partial counts per length are shuffled.
    """
    counts = materialize(
        documents.select(token_count(tokenizer).alias("n_tokens"))
        .groupBy("n_tokens")
        .agg(count("*").alias("n_docs"))
    )
    total_docs, total_tokens = counts.selectExpr(
        "coalesce(sum(n_docs), 0)", "coalesce(sum(n_docs * n_tokens), 0)"
    ).first()
    return with_running_aggregates(
        counts.withColumn(SLICE, expr(f"n_tokens div {LENGTHS_PER_SLICE}")),
        keys=[],
        order=["n_tokens"],
        backwards=True,
        docs_at_least=(F.sum, "n_docs"),
        tokens_at_least=(F.sum, expr("n_docs * n_tokens")),
    ).selectExpr(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        f"{total_tokens} - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
        f"({total_docs} - docs_at_least + n_docs) / {total_docs} AS share_at_most",
    )


def histogram_totals(histogram: DataFrame) -> tuple[int, int]:
    """Return the total document count and token count."""
    return tuple(
        histogram.selectExpr(
            "coalesce(max(docs_at_least), 0)", "coalesce(max(tokens_at_least), 0)"
        ).first()
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` covering each requested ``share`` of documents, or null for an empty corpus."""
    total_docs, _ = histogram_totals(histogram)
    docs_at_most = total_docs - col("docs_at_least") + col("n_docs")

    def compute_quantile(probability: float) -> Column:
        reaches_quantile = docs_at_most >= Decimal(str(probability)) * total_docs
        return struct(
            lit(float(probability)).alias("share"),
            F.min(when(reaches_quantile, col("n_tokens"))).alias("n_tokens"),
        )

    return histogram.select(inline(array(*map(compute_quantile, probabilities))))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return truncation statistics (``docs_cut``, ``tokens_kept``, ``tokens_lost``) for each ``context_limit``."""
    _, total_tokens = histogram_totals(histogram)

    def compute_truncation_stats(limit: int) -> Column:
        long_doc_count, long_doc_tokens = (
            coalesce(F.max(when(col("n_tokens") > limit, col(suffix_sum_col))), lit(0))
            for suffix_sum_col in ("docs_at_least", "tokens_at_least")
        )
        tokens_lost = long_doc_tokens - long_doc_count * limit
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            long_doc_count.alias("docs_cut"),
            (total_tokens - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )

    return histogram.select(inline(array(*map(compute_truncation_stats, limits))))
