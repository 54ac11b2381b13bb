"""Mix data sources to target weights, with a cap on the number of epochs per source."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from faretrail.llm.frames import (
    Batches,
    skew_aware_lookup,
    map_batches,
    unique_column_name,
    workspace,
)
from faretrail.operators.slicing import SLICE, with_running_aggregates
from faretrail.runtime import create_literal_df, materialize

# Takes one row per ``source`` with its ``source_size``, and adds ``weight``.
Weighting = Callable[[DataFrame], DataFrame]

# Documents are sampled in log-scale hash buckets, each spanning this fraction of the hash range before it.
# Small and large sampling fractions get the same relative precision, with at most 37 / RESOLUTION buckets per source.
RESOLUTION = 0.001

_PLAN_SCHEMA = (
    "n_docs long, source_size long, target double, epochs long, turns array<long>"
)


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = create_literal_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return (
            sources.join(lookup, expr("source <=> name"), "left")
            .drop("name")
            .fillna({"weight": default_weight})
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        sort_cols = ["unnamed", "source"]
        partitioned = sources.withColumn(
            "unnamed", isnull("source")
        ).repartitionByRange(*sort_cols)
        sliced = materialize(partitioned.withColumn(SLICE, spark_partition_id()))
        ranked = with_running_aggregates(sliced, [], sort_cols, rank=(F.sum, lit(1)))
        weight = lit([float(weight) for weight in weights])[
            (col("rank") - 1) % len(weights)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Data mixture settings. ``budget`` is the target output size and defaults to the total size of the input."""

    weights: Weighting
    max_epochs: float = 3
    budget: float | None = None
    seed: int = 0

    def __post_init__(self):
        if self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError(
                "max_epochs must be positive, and the budget must not be negative"
            )


def with_repetitions(
    documents: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    output_col: str = "mix",
) -> DataFrame:
    """Add an ``output_col`` struct: document ``size``, its source's ``source_size`` and ``target``, and ``copies``.

    The budget is allocated to sources by weight. Each source is capped at ``max_epochs`` times its size, and the
    excess is redistributed by weight until no source exceeds its cap. Each document gets one copy per full epoch
    of its source, and a seeded random sample gets one extra copy to cover the remaining fractional epoch; see
    :func:`select_buckets`. ``size`` defaults to :func:`word_count`.

    A null source is treated as its own source, and a null size as 0. Sources with size 0 or a null or non-positive
    weight get no budget. If every source is capped, the mixture stays below the budget. Duplicate rows are counted
    separately but sampled together. Empty input produces empty output.

    The sampling plan has one row per source and is built in a single pass that sums sizes by bucket. Texts are
    shuffled only if the plan is too large to broadcast.
    """
    size = greatest(word_count() if size is None else size.cast("long"), lit(0))
    bucket = _sampling_bucket(config.seed)
    plan = _build_sampling_plan(
        documents.select("source", size.alias("size"), bucket.alias("lot")), config
    )
    size_col = unique_column_name(documents, "own_size")
    plan_col = unique_column_name(documents, "own_plan")
    doc_size = col(size_col)
    source_plan = col(plan_col)
    copies = (
        source_plan["epochs"]
        + F.size(F.filter(source_plan["turns"], lambda boundary: boundary <= bucket))
        % 2
    )
    totals = [source_plan[name].alias(name) for name in ("source_size", "target")]
    return (
        skew_aware_lookup(
            documents.withColumn(size_col, size),
            plan,
            "source",
            plan_col,
            heat="n_docs",
            spread_by="doc_id",
        )
        .withColumn(
            output_col, struct(doc_size.alias("size"), *totals, copies.alias("copies"))
        )
        .drop(size_col, plan_col)
    )


def mix_sources(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Build the mixture, emitting each row unchanged once per copy assigned by :func:`with_repetitions`."""
    mix_col = unique_column_name(documents, "mix")
    repeats = explode(array_repeat(lit(0), col(mix_col)["copies"].cast("int")))
    return (
        with_repetitions(documents, config, size, mix_col)
        .withColumn(mix_col, repeats)
        .drop(mix_col)
    )


def select_buckets(sizes: Sequence[int], quota: float) -> np.ndarray:
    """Given bucket sizes in random order, return a mask selecting buckets whose total is close to ``quota``.

    A greedy forward pass includes every bucket that fits and ends at or below the quota. A backward pass excludes
    every bucket it can while staying at or above the quota. The closer result is returned (the lower on a tie),
    so a long document that throws off one pass does not skew the sample size.
    """
    included, shortfall = _first_fit(sizes, quota)
    excluded, excess = _first_fit(sizes[::-1], sum(sizes) - quota)
    return included if shortfall <= excess else ~excluded[::-1]


def _first_fit(sizes: Sequence[int], capacity: float) -> tuple[np.ndarray, float]:
    selected = np.zeros(len(sizes), bool)
    for index, size in enumerate(sizes):
        if size <= capacity and capacity > 0:
            selected[index], capacity = True, capacity - size
    return selected, capacity


def _sampling_bucket(seed: int) -> Column:
    doc_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11)
    return floor(log1p(doc_hash) / RESOLUTION)


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, full ``epochs`` and the bucket ranges (``turns``) that get an extra copy."""
    with workspace(doc_sizes.sparkSession) as area:
        buckets = doc_sizes.groupBy("source", "lot").agg(
            F.sum("size").alias("size"), count("*").alias("n_docs")
        )
        sources = area.materialize(
            buckets.groupBy("source").agg(
                F.sum("size").alias("source_size"),
                F.sum("n_docs").alias("n_docs"),
                sort_array(collect_list(struct("lot", "size"))).alias("lots"),
            )
        )
        sources = area.materialize(
            config.weights(sources).withColumns(
                {
                    "weight": greatest("weight", lit(0.0)),
                    "cap": col("source_size") * float(config.max_epochs),
                }
            )
        )
        targets = (
            sources.withColumn(
                "target",
                least(
                    "cap",
                    col("weight") * _solve_size_per_weight(sources, config.budget),
                ),
            )
            .withColumn(
                "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
            )
            .select("source", "n_docs", "source_size", "target", "epochs", "lots")
        )
        return materialize(
            map_batches(
                targets,
                _select_bucket_ranges,
                f"source {dict(targets.dtypes)['source']}, {_PLAN_SCHEMA}",
            )
        )


def _solve_size_per_weight(sources: DataFrame, budget: float | None) -> float:
    """Compute the size allocated per unit of weight to uncapped sources, using water-filling."""
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = col("cap") <= col("weight") * size_per_weight
        n_capped, capped_size, uncapped_weight, total_size = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("cap")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
            F.sum("source_size"),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = max(
            size_per_weight,
            ((total_size if budget is None else budget) - capped_size)
            / uncapped_weight,
        )
        prev_n_capped = n_capped


def _select_bucket_ranges(batches: Batches) -> Batches:
    """Replace each source's ``lots`` with ``turns``, the alternating starts and ends of the selected bucket ranges."""
    for batch in batches:
        quotas = (
            batch["target"].to_numpy()
            - batch["epochs"].to_numpy() * batch["source_size"].to_numpy()
        )
        boundaries = []
        for buckets, quota in zip(batch["lots"], quotas.tolist()):
            bucket_ids, sizes = (
                column.to_numpy() for column in buckets.values.flatten()
            )
            boundaries.append(
                bucket_ids[
                    np.diff(select_buckets(sizes.tolist(), quota), prepend=False)
                ]
            )
        yield batch.drop_columns("lots").append_column(
            "turns", pa.array(boundaries, pa.list_(pa.int64()))
        )
