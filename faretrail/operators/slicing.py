"""Skew-resistant window operators.

``Window.partitionBy(key)`` sends every row of a key to the same task, and in an access log one proxy
or crawler can account for a third of the rows. These operators first split the sort range into slices
of roughly equal size, run the window within each key and slice, and then correct the slice boundaries
with a second window that processes at most two rows per slice.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    coalesce,
    col,
    desc,
    expr,
    lag,
    lead,
    lit,
    struct,
    when,
)

from faretrail.runtime import get_parallelism

SLICE = "slice"
MAX_SLICES = 8192

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows of the same key, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def slice_count(spark: SparkSession) -> int:
    """Return a slice count large enough to spread even a single hot key across all tasks."""
    return min(16 * get_parallelism(spark), MAX_SLICES)


def _compute_quantile_boundaries(
    df: DataFrame, value: Column, num_slices: int
) -> list[float]:
    probabilities = [index / num_slices for index in range(1, num_slices)]
    # Coalescing bounds the number of sketches to merge, regardless of the number of input files.
    values_df = df.select(value.cast("double").alias("value")).coalesce(
        get_parallelism(df.sparkSession)
    )
    return values_df.approxQuantile("value", probabilities, 0.25 / num_slices)


def _with_bucket(
    df: DataFrame, value: Column, cuts: Sequence[float], output_col: str
) -> DataFrame:
    bucketizer = Bucketizer(
        splits=[-math.inf, *(cuts or [0.0]), math.inf],
        inputCol="_value",
        outputCol=output_col,
    )
    return bucketizer.transform(df.withColumn("_value", value.cast("double"))).drop(
        "_value"
    )


@dataclass(frozen=True)
class Slicer:
    """Range-partitions rows into slices by an integer sort key, then by a unique tie-breaker.

    The cut points are quantiles, so slices are balanced for any distribution: dense ranges get more
    slices, and hot sort key values (``crowded``) are split further by the tie-breaker. Poor cut points
    can cause task skew but never affect the results.
    """

    cuts: tuple[float, ...]
    crowded: tuple[int, ...] = ()
    tie_cuts: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, sort_key: Column, tie_breaker: Column | None = None
    ) -> "Slicer":
        """Compute cut points in one pass over the sort key, plus one over the tie-breaker for hot values."""
        num_slices = slice_count(df.sparkSession)
        cut_counts = Counter(_compute_quantile_boundaries(df, sort_key, num_slices))
        # Beyond 2**53 a double cannot distinguish consecutive integers.
        hot_values = tuple(
            int(cut)
            for cut, count in cut_counts.items()
            if count > 1 and abs(cut) < 2**53
        )
        boundaries = tuple(
            sorted({*cut_counts, *(float(cut + 1) for cut in hot_values)})
        )
        if tie_breaker is None or not hot_values:
            return cls(boundaries)
        tie_cuts = _compute_quantile_boundaries(
            df.filter(sort_key.isin(*hot_values)), tie_breaker, num_slices
        )
        return cls(boundaries, hot_values, tuple(sorted(set(tie_cuts))))

    def assign(
        self, df: DataFrame, sort_key: Column, tie_breaker: Column | None = None
    ) -> DataFrame:
        """Add ``slice``, an id that is non-decreasing in sort key and tie-breaker order."""
        df = _with_bucket(df, sort_key, self.cuts, "_major")
        slice_id = expr(f"int(_major) * {len(self.tie_cuts) + 1}")
        if self.crowded:
            df = _with_bucket(df, tie_breaker, self.tie_cuts, "_minor")
            slice_id += when(
                sort_key.isin(*self.crowded), expr("int(_minor)")
            ).otherwise(0)
        return df.withColumn(SLICE, slice_id).drop("_major", "_minor")


def with_slices(
    df: DataFrame, sort_key: Column, tie_breaker: Column | None = None
) -> DataFrame:
    """Fit a :class:`Slicer` to ``df`` and add the ``slice`` column."""
    return Slicer.fit(df, sort_key, tie_breaker).assign(df, sort_key, tie_breaker)


def with_adjacent_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``next``: structs with the lag and lead of ``columns`` within each key.

    They are null for a group's first and last row, respectively. ``df`` must be sliced along ``order``.
    """
    payload = struct(*columns)
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    linked = df.withColumns(
        {
            "previous": lag(payload).over(slice_window),
            "next": lead(payload).over(slice_window),
        }
    )
    is_boundary = expr("previous IS NULL OR next IS NULL")
    group_window = Window.partitionBy(*keys).orderBy(*order)
    boundary_rows = linked.filter(is_boundary).withColumns(
        {
            "previous": coalesce("previous", lag(payload).over(group_window)),
            "next": coalesce("next", lead(payload).over(group_window)),
        }
    )
    return linked.filter(~is_boundary).unionByName(boundary_rows)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    backwards: bool = False,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add each aggregate's running value per key, up to and including the current row.

    With ``backwards``, the frame covers the current and following rows instead. ``df`` must be sliced along
    ``order`` and is read twice: each slice is seeded with one extra row that aggregates the preceding slices.
    """
    direction = desc if backwards else asc
    values_df = df.withColumns(
        {name: _to_column(value) for name, (_, value) in aggregates.items()}
    )
    preceding_window = preceding_rows_window(keys, [direction(SLICE)])
    seed_rows = (
        values_df.groupBy(*keys, SLICE)
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()])
        .withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        .dropna(how="all", subset=list(aggregates))
    )
    running_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(asc_nulls_first("_own"), *map(direction, order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        values_df.withColumn("_own", lit(True))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        .filter("_own")
        .drop("_own")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add each aggregate's value over all rows of the same key.

    Groups are salted by ``salt_by``, which should vary within a key. Totals are replicated only for the
    salts that occur in a key, so small groups are not inflated. Keys must not be null.
    """
    salted = df.withColumn(
        "_salt", expr(f"pmod(xxhash64({salt_by}), {slice_count(df.sparkSession)})")
    )
    group_window = Window.partitionBy(*keys)
    totals = (
        salted.groupBy(*keys, "_salt")
        .agg(
            *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
        )
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
