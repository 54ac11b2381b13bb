"""Compute exact percentiles without sorting a whole group or holding its values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from faretrail.operators.slicing import SLICE, Slicer
from faretrail.runtime import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    **totals: Column,
) -> DataFrame:
    """Return, per key, the values at ranks ``ceil(n * percent / 100)`` among its ``n`` non-null integer values.

    The result has the keys, which must not be null, then ``totals``, then one column per entry of ``percentiles``,
    null where ``n`` is 0. The first pass counts values per slice to locate the slice containing each rank;
    ``totals`` are counts or sums computed in the same pass. The second pass shuffles only the values in those slices.
    """
    sliced = Slicer.fit(df, col(value_col)).assign(df, coalesce(value_col, lit(0)))
    key_window = Window.partitionBy(*keys)
    ranks = {
        name: f"(total * {percent:d} + 99) div 100"
        for name, percent in percentiles.items()
    }
    target_slices = materialize(
        sliced.groupBy(*keys, SLICE)
        .agg(
            count(value_col).alias("count"),
            *[total.alias(name) for name, total in totals.items()],
        )
        .withColumns(
            {
                "total": F.sum("count").over(key_window),
                "below": F.sum("count").over(key_window.orderBy(SLICE)) - col("count"),
                **{name: F.sum(name).over(key_window) for name in totals},
            }
        )
        .filter(
            " OR ".join(
                [
                    "total = 0",
                    *(f"{rank} - below BETWEEN 1 AND count" for rank in ranks.values()),
                ]
            )
        )
        .drop("count")
    )
    return (
        sliced.select(*keys, SLICE, value_col)
        .join(target_slices, [*keys, SLICE])
        .groupBy(*target_slices.columns, value_col)
        .agg(count(value_col).alias("count"))
        .withColumn(
            "through",
            F.sum("count").over(Window.partitionBy(*keys, SLICE).orderBy(value_col)),
        )
        .groupBy(*keys, *totals)
        .agg(
            *[
                expr(f"min(IF(below + through >= {rank}, {value_col}, NULL)) AS {name}")
                for name, rank in ranks.items()
            ]
        )
    )
