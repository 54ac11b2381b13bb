"""Sweep-line computation of the peak of a running sum, such as the number of concurrent intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from faretrail.operators.slicing import SLICE


def compute_peak_levels(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's peak running sum of ``change``, ordered by ``instant`` and starting from zero.

    Returns the keys with ``peak``, its earliest occurrence ``peak_instant``, and the final total
    ``net``. Changes at the same instant apply together. ``deltas`` must be sliced along ``instant``:
    each slice is aggregated independently, and only the slice summaries are merged per key.
    """
    instant_totals = (
        deltas.groupBy(*keys, SLICE, "instant")
        .agg(expr("sum(change) AS net"))
        .selectExpr(*keys, SLICE, "net", "net AS peak", "instant AS peak_instant")
    )
    return _merge_segments(_merge_segments(instant_totals, [*keys, SLICE]), keys)


def _merge_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive segments into one per key. Each segment's values are relative to its starting level."""
    running_total = F.sum("net").over(Window.partitionBy(*keys).orderBy("peak_instant"))
    return (
        segments.withColumn("depth", expr("net - peak") - running_total)
        .groupBy(*keys)
        .agg(expr("sum(net) AS net"), expr("min(struct(depth, peak_instant)) AS best"))
        .selectExpr(
            *keys, "net", "-best.depth AS peak", "best.peak_instant AS peak_instant"
        )
    )
