"""Approximate aggregations using sketches and sampling. Sketches are fixed-size and merged before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_estimate,
    percentile_approx,
    row_number,
)

from faretrail.analytics.funnels import reach_by_step
from faretrail.analytics.reports import with_step_name
from faretrail.functions.clock import local_date, local_hour
from faretrail.functions.web import strip_query_and_fragment
from faretrail.operators.enrich import valid_hits
from faretrail.settings import DEFAULT_SITE, Site

# Distinct-count sketches have 2**14 buckets, for a standard error of about 0.8%.
SKETCH_BITS = 14


def _merge_salt() -> Column:
    """Return a salt for low-cardinality keys, so that no single task merges the large sketches of every partition."""
    return expr("spark_partition_id() div 256 AS merge_group")


def approx_unique_visitors(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Count hits and estimate distinct IP addresses and session cookies per local date and channel."""
    return (
        valid_hits(hits)
        .groupBy(local_date("ts", site).alias("local_date"), "channel")
        .agg(
            expr("count(*) AS hits"),
            expr(
                f"hll_sketch_estimate(hll_sketch_agg(ip_address, {SKETCH_BITS})) AS addresses"
            ),
            expr(
                f"hll_sketch_estimate(hll_sketch_agg(cookie_id, {SKETCH_BITS})) AS session_ids"
            ),
        )
    )


def daily_address_sketches(sessions: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build a HyperLogLog sketch of IP addresses per local date and channel for storage (up to about 16 kB each)."""
    grouped = sessions.groupBy(
        local_date("session_start_time", site).alias("local_date"), "channel"
    )
    return grouped.agg(expr(f"hll_sketch_agg(ip_address, {SKETCH_BITS}) AS sketch"))


def rolling_addresses(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct IP addresses over rolling windows of ``window_days`` ending on each sketch's date."""
    unions = {
        days: expr(f"hll_union_agg(IF(age < {days:d}, sketch, NULL))")
        for days in window_days
    }
    return (
        sketches.withColumn(
            "age", expr(f"explode(sequence(0, {max(window_days) - 1:d}))")
        )
        .groupBy(expr("date_add(local_date, age) AS local_date"), "channel")
        .agg(
            expr("min(age) AS newest"),
            *[
                hll_sketch_estimate(union).alias(f"addresses_{days}d")
                for days, union in unions.items()
            ],
        )
        .filter("newest = 0")
        .drop("newest")
    )


def approx_channel_overlap(sessions: DataFrame) -> DataFrame:
    """Estimate the number of IP addresses in the union and intersection of each pair of channels.

    Sessions are aggregated into one theta sketch per channel, and only the sketches are compared.
    """
    sketches = (
        sessions.select("channel", "ip_address", _merge_salt())
        .groupBy("channel", "merge_group")
        .agg(expr(f"theta_sketch_agg(ip_address, {SKETCH_BITS}) AS sketch"))
        .groupBy("channel")
        .agg(expr(f"theta_union_agg(sketch, {SKETCH_BITS}) AS sketch"))
        .withColumn("number", row_number().over(Window.orderBy("channel")))
    )
    right_sketches = sketches.filter("number > 1").selectExpr(
        "channel AS channel_b",
        "sketch AS other",
        "explode(sequence(1, number - 1)) AS number",
    )
    return (
        sketches.join(right_sketches, "number")
        .withColumn(
            "in_either",
            expr(f"theta_sketch_estimate(theta_union(sketch, other, {SKETCH_BITS}))"),
        )
        .selectExpr(
            "channel AS channel_a",
            "channel_b",
            "in_either",
            "least(in_either, theta_sketch_estimate(theta_intersection(sketch, other))) AS in_both",
        )
    )


def _approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    count_col: str,
    quantiles: Mapping[str, float],
    accuracy: int,
) -> DataFrame:
    """Return the exact non-null count and approximate quantiles per key, with rank error up to ``count / accuracy``."""
    return (
        df.filter(f"{col} IS NOT NULL")
        .groupBy(*keys)
        .agg(
            count("*").alias(count_col),
            percentile_approx(col, list(quantiles.values()), accuracy).alias("found"),
        )
        .selectExpr(
            *keys,
            count_col,
            *[f"found[{index}] AS {name}" for index, name in enumerate(quantiles)],
        )
    )


def approx_latency_quantiles(
    hits: DataFrame, site: Site = DEFAULT_SITE, accuracy: int = 2000
) -> DataFrame:
    """Estimate response time percentiles per page and local hour of the day."""
    hits_with_hour = hits.filter("ts IS NOT NULL").withColumn(
        "local_hour", local_hour("ts", site)
    )
    quantiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    return _approx_quantiles(
        hits_with_hour,
        ["page", "local_hour"],
        "response_time_us",
        "hits",
        quantiles,
        accuracy,
    )


def approx_duration_quantiles(
    sessions: DataFrame, steps: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate session duration percentiles per channel and last step."""
    quantiles = {"p25_seconds": 0.25, "p50_seconds": 0.5, "p90_seconds": 0.9}
    stats = _approx_quantiles(
        sessions,
        ["channel", "last_step"],
        "session_duration",
        "sessions",
        quantiles,
        accuracy,
    )
    return with_step_name(stats, steps).select(
        "channel", "last_step", "step_name", "sessions", *quantiles
    )


def approx_heavy_hitters(
    hits: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all IP addresses and paths with at least ``min_share`` of requests, and none that miss it by ``tolerance``.

    A frequent-items sketch that tracks ``k`` values has an error below ``3 / k`` of the row count. The sketch is
    sized for half the tolerance, and the threshold is set half the tolerance below ``min_share``.
    """
    max_items = int(6 / tolerance)
    threshold = min_share - tolerance / 2
    unpivoted = hits.select(
        "ip_address", strip_query_and_fragment("url_path").alias("path"), _merge_salt()
    ).selectExpr(
        "merge_group", "stack(2, 'address', ip_address, 'path', path) AS (kind, value)"
    )
    return (
        unpivoted.groupBy("kind", "merge_group")
        .agg(
            expr("count(*) AS total"),
            expr(f"approx_top_k_accumulate(value, {max_items}) AS sketch"),
        )
        .groupBy("kind")
        .agg(
            expr("sum(total) AS total"),
            expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
        )
        .selectExpr(
            "kind",
            "total",
            f"inline(approx_top_k_estimate(sketch, {int(2 / threshold)})) AS (value, hits)",
        )
        .filter(
            F.col("value").isNotNull() & (F.col("hits") >= F.col("total") * threshold)
        )
        .drop("total")
    )


def approx_sampled_funnel(
    sessions: DataFrame,
    steps: DataFrame,
    site: Site = DEFAULT_SITE,
    sampling_factor: int = 10,
) -> DataFrame:
    """Estimate the funnel from 1 in ``sampling_factor`` sessions, sampled deterministically by hashing ``id``."""
    sample = sessions.filter(f"pmod(xxhash64(id), {sampling_factor:d}) = 0")
    return reach_by_step(sample, steps, site.channels).selectExpr(
        "channel",
        "step_number",
        "step_name",
        "reached AS sampled",
        f"reached * {sampling_factor:d} AS reached",
    )
