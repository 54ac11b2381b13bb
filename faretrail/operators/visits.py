"""Sessionize each visitor's hits into visits by inactivity timeout, across source file boundaries."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from faretrail.functions.clock import period_number, seconds_between
from faretrail.operators.enrich import valid_hits
from faretrail.settings import DEFAULT_SITE, UNKNOWN_SESSION_ID, Site

VISITOR_KEY = ("session_id", "ip_address")

PARTIAL_VISIT_SCHEMA = """
    session_id string, ip_address string, visit_start timestamp_ntz, visit_end timestamp_ntz, hits bigint,
    first_step int, last_step int, entry struct<ts: timestamp_ntz, row_ord: bigint, channel: string>
"""


def build_partial_visits(hits: DataFrame, idle_gap: timedelta) -> DataFrame:
    """Pre-aggregate enriched hits per visitor and time bucket of length ``idle_gap``.

    No gap within a bucket can end a visit, so a partial visit never needs splitting. Even for a
    high-volume visitor, only one row per bucket reaches the window in :func:`merge_visit_parts`.
    """
    return (
        valid_hits(hits)
        .withColumn("session_id", coalesce("cookie_id", lit(UNKNOWN_SESSION_ID)))
        .groupBy(*VISITOR_KEY, period_number("ts", idle_gap).alias("period"))
        .agg(
            expr("min(ts) AS visit_start"),
            expr("max(ts) AS visit_end"),
            expr("count(*) AS hits"),
            expr("min(step) AS first_step"),
            expr("max(step) AS last_step"),
            expr("min(struct(ts, row_ord, channel)) AS entry"),
        )
        .drop("period")
    )


def merge_visit_parts(partial_visits: DataFrame, idle_gap: timedelta) -> DataFrame:
    """Merge a visitor's partial visits that overlap or are at most ``idle_gap`` apart. Results can be merged again."""
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("visit_start")
    max_previous_end = F.max("visit_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_visits.withColumn(
            "opens", col("visit_start") > max_previous_end + lit(idle_gap)
        )
        .withColumn("visit", count_if("opens").over(visitor_window))
        .groupBy(*VISITOR_KEY, "visit")
        .agg(
            expr("min(visit_start) AS visit_start"),
            expr("max(visit_end) AS visit_end"),
            expr("sum(hits) AS hits"),
            expr("min(first_step) AS first_step"),
            expr("max(last_step) AS last_step"),
            expr("min(entry) AS entry"),
        )
        .drop("visit")
    )


def finalize_visits(merged_visits: DataFrame) -> DataFrame:
    """Select the output columns of fully merged visits, including duration and the first hit's channel."""
    return merged_visits.select(
        "ip_address",
        "session_id",
        "visit_start",
        "visit_end",
        seconds_between("visit_start", "visit_end").alias("visit_seconds"),
        "hits",
        "first_step",
        "last_step",
        "entry.channel",
    )


def sessionize_by_idle_gap(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per visit. Cookieless hits from one IP address count as one visitor across all days."""
    return finalize_visits(
        merge_visit_parts(build_partial_visits(hits, site.idle_gap), site.idle_gap)
    )
