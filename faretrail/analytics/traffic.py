"""Traffic over time: trends, load, anomalies, response times, broken links and bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hour,
    lag,
    least,
    lit,
    unix_date,
    weekday,
    when,
)

from faretrail.functions.clock import (
    from_micros,
    hour_start,
    in_micros,
    local_date,
    to_micros,
)
from faretrail.functions.web import (
    strip_query_and_fragment,
    internal_path,
    is_booking,
    referrer_source,
)
from faretrail.operators.enrich import valid_hits
from faretrail.operators.percentiles import exact_percentiles
from faretrail.operators.slicing import Slicer
from faretrail.operators.sweep import compute_peak_levels
from faretrail.settings import DEFAULT_SITE, Site

HOUR_MICROS = in_micros(timedelta(hours=1))


def daily_conversion_trend(sessions: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compute sessions, their week-over-week change, and daily and 7-day conversion per local date and channel."""
    date_window = Window.partitionBy("channel").orderBy(unix_date("local_date"))
    rolling_7d_window = date_window.rangeBetween(-6, 0)
    prior_week_sessions = F.sum("sessions").over(date_window.rangeBetween(-7, -7))
    return (
        sessions.groupBy(
            local_date("session_start_time", site).alias("local_date"), "channel"
        )
        .agg(expr("count(*) AS sessions"), count_if(is_booking(site)).alias("bookings"))
        .withColumns(
            {
                "conversion_rate": expr("bookings / sessions"),
                "conversion_rate_7d": F.sum("bookings").over(rolling_7d_window)
                / F.sum("sessions").over(rolling_7d_window),
                "week_change": (col("sessions") - prior_week_sessions)
                / prior_week_sessions,
            }
        )
    )


def concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Return peak session concurrency and when it was first reached, for each hour in which a session starts.

    Session start and end times are inclusive. A sweep line runs over each hour independently; the hour's initial
    concurrency is the cumulative net change of the preceding hours, computed over one row per hour.
    """
    intervals = sessions.filter("session_end_time >= session_start_time").select(
        to_micros("session_start_time").alias("opens"),
        to_micros("session_end_time").alias("closes"),
    )
    # Emit a zero delta at the start of the hour so that it is a candidate for the peak.
    deltas = intervals.selectExpr(
        f"stack(3, opens, 1, closes + 1, -1, opens - pmod(opens, {HOUR_MICROS}), 0) AS (instant, change)"
    ).withColumn("hour", expr(f"instant - pmod(instant, {HOUR_MICROS})"))
    sliced = Slicer.fit(intervals, col("opens")).assign(deltas, col("instant"))
    initial_concurrency = F.sum("net").over(Window.orderBy("hour")) - col("net")
    starts = intervals.groupBy(expr(f"opens - pmod(opens, {HOUR_MICROS}) AS hour")).agg(
        expr("count(*) AS started")
    )
    return (
        compute_peak_levels(sliced, ["hour"])
        .withColumn("peak_open", initial_concurrency + col("peak"))
        .join(starts, "hour")
        .withColumns(
            {
                "hour_start": from_micros("hour"),
                "peak_time": from_micros("peak_instant"),
            }
        )
        .select("hour_start", "started", "peak_open", "peak_time")
    )


def hourly_sessions(sessions: DataFrame, min_hours: int = 1) -> DataFrame:
    """Count session starts per hour from the first session to the last, filling gaps with zero.

    A shorter series is padded at the start to ``min_hours``. The windows run over hourly counts, not session rows.
    """
    counts = sessions.groupBy(hour_start("session_start_time").alias("hour_start")).agg(
        expr("count(*) AS sessions")
    )
    hour_window = Window.orderBy("hour_start")
    padded_start = F.max("hour_start").over(Window.partitionBy()) - lit(
        timedelta(hours=min_hours - 1)
    )
    gap_start = coalesce(
        lag("hour_start").over(hour_window) + lit(timedelta(hours=1)),
        least("hour_start", padded_start),
    )
    return (
        counts.withColumn("gap_start", gap_start)
        .selectExpr(
            "*",
            "explode(sequence(0, (hour_start - gap_start) div INTERVAL 1 HOUR)) AS back",
        )
        .selectExpr(
            "hour_start - INTERVAL 1 HOUR * back AS hour_start",
            "IF(back = 0, sessions, 0) AS sessions",
        )
    )


def hourly_traffic_anomalies(sessions: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Flag hours that deviate from the median for their weekday and hour, e.g. due to outages or duplicate loads.

    The score is the deviation from that median in standard deviations, assuming Poisson-distributed counts.
    """
    weekday_hour_window = Window.partitionBy(weekday("hour_start"), hour("hour_start"))
    score = col("score")
    return (
        hourly_sessions(sessions)
        .withColumn(
            "usual", expr("percentile(sessions, 0.5)").over(weekday_hour_window)
        )
        .withColumn("score", expr("(sessions - usual) / sqrt(usual + 1)"))
        .withColumn(
            "flag",
            when(score > threshold, "high")
            .when(score < -threshold, "low")
            .otherwise("normal"),
        )
    )


def page_health(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Aggregate requests, errors, bytes and exact response-time percentiles per local date and page."""
    return exact_percentiles(
        hits.filter("ts IS NOT NULL").withColumn("local_date", local_date("ts", site)),
        ["local_date", "page"],
        "response_time_us",
        {"p50_us": 50, "p95_us": 95},
        hits=count("*"),
        client_errors=expr("count_if(response_code BETWEEN 400 AND 499)"),
        server_errors=expr("count_if(response_code BETWEEN 500 AND 599)"),
        bytes_sent=expr("coalesce(sum(response_size_bytes), 0)"),
    )


def broken_links(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Aggregate 404 responses by path and referrer, using the referrer's path if internal and its host otherwise."""
    linked_from = coalesce(
        strip_query_and_fragment(internal_path("referer", site)),
        referrer_source("referer"),
    )
    return (
        hits.filter("response_code = 404 AND url_path IS NOT NULL")
        .groupBy(
            strip_query_and_fragment("url_path").alias("path"),
            linked_from.alias("linked_from"),
        )
        .agg(
            expr("count(*) AS hits"),
            expr("count(DISTINCT ip_address) AS addresses"),
            expr("min(ts) AS first_seen"),
            expr("max(ts) AS last_seen"),
        )
    )


def burst_addresses(
    hits: DataFrame,
    site: Site = DEFAULT_SITE,
    min_requests: int = 20,
    window_size: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Return request statistics for IP addresses that sent at least ``min_requests`` in less than ``window_size``.

    Each hit increments its address's running count for ``window_size``, and a sweep line finds the peak.
    """
    valid_df = valid_hits(hits)
    deltas = valid_df.select("ip_address", to_micros("ts").alias("sent")).selectExpr(
        "ip_address",
        f"stack(2, sent, 1, sent + {in_micros(window_size)}, -1) AS (instant, change)",
    )
    sliced = Slicer.fit(hits, to_micros("ts")).assign(deltas, col("instant"))
    bursts = (
        compute_peak_levels(sliced, ["ip_address"])
        .filter(f"peak >= {min_requests:d}")
        .select(
            "ip_address",
            expr("peak AS peak_burst"),
            from_micros("peak_instant").alias("peak_time"),
        )
    )
    totals = valid_df.groupBy("ip_address").agg(
        expr("count(*) AS hits"),
        expr(f"count_if(step = {site.fare_step:d}) AS fare_hits"),
        expr(f"count_if(step = {site.booking_step:d}) AS confirmations"),
        expr("count_if(cookie_id IS NULL) AS fallback_hits"),
    )
    return bursts.join(totals.filter(f"hits >= {min_requests:d}"), "ip_address")
