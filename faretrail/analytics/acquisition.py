"""Acquisition analytics: landing pages, referrers, route demand, booking attribution and abandonment recovery."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct

from faretrail.functions.clock import in_micros, to_micros
from faretrail.functions.web import (
    strip_query_and_fragment,
    is_booking,
    query_parameter,
    referrer_source,
)
from faretrail.operators.enrich import valid_hits
from faretrail.operators.sessions import SESSION_KEY, session_entries
from faretrail.operators.slicing import with_running_aggregates, with_slices
from faretrail.runtime import materialize
from faretrail.settings import DEFAULT_SITE, Site

WEEK = timedelta(days=7)


def landing_page_stats(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Count sessions, bounces (single-hit sessions) and bookings by the path of each session's earliest hit."""
    return (
        session_entries(
            hits.withColumn("landing_path", strip_query_and_fragment("url_path")),
            ["landing_path"],
        )
        .groupBy("landing_path")
        .agg(
            expr("count(*) AS sessions"),
            expr("count_if(num_pages_accessed = 1) AS bounces"),
            count_if(is_booking(site)).alias("bookings"),
        )
    )


def route_demand(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Count fare searches, sessions and bookings per route, using the ``from`` and ``to`` parameters of fare pages.

    A booking is attributed to the last route searched in its session. Sessions without a search are excluded.
    """
    route = struct(
        query_parameter("url_path", "from").alias("origin"),
        query_parameter("url_path", "to").alias("to"),
    )
    is_search = f"step = {site.fare_step:d} AND route.origin IS NOT NULL AND route.to IS NOT NULL"
    session_routes = materialize(
        valid_hits(hits)
        .filter("step > 0")
        .withColumn("route", route)
        .groupBy(*SESSION_KEY, expr(f"IF({is_search}, route, NULL) AS route"))
        .agg(
            expr("count(*) AS searches"),
            expr("max(struct(ts, row_ord)) AS latest"),
            expr("max(step) AS step"),
        )
    )
    bookings = (
        session_routes.groupBy(*SESSION_KEY)
        .agg(
            expr("max_by(route, IF(route IS NULL, NULL, latest)) AS route"),
            expr("max(step) AS last_step"),
        )
        .filter(is_booking(site))
    )
    return (
        session_routes.unionByName(bookings, allowMissingColumns=True)
        .filter("route IS NOT NULL")
        .groupBy(expr("route.origin AS origin"), expr("route.to AS destination"))
        .agg(
            expr("sum(searches) AS searches"),
            expr("count(searches) AS sessions"),
            expr("count(last_step) AS bookings"),
        )
        .withColumn("conversion_rate", expr("bookings / sessions"))
    )


def _sessions_with_source(hits: DataFrame) -> DataFrame:
    return session_entries(hits, ["referer"]).withColumn(
        "source", referrer_source("referer")
    )


def referrer_conversion(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compute sessions, bookings and conversion rate by the referrer host of each session's earliest hit."""
    return (
        _sessions_with_source(hits)
        .groupBy("source")
        .agg(expr("count(*) AS sessions"), count_if(is_booking(site)).alias("bookings"))
        .withColumn("conversion_rate", expr("bookings / sessions"))
    )


def booking_attribution(
    hits: DataFrame, site: Site = DEFAULT_SITE, lookback: timedelta = WEEK
) -> DataFrame:
    """Attribute bookings to referrer hosts using first-touch, last-touch and linear attribution.

    A booking's touchpoints are its own session and earlier sessions from the same IP address within ``lookback``.
    A self-join would be quadratic for shared addresses, so each booking instead adds two events to the address's
    timeline, marking the start and end of its lookback window. Running sums over the timeline then give the
    number of touchpoints in each window and the credit each session receives from open windows.
    """
    sessions = materialize(
        _sessions_with_source(hits).select(
            "ip_address",
            to_micros("session_start_time").alias("start"),
            "source_file",
            "session_id",
            "source",
            is_booking(site).alias("booked"),
        )
    )
    timeline = sessions.selectExpr(
        "*", "explode(IF(booked, array(false, true), array(true))) AS is_session"
    )
    timeline = timeline.withColumn(
        "instant", expr(f"start - IF(is_session, 0, {in_micros(lookback)})")
    )
    order_cols = ["instant", "is_session", "source_file", "session_id"]
    running_counts = materialize(
        with_running_aggregates(
            with_slices(timeline.drop("start"), col("instant")),
            ["ip_address"],
            order_cols,
            backwards=True,
            sessions_ahead=(F.sum, expr("bigint(is_session)")),
            next_session=(
                F.min,
                expr(
                    "IF(is_session, struct(instant, source_file, session_id, source), NULL)"
                ),
            ),
        )
        .withColumn("next_source", col("next_session.source"))
        .drop("next_session")
    )

    # Use decimals so that shares cancel exactly and a closed lookback window leaves no residual credit.
    booking_window = Window.partitionBy("session_id", "ip_address", "source_file")
    touch_count = (
        F.max("sessions_ahead").over(booking_window)
        - F.min("sessions_ahead").over(booking_window)
        + 1
    )
    shares = running_counts.filter("booked").withColumn(
        "share", (1 / touch_count).cast("decimal(38, 26)")
    )
    running_credit = with_running_aggregates(
        shares.unionByName(
            running_counts.filter("NOT booked"), allowMissingColumns=True
        ),
        ["ip_address"],
        order_cols,
        open_credit=(F.sum, expr("IF(is_session, -share, share)")),
    )
    return running_credit.groupBy(expr("next_source AS source")).agg(
        expr("count_if(NOT is_session) AS first_touch"),
        expr("count_if(is_session AND booked) AS last_touch"),
        expr(
            "sum(IF(is_session, nvl(double(open_credit), 0) + nvl(double(share), 0), 0)) AS equal_credit"
        ),
    )


def abandonment_recovery(
    sessions: DataFrame,
    site: Site = DEFAULT_SITE,
    min_step: int = 3,
    recovery_window: timedelta = WEEK,
) -> DataFrame:
    """Match each session abandoned at or after ``min_step`` to the next booking from the same IP address.

    This is an as-of join bounded by ``recovery_window``. Abandoned sessions (by end time) and bookings (by start
    time) are merged into one timeline per address to avoid a pairwise join.
    """
    timeline = (
        sessions.filter(f"last_step BETWEEN {min_step:d} AND {site.booking_step:d}")
        .withColumn("booked", is_booking(site))
        .withColumn("moment", expr("IF(booked, session_start_time, session_end_time)"))
        .select(
            "ip_address",
            to_micros("moment").alias("instant"),
            "booked",
            "id",
            "channel",
            "last_step",
        )
        # Sort bookings first on ties, so a booking only matches if it starts strictly after the session ends.
        .withColumn("position", expr("2 * instant + IF(booked, 0, 1)"))
    )
    matched = with_running_aggregates(
        with_slices(timeline, col("position"), col("id")),
        ["ip_address"],
        ["position", "id"],
        backwards=True,
        booking=(F.min, expr("IF(booked, struct(instant, id, channel), NULL)")),
    )
    return (
        matched.filter("NOT booked")
        .withColumn(
            "booking",
            expr(
                f"IF(booking.instant - instant <= {in_micros(recovery_window)}, booking, NULL)"
            ),
        )
        .selectExpr(
            "id",
            "channel",
            "last_step",
            "booking.id AS booking_id",
            "booking.channel AS booking_channel",
            "(booking.instant - instant) div 1000000 AS wait_seconds",
        )
    )
