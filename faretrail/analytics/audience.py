"""Audience analytics: location, browser, local time, retention cohorts and identity resolution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from faretrail.functions.clock import local_date, local_time
from faretrail.functions.text import (
    normalize_geo_label,
    parse_plain_number,
    nan_to_null,
)
from faretrail.functions.web import cookie_session_id, is_booking
from faretrail.operators.components import component_roots
from faretrail.operators.sessions import session_entries
from faretrail.operators.slicing import with_group_aggregates
from faretrail.runtime import materialize
from faretrail.settings import BROWSER_TOKENS, DEFAULT_SITE, Site

GEO_LEVELS = ("continent_code", "country_code", "city_name")


def conversion_by_location(sessions: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Roll up sessions, distinct IP addresses and bookings by continent, country and city. Depth 0 is the total."""
    return (
        sessions.groupBy(
            "ip_address",
            *[normalize_geo_label(level).alias(level) for level in GEO_LEVELS],
        )
        .agg(expr("count(*) AS sessions"), count_if(is_booking(site)).alias("bookings"))
        .rollup(*GEO_LEVELS)
        .agg(
            expr(f"{len(GEO_LEVELS)} - bit_count(grouping_id()) AS depth"),
            expr("sum(sessions) AS sessions"),
            expr("count(DISTINCT ip_address) AS addresses"),
            expr("sum(bookings) AS bookings"),
        )
        .select("depth", *GEO_LEVELS, "sessions", "addresses", "bookings")
        .withColumn("conversion_rate", expr("bookings / sessions"))
    )


def conversion_by_browser(
    hits: DataFrame,
    site: Site = DEFAULT_SITE,
    browser_tokens: Sequence[tuple[str, str]] = BROWSER_TOKENS,
) -> DataFrame:
    """Count sessions, payments and bookings by the browser and platform of each session's earliest hit.

    An outlier ``completion_rate`` (payment to booking) suggests that checkout is broken in that browser.
    The browser is the first entry of ``browser_tokens`` found in the user agent, falling back to the user agent's
    first token. Browser or platform is null if that part of ``Name/version (Platform ...`` is missing.
    """
    matches = [
        when(col("user_agent").contains(token), name) for token, name in browser_tokens
    ]
    return (
        session_entries(hits, ["user_agent"])
        .groupBy(
            coalesce(
                *matches,
                expr(r"nullif(regexp_extract(user_agent, r'\A([^/ ]+)/'), '')"),
            ).alias("browser"),
            expr(
                r"nullif(regexp_extract(user_agent, r'\A[^(]*\(([A-Za-z]+)'), '') AS platform"
            ),
        )
        .agg(
            expr("count(*) AS sessions"),
            expr(f"count_if(last_step >= {site.payment_step:d}) AS reached_payment"),
            count_if(is_booking(site)).alias("bookings"),
        )
        .withColumn("conversion_rate", expr("bookings / sessions"))
        .withColumn("completion_rate", try_divide("bookings", "reached_payment"))
    )


def _is_valid_timezone(spark: SparkSession, col_name: str) -> Column:
    """Check whether ``col_name`` holds an ``Area/Place`` zone ID from the time zone database that Spark uses."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    zones_sql = ", ".join(
        f"'{zone}'"
        for zone in zone_ids
        if "/" in zone and not zone.startswith("SystemV/")
    )
    return expr(f"coalesce({col_name} IN ({zones_sql}), false)")


def sessions_by_visitor_local_time(
    sessions: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count sessions and bookings by weekday (1 is Monday) and hour in each visitor's time zone.

    Sessions without a valid time zone fall back to the reporting time zone and are counted in ``assumed_zone``.
    """
    visitor_time = expr("convert_timezone('UTC', timezone, session_start_time)")
    return (
        sessions.withColumn(
            "known", _is_valid_timezone(sessions.sparkSession, "timezone")
        )
        .withColumn(
            "clock",
            when(col("known"), visitor_time).otherwise(
                local_time("session_start_time", site)
            ),
        )
        .groupBy(expr("weekday(clock) + 1 AS weekday"), expr("hour(clock) AS hour"))
        .agg(
            expr("count(*) AS sessions"),
            count_if(is_booking(site)).alias("bookings"),
            expr("count_if(NOT known) AS assumed_zone"),
        )
    )


def retention_cohorts(sessions: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Group IP addresses into cohorts by first local week, and count those active and those booking each week."""
    return (
        sessions.withColumn("day", local_date("session_start_time", site))
        .groupBy("ip_address", expr("date_sub(day, weekday(day)) AS week"))
        .agg(bool_or(is_booking(site)).alias("booked"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("ip_address")))
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_later")
        )
        .agg(expr("count(*) AS active"), expr("count_if(booked) AS bookers"))
        .withColumn(
            "cohort_size", F.max("active").over(Window.partitionBy("cohort_week"))
        )
        .select("cohort_week", "weeks_later", "cohort_size", "active", "bookers")
        .withColumn("retention", expr("active / cohort_size"))
    )


def visitor_map_grid(sessions: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Count sessions and bookings per one-degree grid cell, and find each cell's most frequent city."""
    return (
        sessions.groupBy(
            "latitude", "longitude", nan_to_null("city_name").alias("city")
        )
        .agg(expr("count(*) AS sessions"), count_if(is_booking(site)).alias("bookings"))
        .withColumns(
            {
                "lat": parse_plain_number("latitude"),
                "lon": parse_plain_number("longitude"),
            }
        )
        .filter("abs(lat) <= 90 AND abs(lon) <= 180")
        .groupBy(
            expr("int(floor(lat)) AS lat_cell"),
            expr("int(floor(lon)) AS lon_cell"),
            "city",
        )
        .agg(expr("sum(sessions) AS sessions"), expr("sum(bookings) AS bookings"))
        .groupBy("lat_cell", "lon_cell")
        .agg(
            expr("sum(sessions) AS sessions"),
            expr("sum(bookings) AS bookings"),
            expr("min_by(city, struct(city IS NULL, -sessions, city)) AS top_city"),
        )
    )


def visitor_components(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Find connected components of IP addresses linked by shared session cookies.

    Returns one row per address, with its component's minimum address (``visitor_key``), size and cookie count.
    Each cookie adds an edge from each of its addresses to the minimum one, rather than between all pairs.
    """
    cookie_id = cookie_session_id("cookie", site).alias("cookie_id")
    cookie_ip_pairs = materialize(
        hits.filter("ip_address IS NOT NULL").select(cookie_id, "ip_address").distinct()
    )
    pairs_with_owner = with_group_aggregates(
        cookie_ip_pairs.filter("cookie_id IS NOT NULL"),
        ["cookie_id"],
        "ip_address",
        owner=(F.min, "ip_address"),
    )
    edges = materialize(
        pairs_with_owner.unionByName(
            cookie_ip_pairs.filter("cookie_id IS NULL"), allowMissingColumns=True
        )
        .groupBy("ip_address", "owner")
        .agg(expr("count_if(owner = ip_address) AS cookies"))
    )
    roots = component_roots(
        edges.selectExpr("ip_address AS node", "owner AS neighbour")
    )
    members = (
        edges.groupBy("ip_address")
        .agg(expr("sum(cookies) AS cookies"))
        .join(roots, expr("ip_address = node"), "left")
        .selectExpr(
            "ip_address", "coalesce(root, ip_address) AS visitor_key", "cookies"
        )
    )
    return with_group_aggregates(
        members,
        ["visitor_key"],
        "ip_address",
        addresses=(F.sum, lit(1)),
        session_ids=(F.sum, "cookies"),
    ).select("ip_address", "visitor_key", "addresses", "session_ids")
