"""The standard reports over a session table.

Visitor counts are session counts, not distinct users. Each report aggregates first, then joins dimension
tables to the small result. The aggregate reports also accept a pre-aggregated table, in which each row is
weighted by ``stands_for``: the number of sessions that are equivalent for reporting purposes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

from faretrail.functions.clock import local_date, local_hour, local_time
from faretrail.functions.text import nan_to_null
from faretrail.functions.web import is_booking
from faretrail.settings import DEFAULT_SITE, Site

WEIGHT_COLUMN = "stands_for"


def _weight(sessions: DataFrame) -> Column:
    return col(WEIGHT_COLUMN) if WEIGHT_COLUMN in sessions.columns else lit(1)


def session_count(sessions: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate expression for the weighted session count, optionally filtered by ``condition``."""
    return F.sum(
        _weight(sessions)
        if condition is None
        else when(condition, _weight(sessions)).otherwise(0)
    )


def bookings(sessions: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Filter to sessions whose highest funnel step is the booking step."""
    return sessions.filter(f"last_step = {site.booking_step:d}")


def with_step_name(df: DataFrame, steps: DataFrame, how: str = "inner") -> DataFrame:
    """Add the step name for ``last_step``. An inner join drops rows with no match in ``steps``."""
    return df.join(steps, expr("last_step = step_number"), how).drop("step_number")


def with_alpha3(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the ISO alpha-3 code for ``country_code``, or null if it has no match in ``countries``."""
    country_codes = countries.selectExpr("alpha2", "alpha3 AS alpha3_country_code")
    return df.join(country_codes, expr("country_code = alpha2"), "left").drop("alpha2")


def _hourly_average(sessions: DataFrame, output_col: str, site: Site) -> DataFrame:
    by_hour = sessions.groupBy(
        local_hour("session_start_time", site).alias("session_time")
    )
    return by_hour.agg(
        call_function("div", session_count(sessions), lit(site.averaging_days)).alias(
            output_col
        )
    )


def sessions_by_hour(sessions: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the session count per local start hour, averaged over ``site.averaging_days`` and rounded down."""
    return _hourly_average(sessions, "avg_number_of_sessions", site)


def bookings_by_hour(sessions: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the booking count per local session start hour, averaged as in :func:`sessions_by_hour`."""
    return _hourly_average(bookings(sessions, site), "avg_number_of_bookings", site)


def visitors_by_channel(sessions: DataFrame) -> DataFrame:
    """Count sessions per channel."""
    return sessions.groupBy("channel").agg(session_count(sessions).alias("visitors"))


def bookings_by_channel(sessions: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Count bookings per channel, omitting channels with no bookings."""
    return (
        bookings(sessions, site)
        .groupBy("channel")
        .agg(session_count(sessions).alias("bookings"))
    )


def channel_share(sessions: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compute each channel's share of visitors and bookings, and each metric's total relative to all visitors."""
    metric_window = Window.partitionBy("metric")
    total = F.sum("count").over(metric_window)
    return (
        sessions.groupBy("channel")
        .agg(
            session_count(sessions).alias("visitors"),
            session_count(sessions, is_booking(site)).alias("bookings"),
        )
        .selectExpr(
            "*",
            "stack(2, 'visitors', visitors, 'bookings', bookings) AS (metric, count)",
        )
        .select(
            "metric",
            "channel",
            "count",
            try_divide("count", total).alias("share"),
            (total / F.sum("visitors").over(metric_window)).alias("relative_total"),
        )
        .filter("count > 0")
    )


def bookings_per_day(
    sessions: DataFrame, site: Site = DEFAULT_SITE, *extra_keys: str
) -> DataFrame:
    """Count bookings by local session end date, channel and any ``extra_keys``."""
    day = local_date("session_end_time", site).alias("booking_date")
    return (
        bookings(sessions, site)
        .groupBy(day, "channel", *extra_keys)
        .agg(session_count(sessions).alias("count"))
    )


def duration_by_step(sessions: DataFrame, steps: DataFrame) -> DataFrame:
    """Compute the average session duration by last step, truncating each duration to whole minutes first."""
    total = F.sum(expr("double(session_duration div 60)") * _weight(sessions))
    mean = F.round(
        try_divide(total, session_count(sessions, isnotnull("session_duration")))
    )
    by_step = (
        sessions.filter("last_step > 0")
        .groupBy("last_step")
        .agg(mean.cast("long").alias("avg_session_in_mins"))
    )
    return (
        with_step_name(by_step, steps)
        .select("last_step", "step_name", "avg_session_in_mins")
        .orderBy("last_step")
    )


def visitors_by_country(
    sessions: DataFrame, countries: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count sessions per known country in ``site.continents``, highest first, with alpha-3 codes for maps."""
    visitors = (
        sessions.filter(col("continent_code").isin(*site.continents))
        .filter("country_code != 'NaN'")
        .groupBy("country_code", nan_to_null("country_name").alias("country_name"))
        .agg(session_count(sessions).alias("number_of_visitors"))
    )
    return with_alpha3(visitors, countries).orderBy(
        desc("number_of_visitors"), "country_code", "country_name"
    )


def session_details(
    sessions: DataFrame,
    steps: DataFrame,
    countries: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Denormalize sessions for dashboards: one row each with local times, step name, booking flag and country codes."""
    cleaned = sessions.withColumn("country_code", nan_to_null("country_code"))
    return with_alpha3(with_step_name(cleaned, steps, "left"), countries).select(
        "id",
        "channel",
        "last_step",
        local_time("session_start_time", site).alias("local_start"),
        local_hour("session_start_time", site).alias("local_hour"),
        local_date("session_end_time", site).alias("local_end_date"),
        expr("session_duration div 60 AS minutes"),
        "step_name",
        is_booking(site).alias("booked"),
        "country_code",
        "alpha3_country_code",
    )
