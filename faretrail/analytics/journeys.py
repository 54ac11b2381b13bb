"""Session journey analysis for the booking funnel, computed from enriched hits.

A view is a hit on a booking page (``step > 0``). Hits are ordered by timestamp and then by file position.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, expr, struct

from faretrail.functions.clock import seconds_between, to_micros
from faretrail.functions.web import is_booking
from faretrail.operators.enrich import valid_hits
from faretrail.operators.percentiles import exact_percentiles
from faretrail.operators.sessions import SESSION_KEY, TIME_ORDER
from faretrail.operators.slicing import (
    SLICE,
    Slicer,
    preceding_rows_window,
    with_adjacent_rows,
    with_running_aggregates,
    with_slices,
)
from faretrail.runtime import create_literal_df, materialize
from faretrail.settings import (
    DEFAULT_SITE,
    DEFAULT_URL_RULES,
    UNKNOWN_CHANNEL,
    Site,
    UrlRule,
)

START, EXIT = "(start)", "(exit)"


def sliced_hits(hits: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the session, ordering and page columns of valid hits, plus ``extra_cols``, sliced to limit task skew."""
    position = to_micros("ts")
    tie_breaker = col("row_ord")
    projected = valid_hits(hits).select(
        *SESSION_KEY, *TIME_ORDER, "page", "step", "channel", *extra_cols
    )
    return Slicer.fit(hits, position, tie_breaker).assign(
        projected, position, tie_breaker
    )


def page_views(hits: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter :func:`sliced_hits` to booking page views."""
    return sliced_hits(hits, *extra_cols).filter("step > 0").drop("channel")


def session_aggregates(step_col: str) -> list[Column]:
    """Return aggregates for channel and last step, usable both from hits to slices and from slices to sessions."""
    return [
        expr("min_by(channel, row_ord) AS channel"),
        expr("min(row_ord) AS row_ord"),
        expr(f"max({step_col}) AS last_step"),
    ]


def channel_reattribution(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Count sessions by the channel of their first logged row and the channel of their earliest view.

    A mismatch means the session table attributes the session to the wrong channel, because the first row was a
    static file or was logged out of order. ``mixed_sessions`` counts sessions with views in multiple channels.
    """
    return (
        valid_hits(hits)
        .withColumn("view_channel", expr("IF(step > 0, channel, NULL)"))
        .groupBy(*SESSION_KEY)
        .agg(
            expr("min_by(channel, row_ord) AS logged_channel"),
            expr(
                "min_by(view_channel, IF(step > 0, struct(ts, row_ord), NULL)) AS funnel_channel"
            ),
            expr("min(view_channel) != max(view_channel) AS mixed"),
            expr("max(step) AS last_step"),
        )
        .fillna(UNKNOWN_CHANNEL, subset=["funnel_channel"])
        .groupBy("logged_channel", "funnel_channel")
        .agg(
            expr("count(*) AS sessions"),
            count_if(is_booking(site)).alias("bookings"),
            expr("count_if(mixed) AS mixed_sessions"),
        )
    )


class _FunnelStep(NamedTuple):
    """One step of a channel's funnel.

    ``rung`` is the step's 1-based index across all channels' funnels, ``ground`` is the index just before the
    channel's first step, and ``above`` is the number of steps remaining in the channel.
    """

    channel: str
    step: int
    rung: int
    ground: int
    above: int


def _build_funnel_steps(rules: Iterable[UrlRule]) -> list[_FunnelStep]:
    """Build every channel's funnel steps, each with its index, channel offset and number of remaining steps."""
    steps = sorted({(rule.channel, rule.step) for rule in rules if rule.step > 0})
    channels = [channel for channel, _ in steps]
    return [
        _FunnelStep(
            channel,
            step,
            index,
            channels.index(channel),
            channels[index:].count(channel),
        )
        for index, (channel, step) in enumerate(steps, start=1)
    ]


def _with_funnel_progress(hits: DataFrame, steps: Sequence[_FunnelStep]) -> DataFrame:
    """Add ``climb_<index>`` per step: the highest step index reached in order from it in the rest of the slice.

    The value is null if no hit is on the step. Each column depends on the next step's, so later steps come first.
    """
    remaining_rows_window = (
        Window.partitionBy(*SESSION_KEY, SLICE)
        .orderBy(*map(desc, TIME_ORDER))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def get_progress(step: _FunnelStep) -> Column:
        furthest_index = (
            f"coalesce(climb_{step.rung + 1}, {step.rung})" if step.above else step.rung
        )
        return expr(f"max(IF(step = {step.step}, {furthest_index}, NULL))").over(
            remaining_rows_window
        )

    for steps_left in sorted({step.above for step in steps}):
        hits = hits.withColumns(
            {
                f"climb_{step.rung}": get_progress(step)
                for step in steps
                if step.above == steps_left
            }
        )
    return hits


def ordered_funnel(
    hits: DataFrame, rules: Iterable[UrlRule] = DEFAULT_URL_RULES
) -> DataFrame:
    """Compute an ordered funnel to test the assumption that reaching a step implies all earlier ones.

    Per channel and step, ``assumed`` counts sessions that got at least that far, ``visited`` those with a hit on
    the step, and ``in_order`` those that completed all the channel's steps up to it in order. Each session slice is
    reduced to a transition table of the furthest step reached from each step, and the tables are applied in order.
    """
    steps = _build_funnel_steps(rules)
    steps_df = create_literal_df(
        hits.sparkSession,
        steps,
        "channel string, step int, rung int, ground int, above int",
    )
    transition_table = array(*[F.max(f"climb_{step.rung}") for step in steps]).cast(
        "array<int>"
    )
    slices = (
        _with_funnel_progress(sliced_hits(hits), steps)
        .groupBy(*SESSION_KEY, SLICE)
        .agg(*session_aggregates("step"), transition_table.alias("climbs"))
    )
    sessions = slices.groupBy(*SESSION_KEY).agg(
        *session_aggregates("last_step"),
        expr(f"sort_array(collect_list(struct({SLICE}, climbs))).climbs AS tables"),
    )
    furthest_index = (
        "aggregate(tables, ground, (done, climbs) -> coalesce(get(climbs, done), done))"
    )
    counts = (
        sessions.groupBy("channel", "last_step", "tables")
        .count()
        .join(steps_df, "channel")
        .groupBy("channel", "step")
        .agg(
            expr("sum(IF(last_step >= step, count, 0)) AS assumed"),
            expr(
                "sum(IF(exists(tables, climbs -> climbs[rung - 1] IS NOT NULL), count, 0)) AS visited"
            ),
            expr(f"sum(IF({furthest_index} >= rung, count, 0)) AS in_order"),
        )
    )
    return (
        steps_df.select("channel", "step")
        .join(counts, ["channel", "step"], "left")
        .fillna(0)
    )


def page_transitions(hits: DataFrame) -> DataFrame:
    """Count transitions between booking pages within a session, with the mean seconds between the two views."""
    views = with_adjacent_rows(
        page_views(hits).drop("step"), SESSION_KEY, TIME_ORDER, ["page", "ts"]
    )
    transitions = views.selectExpr(f"""
        stack(2,
              IF(previous IS NULL, '{START}', NULL), page, CAST(NULL AS DOUBLE),
              page, coalesce(next.page, '{EXIT}'), CAST(CAST(next.ts - ts AS DECIMAL(18, 6)) AS DOUBLE)
        ) AS (from_page, to_page, seconds)""")
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_page")
    )
    return (
        transitions.filter("from_page IS NOT NULL")
        .groupBy("from_page", "to_page")
        .agg(expr("count(*) AS transitions"), expr("avg(seconds) AS mean_seconds"))
        .select(
            "from_page", "to_page", "transitions", share.alias("share"), "mean_seconds"
        )
    )


def time_to_book(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Summarize the seconds and views from a booking session's first view to its first confirmation, per channel."""
    is_confirmation = f"step = {site.booking_step:d}"
    prior_hits_window = preceding_rows_window([*SESSION_KEY, SLICE], TIME_ORDER)
    prior_slices_window = preceding_rows_window(SESSION_KEY, [SLICE])
    slices = (
        sliced_hits(hits)
        .withColumn(
            "confirmed", expr(f"count_if({is_confirmation})").over(prior_hits_window)
        )
        .groupBy(*SESSION_KEY, SLICE)
        .agg(
            *session_aggregates("step"),
            expr("min(IF(step > 0, ts, NULL)) AS began"),
            expr(f"min(IF({is_confirmation}, ts, NULL)) AS booked"),
            expr("count_if(step > 0 AND confirmed = 0) AS views"),
        )
    )
    bookings = materialize(
        slices.withColumn("confirmed", count("booked").over(prior_slices_window))
        .groupBy(*SESSION_KEY)
        .agg(
            *session_aggregates("last_step"),
            expr("min(began) AS began"),
            expr("min(booked) AS booked"),
            expr("sum(IF(confirmed = 0, views, 0)) AS views"),
        )
        .filter(is_booking(site))
        .select("channel", seconds_between("began", "booked").alias("seconds"), "views")
    )
    means = bookings.groupBy("channel").agg(
        expr("count(*) AS bookings"),
        expr("avg(seconds) AS mean_seconds"),
        expr("avg(views) AS mean_views"),
    )
    percentiles = exact_percentiles(
        bookings, ["channel"], "seconds", {"median_seconds": 50, "p90_seconds": 90}
    )
    return means.join(percentiles, "channel").select(
        "channel",
        "bookings",
        "median_seconds",
        "p90_seconds",
        "mean_seconds",
        "mean_views",
    )


def error_impact(
    hits: DataFrame, site: Site = DEFAULT_SITE, slow_threshold_us: int = 3_000_000
) -> DataFrame:
    """Count sessions that advance or book, by the outcome (ok, slow or error) of their first hit on each step."""
    outcome = expr(f"""
        CASE WHEN response_code BETWEEN 500 AND 599 THEN 'error'
             WHEN response_time_us > {slow_threshold_us:d} THEN 'slow'
             ELSE 'ok' END""")
    session_steps = (
        valid_hits(hits)
        .filter("step > 0")
        .withColumns({"outcome": outcome, "position": struct(*TIME_ORDER)})
        .groupBy(*SESSION_KEY, "step")
        .agg(
            expr("min(struct(position, outcome)) AS first"),
            expr("max(position) AS last"),
        )
    )
    later_steps_window = preceding_rows_window(SESSION_KEY, [desc("step")])
    return (
        session_steps.withColumns(
            {
                "last_advance": F.max("last").over(later_steps_window),
                "last_booking": expr(
                    f"max(IF(step = {site.booking_step:d}, last, NULL))"
                ).over(later_steps_window),
            }
        )
        .filter(f"step < {site.booking_step:d}")
        .groupBy("step", expr("first.outcome AS outcome"))
        .agg(
            expr("count(*) AS sessions"),
            expr("count_if(last_advance > first.position) AS advanced"),
            expr("count_if(last_booking > first.position) AS booked"),
        )
        .withColumn("advance_rate", expr("advanced / sessions"))
    )


def audit_bookings(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return each session counted as a booking, with its first confirmation time and an audit ``status``.

    A confirmation is a hit on the booking step without an error response. A journey is all sessions that share a
    session cookie, across files and IP addresses. The status is ``failed`` if there is no confirmation, ``unpaid``
    if no payment hit precedes it in the journey, ``repeat`` if the preceding payment was already confirmed
    (e.g. when midnight or an address change splits a visit), and ``ok`` otherwise.
    """
    is_payment = f"step = {site.payment_step:d}"
    is_confirmation = f"step = {site.booking_step:d}"
    checkout_hits = materialize(
        valid_hits(hits)
        .filter(
            f"{is_payment} OR ({is_confirmation} AND coalesce(response_code < 400, true))"
        )
        .selectExpr(
            *SESSION_KEY,
            *TIME_ORDER,
            f"{is_payment} AS pays",
            f"IF(cookie_id IS NULL, array({', '.join(SESSION_KEY)}), array(cookie_id)) AS journey",
        )
    )
    checkout_hits = with_slices(checkout_hits, to_micros("ts"), col("row_ord"))
    checkout_hits = with_running_aggregates(
        checkout_hits, ["journey"], TIME_ORDER, paid=(F.max, "pays")
    )
    first_confirmations = (
        with_adjacent_rows(checkout_hits, ["journey"], TIME_ORDER, ["pays"])
        .filter("NOT pays")
        .withColumn(
            "status",
            expr(
                "CASE WHEN NOT paid THEN 'unpaid' WHEN previous.pays THEN 'ok' ELSE 'repeat' END"
            ),
        )
        .groupBy(*SESSION_KEY)
        .agg(F.min(struct(*TIME_ORDER, "status")).alias("first"))
    )
    return (
        valid_hits(hits)
        .groupBy(*SESSION_KEY)
        .agg(*session_aggregates("step"))
        .filter(is_booking(site))
        .join(first_confirmations, list(SESSION_KEY), "left")
        .selectExpr(
            "source_file",
            "ip_address",
            "session_id",
            "channel",
            "first.ts AS confirmed_at",
            "first.status",
        )
        .fillna({"status": "failed"})
    )
