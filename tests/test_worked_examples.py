"""Test analyses against hand-computed values for edge cases: exact week and minute boundaries, ties and nulls.

All hits, sessions and user agents are synthetic. ``T0`` is a Sunday at 14:45 local time.
"""

import math
from datetime import date, datetime, timedelta

import pytest

from faretrail.plans import acquisition, audience, hits, journeys, traffic
from tests.builders import (
    DESKTOP_URLS,
    MOBILE_URLS,
    ORIGIN,
    T0,
    cookie,
    daily,
    hit,
    session,
    write_dataset,
)
from tests.support import assert_rows

DAY, WEEK, TICK = 86_400, 7 * 86_400, 1e-6


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def visit(name: str, *steps: int, seconds: float = 0, **columns) -> list[dict]:
    """Build one session's hits for the given funnel ``steps``, ten seconds apart."""
    columns.setdefault("cookie", cookie(name))
    return [hit(0, step, seconds + 10 * i, **columns) for i, step in enumerate(steps)]


def build_timed_session(
    session_id: int, start: float, end: float | None = None, **columns
) -> dict:
    return session(
        session_id,
        session_start_time=at(start),
        session_end_time=at(start if end is None else end),
        **columns,
    )


@pytest.fixture
def on_hits(spark, tmp_path):
    """Return a function that runs a query on lists of hits, assigning ``row_ord`` in input order."""

    def run_query(query, *visits: list[dict]):
        rows = [row | {"row_ord": i} for i, row in enumerate(sum(visits, []))]
        return query(spark, write_dataset(tmp_path, hits=rows))

    return run_query


@pytest.fixture
def on_sessions(spark, tmp_path):
    return lambda query, *rows: query(spark, write_dataset(tmp_path, sessions=rows))


def test_booking_is_attributed_to_last_searched_route(on_hits):
    def build_search(name: str, query_string: str, seconds: int) -> list[dict]:
        return visit(
            name, 2, seconds=seconds, url_path=f"{DESKTOP_URLS[2]}?{query_string}"
        )

    session_a_searches = [
        build_search("a", "from=B&to=C", 5),
        build_search("a", "to=B&from=A", 0),
        build_search("a", "from=A&to=B", 1),
    ]
    other_visits = [
        build_search("b", "from=A&to=B", 0),
        build_search("c", "from=A", 0),
        visit("c", 6),
    ]
    demand_df = on_hits(
        acquisition.route_demand,
        *session_a_searches,
        visit("a", 6, seconds=9),
        *other_visits,
    )
    assert_rows(
        [row[:5] for row in demand_df.collect()],
        [("A", "B", 3, 2, 0), ("B", "C", 1, 1, 1)],
    )


def test_conversion_by_browser_distinguishes_mozilla_user_agents(on_hits):
    chrome = "Mozilla/5.0 (Windows NT 10.0) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Safari/537.36"
    safari = "Mozilla/5.0 (iPhone; CPU) AppleWebKit/605.1 Version/17.0 Safari/604.1"
    result_df = on_hits(
        audience.conversion_by_browser,
        visit("a", 5, 6, user_agent=chrome),
        visit("b", 1, user_agent=chrome),
        visit("c", 5, user_agent=f"{chrome} Edg/120.0"),
        visit(
            "d",
            6,
            user_agent="Mozilla/5.0 (Windows NT 10.0; rv:121.0) Gecko/20100101 Firefox/121.0",
        ),
        visit("e", 2, user_agent=safari),
        visit("f", 2, user_agent="Vista/1.0"),
        visit("g", 2),
    )
    assert_rows(
        result_df,
        [
            ("Chrome", "Windows", 2, 1, 1, 0.5, 1.0),
            ("Edge", "Windows", 1, 1, 0, 0.0, 0.0),
            ("Firefox", "Windows", 1, 1, 1, 1.0, 1.0),
            ("Safari", "iPhone", 1, 0, 0, 0.0, None),
            ("Vista", None, 1, 0, 0, 0.0, None),
            (None, None, 1, 0, 0, 0.0, None),
        ],
    )


def test_broken_links_are_grouped_by_referrer(on_hits):
    not_found_columns = {"response_code": 404, "url_path": "/gone?x=1"}
    result_df = on_hits(
        traffic.broken_links,
        visit("a", 0, 0, referer=f"{ORIGIN}/home#top", **not_found_columns),
        visit(
            "b",
            0,
            referer="https://Blog.example/post",
            ip_address=None,
            **not_found_columns,
        ),
        visit("c", 0, response_code=403),
        visit("d", 0, response_code=404, url_path=None),
    )
    assert_rows(
        result_df,
        [("/gone", "/home", 2, 1, T0, at(10)), ("/gone", "blog.example", 1, 0, T0, T0)],
    )


def test_quality_issues_are_counted_independently_per_file(on_hits):
    valid_columns = {"customer": "pal", "env": "production"}
    result_df = on_hits(
        hits.hit_quality_by_file,
        visit("a", 1, 1, 0, **valid_columns),
        visit(
            "b", 1, ts=None, ip_address=None, cookie=None, hit_id=None, **valid_columns
        ),
        visit(
            "c",
            1,
            seconds=-6300 - TICK,
            hit_id="HIT0",
            url_path=None,
            customer="PAL",
            env="production",
        ),
        visit("d", 1, seconds=-6300, hit_id=None, customer="pal"),
    )
    assert_rows(result_df, [(daily(10), 6, 1, 1, 1, 2, 2, 1, 2)])


def test_first_matching_url_rule_takes_precedence(on_hits):
    ambiguous_visit = visit("b", 0, url_path=DESKTOP_URLS[6] + DESKTOP_URLS[1])
    result_df = on_hits(
        hits.url_rule_coverage,
        visit("a", 1, 1, 0),
        ambiguous_visit,
        visit("c", 0, url_path=None),
    )
    assert result_df.count() == 14
    expected = [
        (1, "CUI-Start", 3, 3, 2),
        (8, "CUI-Confirmation", 1, 0, 0),
        (None, "na", 2, 2, 1),
    ]
    assert_rows(result_df.filter("matched > 0"), expected)


def test_channel_is_reattributed_after_static_file_or_out_of_order_hit(on_hits):
    late_mobile = visit("b", 2, seconds=-1, url_path=MOBILE_URLS[2])
    result_df = on_hits(
        journeys.channel_reattribution,
        visit("a", 0, 6),
        visit("b", 3),
        late_mobile,
        visit("c", 0),
    )
    assert_rows(
        result_df,
        [
            ("Unknown", "CUI", 1, 1, 0),
            ("CUI", "Mobile", 1, 0, 1),
            ("Unknown", "Unknown", 1, 0, 0),
        ],
    )


def test_time_to_book_measures_first_view_to_first_confirmation(on_hits):
    slow_booking = [visit("c", 1), visit("c", 6, seconds=DAY + 1 - TICK)]
    result_df = on_hits(
        journeys.time_to_book,
        visit("a", 6),
        visit("b", 1, 0, 2, 6, 6),
        *slow_booking,
        visit("d", 1, 5),
    )
    assert_rows(result_df, [("CUI", 3, 30, DAY, (30 + DAY) / 3, 2.0)])


def test_first_hit_determines_step_outcome(on_hits):
    result_df = on_hits(
        journeys.error_impact,
        visit("a", 5, response_code=599, response_time_us=9_000_000),
        visit("a", 5, 6),
        visit("b", 6, 5, response_time_us=3_000_001),
        visit("c", 5, response_code=600, response_time_us=3_000_000),
    )
    assert_rows(
        result_df,
        [
            (5, "error", 1, 1, 1, 1.0),
            (5, "slow", 1, 0, 0, 0.0),
            (5, "ok", 1, 0, 0, 0.0),
        ],
    )


def test_ordered_funnel_requires_every_step_in_sequence(on_hits):
    result_df = on_hits(
        journeys.ordered_funnel,
        visit("a", 1, 3, 2, 0, 3),
        visit("b", 2, 1, 3),
        visit("c", 3),
    )
    assert result_df.count() == 10
    assert_rows(
        result_df.filter("assumed > 0"),
        [("CUI", 1, 3, 2, 2), ("CUI", 2, 3, 2, 1), ("CUI", 3, 3, 3, 1)],
    )


def test_booking_audit_uses_full_journey(on_hits):
    result_df = on_hits(
        journeys.audit_bookings,
        visit("a", 5, 6, ip_address="paid"),
        visit("a", 6, seconds=10, ip_address="tied but later", source_file=daily(11)),
        visit("a", 5, 6, 6, seconds=60, ip_address="paid again"),
        visit("b", 5, 6, response_code=400, ip_address="refused"),
        visit("b", 6, seconds=20, response_code=399, ip_address="retried"),
        visit("c", 6, 5, 6, ip_address="paid late"),
        visit("", 5, cookie=None, ip_address="someone else"),
        visit("", 6, seconds=5, cookie=None, ip_address="no cookie"),
    )
    assert_rows(
        result_df.select("ip_address", "confirmed_at", "status"),
        [
            ("paid", at(10), "ok"),
            ("tied but later", at(10), "repeat"),
            ("paid again", at(70), "ok"),
            ("refused", None, "failed"),
            ("retried", at(20), "ok"),
            ("paid late", T0, "unpaid"),
            ("no cookie", at(5), "unpaid"),
        ],
    )


def test_landing_page_is_earliest_hit_in_session(on_hits):
    result_df = on_hits(
        acquisition.landing_pages,
        visit("a", 6, seconds=1),
        visit("a", 0, url_path="/Offer#x?y"),
        visit("a", 0, url_path="/tied"),
        visit("b", 0, url_path="/Offer?z"),
        visit("c", 0, 0, url_path=None),
    )
    assert_rows(result_df, [("/Offer", 2, 1, 1), (None, 1, 0, 0)])


def test_traffic_source_is_lowercased_host_of_first_referrer(on_hits):
    result_df = on_hits(
        acquisition.referrer_conversion,
        visit("a", 6, referer="HTTPS://WWW.Ä.Example:8/x"),
        visit("b", 1, referer="app://www.Ä.example?q"),
        *[
            visit(str(i), 1, referer=referer)
            for i, referer in enumerate([None, "-", "x:///y"])
        ],
        visit("0", 2, seconds=1, referer="https://later.example/"),
    )
    assert_rows(result_df, [("www.Ä.example", 2, 1, 0.5), ("(direct)", 3, 0, 0.0)])


def test_attribution_includes_touchpoint_exactly_one_week_before_booking(on_hits):
    def build_touchpoint(source: str, step: int, seconds: float) -> list[dict]:
        return visit(source, step, seconds=seconds, referer=f"https://{source}/")

    touchpoints = [
        build_touchpoint("old", 1, -WEEK - TICK),
        build_touchpoint("edge", 1, -WEEK),
        build_touchpoint("own", 6, 0),
        build_touchpoint("tied", 6, 0),
    ]
    assert_rows(
        on_hits(acquisition.booking_attribution, *touchpoints),
        [
            ("old", 0, 0, 0.0),
            ("edge", 2, 0, 5 / 6),
            ("own", 0, 1, 5 / 6),
            ("tied", 0, 1, 1 / 3),
        ],
    )


def test_recovery_window_excludes_session_end_and_includes_one_week_boundary(
    on_sessions,
):
    result_df = on_sessions(
        acquisition.abandonment_recovery,
        *[
            build_timed_session(session_id, end, last_step=3)
            for session_id, end in enumerate([-WEEK - TICK, -WEEK, -TICK, 0])
        ],
        build_timed_session(4, -5, last_step=5, ip_address="other"),
        build_timed_session(9, 0, last_step=6),
        build_timed_session(8, 0, last_step=6, channel="Mobile"),
    )
    unrecovered = [(session_id, None, None, None) for session_id in (0, 3, 4)]
    assert_rows(
        result_df.drop("channel", "last_step"),
        [*unrecovered, (1, 8, "Mobile", WEEK), (2, 8, "Mobile", 0)],
    )


def test_location_rollup_counts_distinct_ip_addresses(on_sessions):
    result_df = on_sessions(
        audience.conversion_by_place,
        session(
            1, continent_code="NA", country_code="NaN", city_name="Bex", last_step=6
        ),
        session(2, continent_code="NA", last_step=7),
    )
    combined_metrics = (2, 1, 1, 0.5)
    assert_rows(
        result_df,
        [
            (0, None, None, None, *combined_metrics),
            (1, "NA", None, None, *combined_metrics),
            (2, "NA", "(unknown)", None, *combined_metrics),
            (3, "NA", "(unknown)", "Bex", 1, 1, 1, 1.0),
            (3, "NA", "(unknown)", "(unknown)", 1, 1, 0, 0.0),
        ],
    )


def test_visitor_local_time_handles_dst_transition(on_sessions):
    dst_transition = 5.25 * 3600
    result_df = on_sessions(
        audience.visitor_clock_profile,
        build_timed_session(1, dst_transition - TICK, timezone="America/New_York"),
        build_timed_session(
            2, dst_transition, timezone="America/New_York", last_step=6
        ),
        build_timed_session(3, 0, timezone="America/New_York"),
        *[
            build_timed_session(4 + i, 0, timezone=tz)
            for i, tz in enumerate([None, "UTC", "asia/tokyo"])
        ],
    )
    assert_rows(
        result_df,
        [(7, 1, 1, 0, 0), (7, 3, 1, 1, 0), (6, 20, 1, 0, 0), (7, 14, 3, 0, 3)],
    )


def test_cohort_week_starts_on_monday_local_time(on_sessions):
    seconds_until_monday = 33_300
    result_df = on_sessions(
        audience.retention_cohorts,
        build_timed_session(1, seconds_until_monday - TICK),
        build_timed_session(2, seconds_until_monday, last_step=6),
        build_timed_session(3, seconds_until_monday, last_step=6),
        build_timed_session(4, 0, ip_address="once"),
    )
    assert_rows(
        result_df,
        [(date(2024, 3, 4), 0, 2, 2, 0, 1.0), (date(2024, 3, 4), 1, 2, 1, 1, 0.5)],
    )


def test_map_grid_floors_coordinates_and_breaks_city_ties_lexicographically(
    on_sessions,
):
    locations = [
        ("-0.5", "0.5", "b"),
        ("-1", "0", "B"),
        ("-1", "0", "NaN"),
        ("-1", "0", "NaN"),
        ("90", "-180.0", None),
    ]
    locations += [("90.01", "0", "out"), ("1e1", "0", "not plain"), (None, "0", "half")]
    rows = [
        session(session_id, latitude=lat, longitude=lon, city_name=city)
        for session_id, (lat, lon, city) in enumerate(locations)
    ]
    assert_rows(
        on_sessions(audience.visitor_map_grid, *rows),
        [(-1, 0, 4, 0, "B"), (90, -180, 1, 0, None)],
    )


def test_conversion_trend_lookback_uses_calendar_dates(on_sessions):
    day_step_pairs = [(0, 6), (0, 1), (6, 1), (7, 6)]
    result_df = on_sessions(
        traffic.daily_conversion_trend,
        *[
            build_timed_session(session_id, day * DAY, last_step=step)
            for session_id, (day, step) in enumerate(day_step_pairs)
        ],
    )
    assert_rows(
        result_df,
        [
            (date(2024, 3, 10), "CUI", 2, 1, 0.5, 0.5, None),
            (date(2024, 3, 16), "CUI", 1, 0, 0.0, 1 / 3, None),
            (date(2024, 3, 17), "CUI", 1, 1, 1.0, 0.5, -0.5),
        ],
    )


def test_sessions_sharing_a_boundary_timestamp_are_concurrent(on_sessions):
    intervals = [(0, 60), (60, 900), (60, 60), (100, 900), (1000, 1001), (60, 59)]
    result_df = on_sessions(
        traffic.concurrent_sessions,
        *[
            build_timed_session(session_id, *interval)
            for session_id, interval in enumerate(intervals)
        ],
    )
    assert_rows(result_df, [(at(-2700), 4, 3, at(60)), (at(900), 1, 2, at(900))])


def test_hourly_anomaly_is_flagged_only_beyond_four_deviations(on_sessions):
    counts = [3, 11, 12, 0, 3]
    start_offsets = [
        week * WEEK for week, count in enumerate(counts) for _ in range(count)
    ]
    result_df = on_sessions(
        traffic.hourly_traffic_anomalies,
        *[
            build_timed_session(*session_args)
            for session_args in enumerate(start_offsets)
        ],
    )
    assert result_df.count() == 4 * 168 + 1
    assert_rows(
        result_df.filter("usual > 0").drop("hour_start"),
        [
            (
                count,
                3.0,
                (count - 3) / math.sqrt(4),
                "high" if count == 12 else "normal",
            )
            for count in counts
        ],
    )


def test_page_health_percentiles_ignore_null_response_times(on_hits):
    responses = [(399, 40), (400, 10), (499, None), (500, 30), (None, 2**40)]
    visits = [
        visit(
            "a",
            1,
            response_code=code,
            response_time_us=latency_us,
            response_size_bytes=2,
        )
        for code, latency_us in responses
    ]
    result_df = on_hits(
        traffic.page_health, *visits, visit("b", 0), visit("c", 1, ts=None)
    )
    day = date(2024, 3, 10)
    assert_rows(
        result_df,
        [
            (day, "CUI-Start", 5, 2, 1, 10, 30, 2**40),
            (day, "na", 1, 0, 0, 0, None, None),
        ],
    )


def test_burst_window_excludes_hit_exactly_one_minute_earlier(on_hits):
    def build_burst(ip_address: str, lead_seconds: float) -> list[dict]:
        return visit("a", 6, seconds=-lead_seconds, ip_address=ip_address) + 19 * visit(
            "", 2, cookie=None, ip_address=ip_address
        )

    result_df = on_hits(
        traffic.burst_addresses,
        build_burst("outside", 60),
        build_burst("inside", 60 - TICK),
    )
    assert_rows(result_df, [("inside", 20, T0, 20, 19, 1, 19)])
