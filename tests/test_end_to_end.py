"""Load two CSV files into the warehouse and check every report against hand-calculated values.

All hits, including their IP addresses and cookies, are synthetic test data.
"""

from datetime import date

import pytest

from faretrail import Site
from faretrail.analytics import reports
from faretrail.warehouse import Loader, Warehouse
from faretrail.warehouse.publishing import build_chart_values, publish_reports
from tests.builders import DESKTOP_URLS, MOBILE_URLS, write_export
from tests.support import assert_rows

FIRST = "portal_access-p-pal-2019.11.18.csv"
SECOND = "portal_access-p-pal-2019.11.19.csv"

# Timestamp, last IP octet, cookie letter, URL, continent, country and city. Rows are in file order.
HITS = {
    FIRST: [
        ("18 10:00:00.900", 1, "A", DESKTOP_URLS[1], "AS", "PH", None),
        ("18 10:05:00", 1, "A", DESKTOP_URLS[0], "AS", "PH", "Manila"),
        ("18 10:10:00.100", 1, "A", DESKTOP_URLS[6], "AS", "PH", "Cebu"),
        ("18 11:02:00", 2, "B", MOBILE_URLS[6], "OC", "AU", "Sydney"),
        ("18 10:58:00", 2, "B", DESKTOP_URLS[1], "OC", "AU", "Sydney"),
        ("18 12:00:00", 3, "", DESKTOP_URLS[0], "NA", "US", "Boston"),
        ("18 12:01:59", 3, "", DESKTOP_URLS[3], "NA", "US", "Boston"),
        ("18 13:00:00", None, "C", DESKTOP_URLS[6], None, None, None),
        ("18 14:00:00", 4, "D", MOBILE_URLS[0], "AS", "AP", None),
        ("18 23:59:00", 5, "E", DESKTOP_URLS[2], "AS", "JP", "Tokyo"),
    ],
    SECOND: [
        ("19 00:01:00", 5, "E", DESKTOP_URLS[5], "AS", "JP", "Tokyo"),
        ("19 01:00:00", 6, "F", MOBILE_URLS[2], "AS", None, None),
        ("19 01:01:00", 6, "F", f"{MOBILE_URLS[5]}/confirmation", "AS", None, None),
        ("19 02:00:00", 7, "F", DESKTOP_URLS[1], "AS", "PH", "Cebu"),
        ("19 03:00:00", 8, "G", DESKTOP_URLS[4], "AF", "NA", "Windhoek"),
        ("20 03:02:00", 8, "G", DESKTOP_URLS[3], "AF", "NA", "Windhoek"),
    ],
}


def _hit(
    day_and_time, last_octet, cookie_letter, url, continent, country, city
) -> dict:
    return {
        "ts": f"2019-11-{day_and_time}",
        "ip_address": last_octet and f"192.0.2.{last_octet}",
        "cookie": f"JSESSIONID={cookie_letter * 32}",
        "url_path": url,
        "continent_code": continent,
        "country_code": country,
        "city_name": city,
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    landing_dir = tmp_path_factory.mktemp("landing")
    for file_name, hits in HITS.items():
        write_export(landing_dir / file_name, [_hit(*values) for values in hits])
    return str(landing_dir)


@pytest.fixture(scope="module")
def loaded(spark, folder, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    Loader(warehouse, folder).backfill()
    return warehouse


@pytest.fixture(scope="module")
def published(loaded, tmp_path_factory):
    return publish_reports(
        loaded, str(tmp_path_factory.mktemp("reports")), site=Site(averaging_days=1)
    )


def test_sessions(loaded):
    assert_rows(
        loaded.sql("""
            SELECT source_file, right(ip_address, 1), session_id, channel, session_duration, first_step, last_step,
                   num_pages_accessed, city_name
            FROM sessions"""),
        [
            (FIRST, "1", "A" * 32, "CUI", 599, 0, 6, 3, "Manila"),
            (FIRST, "2", "B" * 32, "Mobile", 240, 1, 6, 2, "Sydney"),
            (FIRST, "3", "Unknown_2019.11.18.", "Unknown", 119, 0, 3, 2, "Boston"),
            (FIRST, "4", "D" * 32, "na", 0, 0, 0, 1, None),
            (FIRST, "5", "E" * 32, "CUI", 0, 2, 2, 1, "Tokyo"),
            (SECOND, "5", "E" * 32, "CUI", 0, 5, 5, 1, "Tokyo"),
            (SECOND, "6", "F" * 32, "Mobile", 60, 2, 5, 2, None),
            (SECOND, "7", "F" * 32, "CUI", 0, 1, 1, 1, "Cebu"),
            (SECOND, "8", "G" * 32, "CUI", 120, 3, 4, 2, "Windhoek"),
        ],
    )


@pytest.mark.parametrize(
    "report, expected",
    {
        "sessions_by_hour": [
            *((hour, 1) for hour in (1, 3, 12, 13, 14, 15, 16)),
            (23, 2),
        ],
        "bookings_by_hour": [(23, 2)],
        "visitors_by_channel": [("CUI", 5), ("Mobile", 2), ("Unknown", 1), ("na", 1)],
        "bookings_by_channel": [("CUI", 1), ("Mobile", 1)],
        "bookings_per_day": [
            (date(2019, 11, 18), "CUI", 1),
            (date(2019, 11, 19), "Mobile", 1),
        ],
        "visitors_by_country": [
            ("JP", None, 2, "JPN"),
            ("PH", None, 2, "PHL"),
            ("AP", None, 1, None),
            ("AU", None, 1, "AUS"),
        ],
        "channel_share": [
            ("visitors", "CUI", 5, 5 / 9, 1.0),
            ("visitors", "Mobile", 2, 2 / 9, 1.0),
            ("visitors", "Unknown", 1, 1 / 9, 1.0),
            ("visitors", "na", 1, 1 / 9, 1.0),
            ("bookings", "CUI", 1, 0.5, 2 / 9),
            ("bookings", "Mobile", 1, 0.5, 2 / 9),
        ],
        "funnel_conversion": [
            ("CUI", 1, "Search", 1, 5, 1.0),
            ("CUI", 2, "Selection", 1, 4, 0.8),
            ("CUI", 4, "Traveler Details", 1, 3, 0.6),
            ("CUI", 5, "Payment", 1, 2, 0.4),
            ("CUI", 6, "Confirmation", 1, 1, 0.2),
            ("Mobile", 5, "Payment", 1, 2, 1.0),
            ("Mobile", 6, "Confirmation", 1, 1, 0.5),
            ("Unknown", 3, "Summary", 1, 1, 1.0),
        ],
        "duration_by_step": [
            (1, "Search", 0),
            (2, "Selection", 0),
            (3, "Summary", 1),
            (4, "Traveler Details", 2),
            (5, "Payment", 1),
            (6, "Confirmation", 7),
        ],
    }.items(),
)
def test_published_report(published, report, expected):
    assert_rows(published[report], expected)


def test_funnel_compare_includes_steps_without_drop_offs(published):
    rows = published["funnel_compare"].orderBy("channel", "step_number").collect()
    assert [row.reached for row in rows] == [4, 3, 3, 2, 1, 2, 2, 2, 2, 1]


def test_hourly_averages_default_to_seven_days(loaded):
    assert [
        row.avg_number_of_sessions
        for row in reports.sessions_by_hour(loaded.sessions.read()).collect()
    ] == [0] * 8


def test_chart_values_cover_eight_reports_with_string_labels(published):
    chart_rows = build_chart_values(published).collect()
    assert len({row.report for row in chart_rows}) == 8
    assert {
        ("bookings_per_day", "2019-11-19", "Mobile", 1),
        ("sessions_by_hour", "1", None, 1),
    } <= set(chart_rows)
