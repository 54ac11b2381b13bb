"""Test column expressions on individual values. The cookies and malformed records are synthetic test data."""

import csv
import io
from datetime import datetime, timedelta

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from faretrail import DEFAULT_URL_RULES, Site, UrlRule
from faretrail.functions import clock, text, web
from faretrail.functions.url_rules import classify_url
from faretrail.runtime import create_literal_df
from faretrail.schemas import BIGINT, INT
from faretrail.sources.countries import load_iso_countries

A, B = "A" * 32, "B" * 32
UNMATCHED_URL_RESULT = ("na", 0, "Unknown")

# Every example is a Spark job, so shrinking a failure would take minutes.
SPARK_HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, phases=[Phase.generate]
)


@pytest.fixture(scope="module")
def check(spark):
    def assert_expression_results(
        expression, cases: dict, data_type: str = "string"
    ) -> None:
        input_df = create_literal_df(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        assert dict(input_df.select("value", expression).collect()) == cases

    return assert_expression_results


def test_classify_url_uses_first_matching_rule(check):
    cases = {
        "/x/ApplicationStartAction.do?l=en": ("CUI-Start", 1, "CUI"),
        "/AirFareFamiliesForward.do": ("CUI-AirFareFamilies", 2, "CUI"),
        "/AirFareFamiliesFlexibleForward.do": ("CUI-AirFareFamilies", 2, "CUI"),
        "/ItinerarySummary.do": ("CUI-ItinerarySummary", 3, "CUI"),
        "/TravelersDetailsForwardAction.do": ("CUI-TravelersDetails", 4, "CUI"),
        "/PaymentExternal.do": ("CUI-Payment", 5, "CUI"),
        "/PaymentForward.do": ("CUI-Payment", 5, "CUI"),
        "/ConfirmationForward.do": ("CUI-Confirmation", 6, "CUI"),
        "/palmobile/air-shopping/a": ("Mobile-AirFareFamilies", 2, "Mobile"),
        "/palmobile/cart/1": ("Mobile-ItinerarySummary", 3, "Mobile"),
        "/palmobile/reservations/1/payment": ("Mobile-Payment", 5, "Mobile"),
        "/palmobile/reservations/1/confirmation": ("Mobile-Confirmation", 6, "Mobile"),
        "/palmobile/reservations/1/payment/confirmation": (
            "Mobile-Payment",
            5,
            "Mobile",
        ),
        "/palmobile/reservations/1/seats": ("na", 0, "na"),
        "/palmobile/cart/PaymentForward.do": ("CUI-Payment", 5, "CUI"),
        "/palmobile/cart": UNMATCHED_URL_RESULT,
        "/paymentforward.do": UNMATCHED_URL_RESULT,
        "/PaymentForwardXdo": UNMATCHED_URL_RESULT,
        None: UNMATCHED_URL_RESULT,
    }
    check(classify_url(col("value"), DEFAULT_URL_RULES), cases)


def test_url_rules_apply_in_id_order_and_match_literally(check):
    rules = [
        UrlRule(9, "a", None, "late", 1, "x"),
        UrlRule(-1, "a'%\\${x}", "", "it's early", 2, "y"),
    ]
    check(
        classify_url(col("value"), rules),
        {"a'%\\${x}": ("it's early", 2, "y"), "a'b": ("late", 1, "x")},
    )
    check(classify_url(col("value"), []), {"a": UNMATCHED_URL_RESULT})


def test_extracts_first_complete_session_id(check):
    cases = {
        f"a=1; JSESSIONID={A}.node1; b=2": A,
        f"JSESSIONID={A}ZZ": A,
        f"JSESSIONID={A}; JSESSIONID={B}": A,
        f"JSESSIONID=short; JSESSIONID={B}": B,
        f"XJSESSIONID={A}": A,
        f"é=ü; JSESSIONID=É_𝒵٣{A}": f"É_𝒵٣{A[:28]}",
        f"JSESSIONID={A[:31]}-": None,
        f"JSESSIONID={A[:31]}": None,
        f"jsessionid={A}": None,
        "lang=en": None,
        None: None,
    }
    check(web.cookie_session_id("value"), cases)


def test_session_cookie_name_is_configurable(check):
    site = Site(cookie_name="s.id", session_id_length=4)
    check(
        web.cookie_session_id("value", site), {"s.id=abcde": "abcd", "sxid=abcd": None}
    )


def test_fallback_session_id_includes_date_and_trailing_dot(check):
    check(
        web.fallback_session_id("value"),
        {"portal_access-p-pal-2019.11.18.csv": "Unknown_2019.11.18."},
    )


def test_referrer_source_extracts_host(check):
    cases = {
        "HTTPS://WWW.Ä.Example:8080/x": "www.Ä.example",
        "http://a.example?next=http://b.example": "a.example",
        "http://a.example#top": "a.example",
        "file:///home": "(direct)",
        "-": "(direct)",
        None: "(direct)",
    }
    check(web.referrer_source("value"), cases)


def test_internal_path_requires_same_origin(check):
    origin = Site().origin
    check(
        web.internal_path("value"),
        {f"{origin}/a?b": "/a?b", origin: None, f"{origin}.x/": None},
    )


def test_parse_timestamp_returns_utc_or_null(check):
    valid_cases = {
        "2023-10-29T00:26:28.152Z": datetime(2023, 10, 29, 0, 26, 28, 152000),
        "2024-03-10 02:30:00.000001": datetime(2024, 3, 10, 2, 30, 0, 1),
        "2023-10-10T03:31:54+08:00": datetime(2023, 10, 9, 19, 31, 54),
        "2024-02-29T23:59:59.12345-00:30": datetime(2024, 3, 1, 0, 29, 59, 123450),
    }
    invalid_inputs = [
        "2023-11-31T10:00:00Z",
        "2023-02-29 10:00:00+01:00",
        "2023-10-30T24:00:00",
        "2023-10-30T23:59:60",
    ]
    invalid_inputs += [
        "2023-10-30",
        "2023-10-30T10:00",
        "2023-10-30T10:00:00.1234567",
        " 2023-10-30T10:00:00",
    ]
    invalid_inputs += [
        "2023-10-30T10:00:00+0800",
        "2023-10-30T10:00:00Z\n",
        "yesterday",
        "",
        None,
    ]
    check(clock.parse_timestamp("value"), valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_timestamp_supports_custom_formats(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    check(
        clock.parse_timestamp("value", "MMM d, yyyy @ HH:mm"),
        {"Mar 10, 2024 @ 02:30": dst_gap_time, "-": None},
    )
    check(
        clock.parse_timestamp("value", "dd/MMM/yyyy:HH:mm:ss Z"),
        {"10/Mar/2024:10:30:00 +0800": dst_gap_time},
    )


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 7),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    timestamps.append(datetime(9999, 1, 1, 0, 0, 0, 1))
    input_df = create_literal_df(
        spark, [(ts,) for ts in timestamps], "value timestamp_ntz"
    )
    result_df = input_df.withColumn("micros", clock.to_micros("value")).select(
        "micros",
        clock.from_micros("micros"),
        clock.hour_start("value"),
        clock.local_time("value"),
    )
    assert result_df.collect() == [
        (
            clock.in_micros(ts - datetime(1970, 1, 1)),
            ts,
            ts.replace(minute=0, second=0, microsecond=0),
            ts + timedelta(hours=13),
        )
        for ts in timestamps
    ]


def test_parse_plain_number_accepts_only_decimal_notation(check):
    invalid_cases = dict.fromkeys(
        [
            "-",
            "slow",
            " 1",
            "1\n",
            "1e3",
            "NaN",
            "Infinity",
            "0x10",
            "٣",
            "1d",
            "",
            None,
        ]
    )
    check(text.parse_plain_number("value"), {"-0.5": -0.5, "12": 12.0} | invalid_cases)
    check(
        text.parse_plain_number("value", INT),
        {"007": 7, "2.0": None, "2147483648": None} | invalid_cases,
    )
    check(
        text.parse_plain_number("value", BIGINT),
        {"2147483648": 2**31, str(2**63): None},
    )


@settings(SPARK_HYPOTHESIS_SETTINGS, max_examples=5)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=40, max_size=40)
)
def test_doubles_round_trip_through_strings(spark, numbers):
    input_df = create_literal_df(
        spark, [(number,) for number in numbers], "value double"
    )
    parsed_df = input_df.withColumn("value", text.format_plain_number("value")).select(
        text.parse_plain_number("value")
    )
    assert [row[0] for row in parsed_df.collect()] == numbers


CSV_FIELD_STRATEGY = st.text(
    st.sampled_from('"",,\\ #\t\r\0a\'é𝒵\N{BYTE ORDER MARK}\uffff'), max_size=6
)


def test_iso_countries_map_alpha2_to_alpha3(spark):
    codes = dict(load_iso_countries(spark).collect())
    assert (codes["NA"], codes["PH"], codes.get("AP")) == ("NAM", "PHL", None)
    assert len(codes) >= 249
