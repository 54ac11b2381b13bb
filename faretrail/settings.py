"""Site-specific configuration for processing access logs."""

from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple


@dataclass(frozen=True)
class Site:
    """Configuration for one booking site. Every job takes one; the defaults match the airline's exports.

    Attributes:
        file_pattern: Regular expression that must match the full file name of a daily export.
        file_date_position: 1-based position of ``yyyy.MM.dd`` in the file name.
        timestamp_format: Spark datetime pattern of the export timestamps; ``None`` for ISO 8601.
        quoted_line_breaks: Whether quoted fields in an export may contain line breaks.
        cookie_name: Name of the cookie that contains the session id.
        session_id_length: Number of word characters in a complete session id.
        origin: Scheme and host of the site, as they appear in referrers.
        customer: Expected value of a hit's ``customer`` column.
        environment: Expected value of a hit's ``env`` column.
        fare_step: The funnel step that shows the fares for a search.
        payment_step: The funnel step that takes the payment.
        booking_step: The funnel step that counts as a booking.
        channels: The desktop and mobile channel names, in that order.
        offset_hours: Hours added to stored UTC timestamps to get local reporting time.
        averaging_days: Number of days used as the divisor for hourly averages.
        continents: Continent codes included in the country report.
        idle_gap: Inactivity timeout; a longer gap between hits ends a visit.
    """

    file_pattern: str = r"[a-z]{6}_access-p-pal-[0-9]{4}\.[0-9]{2}\.[0-9]{2}\.csv"
    file_date_position: int = 21
    timestamp_format: str | None = None
    quoted_line_breaks: bool = False
    cookie_name: str = "JSESSIONID"
    session_id_length: int = 32
    origin: str = "https://book.air.example"
    customer: str = "pal"
    environment: str = "production"
    fare_step: int = 2
    payment_step: int = 5
    booking_step: int = 6
    channels: tuple[str, str] = ("CUI", "Mobile")
    offset_hours: int = 13
    averaging_days: int = 7
    continents: tuple[str, ...] = ("AS", "OC")
    idle_gap: timedelta = timedelta(minutes=30)


DEFAULT_SITE = Site()


class UrlRule(NamedTuple):
    """Maps URLs that contain ``url_text`` (and ``also_text``, if set) to a page, step and channel."""

    rule_id: int
    url_text: str
    also_text: str | None
    page: str
    step: int
    channel: str


# URL substring rules for the airline's booking pages. The matching rule with the lowest id takes precedence.
DEFAULT_URL_RULES = (
    UrlRule(1, "ApplicationStartAction.do", None, "CUI-Start", 1, "CUI"),
    UrlRule(2, "AirFareFamiliesForward.do", None, "CUI-AirFareFamilies", 2, "CUI"),
    UrlRule(
        3, "AirFareFamiliesFlexibleForward.do", None, "CUI-AirFareFamilies", 2, "CUI"
    ),
    UrlRule(4, "ItinerarySummary.do", None, "CUI-ItinerarySummary", 3, "CUI"),
    UrlRule(
        5, "TravelersDetailsForwardAction.do", None, "CUI-TravelersDetails", 4, "CUI"
    ),
    UrlRule(6, "PaymentExternal.do", None, "CUI-Payment", 5, "CUI"),
    UrlRule(7, "PaymentForward.do", None, "CUI-Payment", 5, "CUI"),
    UrlRule(8, "ConfirmationForward.do", None, "CUI-Confirmation", 6, "CUI"),
    UrlRule(9, "palmobile/air-shopping/", None, "Mobile-AirFareFamilies", 2, "Mobile"),
    UrlRule(10, "palmobile/cart/", None, "Mobile-ItinerarySummary", 3, "Mobile"),
    UrlRule(11, "palmobile/reservations/", "/payment", "Mobile-Payment", 5, "Mobile"),
    UrlRule(
        12,
        "palmobile/reservations/",
        "/confirmation",
        "Mobile-Confirmation",
        6,
        "Mobile",
    ),
    UrlRule(13, "palmobile/reservations/", None, "na", 0, "na"),
)

# Booking funnel steps as (number, name) pairs.
FUNNEL_STEPS = (
    (1, "Search"),
    (2, "Selection"),
    (3, "Summary"),
    (4, "Traveler Details"),
    (5, "Payment"),
    (6, "Confirmation"),
)

# User-agent tokens that identify a browser. User agents also include compatibility tokens, so the first match wins.
BROWSER_TOKENS = (
    ("Edg/", "Edge"),
    ("Edge/", "Edge"),
    ("EdgA/", "Edge"),
    ("EdgiOS/", "Edge"),
    ("OPR/", "Opera"),
    ("SamsungBrowser/", "Samsung Internet"),
    ("Firefox/", "Firefox"),
    ("FxiOS/", "Firefox"),
    ("Chrome/", "Chrome"),
    ("CriOS/", "Chrome"),
    ("Safari/", "Safari"),
    ("Trident/", "Internet Explorer"),
)

# Fallback labels for unmatched URLs, and the session id prefix for hits without a session cookie.
UNKNOWN_PAGE = "na"
UNKNOWN_CHANNEL = "Unknown"
UNKNOWN_SESSION_ID = "Unknown"
