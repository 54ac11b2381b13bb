"""Acquisition queries: landing pages, route demand, referrers, attribution and abandonment recovery."""

from pyspark.sql import DataFrame, SparkSession

from faretrail.analytics import acquisition
from faretrail.plans.hits import HIT_CTES_SQL
from faretrail.sources.dataset import Dataset


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, bounces and bookings by landing page path."""
    return acquisition.landing_page_stats(Dataset(spark, data_dir).enriched_hits())


LANDING_PAGES_SQL = f"""
WITH {HIT_CTES_SQL}
SELECT regexp_extract(url_path, '^[^?#]*') AS landing_path, count(*) AS sessions,
       count(*) FILTER (num_pages_accessed = 1) AS bounces, count(*) FILTER (last_step = 6) AS bookings
FROM sessions JOIN valid ON place = entry_place GROUP BY 1
"""


def route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fare searches and subsequent bookings per origin and destination."""
    return acquisition.route_demand(Dataset(spark, data_dir).enriched_hits())


ROUTE_DEMAND_SQL = f"""
WITH {HIT_CTES_SQL}, asked AS (
    SELECT session_no, place, '&' || regexp_extract(url_path, '^[^?#]*[?]([^#]*)', 1) AS parameters,
           regexp_extract(parameters, '&from=([^&]*)', 1) AS origin,
           regexp_extract(parameters, '&to=([^&]*)', 1) AS destination
    FROM valid WHERE step = 2
), searched AS (
    SELECT *, place = max(place) OVER (PARTITION BY session_no) AS is_last
    FROM asked WHERE origin <> '' AND destination <> ''
)
SELECT origin, destination, count(*) AS searches, count(DISTINCT session_no) AS sessions,
       count(*) FILTER (is_last AND last_step = 6) AS bookings, bookings / count(DISTINCT session_no) AS conversion_rate
FROM searched JOIN sessions USING (session_no) GROUP BY 1, 2
"""


def referrer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate per referring site."""
    return acquisition.referrer_conversion(Dataset(spark, data_dir).enriched_hits())


REFERRER_SOURCE_SQL = """
coalesce(nullif(translate(regexp_extract(referer, '://([^/?#:]*)', 1),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), '(direct)')
"""

SESSIONS_WITH_SOURCE_SQL = f"""
WITH {HIT_CTES_SQL}
SELECT s.*, {REFERRER_SOURCE_SQL} AS source FROM sessions s JOIN valid ON place = entry_place
"""

REFERRER_CONVERSION_SQL = f"""
SELECT source, count(*) AS sessions, count(*) FILTER (last_step = 6) AS bookings, bookings / sessions AS conversion_rate
FROM ({SESSIONS_WITH_SOURCE_SQL}) GROUP BY 1
"""


def booking_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute bookings to referring sites using first-touch, last-touch and linear models."""
    return acquisition.booking_attribution(Dataset(spark, data_dir).enriched_hits())


BOOKING_ATTRIBUTION_SQL = f"""
WITH lined_up AS (
    SELECT *, row_number() OVER (ORDER BY session_start_time, source_file, session_id) AS n
    FROM ({SESSIONS_WITH_SOURCE_SQL})
), touches AS (
    SELECT t.source, t.n = min(t.n) OVER booking AS is_first, t.n = b.n AS is_last, 1 / count(*) OVER booking AS credit
    FROM lined_up b JOIN lined_up t
      ON t.ip_address = b.ip_address AND t.n <= b.n AND t.session_start_time >= b.session_start_time - INTERVAL 7 DAY
    WHERE b.last_step = 6 WINDOW booking AS (PARTITION BY b.n)
)
SELECT source, count(*) FILTER (is_first) AS first_touch, count(*) FILTER (is_last) AS last_touch,
       coalesce(sum(credit), 0) AS equal_credit
FROM (SELECT DISTINCT source FROM lined_up) LEFT JOIN touches USING (source) GROUP BY 1
"""


def abandonment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each abandoned session to the next booking from the same IP address within a week, if any."""
    return acquisition.abandonment_recovery(Dataset(spark, data_dir).sessions())


ABANDONMENT_RECOVERY_SQL = """
SELECT a.id, a.channel, a.last_step, b.id AS booking_id, b.channel AS booking_channel,
       (epoch_us(b.session_start_time) - epoch_us(a.session_end_time)) // 1000000 AS wait_seconds
FROM stored_sessions a
LEFT JOIN (FROM stored_sessions WHERE last_step = 6) b
  ON b.ip_address = a.ip_address AND b.session_start_time > a.session_end_time
 AND b.session_start_time <= a.session_end_time + INTERVAL 7 DAY
WHERE a.last_step IN (3, 4, 5)
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.session_start_time, b.id) = 1
"""
