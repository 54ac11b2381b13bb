"""Traffic queries over a dataset: trends, concurrency, anomalies, response times, broken links and request bursts."""

from pyspark.sql import DataFrame, SparkSession

from faretrail.analytics import traffic
from faretrail.plans.acquisition import REFERRER_SOURCE_SQL
from faretrail.plans.hits import HIT_CTES_SQL
from faretrail.sources.dataset import Dataset


def daily_conversion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily conversion per channel, with the rolling seven-day rate and week-over-week session change."""
    return traffic.daily_conversion_trend(Dataset(spark, data_dir).sessions())


DAILY_CONVERSION_TREND_SQL = """
WITH daily AS (
    SELECT (session_start_time + INTERVAL 13 HOUR)::DATE AS local_date, channel, count(*) AS sessions,
           count(*) FILTER (last_step = 6) AS bookings
    FROM stored_sessions GROUP BY 1, 2
)
SELECT *, bookings / sessions AS conversion_rate,
       (SELECT sum(e.bookings) / sum(e.sessions) FROM daily e
        WHERE e.channel = d.channel AND d.local_date - e.local_date BETWEEN 0 AND 6) AS conversion_rate_7d,
       (SELECT (d.sessions - e.sessions) / e.sessions FROM daily e
        WHERE e.channel = d.channel AND d.local_date - e.local_date = 7) AS week_change
FROM daily d
"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per hour."""
    return traffic.concurrent_sessions(Dataset(spark, data_dir).sessions())


CONCURRENT_SESSIONS_SQL = """
WITH spans AS (
    SELECT session_start_time AS opens, session_end_time AS closes, date_trunc('hour', opens) AS hour_start
    FROM stored_sessions WHERE closes >= opens
), instants AS (
    SELECT hour_start, opens AS instant FROM spans UNION SELECT hour_start, hour_start FROM spans
), levels AS (
    SELECT i.hour_start, instant, count(opens) AS n
    FROM instants i LEFT JOIN spans ON opens <= instant AND instant <= closes GROUP BY 1, 2
)
SELECT hour_start, started, max(n) AS peak_open, first(instant ORDER BY n DESC, instant) AS peak_time
FROM levels JOIN (SELECT hour_start, count(*) AS started FROM spans GROUP BY 1) USING (hour_start) GROUP BY 1, 2
"""


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour's session count against the median for the same weekday and hour."""
    return traffic.hourly_traffic_anomalies(Dataset(spark, data_dir).sessions())


HOURLY_TRAFFIC_ANOMALIES_SQL = """
WITH counted AS (
    SELECT date_trunc('hour', session_start_time) AS hour_start, count(*) AS n FROM stored_sessions GROUP BY 1
), every_hour AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM counted
), compared AS (
    SELECT hour_start, coalesce(n, 0) AS sessions,
           median(coalesce(n, 0)) OVER (PARTITION BY isodow(hour_start), hour(hour_start)) AS usual
    FROM every_hour LEFT JOIN counted USING (hour_start)
)
SELECT *, (sessions - usual) / sqrt(usual + 1) AS score,
       CASE WHEN score > 4 THEN 'high' WHEN score < -4 THEN 'low' ELSE 'normal' END AS flag
FROM compared
"""


def page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily requests, errors, bytes and exact response-time percentiles per page."""
    return traffic.page_health(Dataset(spark, data_dir).enriched_hits())


PAGE_HEALTH_SQL = f"""
WITH {HIT_CTES_SQL}
SELECT (ts + INTERVAL 13 HOUR)::DATE AS local_date, page, count(*) AS hits,
       count(*) FILTER (response_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (response_code BETWEEN 500 AND 599) AS server_errors,
       coalesce(sum(response_size_bytes), 0)::BIGINT AS bytes_sent,
       list(response_time_us ORDER BY response_time_us NULLS LAST)[(count(response_time_us) + 1) // 2] AS p50_us,
       list(response_time_us ORDER BY response_time_us NULLS LAST)[(95 * count(response_time_us) + 99) // 100] AS p95_us
FROM enriched WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths that responded with HTTP 404, with their referring pages and sites."""
    return traffic.broken_links(Dataset(spark, data_dir).hits())


BROKEN_LINKS_SQL = f"""
SELECT regexp_extract(url_path, '^[^?#]*') AS path,
       coalesce(nullif(regexp_extract(referer, '^https://book[.]air[.]example(/[^?#]*)', 1), ''),
                {REFERRER_SOURCE_SQL}) AS linked_from,
       count(*) AS hits, count(DISTINCT ip_address) AS addresses, min(ts) AS first_seen, max(ts) AS last_seen
FROM access_hits WHERE response_code = 404 AND url_path IS NOT NULL GROUP BY 1, 2
"""


def burst_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP addresses that sent 20 or more requests within a minute."""
    return traffic.burst_addresses(Dataset(spark, data_dir).enriched_hits())


BURST_ADDRESSES_SQL = f"""
WITH {HIT_CTES_SQL}, bursts AS (
    SELECT *, count(*) OVER (PARTITION BY ip_address ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING) AS burst FROM valid
)
SELECT ip_address, max(burst) AS peak_burst, first(ts ORDER BY burst DESC, ts) AS peak_time, count(*) AS hits,
       count(*) FILTER (step = 2) AS fare_hits, count(*) FILTER (step = 6) AS confirmations,
       count(*) FILTER (cookie_id IS NULL) AS fallback_hits
FROM bursts GROUP BY 1 HAVING max(burst) >= 20
"""
