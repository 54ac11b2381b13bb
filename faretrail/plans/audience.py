"""Audience queries: visitor locations, browsers, local times, cohorts and linked IP addresses."""

from pyspark.sql import DataFrame, SparkSession

from faretrail.analytics import audience
from faretrail.plans.hits import HIT_CTES_SQL
from faretrail.settings import BROWSER_TOKENS
from faretrail.sources.dataset import Dataset


def conversion_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up conversion by continent, country and city, including a grand total."""
    return audience.conversion_by_location(Dataset(spark, data_dir).sessions())


CONVERSION_BY_LOCATION_SQL = """
WITH placed AS (
    SELECT ip_address, last_step,
           coalesce(nullif(continent_code, 'NaN'), '(unknown)') AS continent_code,
           coalesce(nullif(country_code, 'NaN'), '(unknown)') AS country_code,
           coalesce(nullif(city_name, 'NaN'), '(unknown)') AS city_name
    FROM stored_sessions
)
SELECT (3 - grouping(continent_code) - grouping(country_code) - grouping(city_name))::INT AS depth,
       continent_code, country_code, city_name, count(*) AS sessions, count(DISTINCT ip_address) AS addresses,
       count(*) FILTER (last_step = 6) AS bookings, bookings / sessions AS conversion_rate
FROM placed GROUP BY ROLLUP (continent_code, country_code, city_name) HAVING count(*) > 0
"""


def conversion_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and payment-to-booking completion rates per browser and platform."""
    return audience.conversion_by_browser(Dataset(spark, data_dir).enriched_hits())


_BROWSER_CASES_SQL = " ".join(
    f"WHEN contains(user_agent, '{token}') THEN '{name}'"
    for token, name in BROWSER_TOKENS
)

CONVERSION_BY_BROWSER_SQL = f"""
WITH {HIT_CTES_SQL}
SELECT CASE {_BROWSER_CASES_SQL} ELSE nullif(regexp_extract(user_agent, '^([^/ ]+)/', 1), '') END AS browser,
       nullif(regexp_extract(split_part(user_agent, '(', 2), '^[A-Za-z]*'), '') AS platform,
       count(*) AS sessions, count(*) FILTER (last_step >= 5) AS reached_payment,
       count(*) FILTER (last_step = 6) AS bookings, bookings / count(*) AS conversion_rate,
       bookings / nullif(reached_payment, 0) AS completion_rate
FROM sessions JOIN valid ON place = entry_place GROUP BY 1, 2
"""


def visitor_clock_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and bookings by weekday and hour in the visitor's time zone."""
    return audience.sessions_by_visitor_local_time(Dataset(spark, data_dir).sessions())


VISITOR_LOCAL_TIME_PROFILE_SQL = """
WITH clocked AS (
    SELECT last_step, z.name,
           coalesce(timezone(z.name, timezone('UTC', session_start_time)), session_start_time + INTERVAL 13 HOUR) AS t
    FROM stored_sessions s
    LEFT JOIN (SELECT DISTINCT name FROM pg_timezone_names() WHERE name LIKE '%/%' AND name NOT LIKE 'SystemV/%') z
      ON z.name = s.timezone
)
SELECT isodow(t)::INT AS weekday, hour(t)::INT AS "hour", count(*) AS sessions,
       count(*) FILTER (last_step = 6) AS bookings, count(*) FILTER (name IS NULL) AS assumed_zone
FROM clocked GROUP BY 1, 2
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IP addresses in each weekly cohort that return and that book in later weeks."""
    return audience.retention_cohorts(Dataset(spark, data_dir).sessions())


RETENTION_COHORTS_SQL = """
WITH weekly AS (
    SELECT ip_address, last_step, date_trunc('week', session_start_time + INTERVAL 13 HOUR)::DATE AS monday
    FROM stored_sessions
), cohorts AS (
    SELECT ip_address, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM weekly GROUP BY 1
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later, cohort_size,
       count(DISTINCT ip_address) AS active, count(DISTINCT ip_address) FILTER (last_step = 6) AS bookers,
       active / cohort_size AS retention
FROM weekly JOIN cohorts USING (ip_address) GROUP BY 1, 2, 3
"""


def visitor_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session and booking counts and the top city per one-degree grid cell."""
    return audience.visitor_map_grid(Dataset(spark, data_dir).sessions())


VISITOR_MAP_GRID_SQL = r"""
WITH located AS (
    SELECT last_step, nullif(city_name, 'NaN') AS city,
           try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon
    FROM stored_sessions
    WHERE regexp_full_match(latitude, '[+-]?\d+(\.\d+)?') AND regexp_full_match(longitude, '[+-]?\d+(\.\d+)?')
), cells AS (
    SELECT *, count(*) OVER (PARTITION BY floor(lat)::INT, floor(lon)::INT, city) AS n
    FROM located WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT floor(lat)::INT AS lat_cell, floor(lon)::INT AS lon_cell, count(*) AS sessions,
       count(*) FILTER (last_step = 6) AS bookings,
       first(city ORDER BY n DESC, city) FILTER (city IS NOT NULL) AS top_city
FROM cells GROUP BY 1, 2
"""


def visitor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IP addresses into connected components linked by shared session cookies."""
    return audience.visitor_components(Dataset(spark, data_dir).hits())
