"""Standard reports and funnels over a dataset's stored sessions."""

from pyspark.sql import DataFrame, SparkSession

from faretrail.analytics import funnels, reports
from faretrail.sources.dataset import Dataset


def sessions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average session count per local hour of the day."""
    return reports.sessions_by_hour(Dataset(spark, data_dir).sessions())


SESSIONS_BY_HOUR_SQL = """
SELECT hour(session_start_time + INTERVAL 13 HOUR)::INT AS session_time, count(*) // 7 AS avg_number_of_sessions
FROM stored_sessions GROUP BY 1
"""


def bookings_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average booking count per local hour of the day."""
    return reports.bookings_by_hour(Dataset(spark, data_dir).sessions())


BOOKINGS_BY_HOUR_SQL = """
SELECT hour(session_start_time + INTERVAL 13 HOUR)::INT AS session_time, count(*) // 7 AS avg_number_of_bookings
FROM stored_sessions WHERE last_step = 6 GROUP BY 1
"""


def visitors_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per channel."""
    return reports.visitors_by_channel(Dataset(spark, data_dir).sessions())


VISITORS_BY_CHANNEL_SQL = (
    "SELECT channel, count(*) AS visitors FROM stored_sessions GROUP BY 1"
)


def bookings_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per channel."""
    return reports.bookings_by_channel(Dataset(spark, data_dir).sessions())


BOOKINGS_BY_CHANNEL_SQL = "SELECT channel, count(*) AS bookings FROM stored_sessions WHERE last_step = 6 GROUP BY 1"


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's share of visitors and bookings."""
    return reports.channel_share(Dataset(spark, data_dir).sessions())


CHANNEL_SHARE_SQL = """
WITH counted AS (
    SELECT 'visitors' AS metric, channel, count(*) AS n FROM stored_sessions GROUP BY channel
    UNION ALL
    SELECT 'bookings', channel, count(*) FROM stored_sessions WHERE last_step = 6 GROUP BY channel
)
SELECT metric, channel, n AS "count", n / sum(n) OVER (PARTITION BY metric) AS share,
       sum(n) OVER (PARTITION BY metric) / (SELECT count(*) FROM stored_sessions) AS relative_total
FROM counted
"""


def funnel_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by channel and funnel exit step."""
    dataset = Dataset(spark, data_dir)
    return funnels.funnel_exits(dataset.sessions(), dataset.steps())


FUNNEL_EXITS_SQL = """
SELECT channel, last_step, step_name, count(*) AS count_per_step
FROM stored_sessions JOIN funnel_steps ON last_step = step_number
GROUP BY ALL ORDER BY channel, last_step
"""


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of sessions that reach each step, per channel."""
    dataset = Dataset(spark, data_dir)
    return funnels.funnel_conversion(dataset.sessions(), dataset.steps())


FUNNEL_CONVERSION_SQL = f"""
SELECT *, reached / first_value(reached) OVER (PARTITION BY channel ORDER BY last_step) AS conversion_rate
FROM (
    SELECT *, (sum(count_per_step) OVER (PARTITION BY channel ORDER BY last_step DESC))::BIGINT AS reached
    FROM ({FUNNEL_EXITS_SQL})
)
"""


def funnel_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the desktop and mobile funnels by step, starting at the selection page."""
    dataset = Dataset(spark, data_dir)
    return funnels.funnel_compare(dataset.sessions(), dataset.steps())


FUNNEL_COMPARE_SQL = """
WITH reach AS (
    SELECT channel, step_number, step_name,
           (SELECT count(*) FROM stored_sessions s
            WHERE s.channel = grid.channel AND s.last_step >= grid.step_number
              AND s.last_step IN (SELECT step_number FROM funnel_steps)) AS reached
    FROM (SELECT unnest(['CUI', 'Mobile']) AS channel, * FROM funnel_steps WHERE step_number >= 2) grid
)
SELECT *, reached / nullif(first_value(reached) OVER (PARTITION BY channel ORDER BY step_number), 0) AS conversion_rate
FROM reach
"""


def funnel_compare_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the desktop and mobile funnels by row position, matching the legacy charts."""
    dataset = Dataset(spark, data_dir)
    return funnels.funnel_compare_positional(dataset.sessions(), dataset.steps())


FUNNEL_COMPARE_POSITIONAL_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY channel ORDER BY last_step) AS n,
           count(*) OVER (PARTITION BY channel) AS total
    FROM ({FUNNEL_CONVERSION_SQL})
), desktop AS (
    SELECT channel, n - 1 AS n, step_name, reached FROM numbered WHERE channel = 'CUI' AND n > 1 AND n < total
), paired AS (
    SELECT * FROM desktop
    UNION ALL
    SELECT m.channel, n, d.step_name, m.reached FROM numbered m JOIN desktop d USING (n) WHERE m.channel = 'Mobile'
)
SELECT channel, n::INT AS "position", step_name, reached,
       reached / first_value(reached) OVER (PARTITION BY channel ORDER BY n) AS conversion_rate
FROM paired
"""


def bookings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per local date and channel."""
    return reports.bookings_per_day(Dataset(spark, data_dir).sessions())


BOOKINGS_PER_DAY_SQL = """
SELECT (session_end_time + INTERVAL 13 HOUR)::DATE AS booking_date, channel, count(*) AS "count"
FROM stored_sessions WHERE last_step = 6 GROUP BY 1, 2
"""


def duration_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average session duration in minutes by last step reached."""
    dataset = Dataset(spark, data_dir)
    return reports.duration_by_step(dataset.sessions(), dataset.steps())


DURATION_BY_STEP_SQL = """
SELECT last_step, step_name, round(avg(trunc(session_duration / 60)))::BIGINT AS avg_session_in_mins
FROM stored_sessions JOIN funnel_steps ON last_step = step_number
WHERE last_step > 0 GROUP BY 1, 2 ORDER BY 1
"""


def visitors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per country in Asia and Oceania."""
    dataset = Dataset(spark, data_dir)
    return reports.visitors_by_country(dataset.sessions(), dataset.countries())


VISITORS_BY_COUNTRY_SQL = """
SELECT country_code, nullif(country_name, 'NaN') AS country_name, count(*) AS number_of_visitors,
       alpha3 AS alpha3_country_code
FROM stored_sessions LEFT JOIN country_codes ON country_code = alpha2
WHERE continent_code IN ('AS', 'OC') AND country_code <> 'NaN'
GROUP BY 1, 2, 4 ORDER BY 3 DESC
"""
