"""Journey queries: navigation paths through the booking funnel, derived from hits."""

from pyspark.sql import DataFrame, SparkSession

from faretrail.analytics import journeys, navigation, sequences
from faretrail.operators.enrich import enrich
from faretrail.plans.hits import HIT_CTES_SQL
from faretrail.sources.dataset import Dataset


def channel_reattribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by their logged channel and the channel of their first funnel page."""
    return journeys.channel_reattribution(Dataset(spark, data_dir).enriched_hits())


CHANNEL_REATTRIBUTION_SQL = f"""
WITH {HIT_CTES_SQL}, viewed AS (
    SELECT session_no, arg_min(channel, place) AS first_channel, count(DISTINCT channel) AS channels
    FROM valid WHERE step > 0 GROUP BY 1
)
SELECT channel AS logged_channel, coalesce(first_channel, 'Unknown') AS funnel_channel, count(*) AS sessions,
       count(*) FILTER (last_step = 6) AS bookings, count(*) FILTER (channels > 1) AS mixed_sessions
FROM sessions LEFT JOIN viewed USING (session_no) GROUP BY 1, 2
"""


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sessions assumed to reach each step with those that completed the steps in order."""
    dataset = Dataset(spark, data_dir)
    rules = dataset.url_rules()
    return journeys.ordered_funnel(enrich(dataset.hits(), rules), rules)


ORDERED_FUNNEL_SQL = f"""
WITH {HIT_CTES_SQL}, ladders AS (
    SELECT channel, step, string_agg('%<' || step || '>%', '') OVER (PARTITION BY channel ORDER BY step) AS ladder
    FROM (SELECT DISTINCT channel, step FROM url_rules WHERE step > 0)
), trails AS (
    SELECT arg_min(channel, row_ord) AS channel, max(step) AS last_step,
           string_agg('<' || step || '>', '' ORDER BY place) AS trail
    FROM valid GROUP BY session_no
)
SELECT channel, step, count(*) FILTER (last_step >= step) AS assumed,
       count(*) FILTER (contains(trail, '<' || step || '>')) AS visited,
       count(*) FILTER (regexp_matches(trail, replace(ladder, '%', '.*'))) AS in_order
FROM ladders LEFT JOIN trails USING (channel) GROUP BY 1, 2
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and mean duration of transitions between funnel pages."""
    return journeys.page_transitions(Dataset(spark, data_dir).enriched_hits())


PAGE_TRANSITIONS_SQL = f"""
WITH {HIT_CTES_SQL}, moves AS (
    SELECT page AS from_page, lead(page, 1, '(exit)') OVER w AS to_page,
           (epoch_us(lead(ts) OVER w) - epoch_us(ts)) / 1e6 AS pause
    FROM valid WHERE step > 0 WINDOW w AS (PARTITION BY session_no ORDER BY place)
    UNION ALL
    SELECT '(start)', arg_min(page, place), NULL FROM valid WHERE step > 0 GROUP BY session_no
)
SELECT from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share, avg(pause) AS mean_seconds
FROM moves GROUP BY 1, 2
"""


def top_funnel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common funnel paths per channel."""
    return sequences.top_funnel_paths(Dataset(spark, data_dir).enriched_hits())


TOP_FUNNEL_PATHS_SQL = f"""
WITH {HIT_CTES_SQL}, stops AS (
    SELECT session_no, place, page FROM valid WHERE step > 0
    QUALIFY page IS DISTINCT FROM lag(page) OVER (PARTITION BY session_no ORDER BY place)
), routes AS (
    SELECT session_no, string_agg(page, '>' ORDER BY place) AS path FROM stops GROUP BY 1
)
SELECT channel, (row_number() OVER (PARTITION BY channel ORDER BY count(*) DESC, path))::INT AS path_rank, path,
       count(*) AS sessions, count(*) FILTER (last_step = 6) AS bookings
FROM sessions JOIN routes USING (session_no) GROUP BY channel, path QUALIFY path_rank <= 20
"""


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of two to four pages with at least 2% support among funnel sessions."""
    dataset = Dataset(spark, data_dir)
    rules = dataset.url_rules()
    return sequences.frequent_page_sequences(enrich(dataset.hits(), rules), rules)


FREQUENT_PAGE_SEQUENCES_SQL = f"""
WITH RECURSIVE {HIT_CTES_SQL}, found AS (
    SELECT max(step) AS last_step, []::VARCHAR[] AS seen, list(page ORDER BY place) AS ahead
    FROM valid WHERE step > 0 GROUP BY session_no
    UNION ALL
    SELECT last_step, list_append(seen, page), ahead[list_position(ahead, page) + 1:]
    FROM (SELECT *, unnest(list_distinct(ahead)) AS page FROM found WHERE len(seen) < 4)
)
SELECT array_to_string(seen, '>') AS pages, len(seen)::INT AS page_count, count(*) AS sessions,
       count(*) FILTER (last_step = 6) AS bookings
FROM found WHERE len(seen) >= 2 GROUP BY seen
HAVING count(*) * 50 >= (SELECT count(*) FROM found WHERE len(seen) = 0)
"""


def time_to_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the elapsed seconds and page views up to a booking, per channel."""
    return journeys.time_to_book(Dataset(spark, data_dir).enriched_hits())


TIME_TO_BOOK_SQL = f"""
WITH {HIT_CTES_SQL}, leading_up AS (
    SELECT session_no, ts FROM valid WHERE step > 0
    QUALIFY place <= min(place) FILTER (step = 6) OVER (PARTITION BY session_no)
), efforts AS (
    SELECT session_no, (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS took, count(*) AS seen
    FROM leading_up GROUP BY 1
)
SELECT channel, count(*) AS bookings, list(took ORDER BY took)[(count(*) + 1) // 2] AS median_seconds,
       list(took ORDER BY took)[(9 * count(*) + 9) // 10] AS p90_seconds,
       avg(took) AS mean_seconds, avg(seen) AS mean_views
FROM sessions JOIN efforts USING (session_no) WHERE last_step = 6 GROUP BY 1
"""


def error_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of server errors and slow responses on funnel drop-off."""
    return journeys.error_impact(Dataset(spark, data_dir).enriched_hits())


ERROR_IMPACT_SQL = f"""
WITH {HIT_CTES_SQL}, firsts AS (
    SELECT * FROM valid WHERE step BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY session_no, step ORDER BY place) = 1
), followed AS (
    SELECT step,
           CASE WHEN response_code BETWEEN 500 AND 599 THEN 'error'
                WHEN response_time_us > 3000000 THEN 'slow' ELSE 'ok' END AS outcome,
           EXISTS (FROM valid v WHERE v.session_no = f.session_no AND v.place > f.place AND v.step > f.step) AS rose,
           EXISTS (FROM valid v WHERE v.session_no = f.session_no AND v.place > f.place AND v.step = 6) AS paid
    FROM firsts f
)
SELECT step, outcome, count(*) AS sessions, count(*) FILTER (rose) AS advanced, count(*) FILTER (paid) AS booked,
       count(*) FILTER (rose) / count(*) AS advance_rate
FROM followed GROUP BY 1, 2
"""


def booking_probability_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking probability and expected remaining page views from each page."""
    return navigation.booking_chance_by_page(Dataset(spark, data_dir).enriched_hits())


def url_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank URL paths by their importance in the site's internal link graph."""
    return navigation.url_importance(Dataset(spark, data_dir).hits())


def audit_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reported booking as ``failed``, ``unpaid``, ``repeat`` or ``ok``."""
    return journeys.audit_bookings(Dataset(spark, data_dir).enriched_hits())


AUDITED_BOOKINGS_SQL = f"""
WITH {HIT_CTES_SQL}, events AS (
    SELECT *, coalesce(cookie_id, session_no::VARCHAR) AS journey FROM valid
    WHERE step = 5 OR (step = 6 AND coalesce(response_code, 0) < 400)
), preceded AS (
    SELECT *, max(place) FILTER (step = 5) OVER earlier AS paid, max(place) FILTER (step = 6) OVER earlier AS confirmed
    FROM events WINDOW earlier AS (PARTITION BY journey ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), firsts AS (
    SELECT session_no, ts, paid, confirmed FROM preceded WHERE step = 6
    QUALIFY row_number() OVER (PARTITION BY session_no ORDER BY place) = 1
)
SELECT source_file, ip_address, session_id, channel, ts AS confirmed_at,
       CASE WHEN ts IS NULL THEN 'failed' WHEN paid IS NULL THEN 'unpaid' WHEN confirmed > paid THEN 'repeat'
            ELSE 'ok' END AS status
FROM sessions LEFT JOIN firsts USING (session_no) WHERE last_step = 6
"""
