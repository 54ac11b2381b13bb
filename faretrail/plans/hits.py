"""Hit-level queries: enrichment, sessionization, deduplication and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from faretrail.analytics import quality
from faretrail.operators.dedupe import deduplicate_hits
from faretrail.operators.sessions import ATTRIBUTES, sessionize
from faretrail.operators.visits import sessionize_by_idle_gap
from faretrail.runtime import materialize
from faretrail.sources.dataset import Dataset


def enrich_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hit with its session id, page, funnel step and channel."""
    hits = Dataset(spark, data_dir).enriched_hits()
    return hits.select(
        "row_ord",
        "source_file",
        "ts",
        "ip_address",
        "session_id",
        "page",
        "step",
        "channel",
    )


_FIRST_VALUES_SQL = ", ".join(
    f"arg_min({name}, row_ord) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ATTRIBUTES
)

# The ``enriched``, ``valid`` and ``sessions`` CTEs, shared by all reference queries over hits.
HIT_CTES_SQL = rf"""
enriched AS (
    SELECT h.*, rule_id, coalesce(page, 'na') AS page, coalesce(step, 0) AS step,
           coalesce(channel, 'Unknown') AS channel,
           nullif(regexp_extract(cookie, 'JSESSIONID=([\pL\pN_]{{32}})', 1), '') AS cookie_id,
           coalesce(cookie_id, 'Unknown_' || substr(source_file, 21, 11)) AS session_id
    FROM access_hits h
    LEFT JOIN url_rules ON contains(url_path, url_text) AND contains(url_path, coalesce(also_text, ''))
    QUALIFY row_number() OVER (PARTITION BY row_ord ORDER BY rule_id) = 1
), valid AS (
    SELECT *, dense_rank() OVER (ORDER BY source_file, ip_address, session_id) AS session_no,
           row_number() OVER (ORDER BY ts, row_ord) AS place
    FROM enriched WHERE ip_address IS NOT NULL AND ts IS NOT NULL
), sessions AS (
    SELECT session_no, source_file, ip_address, session_id,
           min(ts) AS session_start_time, max(ts) AS session_end_time,
           (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 % 86400 AS session_duration,
           min(step) AS first_step, max(step) AS last_step, count(*) AS num_pages_accessed,
           min(place) AS entry_place, {_FIRST_VALUES_SQL}
    FROM valid GROUP BY 1, 2, 3, 4
)"""

ENRICHED_HITS_SQL = f"""
WITH {HIT_CTES_SQL}
SELECT row_ord, source_file, ts, ip_address, session_id, page, step, channel FROM enriched
"""


def sessionize_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits into one session per source file, IP address and session id."""
    return sessionize(Dataset(spark, data_dir).enriched_hits())


SESSIONS_SQL = f"""
WITH {HIT_CTES_SQL}
SELECT source_file, ip_address, session_id, channel, session_start_time, session_end_time, session_duration,
       first_step, last_step, num_pages_accessed,
       continent_code, country_code, country_name, city_name, latitude, longitude, timezone
FROM sessions
"""


def idle_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hits into visits using a 30-minute inactivity timeout instead of file boundaries."""
    return sessionize_by_idle_gap(Dataset(spark, data_dir).enriched_hits())


IDLE_GAP_SESSIONS_SQL = f"""
WITH {HIT_CTES_SQL}, paced AS (
    SELECT *, coalesce(cookie_id, 'Unknown') AS visitor,
           ts > lag(ts) OVER (PARTITION BY ip_address, cookie_id ORDER BY place) + INTERVAL 30 MINUTE AS opens
    FROM valid
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip_address, visitor ORDER BY place) AS visit FROM paced
)
SELECT ip_address, visitor AS session_id, min(ts) AS visit_start, max(ts) AS visit_end,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS visit_seconds, count(*) AS hits,
       min(step) AS first_step, max(step) AS last_step, arg_min(channel, place) AS channel
FROM numbered GROUP BY ip_address, visitor, visit
"""


def dedupe_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate hits and write all columns to the new directory ``output`` (a scratch path by default)."""
    deduped = materialize(deduplicate_hits(Dataset(spark, data_dir).hits()), output)
    return deduped.select(
        "row_ord",
        "hit_id",
        "source_file",
        "ts",
        "ip_address",
        "url_path",
        "country_code",
        "copies",
    )


DISTINCT_REQUESTS_SQL = """
SELECT row_ord, hit_id, source_file, ts, ip_address, url_path, country_code, count(*) OVER request AS copies
FROM access_hits
WINDOW request AS (PARTITION BY hit_id, CASE WHEN hit_id IS NULL THEN row_ord END)
QUALIFY row_ord = min(row_ord) OVER request
"""


def hit_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicates, date mismatches and wrong-origin rows per source file."""
    dataset = Dataset(spark, data_dir)
    return quality.hit_quality_by_file(dataset.hits(), dataset.url_rules())


HIT_QUALITY_BY_FILE_SQL = f"""
WITH {HIT_CTES_SQL}
SELECT source_file, count(*) AS hits,
       count(*) FILTER (ts IS NULL) AS no_ts,
       count(*) FILTER (ip_address IS NULL) AS no_ip,
       count(*) FILTER (cookie_id IS NULL) AS no_session_id,
       count(*) FILTER (rule_id IS NULL) AS no_rule,
       count(hit_id) - count(DISTINCT hit_id) AS repeated,
       count(*) FILTER (strftime(ts, '%Y.%m.%d') <> substr(source_file, 21, 10)) AS other_day,
       count(*) FILTER (customer IS DISTINCT FROM 'pal' OR env IS DISTINCT FROM 'production') AS wrong_origin
FROM enriched GROUP BY 1
"""


def hit_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-order hits and their event-time lateness per source file."""
    return quality.hit_lateness(Dataset(spark, data_dir).hits())


HIT_LATENESS_SQL = """
WITH lagging AS (
    SELECT source_file, epoch_us(max(ts) OVER (PARTITION BY source_file ORDER BY row_ord)) - epoch_us(ts) AS micros
    FROM access_hits WHERE ts IS NOT NULL
)
SELECT source_file, count(*) AS hits, count(*) FILTER (micros > 0) AS out_of_order,
       count(*) FILTER (micros > 60000000) AS over_minute, count(*) FILTER (micros > 3600000000) AS over_hour,
       max(micros) // 1000000 AS max_late_seconds
FROM lagging GROUP BY 1
"""


def url_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits each URL rule matches, those where it takes precedence, and unmatched hits."""
    dataset = Dataset(spark, data_dir)
    return quality.url_rule_coverage(dataset.hits(), dataset.url_rules())


URL_RULE_COVERAGE_SQL = f"""
WITH {HIT_CTES_SQL}
SELECT r.rule_id, r.page, count(e.row_ord) AS "matched", count(*) FILTER (e.rule_id = r.rule_id) AS won,
       count(DISTINCT url_path) FILTER (e.rule_id = r.rule_id) AS distinct_urls
FROM url_rules r
LEFT JOIN enriched e ON contains(url_path, url_text) AND contains(url_path, coalesce(also_text, ''))
GROUP BY 1, 2
UNION ALL
SELECT NULL, 'na', count(*), count(*), count(DISTINCT url_path) FROM enriched WHERE rule_id IS NULL
"""
