"""Build cleaned and compacted copies of the session table. The source table is never modified."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from faretrail.analytics.reports import bookings
from faretrail.functions.text import parse_plain_number, nan_to_null
from faretrail.functions.web import session_key
from faretrail.operators.dedupe import deduplicate_by_key
from faretrail.operators.sessions import SESSION_COLUMNS, SESSION_KEY
from faretrail.schemas import COORDINATES, GEO_COLUMNS
from faretrail.settings import DEFAULT_SITE, Site
from faretrail.sources.catalog import Database, Table
from faretrail.warehouse.integrity import IntegrityError, require_valid_sessions

_SORT_COLUMNS = ("last_step", "session_start_time")


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """Deduplicate sessions to their latest load, normalize nulls, parse coordinates and add a key stable across reloads."""
    geo_columns = {
        name: parse_plain_number(name) if name in COORDINATES else nan_to_null(name)
        for name in GEO_COLUMNS
    }
    return (
        deduplicate_by_key(sessions, SESSION_KEY, "id", highest=True)
        .withColumns({"session_key": session_key(), **geo_columns})
        .selectExpr("id", "session_key", *SESSION_COLUMNS, "copies")
    )


def migrate_sessions(sessions: DataFrame, database: Database) -> Table:
    """Idempotently write the output of :func:`clean_sessions` to the ``clean_sessions`` table, partitioned by file."""
    require_valid_sessions(sessions)
    cleaned = clean_sessions(sessions)
    table = database.table(
        "clean_sessions", cleaned.schema, "source_file", _SORT_COLUMNS
    ).create()
    table.replace_all(cleaned)
    return table


def compact_sessions(sessions: DataFrame, database: Database) -> Table:
    """Write all sessions to ``sessions_by_day``, partitioned by start date and sorted by last step and start time.

    This enables partition pruning on the start date and Parquet page skipping on the step.
    """
    with_start_date = sessions.withColumn(
        "start_date", expr("date(session_start_time)")
    )
    table = database.table(
        "sessions_by_day", with_start_date.schema, "start_date", _SORT_COLUMNS
    ).create()
    table.replace_all(with_start_date)
    source_count = sessions.count()
    target_count = table.read().count()
    if source_count != target_count:
        raise IntegrityError(
            f"{source_count} sessions were compacted into {target_count}"
        )
    return table


def get_recent_bookings(
    sessions_by_day: Table, site: Site = DEFAULT_SITE, days: int = 7
) -> DataFrame:
    """Return the bookings in a compacted table that started less than ``days`` days before its latest session."""
    for last_day in sorted(
        map(date.fromisoformat, sessions_by_day.partitions()), reverse=True
    ):
        if (
            latest_start := sessions_by_day.read([last_day])
            .agg(F.max("session_start_time"))
            .first()[0]
        ):
            recent = sessions_by_day.read(
                [last_day - timedelta(days=offset) for offset in range(days + 1)]
            )
            return bookings(recent, site).filter(
                f"session_start_time > TIMESTAMP_NTZ '{latest_start - timedelta(days=days)}'"
            )
    return sessions_by_day.read()
