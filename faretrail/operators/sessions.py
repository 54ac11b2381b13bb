"""Group hits into sessions by source file, IP address and session id.

Every aggregate here supports map-side partial aggregation, so even a proxy that sends a third of
the traffic shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import StructType

from faretrail.functions.clock import SECONDS_PER_DAY, seconds_between
from faretrail.operators.enrich import valid_hits
from faretrail.schemas import (
    BIGINT,
    COORDINATES,
    DOUBLE,
    GEO_COLUMNS,
    INT,
    TEXT,
    TIME,
    schema,
)

# The highest-cardinality column comes first, because Spark sorts on a prefix of the first key.
SESSION_KEY = ("session_id", "ip_address", "source_file")

FILE_ORDER = ("row_ord",)
TIME_ORDER = ("ts", "row_ord")

SESSION_COLUMNS = (
    "source_file",
    "ip_address",
    "session_id",
    "channel",
    "session_start_time",
    "session_end_time",
    "session_duration",
    "first_step",
    "last_step",
    "num_pages_accessed",
    *GEO_COLUMNS,
)

# A session takes the first non-null value of each of these columns independently.
ATTRIBUTES = ("channel", *GEO_COLUMNS)


def aggregate_partial_sessions(
    hits: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    order: Sequence[str] = FILE_ORDER,
    keys: Sequence[str] = SESSION_KEY,
) -> DataFrame:
    """Aggregate enriched hits into partial sessions that :func:`merge_session_parts` can merge.

    Each attribute has an ``<attribute>_position`` column with the sort key of the hit that supplied it.
    """
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    positions = {
        name: f"IF({name} IS NOT NULL, {sort_key}, NULL)" for name in attributes
    }
    return hits.groupBy(*keys).agg(
        expr("min(ts) AS session_start_time"),
        expr("max(ts) AS session_end_time"),
        expr("min(step) AS first_step"),
        expr("max(step) AS last_step"),
        expr("count(*) AS num_pages_accessed"),
        *[
            expr(f"min_by({name}, {position}) AS {name}")
            for name, position in positions.items()
        ],
        *[
            expr(f"min({position}) AS {name}_position")
            for name, position in positions.items()
        ],
    )


def partial_session_schema(attributes: Sequence[str] = ATTRIBUTES) -> StructType:
    """Return the table schema for the output of :func:`aggregate_partial_sessions` with hits in file order."""
    return schema(
        **dict.fromkeys(SESSION_KEY, TEXT),
        session_start_time=TIME,
        session_end_time=TIME,
        first_step=INT,
        last_step=INT,
        num_pages_accessed=BIGINT,
        **{name: DOUBLE if name in COORDINATES else TEXT for name in attributes},
        **{f"{name}_position": BIGINT for name in attributes},
    )


def merge_session_parts(
    partial_sessions: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Merge partial sessions built from disjoint sets of hits. Input order does not matter."""
    return partial_sessions.groupBy(*SESSION_KEY).agg(
        expr("min(session_start_time) AS session_start_time"),
        expr("max(session_end_time) AS session_end_time"),
        expr("min(first_step) AS first_step"),
        expr("max(last_step) AS last_step"),
        expr("sum(num_pages_accessed) AS num_pages_accessed"),
        *[expr(f"min_by({name}, {name}_position) AS {name}") for name in attributes],
        *[expr(f"min({name}_position) AS {name}_position") for name in attributes],
    )


def finalize_sessions(
    session_aggregates: DataFrame,
    wrap_at_day: bool = True,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Convert fully merged session aggregates to the session columns, followed by ``extra_columns``.

    Durations are taken modulo one day to match the session table, unless ``wrap_at_day`` is false.
    """
    seconds = seconds_between("session_start_time", "session_end_time")
    duration = seconds % SECONDS_PER_DAY if wrap_at_day else seconds
    return session_aggregates.withColumn("session_duration", duration).selectExpr(
        *SESSION_COLUMNS, *extra_columns
    )


def sessionize(
    hits: DataFrame, order: Sequence[str] = FILE_ORDER, wrap_at_day: bool = True
) -> DataFrame:
    """Aggregate enriched hits to one row per source file, IP address and session id, in a single shuffle.

    ``first_step`` and ``last_step`` are the lowest and highest step, not the earliest and latest. The
    channel and each geo column are the first non-null value in ``order``.
    """
    return finalize_sessions(
        aggregate_partial_sessions(valid_hits(hits), order=order), wrap_at_day
    )


def session_entries(hits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per session with its start time, last step, hit count and ``columns`` from its earliest hit."""
    return (
        valid_hits(hits)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(struct(*TIME_ORDER, *columns)).alias("entry"),
            expr("max(step) AS last_step"),
            expr("count(*) AS num_pages_accessed"),
        )
        .selectExpr(
            *SESSION_KEY,
            "entry.ts AS session_start_time",
            *[f"entry.{name} AS {name}" for name in columns],
            "last_step",
            "num_pages_accessed",
        )
    )
