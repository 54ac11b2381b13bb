"""A visit table with one row per IP address and session id, merging sessions that were split at midnight."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from faretrail.functions.clock import seconds_between
from faretrail.operators.visits import VISITOR_KEY
from faretrail.runtime import create_literal_df
from faretrail.sources.batch_log import BatchLog
from faretrail.sources.catalog import Database, collect_distinct_values, null_safe_isin

_VISIT_SCHEMA = """
    session_id string, ip_address string, files bigint, first_file string, channel string,
    visit_start timestamp_ntz, visit_end timestamp_ntz, first_step int, last_step int, pages bigint
"""


class VisitTable:
    """Incrementally merges sessions into the ``visits`` table by source file.

    Each load writes only its own sessions, without reading existing visits. A second table tracks the files in
    each load, which makes merges idempotent and order-independent.
    """

    def __init__(self, database: Database):
        self.visits = BatchLog(database, "visits", _VISIT_SCHEMA, _merge_visits)
        self.loads = database.table(
            "visit_loads", "source_file string, load bigint", "load"
        ).create()

    def merge(
        self, sessions: DataFrame, files: Collection[str] | None = None
    ) -> set[str]:
        """Upsert the sessions of complete files, inserting new visits and extending existing ones. Return the merged files.

        Previously merged files are skipped. Passing ``files`` avoids scanning ``sessions`` to find them.
        """
        load_id = self.visits.next_batch()
        files = (
            collect_distinct_values(sessions, "source_file")
            if files is None
            else set(files)
        )
        files -= collect_distinct_values(
            self.loads.read().filter(col("load") < load_id), "source_file"
        )
        if files:
            # This entry takes effect only once the load's visits are written; a retry overwrites it.
            files_df = create_literal_df(
                sessions.sparkSession, [(name,) for name in files], "source_file string"
            )
            self.loads.fill_partition(load_id, files_df.coalesce(1))
            self.visits.append(
                load_id,
                _sessions_to_visits(
                    sessions.filter(null_safe_isin("source_file", files))
                ),
            )
        return files

    def read(self) -> DataFrame:
        """Return the visits. ``files`` is each visit's session count, and ``channel`` comes from its first file by name."""
        return self.visits.read().select(
            "ip_address",
            "session_id",
            "files",
            "visit_start",
            "visit_end",
            seconds_between("visit_start", "visit_end").alias("visit_seconds"),
            "first_step",
            "last_step",
            "pages",
            "channel",
        )


def _sessions_to_visits(sessions: DataFrame) -> DataFrame:
    return sessions.selectExpr(
        *VISITOR_KEY,
        "1L AS files",
        "source_file AS first_file",
        "channel",
        "session_start_time AS visit_start",
        "session_end_time AS visit_end",
        "first_step",
        "last_step",
        "num_pages_accessed AS pages",
    )


def _merge_visits(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*VISITOR_KEY).agg(
        expr("sum(files) AS files"),
        expr("min(first_file) AS first_file"),
        expr("min_by(channel, struct(first_file)) AS channel"),
        expr("min(visit_start) AS visit_start"),
        expr("max(visit_end) AS visit_end"),
        expr("min(first_step) AS first_step"),
        expr("max(last_step) AS last_step"),
        expr("sum(pages) AS pages"),
    )
