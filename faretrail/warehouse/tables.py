"""The three warehouse tables: sessions, the load ledger and funnel steps."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail import schemas
from faretrail.runtime import create_literal_df
from faretrail.settings import FUNNEL_STEPS
from faretrail.sources.catalog import Database, Table


class SessionTable(Table):
    """The session table, with a high-water mark of allocated ids stored alongside it."""

    def reserve_ids(self, count: int) -> int:
        """Reserve ``count`` new ids and return the first. Ids are reserved before use, so a crash only leaves a gap."""
        first_id = self._highest_id() + 1
        self._raise_mark(first_id + count - 1)
        return first_id

    def append(self, df: DataFrame) -> None:
        """Append rows that already have ids, advancing the high-water mark if needed."""
        self._raise_mark(max(self._highest_id(), _get_max_id(df)))
        super().append(df)

    def _highest_id(self) -> int:
        marker_ids = [
            int(marker.getName())
            for marker in self._marks(self.database.location, f"_ids_{self.name}/*")
        ]
        return max(marker_ids) if marker_ids else _get_max_id(self.read())

    def _raise_mark(self, max_id: int) -> None:
        self._mark(f"{self.database.location}/_ids_{self.name}/{max_id}")


def _get_max_id(sessions: DataFrame) -> int:
    return sessions.agg(F.max("id")).first()[0] or 0


class Warehouse:
    """The warehouse tables stored under one root folder.

    The session and ledger tables are both partitioned by file, so reloading a file overwrites only its own
    rows. Each file covers about one day and is sorted by last step and start time, which enables data
    skipping for filters on either column.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.database = Database(spark, location)
        self.sessions = SessionTable(
            self.database,
            "sessions",
            schemas.STORED_SESSIONS,
            "source_file",
            ("last_step", "session_start_time"),
        )
        self.ledger = self.database.table(
            "load_ledger", schemas.LOAD_LEDGER, "loaded_file"
        )
        self.steps = self.database.table("funnel_steps", schemas.FUNNEL_STEPS)
        self.tables = (self.ledger, self.steps, self.sessions)

    def set_up(self, steps: Iterable[tuple[int, str]] = FUNNEL_STEPS) -> dict[str, int]:
        """Create missing tables and seed missing steps, preserving existing rows. Return inserted row counts per table."""
        for table in self.tables:
            table.create()
        seed_steps = create_literal_df(self.spark, steps, self.steps.schema)
        missing_steps = seed_steps.join(
            self.steps.read(), "step_number", "left_anti"
        ).collect()
        if missing_steps:
            self.steps.append(
                create_literal_df(
                    self.spark, missing_steps, self.steps.schema
                ).coalesce(1)
            )
        return {
            table.name: len(missing_steps) if table is self.steps else 0
            for table in self.tables
        }

    def drop(self) -> dict[str, int | None]:
        """Drop only the ledger, step and session tables, regardless of which Spark session created them.

        Returns each table's row count, or ``None`` if it did not exist. If a folder with one of these names is not
        a table managed by this library, nothing is dropped.
        """
        for table in self.tables:
            table.require_own()
        return {table.name: table.drop() for table in self.tables}

    def record_loads(self, files: Iterable[str], loaded_at: datetime) -> None:
        """Upsert one ledger entry per file with the given load time."""
        entries = [(name, loaded_at) for name in files]
        self.ledger.replace_partitions(
            create_literal_df(self.spark, entries, self.ledger.schema)
        )

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement that can reference ``sessions``, ``load_ledger`` and ``funnel_steps``."""
        for table in self.tables:
            table.attach()
        # Spark has no size statistics for a partitioned table, and needs them to broadcast the ledger.
        self.spark.sql(
            f"ANALYZE TABLE {self.ledger.full_name} COMPUTE STATISTICS NOSCAN"
        )
        return self.database.sql(statement)
