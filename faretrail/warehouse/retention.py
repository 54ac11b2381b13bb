"""Enforce a retention period by deleting expired sessions and their IP addresses while keeping daily funnel counts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from faretrail.functions.clock import local_date
from faretrail.runtime import create_literal_df
from faretrail.settings import DEFAULT_SITE, Site
from faretrail.sources.catalog import collect_distinct_values, null_safe_isin
from faretrail.warehouse.tables import Warehouse

_GROUP_KEYS = ("local_date", "channel", "last_step")
_HISTORY_SCHEMA = "local_date date, channel string, last_step int, sessions bigint, pages bigint, version string"


class Retention:
    """Aggregates expired sessions into the ``session_history`` table and deletes them from the warehouse.

    Counts are written first, tagged with their source partition's version, and take effect only once that
    version no longer exists. Wherever a run is interrupted, each session is thus either still stored or counted.
    The ledger is not modified, so expired files are not reloaded.
    """

    def __init__(self, warehouse: Warehouse, site: Site = DEFAULT_SITE):
        self.sessions = warehouse.sessions.attach()
        self.local_date = local_date("session_start_time", site)
        self.counts = warehouse.database.table(
            "session_history", _HISTORY_SCHEMA, "version"
        ).create()
        self.survivors = warehouse.database.table(
            "sessions_staying", self.sessions.schema
        ).create()

    def expire(self, retention_days: int) -> set[str | None]:
        """Retain only the ``retention_days`` local dates ending at the latest stored date. Return the affected files."""
        if retention_days < 1:
            raise ValueError("at least one day must be kept")
        self._finish_stopped_run()
        stored = self.sessions.read()
        latest_date = stored.agg(F.max(self.local_date)).first()[0]
        is_expired = (
            self.local_date
            <= lit(latest_date and latest_date - timedelta(retention_days))
        ).eqNullSafe(True)
        files = collect_distinct_values(stored.filter(is_expired), "source_file")
        if files:
            affected = self.sessions.read(files)
            versions = self.sessions.versions()
            versions = create_literal_df(
                stored.sparkSession, versions.items(), "file string, version string"
            )
            counts = self._count(affected.filter(is_expired), "source_file").join(
                versions, expr("source_file <=> file")
            )
            self.counts.replace_partitions(counts)
            self.survivors.replace_all(affected.filter(~is_expired))
            self._publish_survivors(files)
        return files

    def history(self) -> DataFrame:
        """Return session and page counts for expired sessions per local start date, channel and last step."""
        return (
            self.counts.read()
            .filter(~null_safe_isin("version", self.sessions.versions().values()))
            .groupBy(*_GROUP_KEYS)
            .agg(expr("sum(sessions) AS sessions"), expr("sum(pages) AS pages"))
        )

    def funnel_counts(self) -> DataFrame:
        """Union :meth:`history` with the same counts for stored sessions, setting ``tier`` to ``history`` or ``live``."""
        live = self._count(self.sessions.read()).selectExpr("'live' AS tier", "*")
        return self.history().selectExpr("'history' AS tier", "*").union(live)

    def _count(self, sessions: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            sessions.withColumn("local_date", self.local_date)
            .groupBy(*_GROUP_KEYS, *extra_keys)
            .agg(
                expr("count(*) AS sessions"),
                expr("coalesce(sum(num_pages_accessed), 0) AS pages"),
            )
        )

    def _finish_stopped_run(self) -> None:
        """Restore missing partitions from staging, since an interrupted overwrite can leave neither old nor new rows."""
        if staged_files := collect_distinct_values(
            self.survivors.read(), "source_file"
        ):
            self._publish_survivors(staged_files - self.sessions.versions().keys())

    def _publish_survivors(self, files: set[str | None]) -> None:
        self.sessions.replace_partitions(
            self.survivors.read().filter(null_safe_isin("source_file", files)), files
        )
        self.survivors.replace_all(
            create_literal_df(self.sessions.spark, [], self.sessions.schema)
        )
