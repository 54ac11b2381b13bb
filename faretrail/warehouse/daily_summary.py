"""An incrementally refreshed summary of warehouse traffic and bookings per local date and channel."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from faretrail.functions.clock import local_date
from faretrail.functions.web import is_booking
from faretrail.runtime import WorkArea, collect_at_most, create_literal_df
from faretrail.settings import DEFAULT_SITE, Site
from faretrail.sources.catalog import MAX_PARTITIONS, collect_distinct_values
from faretrail.warehouse.tables import Warehouse

_TOTALS_SCHEMA = (
    "local_date date, channel string, sessions bigint, bookings bigint, pages bigint"
)


class DailySummary:
    """Maintains the ``daily_summary`` table incrementally, without reading the sessions of unchanged files.

    A second table tracks per-file subtotals and the partition version they were computed from. When a file's
    version changes, it is re-aggregated and only the dates in its old and new rows are overwritten.
    """

    def __init__(self, warehouse: Warehouse, site: Site = DEFAULT_SITE):
        self.warehouse = warehouse
        self.site = site
        database = warehouse.database
        self.table = database.table(
            "daily_summary", _TOTALS_SCHEMA, "local_date"
        ).create()
        self.shares = database.table(
            "daily_summary_by_file",
            f"source_file string, version string, {_TOTALS_SCHEMA}",
        ).create()

    def read(self) -> DataFrame:
        """Return session, booking and page counts per local start date and channel."""
        return self.table.read()

    def refresh(self) -> set[date]:
        """Refresh the summary and return the dates that were overwritten.

        The per-file subtotals are written last, so an interrupted refresh is redone on the next run.
        """
        spark = self.warehouse.spark
        old_subtotals = self.shares.read()
        current = self.warehouse.sessions.attach().refresh().versions()
        processed = dict(
            collect_at_most(
                old_subtotals.select("source_file", "version").distinct(),
                MAX_PARTITIONS,
                "files",
            )
        )
        stale = {
            name: current.get(name)
            for name in {*current, *processed}
            if current.get(name) != processed.get(name)
        }
        if not stale:
            return set()

        versions = create_literal_df(
            spark, stale.items(), "file string, version string"
        )
        is_stale = expr("source_file <=> file")
        # A file with no sessions keeps one row with a null date so that its version is still recorded.
        recomputed = versions.filter("version IS NOT NULL").join(
            self._summarise(stale), is_stale, "left"
        )
        recomputed = recomputed.withColumn("source_file", col("file")).drop("file")
        with WorkArea(spark) as work_area:
            new_subtotals = work_area.materialize(
                old_subtotals.join(versions, is_stale, "left_anti").unionByName(
                    recomputed
                )
            )
            affected = old_subtotals.unionByName(new_subtotals).join(
                versions, is_stale, "left_semi"
            )
            dates = collect_distinct_values(affected, "local_date") - {None}
            if not processed:
                dates |= set(map(date.fromisoformat, self.table.partitions()))
            totals = (
                new_subtotals.filter(col("local_date").isin(list(dates)))
                .groupBy("local_date", "channel")
                .agg(
                    *[
                        expr(f"sum({name}) AS {name}")
                        for name in ("sessions", "bookings", "pages")
                    ]
                )
            )
            self.table.replace_partitions(totals, dates)
            self.shares.replace_all(new_subtotals)
        return dates

    def _summarise(self, files: Collection[str | None]) -> DataFrame:
        return (
            self.warehouse.sessions.read(files)
            .groupBy(
                "source_file",
                local_date("session_start_time", self.site).alias("local_date"),
                "channel",
            )
            .agg(
                expr("count(*) AS sessions"),
                count_if(is_booking(self.site)).alias("bookings"),
                expr("coalesce(sum(num_pages_accessed), 0) AS pages"),
            )
        )
