"""The daily bookings report, updated incrementally as sessions are loaded into the warehouse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, lit

from faretrail.analytics.reports import bookings_per_day
from faretrail.runtime import create_literal_df
from faretrail.settings import DEFAULT_SITE, Site
from faretrail.sources.batch_log import BatchLog
from faretrail.sources.catalog import collect_distinct_values, null_safe_isin
from faretrail.streaming.job import StreamJob, read_table_stream
from faretrail.warehouse.tables import Warehouse

_REPORT_SCHEMA = "booking_date date, channel string, count bigint"
_FILE_COUNTS_SCHEMA = f"source_file string, batch bigint, {_REPORT_SCHEMA}"


class BookingsPerDay(StreamJob):
    """Maintains a warehouse's ``bookings_per_day`` table.

    A resumed or repeated load overwrites a file's sessions, but the stream sees only the new rows. Summing them
    would double-count bookings, so counts are stored per source file and recomputed for each file in a batch.
    Files whose sessions have all expired are removed from the report by the next batch.
    """

    name = "bookings_per_day"

    def __init__(self, warehouse: Warehouse, site: Site = DEFAULT_SITE):
        super().__init__(warehouse.database, site)
        self.warehouse = warehouse
        self.counts = BatchLog(
            self.database, "bookings_by_file", _FILE_COUNTS_SCHEMA, _get_latest_counts
        )
        self.table = self.database.table(
            self.name, f"{_REPORT_SCHEMA}, month string", "month"
        ).create()

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream new rows from the session table and the ledger, which also records loads that produced no sessions."""
        sessions = read_table_stream(self.warehouse.sessions, files_per_batch)
        ledger = read_table_stream(self.warehouse.ledger, files_per_batch)
        return sessions.unionByName(
            ledger.selectExpr("loaded_file AS source_file"), allowMissingColumns=True
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("source_file")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.database.spark
        source_files = collect_distinct_values(batch_df, "source_file")
        sessions = self.warehouse.sessions.refresh()
        file_counts = bookings_per_day(
            sessions.read(source_files), self.site, "source_file"
        )
        # A marker row with a null date supersedes each file's old counts, even if the file has no bookings left.
        markers = create_literal_df(
            spark, [(name,) for name in source_files], "source_file string"
        ).coalesce(1)
        file_counts = file_counts.unionByName(markers, allowMissingColumns=True)
        self.counts.append(batch_id, file_counts.withColumn("batch", lit(batch_id)))

        report = (
            self.counts.read()
            .filter(
                isnotnull("count") & null_safe_isin("source_file", sessions.versions())
            )
            .groupBy("booking_date", "channel")
            .agg(expr("sum(count) AS count"))
            .withColumn("month", expr("left(string(booking_date), 7)"))
        )
        # Symmetric difference of the new and published reports: unchanged rows occur twice, changed rows once.
        changed = (
            report.union(self.table.read())
            .groupBy(*report.columns)
            .agg(count("*").alias("n"))
            .filter("n = 1")
        )
        changed_months = collect_distinct_values(changed, "month")
        self.table.replace_partitions(
            report.filter(null_safe_isin("month", changed_months)), changed_months
        )

    def read(self) -> DataFrame:
        """Return the report as of the latest batch."""
        return self.table.read().drop("month")


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    latest_batch_id = F.max("batch").over(Window.partitionBy("source_file"))
    return (
        counts.withColumn("newest", latest_batch_id)
        .filter("batch = newest")
        .drop("newest")
    )
