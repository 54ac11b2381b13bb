"""Live reports built on streaming aggregations. State holds one row per period rather than one per hit."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window

from faretrail.functions.clock import hour_start, local_time
from faretrail.settings import DEFAULT_SITE, Site
from faretrail.sources.catalog import Database, collect_distinct_values
from faretrail.streaming.job import StreamJob


class LiveReport(StreamJob):
    """Upserts each micro-batch's updated rows into a table partitioned by the month of the first key column."""

    output_mode = "update"
    rereads_batches = True
    # Batches are partially aggregated before the shuffle, so more state partitions would only add empty files.
    state_settings = {"spark.sql.shuffle.partitions": "2"}
    schema: str
    keys: tuple[str, ...]

    def __init__(self, database: Database, site: Site = DEFAULT_SITE):
        super().__init__(database, site)
        self.table = database.table(
            self.name, f"{self.schema}, month string", "month"
        ).create()

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation for this report."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return self.aggregate(stream).withColumn(
            "month", expr(f"left(string({self.keys[0]}), 7)")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def upsert(existing: DataFrame) -> DataFrame:
            return existing.join(batch, list(self.keys), "left_anti").unionByName(batch)

        self.table.rewrite(batch_id, collect_distinct_values(batch, "month"), upsert)

    def read(self) -> DataFrame:
        """Return the report as of the latest micro-batch."""
        return self.table.read().drop("month")


class HourlyTraffic(LiveReport):
    """Aggregates enriched hits into requests, funnel hits, confirmations and bytes per local hour and channel."""

    name = "hourly_traffic"
    schema = """
        local_hour timestamp_ntz, channel string,
        hits bigint, funnel_hits bigint, confirmations bigint, bytes_sent bigint
    """
    keys = ("local_hour", "channel")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter("ts IS NOT NULL")
            .withColumn("clock", local_time("ts", self.site))
            .groupBy(hour_start("clock").alias("local_hour"), "channel")
            .agg(
                expr("count(*) AS hits"),
                expr("count_if(step > 0) AS funnel_hits"),
                expr(f"count_if(step = {self.site.booking_step:d}) AS confirmations"),
                expr("coalesce(sum(response_size_bytes), 0) AS bytes_sent"),
            )
        )


class ErrorAlerts(LiveReport):
    """Counts 5xx hits over a one-hour sliding window. ``open_alerts`` holds the windows that meet the thresholds."""

    name = "error_windows"
    schema = (
        "window_start timestamp_ntz, hits bigint, server_errors bigint, alert boolean"
    )
    keys = ("window_start",)

    def __init__(
        self, database: Database, min_hits: int = 20, min_error_percent: int = 10
    ):
        super().__init__(database)
        self.is_alert = f"hits >= {min_hits:d} AND 100 * server_errors >= {min_error_percent:d} * hits"
        self.alerts = database.table("open_alerts", self.schema).create()

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return (
            stream.groupBy(window("ts", "60 minutes", "15 minutes"))
            .agg(
                expr("count(*) AS hits"),
                expr("count_if(response_code BETWEEN 500 AND 599) AS server_errors"),
            )
            .selectExpr(
                "window.start AS window_start",
                "hits",
                "server_errors",
                f"{self.is_alert} AS alert",
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        self.alerts.replace_all(self.read().filter("alert"))
