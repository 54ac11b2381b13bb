"""Streaming sources and the base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from faretrail.runtime import WorkArea, escape_glob_path, session_settings
from faretrail.schemas import ACCESS_HITS
from faretrail.settings import DEFAULT_SITE, Site
from faretrail.sources.catalog import Database, Table


def read_file_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    files_per_batch: int | None,
    **options,
) -> DataFrame:
    """Stream the files that arrive in ``folder``, regardless of their modification time."""
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return spark.readStream.load(
        escape_glob_path(folder), file_format, schema, maxFileAge="36500d", **options
    )


def read_hit_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream hits from the Parquet files that arrive in ``folder``."""
    return read_file_stream(spark, folder, "parquet", ACCESS_HITS, files_per_batch)


def read_table_stream(table: Table, files_per_batch: int | None = None) -> DataFrame:
    """Stream the rows written to a table. The stream does not identify the rows they overwrite."""
    # Put the partition column last: a stream opened on an empty table binds later batches' columns by position.
    schema = StructType(
        sorted(table.schema, key=lambda column: column.name == table.partition_by)
    )
    return read_file_stream(
        table.spark,
        table.attach().location,
        "parquet",
        schema,
        files_per_batch,
        ignoreMissingFiles=True,
    )


class StreamJob(ABC):
    """Base class for streaming jobs that apply micro-batches to tables in a single database.

    After a crash, Spark replays the last batch with the same id, so :meth:`apply` must be idempotent.
    The checkpoint is stored alongside the tables because neither is valid without the other.
    """

    name: str
    output_mode = "append"
    # Whether :meth:`apply` reads a batch more than once, in which case the batch is materialized first.
    rereads_batches = False
    # State store configuration. The query copies it from the Spark session at startup.
    state_settings: Mapping[str, str] = {}

    def __init__(self, database: Database, site: Site = DEFAULT_SITE):
        self.database = database
        self.site = site

    @property
    def checkpoint(self) -> str:
        return f"{self.database.location}/_checkpoints/{self.name}"

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming part of the plan. Implementations should select only the columns they need."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` (e.g. ``"5 minutes"``) or, if unset, until caught up."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with session_settings(stream.sparkSession, self.state_settings):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with WorkArea(self.database.spark) as work_area:
            self.apply(
                work_area.materialize(batch) if self.rereads_batches else batch,
                batch_id,
            )
