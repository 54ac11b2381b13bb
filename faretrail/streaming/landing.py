"""Watch the landing folder and load each new daily file exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index

from faretrail.sources.catalog import collect_distinct_values
from faretrail.streaming.job import StreamJob, read_file_stream
from faretrail.warehouse.loading import Loader, LoadReport

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class FolderWatcher(StreamJob):
    """Runs a loader on the new files in its landing folder. Files must be delivered atomically.

    The stream carries file names rather than contents, because each file is parsed with its own header and
    files already in the ledger should not be read at all. The ledger also makes batch replays idempotent.
    ``on_load`` is called with the load report of every batch.
    """

    name = "landing_folder"

    def __init__(
        self,
        loader: Loader,
        on_load: Callable[[LoadReport], None] = lambda report: None,
    ):
        super().__init__(loader.warehouse.database, loader.site)
        self.loader = loader
        self.on_load = on_load

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of the files in the loader's folder.

        Recursive lookup disables Spark's partition discovery. Files in subfolders are never loaded.
        """
        spark = self.database.spark
        folder = self.loader.folder
        return read_file_stream(
            spark,
            folder,
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            files_per_batch,
            recursiveFileLookup=True,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(substring_index("path", "/", -1).alias("file_name"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.on_load(
            self.loader.load_pending(only=collect_distinct_values(batch, "file_name"))
        )
