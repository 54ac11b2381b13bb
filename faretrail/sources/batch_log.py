"""A merge-on-read table that stores updates as appended batches.

Parquet files are immutable, so updating in place means rewriting whole partitions for every batch. Instead, each
batch writes only its own rows, as one segment. Consecutive segments are compacted periodically, which keeps the
segment count low and rewrites each row at most twice.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from faretrail.sources.catalog import Database

SEGMENTS_PER_MERGE = 16


class BatchLog:
    """A log of numbered batches. ``merge`` must give the same result regardless of how rows are grouped or ordered.

    A segment is a partition that covers a range of batches. It becomes visible only once it is committed (sealed),
    and is superseded once a wider segment is committed, so a crash at any point neither loses nor duplicates rows.
    ``sort_by`` enables file skipping for filters on those columns.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        sort_by: tuple[str, ...] = (),
    ):
        schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
        self.table = database.table(
            name, f"{schema_ddl}, segment string", "segment", sort_by
        ).create()
        self.merge = merge

    def next_batch(self) -> int:
        """Return the id after the last committed batch, or 0 if the log is empty."""
        return max((segment.stop for segment in self._segments()), default=0)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch. Batch ids must increase; a repeated or older id is treated as a replay and ignored."""
        if batch_id < self.next_batch():
            return
        for segment_size in (SEGMENTS_PER_MERGE**2, SEGMENTS_PER_MERGE):
            if batch_id and batch_id % segment_size == 0:
                self._compact(range(batch_id - segment_size, batch_id))
                break
        self._write(range(batch_id, batch_id + 1), rows)

    def read(self) -> DataFrame:
        """Return the current merged rows. Consume them before the next append, as compaction may move the data."""
        return self.merge(self._read(self._live()))

    def split(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the unmerged rows of all earlier batches and of ``batch_id``, which must be the latest batch."""
        earlier_segments = [
            segment for segment in self._live() if segment.stop <= batch_id
        ]
        return self._read(earlier_segments), self._read([range(batch_id, batch_id + 1)])

    def _segments(self) -> list[range]:
        return [range(*map(int, label.split("-"))) for label in self.table.seals()]

    def _live(self) -> list[range]:
        live_segments = []
        for segment in sorted(
            self._segments(), key=lambda segment: (segment.start, -segment.stop)
        ):
            if not live_segments or segment.start >= live_segments[-1].stop:
                live_segments.append(segment)
        return live_segments

    def _read(self, segments: list[range]) -> DataFrame:
        partitions = {_get_segment_partition(segment) for segment in segments}
        # Batches are written by other Spark sessions, so their files are not visible here without a refresh.
        if partitions <= self.table.partitions():
            self.table.spark.catalog.refreshTable(self.table.full_name)
        else:
            self.table.refresh()
        return self.table.read(partitions).drop("segment")

    def _write(self, segment: range, rows: DataFrame) -> None:
        if _get_segment_partition(segment) in self.table.partitions():
            self.table.drop_partition(_get_segment_partition(segment))
        self.table.fill_partition(_get_segment_partition(segment), rows)
        self.table.seal(
            _get_segment_partition(segment), f"{segment.start}-{segment.stop}"
        )

    def _compact(self, target: range) -> None:
        if target not in self._segments():
            self._write(
                target,
                self.merge(
                    self._read([seg for seg in self._live() if seg.start in target])
                ),
            )
        for segment in set(self._segments()) - set(self._live()):
            self.table.drop_partition(_get_segment_partition(segment))


def _get_segment_partition(segment: range) -> str:
    """Return a segment's partition value. Values are reused after compaction so empty directories don't accumulate."""
    index = segment.start // len(segment)
    return f"{len(segment)}x{index if len(segment) == SEGMENTS_PER_MERGE**2 else index % SEGMENTS_PER_MERGE}"
