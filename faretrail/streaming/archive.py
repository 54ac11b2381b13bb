"""A streaming archive that deduplicates hits, regardless of how late a duplicate arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from faretrail.operators.dedupe import deduplicate_by_key, flag_candidate_duplicates
from faretrail.runtime import WorkArea
from faretrail.schemas import ACCESS_HITS
from faretrail.sources.catalog import Database
from faretrail.streaming.job import StreamJob


class HitArchive(StreamJob):
    """Archives the first occurrence of each ``hit_id``; within a batch, that is the row with the lowest ``row_ord``.

    ``dropDuplicates`` would keep an arbitrary row. Instead, the state store only counts occurrences per id, and
    an id is new if and only if all occurrences so far are in the current batch. The state grows with the number
    of ids, so it is kept in RocksDB rather than on the heap. ``num_state_stores`` is fixed by the first run and
    defaults to the number of shuffle partitions.

    Only candidate duplicates are shuffled; all other hits are written directly to the table.
    """

    name = "hit_archive"
    output_mode = "update"
    rereads_batches = True
    state_settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(self, database: Database, num_state_stores: int | None = None):
        super().__init__(database)
        if num_state_stores:
            self.state_settings = {
                **self.state_settings,
                "spark.sql.shuffle.partitions": str(num_state_stores),
            }
        self.table = database.table(
            self.name, f"{ACCESS_HITS.toDDL()}, batch_id bigint", "batch_id"
        ).create()

    def transform(self, stream: DataFrame) -> DataFrame:
        counts = (
            stream.filter("hit_id IS NOT NULL")
            .groupBy("hit_id")
            .agg(expr("count(*) AS copies"))
        )
        return stream.unionByName(counts, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dup_counts = batch_df.filter("copies > 1").select("hit_id", "copies")
        hits = flag_candidate_duplicates(
            batch_df.filter("copies IS NULL").drop("copies"), ["hit_id"], dup_counts
        )
        is_candidate = expr("_suspect AND hit_id IS NOT NULL")
        candidates = hits.filter(is_candidate).drop("_suspect")
        unique_hits = hits.filter(~is_candidate).drop("_suspect")
        with WorkArea(self.database.spark) as work_area:
            deduped = deduplicate_by_key(
                work_area.materialize(candidates), ["hit_id"], "row_ord"
            )
            seen_before = expr("hit_id = counted_id AND copies < counted")
            new_hits = deduped.join(
                dup_counts.toDF("counted_id", "counted"), seen_before, "left_anti"
            ).drop("copies")
            self.table.fill_partition(batch_id, unique_hits.unionByName(new_hits))

    def read(self) -> DataFrame:
        """Return the archived hits with all their original columns."""
        return self.table.read().drop("batch_id")
