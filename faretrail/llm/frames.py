"""Shared DataFrame utilities for the corpus operators: Arrow UDFs, scratch tables, skewed joins and tiling."""

import functools
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from importlib import resources
from itertools import pairwise

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    expr,
    getbit,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from faretrail.llm.text import CHUNK_BYTES, chunk_slices
from faretrail.runtime import (
    WorkArea,
    resolve_hadoop_path,
    new_scratch_path,
    session_settings,
)

Batches = Iterator[pa.RecordBatch]

HOT_KEYS = 2048
FILTER_WORDS = 1 << 21

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ITERATIVE_JOB_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark renders the plan after every AQE stage and retains the text for the last 1,000 executions.
    "spark.sql.ui.explainMode": "simple",
}


def normalized_text(column: Column | str = "text") -> Column:
    """Normalize text for the operators, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _add_sources(archive: zipfile.ZipFile, folder, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


@functools.cache
def _ship_library(sc: SparkContext) -> None:
    """Distribute the package source to the executors, which may not have it installed."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        _add_sources(archive, resources.files("faretrail"), "faretrail")
    spark = SparkSession.active()
    filesystem, path = resolve_hadoop_path(
        spark, new_scratch_path(spark, "faretrail") + ".zip"
    )
    stream = filesystem.create(path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(path.toUri().toString())


def _prepare_python_tasks(spark: SparkSession) -> None:
    """Ship the library and cap the Arrow batch size, unless the session already sets a limit.

    Each batch is copied several times off-heap, and by default one batch may hold a task's entire input.
    """
    _ship_library(spark.sparkContext)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(4 * CHUNK_BYTES))


def _release_memory() -> None:
    """Return unused memory to the OS. Arrow and NumPy retain freed memory, and workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, shipping the library first and releasing memory after each task."""
    _prepare_python_tasks(rows.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from function(batches)
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def text_udf(
    function: Callable[..., pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    beside: Sequence[str] = (),
) -> Column:
    """Apply ``function`` as an Arrow UDF to chunks of whole, non-null texts and the extra columns in ``beside``."""
    _prepare_python_tasks(SparkSession.active())

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(columns[0], chunk_bytes)
        results = pa.concat_arrays(
            [function(*(column[chunk] for column in columns)) for chunk in chunks]
        )
        _release_memory()
        return results

    return arrow_udf(apply_in_chunks, return_type)(normalized_text(), *beside)


def text_chunks(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks with about ``chunk_bytes`` in the ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], chunk_bytes)
    )


def _collect_garbage(spark: SparkSession) -> None:
    """Request a JVM garbage collection on each executor. This is a no-op in local mode.

    A JVM with spare heap holds on to memory from earlier steps, including native buffers, so executor memory
    would otherwise keep growing across operators.
    """
    if num_executors := spark._jsc.sc().getExecutorMemoryStatus().size() - 1:
        spark.range(num_executors, numPartitions=num_executors).selectExpr(
            "reflect('java.lang.System', 'gc')"
        ).collect()


def _trim_native_heap(spark: SparkSession) -> None:
    """Ask the driver JVM to return freed native memory to the OS, if it supports the command.

    Compiling code for many plans leaves a lot of freed memory in the C allocator, which counts against the
    container's memory limit.
    """
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # The MBean server's implementation class is inaccessible from Py4J, so look up the method on its interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[WorkArea]:
    """Provide scratch tables for a multi-step job. A step's shuffle files are deleted once its table is written."""
    with session_settings(spark, _ITERATIVE_JOB_CONF), WorkArea(spark) as work_area:
        yield work_area
    _collect_garbage(spark)
    _trim_native_heap(spark)


def skew_aware_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    output_col: str,
    heat: str,
    spread_by: str,
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` (null-safe), adding the matching row, or null, as the struct ``output_col``.

    ``lookup_df`` must be materialized and have one row per key. ``heat`` is a SQL expression on it giving each
    key's frequency in ``rows``. To avoid skew, the ``HOT_KEYS`` most frequent entries are broadcast, and the rows
    they match are salted with ``spread_by`` in the join that resolves the remaining keys.
    """
    hot_key, hot_entry, lookup_key, lookup_entry = (
        unique_column_name(rows, name)
        for name in ("hot_key", "hot_entry", "any_key", "any_entry")
    )
    entry = struct(*lookup_df.drop(key).columns)
    hot_df = (
        lookup_df.orderBy(expr(heat).desc(), key)
        .limit(HOT_KEYS)
        .select(key, entry)
        .toDF(hot_key, hot_entry)
    )
    salted_key = when(col(hot_entry).isNull(), xxhash64(key)).otherwise(
        xxhash64(key, spread_by)
    )
    join_condition = (salted_key == xxhash64(lookup_key)) & col(key).eqNullSafe(
        col(lookup_key)
    )
    return (
        rows.join(broadcast(hot_df), col(key).eqNullSafe(col(hot_key)), "left")
        .join(
            lookup_df.select(key, entry).toDF(lookup_key, lookup_entry),
            join_condition,
            "left",
        )
        .withColumn(output_col, coalesce(hot_entry, lookup_entry))
        .drop(hot_key, hot_entry, lookup_key, lookup_entry)
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose integer ``key`` may be in ``keys`` and the rest.

    ``keys`` must be materialized. It is broadcast as a Bloom filter with 32 bits per key, capped at ``FILTER_WORDS``
    longs. False positives increase as the filter fills, so follow up with an exact join.
    """
    num_words = min(keys.count() // 2 + 1, FILTER_WORDS)
    key_hash = xxhash64(col(key).cast("long"))
    word_index = pmod(shiftright(key_hash, 6), num_words)
    bit_index = pmod(key_hash, 64).cast("int")
    word_col = unique_column_name(rows, "filter_word")
    bits_col = unique_column_name(rows, "filter_bits")
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
    filter_df = broadcast(
        keys.groupBy(word_index.alias(word_col)).agg(bits.alias(bits_col))
    )
    is_set = (word_index == col(word_col)) & (getbit(bits_col, bit_index) == 1)
    return rows.join(filter_df, is_set, "left_semi"), rows.join(
        filter_df, is_set, "left_anti"
    )


def with_tiles(
    rows: DataFrame,
    group_col: str,
    weight: Column,
    block_weight: int,
    work_area: WorkArea,
) -> DataFrame:
    """Replicate rows into tiles so that every visitor-host pair in a group shares exactly one ``tile``.

    ``rows`` needs an ``id`` and a boolean ``visitor`` column, which is false for hosts. Both sides are split into
    blocks of about ``block_weight``, and a tile pairs one block from each, so tiles stay small regardless of group
    size. Groups missing either side are dropped.
    """
    block_counts_df = work_area.materialize(
        rows.groupBy(group_col)
        .agg(
            ceil(F.sum(when(col("visitor"), weight)) / block_weight).alias("visitors"),
            ceil(F.sum(when(~col("visitor"), weight)) / block_weight).alias("hosts"),
            count("*").alias("members"),
        )
        .filter("visitors > 0 AND hosts > 0")
    )
    return (
        skew_aware_lookup(
            rows, block_counts_df, group_col, "blocks", heat="members", spread_by="id"
        )
        .withColumn(
            "own",
            expr("pmod(xxhash64(id), IF(visitor, blocks.visitors, blocks.hosts))"),
        )
        .withColumn(
            "other",
            expr(
                "explode(sequence(0L, IF(visitor, blocks.hosts, blocks.visitors) - 1))"
            ),
        )
        .withColumn(
            "tile",
            expr(
                f"xxhash64({group_col}, IF(visitor, own, other), IF(visitor, other, own))"
            ),
        )
        .drop("blocks", "own", "other")
    )


def map_tiles(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to batches of complete tiles, passing each batch and one slice per tile.

    Most tiles have only two or three rows, so one call per group, as in ``applyInArrow``, is too expensive.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch in _align_batches_to_tiles(batches):
            tiles = batch["tile"].to_numpy()
            boundaries = [
                0,
                *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(),
                len(tiles),
            ]
            yield function(batch, [slice(*pair) for pair in pairwise(boundaries)])

    return map_batches(
        rows.repartition("tile").sortWithinPartitions("tile"), process_partition, schema
    )


def _align_batches_to_tiles(batches: Iterable[pa.RecordBatch]) -> Batches:
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield batch[:last_tile_start]
        remainder = batch[last_tile_start:]
    if remainder is not None:
        yield remainder
