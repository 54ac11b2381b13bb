"""Runtime utilities used by every job: Spark session setup, shared scratch storage and bounded collects."""

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Even with the UI off, Spark renders the plan again after every adaptive stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Sketch aggregates have a few hundred groups; above this threshold Spark falls back to sorting their whole input.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Jobs repeat the same plans for every file, batch or iteration; this lets them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for this library. Any other classic (non-Connect) session gives the same results."""
    builder = SparkSession.builder.appName("faretrail").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(*steps: Callable[[], T], max_workers: int = 4) -> list[T]:
    """Run independent steps as concurrent Spark jobs, in the caller's job group, and return their results."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(SparkSession.active())(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python worker to scan."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect configuration or metadata rows, raising rather than truncating if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}, found more")
    return collected


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which every executor can reach and which outlives them.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="faretrail-"))
    return sc.getCheckpointDir()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and the fully qualified Path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return filesystem, filesystem.makeQualified(hadoop_path)


def escape_glob_path(path: str) -> str:
    """Escape the glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


_RUN_ID = uuid.uuid4().hex


@functools.cache
def _create_run_dir(parent_dir: str) -> str:
    """Create this run's directory under ``parent_dir``; it is deleted when the application exits."""
    filesystem, path = resolve_hadoop_path(
        SparkSession.active(), f"{parent_dir}/faretrail-{_RUN_ID}"
    )
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return path.toString()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory that is cleaned up when the application exits."""
    return f"{_create_run_dir(get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def _write_and_read(
    spark: SparkSession, rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(path))


def materialize(
    rows: DataFrame, output: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to the new directory ``output`` (a scratch path by default) and read them back.

    This truncates the lineage in a way that survives executor loss. The result also has accurate size statistics,
    so Spark broadcasts it in a join only if it really is small. ``compression`` overrides the session's Parquet codec.
    """
    spark = rows.sparkSession
    return _write_and_read(
        spark, rows, output or new_scratch_path(spark, "rows"), compression
    )


class WorkArea:
    """Scratch directory for the intermediate results of one job step, deleted when the step ends.

    Iterative and streaming jobs use it instead of :func:`materialize` to keep scratch storage bounded.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_scratch_path(spark, "work")

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` like :func:`materialize`; the result is readable until the work area is closed."""
        return _write_and_read(self._spark, rows, f"{self._path}/{uuid.uuid4().hex}")

    def close(self) -> None:
        """Delete this work area's directory."""
        filesystem, path = resolve_hadoop_path(self._spark, self._path)
        filesystem.delete(path, True)

    def __enter__(self) -> "WorkArea":
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()
