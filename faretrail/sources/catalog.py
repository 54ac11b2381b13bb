"""Parquet tables in the Spark catalog, identified by their storage location.

All changes go through Spark table statements and apply only to tables that this module created: an
unrecognized directory is rejected, never registered. Parquet has no transactions, so a table must have
only one writer at a time.
"""

import hashlib
from collections.abc import Callable, Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import StructType

from faretrail.runtime import collect_at_most, resolve_hadoop_path, escape_glob_path

MAX_PARTITIONS = 100_000
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_distinct_values(df: DataFrame, column: str) -> set:
    """Collect the distinct values of a partition column, such as a file name or a date."""
    return {
        row[0]
        for row in collect_at_most(
            df.select(column).distinct(), MAX_PARTITIONS, f"values of {column}"
        )
    }


def null_safe_isin(column: str, values: Collection) -> Column:
    """Build an ``isin`` predicate that also matches nulls when ``values`` contains ``None``."""
    in_values = col(column).isin([value for value in values if value is not None])
    return in_values | isnull(column) if None in values else in_values


class Database:
    """The tables under one directory. The catalog name is derived from the location, so it is the same in every run."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = resolve_hadoop_path(spark, location)[1].toString()
        self.name = (
            f"faretrail_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )

    def create(self) -> None:
        """Create the directory and its catalog entry if missing; raise if the location is not a usable directory."""
        filesystem, path = resolve_hadoop_path(self.spark, self.location)
        if filesystem.isFile(path) or not filesystem.mkdirs(path):
            raise NotADirectoryError(f"cannot keep tables in {self.location}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION :folder",
            {"folder": self.location},
        )

    def table(
        self,
        name: str,
        schema: StructType | str,
        partition_by: str | None = None,
        sort_by: tuple[str, ...] = (),
    ) -> "Table":
        """Return a handle to a table in this database without creating the table."""
        table_schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        return Table(self, name, table_schema, partition_by, sort_by)

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement, resolving unqualified table names against this database."""
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.name)
        try:
            return self.spark.sql(statement)
        finally:
            catalog.setCurrentDatabase(previous_database)


@dataclass(frozen=True)
class Table:
    """A table with an explicit schema, optionally partitioned by one column and sorted within each partition."""

    database: Database
    name: str
    schema: StructType
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def spark(self) -> SparkSession:
        return self.database.spark

    @property
    def full_name(self) -> str:
        return f"{self.database.name}.{self.name}"

    @property
    def location(self) -> str:
        return f"{self.database.location}/{self.name}"

    def exists(self) -> bool:
        """Return whether the table is in the catalog, or was written by an earlier session and not dropped."""
        return self._is_registered() or (
            self._has_path(self.location) and not self._is_dropped()
        )

    def create(self) -> "Table":
        """Create the table if it does not exist. A table from an earlier session is registered with its data intact."""
        if self._is_registered():
            return self
        self.require_own()
        self.database.create()
        if self._events() % 2 == 0:
            self._record_event()
        # Inserts ignore this option when it is set on the writer. Without it, an overwrite truncates every partition.
        statement = self._definition(self.full_name, overwrite_mode="dynamic")
        if self._has_path(self.location):
            self.spark.sql(f"{statement} LOCATION :folder", {"folder": self.location})
            return self.refresh()
        self.spark.sql(statement)
        return self

    def require_own(self) -> None:
        """Raise if the table directory exists without the ownership marker file that this module writes next to it."""
        if self._has_path(self.location) and not self._events():
            raise FileExistsError(
                f"{self.location} exists, but is not a table that faretrail made"
            )

    def refresh(self) -> "Table":
        """Recover partitions and refresh cached metadata to pick up writes from other sessions."""
        if self.partition_by:
            self.spark.catalog.recoverPartitions(self.full_name)
        self.spark.catalog.refreshTable(self.full_name)
        return self

    def attach(self) -> "Table":
        """Register an existing table in this session's catalog; raise if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.location}")
        return self.create()

    def drop(self) -> int | None:
        """Drop the table and its data. Return the number of rows deleted, or ``None`` if the table does not exist.

        The catalog deletes data only for managed tables. A table from an earlier session is external, so it is
        overwritten with no rows and its empty directory is marked as dropped.
        """
        if not self.exists():
            return None
        row_count = self.read().count()
        self.spark.sql(f"DROP TABLE {self.full_name}")
        if self._has_path(self.location):
            temp_table_name = f"{self.full_name}_emptied"
            statement = self._definition(
                f"IF NOT EXISTS {temp_table_name}", overwrite_mode="static"
            )
            self.spark.sql(f"{statement} LOCATION :folder", {"folder": self.location})
            self.spark.sql(
                f"INSERT OVERWRITE {temp_table_name} {_build_empty_select(len(self.schema))}"
            )
            self.spark.sql(f"DROP TABLE {temp_table_name}")
        self._record_event()
        return row_count

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self.spark.table(self.attach().full_name).selectExpr(*self.schema.names)
        return (
            df
            if partitions is None
            else df.filter(null_safe_isin(self.partition_by, partitions))
        )

    def partitions(self) -> set[str | None]:
        """Return the partition values registered in the catalog, as strings. No data is read."""
        rows = collect_at_most(
            self.spark.sql(f"SHOW PARTITIONS {self.full_name}"),
            MAX_PARTITIONS,
            "partitions",
        )
        return {_parse_partition_value(row[0]) for row in rows}

    def versions(self) -> dict[str | None, str]:
        """Map each partition with data files to a fingerprint that changes whenever the files do. No data is read."""
        files = self.spark.read.load(
            escape_glob_path(self.attach().location),
            "binaryFile",
            recursiveFileLookup=True,
        )
        fingerprints = (
            files.selectExpr("slice(split(path, '/'), -2, 2) AS names")
            .groupBy(col("names")[0])
            .agg(expr("hex(bit_xor(xxhash64(names)))"))
        )
        versions = collect_at_most(fingerprints, MAX_PARTITIONS, "partitions")
        return {
            _parse_partition_value(dir_name): version for dir_name, version in versions
        }

    def seal(self, value: str, label: str) -> None:
        """Write a commit marker for partition ``value``; an overwrite removes it. Neither argument is escaped."""
        self.spark.sql(
            f"ALTER TABLE {self.full_name} ADD IF NOT EXISTS PARTITION ({self.partition_by} = '{value}')"
        )
        self._mark(f"{self.location}/{self.partition_by}={value}/_sealed_{label}")

    def seals(self) -> set[str]:
        """Return the labels of all partition commit markers."""
        return {
            marker.getName().removeprefix("_sealed_")
            for marker in self._marks(self.location, "*/_sealed_*")
        }

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._laid_out(df).write.insertInto(self.full_name)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        if self.partition_by:
            self.replace_partitions(df, self.partitions())
        else:
            self._laid_out(df).write.insertInto(self.full_name, overwrite=True)

    def replace_partitions(self, df: DataFrame, partitions: Collection = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate the rest of ``partitions``.

        The operation is idempotent and never modifies other partitions.
        """
        stale_partitions = (
            set(map(_to_optional_str, partitions)) & self.partitions()
            if partitions
            else set()
        )
        if stale_partitions:
            stale_partitions -= set(
                map(_to_optional_str, collect_distinct_values(df, self.partition_by))
            )
        self._laid_out(df).write.insertInto(self.full_name, overwrite=True)
        for value in stale_partitions:
            self._empty_partition(value)

    def fill_partition(self, value, df: DataFrame) -> None:
        """Write ``df`` as partition ``value`` without a shuffle. The operation is idempotent."""
        partition = lit(value).cast(self.schema[self.partition_by].dataType)
        # Add the literal after sorting, or Spark would push it into a union's branches and sort all rows by it.
        sorted_df = df.sortWithinPartitions(partition, *self.sort_by).withColumn(
            self.partition_by, partition
        )
        self._in_catalog_order(sorted_df).write.insertInto(
            self.full_name, overwrite=True
        )

    def drop_partition(self, value: str) -> None:
        """Drop partition ``value`` and its data. The value must not need escaping."""
        self._empty_partition(value)
        self.spark.sql(
            f"ALTER TABLE {self.full_name} DROP IF EXISTS PARTITION ({self.partition_by} = '{value}')"
        )

    def rewrite(
        self,
        change_id: int | str,
        partitions: Collection,
        func: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``partitions`` by applying ``func`` to their rows, exactly once even if the call is retried.

        The result is first written to a staging table, followed by a marker file for ``change_id``. A retry that
        finds the marker republishes the staged rows instead of transforming rows that may already have been
        rewritten. An interrupted rewrite must be retried before the next one, which streams do automatically.
        """
        staging_table = self.database.table(f"{self.name}_staged", self.schema).create()
        marker_path = f"{staging_table.location}/_holds_{change_id}"
        if not self._has_path(marker_path):
            staging_table.replace_all(func(self.read(partitions)))
            self._mark(marker_path)
        self.replace_partitions(staging_table.read(), partitions)

    def _empty_partition(self, value: str | None) -> None:
        """Truncate a partition explicitly, since a dynamic overwrite skips partitions that receive no rows."""
        target = f"{self.full_name} PARTITION ({self.partition_by} = :value)"
        self.spark.sql(
            f"INSERT OVERWRITE {target} {_build_empty_select(len(self.schema) - 1)}",
            {"value": value},
        )

    def _definition(self, name: str, overwrite_mode: str) -> str:
        partition_ddl = f" OPTIONS (partitionOverwriteMode '{overwrite_mode}') PARTITIONED BY ({self.partition_by})"
        return f"CREATE TABLE {name} ({self.schema.toDDL()}) USING parquet{partition_ddl if self.partition_by else ''}"

    def _events(self) -> int:
        """Count the table's create and drop events. The two alternate, and each writes an empty marker file."""
        return len(self._marks(self.database.location, f"_table_{self.name}{{,.*}}"))

    def _record_event(self) -> None:
        event_count = self._events()
        self._mark(
            f"{self.database.location}/_table_{self.name}{f'.{event_count}' if event_count else ''}"
        )

    def _is_dropped(self) -> bool:
        event_count = self._events()
        return event_count > 0 and event_count % 2 == 0

    def _is_registered(self) -> bool:
        return self.spark.catalog.tableExists(self.full_name)

    def _has_path(self, location: str) -> bool:
        filesystem, path = resolve_hadoop_path(self.spark, location)
        return filesystem.exists(path)

    def _mark(self, location: str) -> None:
        filesystem, path = resolve_hadoop_path(self.spark, location)
        filesystem.createNewFile(path)

    def _marks(self, directory: str, pattern: str) -> list:
        filesystem, path = resolve_hadoop_path(
            self.spark, f"{escape_glob_path(directory)}/{pattern}"
        )
        return [status.getPath() for status in filesystem.globStatus(path) or []]

    def _in_catalog_order(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *sorted(self.schema.names, key=lambda name: name == self.partition_by)
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` for writing so that large partitions are split and small ones share a task.

        With ``sort_by``, each file also covers a distinct range of those columns, which enables file skipping.
        """
        df = self._in_catalog_order(df)
        if not self.partition_by:
            return df
        if not self.sort_by:
            return df.hint("rebalance", self.partition_by)
        sort_columns = (self.partition_by, *self.sort_by)
        return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def _build_empty_select(num_columns: int) -> str:
    return f"SELECT {', '.join(['NULL'] * num_columns)} WHERE false"


def _parse_partition_value(dir_name: str) -> str | None:
    value = unquote(dir_name.partition("=")[2])
    return None if value == _NULL_PARTITION else value


def _to_optional_str(value) -> str | None:
    return None if value is None else str(value)
