"""Test catalog tables, temporary storage, and the jobs that maintain their own tables."""

import shutil
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from faretrail import runtime, schemas
from faretrail.operators.sessions import sessionize
from faretrail.runtime import create_literal_df
from faretrail.sources import batch_log
from faretrail.sources.catalog import Database, Table
from faretrail.warehouse.maintenance import (
    compact_sessions,
    get_recent_bookings,
    migrate_sessions,
)
from faretrail.warehouse.visit_table import VisitTable
from tests.builders import (
    MOBILE_URLS,
    T0,
    generate_edge_case_sessions,
    daily,
    enriched,
    create_df,
    hit,
    session,
)
from tests.support import assert_rows, get_physical_plan

COUNTS_SCHEMA = "part string, n int"


@pytest.fixture
def counts(spark, database) -> Table:
    table = database.table("counts", COUNTS_SCHEMA, "part").create()
    table.append(
        create_literal_df(
            spark, [("a", 1), ("b=50%/c", 2), (None, 3), ("d", 4)], COUNTS_SCHEMA
        )
    )
    return table


def test_replace_partitions_preserves_other_partitions(spark, counts):
    counts.replace_partitions(
        create_literal_df(spark, [("a", 10), ("e", 5)], COUNTS_SCHEMA),
        ["a", "b=50%/c", None, "f"],
    )
    assert_rows(counts.read(), [("a", 10), ("d", 4), ("e", 5)])
    counts.replace_all(create_literal_df(spark, [(None, 7)], COUNTS_SCHEMA))
    assert_rows(counts.read(), [(None, 7)])


def test_fill_partition_applies_table_sort_order(spark, database):
    table = database.table("counts", COUNTS_SCHEMA, "part", ("n",)).create()
    table.fill_partition("a", spark.range(100, 0, -1, 1).selectExpr("int(id) AS n"))
    assert table.read().collect() == [("a", n) for n in range(1, 101)]


def test_create_table_rejects_existing_non_table_directory(database, tmp_path):
    (tmp_path / "tables" / "counts").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        database.table("counts", COUNTS_SCHEMA).create()


def test_rewrite_is_idempotent_after_interrupted_commit(spark, counts, monkeypatch):
    def increment(df):
        return df.withColumn("n", col("n") + 1)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace_partitions", lambda *_: 1 / 0)
        counts.rewrite(0, ["a", None], increment)
    # A crash during Spark's commit can leave a partition with neither its old nor its new rows.
    counts.replace_partitions(create_literal_df(spark, [], COUNTS_SCHEMA), ["a"])

    for change_id in (0, 0, 1):
        counts.rewrite(change_id, ["a", None], increment)
    assert_rows(counts.read(), [("a", 3), ("b=50%/c", 2), (None, 5), ("d", 4)])


def test_batch_log_is_exactly_once_across_replays_compactions_and_crashes(
    spark, tmp_path, monkeypatch
):
    def open_log(name: str) -> batch_log.BatchLog:
        database = Database(spark, str(tmp_path / name))
        return batch_log.BatchLog(
            database, "sums", "n bigint", lambda df: df.agg(F.sum("n").alias("n"))
        )

    monkeypatch.setattr(batch_log, "SEGMENTS_PER_MERGE", 2)
    log = open_log("first")
    for batch_id, failing_method in enumerate(
        ["seal", None, "seal", None, "drop_partition"]
    ):
        batch_df = create_literal_df(spark, [(10**batch_id,)], "n bigint")
        if batch_id == 3:
            shutil.copytree(tmp_path / "first", tmp_path / "later")
            log = open_log("later")
        if failing_method:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(Table, failing_method, lambda *_: 1 / 0)
                log.append(batch_id, batch_df)
            assert (log.read().first().n or 0) == 10**batch_id // 9
        log.append(batch_id, batch_df)
        log.append(batch_id, batch_df)
    assert log.read().first().n == 11111
    assert (
        log.table.partitions() == {"4x0", "1x0"}
        and len(list((tmp_path / "later").rglob("*.parquet"))) == 2
    )


def test_work_area_cleans_up_only_its_own_tables(spark):
    outside_df = runtime.materialize(spark.range(3))
    with runtime.WorkArea(spark) as work_area:
        file = Path(
            urlparse(work_area.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert file.is_relative_to(urlparse(runtime.get_checkpoint_dir(spark)).path)
    assert not file.exists()
    assert outside_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(
            SimpleNamespace(sparkContext=cluster_context, conf={})
        )
    configured_spark = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert runtime.get_checkpoint_dir(configured_spark) == "hdfs:///shared"


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(runtime.collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError):
        runtime.collect_at_most(spark.range(4), 3, "rows")


def test_visit_merge_is_order_independent_and_skips_merged_files(spark, database):
    hits = [
        hit(1, step=2, url_path=MOBILE_URLS[2], source_file=daily(9), seconds=-90_000),
        hit(2, step=5, source_file=daily(10)),
        hit(3, step=6, source_file=daily(11), seconds=0.9),
        hit(4, source_file=daily(10), cookie=None),
        hit(5, source_file=daily(11), cookie=None),
    ]
    visits = VisitTable(database)
    file_snapshots = []
    for days in ([10], [11, 9, 10], [10, 11]):
        visits.merge(
            sessionize(
                enriched(
                    spark,
                    [row for row in hits if row["source_file"] in map(daily, days)],
                )
            )
        )
        file_snapshots.append(set(visits.read().inputFiles()))
    assert file_snapshots[0] < file_snapshots[1] == file_snapshots[2]
    assert_rows(
        visits.read().drop("ip_address", "visit_start", "visit_end"),
        [
            (f"{'A':_>32}", 3, 90_000, 2, 6, 3, "Mobile"),
            ("Unknown_2024.03.10.", 1, 0, 1, 1, 1, "CUI"),
            ("Unknown_2024.03.11.", 1, 0, 1, 1, 1, "CUI"),
        ],
    )


def test_repeated_migration_adds_no_rows_and_preserves_keys(spark, database):
    initial_rows = (
        migrate_sessions(
            create_df(spark, [session(1)], schemas.STORED_SESSIONS), database
        )
        .read()
        .collect()
    )
    reloaded_df = create_df(
        spark, [session(1), session(8, session_id="s1")], schemas.STORED_SESSIONS
    )
    (updated_row,) = migrate_sessions(reloaded_df, database).read().collect()
    assert (updated_row.id, updated_row.copies, updated_row.session_key) == (
        8,
        2,
        initial_rows[0].session_key,
    )


def test_recent_bookings_use_partition_pruning_on_compacted_table(spark, database):
    ages = [
        timedelta(0),
        timedelta(days=7, microseconds=-1),
        timedelta(days=7),
        timedelta(days=30),
        timedelta(days=-5),
    ]
    sessions = [
        session(i, last_step=6, session_start_time=T0 - age)
        for i, age in enumerate(ages)
    ]
    compact_sessions(create_df(spark, sessions, schemas.STORED_SESSIONS), database)
    bookings_df = get_recent_bookings(
        compact_sessions(
            create_df(spark, sessions[:-1], schemas.STORED_SESSIONS), database
        )
    )
    assert sorted(row.id for row in bookings_df.collect()) == [0, 1]
    assert "PartitionFilters: [start_date" in get_physical_plan(bookings_df)
    assert "EqualTo(last_step,6)" in get_physical_plan(bookings_df)
