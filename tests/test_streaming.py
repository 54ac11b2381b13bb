"""Test streaming jobs against their batch equivalents, covering restarts, late data and micro-batch replay."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter

from faretrail import schemas
from faretrail.analytics.reports import bookings_per_day
from faretrail.operators.dedupe import deduplicate_hits
from faretrail.operators.enrich import enrich
from faretrail.operators.sessions import sessionize
from faretrail.operators.visits import sessionize_by_idle_gap
from faretrail.runtime import create_literal_df
from faretrail.settings import FUNNEL_STEPS
from faretrail.sources.catalog import Database
from faretrail.streaming.archive import HitArchive
from faretrail.streaming.bookings import BookingsPerDay
from faretrail.streaming.counters import ErrorAlerts, HourlyTraffic
from faretrail.streaming.job import StreamJob, read_hit_stream
from faretrail.streaming.landing import FolderWatcher
from faretrail.streaming.payments import UnconfirmedPayments, find_unconfirmed_payments
from faretrail.streaming.sessions import LiveFunnel, LiveSessions, LiveVisits
from faretrail.warehouse import Loader
from tests import builders
from tests.builders import (
    T0,
    cookie,
    daily,
    enriched,
    create_df,
    hit,
    write_export,
    write_table,
)
from tests.support import assert_rows, measure_shuffle_bytes

HITS = builders.generate_edge_case_hits(500)
HALF_HOUR_SECONDS = 1800
MIDNIGHT_OFFSET_SECONDS = (T0.replace(day=11, hour=0, minute=0) - T0).total_seconds()


def steps(database: Database) -> DataFrame:
    return create_literal_df(database.spark, FUNNEL_STEPS, schemas.FUNNEL_STEPS)


def crash_after_applying(job: StreamJob, stream) -> None:
    """Apply the next batch but fail before Spark commits it, so that the next run replays it."""
    original_apply = job.apply
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(job, "apply", lambda *args: (original_apply(*args), 1 / 0))
        job.catch_up(stream)


def run_batches_with_replay(
    job: StreamJob,
    folder: Path,
    stream,
    first_batch: list,
    second_batch: list,
    schema=schemas.ACCESS_HITS,
) -> StreamJob:
    """Process two batches with a restart between them, replaying the second after a simulated crash."""
    write_table(folder / "first.parquet", first_batch, schema)
    job.catch_up(stream)
    write_table(folder / "second.parquet", second_batch, schema)
    crash_after_applying(job, stream)
    job.catch_up(stream)
    return job


@pytest.fixture
def run(spark, landing):
    """Return a function that runs a job on enriched hits, using unordered edge-case hits by default."""

    def run_job(
        job: StreamJob, first_batch: list = HITS[:250], second_batch: list = HITS[250:]
    ):
        return run_batches_with_replay(
            job,
            landing,
            enrich(read_hit_stream(spark, str(landing))),
            first_batch,
            second_batch,
        )

    return run_job


def test_live_sessions_equal_batch_sessions(spark, database, run):
    assert_rows(run(LiveSessions(database)).read(), sessionize(enriched(spark, HITS)))


def test_live_visits_equal_batch_visits(spark, database, run):
    assert_rows(
        run(LiveVisits(database)).read(), sessionize_by_idle_gap(enriched(spark, HITS))
    )


def test_late_hit_merges_two_visits_across_midnight(database, run):
    first_batch = [
        hit(1, 1, MIDNIGHT_OFFSET_SECONDS - HALF_HOUR_SECONDS),
        hit(2, 6, MIDNIGHT_OFFSET_SECONDS + HALF_HOUR_SECONDS),
        hit(3, 2, -200_000),
    ]
    visits_df = run(
        LiveVisits(database), first_batch, [hit(4, 3, MIDNIGHT_OFFSET_SECONDS)]
    ).read()
    assert_rows(
        visits_df.select("visit_seconds", "hits", "last_step"),
        [(2 * HALF_HOUR_SECONDS, 3, 6), (0, 1, 2)],
    )


def test_very_late_hit_extends_long_visit_without_rewriting_files(
    spark, database, landing
):
    job = LiveVisits(database)
    stream = enrich(read_hit_stream(spark, str(landing)))
    first_batch = [
        *(hit(i, seconds=i * HALF_HOUR_SECONDS) for i in range(150)),
        hit(150, seconds=2_000_000),
    ]
    write_table(landing / "first.parquet", first_batch, schemas.ACCESS_HITS)
    job.catch_up(stream)
    files_before = set(job.read().inputFiles())
    write_table(
        landing / "second.parquet",
        [hit(151, 6, -HALF_HOUR_SECONDS)],
        schemas.ACCESS_HITS,
    )
    job.catch_up(stream)
    assert_rows(job.read().select("hits", "last_step"), [(151, 6), (1, 1)])
    assert files_before < set(job.read().inputFiles())


@pytest.mark.parametrize(
    "make", [LiveSessions, UnconfirmedPayments, lambda db: LiveFunnel(db, steps(db))]
)
def test_single_hit_batch_does_not_rewrite_same_day_files(
    spark, database, landing, tmp_path, make
):
    job = make(database)
    stream = enrich(read_hit_stream(spark, str(landing)))
    file_snapshots = []
    for step in (5, 6):
        write_table(landing / f"{step}.parquet", [hit(step, step)], schemas.ACCESS_HITS)
        job.catch_up(stream)
        file_snapshots.append(
            {
                (file, file.stat().st_mtime_ns)
                for file in (tmp_path / "tables" / job.name).rglob("*.parquet")
            }
        )
    assert file_snapshots[0] and file_snapshots[0] < file_snapshots[1]
    assert [row.last_step for row in job.read().collect()] == (
        [] if make is UnconfirmedPayments else [6]
    )


def test_hourly_traffic_counts_each_timestamped_hit_once(spark, database, run):
    expected = {}
    for row in enriched(spark, HITS).filter("ts IS NOT NULL").collect():
        key = (
            row.ts.replace(minute=0, second=0, microsecond=0) + timedelta(hours=13),
            row.channel,
        )
        counts = (1, row.step > 0, row.step == 6, row.response_size_bytes or 0)
        expected[key] = tuple(map(sum, zip(counts, expected.get(key, (0, 0, 0, 0)))))
    assert_rows(
        run(HourlyTraffic(database)).read(),
        [(*key, *counts) for key, counts in expected.items()],
    )


def test_error_windows_slide_every_15_minutes(database, run):
    hit_counts, error_counts = Counter(), Counter()
    for row in (row for row in HITS if row["ts"]):
        latest_start = row["ts"].replace(
            minute=row["ts"].minute // 15 * 15, second=0, microsecond=0
        )
        window_starts = [latest_start - timedelta(minutes=15 * lag) for lag in range(4)]
        hit_counts.update(window_starts)
        error_counts.update(window_starts if row["response_code"] in (500, 599) else [])
    expected = [
        (start, count, error_counts[start], 20 <= count <= 10 * error_counts[start])
        for start, count in hit_counts.items()
    ]
    job = run(ErrorAlerts(database))
    assert_rows(job.read(), expected)
    assert_rows(job.alerts.read(), [row for row in expected if row[-1]])


def test_live_bookings_equal_daily_report(spark, warehouse):
    rows = builders.generate_edge_case_sessions(300)
    schema = schemas.STORED_SESSIONS
    rows.append(
        builders.session(10**6, last_step=6, session_end_time=T0 - timedelta(days=400))
    )
    warehouse.set_up()
    job = BookingsPerDay(warehouse)
    warehouse.sessions.append(create_df(spark, rows[:150], schema))
    job.catch_up(job.arrivals())
    warehouse.sessions.append(create_df(spark, rows[150:], schema))
    crash_after_applying(job, job.arrivals())
    job.catch_up(job.arrivals())
    assert_rows(job.read(), bookings_per_day(create_df(spark, rows, schema)))


def test_live_bookings_reflect_resumed_loads_and_reloads(
    warehouse, landing, monkeypatch
):
    warehouse.set_up()
    job = BookingsPerDay(warehouse)
    loader = Loader(warehouse, str(landing))
    stream = job.arrivals()

    def write_daily_export(day: int, *last_steps: int) -> None:
        write_export(
            landing / daily(day),
            [hit(i, step, cookie=cookie(i)) for i, step in enumerate(last_steps)],
        )

    def refresh_and_check_counts() -> list[int]:
        job.catch_up(stream)
        assert_rows(job.read(), bookings_per_day(warehouse.sessions.read()))
        return [row["count"] for row in job.read().collect()]

    write_daily_export(1, 6, 6)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "record_loads", lambda *_: 1 / 0)
        loader.load_next_file()
    assert refresh_and_check_counts() == [2]
    write_daily_export(2, 6)
    loader.backfill()
    assert refresh_and_check_counts() == [3]
    write_daily_export(1, 6)
    write_daily_export(2, 1)
    loader.reload_changed()
    assert refresh_and_check_counts() == [1]
    write_daily_export(1)
    loader.reload_changed()
    assert refresh_and_check_counts() == []


def test_archive_deduplicates_requests_keeping_first(spark, database, landing):
    rows = sorted(HITS, key=lambda row: row["row_ord"])
    job = run_batches_with_replay(
        HitArchive(database),
        landing,
        read_hit_stream(spark, str(landing)),
        rows[249::-1],
        rows[:249:-1],
    )
    assert_rows(
        job.read(),
        deduplicate_hits(create_df(spark, rows, schemas.ACCESS_HITS)).drop("copies"),
    )


def test_archive_writes_unique_requests_without_shuffle_or_sort(
    spark, database, landing, monkeypatch
):
    original_insert = DataFrameWriter.insertInto
    writes = []

    def spy_insert(writer, table, overwrite):
        plan = spark.sql(
            f"EXPLAIN INSERT OVERWRITE {table} SELECT * FROM {{rows}}", rows=writer._df
        ).first()[0]
        writes.append((plan.partition("Union")[0], measure_shuffle_bytes(writer._df)))
        original_insert(writer, table, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", spy_insert)
    rows = [hit(i, hit_id=f"hit{i % 990}", cookie=f"{i:x>2000}") for i in range(1000)]
    write_table(landing / "hits.parquet", rows, schemas.ACCESS_HITS)
    job = HitArchive(database)
    job.catch_up(read_hit_stream(spark, str(landing)))

    ((plan_above_union, shuffle_bytes),) = writes
    assert 0 < shuffle_bytes < 1000 * 2000 / 10
    assert "WriteFiles" in plan_above_union and "Sort [" not in plan_above_union
    assert_rows(job.read(), create_df(spark, rows[:990], schemas.ACCESS_HITS))


def test_confirmed_payments_are_removed_regardless_of_arrival_order(database, run):
    first_batch = [
        hit(1, 5, MIDNIGHT_OFFSET_SECONDS - 1, cookie=cookie("late")),
        hit(2, 6, MIDNIGHT_OFFSET_SECONDS + 1, cookie=cookie("early"), ip_address=None),
        hit(3, 5, cookie=cookie("never")),
        hit(4, 5, cookie=None),
        hit(5, 5, -500_000, cookie=cookie("old")),
    ]
    second_batch = [
        hit(
            6, 6, MIDNIGHT_OFFSET_SECONDS - 1 + HALF_HOUR_SECONDS, cookie=cookie("late")
        ),
        hit(7, 5, MIDNIGHT_OFFSET_SECONDS - 1, cookie=cookie("early")),
        hit(8, 6, HALF_HOUR_SECONDS + 1e-6, cookie=cookie("never")),
        hit(9, 5, cookie=cookie("never")),
        hit(10, 6, -500_000, cookie=cookie("old")),
    ]
    assert sorted(
        row.row_ord
        for row in run(UnconfirmedPayments(database), first_batch, second_batch)
        .read()
        .collect()
    ) == [3, 9]


def test_time_bucketed_payment_matching_equals_brute_force(spark):
    rng = random.Random(9)
    timeout = timedelta(minutes=30)
    payments, confirmations = (
        [
            (f"s{rng.randrange(20)}", T0 + timedelta(minutes=5 * rng.randrange(50)))
            for _ in range(count)
        ]
        for count in (400, 80)
    )
    expected = [
        (session_id, paid_at)
        for session_id, paid_at in payments
        if not any(
            confirmed_id == session_id and paid_at <= ts <= paid_at + timeout
            for confirmed_id, ts in confirmations
        )
    ]
    dfs = [
        create_literal_df(spark, rows, "session_id string, ts timestamp_ntz")
        for rows in (payments, confirmations)
    ]
    assert_rows(find_unconfirmed_payments(*dfs, timeout), expected)


@pytest.mark.parametrize(
    "job", [LiveSessions, LiveVisits, HourlyTraffic, UnconfirmedPayments]
)
def test_batch_without_valid_hits_is_noop(spark, database, landing, job):
    write_table(landing / "untimed.parquet", [hit(1, 5, ts=None)], schemas.ACCESS_HITS)
    job(database).catch_up(enrich(read_hit_stream(spark, str(landing))))
    assert job(database).read().collect() == []


def test_watcher_loads_each_new_daily_file_once(warehouse, landing):
    reports = []
    watcher = FolderWatcher(Loader(warehouse, str(landing)), on_load=reports.append)
    warehouse.set_up()
    warehouse.record_loads([daily(4)], T0)
    for name in (daily(4), daily(5), f"{daily(5)}.bak"):
        write_export(landing / name, [hit(1)])
    write_export(landing / daily(6), [hit(1)], ["@timestamp"])
    (landing / "day=1").mkdir()
    write_export(landing / "day=1" / daily(7), [hit(1)])
    crash_after_applying(watcher, watcher.arrivals())
    write_export(landing / daily(1), [hit(1), hit(2, cookie=None)])
    watcher.catch_up(watcher.arrivals(files_per_batch=1))

    assert [report.files for report in reports] == [[daily(5)], [], [daily(1)]]
    assert list(reports[0].refused) == [daily(6)]
    assert dict(warehouse.sessions.read().groupBy("source_file").count().collect()) == {
        daily(5): 1,
        daily(1): 2,
    }
