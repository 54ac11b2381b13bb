"""Test warehouse setup and loading: daily runs, reruns, crash recovery, reloads and rebuilds.

The hits and malformed lines are synthetic test data.
"""

import os
import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from faretrail import Site, schemas
from faretrail.plans import reports
from faretrail.runtime import materialize
from faretrail.sources.dataset import Dataset
from faretrail.warehouse import Loader, Warehouse, loading
from faretrail.warehouse.daily_summary import DailySummary
from faretrail.warehouse.publishing import (
    build_chart_values,
    preaggregate_sessions,
    publish_reports,
    build_standard_reports,
)
from tests.builders import T0, cookie, daily, create_df, hit, session, write_export
from tests.support import assert_rows


def visitors(count: int, **overrides) -> list[dict]:
    return [hit(i, cookie=cookie(i), **overrides) for i in range(count)]


def append_sessions(warehouse: Warehouse, *sessions: dict) -> None:
    warehouse.set_up()
    warehouse.sessions.append(
        create_df(warehouse.spark, sessions, schemas.STORED_SESSIONS)
    )


def test_set_up_inserts_only_missing_steps(warehouse):
    assert warehouse.set_up([(2, "Fares"), (9, "Feedback")]) == {
        "load_ledger": 0,
        "sessions": 0,
        "funnel_steps": 2,
    }
    assert warehouse.set_up()["funnel_steps"] == 5
    assert warehouse.set_up()["funnel_steps"] == 0
    steps = dict(warehouse.steps.read().collect())
    assert (len(steps), steps[1], steps[2], steps[9]) == (
        7,
        "Search",
        "Fares",
        "Feedback",
    )


def test_invalid_or_missing_warehouse_raises(spark, tmp_path, warehouse):
    (tmp_path / "file").touch()
    with pytest.raises(NotADirectoryError):
        Warehouse(spark, str(tmp_path / "file")).set_up()
    with pytest.raises(FileNotFoundError):
        warehouse.sql("SELECT * FROM sessions")


def test_unmanaged_directory_aborts_drop_before_any_deletion(warehouse, tmp_path):
    warehouse.ledger.create()
    (tmp_path / "warehouse" / "sessions").mkdir()
    with pytest.raises(FileExistsError):
        warehouse.drop()
    assert warehouse.ledger.exists()


def test_load_reads_only_target_file_and_never_reuses_ids(
    warehouse, landing, tmp_path, monkeypatch
):
    append_sessions(warehouse, session(2**40, source_file=daily(1)))
    warehouse.record_loads([f"{daily(1)}.gz"], T0)
    (landing / f"{daily(1)}.gz").write_bytes(b"not gzip")
    for file in (tmp_path / "warehouse" / "sessions").rglob("*.parquet"):
        file.write_bytes(b"not Parquet")
    loader = Loader(warehouse, str(landing), site=Site(file_pattern="portal.*"))
    write_export(landing / daily(3), visitors(3))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "record_loads", lambda *_: 1 / 0)
        loader.load_next_file()
    write_export(landing / daily(2), visitors(3))
    loader.load_next_file()
    ids = {row.id for row in warehouse.sessions.read([daily(2), daily(3)]).collect()}
    assert len(ids) == 6 and min(ids) > 2**40


def test_publish_handles_empty_warehouse_and_never_overwrites(warehouse, tmp_path):
    warehouse.set_up()
    assert (
        build_chart_values(
            publish_reports(warehouse, str(tmp_path / "reports"))
        ).collect()
        == []
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        publish_reports(warehouse, str(tmp_path / "reports"))


def test_daily_summary_refreshes_only_affected_dates(warehouse, landing):
    append_sessions(
        warehouse,
        session(
            1,
            source_file=None,
            session_start_time=datetime(2024, 3, 1),
            num_pages_accessed=None,
        ),
        session(2, source_file=daily(9), last_step=6),
        session(3, source_file=daily(10), session_start_time=datetime(2024, 3, 5)),
    )
    summary = DailySummary(warehouse)
    assert summary.refresh() == {date(2024, 3, day) for day in (1, 5, 10)}

    write_export(
        landing / daily(10), [hit(1), hit(2, step=6, seconds=36_000, cookie=None)]
    )
    write_export(landing / daily(11), [])
    Loader(warehouse, str(landing)).backfill()

    assert summary.refresh() == {date(2024, 3, day) for day in (5, 10, 11)}
    assert summary.refresh() == set()
    assert_rows(
        summary.read(),
        [
            (date(2024, 3, 1), "CUI", 1, 0, 0),
            (date(2024, 3, 10), "CUI", 2, 1, 3),
            (date(2024, 3, 11), "CUI", 1, 1, 1),
        ],
    )

    append_sessions(
        warehouse, session(4, source_file=None), session(5, source_file=daily(10))
    )
    assert date(2024, 3, 10) in summary.refresh()
    assert (
        summary.read().groupBy().sum("sessions").first()[0]
        == warehouse.sessions.read().count()
        == 6
    )


def test_reports_from_preaggregated_sessions_match_individual_reports(
    spark, awkward_data
):
    dataset = Dataset(spark, awkward_data)
    preaggregated_df = materialize(preaggregate_sessions(dataset.sessions()))
    assert (
        preaggregate_sessions(dataset.sessions().union(dataset.sessions())).count()
        == preaggregated_df.count()
    )
    for name, report_df in build_standard_reports(
        preaggregated_df, dataset.steps(), dataset.countries()
    ).items():
        assert_rows(report_df, getattr(reports, name)(spark, awkward_data))
