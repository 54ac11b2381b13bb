"""Test session expiry: the retention cutoff, idempotent reruns, and recovery from failures between writes."""

from datetime import date, datetime, timedelta

import pytest

from faretrail import schemas
from faretrail.sources.catalog import Table
from faretrail.warehouse.retention import Retention
from faretrail.warehouse.tables import SessionTable
from tests.builders import T0, daily, create_df, session
from tests.support import assert_rows

# Midnight at the start of March 9, local time.
RETENTION_CUTOFF = datetime(2024, 3, 8, 11)
RETAINED_SESSIONS = [
    session(1),
    session(2, session_start_time=RETENTION_CUTOFF, source_file=daily(8)),
]
EXPIRED_SESSIONS = [
    session(
        3,
        session_start_time=RETENTION_CUTOFF - timedelta(microseconds=1),
        source_file=daily(8),
    ),
    session(
        4,
        session_start_time=datetime(2024, 1, 1),
        source_file=None,
        last_step=None,
        num_pages_accessed=None,
    ),
]
EXPECTED_COUNTS = [
    ("history", date(2024, 1, 1), "CUI", None, 1, 0),
    ("history", date(2024, 3, 8), "CUI", 1, 1, 2),
    ("live", date(2024, 3, 9), "CUI", 1, 1, 2),
    ("live", date(2024, 3, 10), "CUI", 1, 1, 2),
]


@pytest.fixture
def retention(spark, warehouse) -> Retention:
    warehouse.set_up()
    warehouse.sessions.append(
        create_df(spark, RETAINED_SESSIONS + EXPIRED_SESSIONS, schemas.STORED_SESSIONS)
    )
    warehouse.record_loads([daily(8)], T0)
    return Retention(warehouse)


def test_expire_deletes_old_sessions_and_keeps_their_counts(
    spark, warehouse, retention
):
    assert [retention.expire(days) for days in (30, 2, 2)] == [
        {None},
        {daily(8)},
        set(),
    ]
    assert_rows(retention.funnel_counts(), EXPECTED_COUNTS)
    assert_rows(
        warehouse.sessions.read(),
        create_df(spark, RETAINED_SESSIONS, schemas.STORED_SESSIONS),
    )
    assert_rows(warehouse.ledger.read(), [(daily(8), T0)])
    assert retention.survivors.read().isEmpty()


def test_interrupted_expire_does_not_lose_or_duplicate_counts(
    spark, warehouse, retention, monkeypatch
):
    def drop_partition_and_fail(table, df, partitions):
        Table.replace_partitions(table, df.limit(0), {daily(8)} & set(partitions))
        return partitions and 1 / 0

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SessionTable, "replace_partitions", lambda *_: 1 / 0)
        retention.expire(2)
    assert_rows(
        retention.funnel_counts(), [("live", *row[1:]) for row in EXPECTED_COUNTS]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SessionTable, "replace_partitions", drop_partition_and_fail)
        retention.expire(2)
    retention.expire(2)
    assert_rows(retention.funnel_counts(), EXPECTED_COUNTS)
