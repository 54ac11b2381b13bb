"""Test the sort order of built-in queries and the physical plan properties they need to scale."""

import re

import pytest
from faretrail.plans import hits, journeys, reports
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "query, key",
    [
        (reports.funnel_exits, lambda row: (row.channel, row.last_step)),
        (reports.duration_by_step, lambda row: row.last_step),
        (reports.visitors_by_country, lambda row: -row.number_of_visitors),
    ],
)
def test_reports_are_sorted(spark, awkward_data, query, key):
    rows = query(spark, awkward_data).collect()
    assert rows == sorted(rows, key=key)


def test_enrichment_has_no_shuffle_join_or_python_udf(spark, awkward_data):
    assert not re.search(
        "Exchange|Join|Python", get_physical_plan(hits.enrich_hits(spark, awkward_data))
    )


def test_sessionize_uses_single_shuffle_with_partial_aggregation(spark, awkward_data):
    plan = get_physical_plan(hits.sessionize_hits(spark, awkward_data))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "partial_min_by" in plan
    assert "user_agent" not in plan


def test_reports_use_predicate_pushdown_and_column_pruning(spark, awkward_data):
    plan = get_physical_plan(reports.bookings_by_channel(spark, awkward_data))
    assert "EqualTo(last_step,6)" in plan
    assert "ReadSchema: struct<channel:string,last_step:int>" in plan


def test_page_transitions_reuse_shuffle_exchange(spark, awkward_data):
    transitions_df = journeys.page_transitions(spark, awkward_data)
    transitions_df.collect()
    assert "ReusedExchange" in get_physical_plan(transitions_df)
