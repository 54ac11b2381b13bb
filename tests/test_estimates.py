"""Test sketch and sampling estimates against exact results on the largest sample and on edge-case data."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from faretrail.analytics.estimates import approx_sampled_funnel
from faretrail.plans import estimates
from faretrail.plans.hits import HIT_CTES_SQL
from faretrail.sources.dataset import Dataset
from tests.support import assert_rows, query, get_sample_folder


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_data) -> str:
    return get_sample_folder("sf0.1") if request.param == "sample" else awkward_data


def pair_by_key(approx_df, exact_rows, num_key_columns: int = 2):
    """Return the (approximate, exact) values for each key, asserting that both inputs have the same keys."""
    approx_by_key, exact_by_key = (
        {tuple(row[:num_key_columns]): row[num_key_columns:] for row in rows}
        for rows in (approx_df.collect(), exact_rows)
    )
    assert approx_by_key.keys() == exact_by_key.keys()
    return [(approx_by_key[key], exact_by_key[key]) for key in approx_by_key]


def assert_counts_close(approx_counts, exact_counts) -> None:
    for approx, exact in zip(approx_counts, exact_counts, strict=True):
        assert abs(approx - exact) <= max(2, 0.05 * exact)


def assert_ranks_close(
    approx_values, quantiles, sorted_values, rank_error: float
) -> None:
    tolerance = rank_error * len(sorted_values) + 1
    for approx, quantile in zip(approx_values, quantiles, strict=True):
        min_rank = bisect_left(sorted_values, approx) + 1
        max_rank = bisect_right(sorted_values, approx)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_unique_visitors(spark, folder):
    exact_sql = f"""
        WITH {HIT_CTES_SQL}
        SELECT (ts + INTERVAL 13 HOUR)::DATE, channel, count(*), count(DISTINCT ip_address), count(DISTINCT cookie_id)
        FROM valid GROUP BY 1, 2"""
    for approx, exact in pair_by_key(
        estimates.approx_unique_visitors(spark, folder), query(folder, exact_sql)
    ):
        assert approx[0] == exact[0]
        assert_counts_close(approx, exact)


def test_rolling_visitors(spark, folder):
    exact_sql = """
        WITH seen AS (
            SELECT DISTINCT (session_start_time + INTERVAL 13 HOUR)::DATE AS d, channel, ip_address FROM stored_sessions
        )
        SELECT t.d, channel, count(DISTINCT ip_address) FILTER (t.d = s.d),
               count(DISTINCT ip_address) FILTER (t.d - s.d < 7), count(DISTINCT ip_address)
        FROM (SELECT DISTINCT d, channel FROM seen) t JOIN seen s USING (channel)
        WHERE t.d - s.d BETWEEN 0 AND 27 GROUP BY 1, 2"""
    for approx, exact in pair_by_key(
        estimates.approx_rolling_visitors(spark, folder), query(folder, exact_sql)
    ):
        assert_counts_close(approx, exact)


def test_channel_overlap(spark, folder):
    channel_ips = sorted(
        query(
            folder, "SELECT channel, list(ip_address) FROM stored_sessions GROUP BY 1"
        )
    )
    exact_rows = [
        (a, b, len({*ips_a, *ips_b}), len({*ips_a} & {*ips_b}))
        for (a, ips_a), (b, ips_b) in combinations(channel_ips, 2)
    ]
    for (union_size, intersection_size), exact in pair_by_key(
        estimates.approx_channel_overlap(spark, folder), exact_rows
    ):
        assert 0 <= intersection_size <= union_size
        assert max(
            abs(union_size - exact[0]), abs(intersection_size - exact[1])
        ) <= max(2, 0.05 * exact[0])


def test_latency_quantiles(spark, folder):
    exact_sql = f"""
        WITH {HIT_CTES_SQL}
        SELECT page, hour(ts + INTERVAL 13 HOUR), list(response_time_us ORDER BY response_time_us)
        FROM enriched WHERE ts IS NOT NULL AND response_time_us IS NOT NULL GROUP BY 1, 2"""
    for (count, *approx), (values,) in pair_by_key(
        estimates.approx_latency_quantiles(spark, folder), query(folder, exact_sql)
    ):
        assert count == len(values)
        assert_ranks_close(approx, (0.5, 0.95, 0.99), values, 0.002)


def test_duration_quantiles(spark, folder):
    exact_sql = """
        SELECT channel, last_step, step_name, list(session_duration ORDER BY session_duration)
        FROM stored_sessions JOIN funnel_steps ON last_step = step_number
        WHERE session_duration IS NOT NULL GROUP BY 1, 2, 3"""
    for (count, *approx), (values,) in pair_by_key(
        estimates.approx_duration_quantiles(spark, folder), query(folder, exact_sql), 3
    ):
        assert count == len(values)
        assert_ranks_close(approx, (0.25, 0.5, 0.9), values, 0.01)


def test_heavy_hitters(spark, folder):
    exact_sql = """
        SELECT 'address', ip_address, count(*) FROM access_hits GROUP BY 2
        UNION ALL SELECT 'path', regexp_extract(url_path, '^[^?#]*'), count(*) FROM access_hits GROUP BY 2"""
    [(total,)] = query(folder, "SELECT count(*) FROM access_hits")
    exact = {
        (kind, value): hits
        for kind, value, hits in query(folder, exact_sql)
        if value is not None
    }
    approx = {
        (kind, value): hits
        for kind, value, hits in estimates.approx_heavy_hitters(spark, folder).collect()
    }
    assert {
        key for key, hits in exact.items() if hits >= 0.005 * total
    } <= approx.keys()
    for key, hits in approx.items():
        assert exact[key] >= 0.004 * total and abs(hits - exact[key]) <= 0.001 * total


def test_sampled_funnel_is_within_tolerance_and_deterministic(spark, folder):
    exact_sql = """
        SELECT channel, step_number, count(*) FROM stored_sessions JOIN funnel_steps ON last_step >= step_number
        WHERE channel IN ('CUI', 'Mobile') AND last_step <= 6 GROUP BY 1, 2"""
    funnel_df = estimates.approx_sampled_funnel(spark, folder)
    for (_, sampled, reached), (exact,) in pair_by_key(
        funnel_df, query(folder, exact_sql)
    ):
        assert reached == 10 * sampled and abs(reached - exact) <= 15 * exact**0.5 + 20
    dataset = Dataset(spark, folder)
    assert_rows(
        approx_sampled_funnel(dataset.sessions().repartition(5), dataset.steps()),
        funnel_df,
    )
