"""Test the models against simple baselines on held-out data and check their optimality conditions.

The visitors, crawlers and user agents built here are synthetic.
"""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from faretrail import schemas
from faretrail.models import (
    automation,
    cookieless,
    forecast,
    learning,
    next_page,
    odds,
    propensity,
    segments,
)
from faretrail.plans import models
from faretrail.plans.acquisition import SESSIONS_WITH_SOURCE_SQL
from faretrail.plans.hits import HIT_CTES_SQL
from faretrail.sources.dataset import Dataset
from tests.builders import (
    DESKTOP_URLS,
    ORIGIN,
    PROXY_IP,
    T0,
    cookie,
    daily,
    enriched,
    create_df,
    hit,
    session,
    write_dataset,
)
from tests.support import assert_rows, query, get_sample_folder


@pytest.fixture(scope="module")
def sample(spark) -> Dataset:
    return Dataset(spark, get_sample_folder("sf0.1"))


@pytest.fixture(params=["sample", "awkward"])
def data(request, spark, sample, awkward_data) -> Dataset:
    return sample if request.param == "sample" else Dataset(spark, awkward_data)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def log_loss(labels: pd.Series, probability) -> float:
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


def test_propensity_beats_source_booking_rate_baseline(sample, tmp_path):
    scored_df, metrics = propensity.booking_propensity(
        sample.enriched_hits(), str(tmp_path / "model")
    )
    keys = ["source_file", "ip_address", "session_id"]
    rows = query(
        sample.folder,
        f"SELECT {', '.join(keys)}, last_step = 6, source FROM ({SESSIONS_WITH_SOURCE_SQL})",
    )
    sessions = pd.DataFrame(rows, columns=[*keys, "booked", "source"])
    is_held_out = sessions.source_file.isin(sorted(set(sessions.source_file))[-3:])
    train = sessions[~is_held_out]
    test = scored_df.toPandas().merge(sessions)
    baseline_scores = test.source.map(train.groupby("source").booked.mean()).fillna(
        train.booked.mean()
    )

    assert len(test) == is_held_out.sum() == metrics.rows
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(test.booked, test.probability), abs=1e-3
    )
    assert metrics.log_loss == pytest.approx(log_loss(test.booked, test.probability))
    assert metrics.area_under_roc > area_under_roc(test.booked, baseline_scores)
    assert metrics.log_loss < log_loss(test.booked, train.booked.mean())


def test_propensity_uses_only_first_hit_and_scores_unseen_categories(spark, tmp_path):
    hits = [hit(day, source_file=daily(day)) for day in (1, 2, 3)]
    hits.append(hit(4, step=6, seconds=1, source_file=daily(3)))
    hits.append(hit(5, source_file=daily(4), url_path=None, referer="x://y"))
    scored_df, _ = propensity.booking_propensity(
        enriched(spark, hits), str(tmp_path / "model")
    )
    abandoned, booked, unseen = sorted(scored_df.collect())
    assert (abandoned.booked, booked.booked) == (False, True)
    assert abandoned.probability == booked.probability and 0 < unseen.probability < 1


def test_odds_ratios_minimise_regularised_loss(data):
    ratios = models.conversion_drivers(data.spark, data.folder).collect()
    weights = {(row.factor, row.level): np.log(row.odds_ratio) for row in ratios}
    factors_sql = """
        SELECT channel, coalesce(nullif(continent_code, 'NaN'), '(unknown)'),
               hour(session_start_time + INTERVAL 13 HOUR)::VARCHAR, last_step IS NOT DISTINCT FROM 6
        FROM stored_sessions"""
    sessions = pd.DataFrame(
        query(data.folder, factors_sql), columns=[*odds.FACTORS, "booked"]
    )
    logits = sum(
        sessions[factor].map(lambda level: weights[factor, level])
        for factor in odds.FACTORS
    )
    intercept = 0.0
    for _ in range(30):
        probs = 1 / (1 + np.exp(-logits - intercept))
        intercept -= (probs - sessions.booked).sum() / (probs * (1 - probs)).sum()
    for row in ratios:
        level_mask = sessions[row.factor] == row.level
        gradient = (probs - sessions.booked)[level_mask].sum() / len(
            sessions
        ) + 0.001 * weights[row.factor, row.level]
        assert (row.sessions, row.bookings) == (
            level_mask.sum(),
            sessions.booked[level_mask].sum(),
        )
        assert abs(gradient) < 1e-10


def test_fit_raises_when_not_converged(spark, awkward_data, monkeypatch):
    sessions_df = Dataset(spark, awkward_data).sessions()
    monkeypatch.setattr(learning, "MAX_ITERATIONS", 1)
    for fit in (
        lambda: odds.conversion_odds(sessions_df),
        lambda: segments.segment_sessions(sessions_df),
        lambda: learning.fit_logistic(
            sessions_df, ["channel", "first_step"], "last_step <=> 6"
        ),
    ):
        with pytest.raises(learning.ConvergenceError):
            fit()


def test_constant_labels_give_odds_ratios_of_one(spark):
    sessions_df = create_df(
        spark,
        [session(1), session(2, channel="a=b", last_step=None)],
        schemas.STORED_SESSIONS,
    )
    ratios = {
        row.level: row.odds_ratio for row in odds.conversion_odds(sessions_df).collect()
    }
    assert ratios == dict.fromkeys(["CUI", "a=b", "(unknown)", "14"], 1.0)


def test_next_page_matches_or_beats_most_frequent_successor_baseline(sample):
    hits_df = sample.enriched_hits()
    predictions_df, accuracy = next_page.next_page_prediction(hits_df)
    test = predictions_df.toPandas()
    views = next_page.view_contexts(hits_df).toPandas()
    train = views[~views.source_file.isin(sorted(set(views.source_file))[-3:])]
    most_frequent_successor = train.groupby("page").next_page.agg(
        lambda pages: pages.mode().min()
    )
    assert len(test) + len(train) == len(views)
    assert accuracy == pytest.approx((test.predicted_page == test.next_page).mean())
    assert accuracy >= (test.page.map(most_frequent_successor) == test.next_page).mean()


def test_next_page_uses_previous_page_and_defaults_to_exit(spark):
    routes = (
        [(1, [1, 2, 3])] * 8
        + [(1, [3, 2])] * 6
        + [(2, [1, 2, 3]), (3, [3, 2]), (4, [5])]
    )
    steps = [
        (visitor, day, step)
        for visitor, (day, route) in enumerate(routes)
        for step in route
    ]
    hits = [
        hit(i, step, cookie=cookie(visitor), source_file=daily(day))
        for i, (visitor, day, step) in enumerate(steps)
    ]
    predictions_df, accuracy = next_page.next_page_prediction(enriched(spark, hits))
    assert (predictions_df.count(), accuracy) == (6, 1.0)


def test_segments_converge_and_beat_engagement_quantiles_on_inertia(data, tmp_path):
    segmented_df = models.session_segments(
        data.spark, data.folder, str(tmp_path / "profiles")
    )
    rows = segmented_df.join(data.sessions(), "id").orderBy("id").toPandas()
    unscaled = np.column_stack(
        [
            np.log1p(rows.session_duration),
            np.log1p(rows.num_pages_accessed),
            rows.last_step,
        ]
    )
    features = (unscaled - unscaled.mean(axis=0)) / unscaled.std(axis=0)
    labels = rows.segment.to_numpy()
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    quantiles = np.array_split(features[features.sum(axis=1).argsort(kind="stable")], 5)

    assert set(labels) == set(range(5))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[np.arange(len(rows)), labels].sum() <= sum(
        group.var(axis=0).sum() * len(group) for group in quantiles
    )
    assert pd.read_parquet(tmp_path / "profiles").set_index(
        "segment"
    ).sessions.to_dict() == Counter(labels)


def test_identical_sessions_form_one_segment(spark):
    sessions_df = create_df(
        spark,
        [session(1), session(2), session(3, session_duration=-1)],
        schemas.STORED_SESSIONS,
    )
    assert_rows(
        segments.segment_sessions(sessions_df).select("id", "segment"), [(1, 0), (2, 0)]
    )


def test_forecast_beats_seasonal_naive_baseline(sample):
    forecast_df, error = forecast.forecast_last_week(sample.sessions())
    counts_sql = "SELECT date_trunc('hour', session_start_time), count(*) FROM stored_sessions GROUP BY 1"
    hourly_counts = Counter(dict(query(sample.folder, counts_sql)))
    rows = sorted(forecast_df.collect())
    assert [row.hour_start for row in rows] == [
        max(hourly_counts) - timedelta(hours=167 - hour) for hour in range(168)
    ]
    assert all(
        row.sessions == hourly_counts[row.hour_start] and row.forecast >= 0
        for row in rows
    )
    assert error < np.mean(
        [
            abs(row.sessions - hourly_counts[row.hour_start - timedelta(weeks=1)])
            for row in rows
        ]
    )


def test_forecast_ignores_duplicated_day_missing_day_and_test_week(spark, tmp_path):
    copies_by_day = {22: 2, 24: 0, 30: 9}
    start_times = [
        T0 + timedelta(days=day)
        for day in range(35)
        for _ in range(2 * copies_by_day.get(day, 1))
    ]
    sessions = [
        session(i, session_start_time=start) for i, start in enumerate(start_times)
    ]
    forecast_df = models.hourly_traffic_forecast(
        spark, write_dataset(tmp_path, sessions=sessions)
    )
    assert Counter(row.forecast for row in forecast_df.collect()) == {2.0: 7, 0.0: 161}
    no_history_df, _ = forecast.forecast_last_week(
        create_df(spark, sessions[:1], schemas.STORED_SESSIONS)
    )
    assert [row.forecast for row in no_history_df.collect()] == [0.0] * 168


def test_forecast_lookback_includes_seventh_week(spark):
    def forecast_last_hour(weekly_counts: list[int]) -> float:
        start_times = [
            T0 - timedelta(weeks=lag)
            for lag, count in enumerate(weekly_counts)
            for _ in range(count)
        ]
        rows = [
            session(i, session_start_time=start) for i, start in enumerate(start_times)
        ]
        return max(
            forecast.forecast_last_week(
                create_df(spark, rows, schemas.STORED_SESSIONS)
            )[0].collect()
        ).forecast

    assert (
        forecast_last_hour([1, 1, 1, 1, 5, 5, 5, 1]),
        forecast_last_hour([1, 1, 1, 1, 5, 5, 5, 5]),
    ) == (1, 5)


def test_bot_detection_flags_spoofed_user_agent_but_not_proxy(spark, tmp_path):
    hits = []

    def add_human_hits(ip_address: str, user_agent: str | None, visitor: int) -> None:
        for i, step in enumerate([1, 0, 2, 0, 3][: 1 + visitor % 5]):
            fields = {
                "ip_address": ip_address,
                "user_agent": user_agent,
                "cookie": cookie(visitor),
                "referer": f"{ORIGIN}/",
            }
            hits.append(hit(len(hits), step, 70 * i + visitor, **fields))

    def add_scraper_hits(ip_address: str, user_agent: str) -> None:
        hits.extend(
            hit(len(hits), 2, i, ip_address=ip_address, user_agent=user_agent)
            for i in range(80)
        )

    for visitor in range(150):
        add_human_hits(f"person {visitor}", "Vista/1.0" if visitor else None, visitor)
        add_human_hits(PROXY_IP, f"Vista/{visitor}", visitor)
    for crawler in range(8):
        add_scraper_hits(f"crawler {crawler}", "examplebot/2.0")
    add_scraper_hits("disguised", "Vista/1.0")

    scores_df, metrics = automation.automated_traffic_scores(enriched(spark, hits))
    flagged = {
        row.ip_address: row.declared for row in scores_df.where("automated").collect()
    }
    assert flagged == {"disguised": False} | {
        f"crawler {crawler}": True for crawler in range(8)
    }
    assert metrics.accuracy > 0.9

    funnel_df = models.human_funnel(
        spark,
        write_dataset(tmp_path, [*hits, hit(-1, ts=None), hit(-2, ip_address=None)]),
    )
    assert_rows(funnel_df.select("last_step", "reached"), [(1, 300), (2, 180), (3, 60)])


def test_bot_detection_identifies_declared_crawlers_among_held_out_ips(sample):
    _, metrics = automation.automated_traffic_scores(sample.enriched_hits())
    assert metrics.area_under_roc > 0.95


def test_bot_detection_uses_request_rate_without_declared_crawlers(spark, tmp_path):
    human_hits = [
        hit(i, i % 4, ip_address=f"person {i}", referer=ORIGIN) for i in range(100)
    ]
    scraper_hits = [
        hit(100 + i, 2, i / 100, ip_address=f"scraper {i % 4}") for i in range(200)
    ]
    scores_df = models.automated_traffic_scores(
        spark, write_dataset(tmp_path, human_hits + scraper_hits)
    )
    assert {row.ip_address for row in scores_df.collect() if row.automated} == {
        f"scraper {i}" for i in range(4)
    }


def test_interleaved_visitors_behind_proxy_are_split_by_referrer(spark):
    rng = random.Random(8)
    hits = [hit(-1, ts=None, cookie=None), hit(-2, ip_address=None, cookie=None)]
    expected = {}
    for visitor in range(120):
        seconds = 40 * visitor
        referer = "https://search.example/"
        first_row_ord = len(hits)
        for step in range(1, rng.randrange(2, 6)):
            url = f"{DESKTOP_URLS[step]}?trip={visitor}"
            fields = {
                "url_path": url,
                "referer": referer,
                "source_file": daily(1 + visitor // 12),
            }
            if visitor % 2:
                expected[len(hits)] = first_row_ord
            hits.append(
                hit(
                    len(hits),
                    seconds=seconds,
                    cookie=None if visitor % 2 else cookie(visitor),
                    **fields,
                )
            )
            seconds = seconds + rng.randrange(90)
            referer = ORIGIN + url

    visitors_df, metrics = cookieless.assign_cookieless_visitors(enriched(spark, hits))
    assert_rows(visitors_df.select("row_ord", "visitor"), expected.items())
    assert metrics.accuracy == 1.0


def test_edge_case_cookieless_hits_each_get_one_visitor_with_same_ip(
    spark, awkward_data
):
    rows = models.split_cookieless_sessions(spark, awkward_data).collect()
    cookieless_hits_sql = f"WITH {HIT_CTES_SQL} SELECT row_ord, ip_address FROM valid WHERE cookie_id IS NULL"
    ip_by_row_ord = dict(query(awkward_data, cookieless_hits_sql))
    assert sorted(row.row_ord for row in rows) == sorted(ip_by_row_ord)
    assert all(ip_by_row_ord[row.visitor] == row.ip_address for row in rows)


def test_proxy_visitors_are_mostly_recovered_when_cookies_are_masked(spark):
    hits_df = Dataset(spark, get_sample_folder("sf0.01")).enriched_hits()
    is_proxy = col("ip_address").eqNullSafe(PROXY_IP)
    labelled_df = hits_df.where("cookie_id IS NOT NULL")
    visitors_df, _ = cookieless.assign_cookieless_visitors(
        labelled_df.withColumn("cookie_id", when(~is_proxy, col("cookie_id")))
    )
    rows = visitors_df.join(
        labelled_df.select("row_ord", "cookie_id"), "row_ord"
    ).collect()

    def count_pairs(*keys: str) -> int:
        return sum(
            size * (size - 1)
            for size in Counter(
                tuple(row[key] for key in keys) for row in rows
            ).values()
        )

    assert count_pairs("visitor", "cookie_id") > 0.9 * count_pairs("visitor")
    assert count_pairs("visitor", "cookie_id") > 0.8 * count_pairs("cookie_id")
