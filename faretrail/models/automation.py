"""Score bot-like behaviour per IP address and day, so that reports can exclude automated traffic.

Some IP-days are clearly automated: the user agent identifies a bot, or pages are viewed faster than a person can
read. These serve as labels for a model trained only on behavioural features, which then also detects slower
scrapers that spoof browser user agents.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, when, xxhash64

from faretrail.functions.clock import local_date
from faretrail.functions.web import is_bot_user_agent
from faretrail.models.learning import (
    ClassificationMetrics,
    fit_logistic,
    evaluate_predictions,
    with_probability,
)
from faretrail.operators.enrich import valid_hits
from faretrail.operators.sessions import (
    SESSION_KEY,
    finalize_sessions,
    merge_session_parts,
    aggregate_partial_sessions,
)
from faretrail.operators.slicing import slice_count
from faretrail.runtime import materialize
from faretrail.settings import DEFAULT_SITE, Site

logger = logging.getLogger(__name__)

BEHAVIOUR_FEATURES = (
    "log_pace",
    "log_hits_per_person",
    "unreferred_share",
    "fare_share",
    "asset_share",
    "cookieless_share",
)
BOT_VIEWS_PER_MINUTE = 20


def daily_address_features(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compute request rate, page, cookie and user agent features per IP address and local date, using exact counts."""
    return (
        valid_hits(hits)
        .groupBy("ip_address", local_date("ts", site).alias("local_date"))
        .agg(
            expr("count(*) AS hits"),
            expr("count_if(step > 0) AS views"),
            expr("count(DISTINCT hour(ts) * 60 + minute(ts)) AS active_minutes"),
            expr("count(DISTINCT session_id) AS sessions"),
            expr("count(DISTINCT user_agent) AS agents"),
            expr("avg(int(coalesce(referer, '-') = '-')) AS unreferred_share"),
            expr(f"avg(int(step = {site.fare_step:d})) AS fare_share"),
            expr("avg(int(step = 0)) AS asset_share"),
            expr("avg(int(cookie_id IS NULL)) AS cookieless_share"),
            (2 * count_if(is_bot_user_agent("user_agent")) > count("*")).alias(
                "declared"
            ),
        )
        # Normalize the request rate by estimated user count, so that a shared gateway is not mistaken for a bot.
        .withColumn("people", expr("greatest(sessions, agents)"))
        .withColumns(
            {
                "log_pace": expr("ln(1 + hits / (active_minutes * people))"),
                "log_hits_per_person": expr("ln(1 + hits / people)"),
                "obvious": expr(
                    f"declared OR views >= {BOT_VIEWS_PER_MINUTE} * active_minutes * people"
                ),
            }
        )
    )


def automated_traffic_scores(
    hits: DataFrame, site: Site = DEFAULT_SITE, threshold: float = 0.5
) -> tuple[DataFrame, ClassificationMetrics]:
    """Score each IP-day from 0 to 1, and evaluate the scores on a 20% holdout of IP addresses.

    An IP-day is ``automated`` if its user agent identifies a bot (``declared``) or its ``behaviour_score`` exceeds
    ``threshold``. Positive (``obvious``) examples are rare, so they are upweighted to a tenth of the negatives'
    total weight. Metrics use ``declared`` as ground truth, since no feature exposes the user agent's content.
    """
    features_df = materialize(daily_address_features(hits, site))
    is_holdout = expr("pmod(xxhash64(ip_address), 5) = 0")
    train_df = features_df.filter(~is_holdout)
    n_positive, n_negative = train_df.selectExpr(
        "count_if(obvious)", "count_if(NOT obvious)"
    ).first()
    class_weight = when(
        col("obvious"), max(1.0, n_negative / 10 / max(n_positive, 1))
    ).otherwise(1.0)
    model = fit_logistic(
        train_df, BEHAVIOUR_FEATURES, "obvious", hash_bits=10, weight=class_weight
    )
    scored_df = with_probability(features_df, model, "behaviour_score")
    metrics = evaluate_predictions(
        scored_df.filter(is_holdout), "declared", "behaviour_score"
    )
    logger.info(
        "finding declared crawlers among held-out addresses by their behaviour: %s",
        metrics,
    )
    is_automated = (col("declared") | (col("behaviour_score") > threshold)).alias(
        "automated"
    )
    return (
        scored_df.select(
            "ip_address",
            "local_date",
            "hits",
            "declared",
            "behaviour_score",
            is_automated,
        ),
        metrics,
    )


def human_sessions(
    hits: DataFrame, scores: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Build sessions from hits, excluding those on an IP-day flagged as automated.

    Hits are pre-aggregated per session and date before the join with the flags. The join key is salted to avoid
    skew from IP addresses with many sessions, and each flag is replicated only to the salts present for its IP-day.
    """
    n_salts = slice_count(hits.sparkSession)
    join_keys = ["ip_address", "local_date"]
    dated_hits_df = valid_hits(hits).withColumn("local_date", local_date("ts", site))
    partial_sessions_df = materialize(
        aggregate_partial_sessions(
            dated_hits_df, keys=(*SESSION_KEY, "local_date")
        ).withColumn("salt", xxhash64("session_id") % n_salts)
    )
    flagged_df = (
        partial_sessions_df.select(*join_keys, "salt")
        .distinct()
        .join(scores.filter("automated").select(*join_keys), join_keys)
    )
    return finalize_sessions(
        merge_session_parts(
            partial_sessions_df.join(flagged_df, [*join_keys, "salt"], "left_anti")
        )
    )
