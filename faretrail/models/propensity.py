"""Predict the probability that a session ends in a booking, using only its first request."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, isnotnull, when

from faretrail.functions.clock import local_hour
from faretrail.functions.web import is_bot_user_agent, is_booking, referrer_source
from faretrail.models.learning import (
    ClassificationMetrics,
    fit_logistic,
    in_newest_files,
    evaluate_predictions,
    with_probability,
)
from faretrail.operators.sessions import session_entries
from faretrail.runtime import materialize
from faretrail.settings import DEFAULT_SITE, Site

logger = logging.getLogger(__name__)

FEATURES = (
    "source",
    "page",
    "continent_code",
    "day_part",
    "device",
    "has_cookie",
    "failed",
)


def first_request_features(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per session with the ``booked`` label and the features of its earliest hit."""
    flagged_hits = hits.withColumns(
        {"has_cookie": isnotnull("cookie_id"), "failed": expr("response_code >= 500")}
    )
    entries = session_entries(
        flagged_hits,
        ["referer", "page", "continent_code", "user_agent", "has_cookie", "failed"],
    )
    device = when(is_bot_user_agent("user_agent"), "robot").when(
        col("user_agent").contains("Mobile"), "mobile"
    )
    return entries.select(
        "source_file",
        "ip_address",
        "session_id",
        is_booking(site).alias("booked"),
        referrer_source("referer").alias("source"),
        "page",
        "continent_code",
        floor(local_hour("session_start_time", site) / 3)
        .cast("string")
        .alias("day_part"),
        device.otherwise("desktop").alias("device"),
        "has_cookie",
        "failed",
    )


def train(sessions: DataFrame, model_path: str) -> None:
    """Fit the model on the output of :func:`first_request_features` and save it. The path must not exist yet."""
    fit_logistic(sessions, FEATURES, "booked").save(model_path)


def score(sessions: DataFrame, model_path: str) -> DataFrame:
    """Predict each session's booking probability with the saved model. Null and unseen values count as average."""
    return with_probability(sessions, PipelineModel.load(model_path)).drop(*FEATURES)


def booking_propensity(
    hits: DataFrame, model_path: str, site: Site = DEFAULT_SITE
) -> tuple[DataFrame, ClassificationMetrics]:
    """Train on all but the three newest files, then score the held-out sessions and evaluate the predictions."""
    sessions = materialize(first_request_features(hits, site))
    is_test = in_newest_files(sessions)
    train(sessions.filter(~is_test), model_path)
    scored = score(sessions.filter(is_test), model_path)
    metrics = evaluate_predictions(scored, "booked")
    logger.info("booking propensity on the newest files: %s", metrics)
    return scored, metrics
