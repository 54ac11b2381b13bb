"""Queries that train and apply models on a dataset. Evaluation metrics are logged."""

from pyspark.sql import DataFrame, SparkSession

from faretrail.analytics.funnels import funnel_conversion
from faretrail.models import (
    automation,
    cookieless,
    forecast,
    next_page,
    odds,
    propensity,
    segments,
)
from faretrail.runtime import materialize, new_scratch_path
from faretrail.sources.dataset import Dataset


def booking_propensity(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict booking probability per session in the three latest files, saving the model to ``model_path``."""
    hits = Dataset(spark, data_dir).enriched_hits()
    return propensity.booking_propensity(
        hits, model_path or new_scratch_path(spark, "propensity")
    )[0]


def conversion_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the booking odds ratio for each channel, continent and hour."""
    return odds.conversion_odds(Dataset(spark, data_dir).sessions())


def next_page_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next page for each page view in the three latest files."""
    return next_page.next_page_prediction(Dataset(spark, data_dir).enriched_hits())[0]


def session_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each session a segment from 0 to 4 and write the segment profiles to ``output``."""
    segmented = segments.segment_sessions(Dataset(spark, data_dir).sessions())
    materialize(segments.segment_profiles(segmented), output)
    return segmented.select("id", "segment")


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly session counts for the latest week."""
    return forecast.forecast_last_week(Dataset(spark, data_dir).sessions())[0]


def automated_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score crawler-like activity per IP address and day."""
    return automation.automated_traffic_scores(
        Dataset(spark, data_dir).enriched_hits()
    )[0]


def human_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel, excluding an IP address's hits on days it is flagged as automated."""
    dataset = Dataset(spark, data_dir)
    hits = dataset.enriched_hits()
    scores, _ = automation.automated_traffic_scores(hits)
    return funnel_conversion(automation.human_sessions(hits, scores), dataset.steps())


def split_cookieless_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hit without a session cookie to its most likely visitor."""
    return cookieless.assign_cookieless_visitors(
        Dataset(spark, data_dir).enriched_hits()
    )[0]
