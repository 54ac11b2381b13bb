"""Forecast a week of hourly session counts from the preceding weeks."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from faretrail.analytics.traffic import hourly_sessions
from faretrail.runtime import materialize

logger = logging.getLogger(__name__)

WEEK_HOURS = 168


def forecast_last_week(sessions: DataFrame) -> tuple[DataFrame, float | None]:
    """Forecast the latest 168 hours from earlier data only; return the forecast and its mean absolute error.

    Each hour's forecast is the median of the same weekday and hour over all earlier weeks, scaled by the
    median daily ratio of the last training week to that seasonal profile. Medians are robust to a missing
    or duplicated day, and the scale factor accounts for growth.
    """
    hourly_counts = materialize(
        hourly_sessions(sessions, min_hours=WEEK_HOURS)
        .withColumn("last_hour", F.max("hour_start").over(Window.partitionBy()))
        .withColumn("age", expr("(last_hour - hour_start) div INTERVAL 1 HOUR"))
        .selectExpr(
            "hour_start",
            "sessions",
            f"age div {WEEK_HOURS} AS weeks_ago",
            f"age % {WEEK_HOURS} AS slot",
        )
    )
    seasonal_profile = (
        hourly_counts.filter("weeks_ago > 0")
        .groupBy("slot")
        .agg(
            expr("median(sessions) AS typical"),
            expr("min_by(sessions, weeks_ago) AS latest"),
        )
    )
    scale = (
        seasonal_profile.groupBy(expr("slot div 24"))
        .agg(
            expr("(sum(latest) + 1) / (sum(typical) + 1) AS ratio"),
            expr("avg(typical) AS level"),
        )
        .selectExpr(
            "coalesce(median(ratio), 1) AS ratio", "coalesce(median(level), 0) AS level"
        )
        .first()
    )
    # With less than a week of history, some slots have no profile and fall back to the overall level.
    forecast = (coalesce("typical", lit(scale.level)) * scale.ratio).alias("forecast")
    predictions = (
        hourly_counts.filter("weeks_ago = 0")
        .join(seasonal_profile, "slot", "left")
        .select("hour_start", "sessions", forecast)
    )
    mae = predictions.selectExpr("avg(abs(sessions - forecast))").first()[0]
    logger.info("mean absolute error of the hourly forecast: %s", mae)
    return predictions, mae
