"""Predict which booking page a visitor opens next, or whether they exit."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from faretrail.analytics.journeys import EXIT, START, page_views
from faretrail.models.learning import in_newest_files
from faretrail.operators.enrich import valid_hits
from faretrail.operators.sessions import SESSION_KEY, TIME_ORDER
from faretrail.operators.slicing import with_adjacent_rows
from faretrail.runtime import materialize

logger = logging.getLogger(__name__)

CONTEXT_COLUMNS = ("page", "previous_page", "failed", "hurried")


def view_contexts(hits: DataFrame) -> DataFrame:
    """Return every page view with its ``next_page`` and the context features available at view time.

    These are the previous page, a server error flag, and whether the view came within seconds of the previous one.
    """
    views = page_views(
        hits.withColumn("failed", expr("coalesce(response_code >= 500, false)")),
        "failed",
    )
    return with_adjacent_rows(
        views, SESSION_KEY, TIME_ORDER, ["page", "ts"]
    ).selectExpr(
        "source_file",
        "row_ord",
        "page",
        f"coalesce(previous.page, '{START}') AS previous_page",
        "failed",
        "coalesce(ts - previous.ts < INTERVAL 5 SECONDS, false) AS hurried",
        f"coalesce(next.page, '{EXIT}') AS next_page",
    )


def predict(
    training_views: DataFrame, views: DataFrame, z_threshold: float = 2.0
) -> DataFrame:
    """Add ``predicted_page`` to ``views`` using a Markov model with back-off, fitted on ``training_views``.

    A page's most frequent successor is predicted unless the full context favours another by more than
    ``z_threshold`` standard errors, which guards against overfitting to sparse contexts.
    """
    transition_counts = materialize(
        training_views.groupBy(*CONTEXT_COLUMNS, "next_page").count()
    )
    baseline_predictions = (
        transition_counts.groupBy("page", "next_page")
        .agg(expr("sum(count) AS count"))
        .groupBy("page")
        .agg(expr("min_by(next_page, struct(-count, next_page)) AS usual_page"))
    )
    context_overrides = (
        transition_counts.join(baseline_predictions, "page")
        .groupBy(*CONTEXT_COLUMNS)
        .agg(
            expr("min_by(next_page, struct(-count, next_page)) AS preferred_page"),
            expr("max(count) AS preferred"),
            expr("sum(IF(next_page = usual_page, count, 0)) AS usual"),
        )
        .filter(expr("(preferred - usual) / sqrt(preferred + usual)") > z_threshold)
    )
    return (
        views.join(baseline_predictions, "page", "left")
        .join(context_overrides, list(CONTEXT_COLUMNS), "left")
        .selectExpr(
            *views.columns,
            f"coalesce(preferred_page, usual_page, '{EXIT}') AS predicted_page",
        )
    )


def next_page_prediction(hits: DataFrame) -> tuple[DataFrame, float | None]:
    """Train on all but the three newest files; return the predictions and accuracy for the held-out files."""
    is_test = in_newest_files(valid_hits(hits))
    views = materialize(view_contexts(hits))
    predictions = predict(views.filter(~is_test), views.filter(is_test))
    accuracy = predictions.selectExpr("avg(int(next_page = predicted_page))").first()[0]
    logger.info("next-page accuracy on the newest files: %s", accuracy)
    return (
        predictions.select("row_ord", "page", "next_page", "predicted_page"),
        accuracy,
    )
