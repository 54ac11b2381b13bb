"""Estimate the effect of channel, continent and hour on the odds of booking, each controlling for the others."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_prepend,
    count_if,
    explode,
    expr,
    lit,
    transform,
)

from faretrail.functions.clock import local_hour
from faretrail.functions.text import normalize_geo_label
from faretrail.functions.web import is_booking
from faretrail.models import learning
from faretrail.runtime import WorkArea, collect_at_most, create_literal_df
from faretrail.settings import DEFAULT_SITE, Site

FACTORS = ("channel", "continent", "hour")
# A Newton step solves one equation per level. Exceeding this limit is an error, as in Spark ML's own solver.
MAX_LEVELS = 4096


def conversion_odds(
    sessions: DataFrame, site: Site = DEFAULT_SITE, penalty: float = 0.001
) -> DataFrame:
    """Return the odds ratio of every factor level, from an L2-regularised logistic regression on all sessions.

    The fit minimises the mean logistic loss plus ``penalty / 2`` times the squared weights. Counts per
    combination of levels are sufficient statistics, so they are computed in one pass and each
    iteration aggregates over them.
    """
    spark = sessions.sparkSession
    terms_sql = ", ".join(f"'{factor}=' || {factor}" for factor in FACTORS)
    with WorkArea(spark) as work_area:
        grouped_counts = work_area.materialize(
            sessions.groupBy(
                "channel",
                normalize_geo_label("continent_code").alias("continent"),
                local_hour("session_start_time", site).alias("hour"),
            )
            .agg(
                expr("count(*) AS sessions"),
                count_if(is_booking(site)).alias("bookings"),
            )
            .selectExpr(f"array({terms_sql}) AS terms", "sessions", "bookings")
        )
        level_counts = (
            grouped_counts.withColumn("term", explode("terms"))
            .groupBy("term")
            .agg(expr("sum(sessions) AS sessions"), expr("sum(bookings) AS bookings"))
        )
        levels = sorted(collect_at_most(level_counts, MAX_LEVELS, "factor levels"))
        term_names = [level.term for level in levels]
        booking_sum = sum(level.bookings for level in levels)
        session_sum = sum(level.sessions for level in levels)
        weights = (
            _fit_weights(grouped_counts, term_names, penalty, booking_sum / session_sum)
            if 0 < booking_sum < session_sum
            else np.zeros(len(term_names))
        )
    rows = [
        (*level.term.split("=", 1), level.sessions, level.bookings, odds_ratio)
        for level, odds_ratio in zip(levels, np.exp(weights).tolist())
    ]
    output_schema = "factor string, level string, sessions bigint, bookings bigint, odds_ratio double"
    return create_literal_df(spark, rows, output_schema)


def _mean_loss(
    grouped_counts: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean logistic loss with its gradient and Hessian, aggregated in Spark per pair of levels."""
    weights_array = expr(
        f"array({', '.join(f'{weight!r}D' for weight in weights.tolist())})"
    )
    pair_sums = (
        grouped_counts.withColumn(
            "logit",
            aggregate("codes", lit(0.0), lambda acc, code: acc + weights_array[code]),
        )
        .selectExpr("*", "1 / (1 + exp(-logit)) AS chance", "explode(codes) AS row")
        .selectExpr("*", "explode(codes) AS column")
        .groupBy("row", "column")
        .agg(
            expr("sum(sessions)"),
            expr(
                "sum(sessions * (greatest(logit, 0) + log1p(exp(-abs(logit)))) - bookings * logit)"
            ),
            expr("sum(sessions * chance - bookings)"),
            expr("sum(sessions * chance * (1 - chance))"),
        )
    )
    stats = np.zeros((4, len(weights), len(weights)))
    for row, column, *values in pair_sums.collect():
        stats[:, row, column] = values
    _, loss, gradient, hessian = stats / stats[0, 0, 0]
    return loss[0, 0], gradient.diagonal(), hessian


def _fit_weights(
    grouped_counts: DataFrame,
    term_names: Sequence[str],
    penalty: float,
    base_rate: float,
) -> np.ndarray:
    """Fit the weights by damped Newton steps, starting from ``base_rate``. Code 0 is the unpenalised intercept."""
    codes = transform(
        "terms", lambda term: array_position(lit(list(term_names)), term).cast("int")
    )
    grouped_counts = grouped_counts.withColumn("codes", array_prepend(codes, 0))
    l2_penalties = np.array([0.0] + [penalty] * len(term_names))
    weights = np.zeros(len(l2_penalties))
    step = np.zeros(len(l2_penalties))
    best_loss = np.inf
    weights[0] = np.log(base_rate / (1 - base_rate))
    for _ in range(learning.MAX_ITERATIONS):
        trial_weights = weights - step
        loss, gradient, hessian = _mean_loss(grouped_counts, trial_weights)
        loss += l2_penalties @ trial_weights**2 / 2
        if loss > best_loss + 1e-14:
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        step = np.linalg.solve(
            hessian + np.diag(l2_penalties), gradient + l2_penalties * weights
        )
        if np.abs(step).max() < 1e-5:
            return (weights - step)[1:]
    raise learning.ConvergenceError(
        f"the odds did not settle in {learning.MAX_ITERATIONS} steps"
    )
