"""Shared model utilities: train/test splitting, logistic regression and evaluation metrics."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from faretrail.runtime import WorkArea, create_literal_df

SCORE_BINS = 10_000
# A fit fails if it has not converged to its tolerance after this many iterations.
MAX_ITERATIONS = 2000


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not converge to its tolerance."""


class ClassificationMetrics(NamedTuple):
    """Binary classification metrics on held-out data. A metric that is undefined for the data is ``None``."""

    rows: int
    area_under_roc: float | None
    log_loss: float | None
    accuracy: float | None


def in_newest_files(rows: DataFrame, num_files: int = 3) -> Column:
    """Return a predicate matching the newest ``num_files`` source files in ``rows``, used as the test set."""
    newest_files = (
        rows.select("source_file")
        .distinct()
        .orderBy(desc("source_file"))
        .take(num_files)
    )
    return col("source_file").isin([row.source_file for row in newest_files])


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    hash_bits: int = 14,
    weight: Column | None = None,
) -> PipelineModel:
    """Fit an L2-regularised logistic regression on hashed features, one-hot encoding the non-numeric ones.

    Identical examples are first aggregated into one weighted row. The penalty is equivalent to a standard normal
    prior on each coefficient, so its effect shrinks as the data grows. A pseudo-count of 0.5 is added per label,
    which keeps probabilities away from 0 and 1 and lets the fit succeed on single-class or empty data.
    """
    spark = examples.sparkSession
    prior = create_literal_df(
        spark, [(0.0, 0.5), (1.0, 0.5)], "label double, weight double"
    )
    weighted_examples = (
        examples.groupBy(*features, expr(f"double({label_col}) AS label"))
        .agg(F.sum(lit(1.0) if weight is None else weight).alias("weight"))
        .unionByName(prior, allowMissingColumns=True)
    )
    with WorkArea(spark) as work_area:
        weighted_examples = work_area.materialize(weighted_examples)
        total_weight = weighted_examples.agg(F.sum("weight")).first()[0]
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="_features", numFeatures=1 << hash_bits
        )
        regression = LogisticRegression(
            featuresCol="_features",
            weightCol="weight",
            probabilityCol="_probabilities",
            rawPredictionCol="",
            predictionCol="",
            regParam=1 / total_weight,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-6,
        )
        model = Pipeline(stages=[hasher, regression]).fit(weighted_examples)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"the logistic fit did not settle in {MAX_ITERATIONS} iterations"
        )
    return model


def with_probability(
    rows: DataFrame, model: PipelineModel, name: str = "probability"
) -> DataFrame:
    """Add each row's positive-class probability, as predicted by a model from :func:`fit_logistic`."""
    return model.transform(rows).select(
        *rows.columns, vector_to_array(col("_probabilities"))[1].alias(name)
    )


def evaluate_predictions(
    scored: DataFrame, label_col: str, probability_col: str = "probability"
) -> ClassificationMetrics:
    """Evaluate probabilities against a boolean label, using a fixed-size histogram built in one pass."""
    bins = (
        scored.groupBy(expr(f"floor({probability_col} * {SCORE_BINS}) AS bin"))
        .agg(
            expr(f"count_if({label_col}) AS positives"),
            expr(f"count_if(NOT {label_col}) AS negatives"),
            expr(
                f"-sum(ln(greatest(IF({label_col}, {probability_col}, 1 - {probability_col}), 1e-15))) AS loss"
            ),
        )
        .collect()
    )
    positives = negatives = num_correct = 0
    concordant_pairs = 0.0
    for row in sorted(bins):
        concordant_pairs += row.positives * (negatives + row.negatives / 2)
        positives += row.positives
        negatives += row.negatives
        num_correct += row.positives if 2 * row.bin >= SCORE_BINS else row.negatives
    num_rows = positives + negatives
    return ClassificationMetrics(
        num_rows,
        concordant_pairs / (positives * negatives) if positives and negatives else None,
        sum(row.loss for row in bins) / num_rows if num_rows else None,
        num_correct / num_rows if num_rows else None,
    )
