"""Shared training utilities for the text classifiers: holdout split, bounded sampling and calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, length, lit

from faretrail.llm.frames import normalized_text
from faretrail.runtime import WorkArea, get_parallelism


def held_out(n_folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the evaluation holdout, which contains about one document in ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: at most ``examples`` labelled documents and about ``characters`` characters in total."""

    examples: int
    characters: int


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    work_area: WorkArea,
) -> DataFrame:
    """Return a reproducible random sample of labelled documents: ``example``, full ``text`` and boolean ``label``.

    Labels other than 0 and 1 (including null) and ids with conflicting labels are ignored. Ids are deduplicated.
    """
    sampled_labels_df = (
        labels.filter(col(label_col).isin(0, 1) & col("doc_id").isNotNull())
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(avg(label_col).alias("share"))
        .filter("share IN (0, 1)")
        .selectExpr("doc_id", "xxhash64(doc_id) AS example", "share = 1 AS label")
        .orderBy("example")
        .limit(limits.examples)
    )
    sample_df = work_area.materialize(
        documents.select("doc_id", normalized_text().alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .repartition(get_parallelism(documents.sparkSession), "example")
        .groupBy("example", "label")
        .agg(F.min("text").alias("text"))
    )
    preceding_chars = F.sum("length").over(Window.orderBy("example")) - col("length")
    lengths_df = sample_df.select("example", length("text").alias("length")).withColumn(
        "before", preceding_chars
    )
    max_example_id = (
        lengths_df.filter(col("before") < limits.characters)
        .agg(F.max("example"))
        .first()[0]
    )
    return sample_df.filter(col("example") <= lit(max_example_id))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def calibrate(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, stiffness: float
) -> np.ndarray:
    """Fit logistic regression coefficients on a few ``features``, with L2 regularization towards ``prior``.

    Targets are smoothed as in Platt scaling, so perfectly separable classes still give finite odds. Runs Newton's
    method with backtracking line search until the loss stops decreasing.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return np.sum(
            np.logaddexp(0, logits) - targets * logits
        ) + stiffness / 2 * np.sum((coefficients - prior) ** 2)

    weights = np.array(prior, float)
    while True:
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - targets) + stiffness * (
            weights - prior
        )
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + stiffness * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while (improvement := compute_loss(weights) - compute_loss(weights - step)) < 0:
            step /= 2
        weights -= step
        if improvement < 1e-9:
            return weights
