"""Document quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are binary indicators of hashed n-grams: unigrams and bigrams of words and punctuation, plus token shape
n-grams up to length four, which capture all-caps text, symbol noise, menus and repeated words regardless of
vocabulary. Each indicator is scaled by its n-gram's log-count ratio between the classes, and a linear model with
hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008). Its output is calibrated to a probability
using out-of-fold margins.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from faretrail.llm.frames import Batches, map_batches, text_udf, workspace
from faretrail.llm.text import MARK, Tokens, distinct_pairs, lists_by_owner
from faretrail.llm.training import SampleLimits, calibrate, labelled_sample, sigmoid

FEATURE_BITS = 20
QUALITY_SAMPLE = SampleLimits(examples=10_000, characters=40_000_000)

_CHUNK_BYTES = 1 << 20
_FOLDS = 3
_SHAPE_TESTS = (
    pc.utf8_is_lower,
    pc.utf8_is_upper,
    pc.utf8_is_title,
    pc.utf8_is_digit,
    pc.utf8_is_alpha,
)
_SHORT_WORD, _LONG_WORD = 3, 24
_REPEATED = 1 << 10


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (document index, feature index) pairs as two arrays."""
    tokens = Tokens.words(texts, with_marks=True)
    token_hashes = tokens.folded_hashes()
    lengths = pc.utf8_length(tokens.vocabulary).to_numpy()
    shape_flags = [
        predicate(tokens.vocabulary).to_numpy(zero_copy_only=False)
        for predicate in _SHAPE_TESTS
    ]
    shape_flags += [lengths <= _SHORT_WORD, lengths > _LONG_WORD]
    shapes = np.packbits(shape_flags, axis=0)[0].astype(np.uint64)[tokens.codes]
    shapes[1:][
        (token_hashes[1:] == token_hashes[:-1]) & (np.diff(tokens.owners) == 0)
    ] = _REPEATED
    shapes = np.where(tokens.kinds == MARK, ~token_hashes, shapes)
    ngrams = [tokens.ngrams(token_hashes, n) for n in (1, 2)] + [
        tokens.ngrams(shapes, n) for n in (1, 2, 3, 4)
    ]
    doc_indices, hashes = map(np.concatenate, zip(*ngrams))
    return distinct_pairs(doc_indices, hashes >> (64 - FEATURE_BITS))


@dataclass(frozen=True)
class SvmConfig:
    """SVM hyperparameters: ``cost`` penalises margin violations and ``smoothing`` is added to each count.

    N-grams that appear in fewer than ``min_examples`` examples are ignored. Coordinate descent stops when no
    coordinate's projected gradient exceeds ``tolerance``.
    """

    cost: float = 1.0
    smoothing: float = 1.0
    min_examples: int = 3
    tolerance: float = 0.01

    def log_count_ratios(
        self, examples: list[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Return the log ratio of each feature's frequency in positive versus negative examples."""
        counts = np.zeros((2, 1 << FEATURE_BITS))
        for features, label in zip(examples, labels.tolist()):
            counts[int(label), features] += 1
        class_sizes = np.array([[(~labels).sum()], [labels.sum()]]) + 1
        # Smoothing in proportion to class size keeps rare n-grams neutral instead of favouring the minority class.
        frequencies = counts / class_sizes + 2 * self.smoothing / class_sizes.sum()
        return np.where(
            counts.sum(axis=0) >= self.min_examples,
            np.log(frequencies[1] / frequencies[0]),
            0,
        )

    def descend(
        self, rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the weights and bias that minimise the hinge loss on sparse ``(features, values)`` rows.

        After each full pass, the active set shrinks to the examples whose duals changed, until those converge.
        """
        weights = np.zeros(1 << FEATURE_BITS)
        bias = 0.0
        duals = [0.0] * len(rows)
        hessian_diag = [values @ values + 1 for _, values in rows]
        rng = np.random.default_rng(0)
        active_set = range(len(rows))
        while True:
            updated_indices, max_gradient = [], 0.0
            for index in rng.permutation(active_set).tolist():
                features, values = rows[index]
                gradient = signs[index] * (weights[features] @ values + bias) - 1
                dual = min(
                    max(duals[index] - gradient / hessian_diag[index], 0.0), self.cost
                )
                if dual != duals[index]:
                    step, duals[index] = (dual - duals[index]) * signs[index], dual
                    weights[features] += step * values
                    bias += step
                    updated_indices.append(index)
                    max_gradient = max(max_gradient, abs(gradient))
            if max_gradient <= self.tolerance and len(active_set) == len(rows):
                return weights, bias
            active_set = (
                updated_indices if max_gradient > self.tolerance else range(len(rows))
            )

    def fit(self, examples: list[np.ndarray], labels: np.ndarray) -> "QualityModel":
        """Fit an uncalibrated model on examples given as arrays of feature indices."""
        ratios = self.log_count_ratios(examples, labels)
        rows = []
        for features in examples:
            nonzero = features[ratios[features] != 0]
            rows.append(
                (
                    nonzero,
                    (
                        ratios[nonzero]
                        / _vector_norm(ratios[nonzero] @ ratios[nonzero])
                    ).astype("f4"),
                )
            )
        weights, bias = self.descend(rows, np.where(labels, 1.0, -1.0))
        return QualityModel(ratios.astype("f4"), weights.astype("f4"), bias)


def _vector_norm(sum_of_squares: np.ndarray) -> np.ndarray:
    """Return the smoothed L2 norm used to put the margins of long and short texts on the same scale."""
    return np.sqrt(sum_of_squares + 1)


@dataclass(frozen=True)
class QualityModel:
    """Fixed-size linear model with a log-count ratio and a weight for each of the ``2 ** FEATURE_BITS`` features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(
        self, doc_indices: np.ndarray, features: np.ndarray, n_docs: int
    ) -> np.ndarray:
        """Return the signed distance from the decision boundary for each of ``n_docs`` documents."""
        values = self.ratios[features]
        dot_products = np.bincount(doc_indices, values * self.weights[features], n_docs)
        return (
            dot_products
            / _vector_norm(np.bincount(doc_indices, values * values, n_docs))
            + self.bias
        )

    def score(self) -> Column:
        """Return a column with the probability that the full ``text`` is high quality. No other column is read.

        Null or empty texts have no features and are scored from the bias alone. Equal texts get equal scores.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    broadcast_model.value.margins(*ngram_indicators(texts), len(texts))
                )
            )

        return text_udf(predict_proba, "double", _CHUNK_BYTES)


def fit_calibrated(
    examples: list[np.ndarray], labels: np.ndarray, config: SvmConfig
) -> QualityModel:
    """Fit a model and calibrate its margins to log odds using cross-validation."""
    folds = np.arange(len(examples)) % _FOLDS
    margins = np.zeros(len(examples))
    for fold in range(_FOLDS):
        model = config.fit(
            [examples[index] for index in np.flatnonzero(folds != fold)],
            labels[folds != fold],
        )
        for index in np.flatnonzero(folds == fold):
            margins[index] = model.margins(
                np.zeros(len(examples[index]), int), examples[index], 1
            )[0]
    inputs = np.column_stack([margins, np.ones(len(margins))])
    slope, intercept = calibrate(
        inputs, labels, prior=np.array([3.0, 0.0]), stiffness=0.1
    ).tolist()
    model = config.fit(examples, labels)
    return QualityModel(
        model.ratios, slope * model.weights, slope * model.bias + intercept
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: SvmConfig = SvmConfig(),
    sample_limits: SampleLimits = QUALITY_SAMPLE,
) -> QualityModel:
    """Train on a sample, capped by ``sample_limits``, of the documents with a ``quality`` of 0 or 1 in ``labels``.

    Features are extracted in parallel, and coordinate descent runs in a single task. With no labelled documents,
    every text scores 0.5; with only one class, all scores are biased towards that class.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        doc_indices, features = ngram_indicators(texts)
        return lists_by_owner(doc_indices, features.astype(np.int32), len(texts))

    def fit_partition(batches: Batches) -> Batches:
        examples, example_labels = [], []
        for batch in batches:
            examples += [features.values.to_numpy() for features in batch["features"]]
            example_labels += batch["label"].to_pylist()
        model = fit_calibrated(examples, np.array(example_labels, bool), config)
        model_row = {
            "ratios": model.ratios.tobytes(),
            "weights": model.weights.tobytes(),
            "bias": model.bias,
        }
        yield pa.RecordBatch.from_pylist([model_row])

    with workspace(documents.sparkSession) as work_area:
        sample = (
            labelled_sample(documents, labels, "quality", sample_limits, work_area)
            .select(
                "example",
                "label",
                text_udf(extract_features, "array<int>", _CHUNK_BYTES).alias(
                    "features"
                ),
            )
            .repartition(1)
            .sortWithinPartitions("example")
        )
        model_rows = map_batches(
            sample, fit_partition, "ratios binary, weights binary, bias double"
        ).collect()
    if not model_rows:
        return config.fit([], np.zeros(0, bool))
    ratios, weights, bias = model_rows[0]
    return QualityModel(np.frombuffer(ratios, "f4"), np.frombuffer(weights, "f4"), bias)
