"""Tests for the quality and toxicity classifiers: individual components and accuracy on held-out labels.

All insults, threats and low-quality texts are synthetic test data.
"""

import math
import random
import zlib
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame

from faretrail.llm import grammar, queries
from faretrail.llm.corpus import Corpus
from faretrail.llm.frames import workspace
from faretrail.llm.quality import SvmConfig, train_quality_model
from faretrail.llm.toxicity import ToxicityModel, train_toxicity_model
from faretrail.llm.training import SampleLimits, calibrate, labelled_sample, sigmoid
from faretrail.runtime import create_literal_df
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import get_sample_folder

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize(
    "query, label, threshold, least_f1",
    [
        (queries.quality_scores, "quality", 0.3, 0.97),
        (queries.toxicity_scores, "toxic", 0.5, 0.93),
    ],
)
def test_meets_minimum_f1_on_held_out_labels(spark, query, label, threshold, least_f1):
    folder = get_sample_folder("sf0.1")
    scores = query(spark, folder).toPandas()
    assert (
        len(scores) == Corpus(spark, folder).documents().count()
        and scores.score.between(0, 1).all()
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert list(scores.predicted) == list(scores.score >= threshold)
    assert (
        not Corpus(spark, folder)
        .training_labels()
        .toPandas()
        .doc_id.isin(scores.doc_id[scores.held_out])
        .any()
    )
    test_set = scores[scores.held_out].merge(
        pd.read_parquet(f"{folder}/labels.parquet")
    )
    for class_value in (0, 1):
        predicted = test_set.predicted == class_value
        actual = test_set[label] == class_value
        assert (
            2 * (predicted & actual).sum() / (predicted.sum() + actual.sum())
            >= least_f1
        )


def test_labelled_sample_respects_limits_and_skips_invalid_labels(spark):
    docs = documents(spark, [*enumerate(["ten chars."] * 30), (3, "ten chars.")])
    invalid_labels = [
        (0, None, 0),
        (1, 2, 0),
        (2, 0, 0),
        (2, 1, 0),
        (None, 1, 0),
        (99, 1, 0),
    ]
    labels = create_literal_df(
        spark,
        [*invalid_labels, *((doc_id, doc_id % 2, 0) for doc_id in (3, *range(3, 30)))],
        LABEL_SCHEMA,
    )
    with workspace(spark) as ws:
        limits = SampleLimits(100, 1000), SampleLimits(5, 1000), SampleLimits(100, 70)
        assert [
            labelled_sample(docs, labels, "quality", limit, ws).count()
            for limit in limits
        ] == [27, 5, 7]


def test_calibration_recovers_true_coefficients():
    rng = np.random.default_rng(11)
    features = np.column_stack([rng.normal(size=20_000), np.ones(20_000)])
    labels = rng.random(20_000) < sigmoid(features @ [2, -1])
    assert calibrate(features, labels, np.array([-9.0, 9.0]), 0.1) == pytest.approx(
        [2, -1], abs=0.1
    )


def test_log_count_ratios_compare_feature_frequencies_between_classes():
    examples = [
        np.array(features) for features in ([0, 1], [0, 1], [0, 3], [1, 2], [1, 2], [2])
    ]
    ratios = SvmConfig().log_count_ratios(examples, np.arange(6) < 3)
    assert ratios[:4] == pytest.approx([math.log(4), 0, -math.log(4), 0])


def test_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(12)
    points = rng.normal(size=(80, 3))
    labels = np.sign(points @ [1, -2, 0] + rng.normal(size=80))
    weights, bias = SvmConfig(tolerance=1e-7).descend(
        [(np.arange(3), point) for point in points], labels
    )

    def loss(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + np.maximum(0, 1 - labels * (points @ params[:3] + params[3])).sum()
        )

    fitted = np.append(weights[:3], bias)
    assert all(
        loss(fitted) <= loss(fitted + perturbation)
        for perturbation in rng.normal(scale=0.01, size=(2000, 4))
    )


def test_models_train_on_text_only_and_score_edge_cases(spark):
    rng = random.Random(13)
    words = vocabulary(rng)

    def generate_text(*extra_words: str) -> str:
        return " ".join([*rng.choices(words, k=40), *extra_words]) + "."

    rows = [(generate_text(), 1, 0) for _ in range(80)]
    rows += [(generate_text(f"grumb{rng.choice(words)}"), 1, 1) for _ in range(12)]
    rows += [(generate_text().upper().replace(" ", "!! "), 0, 0) for _ in range(20)] + [
        (None, 0, 0),
        ("", None, None),
    ]
    labels = create_literal_df(
        spark, [(doc_id, *row[1:]) for doc_id, row in enumerate(rows)], LABEL_SCHEMA
    )
    docs = with_conflicting_columns(documents(spark, [row[0] for row in rows]))
    labels = with_conflicting_columns(labels)
    quality_model = train_quality_model(docs, labels)
    toxicity_model = train_toxicity_model(docs, labels)

    long_text = "\n".join(generate_text() for _ in range(3000))
    texts = [
        generate_text(),
        "NEW!! JUNK!! HERE!! TOO!!",
        generate_text("grumbnew. You grumbest"),
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    unseen_df = with_conflicting_columns(documents(spark, texts))
    scores = unseen_df.select(
        quality_model.score(), toxicity_model.assess()["score"]
    ).collect()
    clean, low_quality, toxic, long, null, empty = scores[:6]
    assert toxicity_model.stems == ["grumb"]
    assert min(clean[0], long[0]) > 0.7 > 0.3 > low_quality[0] and toxic[1] > 0.5 > max(
        clean[1], low_quality[1], long[1]
    )
    assert (
        null == empty
        and scores[-1] == scores[-2]
        and all(0 <= score <= 1 for row in scores for score in row)
    )


def test_models_handle_empty_and_single_class_training_data(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["plain words", "you idiot"])
    empty_labels = create_literal_df(spark, [], LABEL_SCHEMA)
    single_class_labels = create_literal_df(spark, [(0, 1, 1), (1, 1, 1)], LABEL_SCHEMA)

    def train_and_score(*training_dfs: DataFrame) -> list[Column]:
        return [
            train_quality_model(*training_dfs).score(),
            train_toxicity_model(*training_dfs).assess()["score"],
        ]

    untrained_scores = train_and_score(empty_df, empty_labels)
    assert [
        (quality, toxicity > 0.5)
        for quality, toxicity in docs.select(untrained_scores).collect()
    ] == [(0.5, False), (0.5, True)]
    assert empty_df.select(untrained_scores).isEmpty()
    assert all(
        quality > 0.5 and 0 < toxicity < 1
        for quality, toxicity in docs.select(
            train_and_score(docs, single_class_labels)
        ).collect()
    )


def test_grammar_best_weight_matches_brute_force_on_short_clauses():
    rules = grammar.Grammar(reach=2)

    def has_preceding_cue(clause: tuple, index: int, cue: int) -> bool:
        return any(
            clause[i] == cue and grammar.PAUSE not in clause[i:index]
            for i in range(max(index - 2, 0), index)
        )

    def compute_weight(clause: tuple, index: int) -> float:
        is_reported = (
            grammar.REPORT in clause[:index] or clause[:index].count(grammar.QUOTE) % 2
        )
        return (
            index / 10
            + rules.harm_without_intent
            * (
                clause[index] == grammar.HARM
                and not has_preceding_cue(clause, index, grammar.INTENT)
            )
            + rules.target * (grammar.TARGET in clause)
            + rules.negated * has_preceding_cue(clause, index, grammar.NEGATION)
            + rules.reported * is_reported
        )

    for clause in product(range(grammar.HEAD), repeat=4):
        head_indices = [
            index
            for index, symbol in enumerate(clause)
            if symbol in (grammar.INSULT, grammar.HARM)
        ]
        expected = max(
            (compute_weight(clause, index) for index in head_indices), default=-math.inf
        )
        assert grammar.matcher(rules).best_weight(
            clause, [0, 0.1, 0.2, 0.3]
        ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "text, toxic",
    [
        ("You are an IDIOT.", True),
        ("That was a stupid mistake.", False),
        ("You are not an idiot.", False),
        ("You aren’t stupid!", False),
        ("Not again, idiot, you broke it.", True),
        ("She said that you are a moron.", False),
        ("She said nothing.\nYou are a moron", True),
        ("The sign read “you idiot” in red.", False),
        ("I'll hurt you.", True),
        ("I will never hurt you.", False),
        ("These shoes hurt your feet.", False),
        ("Thank you. What a stupid day.", False),
        ("Du bist ein Trottel", True),
    ],
)
def test_toxicity_depends_on_clause_context(text, toxic):
    model = ToxicityModel()
    assert (model.scores(model.match(pa.array([text])))[0] >= 0.5) == toxic
