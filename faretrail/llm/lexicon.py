"""Learn an insult lexicon from document-level toxicity labels.

Each word is modelled as either an insult, whose documents are nearly all toxic, or neutral, whose documents are
toxic at the base rate. The documents containing it give the likelihood ratio of the two hypotheses. To cover inflected
forms, evidence is also pooled by stem: a rare or unseen word is probably an insult if most words with its stem are.
"""

import math
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exists,
    exp,
    explode,
    expr,
    least,
    lit,
    log,
    substring,
    when,
)

from faretrail.llm.frames import Batches, map_batches, text_chunks
from faretrail.llm.text import Tokens, distinct_pairs
from faretrail.runtime import WorkArea

STEM_LENGTHS = range(3, 9)
MAX_STRENGTH = 4.0
UNSEEN_STRENGTH = 0.4

# Prior toxicity rate of documents containing an insult, and the prior's weight as a pseudo-count of documents.
_TOXIC_SHARE, _BELIEF = 0.93, 4
# Prior probability that a word is an insult: overall, and given an insult stem.
_ANYWHERE, _UNDER_STEM = 0.0003, 0.75
# Minimum log-likelihood ratio to select a stem, roughly the log of the number of candidate stems.
_MIN_STEM_EVIDENCE = 8.0


def learn_insults(
    df: DataFrame, seeds: Collection[str], work_area: WorkArea
) -> tuple[dict[str, float], list[str]]:
    """Learn per-word toxicity log odds and a list of insult stems from the ``text`` and ``label`` columns.

    Seed words and words with an insult stem get a strength of -inf if they are classified as neutral.
    """
    counts_df = work_area.materialize(
        map_batches(df, _word_counts, "word string, toxic long, clean long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    base_rate = (
        counts_df.selectExpr("(sum(toxic) + 1) / (sum(toxic + clean) + 2)").first()[0]
        or 0.5
    )
    if base_rate >= _TOXIC_SHARE:
        return {}, []
    toxic_llr = math.log(_TOXIC_SHARE / base_rate)
    clean_llr = math.log((1 - _TOXIC_SHARE) / (1 - base_rate))
    likelihood_ratio = exp(
        least(col("toxic") * toxic_llr + col("clean") * clean_llr, lit(50.0))
    )
    prefixes = [
        when(F.length("word") >= length, substring("word", 1, length))
        for length in STEM_LENGTHS
    ]
    words_df = counts_df.withColumns(
        {"ratio": likelihood_ratio, "stems": array_compact(array(*prefixes))}
    )

    stems = _select_insult_stems(words_df)
    is_candidate = col("word").isin(*seeds) | exists(
        "stems", lambda stem: stem.isin(*stems)
    )
    strengths_df = (
        words_df.withColumn(
            "prior", when(is_candidate, _UNDER_STEM).otherwise(_ANYWHERE)
        )
        .withColumn("chance", expr("prior * ratio / (prior * ratio + 1 - prior)"))
        .filter(is_candidate | (col("chance") > 0.5))
        .withColumn(
            "own_share",
            (col("toxic") + _BELIEF * _TOXIC_SHARE) / (expr("toxic + clean") + _BELIEF),
        )
        .withColumn(
            "share", expr("chance * own_share") + expr("1 - chance") * base_rate
        )
        .select(
            "word",
            expr(
                f"IF(chance > 0.5, least(ln(share / (1 - share)), {MAX_STRENGTH}), double('-inf'))"
            ),
        )
    )
    return dict(strengths_df.collect()), stems


def _word_counts(batches: Batches) -> Batches:
    for chunk in text_chunks(batches):
        tokens = Tokens.words(pc.utf8_lower(chunk["text"]))
        row_indices, codes = distinct_pairs(tokens.owners, tokens.codes)
        is_toxic = chunk["label"].to_numpy(zero_copy_only=False)[row_indices]
        counts = [
            np.bincount(codes[mask], minlength=len(tokens.vocabulary))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch(
            [tokens.vocabulary.cast(pa.string()), *counts],
            names=["word", "toxic", "clean"],
        )


def _select_insult_stems(words_df: DataFrame) -> list[str]:
    """Return the stems that meet the evidence threshold. If one is a prefix of another, keep the higher-scoring one."""
    stem_likelihood, base_likelihood = (
        col("ratio") * prior + (1 - prior) for prior in (_UNDER_STEM, _ANYWHERE)
    )
    candidates_df = (
        words_df.select(
            explode("stems").alias("stem"),
            log(stem_likelihood / base_likelihood).alias("evidence"),
        )
        .groupBy("stem")
        .agg(F.round(F.sum("evidence"), 6).alias("evidence"))
        .filter(col("evidence") >= _MIN_STEM_EVIDENCE)
    )
    selected_stems = []
    for stem, _ in sorted(
        candidates_df.collect(),
        key=lambda row: (-row.evidence, -len(row.stem), row.stem),
    ):
        if not any(
            stem.startswith(other) or other.startswith(stem) for other in selected_stems
        ):
            selected_stems.append(stem)
    return selected_stems
