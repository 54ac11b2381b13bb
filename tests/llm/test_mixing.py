"""Tests for source mixing: water-filling against hand-computed targets, and sampling to meet those targets."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

from faretrail.llm import queries
from faretrail.llm.mixing import (
    MixConfig,
    select_buckets,
    mix_sources,
    named_weights,
    cyclic_weights,
    with_repetitions,
)
from tests.llm.builders import (
    assert_columns_untouched,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, get_sample_folder


def build_corpus(sizes_by_source: dict[str | None, list[int]]) -> list[tuple]:
    rows = [
        ("word\t" * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def test_redistributes_excess_until_no_source_exceeds_its_cap(scattered):
    # Weights are 1, 2, 3, 1, 2 for 1110 words. "a" exceeds its cap of 300 only after "é" is capped at 30.
    rows = build_corpus(
        {"B": [5] * 100, "a": [10] * 10, "é": [10], "𝒵": [0], None: [4] * 125}
    )
    rows.append((1000, None, "𝒵"))
    mixed = with_repetitions(
        documents(scattered, rows), MixConfig(cyclic_weights([1, 2, 3]))
    )
    mixed = mixed.select("source", "mix.*").collect()
    targets = {"B": 260.0, "a": 300.0, "é": 30.0, "𝒵": 0.0, None: 520.0}
    assert {row.source: row.target for row in mixed} == targets
    assert {
        source: sum(row.size * row.copies for row in mixed if row.source == source)
        for source in targets
    } == targets
    assert {row.copies for row in mixed if row.source is None} == {1, 2}


def test_sampling_is_deterministic_per_seed_and_accurate_with_long_documents(spark):
    rng = random.Random(4)
    docs = documents(
        spark,
        build_corpus(
            {
                source: [20_000, *(rng.randrange(400) for _ in range(200))]
                for source in "ab"
            }
        ),
    )
    weights = named_weights({"a": 1, "b": 3})
    baseline, repartitioned, reseeded = (
        sorted(
            with_repetitions(df, MixConfig(weights, seed=seed))
            .select("doc_id", "source", "mix.*")
            .collect()
        )
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded
    for source_rows in (baseline[:201], baseline[201:], reseeded[:201], reseeded[201:]):
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.002
        )
        assert {row.copies - row.target // row.source_size for row in source_rows} == {
            0,
            1,
        }


@given(st.lists(st.integers(0, 1000), min_size=1, max_size=30), st.floats(0, 1))
def test_quota_error_is_at_most_half_the_largest_bucket(sizes, fraction):
    quota = fraction * sum(sizes)
    assert abs(np.dot(sizes, select_buckets(sizes, quota)) - quota) <= max(sizes) / 2


def test_selects_large_bucket_when_others_cannot_fill_quota():
    assert select_buckets([10, 10, 10, 10, 60], 80).tolist() == [
        True,
        True,
        False,
        False,
        True,
    ]
    assert select_buckets([60, 10, 10, 10, 10], 20).tolist() == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert not select_buckets([0, 5], 0).any()


def test_meets_small_and_large_targets_with_skewed_sources(scattered):
    docs = scattered.range(300_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'much', 'little') AS source"
    )
    config = MixConfig(named_weights({"little": 1, "much": 99}), budget=300_000)
    mixed_df = with_repetitions(docs, config, col("doc_id") % 7 + 1)
    sampled_sizes = dict(
        mixed_df.groupBy("source").agg(expr("sum(mix.size * mix.copies)")).collect()
    )
    assert sampled_sizes == pytest.approx({"little": 3_000, "much": 297_000}, rel=0.001)


def test_single_document_source_rounds_to_nearest_copy_count(spark):
    docs = documents(spark, build_corpus({"a": [100], "b": [100]}))
    mixed_df = with_repetitions(docs, MixConfig(named_weights({"a": 3, "b": 7})))
    assert_rows(mixed_df.select("mix.target", "mix.copies"), [(60.0, 1), (140.0, 1)])


def test_repeats_whole_rows_up_to_max_epochs_when_budget_is_infeasible(spark):
    rows = [
        (1, "a b", "kept"),
        (1, "a b", "kept"),
        (None, "c", None),
        (3, "d", "unnamed"),
        (4, "e", "negative"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    config = MixConfig(
        named_weights({"kept": 1, None: 5, "negative": -1}), max_epochs=2, budget=1000
    )
    mixed_df = mix_sources(docs, config, length("text"))
    mixed_rows = mixed_df.collect()
    assert Counter(row.doc_id for row in mixed_rows) == {1: 4, None: 2}
    assert_columns_untouched(docs, mixed_df, mixed_rows)


def test_handles_empty_input_and_rejects_zero_max_epochs(spark):
    assert_rows(mix_sources(documents(spark, []), queries.SOURCE_MIX), [])
    with pytest.raises(ValueError):
        MixConfig(named_weights({}), max_epochs=0)


def test_sample_corpus_mix_meets_targets(spark):
    folder = get_sample_folder("sf0.01")
    mixed_df = queries.source_mix(spark, folder)
    assert_matches_sql(
        mixed_df.select("doc_id", "size", "source_size", "target"),
        folder,
        queries.SOURCE_TARGETS_SQL,
    )
    assert mixed_df.filter("taken > 3 * size").isEmpty()
    for source in (
        mixed_df.groupBy("source_size", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    ):
        assert source.taken == pytest.approx(source.target, rel=0.02)
