"""Tests for sequence packing: hand-computed best-fit cases and checks that each token is packed exactly once."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from faretrail.llm.encoding import token_count, token_ids
from faretrail.llm.packing import (
    best_fit,
    build_sequences,
    fill_sequences,
    pack_documents,
    training_costs,
)
from faretrail.runtime import create_literal_df
from tests.llm.builders import documents, with_conflicting_columns
from tests.support import assert_rows


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert best_fit([7, 4, 4, 2], {10: 1}) == [(10, [0]), (10, [1, 2, 3])]


def test_best_fit_opens_bins_with_lowest_cost_per_token_then_shrinks_them():
    costs = {4: 6, 8: 9, 16: 30}
    assert best_fit([12, 5, 5, 4, 3, 3, 2], costs) == [
        (16, [0, 3]),
        (8, [1, 4]),
        (8, [2, 5]),
        (4, [6]),
    ]
    assert best_fit([6, 6, 6], {6: 9, 10: 10}) == [(6, [0]), (6, [1]), (6, [2])]


def test_variable_length_packing_costs_less_than_fixed_max_length():
    rng, costs = random.Random(2), training_costs()
    sizes = sorted(
        (min(int(rng.lognormvariate(6.5, 1)) + 1, 8192) for _ in range(3000)),
        reverse=True,
    )
    variable_bins = best_fit(sizes, costs)
    fixed_bins = best_fit(sizes, {8192: costs[8192]})
    assert (
        sum(costs[capacity] for capacity, _ in variable_bins)
        < 0.95 * len(fixed_bins) * costs[8192]
    )
    assert sum(sizes) > 0.99 * sum(capacity for capacity, _ in variable_bins)


def test_packs_each_token_once_regardless_of_partitioning(scattered):
    rng = random.Random(3)
    costs = {16: 20, 32: 34, 64: 75}
    lengths = [
        (doc_id, rng.choice([5, 5, 64, rng.randrange(1, 90)])) for doc_id in range(300)
    ]
    lengths += [(7, 9)] * 3 + [
        (None, 4),
        (None, 4),
        (400, 0),
        (401, None),
        (402, 10_000),
    ]
    lengths_df = create_literal_df(scattered, lengths, "doc_id long, n long")
    placements = pack_documents(
        with_conflicting_columns(lengths_df), col("n"), costs, pieces_per_group=100
    ).collect()

    expected_chunks = Counter(
        (doc, start, min(n - start, 64))
        for doc, n in lengths
        for start in range(0, n or 0, 64)
    )
    assert (
        Counter((row.doc_id, row.doc_offset, row.n_tokens) for row in placements)
        == expected_chunks
    )
    positions_by_sequence = defaultdict(list)
    for row in placements:
        positions_by_sequence[row.sequence_id, row.capacity] += range(
            row.offset, row.offset + row.n_tokens
        )
    assert len(positions_by_sequence) == len({row.sequence_id for row in placements})
    for (_, capacity), positions in positions_by_sequence.items():
        assert sorted(positions) == list(range(len(positions)))
        assert capacity == min(size for size in costs if size >= len(positions))
    assert_rows(
        pack_documents(
            lengths_df.repartition(5), col("n"), costs, pieces_per_group=100
        ),
        placements,
    )


def test_fills_sequences_with_chunk_token_ids(spark):
    docs = documents(
        spark, [(1, "a b c d e f g h i j k"), (None, "x y"), (None, "x y"), (3, None)]
    )
    tokens_by_doc = dict(docs.select("doc_id", token_ids()).collect())
    sequences_df = fill_sequences(
        pack_documents(docs, token_count(), {8: 1}), docs, token_ids(), pad_id=-1
    )
    expected = [
        (tokens_by_doc[1][:8], [1], [8]),
        (
            tokens_by_doc[1][8:] + tokens_by_doc[None] * 2 + [-1],
            [1, None, None],
            [3, 2, 2],
        ),
    ]
    assert_rows(sequences_df.drop("sequence_id"), expected)


def test_preserves_tokens_of_different_texts_with_same_doc_id(scattered):
    docs = documents(
        scattered, [(1, "a b"), (1, "c d"), (1, "c d"), (None, "e f g"), (None, "x")]
    )
    (row,) = build_sequences(
        with_conflicting_columns(docs), token_ids(), token_count()
    ).collect()
    token_iter = iter(row.input_ids)
    chunks = [
        (doc_id, *[next(token_iter) for _ in range(length)])
        for doc_id, length in zip(row.doc_ids, row.lengths)
    ]
    assert Counter(chunks) == Counter(
        (doc_id, *ids) for doc_id, ids in docs.select("doc_id", token_ids()).collect()
    )
    assert len(row.input_ids) == 512 and set(token_iter) == {0}


def test_skips_empty_documents_and_rejects_empty_costs(spark):
    assert pack_documents(documents(spark, [None, ""]), token_count()).isEmpty()
    assert pack_documents(documents(spark, []), token_count()).isEmpty()
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), token_count(), {})
