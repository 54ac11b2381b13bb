"""Tests for MinHash near-duplicate detection against brute-force pairwise comparison."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from faretrail.llm import queries
from faretrail.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    intersection_sizes,
    cluster_near_duplicates,
)
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    brute_force_components,
    documents,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_sample_folder


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def expected_clusters(texts: dict[int, str | None], shingle_size: int) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    roots, _ = brute_force_components(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= 80 * len(a | b)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def generate_edge_case_texts() -> dict[int, str | None]:
    """Generate variants above, below and at the similarity threshold, a chain of edits and texts sharing a passage."""
    rng = random.Random(6)
    words = vocabulary(rng, 3000)

    def replace_random_words(base: list[str], num_edits: int) -> list[str]:
        edit_indices = set(rng.sample(range(len(base)), num_edits))
        return [
            rng.choice(words) if i in edit_indices else word
            for i, word in enumerate(base)
        ]

    base, passage, long_doc = (rng.choices(words, k=size) for size in (100, 60, 30_000))
    texts = [replace_random_words(base, rng.randrange(9)) for _ in range(120)] + [
        base
    ] * 100
    chain = [rng.choices(words, k=120)]
    while len(chain) < 25:
        chain.append(replace_random_words(chain[-1], 5))
    texts += [
        *chain,
        *(passage + rng.choices(words, k=rng.randrange(5, 25)) for _ in range(40)),
    ]
    texts += [
        long_doc,
        replace_random_words(long_doc, 300),
        long_doc[:15_000] + rng.choices(words, k=15_000),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        "",
        "A b c d e",
        "a B c\td e f",
        "p q r s",
        "p q r s t",
        "É",
        "é",
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_edge_case_clusters_match_brute_force(scattered):
    texts = generate_edge_case_texts()
    clusters_df = cluster_near_duplicates(
        documents(scattered, texts.items()), MinHash(shingle_words=2, block_docs=30)
    )
    assert_rows(clusters_df.drop("n_rows", "text_hash"), expected_clusters(texts, 2))


def test_sample_corpus_clusters_match_brute_force(spark):
    folder = get_sample_folder("sf0.001")
    texts = (
        pd.read_parquet(f"{folder}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )
    assert_rows(queries.text_duplicates(spark, folder), expected_clusters(texts, 2))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [
        (5, text),
        (5, text),
        (6, f"{text} more"),
        (7, None),
        (8, None),
        (None, text),
        (None, text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (9, "one text"), (9, "another text")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert_rows([row[:1] for row in rows], [(5,), (7,), (8,), (9,), (None,), (None,)])
    assert_columns_untouched(docs, deduplicated_df, rows)


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        MinHash(percent=0)


@pytest.mark.parametrize("size", [10, 100, 2000])
def test_sketches_estimate_jaccard_similarity_even_with_mostly_empty_bins(size):
    minhash = MinHash(shingle_words=1)
    shift = size // 10
    texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + size - shift))
        for pair in range(100)
        for start in (0, shift)
    ]
    sketches = minhash.sketches(minhash.shingle_sets(pa.array(texts)))
    similarities = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (
        similarities.mean() == pytest.approx(0.8, abs=0.015)
        and similarities.std() < 0.045
    )
    assert (sketches[2:] == sketches[:-2]).mean() < 0.01


def test_intersection_sizes_are_exact_across_column_blocks():
    rng = np.random.default_rng(7)
    sets = [
        np.unique(rng.integers(20_000, size=size, dtype=np.uint64))
        for size in (1, 9000, 15_000, 12_000)
    ]
    expected = [[len(np.intersect1d(sets[a], sets[b])) for b in (2, 3)] for a in (0, 1)]
    assert (
        intersection_sizes(sets, np.array([0, 1]), np.array([2, 3])).tolist()
        == expected
    )
