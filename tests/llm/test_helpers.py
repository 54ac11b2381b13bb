"""Tests for tokenization, skew-aware lookups, tiling and connected components against reference results."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from faretrail.llm import frames
from faretrail.llm.graph import EDGE_SCHEMA, find_component_roots, spanning_stars
from faretrail.llm.text import Tokens, chunk_slices
from faretrail.runtime import create_literal_df
from tests.llm.builders import brute_force_components
from tests.support import assert_rows

TEXTS_STRATEGY = st.lists(
    st.text("ab Z9\t\n\x0b\x1c.,'é日“—🙂 ", max_size=12), max_size=6
)


def decode_tokens(tokens: Tokens) -> list[list[str]]:
    words = tokens.vocabulary.take(tokens.codes).to_pylist()
    return [words[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])]


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_tokenization_matches_reference_regex(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    assert decode_tokens(Tokens.between_blanks(array)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]
    words = Tokens.words(array)
    assert decode_tokens(words) == [re.findall(r"\w+", text) for text in texts]
    assert list(zip(*words.spans())) == [
        match.span() for text in texts for match in re.finditer(r"\w+", text)
    ]


@given(TEXTS_STRATEGY, st.integers(1, 20))
@settings(deadline=None)
def test_chunk_slices_cover_each_text_once(texts, chunk_size):
    assert [
        text
        for chunk in chunk_slices(pa.array(texts, pa.string()), chunk_size)
        for text in texts[chunk]
    ] == texts


@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9)), max_size=20))
@settings(deadline=None)
def test_spanning_stars_map_nodes_to_component_roots(edges):
    roots, _ = brute_force_components(
        {node: node for node in range(-9, 10)},
        lambda a, b: (a, b) in edges or (b, a) in edges,
    )
    star_edges = spanning_stars(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(*star_edges)) == {
        node: root for node, root in roots.items() if node != root
    }


def test_connected_components_merge_across_partitions(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges_df = create_literal_df(spark, [*zip(chain, chain[1:]), (70, 71)], EDGE_SCHEMA)
    assert_rows(
        find_component_roots(edges_df, links_per_task=25),
        [*((node, 0) for node in range(1, 60)), (71, 70)],
    )


def test_skew_aware_lookup_handles_hot_cold_null_and_missing_keys(
    scattered, monkeypatch
):
    monkeypatch.setattr(frames, "HOT_KEYS", 1)
    keys = ["hot"] * 20 + ["cold", None, "missing"]
    input_df = create_literal_df(scattered, enumerate(keys), "id long, key string")
    lookup_df = create_literal_df(
        scattered, [("hot", 20), ("cold", 1), (None, 2)], "key string, n long"
    )
    result_df = frames.skew_aware_lookup(
        input_df, lookup_df, "key", "entry", heat="n", spread_by="id"
    )
    assert_rows(result_df.select("id", "entry.n"), enumerate([20] * 20 + [1, 2, None]))


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(frames, "FILTER_WORDS", 2)
    keys_df = spark.range(0, 300, 5).selectExpr("int(id) AS id")
    candidate_ids, rejected_ids = (
        {row.id for row in df.collect()}
        for df in frames.split_by_bloom_filter(spark.range(300), keys_df, "id")
    )
    assert (
        set(range(0, 300, 5)) < candidate_ids
        and rejected_ids
        and candidate_ids ^ rejected_ids == set(range(300))
    )


def test_tiles_are_bounded_and_cover_each_pair_in_a_group_once(scattered):
    rows = [(row_id, row_id % 3 == 0, "crowd") for row_id in range(90)] + [
        (100, True, "no host")
    ]
    rows = create_literal_df(scattered, rows, "id long, visitor boolean, name string")

    def generate_pairs(batch: pa.RecordBatch, tiles: list[slice]) -> pa.RecordBatch:
        rows_by_tile = [batch[tile].to_pylist() for tile in tiles]
        tile_pairs = [
            (a["id"], b["id"], len(tile_rows))
            for tile_rows in rows_by_tile
            for a in tile_rows
            for b in tile_rows
            if a["visitor"] > b["visitor"]
        ]
        return pa.record_batch(
            list(np.array(tile_pairs, np.int64).reshape(-1, 3).T),
            names=["visitor", "host", "rows"],
        )

    with frames.workspace(scattered) as ws:
        tiled_df = frames.with_tiles(rows, "name", lit(1), 10, ws)
        pairs = frames.map_tiles(
            tiled_df, generate_pairs, "visitor long, host long, rows long"
        ).collect()
    assert Counter(row[:2] for row in pairs) == Counter(
        (a, b) for a in range(0, 90, 3) for b in range(90) if b % 3
    )
    assert max(row.rows for row in pairs) < 40
