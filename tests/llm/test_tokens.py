"""Test encoding, token shards and the length histogram against tokenization of unsplit texts."""

import math
import random
import zlib
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faretrail.llm import encoding, queries, token_counts
from faretrail.llm.encoding import (
    DEFAULT_VOCABULARY,
    Encoder,
    encoder,
    resolve_tokenizer_path,
)
from faretrail.llm.token_shards import (
    ShardFormat,
    TokenSequences,
    read_token_documents,
    write_token_shards,
)
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_sample_folder

RNG = random.Random(1)
WORDS = vocabulary(RNG)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(RNG.choices(WORDS, k=size)) for size in (*range(40), 30_000)),
]
FRAGMENTS = [
    *"aZ7 \n\t\r.,'!é×÷ß \u0085 　\x1c日🙂́",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain():
    """Return a reference encoder that passes unsplit text directly to the tokenizer."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(text_encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5
    )
)
@settings(deadline=None, max_examples=500)
def test_splitting_at_word_boundaries_preserves_token_ids(plain, texts):
    text_encoder = encoder(resolve_tokenizer_path())
    assert encode_texts(text_encoder, texts) == [plain(text) for text in texts]
    assert text_encoder.count(pa.array(texts, pa.string())).tolist() == [
        len(plain(text)) for text in texts
    ]


def test_full_cache_preserves_token_ids(plain, monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 500)
    text_encoder = Encoder(resolve_tokenizer_path())
    assert all(
        encode_texts(text_encoder, [text]) == [plain(text)] for text in TEXTS[1:]
    )


def test_other_tokenizer_types_encode_unsplit_texts():
    path = resolve_tokenizer_path().replace(DEFAULT_VOCABULARY, "word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode_batch(
        TEXTS[1:20], add_special_tokens=False
    )
    assert encode_texts(Encoder(path), TEXTS[1:20]) == [
        encoded.ids for encoded in expected
    ]


def test_shards_round_trip_documents_and_support_random_access(
    scattered, plain, tmp_path
):
    rows = [
        (None, "no id"),
        *((3 * i - 20, text) for i, text in enumerate(TEXTS)),
        *[(2**62, "twice")] * 2,
    ]
    folder = str(tmp_path / "a b")
    shard_format = ShardFormat(
        end_id=2, pad_id=9, sequence_length=16, batch_sequences=4
    )
    manifest = write_token_shards(
        with_conflicting_columns(documents(scattered, rows[::-1])), folder, shard_format
    ).collect()
    encoded_docs = [[*plain(text), 2] for _, text in rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], offset, np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, encoded_docs)
    ]
    (tmp_path / "a b" / "shard-000000-of-a-lost-attempt.arrow").write_bytes(b"cut off")
    assert len(manifest) == 3
    assert_rows(read_token_documents(scattered, folder), expected)

    sequences = TokenSequences(folder)
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {(16, 16)}
    assert [token for ids, mask in sequences for token in ids[np.array(mask)]] == sum(
        encoded_docs, []
    )
    assert {token for ids, mask in sequences for token in ids[~np.array(mask)]} == {9}
    allocated_bytes = pa.total_allocated_bytes()
    ids, _ = sequences[len(sequences) // 2]
    assert (
        pa.total_allocated_bytes() <= allocated_bytes
        and ids.dtype == np.uint16
        and not ids.flags.owndata
    )


def test_shards_widen_dtype_for_large_ids_and_never_overwrite(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    write_token_shards(documents(spark, [""]), folder, ShardFormat(end_id=70_000))
    assert TokenSequences(folder)[0][0][0] == 70_000
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, [""]), folder, ShardFormat(end_id=2))


def test_empty_input_produces_no_shards_and_empty_histogram(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    empty_df = documents(spark, [])
    assert write_token_shards(empty_df, folder, ShardFormat(end_id=2)).isEmpty()
    assert (
        read_token_documents(spark, folder).isEmpty()
        and len(TokenSequences(folder)) == 0
    )
    histogram_df = token_counts.length_histogram(empty_df)
    assert token_counts.histogram_totals(histogram_df) == (0, 0)
    assert_rows(token_counts.length_quantiles(histogram_df, [0.5]), [(0.5, None)])
    assert_rows(token_counts.truncated_totals(histogram_df, [8]), [(8, 0, 0, 0)])


def test_histogram_totals_quantiles_and_truncation_match_reference(spark, plain):
    rows = [*enumerate(TEXTS), (7, "tie")]
    lengths = sorted(len(plain(text)) for _, text in rows)
    histogram_df = token_counts.length_histogram(
        with_conflicting_columns(documents(spark, rows))
    )

    def count_retained_tokens(limit: int) -> int:
        return sum(min(length, limit) for length in lengths)

    expected = [
        (
            n,
            lengths.count(n),
            count_retained_tokens(n),
            sum(length <= n for length in lengths) / len(rows),
        )
        for n in set(lengths)
    ]
    assert_rows(
        histogram_df.select("n_tokens", "n_docs", "truncated_tokens", "share_at_most"),
        expected,
    )
    assert token_counts.histogram_totals(histogram_df) == (len(rows), sum(lengths))
    percentiles = [0, 14, 50, 99, 100]
    limits = [0, 1, 37, 4096, 10**10]
    assert_rows(
        token_counts.length_quantiles(
            histogram_df, [percentile / 100 for percentile in percentiles]
        ),
        [
            (
                percentile / 100,
                lengths[max(math.ceil(percentile * len(rows) / 100) - 1, 0)],
            )
            for percentile in percentiles
        ],
    )
    assert_rows(
        token_counts.truncated_totals(histogram_df, limits),
        [
            (
                limit,
                sum(n > limit for n in lengths),
                count_retained_tokens(limit),
                sum(lengths) - count_retained_tokens(limit),
            )
            for limit in limits
        ],
    )


def test_sample_corpus_stored_tokens_and_counts_match_reference(spark, plain):
    folder = get_sample_folder("sf0.001")
    corpus = pd.read_parquet(f"{folder}/documents.parquet").sort_values("doc_id")
    encoded_docs = [np.array([*plain(text), 2], "<u4") for text in corpus.text]
    lengths = [len(ids) for ids in encoded_docs]
    expected = zip(
        corpus.doc_id,
        accumulate(lengths, initial=0),
        lengths,
        map(zlib.crc32, encoded_docs),
    )
    assert_rows(queries.stored_token_ids(spark, folder), expected)
    assert token_counts.histogram_totals(
        queries.token_length_histogram(spark, folder)
    ) == (len(encoded_docs), sum(lengths) - len(encoded_docs))
