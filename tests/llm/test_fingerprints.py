"""Tests for Order MinHash: agreement with a reference implementation and sensitivity to edits and reordering."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from faretrail.llm.fingerprints import CHARACTER_PATTERN, OrderMinHash
from faretrail.runtime import create_literal_df, materialize
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan

RNG = random.Random(5)
WORDS = RNG.choices(vocabulary(RNG), k=800)


def spark_xxhash64(*parts: bytes) -> int:
    """Compute Spark's ``xxhash64`` as an unsigned integer, seeding each value's hash with the previous hash."""
    digest = 42
    for part in parts:
        digest = xxh64_intdigest(part, digest)
    return digest


def reference_fingerprint(text: str | None, minhash: OrderMinHash) -> str:
    tokens = [token.encode() for token in re.findall(minhash.unit, text or "")]
    kmer_counts, hashes = Counter(), []
    for start in range(max(len(tokens) - minhash.k, 0) + 1):
        kmer = spark_xxhash64(*tokens[start : start + minhash.k]) >> 32 << 32
        hash_inputs = (
            kmer.to_bytes(8, "little"),
            kmer_counts[kmer].to_bytes(4, "little"),
            minhash.seed.to_bytes(4, "little"),
        )
        hashes.append(spark_xxhash64(*hash_inputs) >> 32)
        kmer_counts[kmer] += 1
    fingerprint = ""
    for tuple_index in range(minhash.tuples):
        origin = 2**31 + 2**32 * tuple_index // minhash.tuples
        ranked_indices = (
            sorted(range(len(hashes)), key=lambda i: (hashes[i] - origin) % 2**32)
            * minhash.tuple_size
        )
        ordered_hashes = [
            hashes[i].to_bytes(8, "little")
            for i in sorted(ranked_indices[: minhash.tuple_size])
        ]
        fingerprint += f"{spark_xxhash64(*ordered_hashes) % 2**32:08x}"
    return fingerprint


@pytest.mark.parametrize(
    "scheme",
    [
        OrderMinHash(),
        OrderMinHash(k=4, tuple_size=3, tuples=5, unit=CHARACTER_PATTERN, seed=7),
    ],
)
def test_fingerprints_match_reference_implementation(spark, scheme):
    texts = [*EDGE_CASE_TEXTS, "la " * 300, " ".join(WORDS[:3]), " ".join(WORDS * 12)]
    result_df = with_conflicting_columns(documents(spark, texts)).select(
        "doc_id", scheme.fingerprint("text")
    )
    assert_rows(
        result_df,
        [
            (doc_id, reference_fingerprint(text, scheme))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert documents(spark, []).select(scheme.fingerprint("text")).isEmpty()


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    def replace_every_nth_word(n: int) -> list[str]:
        return ["edit" if i % n == 0 else word for i, word in enumerate(WORDS)]

    minhash = OrderMinHash(tuples=256)
    variants = [
        WORDS,
        replace_every_nth_word(50),
        replace_every_nth_word(10),
        replace_every_nth_word(2),
        WORDS[400:] + WORDS[:400],
        WORDS * 2,
    ]
    pairs_df = create_literal_df(
        spark,
        [(" ".join(WORDS), " ".join(words)) for words in variants],
        "a string, b string",
    )
    pairs_df = pairs_df.select(
        minhash.fingerprint("a").alias("a"), minhash.fingerprint("b").alias("b")
    )
    identical, light_edit, heavy_edit, disjoint, swapped, doubled = (
        row[0] for row in pairs_df.select(minhash.likeness("a", "b")).collect()
    )
    assert 1 == identical > light_edit > heavy_edit > disjoint == 0
    # Both have almost the same set of k-mers as the original, so plain MinHash would treat them as identical.
    assert swapped == pytest.approx(0.5, abs=0.12) and doubled == pytest.approx(
        0.25, abs=0.12
    )
    assert (
        pairs_df.select(minhash.likeness("a", lit(None).cast("string"))).first()[0]
        is None
    )


def test_fingerprint_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_physical_plan(
        materialize(documents(spark, ["a"])).select(OrderMinHash().fingerprint("text"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
