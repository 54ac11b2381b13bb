"""End-to-end tests for the corpus pipeline. All texts and the email address are synthetic."""

import random
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa

import corpus_pipeline
from faretrail.llm.corpus import Corpus
from faretrail.llm.encoding import encoder, resolve_tokenizer_path
from faretrail.llm.queries import END_ID
from faretrail.runtime import materialize
from faretrail.schemas import BIGINT, INT, TEXT, schema
from tests.builders import write_table
from tests.llm.builders import vocabulary

DOCUMENT_SCHEMA = schema(
    doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT
)


def write_corpus(folder: Path, documents: list[tuple], labels: list[tuple]) -> str:
    write_table(folder / "documents.parquet", documents, DOCUMENT_SCHEMA)
    write_table(
        folder / "labels.parquet", labels, schema(doc_id=BIGINT, quality=INT, toxic=INT)
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(14)
    words = vocabulary(rng)
    high_quality_texts = [" ".join(rng.choices(words, k=120)) + "." for _ in range(60)]
    high_quality_texts[1] += " Write to someone@mail.example."
    low_quality_texts = [
        text.upper().replace(" ", "!! ") for text in high_quality_texts[:20]
    ]
    texts = [
        *high_quality_texts,
        *low_quality_texts,
        high_quality_texts[0],
        f"{high_quality_texts[2]} The end.",
        None,
    ]
    rows = [
        (i, text, None, rng.choice(["a", "b", None]), text and len(text))
        for i, text in enumerate(texts)
    ]
    folder = write_corpus(
        tmp_path, [*rows, rows[3]], [(i, int(i < 60), None) for i in range(0, 80, 2)]
    )

    docs = Corpus(spark, folder).documents()
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == Corpus(spark, folder).documents().dtypes
        docs = materialize(stage(spark, docs, folder))
        outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, packed = outputs

    assert {row.doc_id for row in filtered if row.text} == {*range(60), 80, 81}
    assert sorted(row.doc_id for row in deduplicated if row.text) == list(range(60))
    (masked_row,) = set(redacted) - set(deduplicated)
    assert (
        len(redacted) == len(deduplicated)
        and masked_row.text.endswith("to <EMAIL>.")
        and masked_row.n_chars == len(masked_row.text)
    )
    assert set(mixed) <= set(redacted)
    assert Counter(row.source for row in mixed if row.text) == {
        "a": 10,
        "b": 20,
        None: 30,
    }
    token_ids, offsets = encoder(resolve_tokenizer_path()).encode(
        pa.array([row.text or "" for row in mixed])
    )
    expected = [
        (row.doc_id, *token_ids[start:stop].tolist(), END_ID)
        for row, (start, stop) in zip(mixed, pairwise(offsets))
    ]
    chunks = [
        (doc_id, *row.input_ids[start:stop])
        for row in packed
        for doc_id, (start, stop) in zip(
            row.doc_ids, pairwise(accumulate(row.lengths, initial=0))
        )
    ]
    assert Counter(chunks) == Counter(expected)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
