"""Test PII detection against reference regexes, and redaction of quasi-identifiers.

All names, addresses and numbers are synthetic test data.
"""

import hashlib
import random
import re
import time

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faretrail.llm import queries
from faretrail.llm.privacy import RedactionPolicy, redact_pii, with_pii_spans
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    documents,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_sample_folder

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"a.@-+ (1é🙂",
    "0255",
    "256",
    "1.2",
    ".3.4",
    "x@y.z",
    "+1 (555) 010-0199",
    CARD_NUMBER,
    "4111-1111",
    "٣",
]


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(
            n if i % 2 == 0 else 2 * n - 9 * (n > 4)
            for i, n in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
@settings(deadline=None, max_examples=1000)
def test_pii_spans_match_reference_regexes(text):
    mentions = sorted(RedactionPolicy().mentions(pa.array([text])).get(0, []))
    assert [
        (kind, start, end) for start, _, end, kind, _ in mentions
    ] == reference_pii_spans(text)


def test_detection_runs_in_linear_time_on_long_inputs():
    start_time = time.process_time()
    assert (
        RedactionPolicy().mentions(
            pa.array(["a" * 300_000 + "@", "7" * 300_000, "1.1.1." + "9" * 9000])
        )
        == {}
    )
    assert time.process_time() - start_time < 5


def test_redacts_quasi_identifiers_in_all_documents(scattered):
    rng = random.Random(10)
    words = vocabulary(rng, 40)

    def generate_text(phrase: str = "") -> str:
        return " ".join([*rng.choices(words, k=25), phrase, *rng.choices(words, k=25)])

    identifying_texts = [
        generate_text("Zébulon of Quaytown writes from zq@mail.example often")
        for _ in range(8)
    ]
    medical_texts = [
        generate_text("has marsh fever and takes feverex") for _ in range(4)
    ]
    duplicate_texts = [generate_text("Rarename 192.0.2.7")] * 9
    background_texts = [
        generate_text("of often from writes has and takes") for _ in range(60)
    ]
    texts = [
        *identifying_texts,
        *medical_texts,
        *duplicate_texts,
        *background_texts,
        "🙂 ZÉBULON met Rarename.",
    ]
    taxonomy = {"quaytown": "Zébulon", "zébulon": "someone", "feverex": "a medicine"}
    policy = RedactionPolicy(
        alpha=1.2, protected_phrases=("Marsh Fever",), broader=taxonomy
    )
    redacted_texts = [
        row.text
        for row in sorted(redact_pii(documents(scattered, texts), policy).collect())
    ]

    replacements = {
        "Zébulon of Quaytown": "someone of someone",
        "ZÉBULON": "someone",
        "zq@mail.example": "<EMAIL>",
        "marsh fever and takes feverex": "<ENTITY> and takes a medicine",
        "192.0.2.7": "<IP>",
    }
    assert redacted_texts == [
        re.sub("|".join(replacements), lambda match: replacements[match[0]], text)
        for text in texts
    ]


@pytest.mark.parametrize(
    "alpha, expected", [(1.3, []), (1.4, [(0, 4, "term", "<REDACTED>")])]
)
def test_redacts_term_when_mutual_information_reaches_threshold(spark, alpha, expected):
    # p(entity) = 4/64 and p(entity | hint) = 1/2, so the hint carries 3 of the entity's 4 bits.
    texts = [f"hint v{i} +15550100199" for i in range(4)]
    texts += [f"hint w{i}" for i in range(4)] + [f"other w{i}" for i in range(56)]
    spans = (
        with_pii_spans(documents(spark, texts), RedactionPolicy(alpha=alpha))
        .where("doc_id = 4")
        .first()
        .spans
    )
    assert [
        (span.start, span.end, span.kind, span.replacement) for span in spans
    ] == expected


def test_redacts_quasi_identifiers_despite_distance_or_duplicates(spark):
    def make_filler(doc_index: int, length: int) -> str:
        return " ".join(f"w{doc_index}x{position}" for position in range(length))

    distant_texts = [
        f"Farname {make_filler(i, 2 if i < 4 else 30)} fn@mail.example"
        for i in range(10)
    ]
    nearby_texts = [
        f"Copyname {make_filler(i, 2)} Common +15550100199" for i in range(10, 20)
    ]
    background_texts = [f"Common {make_filler(i, 3)}" for i in range(20, 400)]
    texts = [
        *distant_texts,
        *nearby_texts,
        *["Copyname was here"] * 10,
        *background_texts,
    ]
    redacted_texts = [
        row.text for row in sorted(redact_pii(documents(spark, texts)).collect())
    ]
    assert [
        sum(word in text for text in redacted_texts)
        for word in ("Farname", "Copyname", "Common")
    ] == [0, 0, 390]


def test_preserves_edge_case_rows_and_merges_overlapping_spans(spark):
    long_prefix = "é " * 200_000
    redactions = {
        f"pay {CARD_NUMBER}.": "pay <CARD>.",
        "a@10.0.0.1 b": "<EMAIL> b",
        f"{long_prefix}+1 555 010 0199": f"{long_prefix}<PHONE>",
    }
    rows = [*enumerate([*EDGE_CASE_TEXTS, *redactions]), *[(None, "a@10.0.0.1 b")] * 2]
    docs_df = with_conflicting_columns(documents(spark, rows))
    redacted_df = redact_pii(docs_df)
    redacted_rows = redacted_df.collect()
    assert_rows(
        [row[:2] for row in redacted_rows],
        [(doc_id, redactions.get(text, text)) for doc_id, text in rows],
    )
    assert_columns_untouched(docs_df, redacted_df, redacted_rows)


def test_handles_empty_input_and_rejects_invalid_alpha(spark):
    assert redact_pii(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        RedactionPolicy(alpha=0.5)


def test_sample_corpus_spans_match_reference_regexes(spark):
    folder, expected = get_sample_folder("sf0.01"), []
    for row in pd.read_parquet(f"{folder}/documents.parquet").itertuples():
        spans = reference_pii_spans(row.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_RULES]
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows(queries.personal_data_spans(spark, folder), expected)
