"""Detect and redact PII, and the correlated terms that could disclose it.

Protected entities are email addresses, IP addresses, card numbers, phone numbers and any caller-supplied phrases.
Masking them is not enough if another term, such as a rare surname or a street name, nearly always co-occurs
with one. Following Sánchez and Batet, "C-sanitized" (2016), a term ``t`` discloses an entity ``c`` if

    PMI(c; t) = log p(c | t) - log p(c)  >=  IC(c) / alpha,   where IC(c) = -log p(c),

with probabilities estimated over the full text of every document, counting each near-duplicate group
(``family``) once. Disclosing terms are generalised or redacted wherever they occur.
Scratch tables store entities and terms only as hashes.
"""

import functools
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    exists,
    expr,
    log,
    min_by,
    sort_array,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from faretrail.llm.frames import (
    Batches,
    skew_aware_lookup,
    map_batches,
    text_udf,
    text_chunks,
    unique_column_name,
    normalized_text,
    workspace,
)
from faretrail.llm.text import Tokens, distinct_pairs, hash_strings, lists_by_owner
from faretrail.runtime import WorkArea, create_literal_df, materialize

REDACTION_PLACEHOLDER = "<REDACTED>"
FILTER_BITS = 1 << 25
PAIRS_PER_BATCH = 1 << 18

SPANS_TYPE = "array<struct<start: long, rank: long, end: long, kind: string, replacement: string>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(["start", "rank", "end"], pa.int64())
        | dict.fromkeys(["kind", "replacement"], pa.string())
    )
)


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_ip(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


class Detector(NamedTuple):
    """Regex detector for one entity kind. ``valid`` filters matches and ``identity`` normalises them."""

    kind: str
    pattern: str
    valid: Callable[[str], bool] = bool
    identity: Callable[[str], str] = str.lower


# (*SKIP) prevents the search from restarting inside a failed run, which would take quadratic time.
DETECTORS = (
    Detector("email", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    Detector("ip", r"[0-9]++(*SKIP)(?:\.[0-9]+){3}", _is_ip),
    Detector("card", r"[0-9](?:[ -]?[0-9])+", _is_card, _extract_digits),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
        _extract_digits,
    ),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Configuration for which entities to protect and how aggressively to redact correlated terms.

    With ``alpha=1``, only terms that disclose an entity with certainty are redacted; higher values include weaker
    correlations. A term co-occurs with an entity if both appear in the same document. The pair must appear in at
    least ``min_support`` documents, counting near-duplicates once; otherwise every rare word would be flagged.
    ``broader`` is a taxonomy mapping a lowercase word to a more general term. A disclosing word is replaced by
    its nearest non-disclosing ancestor, or redacted if there is none.
    """

    alpha: float = 1.05
    min_support: int = 3
    protected_phrases: tuple[str, ...] = ()
    broader: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.alpha < 1 or self.min_support < 1 or not all(self.protected_phrases):
            raise ValueError(
                "alpha and min_support must be at least 1, and no phrase may be empty"
            )

    def mentions(
        self, texts: pa.Array
    ) -> dict[int, list[tuple[int, int, int, str, str]]]:
        """Map the index of each text with matches to its ``(start, rank, end, kind, identity)`` tuples."""
        detectors = DETECTORS
        is_candidate = pc.match_substring_regex(texts, "[0-9@]").to_numpy(
            zero_copy_only=False
        )
        if self.protected_phrases:
            phrases = "|".join(
                map(regex.escape, sorted(self.protected_phrases, key=len, reverse=True))
            )
            detectors = (
                *DETECTORS,
                Detector("entity", rf"(?i)(?<!\w)(?:{phrases})(?!\w)"),
            )
            is_candidate = is_candidate | True
        mentions_by_doc = {}
        for index, text in zip(
            np.flatnonzero(is_candidate).tolist(),
            texts.filter(is_candidate).to_pylist(),
        ):
            for rank, (kind, pattern, is_valid, normalize) in enumerate(detectors):
                for match in regex.finditer(pattern, text):
                    if is_valid(match[0]):
                        mentions_by_doc.setdefault(index, []).append(
                            (
                                match.start(),
                                rank,
                                match.end(),
                                kind,
                                normalize(match[0]),
                            )
                        )
        return mentions_by_doc


def with_pii_spans(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    output_col: str = "spans",
) -> DataFrame:
    """Add ``output_col`` with the spans to redact in each full text, sorted by ``start`` and detector ``rank``.

    Offsets are in code points, with ``end`` exclusive. Matches of the same ``kind`` are leftmost and
    non-overlapping; different kinds may overlap. Disclosing terms have kind ``term`` and are omitted when inside
    an entity. Null or empty texts have no spans, duplicate rows get identical spans, and empty input returns no rows.
    """
    row_key_col, entity_spans_col, term_key_col, term_spans_col = (
        unique_column_name(documents, name)
        for name in ("own_row", "own_entities", "term_row", "own_terms")
    )
    term_spans = _materialize_term_spans(documents, policy).toDF(
        term_key_col, term_spans_col
    )
    entity_spans = text_udf(functools.partial(_find_entity_spans, policy), SPANS_TYPE)
    return (
        documents.withColumns({row_key_col: _row_key(), entity_spans_col: entity_spans})
        .join(term_spans, col(row_key_col) == col(term_key_col), "left")
        .withColumn(
            output_col,
            _merge_spans(
                col(entity_spans_col),
                coalesce(term_spans_col, array().cast(SPANS_TYPE)),
            ),
        )
        .drop(row_key_col, entity_spans_col, term_key_col, term_spans_col)
    )


def redact_pii(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Replace each span found by :func:`with_pii_spans`, masking entities with their kind, e.g. ``<EMAIL>``.

    Overlapping spans are merged and use the first span's replacement. Null texts and texts without spans are unchanged.
    """
    term_key_col = unique_column_name(documents, "term_row")
    term_spans_col = unique_column_name(documents, "own_terms")
    term_spans = _materialize_term_spans(documents, policy).toDF(
        term_key_col, term_spans_col
    )
    # Detect and replace in a single UDF so that each task needs one Python worker instead of two.
    redacted = text_udf(
        functools.partial(_redact, policy), "string", beside=[term_spans_col]
    )
    return (
        documents.join(term_spans, _row_key() == col(term_key_col), "left")
        .withColumn("text", coalesce(redacted, "text"))
        .drop(term_key_col, term_spans_col)
    )


def _row_key() -> Column:
    """Build a join key from the hashes of ``doc_id`` and ``text``, either of which may be null or duplicated."""
    return array(xxhash64("doc_id"), xxhash64(normalized_text()))


def _materialize_term_spans(documents: DataFrame, policy: RedactionPolicy) -> DataFrame:
    with workspace(documents.sparkSession) as work_area:
        texts = documents.select(
            _row_key().alias("row"), normalized_text().alias("text")
        )
        terms = work_area.materialize(
            _with_replacements(
                work_area.materialize(_find_disclosing_terms(texts, policy, work_area)),
                policy,
            )
        )
        return materialize(_find_term_spans(texts, terms))


def _find_entity_spans(policy: RedactionPolicy, texts: pa.Array) -> pa.Array:
    spans = [[]] * len(texts)
    for index, mentions in policy.mentions(texts).items():
        spans[index] = [
            (start, rank, end, kind, f"<{kind.upper()}>")
            for start, rank, end, kind, _ in mentions
        ]
    return pa.array(spans, _ARROW_SPANS_TYPE)


def _merge_spans(entities: Column, terms: Column) -> Column:
    def is_outside_entities(term: Column) -> Column:
        return ~exists(
            entities,
            lambda entity: (entity["start"] <= term["start"])
            & (term["end"] <= entity["end"]),
        )

    return sort_array(concat(entities, F.filter(terms, is_outside_entities)))


def _redact(policy: RedactionPolicy, texts: pa.Array, terms: pa.Array) -> pa.Array:
    """Redact each text's entities and its spans in ``terms``, returning null for texts that have neither."""

    def iter_segments(text: str, spans: list[dict]) -> Iterator[str]:
        cursor = 0
        for span in sorted(spans, key=itemgetter("start", "rank")):
            if span["start"] >= cursor:
                yield from (text[cursor : span["start"]], span["replacement"])
            cursor = max(cursor, span["end"])
        yield text[cursor:]

    spans_by_doc = [
        entity_spans + (term_spans or [])
        for entity_spans, term_spans in zip(
            _find_entity_spans(policy, texts).to_pylist(), terms.to_pylist()
        )
    ]
    redacted = [
        "".join(iter_segments(text.as_py(), spans)) if spans else None
        for text, spans in zip(texts, spans_by_doc)
    ]
    return pa.array(redacted, pa.string())


def _find_disclosing_terms(
    texts: DataFrame, policy: RedactionPolicy, work_area: WorkArea
) -> DataFrame:
    """Return each ``term`` that discloses an entity, with its document frequency ``n_docs``."""

    def scan_texts(batch_func: Callable[..., Batches], schema: str, *args) -> DataFrame:
        return map_batches(
            texts.select("text"), functools.partial(batch_func, *args), schema
        )

    def find_frequent_keys(df: DataFrame, *keys: str) -> DataFrame:
        counts = df.groupBy(*keys).agg(
            count("*").alias("n_docs"), count_distinct("family").alias("support")
        )
        return work_area.materialize(
            counts.filter(col("support") >= policy.min_support)
        )

    def filter_by_pmi(pairs: DataFrame, term_support_sql: str) -> DataFrame:
        pmi = expr(f"content + ln(support / {term_support_sql})")
        return pairs.filter((pmi > 1e-9) & (pmi >= col("content") / policy.alpha))

    profiles = work_area.materialize(
        scan_texts(_profile_documents, "family long, entities array<long>", policy)
    )
    families = work_area.materialize(
        profiles.groupBy("family").agg(count("*").alias("n_docs"))
    )
    entities = find_frequent_keys(
        profiles.selectExpr("family", "explode(entities) AS entity"), "entity"
    )
    cooccurrences = scan_texts(
        _extract_entity_term_pairs,
        "entity long, family long, term long",
        policy,
        _broadcast_bloom_filter(entities, "entity"),
    )
    pairs = find_frequent_keys(cooccurrences, "entity", "term")

    # A plain sum over non-duplicate documents gives a lower bound on each term's support. Use it to prune common
    # terms, whose exact distinct counts would need a row for nearly every word in the corpus.
    bloom_filters = _broadcast_bloom_filter(pairs, "term"), _broadcast_bloom_filter(
        families.filter("n_docs > 1"), "family"
    )
    lower_bounds = work_area.materialize(
        scan_texts(_count_non_duplicate_terms, "term long, n_docs long", *bloom_filters)
        .groupBy("term")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    pairs = skew_aware_lookup(
        pairs, entities, "entity", "of_entity", heat="n_docs", spread_by="term"
    )
    pairs = skew_aware_lookup(
        pairs, lower_bounds, "term", "bound", heat="n_docs", spread_by="entity"
    )
    pairs = pairs.withColumn(
        "content", -log(col("of_entity.support") / families.count())
    )
    pairs = work_area.materialize(
        filter_by_pmi(pairs, "greatest(support, bound.n_docs)").drop(
            "of_entity", "bound"
        )
    )

    term_counts = find_frequent_keys(
        scan_texts(
            _extract_term_families,
            "term long, family long",
            _broadcast_bloom_filter(pairs, "term"),
        ),
        "term",
    )
    pairs = skew_aware_lookup(
        pairs, term_counts, "term", "of_term", heat="n_docs", spread_by="entity"
    )
    return (
        filter_by_pmi(pairs, "of_term.support")
        .select("term", "of_term.n_docs")
        .distinct()
    )


def _hash_entities(
    policy: RedactionPolicy, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (document index, entity hash) pairs as two arrays."""
    pairs = {
        (index, xxh3_64_intdigest(f"{kind}:{normalized_value}".encode()) >> 1)
        for index, mentions in policy.mentions(texts).items()
        for *_, kind, normalized_value in mentions
    }
    return tuple(np.array(sorted(pairs), np.int64).reshape(-1, 2).T)


def _profile_documents(policy: RedactionPolicy, batches: Batches) -> Batches:
    for chunk in text_chunks(batches):
        entities = lists_by_owner(*_hash_entities(policy, chunk["text"]), len(chunk))
        yield pa.record_batch(
            {"family": Tokens.words(chunk["text"]).families(), "entities": entities}
        )


def _extract_entity_term_pairs(
    policy: RedactionPolicy, entity_filter: Broadcast, batches: Batches
) -> Batches:
    """Emit one row per document, entity that passes ``entity_filter``, and distinct term in the full text."""
    for chunk in text_chunks(batches):
        doc_indices, entities = _hash_entities(policy, chunk["text"])
        if not (mask := _might_contain(entity_filter.value, entities)).any():
            continue
        entities, (matched_docs, doc_indices) = entities[mask], np.unique(
            doc_indices[mask], return_inverse=True
        )
        tokens = Tokens.words(chunk["text"].take(matched_docs))
        families, (hashes, codes) = tokens.families(), _hash_vocabulary(tokens)
        term_doc_indices, codes = distinct_pairs(tokens.owners, codes[tokens.codes])
        terms = lists_by_owner(term_doc_indices, hashes[codes], len(matched_docs))
        term_counts = terms.value_lengths().to_numpy()[doc_indices]
        batch_ids = np.cumsum(term_counts, dtype=np.int64) // PAIRS_PER_BATCH
        for batch_rows in np.split(
            np.arange(len(doc_indices)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            rows = np.repeat(batch_rows, term_counts[batch_rows])
            batch_terms = terms.take(doc_indices[batch_rows]).flatten()
            yield pa.record_batch(
                {
                    "entity": entities[rows],
                    "family": families[doc_indices[rows]],
                    "term": batch_terms,
                }
            )


def _broadcast_bloom_filter(df: DataFrame, key: str) -> Broadcast:
    """Broadcast a fixed-size Bloom filter of ``key`` values. False positives add work but do not affect results."""
    words = (
        df.groupBy(expr(f"pmod({key}, {FILTER_BITS}) div 64").alias("place"))
        .agg(expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS bits"))
        .toArrow()
    )
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["place"].to_numpy()] = words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bits)


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bloom_filter[hashes % FILTER_BITS // 64] >> (hashes & 63) & 1).astype(bool)


def _hash_vocabulary(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of the lowercased terms and each vocabulary entry's index into them."""
    return np.unique(
        hash_strings(pc.utf8_lower(tokens.vocabulary)).view(np.int64),
        return_inverse=True,
    )


def _filter_tokens(
    tokens: Tokens, bloom_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of tokens that pass the filter, their term codes, and the hashes those codes index."""
    hashes, term_codes = _hash_vocabulary(tokens)
    selection = np.flatnonzero(
        _might_contain(bloom_filter, hashes)[term_codes][tokens.codes]
    )
    return selection, term_codes[tokens.codes[selection]], hashes


def _count_non_duplicate_terms(
    term_filter: Broadcast, duplicate_filter: Broadcast, batches: Batches
) -> Batches:
    for chunk in text_chunks(batches):
        tokens = Tokens.words(chunk["text"])
        selection, term_codes, hashes = _filter_tokens(tokens, term_filter.value)
        doc_indices, term_codes = distinct_pairs(tokens.owners[selection], term_codes)
        term_codes, counts = np.unique(
            term_codes[
                ~_might_contain(duplicate_filter.value, tokens.families())[doc_indices]
            ],
            return_counts=True,
        )
        yield pa.record_batch({"term": hashes[term_codes], "n_docs": counts})


def _extract_term_families(term_filter: Broadcast, batches: Batches) -> Batches:
    for chunk in text_chunks(batches):
        tokens = Tokens.words(chunk["text"])
        selection, term_codes, hashes = _filter_tokens(tokens, term_filter.value)
        if len(selection):
            doc_indices, term_codes = distinct_pairs(
                tokens.owners[selection], term_codes
            )
            yield pa.record_batch(
                {"term": hashes[term_codes], "family": tokens.families()[doc_indices]}
            )


def _find_term_occurrences(term_filter: Broadcast, batches: Batches) -> Batches:
    for chunk in text_chunks(batches):
        tokens = Tokens.words(chunk["text"])
        selection, term_codes, hashes = _filter_tokens(tokens, term_filter.value)
        starts, ends = tokens.spans(selection)
        row_keys = chunk["row"].take(tokens.owners[selection])
        yield pa.record_batch(
            {"row": row_keys, "term": hashes[term_codes], "start": starts, "end": ends}
        )


def _with_replacements(terms: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Add ``replacement``: the term's nearest ancestor that is not itself disclosing or protected."""
    protected = {phrase.lower() for phrase in policy.protected_phrases}
    ancestor_rows = []
    for word in policy.broader:
        path = [word]
        while (parent := policy.broader.get(path[-1].lower())) and parent not in path:
            path.append(parent)
        term_hash, *ancestor_hashes = (
            hash_strings(pc.utf8_lower(pa.array(path))).view(np.int64).tolist()
        )
        ancestors = enumerate(zip(ancestor_hashes, path[1:]))
        ancestor_rows += [
            (term_hash, step, ancestor_hash, name)
            for step, (ancestor_hash, name) in ancestors
            if name.lower() not in protected
        ]
    replacements = (
        create_literal_df(
            terms.sparkSession,
            ancestor_rows,
            "term long, step int, ancestor long, name string",
        )
        .join(terms.selectExpr("term AS ancestor"), "ancestor", "left_anti")
        .groupBy("term")
        .agg(min_by("name", "step").alias("replacement"))
    )
    return terms.join(replacements, "term", "left").fillna(
        {"replacement": REDACTION_PLACEHOLDER}
    )


def _find_term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the spans of disclosing terms for each ``row`` key that has any."""
    find_occurrences = functools.partial(
        _find_term_occurrences, _broadcast_bloom_filter(terms, "term")
    )
    occurrences = map_batches(
        texts, find_occurrences, "row array<long>, term long, start long, end long"
    )
    span = expr(
        f"struct(start, {len(DETECTORS) + 1}L AS rank, end, 'term' AS kind, known.replacement)"
    )
    return (
        skew_aware_lookup(
            occurrences, terms, "term", "known", heat="n_docs", spread_by="row"
        )
        .filter("known IS NOT NULL")
        .groupBy("row")
        .agg(collect_set(span).alias("spans"))
    )
