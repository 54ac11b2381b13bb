"""Predefined queries that each apply one operator to a full corpus, called as ``query(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from faretrail.llm import (
    minhash,
    mixing,
    packing,
    privacy,
    quality,
    token_counts,
    token_shards,
    toxicity,
    vector_dedup,
)
from faretrail.llm.corpus import Corpus
from faretrail.llm.encoding import token_count
from faretrail.llm.training import held_out
from faretrail.runtime import new_scratch_path

END_ID = 2
SOURCE_MIX = mixing.MixConfig(mixing.cyclic_weights([1, 2, 3]), max_epochs=3)
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, read them back, and return each document's offset, length and checksum."""
    shard_dir = new_scratch_path(spark, "tokens")
    token_shards.write_token_shards(
        Corpus(spark, data_dir).documents(), shard_dir, token_shards.ShardFormat(END_ID)
    )
    return token_shards.read_token_documents(spark, shard_dir).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with cyclic source weights 1, 2, 3 and at most three epochs."""
    return mixing.with_repetitions(
        Corpus(spark, data_dir).documents(), SOURCE_MIX
    ).selectExpr(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        "mix.size * mix.copies AS taken",
        "mix.copies",
    )


# Water-filling: each source's level meets the budget if only the sources with a lower cap per weight are clamped.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER clamped, 0))::DOUBLE
           / (sum(weight) OVER () - coalesce(sum(weight) OVER clamped, 0)) AS level
    FROM sources
    WINDOW clamped AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of those spans, and all spans including disclosing terms."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [detector.kind for detector in privacy.DETECTORS]
    return privacy.with_pii_spans(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        *[size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _prediction_columns(score: Column, threshold: float) -> list[Column]:
    predicted = (score >= threshold).cast("int")
    return [
        col("doc_id"),
        held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    ]


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, excluding held-out labels from training."""
    corpus = Corpus(spark, data_dir)
    model = quality.train_quality_model(corpus.documents(), corpus.training_labels())
    return corpus.documents().select(*_prediction_columns(model.score(), MIN_QUALITY))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's tokens, plus an EOS token, in packed sequences of 512 to 8192 tokens."""
    return packing.pack_documents(
        Corpus(spark, data_dir).documents(), token_count() + 1
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine similarity >= 0.95) and its resulting cluster."""
    return vector_dedup.near_duplicate_vectors(Corpus(spark, data_dir).embeddings())


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, cumulative totals, quantile and truncated token total for each token length."""
    return token_counts.length_histogram(Corpus(spark, data_dir).documents())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, learning insults from the training labels only."""
    corpus = Corpus(spark, data_dir)
    model = toxicity.train_toxicity_model(corpus.documents(), corpus.training_labels())
    scored_docs = corpus.documents().select("doc_id", model.assess().alias("own"))
    return scored_docs.select(
        *_prediction_columns(col("own.score"), MIN_TOXICITY), "own.n_clauses"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 80 percent of their word bigrams."""
    minhash_config = minhash.MinHash(shingle_words=2)
    return minhash.cluster_near_duplicates(
        Corpus(spark, data_dir).documents(), minhash_config
    ).drop("n_rows", "text_hash")
