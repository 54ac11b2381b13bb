"""Pipeline that transforms raw documents into packed training sequences.

Each stage is called as ``stage(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All stages but the
last keep the ``documents`` schema, and each result is materialized as Parquet before the next stage reads it.
Extra columns pass through. See each operator for how it handles null text, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, concat, length, lit

from faretrail.llm import minhash, mixing, packing, privacy, quality
from faretrail.llm.corpus import Corpus
from faretrail.llm.encoding import token_count, token_ids
from faretrail.llm.queries import END_ID, MIN_QUALITY, SOURCE_MIX
from faretrail.runtime import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Null text is scored as empty."""
    corpus = Corpus(spark, sf_dir)
    model = quality.train_quality_model(corpus.documents(), corpus.training_labels())
    return docs.filter(model.score() >= MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle overlap, keeping the first. Documents with no words are kept."""
    return minhash.drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII (identifiers and the terms that disclose them) and recompute ``n_chars``. No rows are dropped."""
    return privacy.redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share of the word count."""
    return mixing.mix_sources(docs, SOURCE_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens plus ``END_ID`` into sequences, keeping duplicates. Null text yields only ``END_ID``."""
    return packing.build_sequences(
        docs, concat(token_ids(), array(lit(END_ID))), token_count() + 1
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
