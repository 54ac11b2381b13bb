"""Reader for a corpus folder that stores documents, labels for a subset, and embeddings as ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from faretrail.llm.training import held_out


@dataclass(frozen=True)
class Corpus:
    """Reads the Parquet tables in a corpus folder."""

    spark: SparkSession
    folder: str

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the labels table: ``doc_id`` and the binary (0 or 1) labels ``quality`` and ``toxic``."""
        return self._read("labels")

    def training_labels(self) -> DataFrame:
        """Read the training labels, excluding the held-out evaluation set."""
        return self.labels().filter(~held_out())

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: ``vec_id`` and ``embedding``, a numeric array."""
        return self._read("embeddings")
