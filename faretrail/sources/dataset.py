"""Readers for a dataset: a directory that stores the site's tables as ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faretrail import schemas
from faretrail.operators.enrich import enrich
from faretrail.runtime import collect_at_most
from faretrail.settings import DEFAULT_SITE, Site, UrlRule

MAX_URL_RULES = 10_000


def read_url_rules(spark: SparkSession, path: str) -> list[UrlRule]:
    """Collect URL rules from Parquet, sorted by id. They are configuration that jobs compile into their plans."""
    rows = collect_at_most(
        spark.read.schema(schemas.URL_RULES).parquet(path), MAX_URL_RULES, "URL rules"
    )
    return sorted((UrlRule(*row) for row in rows), key=lambda rule: rule.rule_id)


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in one directory with explicit schemas."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def hits(self) -> DataFrame:
        """Read the parsed hits, one row per request."""
        return self._read("access_hits", schemas.ACCESS_HITS)

    def enriched_hits(self, site: Site = DEFAULT_SITE) -> DataFrame:
        """Read the hits, enriched with a session id and the page, step and channel from this dataset's URL rules."""
        return enrich(self.hits(), self.url_rules(), site)

    def sessions(self) -> DataFrame:
        """Read the sessions stored by previous loads."""
        return self._read("stored_sessions", schemas.STORED_SESSIONS)

    def ledger(self) -> DataFrame:
        """Read the ledger of loaded files and their load times."""
        return self._read("load_ledger", schemas.LOAD_LEDGER)

    def listing(self) -> DataFrame:
        """Read the saved file listing of the landing directory."""
        return self._read("log_files", schemas.FOLDER_LISTING)

    def steps(self) -> DataFrame:
        """Read the funnel step numbers and names."""
        return self._read("funnel_steps", schemas.FUNNEL_STEPS)

    def countries(self) -> DataFrame:
        """Read the alpha-2 to alpha-3 country code mapping."""
        return self._read("country_codes", schemas.COUNTRY_CODES)

    def url_rules(self) -> list[UrlRule]:
        """Read the rules that map a URL to its page, step and channel."""
        return read_url_rules(self.spark, f"{self.folder}/url_rules.parquet")
