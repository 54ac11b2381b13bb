"""Enrich raw hits with their session id, page, funnel step and channel."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from faretrail.functions.url_rules import classify_url
from faretrail.functions.web import cookie_session_id, fallback_session_id
from faretrail.settings import DEFAULT_SITE, DEFAULT_URL_RULES, Site, UrlRule


def enrich(
    hits: DataFrame,
    rules: Iterable[UrlRule] = DEFAULT_URL_RULES,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Add ``cookie_id``, ``session_id``, ``page``, ``step`` and ``channel`` to every hit.

    ``cookie_id`` is null for a hit without a session cookie; its ``session_id`` is then the fallback id
    of its source file. This is a projection, so it works on streams and unused columns are pruned.
    """
    labelled = hits.withColumns(
        {
            "cookie_id": cookie_session_id("cookie", site),
            "_label": classify_url(col("url_path"), rules),
        }
    )
    session_id = coalesce("cookie_id", fallback_session_id("source_file", site))
    return labelled.select("*", session_id.alias("session_id"), "_label.*").drop(
        "_label"
    )


def valid_hits(hits: DataFrame) -> DataFrame:
    """Filter to hits that can be assigned to a session: those with an IP address and a timestamp."""
    return hits.filter("ip_address IS NOT NULL AND ts IS NOT NULL")
