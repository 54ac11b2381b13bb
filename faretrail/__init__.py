"""Spark clickstream analytics for a booking site. Builds sessions and funnels from daily access logs."""

from faretrail.runtime import build_session
from faretrail.settings import DEFAULT_SITE, DEFAULT_URL_RULES, Site, UrlRule

__all__ = ["DEFAULT_SITE", "DEFAULT_URL_RULES", "Site", "UrlRule", "build_session"]
