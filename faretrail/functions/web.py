"""Column expressions that extract hit attributes from cookies, URLs, referrers and file names."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    nullif,
    regexp_extract,
    substr,
    substring,
    substring_index,
    translate,
    when,
)

from faretrail.settings import DEFAULT_SITE, UNKNOWN_SESSION_ID, Site

DIRECT = "(direct)"


def file_date(col_name: str, site: Site = DEFAULT_SITE) -> Column:
    """Extract the date token from a file name, keeping the trailing dot to match stored session ids."""
    return substring(col_name, site.file_date_position, len("yyyy.MM.dd."))


def cookie_session_id(col_name: str, site: Site = DEFAULT_SITE) -> Column:
    """Extract the first complete session id from a cookie header; null if there is none."""
    quantifier = f"{{{site.session_id_length:d}}}"
    # The first alternative is only a fast path for the common case of ASCII ids.
    pattern = (
        rf"{re.escape(site.cookie_name)}=(\w{quantifier}|[\p{{L}}\p{{N}}_]{quantifier})"
    )
    return nullif(regexp_extract(col_name, pattern, 1), lit(""))


def fallback_session_id(col_name: str, site: Site = DEFAULT_SITE) -> Column:
    """Build a session id from a file name, shared by all hits in that file that have no session cookie."""
    return concat(lit(f"{UNKNOWN_SESSION_ID}_"), file_date(col_name, site))


def session_key() -> Column:
    """Hash the source file, IP address and session id into a surrogate key that is stable across reloads."""
    return expr("sha2(concat_ws('/', source_file, ip_address, session_id), 256)")


def is_booking(site: Site = DEFAULT_SITE) -> Column:
    """Check whether a session's ``last_step`` is the booking step; false when it is null."""
    return expr(f"last_step <=> {site.booking_step:d}")


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment from a URL path."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def query_parameter(col_name: str, param_name: str) -> Column:
    """Extract the first value of ``param_name`` from a URL's query string, undecoded; null if absent or empty."""
    pattern = rf"\A[^?#]*\?(?:[^#]*?&)??{re.escape(param_name)}=([^&#]*)"
    return nullif(regexp_extract(col_name, pattern, 1), lit(""))


def internal_path(col_name: str, site: Site = DEFAULT_SITE) -> Column:
    """Extract the path and query string from a same-origin referrer; null for any other referrer."""
    return when(
        col(col_name).startswith(f"{site.origin}/"),
        substr(col_name, lit(len(site.origin) + 1)),
    )


def referrer_source(col_name: str) -> Column:
    """Extract the referrer's host with ASCII letters lowercased, or ``(direct)`` if there is no host."""
    host = regexp_extract(col_name, "://([^/?#:]*)", 1)
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return coalesce(nullif(lowercase_host, lit("")), lit(DIRECT))


def is_bot_user_agent(col_name: str) -> Column:
    """Check whether a user agent identifies as a bot, crawler or spider; false when it is null."""
    return expr(rf"coalesce({col_name} RLIKE r'(?i)bot\b|crawl|spider', false)")
