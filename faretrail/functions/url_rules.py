"""URL rules compiled into expressions, so that classifying a hit needs neither a join nor a shuffle."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from faretrail.settings import UNKNOWN_CHANNEL, UNKNOWN_PAGE, UrlRule


def matches(url: Column, rule: UrlRule) -> Column:
    """Check whether ``url`` contains all of the rule's substrings (literal, case-sensitive match)."""
    has_url_text = url.contains(rule.url_text)
    return (
        has_url_text
        if rule.also_text is None
        else has_url_text & url.contains(rule.also_text)
    )


def _label(page: str, step: int, channel: str) -> Column:
    return struct(lit(page), lit(step), lit(channel))


def classify_url(url: Column, rules: Iterable[UrlRule]) -> Column:
    """Return a (page, step, channel) struct from the matching rule with the lowest ``rule_id``.

    Null and unmatched URLs get step 0 (outside the funnel) and the unknown page and channel.
    """
    case_expr = None
    for rule in sorted(rules, key=lambda rule: rule.rule_id):
        when = F.when if case_expr is None else case_expr.when
        case_expr = when(matches(url, rule), _label(rule.page, rule.step, rule.channel))
    default_label = _label(UNKNOWN_PAGE, 0, UNKNOWN_CHANNEL)
    label = default_label if case_expr is None else case_expr.otherwise(default_label)
    return label.cast("struct<page: string, step: int, channel: string>")
