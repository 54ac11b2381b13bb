"""Data quality checks for log exports: missing values, duplicates, late-arriving rows and URL rule coverage."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    isnull,
    lit,
    posexplode_outer,
    substring,
    when,
)

from faretrail.functions.url_rules import matches
from faretrail.functions.web import cookie_session_id
from faretrail.operators.slicing import with_running_aggregates, with_slices
from faretrail.runtime import create_literal_df
from faretrail.settings import (
    DEFAULT_SITE,
    DEFAULT_URL_RULES,
    UNKNOWN_PAGE,
    Site,
    UrlRule,
)


def hit_quality_by_file(
    hits: DataFrame,
    rules: Iterable[UrlRule] = DEFAULT_URL_RULES,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Count rows per file with nulls, duplicate IDs, unmatched URLs, or the wrong date, customer or environment."""
    url = col("url_path")
    matches_any_rule = lit(False)
    for rule in rules:
        matches_any_rule |= matches(url, rule)
    file_date = substring("source_file", site.file_date_position, len("yyyy.MM.dd"))
    violations = {
        "no_ts": isnull("ts"),
        "no_ip": isnull("ip_address"),
        "no_session_id": isnull(cookie_session_id("cookie", site)),
        "no_rule": ~matches_any_rule.eqNullSafe(True),
        "other_day": expr("replace(string(date(ts)), '-', '.')") != file_date,
        "wrong_origin": ~(
            col("customer").eqNullSafe(site.customer)
            & col("env").eqNullSafe(site.environment)
        ),
    }
    return (
        hits.withColumns(violations)
        .groupBy("source_file")
        .agg(
            expr("count(*) AS hits"),
            expr("count(hit_id) - count(DISTINCT hit_id) AS repeated"),
            *[expr(f"count_if({name}) AS {name}") for name in violations],
        )
        .select(
            "source_file",
            "hits",
            "no_ts",
            "no_ip",
            "no_session_id",
            "no_rule",
            "repeated",
            "other_day",
            "wrong_origin",
        )
    )


def hit_lateness(hits: DataFrame) -> DataFrame:
    """Measure how far rows lag behind the latest timestamp logged before them, per source file."""
    events = hits.filter("ts IS NOT NULL").select("source_file", "row_ord", "ts")
    return (
        with_running_aggregates(
            with_slices(events, col("row_ord")),
            ["source_file"],
            ["row_ord"],
            latest=(F.max, "ts"),
        )
        .withColumn("lateness", expr("latest - ts"))
        .groupBy("source_file")
        .agg(
            expr("count(*) AS hits"),
            expr("count_if(latest > ts) AS out_of_order"),
            expr("count_if(lateness > INTERVAL 1 MINUTE) AS over_minute"),
            expr("count_if(lateness > INTERVAL 1 HOUR) AS over_hour"),
            expr("max(lateness) div INTERVAL 1 SECOND AS max_late_seconds"),
        )
    )


def url_rule_coverage(
    hits: DataFrame, rules: Iterable[UrlRule] = DEFAULT_URL_RULES
) -> DataFrame:
    """Count the hits that each rule matches and the hits for which it takes precedence (``won``).

    Unmatched hits are reported under a null ``rule_id``. Rules are evaluated once per distinct URL.
    """
    rules = sorted(rules, key=lambda rule: rule.rule_id)
    url = col("url_path")
    matching_rule_ids = array(
        *[when(matches(url, rule), rule.rule_id) for rule in rules]
    ).cast("array<bigint>")
    counts = (
        hits.groupBy("url_path")
        .count()
        .select(
            "*",
            posexplode_outer(array_compact(matching_rule_ids)).alias(
                "precedence", "matching_id"
            ),
        )
        .withColumn("wins", expr("coalesce(precedence, 0) = 0"))
        .groupBy("matching_id")
        .agg(
            expr("sum(count) AS matched"),
            expr("sum(IF(wins, count, 0)) AS won"),
            expr("count_if(wins AND url_path IS NOT NULL) AS distinct_urls"),
        )
    )
    rule_pages = [*((rule.rule_id, rule.page) for rule in rules), (None, UNKNOWN_PAGE)]
    return (
        create_literal_df(hits.sparkSession, rule_pages, "rule_id bigint, page string")
        .join(counts, expr("rule_id <=> matching_id"), "left")
        .drop("matching_id")
        .fillna(0, subset=["matched", "won", "distinct_urls"])
    )
