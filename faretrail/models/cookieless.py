"""Group hits without a session cookie into probable visitors.

Behind a proxy, these hits would form one very large session per day. Instead, each hit gets one candidate
predecessor with the same IP address and user agent: the latest earlier request for its referrer page,
falling back to the latest earlier request. Hits with cookies provide the labels to train a link
classifier, and the accepted links chain the hits into visitors.
"""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from faretrail.functions.clock import in_micros, to_micros
from faretrail.functions.web import internal_path
from faretrail.models.learning import (
    ClassificationMetrics,
    fit_logistic,
    in_newest_files,
    evaluate_predictions,
    with_probability,
)
from faretrail.operators.components import tree_roots
from faretrail.operators.enrich import valid_hits
from faretrail.operators.slicing import (
    Slicer,
    with_adjacent_rows,
    with_running_aggregates,
)
from faretrail.runtime import materialize
from faretrail.settings import DEFAULT_SITE, Site

logger = logging.getLogger(__name__)

BROWSER_KEY = ("agent", "ip_address", "has_cookie")
ORDER_COLUMNS = ("instant", "row_ord")
FEATURES = ("evidence", "pause", "evidence_and_pause")


def build_candidate_links(
    hits: DataFrame,
    site: Site = DEFAULT_SITE,
    max_referrer_age: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return every valid hit with its candidate ``predecessor``, if any, and the features of that link.

    Hits with and without a cookie are linked separately. The cookie value is used only for the label,
    ``same_cookie``.
    """
    projected_hits = valid_hits(hits).select(
        "row_ord",
        "source_file",
        "ip_address",
        "ts",
        to_micros("ts").alias("instant"),
        expr("xxhash64(user_agent) AS agent"),
        expr("cookie_id IS NOT NULL AS has_cookie"),
        expr("xxhash64(cookie_id) AS cookie"),
        expr("xxhash64(url_path) AS url"),
        internal_path("referer", site).alias("came_from"),
        expr("coalesce(referer, '-') != '-' AS referred"),
    )
    sliced = Slicer.fit(hits, to_micros("ts"), col("row_ord")).assign(
        projected_hits, col("instant"), col("row_ord")
    )
    adjacent_hits = materialize(
        with_adjacent_rows(
            sliced, BROWSER_KEY, ORDER_COLUMNS, [*ORDER_COLUMNS, "cookie"]
        )
    )

    # As-of join: each hit emits a lookup row keyed by its referrer, followed by a match row keyed by its own URL.
    timeline = adjacent_hits.selectExpr(
        "*", "stack(2, false, xxhash64(came_from), true, url) AS (answers, wanted_url)"
    )
    referrer_lookups = with_running_aggregates(
        timeline,
        [*BROWSER_KEY, "wanted_url"],
        [*ORDER_COLUMNS, "answers"],
        referrer_hit=(
            F.max,
            expr("IF(answers, struct(instant, row_ord, cookie), NULL)"),
        ),
    ).filter("NOT answers")

    evidence = expr("""
        CASE WHEN traced THEN 'referrer seen'
             WHEN came_from IS NOT NULL THEN 'referrer unseen'
             WHEN referred THEN 'from elsewhere'
             ELSE 'no referrer' END""")
    is_recent = f"instant - referrer_hit.instant <= {in_micros(max_referrer_age)}"
    return (
        referrer_lookups.withColumn(
            "traced", expr(f"came_from IS NOT NULL AND coalesce({is_recent}, false)")
        )
        .withColumns(
            {"offer": expr("IF(traced, referrer_hit, previous)"), "evidence": evidence}
        )
        .withColumn(
            "pause", expr("string(floor(log2(1 + (instant - offer.instant) / 1e6)))")
        )
        .selectExpr(
            "row_ord",
            "source_file",
            "ip_address",
            "ts",
            "has_cookie",
            "offer.row_ord AS predecessor",
            "evidence",
            "pause",
            "evidence || ' after ' || pause AS evidence_and_pause",
            "offer.cookie = cookie AS same_cookie",
        )
    )


def assign_cookieless_visitors(
    hits: DataFrame, site: Site = DEFAULT_SITE, threshold: float = 0.5
) -> tuple[DataFrame, ClassificationMetrics]:
    """Assign a probable visitor to each valid cookieless hit, and evaluate the model on the newest files.

    ``visitor`` is the ``row_ord`` of the visitor's earliest hit. ``link_probability`` is the predicted probability
    that the hit and its candidate predecessor share a visitor; it is null for a browser's first hit.
    """
    candidate_links = materialize(build_candidate_links(hits, site))
    is_test = in_newest_files(candidate_links)
    labelled = candidate_links.filter("has_cookie AND predecessor IS NOT NULL")
    model = fit_logistic(labelled.filter(~is_test), FEATURES, "same_cookie")
    metrics = evaluate_predictions(
        with_probability(labelled.filter(is_test), model), "same_cookie"
    )
    logger.info("links between hits with cookies on the newest files: %s", metrics)

    scored = with_probability(candidate_links.filter("NOT has_cookie"), model)
    accepted_links = scored.filter(col("probability") >= threshold).selectExpr(
        "row_ord AS node", "predecessor AS parent"
    )
    visitors = scored.join(
        tree_roots(accepted_links), expr("row_ord = node"), "left"
    ).selectExpr(
        "row_ord",
        "source_file",
        "ip_address",
        "ts",
        "coalesce(root, row_ord) AS visitor",
        "IF(predecessor IS NULL, NULL, probability) AS link_probability",
    )
    return visitors, metrics
