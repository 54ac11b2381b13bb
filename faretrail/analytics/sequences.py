"""Path analysis and frequent sequence mining over the booking funnel's pages."""

import math
from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    last,
    lit,
    rank,
    size,
    struct,
    transform,
    when,
)

from faretrail.analytics.journeys import page_views, session_aggregates, sliced_hits
from faretrail.functions.web import is_booking
from faretrail.operators.sessions import SESSION_KEY, TIME_ORDER
from faretrail.operators.slicing import SLICE, preceding_rows_window
from faretrail.runtime import materialize, get_parallelism
from faretrail.settings import DEFAULT_SITE, DEFAULT_URL_RULES, Site, UrlRule

SEPARATOR = ">"
MAX_SEQUENCE_LENGTH = 4
PATH_PREFIX_LENGTH = 256


def _extract_path_views(hits: DataFrame) -> DataFrame:
    """Return each slice's funnel page views without consecutive duplicates, plus its first logged hit.

    ``stop`` numbers the views within a slice whose page differs from that of the previous view.
    """
    slice_window = Window.partitionBy(*SESSION_KEY, SLICE).orderBy(*TIME_ORDER)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_page = last("page", ignorenulls=True).over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced_hits(hits)
        .withColumn("page", expr("IF(step > 0, page, NULL)"))
        .withColumns(
            {
                "moves": col("page").isNotNull()
                & ~col("page").eqNullSafe(previous_page),
                "first_logged": col("row_ord")
                == F.min("row_ord").over(full_slice_window),
                "last_step": F.max("step").over(full_slice_window),
            }
        )
        .filter("moves OR first_logged")
        .withColumn("stop", when(col("moves"), count_if("moves").over(slice_window)))
        .select(*SESSION_KEY, SLICE, "stop", "page", "row_ord", "channel", "last_step")
    )


def _with_path_positions(path_views: DataFrame) -> DataFrame:
    """Add each view's ``position`` in the session path; null for a consecutive duplicate across a slice boundary."""
    preceding_slices = preceding_rows_window(SESSION_KEY, [SLICE])
    offsets = (
        path_views.groupBy(*SESSION_KEY, SLICE)
        .agg(
            expr("count(stop) AS stops"),
            expr("min_by(page, stop) AS first_page"),
            expr("max_by(page, stop) AS last_page"),
        )
        .withColumn(
            "left_off", last("last_page", ignorenulls=True).over(preceding_slices)
        )
        .withColumn("overlap", expr("IF(first_page = left_off, 1, 0)"))
        .withColumn(
            "before",
            coalesce(expr("sum(stops - overlap)").over(preceding_slices), lit(0)),
        )
    )
    return path_views.join(offsets, [*SESSION_KEY, SLICE]).selectExpr(
        *path_views.columns,
        "IF(stop > overlap, before + stop - overlap, NULL) AS position",
    )


def _concat_pages_sql(condition: str) -> str:
    """Build a SQL aggregate that concatenates the pages of rows matching ``condition``, ordered by position."""
    return f"array_join(sort_array(collect_list(IF({condition}, struct(position, page), NULL))).page, '{SEPARATOR}')"


def top_funnel_paths(
    hits: DataFrame, site: Site = DEFAULT_SITE, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` most common paths per channel, collapsing consecutive views of the same page.

    A proxy's path can have millions of views, so paths are grouped by an incrementally aggregated 128-bit hash,
    and tied candidates are pruned by path prefix. The full path string is built only for the remaining
    candidates, from one representative session each.
    """
    path_views = _with_path_positions(materialize(_extract_path_views(hits)))
    hash_exprs = [
        f"bit_xor(IF(position > 0, xxhash64({seed}, position, page), NULL))"
        for seed in (1, 2)
    ]
    channel_window = Window.partitionBy("channel")
    candidates = materialize(
        path_views.groupBy(*SESSION_KEY)
        .agg(
            *session_aggregates("last_step"),
            expr(f"array({', '.join(hash_exprs)}) AS digest"),
            expr(
                f"left({_concat_pages_sql(f'position <= {PATH_PREFIX_LENGTH + 1}')}, {PATH_PREFIX_LENGTH}) AS opening"
            ),
        )
        .filter("digest[0] IS NOT NULL")
        .groupBy("channel", "digest", "opening")
        .agg(
            expr("count(*) AS sessions"),
            count_if(is_booking(site)).alias("bookings"),
            F.min(struct(*SESSION_KEY)).alias("example"),
        )
        .withColumn(
            "rank", rank().over(channel_window.orderBy(desc("sessions"), "opening"))
        )
        .filter(f"rank <= {top_n:d}")
        .select("example.*", "channel", "sessions", "bookings")
    )
    return (
        path_views.drop("channel")
        .join(candidates, list(SESSION_KEY))
        .groupBy(*candidates.columns)
        .agg(expr(f"{_concat_pages_sql('position > 0')} AS path"))
        .withColumn(
            "path_rank", rank().over(channel_window.orderBy(desc("sessions"), "path"))
        )
        .filter(f"path_rank <= {top_n:d}")
        .select("channel", "path_rank", "path", "sessions", "bookings")
    )


def _compress_session_sequences(views: DataFrame) -> DataFrame:
    """Compress each session to a short array of page codes that preserves all subsequences of up to four pages.

    A sequence a, b, c, d occurs if and only if the first b after the first a precedes the last c before the
    last d. Splitting a slice at every page's first and last occurrence therefore gives segments in which only
    each page's first and last view matter, so its compressed size is bounded by the distinct page count alone.
    """
    preceding_window = preceding_rows_window([*SESSION_KEY, SLICE], TIME_ORDER)
    following_window = preceding_rows_window([*SESSION_KEY, SLICE], [desc("place")])
    return (
        views.select(
            *SESSION_KEY,
            SLICE,
            "code",
            "step",
            count("*").over(preceding_window).alias("place"),
            size(collect_set("code").over(preceding_window)).alias("pages_before"),
        )
        .withColumn("pages_after", size(collect_set("code").over(following_window)))
        .groupBy(*SESSION_KEY, SLICE, "code", "pages_before", "pages_after")
        .agg(
            expr("array_distinct(array(min(place), max(place))) AS places"),
            expr("max(step) AS step"),
        )
        .withColumn("place", explode("places"))
        .groupBy(*SESSION_KEY, SLICE)
        .agg(
            expr("sort_array(collect_list(struct(place, code))).code AS codes"),
            expr("max(step) AS step"),
        )
        .groupBy(*SESSION_KEY)
        .agg(
            expr(
                f"flatten(sort_array(collect_list(struct({SLICE}, codes))).codes) AS codes"
            ),
            expr("max(step) AS last_step"),
        )
    )


def frequent_page_sequences(
    hits: DataFrame,
    rules: Iterable[UrlRule] = DEFAULT_URL_RULES,
    site: Site = DEFAULT_SITE,
    min_support: Fraction = Fraction(2, 100),
) -> DataFrame:
    """Find sequences of two to four pages that occur in at least ``min_support`` of the sessions with a page view.

    The pages of a sequence need not be contiguous. Sessions with the same compressed sequence are expanded once.
    """
    pages = lit(sorted({rule.page for rule in rules})).cast("array<string>")
    views = page_views(hits).withColumn(
        "code", array_position(pages, col("page")).cast("int")
    )
    compressed_sequences = materialize(
        _compress_session_sequences(views)
        .groupBy("codes")
        .agg(expr("count(*) AS sessions"), count_if(is_booking(site)).alias("bookings"))
    )
    min_sessions = math.ceil(
        min_support * (compressed_sequences.agg(F.sum("sessions")).first()[0] or 0)
    )

    # Each iteration extends a prefix with the first occurrence of each page in its suffix, or terminates it (code 0).
    candidates = compressed_sequences.repartition(
        get_parallelism(hits.sparkSession), "codes"
    ).selectExpr(
        "CAST(array() AS ARRAY<INT>) AS sequence",
        "codes AS ahead",
        "sessions",
        "bookings",
    )
    for _ in range(MAX_SEQUENCE_LENGTH):
        candidates = candidates.selectExpr(
            "*", "explode(array_append(array_distinct(ahead), 0)) AS code"
        ).selectExpr(
            "IF(code = 0, sequence, array_append(sequence, code)) AS sequence",
            "slice(ahead, int(array_position(ahead, code)) + 1, IF(code = 0, 0, size(ahead))) AS ahead",
            "sessions",
            "bookings",
        )
    page_names = array_join(
        transform("sequence", lambda code: element_at(pages, code)), SEPARATOR
    )
    return (
        candidates.groupBy("sequence")
        .agg(expr("sum(sessions) AS sessions"), expr("sum(bookings) AS bookings"))
        .filter(f"size(sequence) >= 2 AND sessions >= {min_sessions}")
        .select(
            page_names.alias("pages"),
            size("sequence").alias("page_count"),
            "sessions",
            "bookings",
        )
    )
