"""Graph analysis of site navigation: PageRank over internal links and booking probability per page."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from faretrail.analytics.journeys import page_views
from faretrail.functions.web import strip_query_and_fragment, internal_path
from faretrail.operators.pagerank import page_rank
from faretrail.operators.sessions import SESSION_KEY, TIME_ORDER
from faretrail.operators.slicing import with_adjacent_rows, with_running_aggregates
from faretrail.runtime import collect_at_most, create_literal_df
from faretrail.settings import DEFAULT_SITE, Site

MAX_PAGE_PAIRS = 1_000_000


def url_importance(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compute the PageRank of each path, treating every hit with an internal referrer as one edge."""
    edges = hits.select(
        strip_query_and_fragment(internal_path("referer", site)),
        strip_query_and_fragment("url_path"),
    ).toDF("source", "target")
    return page_rank(edges.dropna()).withColumnsRenamed(
        {"node": "path", "rank": "importance"}
    )


def booking_chance_by_page(hits: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compute each page's booking probability and expected number of remaining views, including the current one.

    Transitions up to a session's first confirmation form a Markov chain with booking and exit as absorbing states.
    Spark counts the transitions; the chain has one state per page in the URL rules and is solved exactly on the driver.
    """
    views = page_views(hits).withColumn(
        "confirms", expr(f"int(step = {site.booking_step:d})")
    )
    views_to_booking = with_running_aggregates(
        views, SESSION_KEY, TIME_ORDER, confirmed=(F.sum, "confirms")
    ).filter("confirmed = confirms")
    transitions = (
        with_adjacent_rows(
            views_to_booking, SESSION_KEY, TIME_ORDER, ["page", "confirms"]
        )
        .filter("confirms = 0")
        .groupBy("page", "next")
        .count()
    )
    transitions = collect_at_most(transitions, MAX_PAGE_PAIRS, "pairs of pages")

    pages = sorted({row.page for row in transitions})
    page_index = {page: i for i, page in enumerate(pages)}
    counts = np.zeros((len(pages), len(pages)))
    bookings = np.zeros(len(pages))
    totals = np.zeros(len(pages), np.int64)
    for page, next_view, count in transitions:
        totals[page_index[page]] += count
        if next_view and next_view.confirms:
            bookings[page_index[page]] += count
        elif next_view:
            counts[page_index[page], page_index[next_view.page]] += count
    probability, expected_views = np.linalg.solve(
        np.diag(totals) - counts, np.column_stack([bookings, totals])
    ).T

    # Set pages that cannot reach a booking to exactly zero, removing the solver's floating-point error.
    can_book = bookings > 0
    for _ in pages:
        can_book |= counts @ can_book > 0
    probability = np.where(can_book, probability.clip(0, 1), 0.0)
    return create_literal_df(
        hits.sparkSession,
        zip(pages, totals.tolist(), probability.tolist(), expected_views.tolist()),
        "page string, views bigint, booking_chance double, expected_views double",
    )
