"""Build sessions, visits and the conversion funnel from a stream of enriched hits.

Each micro-batch is reduced to the same mergeable partial aggregates that the batch operators use, and only
those are written. Results are therefore independent of batch boundaries and arrival order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from faretrail.analytics.funnels import conversion_from_exits
from faretrail.operators.enrich import valid_hits
from faretrail.operators.sessions import (
    ATTRIBUTES,
    SESSION_KEY,
    finalize_sessions,
    merge_session_parts,
    partial_session_schema,
    aggregate_partial_sessions,
)
from faretrail.operators.visits import (
    PARTIAL_VISIT_SCHEMA,
    finalize_visits,
    merge_visit_parts,
    build_partial_visits,
)
from faretrail.settings import DEFAULT_SITE, Site
from faretrail.sources.batch_log import BatchLog
from faretrail.sources.catalog import Database, collect_distinct_values, null_safe_isin
from faretrail.streaming.job import StreamJob


class _SessionMerger(StreamJob):
    """Stores partial sessions, sorted by source file so that single-day reads benefit from data skipping."""

    attributes: tuple[str, ...]

    def __init__(self, database: Database, site: Site = DEFAULT_SITE):
        super().__init__(database, site)
        merge = partial(merge_session_parts, attributes=self.attributes)
        self.sessions = BatchLog(
            database,
            self.name,
            partial_session_schema(self.attributes),
            merge,
            ("source_file",),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return valid_hits(stream).selectExpr(
            *SESSION_KEY, "ts", "row_ord", "step", *self.attributes
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.sessions.append(
            batch_id, aggregate_partial_sessions(batch, self.attributes)
        )


class LiveSessions(_SessionMerger):
    """Maintains an up-to-date session table without waiting for the daily file to be complete."""

    name = "live_sessions"
    attributes = ATTRIBUTES

    def read(self) -> DataFrame:
        """Return the sessions as of the latest micro-batch."""
        return finalize_sessions(self.sessions.read())


class LiveFunnel(_SessionMerger):
    """Incrementally updates the conversion funnel as new hits advance sessions to later steps.

    Each micro-batch looks up the previous state of its own sessions and records only the deltas to exit counts.
    """

    name = "funnel_sessions"
    attributes = ("channel",)

    def __init__(self, database: Database, steps: DataFrame, site: Site = DEFAULT_SITE):
        super().__init__(database, site)
        self.steps = steps
        self.exits = BatchLog(
            database,
            "funnel_moves",
            "channel string, last_step int, count_per_step bigint",
            _sum_count_deltas,
        )
        self.funnel = database.table(
            "live_funnel", self._current_funnel().schema
        ).create()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        prior_parts, new_parts = self.sessions.split(batch_id)
        prior_parts = prior_parts.filter(
            null_safe_isin(
                "source_file", collect_distinct_values(new_parts, "source_file")
            )
        )
        prior_parts = prior_parts.join(new_parts, list(SESSION_KEY), "left_semi")
        before = self.sessions.merge(prior_parts)
        after = self.sessions.merge(prior_parts.unionByName(new_parts))
        deltas = before.withColumn("count_per_step", lit(-1)).union(
            after.withColumn("count_per_step", lit(1))
        )
        self.exits.append(batch_id, _sum_count_deltas(deltas))
        self.funnel.replace_all(self._current_funnel())

    def read(self) -> DataFrame:
        """Return the funnel as of the latest micro-batch."""
        return self.funnel.read()

    def _current_funnel(self) -> DataFrame:
        return conversion_from_exits(self.exits.read(), self.steps)


def _sum_count_deltas(moves: DataFrame) -> DataFrame:
    totals = moves.groupBy("channel", "last_step").agg(
        expr("sum(count_per_step) AS count_per_step")
    )
    return totals.filter("count_per_step != 0")


class LiveVisits(StreamJob):
    """Groups hits into visits by inactivity gap. A late-arriving hit can extend a visit or merge two adjacent ones."""

    name = "live_visits"

    def __init__(self, database: Database, site: Site = DEFAULT_SITE):
        super().__init__(database, site)
        self.visits = BatchLog(
            database,
            self.name,
            PARTIAL_VISIT_SCHEMA,
            partial(merge_visit_parts, idle_gap=site.idle_gap),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return valid_hits(stream).selectExpr(
            "ip_address", "cookie_id", "ts", "row_ord", "step", "channel"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.visits.append(batch_id, build_partial_visits(batch, self.site.idle_gap))

    def read(self) -> DataFrame:
        """Return the visits as of the latest micro-batch, including those still open."""
        return finalize_visits(self.visits.read())
