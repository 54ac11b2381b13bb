"""Detect payment requests that are not confirmed in time, from a stream of enriched hits."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from faretrail.functions.clock import period_number
from faretrail.settings import DEFAULT_SITE, Site
from faretrail.sources.batch_log import BatchLog
from faretrail.sources.catalog import Database
from faretrail.streaming.job import StreamJob

_EVENT_SCHEMA = (
    "row_ord bigint, session_id string, ts timestamp_ntz, channel string, pays boolean"
)


def find_unconfirmed_payments(
    payments: DataFrame, confirmations: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return the payments with no confirmation for their ``session_id`` between ``ts`` and ``ts + timeout``.

    With time buckets of length ``timeout``, a payment only needs the last confirmation in its own bucket and
    the first in the next. Pre-aggregating confirmations to those two avoids a many-to-many range join.
    """
    confirmation_bounds = (
        confirmations.withColumn("own", period_number("ts", timeout))
        .selectExpr(
            "session_id",
            "stack(2, own, ts, NULL, own - 1, NULL, ts) AS (period, inside, beyond)",
        )
        .groupBy("session_id", "period")
        .agg(expr("max(inside) AS last_inside"), expr("min(beyond) AS first_beyond"))
    )
    is_confirmed = (col("last_inside") >= col("ts")) | (
        col("first_beyond") <= col("ts") + lit(timeout)
    )
    return (
        payments.withColumn("period", period_number("ts", timeout))
        .join(confirmation_bounds, ["session_id", "period"], "left")
        .filter(~is_confirmed.eqNullSafe(True))
        .select(*payments.columns)
    )


class UnconfirmedPayments(StreamJob):
    """Reports an unconfirmed payment immediately and retracts it whenever a matching confirmation arrives.

    Hits without a session cookie are ignored. Each micro-batch appends its payments and confirmations to a
    single table, whose merge function drops the confirmed payments.
    """

    name = "unconfirmed_payments"

    def __init__(
        self,
        database: Database,
        site: Site = DEFAULT_SITE,
        timeout: timedelta = timedelta(minutes=30),
    ):
        if timeout <= timedelta(0):
            raise ValueError("the wait for a confirmation must be positive")
        super().__init__(database, site)
        self.wait = timeout
        self.events = BatchLog(database, self.name, _EVENT_SCHEMA, self._settle)

    def transform(self, stream: DataFrame) -> DataFrame:
        is_payment = f"step = {self.site.payment_step:d}"
        is_confirmation = f"step = {self.site.booking_step:d}"
        return stream.filter(
            f"ts IS NOT NULL AND ({is_payment} OR {is_confirmation}) AND cookie_id IS NOT NULL"
        ).selectExpr(
            "row_ord",
            "cookie_id AS session_id",
            "ts",
            "channel",
            f"{is_payment} AS pays",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.events.append(batch_id, batch.hint("rebalance"))

    def read(self) -> DataFrame:
        """Return the payments that are unconfirmed as of the latest micro-batch."""
        return self.events.read().filter("pays").drop("pays")

    def _settle(self, events: DataFrame) -> DataFrame:
        confirmations = events.filter("NOT pays")
        return find_unconfirmed_payments(
            events.filter("pays"), confirmations, self.wait
        ).unionByName(confirmations)
