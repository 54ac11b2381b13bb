"""Publish results for downstream consumers. Output folders must not already exist, so nothing is overwritten."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, grouping, when

from faretrail.analytics import funnels, reports
from faretrail.functions.clock import local_date, local_hour
from faretrail.runtime import WorkArea, escape_glob_path, materialize, run_concurrently
from faretrail.settings import DEFAULT_SITE, Site
from faretrail.sources.countries import load_iso_countries
from faretrail.warehouse.tables import Warehouse

# The four grouping sets that the reports need, keyed by view name.
_VIEW_GROUP_KEYS = {
    "hour": ("hour", "channel", "last_step"),
    "end_date": ("end_date", "channel", "last_step"),
    "minutes": ("minutes", "last_step"),
    "country_code": ("country_code", "country_name", "continent_code"),
}

# The item, detail and value expressions that map each charted report to long format.
_CHART_COLUMNS = {
    "sessions_by_hour": ("session_time", "NULL", "avg_number_of_sessions"),
    "bookings_by_hour": ("session_time", "NULL", "avg_number_of_bookings"),
    "visitors_by_channel": ("channel", "NULL", "visitors"),
    "bookings_by_channel": ("channel", "NULL", "bookings"),
    "funnel_conversion": ("last_step", "channel", "reached"),
    "bookings_per_day": ("booking_date", "channel", "count"),
    "duration_by_step": ("last_step", "NULL", "avg_session_in_mins"),
    "visitors_by_country": ("country_code", "country_name", "number_of_visitors"),
}


def preaggregate_sessions(sessions: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Pre-aggregate sessions for the standard reports in a single pass, giving one weighted row per ``view`` and group."""
    keys = dict.fromkeys(
        key for grouping_set in _VIEW_GROUP_KEYS.values() for key in grouping_set
    )
    return (
        sessions.withColumns(
            {
                "hour": local_hour("session_start_time", site),
                "end_date": local_date("session_end_time", site),
                "minutes": expr("session_duration div 60"),
            }
        )
        .groupingSets(list(_VIEW_GROUP_KEYS.values()), *keys)
        .agg(
            coalesce(
                *[when(grouping(view) == 0, view) for view in _VIEW_GROUP_KEYS]
            ).alias("view"),
            count("*").alias(reports.WEIGHT_COLUMN),
            *[
                F.min(name).alias(name)
                for name in (
                    "session_start_time",
                    "session_end_time",
                    "session_duration",
                )
            ],
        )
    )


def build_standard_reports(
    preaggregated: DataFrame,
    steps: DataFrame,
    countries: DataFrame,
    site: Site = DEFAULT_SITE,
) -> dict[str, DataFrame]:
    """Build the standard reports as lazy DataFrames, keyed by name, from the output of :func:`preaggregate_sessions`."""
    by_hour, by_date, by_duration, by_country = (
        preaggregated.filter(col("view") == view) for view in _VIEW_GROUP_KEYS
    )
    return {
        "sessions_by_hour": reports.sessions_by_hour(by_hour, site),
        "bookings_by_hour": reports.bookings_by_hour(by_hour, site),
        "visitors_by_channel": reports.visitors_by_channel(by_hour),
        "bookings_by_channel": reports.bookings_by_channel(by_hour, site),
        "channel_share": reports.channel_share(by_hour, site),
        "funnel_conversion": funnels.funnel_conversion(by_hour, steps),
        "funnel_compare": funnels.funnel_compare(by_hour, steps, site),
        "bookings_per_day": reports.bookings_per_day(by_date, site),
        "duration_by_step": reports.duration_by_step(by_duration, steps),
        "visitors_by_country": reports.visitors_by_country(by_country, countries, site),
    }


def publish_reports(
    warehouse: Warehouse,
    output_path: str,
    countries: DataFrame | None = None,
    site: Site = DEFAULT_SITE,
) -> dict[str, DataFrame]:
    """Run the analysis job: write each standard report to ``<output_path>/<name>`` and return them read from there.

    Sessions are scanned once into a small aggregate table, so all reports use the same snapshot.
    """
    spark = warehouse.spark
    countries = load_iso_countries(spark) if countries is None else countries
    with WorkArea(spark) as work_area:
        preaggregated = work_area.materialize(
            preaggregate_sessions(warehouse.sessions.read(), site)
        )
        report_dfs = build_standard_reports(
            preaggregated, warehouse.steps.read(), countries, site
        )
        written = run_concurrently(
            *[
                partial(materialize, df, f"{output_path}/{name}")
                for name, df in report_dfs.items()
            ]
        )
    return dict(zip(report_dfs, written))


def build_chart_values(published_reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the data for the eight charts into a long-format table of ``report``, ``item``, ``detail`` and ``value``."""
    chart_dfs = [
        published_reports[name].selectExpr(
            f"'{name}' AS report",
            f"string({item}) AS item",
            f"string({detail}) AS detail",
            f"{value} AS value",
        )
        for name, (item, detail, value) in _CHART_COLUMNS.items()
    ]
    return reduce(lambda left, right: left.union(right), chart_dfs)


def export_session_details(
    sessions: DataFrame,
    steps: DataFrame,
    countries: DataFrame,
    output_path: str,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write one denormalized row per session to ``output_path``, partitioned by local end date, and read them back."""
    details = reports.session_details(sessions, steps, countries, site)
    details.repartitionByRange("local_end_date", "id").write.partitionBy(
        "local_end_date"
    ).parquet(output_path)
    return (
        sessions.sparkSession.read.schema(details.schema)
        .parquet(escape_glob_path(output_path))
        .selectExpr(*details.columns)
    )
