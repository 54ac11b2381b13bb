"""Approximate queries over a dataset, based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from faretrail.analytics import estimates
from faretrail.runtime import materialize
from faretrail.sources.dataset import Dataset


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IP addresses and cookies per day and channel."""
    return estimates.approx_unique_visitors(Dataset(spark, data_dir).enriched_hits())


def approx_rolling_visitors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and four-week distinct IP addresses from daily sketches written to ``output``."""
    sketches = estimates.daily_address_sketches(Dataset(spark, data_dir).sessions())
    return estimates.rolling_addresses(materialize(sketches, output))


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of IP addresses shared by each pair of channels."""
    return estimates.approx_channel_overlap(Dataset(spark, data_dir).sessions())


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response time percentiles per page and local hour."""
    return estimates.approx_latency_quantiles(Dataset(spark, data_dir).enriched_hits())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session duration percentiles per channel and last step."""
    dataset = Dataset(spark, data_dir)
    return estimates.approx_duration_quantiles(dataset.sessions(), dataset.steps())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IP addresses and paths that account for at least 0.5% of requests."""
    return estimates.approx_heavy_hitters(Dataset(spark, data_dir).hits())


def approx_sampled_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the desktop and mobile funnels from a deterministic 10% sample."""
    dataset = Dataset(spark, data_dir)
    return estimates.approx_sampled_funnel(dataset.sessions(), dataset.steps())
