"""Segment sessions by duration, page count and funnel depth using k-means.

Spark ML's k-means starts from random centroids that depend on the partitioning. Initialising from bands of
increasing engagement instead makes the segments and their ids deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from faretrail.models import learning
from faretrail.runtime import WorkArea

FEATURES = {
    "log_seconds": "ln(1D + session_duration)",
    "log_pages": "ln(1D + num_pages_accessed)",
    "depth": "double(last_step)",
}

Centroid = Sequence[float]


def _squared_distances_sql(centroids: Sequence[Centroid]) -> str:
    """Build the SQL for an array of squared distances from a row's features to each centroid."""
    squared_distances = [
        " + ".join(
            f"pow({name} - ({coord!r}D), 2)" for name, coord in zip(FEATURES, centroid)
        )
        for centroid in centroids
    ]
    return f"array({', '.join(squared_distances)})"


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances_sql(centroids)
    return expr(f"int(array_position({distances}, array_min({distances}))) - 1")


def _engagement_bands(points: DataFrame, num_segments: int) -> Column:
    """Bucket points by feature sum into bands of roughly equal weight, using a histogram with bin width 0.01."""
    engagement = expr(f"floor(100 * least(greatest({' + '.join(FEATURES)}, -50), 50))")
    histogram = sorted(points.groupBy(engagement).sum("weight").collect())
    total_weight = sum(weight for _, weight in histogram)
    cumulative_weight = 0
    boundaries = []
    for level, weight in histogram:
        if cumulative_weight * num_segments >= total_weight * (len(boundaries) + 1):
            boundaries.append(level)
        cumulative_weight += weight
    return sum(
        ((engagement >= boundary).cast("int") for boundary in boundaries), lit(0)
    )


def _farthest_point(
    points: DataFrame, centroids: Sequence[Centroid]
) -> Centroid | None:
    """Return the point farthest from the centroids to seed an empty segment, or ``None`` if all are centroids."""
    candidates = points.withColumn(
        "gap", expr(f"array_min({_squared_distances_sql(centroids)})")
    ).filter("gap > 1e-18")
    return candidates.orderBy(desc("gap"), *FEATURES).select(*FEATURES).first()


def _settle(points: DataFrame, num_segments: int, tolerance: float) -> Column:
    """Run Lloyd's algorithm until the fraction of weight that would be reassigned is at most ``tolerance``."""
    means_sql = ", ".join(f"sum({name} * weight) / sum(weight)" for name in FEATURES)
    assignment = next_assignment = _engagement_bands(points, num_segments)
    fully_seeded = False
    for _ in range(learning.MAX_ITERATIONS):
        clusters = (
            points.withColumns(
                {"segment": next_assignment, "moves": next_assignment != assignment}
            )
            .groupBy("segment")
            .agg(
                expr(f"array({means_sql}) AS centre"),
                expr("sum(weight) AS weight"),
                expr("sum(IF(moves, weight, 0)) AS moved"),
            )
            .collect()
        )
        if fully_seeded and sum(
            cluster.moved for cluster in clusters
        ) <= tolerance * sum(cluster.weight for cluster in clusters):
            return assignment
        centroids = [cluster.centre for cluster in sorted(clusters)]
        new_centroid = (
            _farthest_point(points, centroids)
            if len(centroids) < num_segments
            else None
        )
        fully_seeded = new_centroid is None
        assignment = next_assignment
        next_assignment = _nearest_centroid(
            centroids if fully_seeded else [*centroids, new_centroid]
        )
    raise learning.ConvergenceError(
        f"the segments did not settle in {learning.MAX_ITERATIONS} passes"
    )


def segment_sessions(
    sessions: DataFrame, num_segments: int = 5, tolerance: float = 0.005
) -> DataFrame:
    """Return the sessions with valid feature inputs, adding standardised features and a zero-based ``segment``.

    K-means runs on the distinct feature vectors, weighted by session count, rather than on individual sessions.
    """
    valid_sessions = sessions.filter(
        "last_step IS NOT NULL AND session_duration >= 0 AND num_pages_accessed >= 0"
    )
    valid_sessions = valid_sessions.withColumns(
        {name: expr(expression) for name, expression in FEATURES.items()}
    )
    count, *moments = valid_sessions.selectExpr(
        "count(*)", *[f"struct(avg({name}), stddev_pop({name}))" for name in FEATURES]
    ).first()
    if not count:
        return valid_sessions.withColumn("segment", lit(0))
    scaled = valid_sessions.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, moments)
        }
    )
    with WorkArea(sessions.sparkSession) as work_area:
        points = work_area.materialize(
            scaled.groupBy(*FEATURES).agg(expr("count(*) AS weight"))
        )
        return scaled.withColumn("segment", _settle(points, num_segments, tolerance))


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and feature means, both standardised and in their original units."""
    mean_columns = (*FEATURES, "session_duration", "num_pages_accessed", "last_step")
    return segmented.groupBy("segment").agg(
        expr("count(*) AS sessions"),
        *[expr(f"avg({name}) AS mean_{name}") for name in mean_columns],
    )
