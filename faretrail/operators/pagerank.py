"""PageRank by power iteration, accelerated with reduced rank extrapolation.

Ranks are proportional to the solution of ``x = 1 + damping * inflow(x)``, which also handles dangling
nodes (no outgoing links). A site's link graph has small closed loops, so plain power iteration needs over a
hundred steps. Every few steps, the iterates are therefore replaced by the linear combination that
minimises the residual (Sidi, "Vector extrapolation methods with applications to solution of large systems of
equations and to PageRank computations", 2008), which roughly halves the number of shuffles.
"""

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from faretrail.runtime import WorkArea, materialize, get_parallelism

STEPS_PER_CYCLE = 10
MAX_EXTRAPOLATED_CYCLES = 12


def page_rank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    edges_per_shard: int = 100_000,
) -> DataFrame:
    """Rank the nodes of ``links`` (``source``, ``target``; duplicate links add to the edge weight).

    Returns ``node``, ``rank``, ``links_in`` and ``links_out``; ranks sum to 1. Iteration stops when no rank's
    relative change in a step exceeds ``tolerance``. Each node's edges are split into shards of
    about ``edges_per_shard``, so a page with a very high out-degree does not cause task skew.
    """
    spark = links.sparkSession
    with WorkArea(spark) as graph_area:
        edge_weights = graph_area.materialize(links.groupBy("source", "target").count())
        nodes = graph_area.materialize(
            edge_weights.selectExpr(
                "stack(2, source, 0L, count, target, count, 0L) AS (node, links_in, links_out)"
            )
            .groupBy("node")
            .agg(
                expr("sum(links_in) AS links_in"),
                expr("sum(links_out) AS links_out"),
                expr(
                    f"int(ceil(count_if(links_out > 0) / {edges_per_shard:d})) AS shards"
                ),
            )
            .withColumn("id", monotonically_increasing_id())
        )
        edges = graph_area.materialize(
            edge_weights.join(
                nodes.selectExpr("node AS source", "id", "shards", "links_out"),
                "source",
            )
            .join(
                nodes.selectExpr(
                    "node AS target", "id AS to_id", "shards AS to_shards"
                ),
                "target",
            )
            .selectExpr(
                "id",
                "int(pmod(xxhash64(to_id), shards)) AS shard",
                "to_id",
                "to_shards",
                f"{damping!r}D * count / links_out AS share",
            )
            # Give every node a self-loop with a null share to carry its earlier iterates forward.
            .unionByName(
                nodes.selectExpr(
                    "id", "0 AS shard", "id AS to_id", "shards AS to_shards"
                ),
                allowMissingColumns=True,
            )
        )
        # Dangling nodes affect no other node, so their ranks are computed in a single final step.
        initial_state = nodes.filter("shards > 0").selectExpr(
            "id", "shards", "1D AS x0"
        )
        # Partition and sort the edges once, so each step shuffles only the ranks. Lost cache blocks are recomputed.
        inner_edges = edges.filter("to_shards > 0").repartition(
            get_parallelism(spark), "id", "shard"
        )
        inner_edges = inner_edges.sortWithinPartitions("id", "shard").persist()
        try:
            converged_state = _iterate_until_converged(
                initial_state, inner_edges, tolerance, graph_area
            )
        finally:
            inner_edges.unpersist()
        scores = materialize(
            nodes.join(
                _power_iteration_step(converged_state, edges, 0), "id", "left"
            ).selectExpr("node", "coalesce(x1, 1D) AS score", "links_in", "links_out")
        )
    total_score = scores.agg(F.sum("score")).scalar()
    return scores.select(
        "node", (col("score") / total_score).alias("rank"), "links_in", "links_out"
    )


def _power_iteration_step(state: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    """Compute the iterate after ``x<step>`` and add it as a column."""
    previous_iterates = ", ".join(
        f"max(IF(share IS NULL, x{index}, NULL)) AS x{index}"
        for index in range(step + 1)
    )
    return (
        state.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
        .join(edges, ["id", "shard"])
        .groupBy("to_id", "to_shards")
        .agg(
            expr(
                f"struct({previous_iterates}, 1 + coalesce(sum(share * x{step}), 0) AS x{step + 1}) AS iterates"
            )
        )
        .selectExpr("to_id AS id", "to_shards AS shards", "iterates.*")
    )


def _iterate_until_converged(
    state: DataFrame, edges: DataFrame, tolerance: float, result_area: WorkArea
) -> DataFrame:
    """Run cycles of power iteration from ``x0`` until convergence, materialising the state once per cycle."""
    spark = state.sparkSession
    steps = range(STEPS_PER_CYCLE)
    latest_iterate = f"x{STEPS_PER_CYCLE}"
    pairs = list(itertools.combinations_with_replacement(steps, 2))
    work_area = WorkArea(spark)
    for cycle in itertools.count():
        for step in steps:
            state = _power_iteration_step(state, edges, step)
        previous_area = work_area
        work_area = WorkArea(spark)
        state = work_area.materialize(state)
        previous_area.close()

        residuals = state.selectExpr(
            *[
                f"(x{k + 1} - x{k}) / greatest({latest_iterate}, 1) AS u{k}"
                for k in steps
            ]
        )
        max_residual, *dot_products = residuals.selectExpr(
            f"max(abs(u{steps[-1]}))", *[f"sum(u{i} * u{j})" for i, j in pairs]
        ).first()
        if max_residual is None or max_residual <= tolerance:
            with work_area:
                return result_area.materialize(
                    state.selectExpr("id", "shards", f"{latest_iterate} AS x0")
                )

        # Plain power iteration always converges, so fall back to it once the extrapolation limit is reached.
        restart_sql = latest_iterate
        if cycle < MAX_EXTRAPOLATED_CYCLES:
            gram = np.zeros((STEPS_PER_CYCLE, STEPS_PER_CYCLE))
            for (i, j), dot_product in zip(pairs, dot_products):
                gram[i, j] = gram[j, i] = dot_product
            restart_sql += "".join(
                f" + {weight!r}D * (x{k + 1} - {latest_iterate})"
                for k, weight in enumerate(_extrapolation_weights(gram))
            )
        state = state.selectExpr("id", "shards", f"{restart_sql} AS x0")


def _extrapolation_weights(gram: np.ndarray) -> list[float]:
    """Return weights ``w`` that minimise ``|u_last + sum(w[k] * (u_k - u_last))|``, given the residuals' Gram matrix."""
    last_norm_sq = gram[-1, -1]
    normal_matrix = gram[:-1, :-1] - gram[:-1, -1:] - gram[-1:, :-1] + last_norm_sq
    scale = np.sqrt(np.maximum(np.diag(normal_matrix), np.finfo(float).tiny))
    weights = np.linalg.lstsq(
        normal_matrix / np.outer(scale, scale),
        (last_norm_sq - gram[:-1, -1]) / scale,
        rcond=1e-13,
    )[0]
    return (weights / scale).tolist()
