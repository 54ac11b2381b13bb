"""Find near-duplicate embeddings with sorted random-hyperplane LSH (Charikar, 2002).

Each pass hashes every vector to a key of random-hyperplane bits, sorts by that key, and compares vectors within a
sliding window. Similar vectors share long key prefixes, so they sort close together in some pass. Verified edges
from all passes are merged into clusters (connected components). Sorting spreads even large groups of
near-duplicates evenly across tasks. Vectors are sorted as float16, and the few borderline pairs are verified in
float64.

In dense regions, more vectors share a prefix than fit in a window, so similar pairs can be missed. These oversized
buckets are compared exhaustively in tiles, so a pair that shares a prefix is found regardless of its neighbours.
The cost is quadratic in bucket size, excluding pairs within its largest cluster, which is already connected.

A window covers only part of a large cluster, so the edges within each cluster are then counted exactly without
materializing them. Core members, near the centroid, are all neighbours by the triangle inequality. Only peripheral
members are compared with the rest, again in tiles.
"""

import functools
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    hypot,
    lit,
    struct,
    transform,
    try_divide,
    zip_with,
)

from faretrail.llm.frames import (
    Batches,
    skew_aware_lookup,
    map_batches,
    map_tiles,
    split_by_bloom_filter,
    with_tiles,
    workspace,
)
from faretrail.llm.graph import find_component_roots, spanning_stars
from faretrail.llm.text import raw_bytes
from faretrail.operators.slicing import preceding_rows_window
from faretrail.runtime import WorkArea, materialize

KEY_BITS = 62
PASSES_PER_JOB = 8
# Rounding two unit vectors to float16 changes their dot product by at most about half this value.
ROUNDING_TOLERANCE = 2.0**-9

_KEYED_SCHEMA = "pass long, dimensions int, key long, id long, vector binary"
_ROOTED_SCHEMA = (
    "pass long, dimensions int, key long, id long, root long, vector binary"
)
_PAIR_SCHEMA = "id long, neighbour long, sure boolean"
_SCAN_SCHEMA = f"{_KEYED_SCHEMA}, task long, place long, neighbour long, sure boolean"
_SCAN_COLUMNS = pa.schema(
    {
        "task": pa.int64(),
        "place": pa.int64(),
        "neighbour": pa.int64(),
        "sure": pa.bool_(),
    }
)
_SORT_COLUMNS = ("pass", "dimensions", "key", "id")
_ROWS_PER_PRODUCT = 256


@dataclass(frozen=True)
class SortedProjections:
    """LSH settings. Vectors match when their cosine similarity is at least ``threshold``.

    Each pass compares a vector with the next ``window`` vectors. Enough passes are run to find a pair exactly at
    the threshold with probability ``recall``, regardless of the data distribution. Each side of a tile holds about
    ``block_vectors`` vectors.
    """

    threshold: float = 0.95
    window: int = 128
    recall: float = 0.999
    seed: int = 0
    block_vectors: int = 1024

    def __post_init__(self):
        if (
            not (0 < self.threshold < 1 and 0 < self.recall < 1)
            or min(self.window, self.block_vectors) < 1
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and sizes must be positive"
            )

    def passes(self, n_vectors: int) -> int:
        """Return the number of passes needed to reach ``recall``.

        A pair collides if it shares the key prefix that splits uniformly distributed vectors into window-sized buckets.
        """
        prefix_bits = math.log2(max(n_vectors / self.window, 2))
        collision_probability = (1 - math.acos(self.threshold) / math.pi) ** prefix_bits
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_probability))

    def bucket_bits(self, n_vectors: int) -> int:
        """Return the prefix length that gives half-window buckets on uniform data, so few buckets exceed a window."""
        return math.ceil(math.log2(max(n_vectors / self.window, 1))) + 1


def near_duplicate_vectors(
    embeddings: DataFrame, scheme: SortedProjections = SortedProjections()
) -> DataFrame:
    """Cluster near-duplicate embeddings and return one row per ``vec_id``.

    ``n_links`` counts direct matches, ``component_id`` is the lowest id in the connected component, and ``kept``
    flags the row with that id.

    Cosine similarity is computed in float64. Vectors that are null, empty or zero, or contain a null or non-finite
    value, match nothing. Vectors of different dimensions never match, and identical vectors do. Duplicate ids are
    reduced to their minimum vector, and null ids are dropped. Empty input returns no rows.
    """
    is_valid_sql = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)"
    with workspace(embeddings.sparkSession) as work_area:
        vectors_df = work_area.materialize(
            embeddings.filter("vec_id IS NOT NULL")
            .groupBy(col("vec_id").cast("long").alias("id"))
            .agg(F.min("embedding").cast("array<double>").alias("vector"))
            .withColumn(
                "digest",
                expr(
                    f"IF({is_valid_sql}, array(xxhash64(vector), xxhash64(1, vector)), NULL)"
                ),
            )
        )
        unique_df = work_area.materialize(
            vectors_df.dropna()
            .groupBy("digest")
            .agg(
                F.min("id").alias("id"),
                count("*").alias("copies"),
                first("vector").alias("vector"),
            )
            .withColumn("vector", _normalize_vector(col("vector")))
        )
        members_df = _get_cluster_members(
            unique_df, _cluster_vectors(unique_df, scheme, work_area), scheme, work_area
        )
        matched_df = work_area.materialize(
            unique_df.join(
                _count_neighbours(members_df, scheme, work_area), "id", "left"
            )
            .selectExpr(
                "digest",
                "copies",
                "coalesce(root, id) AS root",
                "copies - 1 + coalesce(others, 0) AS n_links",
            )
            .filter("n_links > 0")
        )
        return materialize(
            skew_aware_lookup(
                vectors_df.drop("vector").dropna(),
                matched_df,
                "digest",
                "class",
                heat="copies",
                spread_by="id",
            )
            .unionByName(
                vectors_df.select("id").filter("digest IS NULL"),
                allowMissingColumns=True,
            )
            .selectExpr(
                "id AS vec_id", "class.n_links", "least(class.root, id) AS component_id"
            )
            .fillna({"n_links": 0})
            .withColumn("kept", expr("vec_id = component_id"))
        )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _normalize_vector(vector: Column) -> Column:
    """L2-normalize a vector, using ``hypot`` to avoid overflow. A zero vector yields null components."""
    return aggregate(
        vector,
        lit(0.0),
        hypot,
        lambda norm: transform(vector, lambda value: try_divide(value, norm)),
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _decode_float16_matrix(vectors: pa.Array) -> np.ndarray:
    return (
        raw_bytes(vectors)[0].view(np.float16).reshape(len(vectors), -1).astype(float)
    )


def _cluster_vectors(
    unique_df: DataFrame, scheme: SortedProjections, work_area: WorkArea
) -> DataFrame:
    """Map each ``id`` to its cluster ``root``, using matching pairs that share a window or bucket in any pass."""
    n_vectors = unique_df.count()
    prefix_bits = scheme.bucket_bits(n_vectors)
    # Only pairs sharing the full prefix are guaranteed to be compared, so size the passes for that prefix length.
    passes = range(scheme.passes(scheme.window << prefix_bits))
    roots_df = find_component_roots(
        _find_window_edges(unique_df, passes, scheme, work_area)
    )
    clustered_df = work_area.materialize(
        unique_df.join(roots_df, "id", "left").selectExpr(
            "id", "nvl(root, id) AS root", "vector"
        )
    )

    def assign_buckets(pass_ids: range) -> DataFrame:
        keyed_df = map_batches(
            clustered_df,
            functools.partial(_add_keys, scheme.seed, pass_ids),
            _ROOTED_SCHEMA,
        )
        bucket_sql = f"xxhash64(pass, dimensions, shiftright(key, {KEY_BITS - prefix_bits})) AS bucket"
        return keyed_df.selectExpr(bucket_sql, "id", "root", "vector")

    oversized_df = work_area.materialize(
        _find_oversized_buckets(assign_buckets(passes), scheme.window)
    )
    if not (n_oversized_rows := oversized_df.agg(F.sum("size")).first()[0]):
        return roots_df
    n_jobs = math.ceil(n_oversized_rows / (PASSES_PER_JOB * n_vectors))
    candidate_dfs = [
        _find_bucket_candidates(
            assign_buckets(passes[job::n_jobs]), oversized_df, scheme, work_area
        )
        for job in range(n_jobs)
    ]
    edges_df = _verify_pairs(
        functools.reduce(DataFrame.union, candidate_dfs), unique_df, scheme, work_area
    )
    return (
        roots_df
        if edges_df.isEmpty()
        else find_component_roots(edges_df.union(roots_df.select("id", "root")))
    )


def _find_window_edges(
    unique_df: DataFrame, passes: range, scheme: SortedProjections, work_area: WorkArea
) -> DataFrame:
    """Return verified edges that connect every matching pair sharing a window in any pass."""
    scan_windows = functools.partial(_scan_windows, scheme)
    scan_results = []
    for first_pass in passes[::PASSES_PER_JOB]:
        add_keys = functools.partial(
            _add_keys, scheme.seed, passes[first_pass : first_pass + PASSES_PER_JOB]
        )
        keyed_df = map_batches(
            unique_df.select("id", "vector"), add_keys, _KEYED_SCHEMA
        )
        sorted_df = keyed_df.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
            *_SORT_COLUMNS
        )
        scan_results.append(
            work_area.materialize(
                map_batches(sorted_df, scan_windows, _SCAN_SCHEMA)
            ).withColumn("job", lit(first_pass))
        )
    scan_results = functools.reduce(DataFrame.union, scan_results)
    scan_results = scan_results.drop("job").union(
        work_area.materialize(
            map_batches(
                _partition_boundary_rows(scan_results, scheme.window),
                scan_windows,
                _SCAN_SCHEMA,
            )
        )
    )
    return _verify_pairs(scan_results, unique_df, scheme, work_area)


def _verify_pairs(
    candidates_df: DataFrame,
    unique_df: DataFrame,
    scheme: SortedProjections,
    work_area: WorkArea,
) -> DataFrame:
    """Materialize edges for pairs flagged ``sure`` and for borderline pairs that meet the threshold in float64."""
    verified_df = (
        candidates_df.filter("NOT sure")
        .select("id", "neighbour")
        .distinct()
        .join(unique_df.select("id", "vector"), "id")
        .join(unique_df.selectExpr("id AS neighbour", "vector AS other"), "neighbour")
        .filter(_dot(col("vector"), col("other")) >= scheme.threshold)
    )
    edges_df = (
        candidates_df.filter("sure")
        .select("id", "neighbour")
        .union(verified_df.select("id", "neighbour"))
    )
    return work_area.materialize(edges_df.withColumnRenamed("id", "node"))


def _partition_boundary_rows(scanned_df: DataFrame, window_size: int) -> DataFrame:
    """Regroup partition boundary rows into overlapping runs that cover every window spanning partitions."""
    boundary_df = scanned_df.filter("place IS NOT NULL")
    offsets_df = (
        boundary_df.groupBy("job", "task")
        .agg(expr("max(place) + 1 AS size"))
        .withColumn(
            "before",
            coalesce(
                F.sum("size").over(preceding_rows_window(["job"], ["task"])), lit(0)
            ),
        )
    )
    run_ids_sql = f"sequence((before + place) div {2 * window_size}, (before + place + {window_size}) div {2 * window_size})"
    return (
        boundary_df.join(offsets_df, ["job", "task"])
        .withColumn("run", explode(expr(run_ids_sql)))
        .repartition("job", "run")
        .sortWithinPartitions("job", "run", *_SORT_COLUMNS)
        .select(*_SORT_COLUMNS, "vector")
    )


def _add_keys(seed: int, passes: range, batches: Batches) -> Batches:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for dimensions in np.unique(lengths):
            rows = batch.filter(lengths == dimensions)
            vectors = _to_matrix(rows["vector"])
            float16_vectors = pa.array(
                map(bytes, vectors.astype(np.float16)), pa.binary()
            )
            payload = rows.drop_columns("vector").append_column(
                "vector", float16_vectors
            )
            for pass_id in passes:
                hyperplanes = np.random.default_rng([seed, pass_id]).standard_normal(
                    (dimensions, KEY_BITS)
                )
                keys = (vectors @ hyperplanes > 0) @ (1 << np.arange(KEY_BITS))
                columns = [
                    np.full(len(rows), pass_id),
                    np.full(len(rows), dimensions),
                    keys,
                    *payload.columns,
                ]
                yield pa.record_batch(
                    columns, names=["pass", "dimensions", "key", *payload.column_names]
                )


def _scan_windows(scheme: SortedProjections, batches: Batches) -> Batches:
    """Yield candidate pairs (``id``, ``neighbour``, ``sure``), then the partition's boundary rows with their ``place``."""
    boundary_rows, row_offset = None, 0
    for batch in batches:
        schema = pa.unify_schemas([batch.schema, _SCAN_COLUMNS])
        batch, row_offset = batch.append_column(
            "place", pa.array(row_offset + np.arange(len(batch)))
        ), row_offset + len(batch)
        boundary_rows = batch[:0] if boundary_rows is None else boundary_rows
        rows = pa.concat_batches([boundary_rows[-scheme.window :], batch])
        group_changes = np.diff(rows["pass"].to_numpy()) | np.diff(
            rows["dimensions"].to_numpy()
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(group_changes) + 1).tolist(), len(rows)]
        ):
            left, right, is_confirmed = _find_window_candidates(
                rows[start:stop], scheme
            )
            nodes, roots = spanning_stars(left[is_confirmed], right[is_confirmed])
            left = np.concatenate([nodes, left[~is_confirmed]])
            right = np.concatenate([roots, right[~is_confirmed]])
            yield _build_null_padded_batch(
                schema,
                {
                    "id": left,
                    "neighbour": right,
                    "sure": np.arange(len(left)) < len(nodes),
                },
            )
        boundary_rows = pa.concat_batches([boundary_rows, batch])
        boundary_rows = pa.concat_batches(
            [
                boundary_rows[: scheme.window],
                boundary_rows[max(scheme.window, len(boundary_rows) - scheme.window) :],
            ]
        )
    if boundary_rows is not None:
        partition_ids = np.full(len(boundary_rows), TaskContext.get().partitionId())
        yield _build_null_padded_batch(
            schema,
            dict(
                zip(boundary_rows.column_names, boundary_rows.columns),
                task=partition_ids,
            ),
        )


def _build_null_padded_batch(schema: pa.Schema, columns: dict) -> pa.RecordBatch:
    """Build a record batch, filling any missing ``schema`` columns with nulls."""
    n_rows = len(columns["id"])
    return pa.record_batch(
        {
            field.name: columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in schema
        }
    )


def _find_window_candidates(
    rows: pa.RecordBatch, scheme: SortedProjections
) -> tuple[np.ndarray, ...]:
    """Return both ids of each candidate pair within a window, and whether it matches regardless of rounding error."""
    ids = rows["id"].to_numpy()
    vectors = _decode_float16_matrix(rows["vector"])
    pairs = []
    for start in range(0, len(rows), _ROWS_PER_PRODUCT):
        stop = start + _ROWS_PER_PRODUCT
        similarities = vectors[start:stop] @ vectors[start : stop + scheme.window].T
        left, right = np.nonzero(similarities >= scheme.threshold - ROUNDING_TOLERANCE)
        in_window = (left < right) & (right <= left + scheme.window)
        left, right = left[in_window], right[in_window]
        pairs.append(
            (
                ids[start + left],
                ids[start + right],
                similarities[left, right] >= scheme.threshold + ROUNDING_TOLERANCE,
            )
        )
    return tuple(map(np.concatenate, zip(*pairs)))


def _find_oversized_buckets(bucketed_df: DataFrame, window_size: int) -> DataFrame:
    """Return each multi-cluster ``bucket`` that exceeds a window, with its ``size`` and ``largest`` cluster."""
    return (
        bucketed_df.groupBy("bucket", "root")
        .agg(count("*").alias("n"))
        .groupBy("bucket")
        .agg(F.sum("n").alias("size"), F.max(struct("n", "root")).alias("most"))
        .filter(f"size > {window_size + 1} AND size > most.n")
        .selectExpr("bucket", "size", "most.root AS largest")
    )


def _find_bucket_candidates(
    bucketed_df: DataFrame,
    oversized_df: DataFrame,
    scheme: SortedProjections,
    work_area: WorkArea,
) -> DataFrame:
    """Find cross-cluster candidates by comparing an oversized bucket's rows with those outside its largest cluster."""
    with WorkArea(bucketed_df.sparkSession) as temp_area:
        members_df = temp_area.materialize(
            skew_aware_lookup(
                split_by_bloom_filter(bucketed_df, oversized_df, "bucket")[0],
                oversized_df,
                "bucket",
                "crowd",
                heat="size",
                spread_by="id",
            )
            .filter("crowd IS NOT NULL")
            .selectExpr(
                "bucket", "id", "root", "vector", "root = crowd.largest AS settled"
            )
        )
        join_sides_df = members_df.withColumn(
            "visitor", expr("explode(IF(settled, array(false), array(false, true)))")
        )
        tiled_df = with_tiles(
            join_sides_df, "bucket", lit(1), scheme.block_vectors, temp_area
        ).drop("bucket", "settled")
        return work_area.materialize(
            map_tiles(
                tiled_df,
                functools.partial(_find_candidates_in_tiles, scheme.threshold),
                _PAIR_SCHEMA,
            )
        )


def _find_candidates_in_tiles(
    threshold: float, batch: pa.RecordBatch, tiles: list[slice]
) -> pa.RecordBatch:
    columns = [
        batch[name].to_numpy(zero_copy_only=False) for name in ("id", "root", "visitor")
    ]
    pairs = []
    for tile in tiles:
        ids, roots, is_probe = (column[tile] for column in columns)
        vectors = _decode_float16_matrix(batch["vector"][tile])
        similarities = vectors[is_probe] @ vectors[~is_probe].T
        left, right = np.nonzero(
            (similarities >= threshold - ROUNDING_TOLERANCE)
            & (roots[is_probe, None] != roots[~is_probe])
        )
        is_confirmed = similarities[left, right] >= threshold + ROUNDING_TOLERANCE
        nodes, merged_roots = spanning_stars(
            roots[is_probe][left[is_confirmed]], roots[~is_probe][right[is_confirmed]]
        )
        pairs.append((nodes, merged_roots, np.ones(len(nodes), bool)))
        pairs.append(
            (
                ids[is_probe][left[~is_confirmed]],
                ids[~is_probe][right[~is_confirmed]],
                is_confirmed[~is_confirmed],
            )
        )
    return pa.record_batch(
        list(map(np.concatenate, zip(*pairs))), names=["id", "neighbour", "sure"]
    )


def _get_cluster_members(
    unique_df: DataFrame,
    roots_df: DataFrame,
    scheme: SortedProjections,
    work_area: WorkArea,
) -> DataFrame:
    """Return clustered vectors with their ``root``. Those within half the threshold angle of the centroid are ``core``."""
    roots_df = roots_df.union(roots_df.selectExpr("root AS id", "root").distinct())
    members_df = work_area.materialize(unique_df.drop("digest").join(roots_df, "id"))
    centroids_df = work_area.materialize(
        members_df.groupBy("root")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(col("vector")))).alias(
                "sum"
            ),
            count("*").alias("size"),
        )
        .select("root", "size", _normalize_vector(col("sum")).alias("direction"))
    )
    is_core = (
        _dot(col("vector"), col("centre.direction"))
        > math.cos(math.acos(scheme.threshold) / 2) + 1e-9
    )
    return work_area.materialize(
        skew_aware_lookup(
            members_df, centroids_df, "root", "centre", heat="size", spread_by="id"
        )
        .withColumn("core", coalesce(is_core, lit(False)))
        .drop("centre")
    )


def _count_neighbours(
    members_df: DataFrame, scheme: SortedProjections, work_area: WorkArea
) -> DataFrame:
    """Return each member's ``id``, ``root`` and neighbour count (``others``), including neighbours' exact duplicates."""
    core_counts_df = work_area.materialize(
        members_df.groupBy("root").agg(
            expr("sum(IF(core, copies, 0)) AS total"), count("*").alias("size")
        )
    )
    join_sides_df = members_df.withColumn(
        "visitor", expr("explode(IF(core, array(false), array(false, true)))")
    )
    tiled_df = with_tiles(
        join_sides_df, "root", lit(1), scheme.block_vectors, work_area
    )
    tile_counts_df = map_tiles(
        tiled_df,
        functools.partial(_count_neighbours_in_tiles, scheme.threshold),
        "id long, root long, others long",
    )
    return (
        skew_aware_lookup(
            members_df.drop("vector"),
            core_counts_df,
            "root",
            "all_core",
            heat="size",
            spread_by="id",
        )
        .selectExpr("id", "root", "IF(core, all_core.total - copies, 0) AS others")
        .union(tile_counts_df)
        .groupBy("id", "root")
        .agg(F.sum("others").alias("others"))
    )


def _count_neighbours_in_tiles(
    threshold: float, batch: pa.RecordBatch, tiles: list[slice]
) -> pa.RecordBatch:
    counts = np.zeros(len(batch), np.int64)
    columns = [
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("id", "copies", "core", "visitor")
    ]
    for tile in tiles:
        ids, copies, is_core, is_probe = (column[tile] for column in columns)
        vectors = _to_matrix(batch["vector"][tile])
        adjacency = (vectors[is_probe] @ vectors[~is_probe].T >= threshold) & (
            ids[is_probe, None] != ids[~is_probe]
        )
        counts[tile][is_probe] = adjacency @ copies[~is_probe]
        # Non-core members get their counts on the probe (``visitor``) side, so skip them here to avoid double counting.
        counts[tile][~is_probe] = (copies[is_probe] @ adjacency) * is_core[~is_probe]
    return batch.select(["id", "root"]).append_column("others", pa.array(counts))
