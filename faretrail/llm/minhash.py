"""Near-duplicate detection with MinHash LSH, verifying every edge against the full shingle sets.

1. Compute a sketch for each document using one-permutation hashing with optimal densification (Shrivastava, 2017),
   and deduplicate documents with identical shingle sets.
2. Hash each band of a sketch to an LSH bucket. Each bucket forms a star graph centred on its most representative
   member, and each document is assigned to the most frequent centre among its buckets. This yields one candidate
   edge per document, regardless of bucket size.
3. Verify the candidate edges and compute connected components, which resolves most buckets.
4. In buckets that still span several components, compare the sketches of members outside the largest component
   with those of the other members, then verify them against every star that contains a likely match. This
   recovers edges missed because of a poorly chosen centre.

No step materializes all pairs in a bucket or requires a whole bucket to fit in one task. Only step 4 is
superlinear: its cost is a bucket's unresolved member count times its size, and the work is partitioned into tiles.
"""

import functools
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    mode,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from faretrail.llm.frames import (
    skew_aware_lookup,
    map_tiles,
    text_udf,
    split_by_bloom_filter,
    unique_column_name,
    normalized_text,
    with_tiles,
    workspace,
)
from faretrail.llm.graph import (
    EDGE_SCHEMA,
    find_component_roots,
    build_edge_batch,
    spanning_stars,
)
from faretrail.llm.text import (
    Tokens,
    chunk_slices,
    distinct,
    hash_strings,
    mix,
    lengths_to_offsets,
)
from faretrail.runtime import WorkArea, materialize

# Prune a pair only if its sketch similarity is more than this many standard errors below the threshold.
SKETCH_MARGIN = 4.5

_SKETCH_SCHEMA = "n_shingles long, digest binary, sketch binary"
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH scheme. Documents match if their shingle sets have a Jaccard similarity of at least ``percent``.

    Text is ASCII-lowercased and split on ASCII whitespace. With the default bands, a pair with 80 percent
    similarity has a 1 in 17,000 chance of sharing no bucket. Each side of a tile is limited to roughly
    ``block_docs`` documents and a thousand times as many shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_bins: int = 6
    seed: int = 0
    block_docs: int = 1000

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_bins, self.block_docs) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent from 1 to 100")

    @property
    def bins(self) -> int:
        """The length of a sketch in bytes."""
        return self.bands * self.band_bins

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-blank text with fewer than ``shingle_words`` words yields a single shingle.
        """
        tokens = Tokens.between_blanks(pc.ascii_lower(texts))
        word_hashes = hash_strings(tokens.vocabulary)[tokens.codes]
        doc_indices, shingles = tokens.ngrams(word_hashes, self.shingle_words)
        bounds = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        sets = [distinct(shingles[start:end]) for start, end in pairwise(bounds)]
        for short_idx in np.flatnonzero(
            (np.diff(bounds) == 0) & (np.diff(tokens.bounds) > 0)
        ):
            sequence = word_hashes[
                tokens.bounds[short_idx] : tokens.bounds[short_idx + 1]
            ]
            sets[short_idx] = np.frombuffer(
                xxh3_128_digest(sequence), np.uint64, count=1
            )
        return sets

    def sketches(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute a MinHash sketch for each set, with one byte per bin.

        Densification fills each empty bin from the first non-empty bin in its own random probe sequence.
        """
        rng = np.random.default_rng(self.seed)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        permuted = mix(
            np.concatenate([np.zeros(0, np.uint64), *sets])
            + rng.integers(2**64, dtype=np.uint64)
        )
        cells = np.repeat(np.arange(len(sets)) * self.bins, sizes) + (
            (permuted >> 32) * self.bins >> 32
        ).view(np.int64)
        sentinel = np.iinfo(np.uint64).max
        min_hashes = np.full((len(sets), self.bins), sentinel, np.uint64)
        np.minimum.at(min_hashes.ravel(), cells, permuted)

        dense = min_hashes.copy()
        rows, bins = np.nonzero((min_hashes == sentinel) & (sizes > 0)[:, None])
        for probes in rng.permuted(
            np.tile(np.arange(self.bins), (self.bins, 1)), axis=1
        ).T:
            dense[rows, bins] = probed_hashes = min_hashes[rows, probes[bins]]
            rows = rows[probed_hashes == sentinel]
            bins = bins[probed_hashes == sentinel]
        # Salt with the bin index so that a single byte collision is not repeated in every bin that copied the value.
        return mix(dense + np.arange(self.bins, dtype=np.uint64)).astype(np.uint8)

    def buckets(self) -> Column:
        """Return an array of LSH bucket keys, one per band of the ``sketch`` column."""
        starts = range(1, self.bins, self.band_bins)
        return expr(
            f"array({', '.join(f'xxhash64({i}, substr(sketch, {i}, {self.band_bins}))' for i in starts)})"
        )


def cluster_near_duplicates(
    documents: DataFrame, scheme: MinHash = MinHash()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the lowest id in its component) and
    ``kept`` (true for the document with that id).

    Null, empty and blank texts have no shingles and never match. Long texts are not truncated. Rows sharing an id
    are counted in ``n_rows`` and treated as one document, using the text with the lowest ``text_hash``. Rows with
    a null id cannot be referenced and are excluded. Empty input produces empty output.
    """
    texts = documents.select(
        col("doc_id").cast("long").alias("id"), normalized_text().alias("text")
    ).dropna()
    texts = texts.withColumn("text_hash", xxhash64("text"))
    with workspace(documents.sparkSession) as area:
        sketched = area.materialize(
            texts.withColumn(
                "own",
                text_udf(functools.partial(_compute_sketches, scheme), _SKETCH_SCHEMA),
            )
            .groupBy("id")
            .agg(
                F.min(struct("text_hash", "own")).alias("chosen"),
                count("*").alias("n_rows"),
            )
            .select("id", "n_rows", "chosen.text_hash", "chosen.own.*")
        )
        unique_docs = area.materialize(
            sketched.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                expr("min(struct(id, text_hash, n_shingles, sketch)) AS first"),
                count("*").alias("copies"),
            )
            .select("digest", "copies", "first.*")
        )
        roots = _find_duplicate_roots(unique_docs, texts, scheme, area)
        digest_roots = area.materialize(
            unique_docs.filter("copies > 1")
            .join(roots, "id", "left")
            .selectExpr("digest", "copies", "coalesce(root, id) AS root")
        )
        return materialize(
            skew_aware_lookup(
                sketched.drop("sketch").filter("n_shingles > 0"),
                digest_roots,
                "digest",
                "original",
                "copies",
                "id",
            )
            .unionByName(
                sketched.drop("sketch").filter("n_shingles = 0"),
                allowMissingColumns=True,
            )
            .join(roots, "id", "left")
            .withColumn("component_id", coalesce("original.root", "root", "id"))
            .withColumn("kept", expr("id = component_id"))
            .selectExpr(
                "id AS doc_id",
                "n_shingles",
                "component_id",
                "kept",
                "n_rows",
                "text_hash",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHash = MinHash()
) -> DataFrame:
    """Deduplicate documents, keeping the lowest-id row of each cluster from :func:`cluster_near_duplicates`.

    Rows with a null id are always retained. Only candidates for removal are shuffled.
    """
    clusters = cluster_near_duplicates(documents, scheme)
    candidates, non_candidates = split_by_bloom_filter(
        documents, clusters.filter("NOT kept OR n_rows > 1"), "doc_id"
    )
    id_col = unique_column_name(documents, "kept_id")
    hash_col = unique_column_name(documents, "kept_hash")
    canonical = clusters.filter("kept").select(
        col("doc_id").alias(id_col), col("text_hash").alias(hash_col)
    )
    join_condition = (col("doc_id") == col(id_col)) & (
        xxhash64(normalized_text()) == col(hash_col)
    )
    deduplicated = candidates.join(
        canonical, join_condition, "left_semi"
    ).dropDuplicates(["doc_id"])
    return non_candidates.union(deduplicated).union(candidates.filter("doc_id IS NULL"))


def _compute_sketches(scheme: MinHash, texts: pa.Array) -> pa.StructArray:
    sets = scheme.shingle_sets(texts)
    columns = {
        "n_shingles": pa.array(map(len, sets), pa.int64()),
        "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
        "sketch": pa.array(map(bytes, scheme.sketches(sets)), pa.binary()),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_duplicate_roots(
    unique_docs: DataFrame, texts: DataFrame, scheme: MinHash, area: WorkArea
) -> DataFrame:
    """Return the component ``root`` of each ``id`` that is connected to a lower id."""
    members = _shared_buckets(unique_docs, scheme, area)
    stars = area.materialize(
        _assign_star_centres(members, area).join(
            unique_docs.drop("digest", "copies"), "id"
        )
    )
    # Only documents that share a bucket need their text for verification.
    candidates, _ = split_by_bloom_filter(texts, stars, "id")
    texts = area.materialize(
        candidates.join(
            stars.select("id", "text_hash"), ["id", "text_hash"], "left_semi"
        )
        .dropDuplicates(["id", "text_hash"])
        .drop("text_hash")
    )

    def verify(queries: DataFrame, targets: DataFrame) -> DataFrame:
        sides = queries.withColumn("visitor", lit(True)).unionByName(
            targets.withColumn("visitor", lit(False))
        )
        sides = area.materialize(sides.join(stars.select("id", "n_shingles"), "id"))
        tiled = with_tiles(
            sides, "star", col("n_shingles") + 1000, 1000 * scheme.block_docs, area
        )
        tiled = tiled.select("tile", "id", "visitor").join(texts, "id")
        return area.materialize(
            map_tiles(
                tiled,
                functools.partial(_verify_candidates_in_tiles, scheme),
                EDGE_SCHEMA,
            )
        )

    leaves = stars.filter("id != star").select("id", "star")
    edges = verify(leaves, leaves.selectExpr("star AS id", "star").distinct())
    clustered = area.materialize(
        stars.join(find_component_roots(edges), "id", "left").withColumn(
            "root", least("root", "id")
        )
    )
    return find_component_roots(
        edges.union(
            verify(
                _find_candidate_stars(members, clustered, scheme, area),
                stars.select("id", "star"),
            )
        )
    )


def _shared_buckets(
    unique_docs: DataFrame, scheme: MinHash, area: WorkArea
) -> DataFrame:
    """Return ``id``, ``bucket`` and bucket ``size`` for LSH buckets with more than one member."""
    banded = unique_docs.select("id", explode(scheme.buckets()).alias("bucket"))
    bucket_sizes = area.materialize(
        banded.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    candidates, _ = split_by_bloom_filter(banded, bucket_sizes, "bucket")
    return area.materialize(
        skew_aware_lookup(
            candidates, bucket_sizes, "bucket", "shared", heat="size", spread_by="id"
        )
        .select("id", "bucket", "shared.size")
        .dropna()
    )


def _assign_star_centres(members: DataFrame, area: WorkArea) -> DataFrame:
    """Assign each ``id`` to a ``star``, the most frequent centre among its buckets.

    A bucket's centre is the member whose buckets have the largest total size.
    """
    centres = area.materialize(
        members.withColumn("company", F.sum("size").over(Window.partitionBy("id")))
        .groupBy("bucket", "size")
        .agg(expr("min_by(id, struct(-company, id)) AS centre"))
    )
    return (
        skew_aware_lookup(
            members, centres, "bucket", "around", heat="size", spread_by="id"
        )
        .groupBy("id")
        .agg(mode("around.centre", deterministic=True).alias("star"))
    )


def _find_candidate_stars(
    members: DataFrame, clustered: DataFrame, scheme: MinHash, area: WorkArea
) -> DataFrame:
    """Return the (``id``, ``star``) pairs where the star contains a likely match from another component."""
    members = area.materialize(
        members.select("id", "bucket").join(clustered.select("id", "root"), "id")
    )
    unresolved_buckets = area.materialize(
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max_by(root, struct(count, root)) AS main"),
            F.sum("count").alias("size"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    # Every member is a comparison target. Those outside the bucket's largest component are also queries (``visitor``).
    sides = area.materialize(
        skew_aware_lookup(
            members, unresolved_buckets, "bucket", "open", heat="size", spread_by="id"
        )
        .filter("open IS NOT NULL")
        .selectExpr(
            "id",
            "bucket",
            "explode(IF(root = open.main, array(false), array(false, true))) AS visitor",
        )
    )
    tiled = with_tiles(sides, "bucket", lit(1), scheme.block_docs, area).drop("bucket")
    find_candidates = functools.partial(_find_candidates_in_tiles, scheme)
    return map_tiles(
        tiled.join(clustered.drop("text_hash"), "id"),
        find_candidates,
        "id long, star long",
    ).distinct()


def _find_candidates_in_tiles(
    scheme: MinHash, batch: pa.RecordBatch, tiles: list[slice]
) -> pa.RecordBatch:
    threshold = scheme.percent / 100
    min_matches = scheme.bins * threshold - SKETCH_MARGIN * math.sqrt(
        scheme.bins * threshold * (1 - threshold)
    )
    ids, stars, roots, sizes = (
        batch[name].to_numpy() for name in ("id", "star", "root", "n_shingles")
    )
    is_query = batch["visitor"].to_numpy(zero_copy_only=False)
    sketches = np.frombuffer(
        b"".join(batch["sketch"].to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(len(batch), -1)
    candidates = set()
    for tile in tiles:
        rows = np.arange(tile.start, tile.stop)
        all_queries = rows[is_query[tile]]
        targets = rows[~is_query[tile]]
        for start in range(0, len(all_queries), 32):
            queries = all_queries[start : start + 32]
            match_counts = (sketches[queries, None] == sketches[targets]).sum(
                axis=2, dtype=np.uint16
            )
            left, right = np.nonzero(
                (match_counts >= min_matches) & (roots[queries, None] != roots[targets])
            )
            left, right = queries[left], targets[right]
            smaller = np.minimum(sizes[left], sizes[right])
            larger = np.maximum(sizes[left], sizes[right])
            similar_size = 100 * smaller >= scheme.percent * larger
            candidates.update(
                zip(
                    ids[left[similar_size]].tolist(),
                    stars[right[similar_size]].tolist(),
                )
            )
    return pa.record_batch(
        list(np.array(list(candidates), np.int64).reshape(-1, 2).T),
        names=["id", "star"],
    )


def _verify_candidates_in_tiles(
    scheme: MinHash, batch: pa.RecordBatch, tiles: list[slice]
) -> pa.RecordBatch:
    ids, first_rows, doc_indices = np.unique(
        batch["id"].to_numpy(), return_index=True, return_inverse=True
    )
    texts = batch["text"].take(first_rows)
    sets = [
        shingles
        for chunk in chunk_slices(texts)
        for shingles in scheme.shingle_sets(texts[chunk])
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    is_query = batch["visitor"].to_numpy(zero_copy_only=False)
    edges = []
    for tile in tiles:
        tile_docs, local_indices = np.unique(doc_indices[tile], return_inverse=True)
        queries = local_indices[is_query[tile]]
        targets = local_indices[~is_query[tile]]
        overlap = intersection_sizes(
            [sets[doc_idx] for doc_idx in tile_docs], queries, targets
        )
        queries = tile_docs[queries]
        targets = tile_docs[targets]
        left, right = np.nonzero(
            100 * overlap
            >= scheme.percent * (sizes[queries, None] + sizes[targets] - overlap)
        )
        matches = ids[queries[left]], ids[targets[right]]
        edges.append(
            spanning_stars(*matches) if len(left) > len(tile_docs) else matches
        )
    return build_edge_batch(edges)


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by ``left`` and ``right``.

    Multiplies incidence matrices in chunks of a few thousand columns. Only elements that occur in at least two
    sets are included, so entries comparing a set with itself are not meaningful.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    repeats = np.diff(elements[order]) == 0
    equals_prev = np.concatenate([[False], repeats])
    equals_next = np.concatenate([repeats, [False]])
    is_shared = equals_prev | equals_next
    rows = (
        np.searchsorted(
            lengths_to_offsets([len(members) for members in sets]),
            order[is_shared],
            side="right",
        )
        - 1
    )
    columns = np.cumsum(~equals_prev[is_shared]) - 1
    overlap = np.zeros((len(left), len(right)), np.int64)
    width = int(columns[-1]) + 1 if len(columns) else 0
    for start in range(0, width, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, width - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap
