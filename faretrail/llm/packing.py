"""Best-fit packing of documents into training sequences of several allowed lengths."""

import bisect
import functools
import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    isnull,
    sort_array,
    struct,
    xxhash64,
)

from faretrail.llm.frames import map_tiles
from faretrail.llm.text import lengths_to_offsets
from faretrail.runtime import materialize

PIECES_PER_GROUP = 20_000

_PLACEMENT_SCHEMA = "doc_id long, copy long, doc_offset long, n_tokens long, sequence_id long, capacity long, offset long"


def training_costs(
    lengths: Iterable[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 256,
    hidden_size: int = 4096,
) -> dict[int, float]:
    """Estimate the cost of each sequence length in tokens: fixed overhead, token count and quadratic attention."""
    return {
        length: overhead + length + length**2 / (6 * hidden_size) for length in lengths
    }


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack items, given in descending size order, into bins. Return each bin's capacity and item indices.

    Each item goes into the open bin with the least free space that fits it. If none fits, a new bin is opened with
    the capacity that minimizes cost per token, given the tokens left to pack. Finally, each bin is resized to the
    cheapest capacity that holds its contents. Ties are broken by earliest bin and smallest capacity.
    """
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)

    def choose_capacity(load: int, available_tokens: int) -> int:
        candidates = (capacity for capacity in sorted(costs) if capacity >= load)
        return min(
            candidates,
            key=lambda capacity: costs[capacity] / min(capacity, available_tokens),
        )

    for item, size in enumerate(sizes):
        best_idx = bisect.bisect_left(open_bins, (size, 0))
        if best_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_idx)
        else:
            free_space = choose_capacity(size, remaining_tokens)
            bin_id = len(bins)
            bins.append([])
        bins[bin_id].append(item)
        remaining_tokens -= size
        if free_space > size:
            bisect.insort(open_bins, (free_space - size, bin_id))
    loads = [sum(sizes[item] for item in items) for items in bins]
    return [(choose_capacity(load, load), items) for load, items in zip(loads, bins)]


def pack_documents(
    documents: DataFrame,
    length: Column,
    costs: Mapping[int, float] | None = None,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign all document tokens to training sequences. ``costs`` maps each allowed sequence length to its cost.

    A document is split only if it exceeds the maximum length, producing full-length pieces and a remainder.
    Returns one row per piece: ``n_tokens`` tokens starting at ``doc_offset`` in ``doc_id`` are placed at ``offset``
    in sequence ``sequence_id``, whose length is ``capacity``.

    Rows with the same id (including null) and length are numbered by ``copy`` and packed individually. Documents
    whose ``length`` is null or 0 are skipped, and empty input produces empty output. Ties in length are broken by
    a hash, so the result is deterministic.

    Only lengths are shuffled. Pieces are hash-partitioned into groups of about ``pieces_per_group`` and each group
    is packed independently. Groups follow the corpus length distribution, so little packing efficiency is lost.
    """
    costs = training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("permitted lengths must be positive, and there must be one")
    max_length = max(costs)
    lengths = materialize(
        documents.select(
            col("doc_id").cast("long"), length.cast("long").alias("length")
        )
        .groupBy("doc_id", "length")
        .agg(count("*").alias("copies"))
    ).filter("length > 0")
    n_pieces = lengths.selectExpr(
        f"coalesce(sum(copies * ceil(length / {max_length})), 1)"
    ).first()[0]
    pieces = (
        lengths.withColumn("copy", expr("explode(sequence(0L, copies - 1))"))
        .withColumn(
            "doc_offset", expr(f"explode(sequence(0L, length - 1, {max_length}))")
        )
        .withColumn("draw", xxhash64("doc_id", "length", "copy", "doc_offset"))
        .selectExpr(
            "doc_id",
            "copy",
            "doc_offset",
            f"least(length - doc_offset, {max_length}) AS n_tokens",
            "draw",
            f"pmod(draw, {math.ceil(n_pieces / pieces_per_group)}) AS tile",
        )
    )
    return map_tiles(pieces, functools.partial(_pack_groups, costs), _PLACEMENT_SCHEMA)


def build_sequences(
    documents: DataFrame, token_ids: Column, length: Column
) -> DataFrame:
    """Build packed sequences from each row's ``token_ids`` (``length`` tokens). ``doc_id`` need not be unique."""
    key = xxhash64("doc_id", isnull("doc_id"), "text")
    placements = pack_documents(
        documents.select(key.alias("doc_id"), length.alias("length")), col("length")
    )
    return fill_sequences(placements, documents, token_ids, key=key)


def fill_sequences(
    placements: DataFrame,
    documents: DataFrame,
    token_ids: Column,
    pad_id: int = 0,
    key: Column | str = "doc_id",
) -> DataFrame:
    """Assemble sequences from the :func:`pack_documents` placements and each document's ``token_ids`` array.

    Each row has ``input_ids``, padded to capacity, plus the ordered ``doc_ids`` and ``lengths`` of its pieces,
    which a trainer can use to mask cross-document attention. ``key`` is the join key, matching the id used to
    pack each document, and must identify a single text.
    """
    # Wrap the key in an array so that nulls match. A null-safe join would need an extra shuffle of the token ids.
    encoded = documents.select(
        array(key).alias("key"), "doc_id", token_ids.alias("ids")
    ).dropDuplicates(["key"])
    piece = struct(
        "offset",
        "doc_id",
        "n_tokens",
        expr("slice(ids, int(doc_offset) + 1, int(n_tokens)) AS ids"),
    )
    return (
        placements.withColumn("key", array("doc_id"))
        .drop("doc_id")
        .join(encoded, "key")
        .groupBy("sequence_id", "capacity")
        .agg(
            sort_array(collect_list(piece)).alias("pieces"),
            F.sum("n_tokens").alias("used"),
        )
        .selectExpr(
            "sequence_id",
            f"flatten(pieces.ids) || array_repeat({pad_id:d}, int(capacity - used)) AS input_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.n_tokens AS lengths",
        )
    )


def _pack_groups(
    costs: Mapping[int, float], batch: pa.RecordBatch, groups: list[slice]
) -> pa.RecordBatch:
    return pa.concat_batches([_pack_group(batch[group], costs) for group in groups])


def _pack_group(pieces: pa.RecordBatch, costs: Mapping[int, float]) -> pa.RecordBatch:
    pieces = pieces.sort_by([("n_tokens", "descending"), ("draw", "ascending")])
    capacities, bin_items = zip(
        *best_fit(pieces["n_tokens"].to_numpy().tolist(), costs)
    )
    pieces = pieces.take(np.concatenate(bin_items))
    counts = [len(items) for items in bin_items]
    bin_ids = np.repeat(np.arange(len(bin_items)), counts)
    token_offsets = lengths_to_offsets(pieces["n_tokens"].to_numpy())
    return (
        pieces.select(["doc_id", "copy", "doc_offset", "n_tokens"])
        .append_column(
            "sequence_id", pa.array(pieces["tile"].to_numpy() << 32 | bin_ids)
        )
        .append_column("capacity", pa.array(np.array(capacities, np.int64)[bin_ids]))
        .append_column(
            "offset",
            pa.array(
                token_offsets[:-1] - token_offsets[lengths_to_offsets(counts)[bin_ids]]
            ),
        )
    )
