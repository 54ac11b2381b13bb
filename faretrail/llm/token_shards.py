"""Store token ids as Arrow IPC files of fixed-length sequences that a trainer can memory-map.

A folder contains the shards and ``manifest``, a Parquet table that lists them in order. Each shard is an Arrow
stream with a footer for random access. All its batches except the last have the same row count. The columns are:

- ``input_ids``: a fixed-size list of unsigned token ids, 16-bit if the vocabulary fits;
- ``attention_mask``: a fixed-size list of booleans, false for the padding in a shard's last sequence;
- ``doc_ids`` and ``doc_ends``: the documents that end in this sequence, and their exclusive end offsets.

Documents are packed contiguously and may span sequences, but not shards.
"""

import bisect
import functools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from faretrail.llm.encoding import ENCODING_CHUNK_BYTES, encoder, resolve_tokenizer_path
from faretrail.llm.frames import Batches, map_batches, text_chunks, normalized_text
from faretrail.llm.text import lists_by_owner
from faretrail.operators.slicing import preceding_rows_window
from faretrail.runtime import (
    resolve_hadoop_path,
    escape_glob_path,
    materialize,
    get_parallelism,
)

_MANIFEST_SCHEMA = "shard long, file string, batch_sequences long, n_sequences long, n_tokens long, n_docs long"


@dataclass(frozen=True)
class ShardFormat:
    """Token layout of a shard: ``end_id`` terminates each document, and ``pad_id`` pads the last sequence."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    batch_sequences: int = 256

    def __post_init__(self):
        if (
            min(self.sequence_length, self.batch_sequences) < 1
            or min(self.end_id, self.pad_id) < 0
        ):
            raise ValueError("lengths must be positive, and ids must not be negative")


def write_token_shards(
    documents: DataFrame, folder: str, layout: ShardFormat, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize each document in full, write shards to a new folder in ``doc_id`` order, and return the manifest.

    Null or empty text produces only ``end_id``. Null document ids sort first, ties are broken by a hash of the
    text, and duplicate rows are preserved. Empty input produces an empty manifest.

    Each task streams one ``doc_id`` range into one shard. Every task attempt writes a unique file and only files
    listed in the manifest are read, so executor loss and speculative execution are safe.
    """
    filesystem, path = resolve_hadoop_path(documents.sparkSession, folder)
    if filesystem.exists(path):
        raise FileExistsError(folder)
    filesystem.mkdirs(path)
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_df = (
        documents.select(col("doc_id").cast("long"), normalized_text().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_shard = functools.partial(
        _write_shard, path.toString(), layout, resolve_tokenizer_path(tokenizer)
    )
    preceding_shards = preceding_rows_window([], ["shard"])
    manifest_df = map_batches(sorted_df, write_shard, _MANIFEST_SCHEMA).withColumns(
        {
            "first_sequence": coalesce(
                F.sum("n_sequences").over(preceding_shards), lit(0)
            ),
            "first_token": coalesce(F.sum("n_tokens").over(preceding_shards), lit(0)),
        }
    )
    return materialize(manifest_df, f"{folder}/manifest")


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of shards as one row per document, with columns ``doc_id``, ``start`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds its token ids, including ``end_id``, as
    little-endian unsigned 32-bit integers.
    """
    manifest_df = spark.read.parquet(escape_glob_path(f"{folder}/manifest")).select(
        "file", "first_token"
    )
    read_shards = functools.partial(
        _read_shards, resolve_hadoop_path(spark, folder)[1].toString()
    )
    return map_batches(
        manifest_df.repartition(get_parallelism(spark)),
        read_shards,
        "doc_id long, start long, ids binary",
    )


class TokenSequences:
    """Random-access reader over a folder of shards, for use in a data loader. Does not require a Spark session."""

    def __init__(self, folder: str):
        filesystem, path = _resolve_filesystem(folder)
        self._shards = (
            pq.read_table(f"{path}/manifest", filesystem=filesystem)
            .sort_by("shard")
            .to_pylist()
        )
        self._reader = functools.lru_cache(maxsize=64)(
            lambda filename: pa.ipc.open_file(_open_input_file(folder, filename))
        )

    def __len__(self) -> int:
        return sum(
            shard["first_sequence"] + shard["n_sequences"]
            for shard in self._shards[-1:]
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask. Both are memory-mapped views on a mounted file system."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        shard = self._shards[
            bisect.bisect(
                self._shards, index, key=lambda entry: entry["first_sequence"]
            )
            - 1
        ]
        batch_index, row_index = divmod(
            index - shard["first_sequence"], shard["batch_sequences"]
        )
        batch = self._reader(shard["file"]).get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style folder URI to an Arrow file system and path."""
    if urlsplit(folder).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _open_input_file(folder: str, filename: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{filename}")


def _write_shard(
    folder: str, layout: ShardFormat, tokenizer: str, documents: Batches
) -> Batches:
    batches = _iter_sequence_batches(documents, layout, tokenizer)
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    filename = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}.arrow"
    counts = dict.fromkeys(["n_sequences", "n_tokens", "n_docs"], 0)
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_output_stream(f"{path}/{filename}") as stream, pa.ipc.new_file(
        stream, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            counts["n_sequences"] += len(batch)
            counts["n_tokens"] += batch["attention_mask"].values.true_count
            counts["n_docs"] += len(batch["doc_ids"].values)
    manifest_entry = {
        "shard": shard_id,
        "file": filename,
        "batch_sequences": layout.batch_sequences,
    }
    yield pa.RecordBatch.from_pylist([manifest_entry | counts])


def _iter_sequence_batches(
    documents: Batches, layout: ShardFormat, tokenizer: str
) -> Batches:
    """Tokenize documents and pack the token ids into fixed-size batches. The last batch may be partial."""
    text_encoder = encoder(tokenizer)
    token_dtype = (
        np.uint16
        if max(text_encoder.vocabulary_size - 1, layout.end_id, layout.pad_id) < 2**16
        else np.uint32
    )
    tokens_per_batch = layout.sequence_length * layout.batch_sequences
    token_ids = np.zeros(0, token_dtype)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.zeros(0, np.int64)
    for chunk in text_chunks(documents, ENCODING_CHUNK_BYTES):
        encoded, offsets = text_encoder.encode(chunk["text"])
        doc_ends = np.concatenate(
            [doc_ends, len(token_ids) + offsets[1:] + np.arange(1, len(chunk) + 1)]
        )
        token_ids = np.concatenate(
            [
                token_ids,
                np.insert(encoded.astype(token_dtype), offsets[1:], layout.end_id),
            ]
        )
        doc_ids = pa.concat_arrays([doc_ids, chunk["doc_id"]])
        while len(token_ids) >= tokens_per_batch:
            n_complete = int(np.searchsorted(doc_ends, tokens_per_batch, side="right"))
            yield _build_sequence_batch(
                token_ids[:tokens_per_batch],
                doc_ids[:n_complete],
                doc_ends[:n_complete],
                layout,
            )
            token_ids = token_ids[tokens_per_batch:]
            doc_ids = doc_ids[n_complete:]
            doc_ends = doc_ends[n_complete:] - tokens_per_batch
    if len(token_ids):
        yield _build_sequence_batch(token_ids, doc_ids, doc_ends, layout)


def _build_sequence_batch(
    token_ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, layout: ShardFormat
) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    padded_ids = np.pad(
        token_ids, (0, -len(token_ids) % seq_len), constant_values=layout.pad_id
    )
    n_sequences = len(padded_ids) // seq_len
    row_indices = (doc_ends - 1) // seq_len
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded_ids, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded_ids)) < len(token_ids), seq_len
            ),
            "doc_ids": lists_by_owner(row_indices, doc_ids, n_sequences),
            "doc_ends": lists_by_owner(
                row_indices,
                (doc_ends - row_indices * seq_len).astype(np.int32),
                n_sequences,
            ),
        }
    )


def _read_shards(folder: str, manifest: Batches) -> Batches:
    for shard in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with _open_input_file(folder, shard["file"]) as source:
            reader = pa.ipc.open_file(source)
            yield from _reassemble_documents(
                map(reader.get_batch, range(reader.num_record_batches)),
                shard["first_token"],
            )


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch], start_offset: int
) -> Batches:
    pending_ids = np.zeros(0, "<u4")
    for batch in batches:
        unpadded_ids = batch["input_ids"].values.to_numpy()[
            : batch["attention_mask"].values.true_count
        ]
        token_ids = np.concatenate([pending_ids, unpadded_ids], dtype="<u4")
        row_indices = batch["doc_ends"].value_parent_indices().to_numpy()
        doc_ends = (
            len(pending_ids)
            + row_indices * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        offsets = np.concatenate([[0], doc_ends])
        buffers = [
            None,
            pa.py_buffer(offsets * token_ids.itemsize),
            pa.py_buffer(token_ids),
        ]
        packed_ids = pa.Array.from_buffers(
            pa.large_binary(), len(doc_ends), buffers
        ).cast(pa.binary())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start_offset + offsets[:-1],
                "ids": packed_ids,
            }
        )
        start_offset = start_offset + offsets[-1]
        pending_ids = token_ids[offsets[-1] :]
