"""Encode whole texts to token ids using a ``tokenizers`` vocabulary file."""

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from faretrail.llm.frames import text_udf
from faretrail.llm.text import (
    chunk_slices,
    split_at_offsets,
    lengths_to_offsets,
    raw_bytes,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ENCODING_CHUNK_BYTES = 1 << 22
MEMO_BYTES = 1 << 25
_TOKENIZER_CALL_BYTES = 1 << 17


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return ``path``, or the default vocabulary in ``TOKENIZER_DIR``. The file must be readable by executors."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
        )
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """Tokenizer wrapper that caches token ids per word, with the same output as encoding whole texts.

    Byte-level BPE never merges across word boundaries, so texts are split there and the token ids of each segment
    are cached, up to ``MEMO_BYTES``. Other tokenizer types receive unsplit texts. No special tokens are added,
    and special token strings in the input are encoded as plain text.
    """

    def __init__(self, path: str):
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._stops_at_word_ends = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        ids, segment_indices, text_offsets = self._encode_pieces(texts)
        ordered_ids = ids.take(segment_indices)
        return (
            ordered_ids.values.to_numpy(),
            ordered_ids.offsets.to_numpy()[text_offsets],
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        ids, segment_indices, text_offsets = self._encode_pieces(texts)
        return np.diff(
            lengths_to_offsets(ids.value_lengths().to_numpy()[segment_indices])[
                text_offsets
            ]
        )

    def _encode_pieces(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return token ids per distinct segment, each segment's dictionary index, and per-text segment offsets."""
        data, offsets = raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._stops_at_word_ends:
            is_boundary[2:-1] = _find_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = split_at_offsets(data, boundaries).dictionary_encode()
        return (
            self._ids_of(segments.dictionary),
            segments.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        # Build the hash table on the few segments and probe it with the cache, which is cheaper than the reverse.
        matches = pc.index_in(self._pieces, value_set=segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        encoded = [
            self._tokenize(misses[chunk])
            for chunk in chunk_slices(misses, _TOKENIZER_CALL_BYTES)
        ]
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        ids = self._ids.take(cache_indices)
        while self._pieces.nbytes + self._ids.nbytes > MEMO_BYTES:
            keep = np.argsort(self._uses, kind="stable")[len(self._uses) // 8 + 1 :]
            self._pieces, self._ids, self._uses = (
                self._pieces.take(keep),
                self._ids.take(keep),
                self._uses[keep],
            )
        return ids

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        strings = segments.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[2:]`` of the bytes before which the byte-level pre-tokenizer always splits.

    It splits between a visible character and whitespace, and between a letter and a comma or period. Only
    characters identifiable from their last two bytes are checked; a missed boundary does not change the token ids.
    """
    lead = data[:-2]
    last = data[1:-1]
    next_byte = data[2:]
    is_visible = ((last > 0x20) & (last < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
    lower = last | 0x20
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    is_letter = ((lower >= ord("a")) & (lower <= ord("z"))) | (
        (lead == 0xC3) & (lower != 0xB7)
    )
    is_whitespace = (next_byte == ord(" ")) | (next_byte == ord("\n"))
    return (is_visible & is_whitespace) | (
        is_letter & ((next_byte == ord(",")) | (next_byte == ord(".")))
    )


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """Return the per-process cached encoder. It defaults to one thread, since Spark runs one task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def token_count(tokenizer: str | None = None) -> Column:
    """Return the token count of the ``text`` column, or 0 for null or empty text."""
    path = resolve_tokenizer_path(tokenizer)
    return text_udf(
        lambda texts: pa.array(encoder(path).count(texts)), "long", ENCODING_CHUNK_BYTES
    )


def token_ids(tokenizer: str | None = None) -> Column:
    """Return the token ids of the ``text`` column, or an empty array for null or empty text."""
    path = resolve_tokenizer_path(tokenizer)

    def encode(texts: pa.Array) -> pa.ListArray:
        ids, offsets = encoder(path).encode(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    return text_udf(encode, "array<int>", ENCODING_CHUNK_BYTES)
