"""Vectorised tokenisation and hashing of Arrow text batches, avoiding per-word Python loops."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 1 << 21

BLANK, WORD, MARK = range(3)
_BLANK_OR_WORD = bytes(
    BLANK if bytes([byte]).isspace() else WORD for byte in range(256)
)
_BLANK_WORD_OR_MARK = bytes(
    MARK if kind == WORD and byte < 128 and not chr(byte).isalnum() else kind
    for byte, kind in enumerate(_BLANK_OR_WORD)
)
# UTF-8 encodings of the punctuation and symbol blocks: (lead byte, min second byte, max second byte, length).
_MARK_BLOCKS = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0xAF, 3),
    (0xE3, 0x80, 0x80, 3),
    (0xF0, 0x9F, 0x9F, 4),
)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes to limit task memory. Texts are never split."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy string array that splits ``data`` at ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, using the SplitMix64 finaliser constants."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct values. For integers, a plain sort is several times faster than ``np.unique``."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct pairs from two parallel arrays of non-negative 32-bit integers."""
    packed = distinct(left.astype(np.int64) << 32 | right.astype(np.int64))
    return packed >> 32, packed & 0xFFFFFFFF


def lists_by_owner(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list for each of ``n_rows`` rows. The input must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a batch, in order. Token ``i`` is ``vocabulary[codes[i]]`` in ``texts[owners[i]]``."""

    texts: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    kinds: np.ndarray
    byte_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> "Tokens":
        """Split texts on ASCII whitespace."""
        data, offsets = raw_bytes(texts)
        return cls._runs(
            texts,
            data,
            offsets,
            np.frombuffer(data.tobytes().translate(_BLANK_OR_WORD), np.uint8),
        )

    @classmethod
    def words(cls, texts: pa.Array, with_marks: bool = False) -> "Tokens":
        """Split texts into alphanumeric tokens, plus runs of punctuation and symbols if ``with_marks`` is set."""
        data, offsets = raw_bytes(texts)
        kinds = np.frombuffer(bytearray(data).translate(_BLANK_WORD_OR_MARK), np.uint8)
        lead_offsets = np.flatnonzero(data >= 0xC2)
        first_bytes = data[lead_offsets]
        second_bytes = data[lead_offsets + 1]
        for lead_byte, low, high, length in _MARK_BLOCKS:
            mark_offsets = lead_offsets[
                (first_bytes == lead_byte)
                & (second_bytes >= low)
                & (second_bytes <= high)
            ]
            kinds[mark_offsets[:, None] + np.arange(length)] = MARK
        return cls._runs(
            texts,
            data,
            offsets,
            kinds if with_marks else (kinds == WORD).view(np.uint8),
        )

    @classmethod
    def _runs(
        cls, texts: pa.Array, data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray
    ) -> "Tokens":
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = kinds[1:] != kinds[:-1]
        is_boundary[offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(kinds[run_offsets[:-1]] != BLANK)
        encoded = (
            split_at_offsets(data, run_offsets).take(token_runs).dictionary_encode()
        )
        starts = run_offsets[token_runs]
        bounds = np.searchsorted(starts, offsets)
        doc_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
        return cls(
            texts,
            encoded.dictionary,
            encoded.indices.to_numpy(),
            doc_indices,
            kinds[starts],
            starts,
            bounds,
        )

    def folded_hashes(self) -> np.ndarray:
        """Return the hash of each lowercased token."""
        return hash_strings(pc.utf8_lower(self.vocabulary))[self.codes]

    def ngrams(self, token_hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and hash of each n-gram, excluding those that cross document boundaries."""
        count = max(len(token_hashes) - n + 1, 0)
        ngram_hashes = token_hashes[:count]
        for shift in range(1, n):
            ngram_hashes = mix(ngram_hashes) + token_hashes[shift : shift + count]
        in_same_doc = self.owners[:count] == self.owners[n - 1 : n - 1 + count]
        return self.owners[:count][in_same_doc], mix(ngram_hashes[in_same_doc])

    def families(self, seed: int = 0) -> np.ndarray:
        """Return one trigram MinHash per text, shared by its exact duplicates and most of its near-duplicates."""
        min_hashes = hash_strings(self.texts) | np.uint64(1 << 63)
        doc_indices, hashes = self.ngrams(self.folded_hashes(), 3)
        np.minimum.at(min_hashes, doc_indices, mix(hashes + seed) >> 1)
        return min_hashes.view(np.int64)

    def spans(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the selected tokens within their texts, in code points."""
        data, offsets = raw_bytes(self.texts)
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        starts = self.byte_starts[selection]
        doc_starts = offsets - np.searchsorted(continuations, offsets)
        starts = (
            starts
            - np.searchsorted(continuations, starts)
            - doc_starts[self.owners[selection]]
        )
        return (
            starts,
            starts + pc.utf8_length(self.vocabulary).to_numpy()[self.codes[selection]],
        )
