"""Order MinHash: text fingerprints whose similarity decreases as edit distance grows.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Unlike plain
MinHash, it is sensitive to repeated and reordered passages. Only built-in, row-level Spark expressions are used,
so there is no shuffle and no Python on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_size,
    call_function,
    coalesce,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHARACTER_PATTERN = r"(?s)."

_HEX_DIGITS = 8
# Each k-mer is packed into a long: its hash (the sort key) in the high 32 bits and its position in the low 32.
_LOW_MASK = 2**32 - 1
_HIGH_MASK = ~_LOW_MASK


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of ``tuples`` hashes, each over ``tuple_size`` k-mers of ``k`` tokens matching ``unit``.

    Each k-mer is hashed with its occurrence index onto a hash ring. Tuple ``j`` takes the first k-mers on the
    ring starting at offset ``j / tuples``. Each rotation is itself a random permutation, so tuples collide with
    the probability given in the paper, and a single sort is enough for all of them.
    """

    k: int = 2
    tuple_size: int = 2
    tuples: int = 64
    unit: str = WORD_PATTERN
    seed: int = 0

    def __post_init__(self):
        if min(self.k, self.tuple_size, self.tuples) < 1:
            raise ValueError("k, tuple_size and tuples must be positive")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the whole text as a hex string. It depends only on the text's tokens.

        A text with fewer than ``k`` tokens forms one k-mer, and k-mers are repeated if too few fill a tuple, so
        null, empty and blank texts share a fingerprint. Takes O(n log n) time and O(n) memory in the text length.
        """
        tokens = regexp_extract_all(coalesce(text, lit("")), lit(self.unit), 0)
        ring = sort_array(_let(sort_array(_let(tokens, self._kmers)), self._numbered))
        return _let(ring, self._hashed_tuples)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching tuples in two fingerprints (0 to 1), or null if either is null."""
        left, right = (
            regexp_extract_all(side, lit(f".{{{_HEX_DIGITS}}}"), 0)
            for side in (left, right)
        )
        return (
            array_size(array_remove(zip_with(left, right, lambda a, b: a == b), False))
            / self.tuples
        )

    def _kmers(self, tokens: Column) -> Column:
        positions = sequence(lit(0), greatest(size(tokens) - self.k, lit(0)))

        def pack_kmer(position: Column) -> Column:
            kmer_tokens = [
                get(tokens, position + offset if offset else position)
                for offset in range(self.k)
            ]
            return xxhash64(*kmer_tokens).bitwiseAND(_HIGH_MASK).bitwiseOR(position)

        return transform(positions, pack_kmer)

    def _numbered(self, kmers: Column) -> Column:
        """Rehash each k-mer with its occurrence index. In the sorted input, equal k-mers form runs in text order."""
        count = size(kmers)

        def is_run_start(index: Column) -> Column:
            return (
                ~get(kmers, index)
                .bitwiseXOR(get(kmers, index - 1))
                .bitwiseAND(_HIGH_MASK)
                .eqNullSafe(0)
            )

        def rehash_kmer(kmer: Column, occurrence: Column) -> Column:
            ring_hash = xxhash64(
                kmer.bitwiseAND(_HIGH_MASK), occurrence, lit(self.seed)
            )
            return ring_hash.bitwiseAND(_HIGH_MASK).bitwiseOR(
                kmer.bitwiseAND(_LOW_MASK)
            )

        def rehash_runs(run_starts: Column) -> Column:
            def rehash_run(start: Column, next_start: Column) -> Column:
                return transform(
                    F.slice(kmers, start + 1, coalesce(next_start, count) - start),
                    rehash_kmer,
                )

            return flatten(
                zip_with(run_starts, F.slice(run_starts, 2, count), rehash_run)
            )

        return _let(F.filter(sequence(lit(0), count - 1), is_run_start), rehash_runs)

    def _hashed_tuples(self, ring: Column) -> Column:
        ring_offsets = lit(
            [
                (2**64 * index // self.tuples - 2**63) & _HIGH_MASK
                for index in range(self.tuples)
            ]
        )
        count = size(ring)
        exponents = sequence(floor(log2(count)).cast("int") + 1, lit(0))

        def hash_tuple(start: Column) -> Column:
            selected = [ring[(start + step) % count] for step in range(self.tuple_size)]
            by_position = [
                shiftleft(kmer, 32).bitwiseOR(shiftrightunsigned(kmer, 32))
                for kmer in selected
            ]
            in_text_order = transform(
                sort_array(array(*by_position)), lambda kmer: kmer.bitwiseAND(_LOW_MASK)
            )
            return lpad(
                F.hex(xxhash64(in_text_order).bitwiseAND(_LOW_MASK)), _HEX_DIGITS, "0"
            )

        def find_tuple_starts(strides: Column) -> Column:
            return transform(
                ring_offsets, lambda offset: _count_below(ring, offset, strides)
            )

        strides = transform(
            exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
        )
        return lower(
            array_join(transform(_let(strides, find_tuple_starts), hash_tuple), "")
        )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _count_below(sorted_values: Column, limit: Column, strides: Column) -> Column:
    """Count values below ``limit`` by binary search. ``strides`` are descending powers of two spanning the array."""

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_values, count + stride - 1) < limit, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)
