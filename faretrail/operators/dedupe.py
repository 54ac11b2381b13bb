"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Size of the Bloom filter for duplicate keys. Beyond about ten million keys, false positives become increasingly common.
BLOOM_FILTER_BITS = 2**25


def flag_candidate_duplicates(
    df: DataFrame, keys: Sequence[str], duplicate_keys: DataFrame
) -> DataFrame:
    """Add ``_suspect``: true for every row whose ``keys`` occur in ``duplicate_keys``, plus a few false positives.

    The keys are hashed into a fixed-size Bloom filter that is always small enough to broadcast, so ``df``
    is never shuffled.
    """
    bit_index = pmod(xxhash64(*keys), lit(BLOOM_FILTER_BITS))
    position_columns = {
        "_word": shiftright(bit_index, 6),
        "_bit": (bit_index % 64).cast("int"),
    }
    bloom_filter = (
        duplicate_keys.withColumns(position_columns)
        .groupBy("_word")
        .agg(expr("bit_or(shiftleft(1L, _bit)) AS _bits"))
    )
    return (
        df.withColumns(position_columns)
        .join(broadcast(bloom_filter), "_word", "left")
        .select(*df.columns, expr("bit_get(coalesce(_bits, 0L), _bit) = 1 AS _suspect"))
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_col: str, highest: bool = False
) -> DataFrame:
    """Keep the row with the lowest (or highest) ``order_col`` per key, with the key's row count in ``copies``.

    Null keys are treated as equal. ``df`` is scanned three times: the keys are counted first, so that full rows are
    sorted and shuffled only if they are candidate duplicates. Unlike window ranking, the aggregate combines
    duplicates on the map side, so a row repeated millions of times shuffles only one row per task.
    """
    agg_func = max_by if highest else min_by
    non_key_columns = [name for name in df.columns if name not in keys]
    row_count = expr("count(*) AS copies")
    flagged = flag_candidate_duplicates(
        df, keys, df.groupBy(*keys).agg(row_count).filter("copies > 1")
    )
    is_known_unique = ~col("_suspect") & col(order_col).isNotNull()
    return (
        flagged.filter(~is_known_unique)
        .groupBy(*keys)
        .agg(agg_func(struct(*non_key_columns), order_col).alias("kept"), row_count)
        .select(
            *[name if name in keys else f"kept.{name}" for name in df.columns], "copies"
        )
        .union(
            flagged.filter(is_known_unique).select(*df.columns, expr("1L AS copies"))
        )
    )


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Keep the first exported row per ``hit_id``. Hits without an id are all kept and bypass the shuffle."""
    deduplicated = deduplicate_by_key(
        hits.filter("hit_id IS NOT NULL"), ["hit_id"], "row_ord"
    )
    return deduplicated.unionByName(
        hits.filter("hit_id IS NULL").withColumn("copies", expr("1L"))
    )
