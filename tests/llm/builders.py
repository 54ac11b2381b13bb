"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from faretrail.runtime import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = "ba de ki lo mu ra se ti vo zu an el ön é".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï çödé 日本語 🙂 x  y",
    "a\x00b",
    "tie",
    "tie",
]

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = """
    id size draw plan mix own_size own_plan hot_key hot_entry any_key any_entry kept kept_id kept_hash text_hash
    spans own_row own_entities term_row own_terms row label example tile length n_tokens copies slice score a.b
    filter_word filter_bits n_rows
""".split()


def vocabulary(rng: random.Random, size: int = 600) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(size)]


def documents(spark: SparkSession, rows: Iterable[str | None | Sequence]) -> DataFrame:
    """Create a documents DataFrame from texts (using the index as the ID) or ``(id, text[, source])`` tuples."""
    rows = [
        (*row, "web")[:3] if isinstance(row, tuple) else (index, row, "web")
        for index, row in enumerate(rows)
    ]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_columns_untouched(
    input_df: DataFrame, result_df: DataFrame, rows: list
) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def brute_force_components(
    nodes: Mapping[int, object], has_edge
) -> tuple[dict[int, int], dict[int, int]]:
    """Compare all pairs and return each node's component root (lowest reachable ID) and degree."""
    roots, degrees = {node_id: node_id for node_id in nodes}, dict.fromkeys(nodes, 0)
    for left, right in combinations(nodes, 2):
        if has_edge(nodes[left], nodes[right]):
            degrees[left] += 1
            degrees[right] += 1
            min_root, max_root = sorted((roots[left], roots[right]))
            if min_root != max_root:
                roots = {
                    node_id: min_root if root == max_root else root
                    for node_id, root in roots.items()
                }
    return roots, degrees
