"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñu ör".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "?!",
    "x",
    "日本語のテキスト 😀",
    "a\x00b",
    "word " * 30_000,
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions to the text."""
    tokens = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        tokens[position : position + n_deleted] = words(rng, n_inserted)
    return " ".join(tokens)


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its `doc_id`."""
    ids = pa.array(range(len(texts)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    )


def collect_sorted(df: DataFrame, *columns: str, key: str = "doc_id") -> list:
    """Collect values sorted by `key`: scalars for one column, tuples for several."""
    rows = sorted(df.select(key, *columns).collect())
    return [tuple(row[1:]) if columns[1:] else row[1] for row in rows]


def min_id_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Mapping[int, int]:
    components = {node: node for node in ids}
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components


def edit_distance(a: Sequence, b: Sequence) -> int:
    costs = list(range(len(b) + 1))
    for row, a_item in enumerate(a, 1):
        prev_costs, costs = costs, [row]
        for column, b_item in enumerate(b):
            substitution_cost = prev_costs[column] + (a_item != b_item)
            costs.append(
                min(substitution_cost, costs[-1] + 1, prev_costs[column + 1] + 1)
            )
    return costs[-1]
