"""Synthetic text generators and pure-Python reference implementations for the corpus tests."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from signalmill.sources.tables import create_local_table

SYLLABLES = (
    "ba be di do en fa ge hi ka lo mi mor ne on pa ri sa st ti tra u ve wo".split()
)
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), n_edits), random_words(rng, n_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_local_table(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add map columns, which cannot be hashed or compared, with names the operators use internally."""
    names = "id key salt _salt group family weight load label score size count row copies spans host a.b".split()
    return df.withColumns(
        {
            name: create_map(lit("own"), lit(1))
            for name in names
            if name not in df.columns
        }
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}
