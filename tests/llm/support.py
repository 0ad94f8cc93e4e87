"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[str | None]
) -> DataFrame:
    """Create a multi-partition documents DataFrame. IDs are the mapping's keys, or sequential from 0."""
    id_text_pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in id_text_pairs],
    ).repartition(3)


def words(seed: object, count: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(repr(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def generate_text(seed: object, count: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(words(seed, count, alphabet))


def compute_reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
