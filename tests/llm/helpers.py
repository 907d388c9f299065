"""Test corpus builders and pure-Python reference implementations of shared operator logic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"


def table(spark, schema: str, rows: Iterable[tuple]):
    """Create a DataFrame from tuples and a DDL schema with arbitrary column types."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate text from synthetic words with a skewed frequency distribution."""
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]

    def random_word() -> str:
        return "".join(
            syllables[int(rng.random() ** 2 * 45)] for _ in range(rng.randint(1, 3))
        )

    return " ".join(random_word() for _ in range(n_words))


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, given undirected ``edges``."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return components


def lowest(ids: Iterable[int | None]) -> int | None:
    """Return the minimum non-null id, or None if there is none."""
    return min((value for value in ids if value is not None), default=None)
