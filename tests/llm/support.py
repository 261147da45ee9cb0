"""Synthetic text, edge-case DataFrames and simple reference implementations for the corpus tests."""

import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": "th er an in on ble sh wh ing ed ou re st ly".split(),
    "bb": "eau que é oi ment è ier ç aux elle ai tre ré vi".split(),
    "cc": "sch keit ü ver ung ä tz ein lich ß pf ach ge zu".split(),
}

# Names of temporary columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row document node bucket size digest place repeats item turn result ids".split()
)


def random_words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(random_words(rng, num_words, language))


def replace_random_words(rng: random.Random, text: str, edits: int = 1) -> str:
    """Return the text with ``edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def create_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, plus one whose name needs quoting."""
    return df.select(
        "*", *[lit(name).alias(name) for name in [*INTERNAL_COLUMN_NAMES, "a.b c"]]
    )


def assert_no_python_udfs(dfs: Iterable[DataFrame]) -> None:
    """Assert that no optimised query plan contains a Python, pandas or Arrow UDF."""
    for df in dfs:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def signed(number: int) -> int:
    return number - (number >> 63 << 64)


def majority_bits(hashes: Sequence[int]) -> int:
    """Return the 64-bit value whose set bits are those set in more than half of the hashes."""
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
