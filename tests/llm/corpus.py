"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "ids length start score label kept n_words n_tokens component component_id bucket text_hash content_digest row "
    "partition stratum vector payload digest count"
).split()
_SYLLABLES = "ka lo mi ne ra su ti vo en ar ou sh é".split()


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words, is_sentence_start = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        punctuation = rng.choices(["", ",", "."], [10, 1, 1])[0]
        words.append((word.capitalize() if is_sentence_start else word) + punctuation)
        is_sentence_start = punctuation == "."
    return " ".join(words)


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text by adding symbols to prose and, for even seeds, uppercasing it."""
    text = prose(seed, n_words)
    return text.replace(" ", "### ") if seed % 2 else text.upper().replace(" ", " |$ ")


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two words",
    "two  WORDS\n",
    "It's 12,5 €: ΟΔΟΣ İstanbul straße 日本語。 😀\N{ZERO WIDTH JOINER}😀 a\xa0b\N{LINE SEPARATOR}c\x1cd\x85e\x00f... "
    "J\N{COMBINING CARON} e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>. ▁ <s> </s> <unk>",
    "same line\nsame line\n\n \nother\nsame line\r\n",
    "a" * 3000,
    "go on " * 700,
    prose(1, 30_000),
    prose(2, 200),
    prose(2, 200),
]
# Besides regular IDs, covers a duplicate row, a duplicate ID with different text, and negative, large and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, prose(3, 80)),
    (20, prose(3, 80)),
    (21, prose(4, 80)),
    (21, prose(5, 80)),
    (-7, prose(6, 60)),
    (2**62, prose(7, 60)),
    (None, prose(8, 60)),
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns whose names collide with those the operators use."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows],
        pa.schema(column_types),
    )
    extra_columns = {
        name: lit("extra")
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
        if name not in column_types
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of documents in a single language."""
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string()).withColumn(
        "lang", lit("xx")
    )


def make_labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Build a DataFrame of quality labels."""
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def reference_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace using a regular expression."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours, components = defaultdict(list), {}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components


def run_sql_on_documents(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query over the documents table and return its rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
            "documents"
        )
        return connection.sql(query).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
