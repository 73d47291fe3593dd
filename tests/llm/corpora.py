"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from adledger.sources.frames import create_local_df

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key row words term position start end spans shingles set_key counts host index score labels matches "
    "target place fingerprint source_block kind scope rejected_key label fold doc bucket template shape"
).split()

PYTHON_NODES = re.compile("Python|Pandas|Arrow|ExistingRDD")


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions or deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], [f"x{rng.randrange(3)}"]])
    return " ".join(words)


def edge_case_rows(text: str) -> list[Row]:
    """Return null, blank, very long and non-ASCII texts, plus `text` in duplicate rows and with shared or null ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "É İ K ß 😀\u00a0x\u2028y\x00z\x1f \u0085"),
        (9005, f"{generate_text(9005, 30_000)} {text}"),
        (9006, text),
        (9006, text),
        (9007, f"😀 {text}"),
        (9007, generate_text(9007, 60)),
        (None, f"{text} tail"),
        (None, None),
        (-5, generate_text(9008, 70)),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    """Create a corpus DataFrame from the rows, adding all `CONFLICTING_COLUMNS` and a map column."""
    docs = create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return docs.withColumns(
        {
            **dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")),
            "tags": create_map(lit("k"), lit(1)),
        }
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row over `columns`, converting arrays and structs to tuples."""

    def to_hashable(value: object) -> object:
        values = list(value.values()) if isinstance(value, dict) else value
        return tuple(map(to_hashable, values)) if isinstance(values, list) else values

    return Counter(map(to_hashable, df.select(*columns).toArrow().to_pylist()))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", ascii_lower(text))


def split_on_whitespace(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def read_sample_rows(folder: Path) -> list[Row]:
    table = pq.read_table(folder / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql(sql: str, folder: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()
