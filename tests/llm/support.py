"""Helpers for building small test corpora. All text, including spam and insults, is synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

ID, TEXT = pa.int64(), pa.string()
TABLES = {
    "documents": {
        "doc_id": ID,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": ID,
    },
    "labels": {"doc_id": ID, "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {"vec_id": ID, "embedding": pa.list_(pa.float32())},
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ta ne ru",
    "bb": "sch ung ber eit zur öl",
    "cc": "жи ло ва ст ре ны",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "12 345 !?",
    "x",
    "\0 nul \0",
    "İstanbul. ΟΔΟΣ, café. क़. ﬁn  it's  <|endoftext|>. <s>",
    "日本語のテキスト 😀 \U0010ffff",
    "  spaces   and\r\nbreaks\n\n ",
    "a" * 30_000,
    "very long text " * 20_000,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "serial",
    "hash",
    "position",
    "number",
    "place",
    "node",
    "bucket",
    "count",
    "finding",
    "a.b",
]


def generate_text(rng: Random, n_words: int, lang: str = "aa") -> str:
    """Generate `n_words` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the schema `TABLES[name]`, filling missing trailing columns with null."""
    return pa.Table.from_pylist(
        [dict(zip(TABLES[name], row)) for row in rows], pa.schema(TABLES[name])
    )


def to_spark_df(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame with at most three partitions."""
    return spark.createDataFrame(table).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with the extra columns in CONFLICTING_COLUMN_NAMES."""
    table = make_arrow_table("documents", rows)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.repeat(name, len(table)))
    return to_spark_df(spark, table)


def apply_to_texts(spark: SparkSession, column_fn, texts: Sequence[str | None]) -> list:
    """Apply a column function to each text and return the results in input order."""
    results = (
        documents(spark, enumerate(texts))
        .select("doc_id", column_fn("text").alias("result"))
        .toArrow()
    )
    return results.sort_by("doc_id")["result"].to_pylist()


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the corpus tables and any Arrow tables passed by keyword."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def numerical_gradient(
    loss_fn, values: np.ndarray, index: tuple, step: float = 1e-6
) -> float:
    """Estimate the derivative of `loss_fn()` with respect to `values[index]` using central differences."""
    original, losses = values[index], []
    for perturbed in (original + step, original - step):
        values[index] = perturbed
        losses.append(loss_fn())
    values[index] = original
    return (losses[0] - losses[1]) / (2 * step)
