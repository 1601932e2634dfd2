"""Corpus tables, each stored as `<name>.parquet` in one directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit


class Corpus:
    """Lazy access to the tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def documents(self) -> DataFrame:
        """The documents table, with columns doc_id, text, lang, source and n_chars."""
        return self._table("documents")

    @property
    def embeddings(self) -> DataFrame:
        """The embeddings table, with columns vec_id and embedding (an array of floats)."""
        return self._table("embeddings")

    def labels(self, name: str) -> DataFrame:
        """Return doc_id and the named 0/1 column (`quality` or `toxic`) as `label`. Not all documents are labelled."""
        return self._table("labels").select(
            "doc_id", col(name).cast("int").alias("label")
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of doc_id as a string, modulo `n_folds`, equals `fold`. False for a null doc_id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))
