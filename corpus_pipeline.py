"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Every stage accepts an empty DataFrame. Rows with a null doc_id are processed like any
other row but are never treated as duplicates.

Usage: `python -m corpus_pipeline prepare_corpus DATA_DIR output_dir=FOLDER`.
"""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from reelscore.cli import main
from reelscore.llm import jobs
from reelscore.llm.classifiers import quality
from reelscore.llm.classifiers.language import LanguageModel
from reelscore.llm.corpus import Corpus
from reelscore.llm.duplicates.bag_minhash import BagMinHash
from reelscore.llm.duplicates.classes import drop_near_duplicates
from reelscore.llm.pii.detector import Detector
from reelscore.llm.runtime import checkpoint
from reelscore.llm.tokens.packing import pack
from reelscore.llm.tokens.pieces import tokenize_into_pieces
from reelscore.sources import folders, saves
from reelscore.sources.output import create_small_df
from reelscore.sources.scratch import discard, scratch_scope

# Low enough to keep a document that mixes two or three languages, as long as one is clearly dominant.
MIN_LANGUAGE_SCORE = 0.45


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no dominant language, including null and empty texts, and set `lang` on the rest.

    The model is trained on the documents that have a language label. If there are none, the input is returned as is.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs
    identified_df = _with_result(docs, model.identify("text")).filter(
        col("finding.score") >= MIN_LANGUAGE_SCORE
    )
    return _with_updated_columns(identified_df, lang=col("finding.lang"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null text is scored as an empty string.

    The classifier is trained on the labelled documents in `sf_dir`. No rows are dropped unless both classes occur.
    """
    corpus = Corpus(spark, sf_dir)
    model = quality.QualityModel.fit(corpus.documents, corpus.labels("quality"))
    return (
        docs.filter(model.score("text") >= quality.MIN_SCORE)
        if model.is_informed
        else docs
    )


def keep_one_of_each_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the smallest doc_id in each group."""
    return drop_near_duplicates(docs, BagMinHash())


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, as in <EMAIL>, and recount `n_chars` there. Other rows stay as they are."""
    masked_df = _with_result(docs, Detector.fit(docs).mask("text"))
    is_changed = col("finding") != col("row.text")
    return _with_updated_columns(
        masked_df,
        text=when(is_changed, col("finding")).otherwise(col("row.text")),
        n_chars=when(is_changed, length("finding")).otherwise(col("row.n_chars")),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    chunks_df = tokenize_into_pieces(
        docs, jobs.PACKING_TOKENIZER, jobs.SEQUENCE_LENGTH, jobs.END_OF_DOCUMENT_ID
    )
    return pack(chunks_df, jobs.SEQUENCE_LENGTH).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each_duplicate),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output to Parquet."""
    docs = source_df = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        with scratch_scope() as scope:
            previous_df, docs = docs, scope.keep(
                checkpoint(stage(spark, docs, sf_dir), name)
            )
        if previous_df is not source_df:
            discard(previous_df)
    return docs


def prepare_corpus(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Run all stages and save each output, so that an interrupted run resumes after the last completed stage.

    Returns one row per stage with its row count, its Parquet location and whether an existing snapshot was reused.
    A snapshot is reused if it was built from the same input path, so use a new `output_dir` when the documents change.
    """
    docs = Corpus(spark, data_dir).documents
    source_path = folders.qualify_path(spark, data_dir)
    report = []
    for name, stage in STAGES:
        stage_dir = folders.qualify_path(spark, f"{output_dir}/{name}")
        snapshot = saves.find_latest_snapshot(spark, stage_dir)
        reused = snapshot is not None and snapshot.manifest["source"] == source_path
        snapshot_dir = (
            snapshot.folder if reused else saves.begin_snapshot(spark, stage_dir)
        )
        if not reused:
            with scratch_scope():
                stage(spark, docs, data_dir).write.parquet(f"{snapshot_dir}/rows")
            saves.commit_snapshot(spark, snapshot_dir, ["rows"], source=source_path)
        source_path = f"{snapshot_dir}/rows"
        docs = spark.read.parquet(source_path)
        report.append((name, docs.count(), source_path, reused))
    return create_small_df(
        spark, report, "stage string, n_rows bigint, location string, reused boolean"
    )


def _with_result(docs: DataFrame, result: Column) -> DataFrame:
    """Add `result` as `finding`, nesting the input columns in a `row` struct to avoid name collisions."""
    return docs.select(struct("*").alias("row"), result.alias("finding"))


def _with_updated_columns(found: DataFrame, **columns: Column) -> DataFrame:
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return found.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main(modules=[sys.modules[__name__]])
