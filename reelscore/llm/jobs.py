"""Jobs that run each operator on the full tables in a data directory, using production settings.

Jobs that fit a model accept a `model_dir`. If it contains a saved model, that model is reused with its saved settings.
Otherwise, a new model is fitted and saved there.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from reelscore.llm import sharding, top_k
from reelscore.llm.classifiers import quality, toxicity
from reelscore.llm.classifiers.language import LanguageModel, LanguageSettings
from reelscore.llm.classifiers.quality import QualityModel, QualitySettings
from reelscore.llm.classifiers.toxicity import ToxicityModel, ToxicitySettings
from reelscore.llm.corpus import Corpus, in_fold, text_or_empty
from reelscore.llm.duplicates import classes
from reelscore.llm.duplicates.bag_minhash import BagMinHash
from reelscore.llm.duplicates.minhash import MinHash
from reelscore.llm.pii.detector import Detector, DetectorSettings
from reelscore.llm.pii.rules import RULE_KINDS
from reelscore.llm.storage import load_or_fit
from reelscore.llm.tokens import packing
from reelscore.llm.tokens.pieces import tokenize_into_pieces
from reelscore.llm.tokens.sentence_pieces import SentencePieceTokenizer

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 0
# Per-record size in a shard, excluding the text.
RECORD_OVERHEAD_BYTES = 16


def search_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    scale: int = 64,
    query_every: int = 20,
) -> DataFrame:
    """Run an exact top-k inner product search for each query embedding.

    Components are scaled and floored to integers. The queries are the rows whose vec_id is divisible by
    `query_every`, and each is compared with all other rows.
    """
    vectors = Corpus(spark, data_dir).embeddings.select(
        "vec_id", top_k.quantize(col("embedding"), scale)
    )
    vectors = vectors.toDF("vec_id", "vector")
    return top_k.top_k(
        vectors.filter(col("vec_id") % query_every == 0),
        vectors,
        top_k.SearchSettings(k=k),
    )


def encode_documents(
    spark: SparkSession, data_dir: str, model_file: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Encode each document with a SentencePiece model and flag whether decoding restores the original text."""
    tokenizer = SentencePieceTokenizer(model_file)
    encoded = Corpus(spark, data_dir).documents.select(
        "doc_id", "text", tokenizer.encode("text").alias("ids")
    )
    is_lossless = tokenizer.decode("ids") == text_or_empty()
    return encoded.select(
        "doc_id", "ids", size("ids").alias("n_ids"), is_lossless.alias("restored")
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = PACKING_TOKENIZER,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the sequence packing plan: the placement of each document piece and a checksum of its token IDs."""
    pieces = tokenize_into_pieces(
        Corpus(spark, data_dir).documents, tokenizer_file, capacity, END_OF_DOCUMENT_ID
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def shard_documents(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its shard after resharding to `n_shards + 1`."""
    records = Corpus(spark, data_dir).documents.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(records, n_shards)
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key(col("doc_id"), n_shards + 1)
    )


def find_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = classes.THRESHOLD
) -> DataFrame:
    """Assign each document a near-duplicate class by multiset Jaccard similarity, and flag one per class to keep."""
    assignments = classes.duplicate_classes(
        Corpus(spark, data_dir).documents, BagMinHash(), threshold
    )
    return assignments.withColumn("keep", col("doc_id") == col("class_id"))


def fingerprint_documents(
    spark: SparkSession, data_dir: str, threshold: float = classes.THRESHOLD
) -> DataFrame:
    """Compute each document's MinHash fingerprint and its near-duplicate class by shingle set similarity."""
    docs = Corpus(spark, data_dir).documents
    sketch = MinHash()
    fingerprints = docs.select(
        "doc_id", F.hex(sketch.fingerprint("text")).alias("fingerprint")
    )
    return fingerprints.join(
        classes.duplicate_classes(docs, sketch, threshold), "doc_id", "left"
    )


def find_personal_data(
    spark: SparkSession,
    data_dir: str,
    settings: DetectorSettings = DetectorSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """List the personal data in every document as kind:start:end, with counts and a digest of what the rules found."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = Corpus(spark, data_dir).documents
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detector = load_or_fit(
        spark, Detector, model_dir, partial(Detector.fit, docs, settings)
    )
    df = docs.select("doc_id", detector.spans("text").alias("spans"))
    digest = sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return df.select(
        "doc_id",
        *map(count_rule_spans, RULE_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def identify_languages(
    spark: SparkSession,
    data_dir: str,
    settings: LanguageSettings = LanguageSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each document's primary language and language mixture, holding out a quarter of them from training."""
    docs = Corpus(spark, data_dir).documents
    held_out = in_fold(2, 4)
    model = load_or_fit(
        spark,
        LanguageModel,
        model_dir,
        partial(LanguageModel.fit, docs.filter(~held_out), settings),
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("found")
    )
    return scored.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.mixture",
    )


def score_quality(
    spark: SparkSession,
    data_dir: str,
    settings: QualitySettings = QualitySettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Score each document's quality. Labels for a quarter of the documents are held out from training."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(2, 4)

    def fit() -> QualityModel:
        return QualityModel.fit(
            corpus.documents, corpus.labels("quality").filter(~held_out), settings
        )

    model = load_or_fit(spark, QualityModel, model_dir, fit)
    return _predict_held_out(
        corpus.documents, held_out, model.score("text"), quality.MIN_SCORE
    )


def score_toxicity(
    spark: SparkSession,
    data_dir: str,
    settings: ToxicitySettings = ToxicitySettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Score each document's toxicity. Labels for a fifth of the documents are held out from training."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(0, 5)

    def fit() -> ToxicityModel:
        return ToxicityModel.fit(
            corpus.documents, corpus.labels("toxic").filter(~held_out), settings
        )

    model = load_or_fit(spark, ToxicityModel, model_dir, fit)
    return _predict_held_out(
        corpus.documents, held_out, model.score("text"), toxicity.MIN_SCORE
    )


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, min_score: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))
