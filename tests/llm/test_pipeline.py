"""The pipeline on a corpus with planted cases, and all jobs on empty tables. The personal data is made up."""

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelscore.cli import find_jobs
from reelscore.llm import jobs
from reelscore.llm.tokens.vocabulary_files import read_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, write_corpus
from tests.llm.test_classifiers import JUNK, make_noisy_corpus
from tests.support import collect_sorted_rows


def test_pipeline_filters_bad_documents_masks_pii_and_keeps_clean_documents(
    spark, tmp_path
):
    docs, labels = make_noisy_corpus(90)
    clean_texts = {
        doc_id: text
        for (doc_id, text, _), (_, is_good, _) in zip(docs, labels, strict=True)
        if is_good
    }
    multilingual_text = " ".join(
        generate_text(Random(1), 50, lang) for lang in ("aa", "bb", "cc")
    )
    filler_text = generate_text(Random(2), 200)
    injected_docs = [
        *[
            (100, None),
            (101, "12 34"),
            (102, multilingual_text),
            (103, f"{generate_text(Random(3), 99, 'cc')} {JUNK}", "cc"),
        ],
        *[(104, clean_texts[1]), (105, f"{clean_texts[2]} kalo"), docs[4]],
        (106, f"{filler_text} mina@example.org {filler_text[:99]}"),
    ]
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=docs + injected_docs, labels=labels)
    )

    tokenizer = Tokenizer.from_buffer(read_vocabulary(jobs.PACKING_TOKENIZER))
    expected = clean_texts | {106: f"{filler_text} <EMAIL> {filler_text[:99]}"}
    token_bytes_by_doc = (
        packed_df.toPandas().sort_values("piece").groupby("doc_id").ids.agg(b"".join)
    )
    assert {
        doc_id: np.frombuffer(buffer, "<u4").tolist()
        for doc_id, buffer in token_bytes_by_doc.items()
    } == {doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in expected.items()}


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path_factory, monkeypatch
):
    def drop_first(spark, docs, data_dir):
        return docs.where("doc_id > 0")

    def fail_stage(spark, docs, data_dir):
        return docs.selectExpr("string(raise_error('stopped')) AS text")

    def run_pipeline(data_dir: str, last_stage) -> list[tuple]:
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("filter", drop_first), ("last", last_stage)]
        )
        report = corpus_pipeline.prepare_corpus(spark, data_dir, output_dir).collect()
        assert [spark.read.parquet(row.location).count() for row in report] == [
            row.n_rows for row in report
        ]
        return [(row.n_rows, row.reused) for row in report]

    three_doc_dir, five_doc_dir = (
        write_corpus(tmp_path_factory.mktemp("corpus"), documents=enumerate("x" * n))
        for n in (3, 5)
    )
    output_dir = str(tmp_path_factory.mktemp("output"))
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(three_doc_dir, fail_stage)
    assert run_pipeline(three_doc_dir, drop_first) == [(2, True), (2, False)]
    assert run_pipeline(three_doc_dir, fail_stage) == [(2, True), (2, True)]
    assert run_pipeline(five_doc_dir, drop_first) == [(4, False), (4, False)]


@pytest.mark.parametrize("name", ["language_id", "quality", "pii"])
def test_stage_handles_edge_case_rows_and_preserves_columns(spark, small_dir, name):
    clean_rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text", "lang")
        .take(20)
    )
    docs = documents(
        spark, [*clean_rows, *clean_rows, *((None, text) for text in EDGE_CASE_TEXTS)]
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir)
    output_rows = collect_sorted_rows(result_df.drop("text", "lang", "n_chars"))
    assert result_df.dtypes == docs.dtypes
    assert len(output_rows) >= 30 and set(output_rows) <= set(
        collect_sorted_rows(docs.drop("text", "lang", "n_chars"))
    )


def test_filters_keep_all_rows_without_training_data(spark, tmp_path):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    data_dir = write_corpus(tmp_path)
    for stage in (
        corpus_pipeline.keep_known_languages,
        corpus_pipeline.keep_good_quality,
    ):
        assert stage(spark, docs, data_dir).count() == len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    "job",
    [*find_jobs([jobs]).values(), corpus_pipeline.run],
    ids=lambda job: job.__name__,
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
