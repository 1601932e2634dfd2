"""Saved models give the results of fitted ones. The personal data is made up."""

import pytest

from reelscore.llm import jobs
from reelscore.llm.classifiers.language import LanguageModel, LanguageSettings
from reelscore.llm.classifiers.quality import QualityModel
from reelscore.llm.pii.detector import DetectorSettings
from reelscore.llm.storage import load_model, save_model
from reelscore.sources.saves import IncompleteSnapshotError
from tests.llm.support import documents, write_corpus
from tests.llm.test_classifiers import (
    FAST_QUALITY_SETTINGS,
    FAST_TOXICITY_SETTINGS,
    make_noisy_corpus,
)


@pytest.mark.parametrize(
    ("job", "settings"),
    [
        (jobs.identify_languages, LanguageSettings()),
        (jobs.score_quality, FAST_QUALITY_SETTINGS),
        (jobs.score_toxicity, FAST_TOXICITY_SETTINGS),
        (jobs.find_personal_data, DetectorSettings(n_examples=300)),
    ],
    ids=["language", "quality", "toxicity", "personal data"],
)
def test_saved_model_reproduces_predictions_on_unlabelled_corpus(
    spark, tmp_path_factory, job, settings
):
    docs, labels = make_noisy_corpus(40)
    docs.append((40, "Dear Ms. Mina Okoro, write to mina@example.org", None))
    labelled_dir = write_corpus(
        tmp_path_factory.mktemp("labelled"), documents=docs, labels=labels
    )
    unlabelled_dir = write_corpus(
        tmp_path_factory.mktemp("bare"), documents=[row[:2] for row in docs]
    )
    model_dir = str(tmp_path_factory.mktemp("model"))
    job(spark, labelled_dir, settings, model_dir)
    expected_df = job(spark, labelled_dir, settings)
    actual_df = job(spark, unlabelled_dir, model_dir=model_dir)
    assert (
        actual_df.toArrow().sort_by("doc_id").to_pylist()
        == expected_df.toArrow().sort_by("doc_id").to_pylist()
    )


def test_load_skips_incomplete_snapshot_and_rejects_wrong_model_type(spark, tmp_path):
    model_dir = str(tmp_path)
    with pytest.raises(IncompleteSnapshotError):
        load_model(spark, LanguageModel, model_dir)
    save_model(
        spark, LanguageModel.fit(documents(spark, [(1, "kalo mita", "aa")])), model_dir
    )
    # Simulate an interrupted save with a truncated manifest.
    (tmp_path / "save-000002").mkdir()
    (tmp_path / "save-000002" / "manifest.json").write_text('{"kind": ')
    assert load_model(spark, LanguageModel, model_dir).languages == ["aa"]
    with pytest.raises(ValueError, match="no QualityModel"):
        load_model(spark, QualityModel, model_dir)
