"""Tests for language identification: language shares in mixed texts and held-out accuracy."""

import zlib
from random import Random

import pytest

from reelscore.llm import jobs
from reelscore.llm.classifiers.language import LanguageModel, LanguageSettings
from reelscore.llm.text.blocks import TextBlock
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    apply_to_texts,
    generate_text,
    run_sql,
)

TRAINING_ROWS = [
    (None, generate_text(Random(seed), 200, lang), lang)
    for lang in SYLLABLES
    for seed in range(5)
]
UNDETERMINED = {"lang": "und", "score": 0.0, "mixture": []}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.fit(
        documents(
            spark,
            [*TRAINING_ROWS, (1, None, "dd"), (2, "123", "ee"), (3, "text", None)],
        )
    )


@pytest.mark.parametrize(
    "n_words",
    [{"aa": 100}, {"bb": 2}, {"aa": 30, "cc": 70}, {"aa": 20, "bb": 50, "cc": 30}],
)
def test_mixture_matches_language_proportions(model, n_words):
    text = " ".join(
        generate_text(Random(9), count, lang) for lang, count in n_words.items()
    )
    (result,) = model.identify_block(TextBlock([text])).to_pylist()
    expected_shares = {
        lang: count / sum(n_words.values()) for lang, count in n_words.items()
    }
    assert {part["lang"]: part["share"] for part in result["mixture"]} == pytest.approx(
        expected_shares, abs=0.02
    )
    assert result["lang"] == max(expected_shares, key=expected_shares.get)
    assert result["score"] == pytest.approx(max(expected_shares.values()), abs=0.02)


def test_single_foreign_word_does_not_add_language_to_mixture(model):
    (result,) = model.identify_block(
        TextBlock([generate_text(Random(9), 300) + " zurschung"])
    ).to_pylist()
    assert result["mixture"] == [{"lang": "aa", "share": 1.0}]


def test_batched_and_individual_results_match_for_edge_case_texts(spark, model):
    results = apply_to_texts(spark, model.identify, EDGE_CASE_TEXTS)
    assert model.languages == list(SYLLABLES) and results[:4] == [UNDETERMINED] * 4
    assert all(
        result["lang"] in SYLLABLES and 0 < result["score"] <= 1
        for result in results[4:]
    )
    assert results == [
        model.identify_block(TextBlock([text or ""])).to_pylist()[0]
        for text in EDGE_CASE_TEXTS
    ]


def test_tie_breaks_alphabetically_with_half_score(spark):
    tied_model = LanguageModel.fit(
        documents(spark, [(1, "same words", "y"), (2, "same words", "x")])
    )
    (result,) = tied_model.identify_block(TextBlock(["words"])).to_pylist()
    assert (result["lang"], result["score"]) == ("x", pytest.approx(0.5))


def test_returns_undetermined_without_training_rows(spark):
    assert apply_to_texts(
        spark, LanguageModel.fit(documents(spark, [])).identify, ["words"]
    ) == [UNDETERMINED]


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages"):
        LanguageModel.fit(
            documents(spark, TRAINING_ROWS), LanguageSettings(max_languages=2)
        )


def test_job_identifies_languages_of_held_out_documents(spark, medium_dir):
    result = jobs.identify_languages(spark, medium_dir).toArrow()
    rows = run_sql(
        medium_dir, "SELECT * FROM found JOIN documents USING (doc_id)", found=result
    ).to_pandas()
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() > 0.97
