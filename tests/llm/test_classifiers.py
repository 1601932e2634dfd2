"""Tests for the quality and toxicity classifiers: sampling, gradients, thresholds and held-out accuracy."""

import zlib
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from reelscore.llm import jobs
from reelscore.llm.classifiers import quality, toxicity
from reelscore.llm.classifiers.convolution import (
    Convolution,
    HashedTexts,
    Network,
    NetworkSettings,
)
from reelscore.llm.classifiers.passages import extract_passage_features
from reelscore.llm.classifiers.quality import Attention, QualityModel, QualitySettings
from reelscore.llm.classifiers.samples import Sample, SampleLimits, labelled_sample
from reelscore.llm.classifiers.toxicity import ToxicityModel, ToxicitySettings
from reelscore.llm.text.blocks import TextBlock
from reelscore.sources.output import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_to_texts,
    generate_text,
    run_sql,
    numerical_gradient,
    write_corpus,
)
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id bigint, label int"
FAST_QUALITY_SETTINGS = QualitySettings(n_steps=300, batch_size=16)
FAST_TOXICITY_SETTINGS = ToxicitySettings(
    network=NetworkSettings(hash_bits=16, n_steps=100)
)

# Synthetic spam and insults.
JUNK = "BUY!! NOW!! $$$ " * 20
INSULTS = {"aa": "grobnik", "bb": "flurzwat"}


def insert_at_random_position(rng: Random, text: str, snippet: str) -> str:
    words = text.split()
    words.insert(rng.randint(0, len(words)), snippet)
    return " ".join(words)


def make_noisy_corpus(n_documents: int) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and labels, with spam in every third document and an insult in every fourth."""
    rng, docs, labels = Random(1), [], []
    for doc_id in range(n_documents):
        lang = rng.choice(list(INSULTS))
        is_good = doc_id % 3 > 0
        is_toxic = doc_id % 4 == 0
        text = insert_at_random_position(
            rng, generate_text(rng, rng.randint(50, 400), lang), "" if is_good else JUNK
        )
        docs.append(
            (
                doc_id,
                insert_at_random_position(rng, text, INSULTS[lang] * is_toxic),
                lang,
            )
        )
        labels.append((doc_id, int(is_good), int(is_toxic)))
    return docs, labels


def test_sample_respects_limits_and_ignores_ids_duplicates_and_invalid_labels(spark):
    rows = (
        [(n, f"text {n:03}") for n in range(60)]
        + [(60, "x" * 500), (61, None), (None, "no id")]
        + [(0, "text 000")]
    )
    labels = [(n, n % 2) for n in range(61)] + [
        (1, 0),
        (2, None),
        (61, 7),
        (None, 1),
        (99, 1),
    ]
    sample = labelled_sample(
        documents(spark, rows),
        create_small_df(spark, labels, LABEL_SCHEMA),
        SampleLimits(20, 100),
    )
    assert sample.class_sizes.tolist() == [31, 30] and np.bincount(
        sample.labels
    ).tolist() == [12, 12]
    assert sample.labels.tolist() == [int(text[-1]) % 2 for text in sample.texts]

    renumbered = [
        [(None if key is None else 500 - key, value) for key, value in table[::-1]]
        for table in (rows, labels)
    ]
    docs, labels = documents(spark, renumbered[0]), create_small_df(
        spark, renumbered[1], LABEL_SCHEMA
    )
    assert labelled_sample(docs, labels, SampleLimits(20, 100)).texts == sample.texts


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 1])
    initial_parameters = quality.init_parameters(
        QualitySettings(n_hidden=4, n_attention=3), rng
    )
    parameters = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_parameters.items()
    }
    bags = extract_passage_features(
        TextBlock(
            [generate_text(Random(0), 30), f"{JUNK} {generate_text(Random(1), 20)}", ""]
        ),
        8,
    )

    def loss() -> float:
        return -np.log(np.abs(1 - labels - Attention(parameters, bags).scores)).mean()

    for name, gradients in Attention(parameters, bags).gradients(labels).items():
        for index in list(np.ndindex(gradients.shape))[:30]:
            assert gradients[index] == pytest.approx(
                numerical_gradient(loss, parameters[name], index), abs=1e-7
            ), name


def test_convolution_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 1])
    settings = NetworkSettings(hash_bits=5, n_dimensions=2, n_filters=2)
    initial_network = Network.fit(Sample([], np.array([], int), np.zeros(2)), settings)
    layers = {
        name: values.astype(float) for name, values in initial_network.layers.items()
    }
    network = Network(
        settings, np.pad(rng.normal(size=(31, 2)), [(1, 0), (0, 0)]), layers
    )
    texts = HashedTexts.of(TextBlock(["one two three four", "five", ""]), settings)

    def loss() -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * Convolution(network, texts).logits
        ).mean()

    layer_gradients, embedding_rows, embedding_gradients = Convolution(
        network, texts
    ).gradients(labels)
    for name, gradients in layer_gradients.items():
        for index in zip(*np.nonzero(layers[name])):
            assert gradients[index] == pytest.approx(
                numerical_gradient(loss, layers[name], index), abs=1e-7
            ), name
    for row, column in zip(*np.nonzero(network.embeddings)):
        expected = numerical_gradient(loss, network.embeddings, (row, column))
        assert embedding_gradients[
            embedding_rows == row, column
        ].sum() == pytest.approx(expected, abs=1e-7)


def test_attention_detects_spam_passage_at_end_of_long_text(spark):
    docs, labels = make_noisy_corpus(150)
    labels = create_small_df(spark, [row[:2] for row in labels], LABEL_SCHEMA)
    model = QualityModel.fit(documents(spark, docs), labels, FAST_QUALITY_SETTINGS)
    clean_text = generate_text(Random(2), 1200)
    scores = apply_to_texts(
        spark, model.score, [clean_text, f"{clean_text} {JUNK}", *EDGE_CASE_TEXTS]
    )
    assert scores[0] > 0.9 and scores[1] < 0.3 and scores[2] == scores[3]
    assert scores[2:] == pytest.approx(
        [model.attend(TextBlock([text or ""])).scores[0] for text in EDGE_CASE_TEXTS]
    )
    (weights,) = apply_to_texts(spark, model.attention, [f"{clean_text} {JUNK}"])
    assert len(weights) == 20 and sum(weights) == pytest.approx(1) and weights[-1] > 0.5


def test_single_insult_flags_long_text_as_toxic_in_each_language(spark):
    docs, labels = make_noisy_corpus(150)
    labels = create_small_df(spark, [row[::2] for row in labels], LABEL_SCHEMA)
    model = ToxicityModel.fit(documents(spark, docs), labels, FAST_TOXICITY_SETTINGS)
    clean_texts = [generate_text(Random(2), 20_000, lang) for lang in INSULTS]
    toxic_texts = [
        f"{text} {insult.upper()}S!"
        for text, insult in zip(clean_texts, INSULTS.values())
    ]
    toxic_texts += [
        f"{text} {insult}" for text, insult in zip(clean_texts, INSULTS.values())
    ]
    scores = apply_to_texts(
        spark, model.score, [*toxic_texts, *clean_texts, *EDGE_CASE_TEXTS]
    )
    assert set(model.thresholds) == set(INSULTS) and min(scores[2:4]) > 0.5 > max(
        scores[4:]
    )
    assert scores[0] > scores[4] and scores[1] > scores[5]
    lenient_model = replace(model, thresholds=model.thresholds | {"aa": 1000.0})
    assert [
        score >= 0.5
        for score in apply_to_texts(spark, lenient_model.score, toxic_texts[2:])
    ] == [False, True]


def test_threshold_shifts_only_enough_to_reduce_misclassifications():
    def build_histogram(
        clean_logits: list[float], toxic_logits: list[float]
    ) -> np.ndarray:
        bins_by_class = [
            np.searchsorted(toxicity.THRESHOLDS, logits, "right")
            for logits in (clean_logits, toxic_logits)
        ]
        return np.stack(
            [
                np.bincount(bins, minlength=len(toxicity.THRESHOLDS) + 1)
                for bins in bins_by_class
            ]
        )

    assert (
        toxicity.best_threshold(
            build_histogram([-9] * 50, [-2] * 5 + [9]), 0.0, caution=1
        )
        == -2
    )
    assert (
        toxicity.best_threshold(build_histogram([-9] * 50, [-2, 9]), 0.0, caution=1)
        == 0
    )
    assert (
        toxicity.best_threshold(build_histogram([1] * 50, [3] * 5), 0.0, caution=1)
        == 1.125
    )
    assert toxicity.best_threshold(build_histogram([], []), 0.5, caution=1) == 0.5


def test_models_fitted_without_labels_return_constant_scores(spark):
    docs = documents(spark, [(1, "text")])
    labels = create_small_df(spark, [], LABEL_SCHEMA)
    model = QualityModel.fit(docs, labels)
    assert not model.is_informed and apply_to_texts(
        spark, model.score, ["text", None]
    ) == [0.5, 0.5]
    text_score, null_score = apply_to_texts(
        spark,
        ToxicityModel.fit(docs, labels, FAST_TOXICITY_SETTINGS).score,
        ["text", None],
    )
    assert text_score == null_score < 0.5


@pytest.mark.parametrize(
    ("job", "settings", "n_folds", "fold"),
    [
        (jobs.score_quality, FAST_QUALITY_SETTINGS, 4, 2),
        (jobs.score_toxicity, FAST_TOXICITY_SETTINGS, 5, 0),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_labels_and_languages_do_not_leak_into_scores(
    spark, tmp_path_factory, job, settings, n_folds, fold
):
    docs, labels = make_noisy_corpus(40)
    held_out_ids = {
        doc_id
        for doc_id, *_ in docs
        if zlib.crc32(str(doc_id).encode()) % n_folds == fold
    }
    modified_docs = [
        (doc_id, text, "zz" if doc_id in held_out_ids else lang)
        for doc_id, text, lang in docs
    ]
    flipped_labels = [
        (doc_id, *(label ^ (doc_id in held_out_ids) for label in values))
        for doc_id, *values in labels
    ]
    original, modified = (
        job(
            spark,
            write_corpus(
                tmp_path_factory.mktemp("corpus"), documents=doc_rows, labels=label_rows
            ),
            settings,
        ).toArrow()
        for doc_rows, label_rows in [(docs, labels), (modified_docs, flipped_labels)]
    )
    assert_same_rows(modified, original, tolerance=0)
    assert (
        set(original.filter(original["held_out"])["doc_id"].to_pylist()) == held_out_ids
    )


@pytest.mark.parametrize(
    ("job", "label"), [(jobs.score_quality, "quality"), (jobs.score_toxicity, "toxic")]
)
def test_jobs_predict_held_out_labels(spark, medium_dir, job, label):
    result = job(spark, medium_dir).toArrow()
    rows = run_sql(
        medium_dir,
        "SELECT * FROM found JOIN labels USING (doc_id) WHERE held_out",
        found=result,
    ).to_pandas()
    positive_scores, negative_scores = (
        rows.score[rows[label] == value].to_numpy() for value in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.97
    assert (rows.predicted == rows[label]).mean() > 0.95
