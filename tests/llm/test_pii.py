"""Tests for PII detection: rules against reference regexes, inference against brute force, and held-out accuracy.

All names, addresses, numbers and keys in these tests are synthetic.
"""

import hashlib
import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelscore.llm import jobs
from reelscore.llm.pii.detector import Detector
from reelscore.llm.pii.examples import generate_synthetic_examples
from reelscore.llm.pii.rules import KINDS, Span, find_rule_spans
from reelscore.llm.pii.semi_markov import Segmentations
from reelscore.llm.text.blocks import TextBlock
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_to_texts,
    generate_text,
    run_sql,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"a_@.. -+(é1", "0255", "256", "x.y", "1.2", "4111", "0000", "555 0100"]


def find_reference_spans(text: str) -> list[Span]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [
            int(character) for character in reversed(candidate) if character.isdigit()
        ]
        luhn_sum = sum(
            digit if index % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for index, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        return {
            "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        (
            Span(*match.span(), kind)
            for kind, match in matches
            if is_valid(kind, match[0])
        ),
        key=Span.order,
    )


@pytest.fixture(scope="module")
def detector(spark) -> Detector:
    texts = [
        ". ".join(generate_text(Random(seed + n), 6).capitalize() for n in range(9))
        for seed in range(0, 900, 9)
    ]
    return Detector.fit(documents(spark, enumerate([*texts, None, ""])))


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25))
def test_rules_match_reference_patterns(parts):
    assert sorted(
        find_rule_spans("".join(parts)), key=Span.order
    ) == find_reference_spans("".join(parts))


def test_rules_scan_repetitive_input_in_linear_time():
    for text in [
        "a" * 10**6 + "@",
        "1" * 10**6,
        "1" * 10**6 + ".1.1.1",
        "+1" + " " * 10**6,
        "a@" * 10**5,
    ]:
        assert find_rule_spans(text) == []


@pytest.mark.parametrize("seed", range(15))
def test_inference_matches_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    starts = np.sort(rng.integers(0, 10, 7))
    ends = starts + rng.integers(1, 4, 7)
    scores = rng.normal(size=(7, 2))
    transitions = rng.normal(size=(2, 2))
    weights = {}
    label_counts = np.zeros((7, 2))
    transition_counts = np.zeros((2, 2))
    for labels in product([None, 0, 1], repeat=7):
        segments = tuple(
            (index, label) for index, label in enumerate(labels) if label is not None
        )
        if all(ends[a] <= starts[b] for (a, _), (b, _) in pairwise(segments)):
            adjacent_labels = [
                (left, right)
                for (a, left), (b, right) in pairwise(segments)
                if ends[a] == starts[b]
            ]
            weights[segments] = np.exp(
                sum(scores[entry] for entry in segments)
                + sum(transitions[t] for t in adjacent_labels)
            )
            for counts, entries in [
                (label_counts, segments),
                (transition_counts, adjacent_labels),
            ]:
                for entry in entries:
                    counts[entry] += weights[segments]
    segmentations = Segmentations(starts, ends, scores, transitions)
    assert tuple(segmentations.best()) == max(weights, key=weights.get)
    for actual, counts in zip(
        segmentations.expected_counts(), (label_counts, transition_counts), strict=True
    ):
        np.testing.assert_allclose(actual, counts / sum(weights.values()), atol=1e-12)


def test_model_predicts_span_boundaries_and_kinds_on_unseen_examples(detector):
    examples = list(
        generate_synthetic_examples(
            [generate_text(Random(-1), 2000, "bb")], 1000, seed=7
        )
    )
    predicted = set(detector.model.find(TextBlock([text for text, _ in examples])))
    expected = {
        (index, span) for index, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & expected) > 0.97 * max(len(predicted), len(expected))
    assert {span.kind for _, span in predicted & expected} == set(KINDS)


def test_detector_masks_pii_missed_by_rules_without_false_positives(spark, detector):
    masked_by_input = {
        "😀 write to Dr. Helena Quillfeather at 42 Larkspur Lane": "😀 write to Dr. <NAME> at <ADDRESS>",
        "or call (555) 014-2231 or mail helena [at] example [dot] org": "or call <PHONE> or mail <EMAIL>",
        "pay by 4111111111111111 5500005555555559 today": "pay by <CARD> <CARD> today",
        'set token = "0123456789abcdef0123456789abcdef" here': 'set token = "<SECRET>" here',
        "overlapping 10.0.0.1@example.org rules": "overlapping <EMAIL> rules",
    }
    clean_texts = [
        "Version 2.0 cost 19.99 on 2021-04-05 in New York.",
        "order 4111111111111112 and 999.1.1.400 left",
    ]
    assert apply_to_texts(spark, detector.mask, [*masked_by_input, *clean_texts]) == [
        *masked_by_input.values(),
        *clean_texts,
    ]


def test_detects_pii_at_end_of_edge_case_texts(spark, detector):
    assert apply_to_texts(spark, detector.spans, EDGE_CASE_TEXTS) == [[]] * len(
        EDGE_CASE_TEXTS
    )
    texts = [f"{text or ''} x@example.org" for text in EDGE_CASE_TEXTS]
    expected = [
        [{"start": len(text) - 13, "end": len(text), "kind": "email", "by_rule": True}]
        for text in texts
    ]
    assert apply_to_texts(spark, detector.spans, texts) == expected


def test_job_preserves_rule_spans_and_does_not_flag_clean_documents(spark, medium_dir):
    result = jobs.find_personal_data(spark, medium_dir).toArrow()
    for row in run_sql(
        medium_dir, "SELECT * FROM found JOIN documents USING (doc_id)", found=result
    ).to_pylist():
        expected_spans = [
            f"{span.kind}:{span.start}:{span.end}"
            for span in find_reference_spans(row["text"])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(expected_spans) <= set(row["spans"].split(","))
        assert not row["spans"] or re.search("[0-9@]", row["text"])
