"""Document-level PII detection that combines rules with a semi-Markov conditional random field (CRF).

The rules match well-formed email addresses, IP addresses, card numbers and international phone numbers. The model adds
names, street addresses, national IDs and credentials, alternative formats of the first four kinds, and adjacent numbers
that a regex would merge into a single match.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from reelscore.llm.classifiers.samples import text_sample
from reelscore.llm.pii.examples import generate_synthetic_examples
from reelscore.llm.pii.rules import Span, find_rule_spans
from reelscore.llm.pii.span_model import SpanModel
from reelscore.llm.runtime import per_text
from reelscore.llm.text.blocks import TextBlock

SPANS_TYPE = "array<struct<start: long, end: long, kind: string, by_rule: boolean>>"
SPAN_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "kind": pa.string(),
    "by_rule": pa.bool_(),
}


@dataclass(frozen=True)
class DetectorSettings:
    """Settings for training the model on `n_examples` synthetic lines.

    Filler words come from a sample of at most `n_texts` documents of up to `max_chars` characters each.
    """

    n_texts: int = 400
    max_chars: int = 10_000
    n_examples: int = 4000
    n_epochs: int = 3
    learning_rate: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class Detector:
    """PII detector combining rules and a span model. For your own annotations, use `Detector(SpanModel.fit(...))`."""

    model: SpanModel

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: DetectorSettings = DetectorSettings()
    ) -> "Detector":
        """Fit a model on synthetic examples built from an unannotated corpus. The corpus may be empty."""
        texts = text_sample(docs, settings.n_texts, settings.max_chars)
        examples = generate_synthetic_examples(
            texts, settings.n_examples, settings.seed
        )
        return cls(
            SpanModel.fit(list(examples), settings.n_epochs, settings.learning_rate)
        )

    def spans(self, text: Column | str) -> Column:
        """Return all PII spans, sorted by start and then by kind. Null or empty text yields an empty array.

        Offsets are in code points, and the end is exclusive. All rule spans are included, even if they overlap.
        A model span is included unless it is fully covered by rule spans.
        """

        def detect_spans(block: TextBlock) -> pa.Array:
            rows = [
                [(*span, spans[span]) for span in sorted(spans, key=Span.order)]
                for spans in self.find(block)
            ]
            return pa.array(rows, pa.list_(pa.struct(SPAN_FIELDS)))

        return per_text(detect_spans, SPANS_TYPE, text)

    def mask(self, text: Column | str) -> Column:
        """Replace each PII span with a placeholder for its kind, such as <EMAIL>. Null text yields an empty string.

        Overlapping spans are merged and use the kind of the first span.
        """
        return per_text(
            lambda block: pa.array(map(_mask_spans, block.texts, self.find(block))),
            "string",
            text,
        )

    def find(self, block: TextBlock) -> list[dict[Span, bool]]:
        """Return one dict per text in the block, mapping each detected span to whether a rule matched it."""
        detections = [
            dict.fromkeys(find_rule_spans(text), True) for text in block.texts
        ]
        rule_coverage = [
            {pos for span in spans for pos in range(span.start, span.end)}
            for spans in detections
        ]
        for text_idx, span in self.model.find(block):
            if not rule_coverage[text_idx].issuperset(range(span.start, span.end)):
                detections[text_idx][span] = False
        return detections


def _mask_spans(text: str, spans: dict[Span, bool]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=Span.order):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
