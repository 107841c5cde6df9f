"""Detect and redact personally identifiable information (PII).

Strict rules match standard email addresses, IP addresses, card numbers and international phone numbers. High-recall
patterns then generate candidates for other formats, IBANs and social security numbers. Boosted trees score each
candidate on its format and context, and thresholds calibrated on held-out examples decide which ones are redacted.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from deedflow.llm.batches import set_default_arrow_batch_size
from deedflow.llm.boosting import (
    NUM_BINS,
    BoostedTrees,
    sigmoid,
    fit_platt_scaling,
    find_threshold_for_precision,
)
from deedflow.llm.documents import with_derived_columns
from deedflow.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    candidates,
    features,
    find_rule_spans,
)
from deedflow.llm.words import iter_text_blocks

MAX_EXAMPLES = 20_000
MIN_PRECISION = 0.97

_CANDIDATE_BATCH_SIZE = 10_000
_RESULT_SCHEMA = "spans array<struct<kind: string, start: int, end: int, chance: double>>, redacted string"


@dataclass(frozen=True)
class PiiModel:
    """A boosted-tree PII classifier with Platt scaling coefficients and a redaction threshold for each kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: Mapping[str, float]

    def chances(self, feature_rows: Sequence[Sequence[int]]) -> np.ndarray:
        """Return the calibrated probability that each candidate is PII, given its feature vector."""
        return sigmoid(
            np.polyval(
                self.calibration, self.trees.margins(_to_feature_matrix(feature_rows))
            )
        )


def fit_pii_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_precision: float = MIN_PRECISION,
) -> PiiModel:
    """Train on short passages (``text``) in which all PII is annotated (``spans`` of kind, start and end).

    Samples up to ``max_examples`` passages by hash. Two thirds train the trees. The rest are held out to calibrate the
    scores and to set each kind's threshold to the lowest probability, at least 0.5, that achieves ``min_precision``.
    """
    sample = (
        examples.select("text", "spans")
        .dropna()
        .orderBy(xxhash64("text"))
        .limit(max_examples)
        .collect()
    )
    records = []
    for i, (text, spans) in enumerate(sample):
        true_spans = {Span(span["kind"], span["start"], span["end"]) for span in spans}
        records += [
            (features(text, span), span in true_spans, span.kind, i % 3 == 0)
            for span in candidates(text)
        ]
    if not records:
        raise ValueError("The examples hold nothing that could be personal data.")
    feature_rows, labels, kinds, held_out = map(np.array, zip(*records))
    trees = BoostedTrees.fit(
        _to_feature_matrix(feature_rows[~held_out]), labels[~held_out]
    )
    margins, labels, kinds = (
        trees.margins(_to_feature_matrix(feature_rows[held_out])),
        labels[held_out],
        kinds[held_out],
    )
    calibration = fit_platt_scaling(margins, labels)
    probabilities = sigmoid(np.polyval(calibration, margins))
    thresholds = {
        kind: find_threshold_for_precision(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in PII_KINDS
    }
    return PiiModel(trees, calibration, thresholds)


def redact_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, and add its spans as ``personal_data``.

    A span is ``(kind, start, end, chance)``, with code point offsets into the original text. Strict rule matches are
    always included and have a null ``chance``. Model spans are added by descending probability, skipping overlaps.
    Ties go to the longer span, then the earlier one. Spans are sorted by kind in ``PII_KINDS`` order, then by start.

    Each row is processed independently and in full, regardless of its id and other columns. Null and empty texts are
    returned unchanged with no spans, and empty input gives empty output.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    result_type = DataType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(_scan_block(texts[block], model), arrow_type)
                for block in iter_text_blocks(texts)
            ]
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "text": coalesce(result["redacted"], "text"),
            "personal_data": result["spans"],
        }

    return with_derived_columns(
        docs,
        arrow_udf(scan, result_type)(make_valid_utf8("text")),
        build_output_columns,
    )


def _to_feature_matrix(feature_rows: Sequence[Sequence[int]]) -> np.ndarray:
    return np.minimum(feature_rows, NUM_BINS - 1)


def _scan_block(block: pa.Array, model: PiiModel) -> list[tuple[list, str | None]]:
    """Return the PII spans and redacted text for each row; the text is ``None`` if there are no spans."""
    row_indices = np.flatnonzero(
        pc.match_substring_regex(block, PREFILTER_PATTERN).fill_null(False)
    )
    texts = dict(zip(row_indices.tolist(), block.take(row_indices).to_pylist()))
    accepted_spans = {row: [] for row in texts}
    for batch in batched(
        ((row, span) for row in texts for span in candidates(texts[row])),
        _CANDIDATE_BATCH_SIZE,
    ):
        probabilities = model.chances(
            [features(texts[row], span) for row, span in batch]
        )
        for (row, span), probability in zip(batch, probabilities.tolist()):
            if probability >= model.thresholds[span.kind]:
                accepted_spans[row].append((*span, probability))

    results = [([], None)] * len(block)
    for row, text in texts.items():
        if spans := sorted(
            _select_non_overlapping_spans(text, accepted_spans[row]),
            key=lambda span: (PII_KINDS.index(span[0]), span[1]),
        ):
            results[row] = spans, _redact_spans(text, spans)
    return results


def _select_non_overlapping_spans(
    text: str, model_spans: list[tuple]
) -> Iterator[tuple]:
    """Yield all rule matches, then the ``model_spans`` that do not overlap an already selected span."""
    covered = bytearray(len(text))
    rule_spans = [(*span, None) for span in find_rule_spans(text)]
    ranked_spans = sorted(
        model_spans,
        key=lambda span: (
            -span[3],
            span[1] - span[2],
            span[1],
            PII_KINDS.index(span[0]),
        ),
    )
    for kind, start, end, probability in rule_spans + ranked_spans:
        if probability is None or covered.find(1, start, end) < 0:
            covered[start:end] = b"\x01" * (end - start)
            yield kind, start, end, probability


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= position:
            parts += text[position:start], f"[{kind.upper()}]"
        position = max(position, end)
    return "".join(parts) + text[position:]
