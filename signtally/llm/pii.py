"""Detect and redact PII using candidate spans and boosted trees.

Validated email addresses, IPv4 addresses, card numbers and international phone numbers are always
flagged. High-recall patterns generate additional, overlapping candidates. Boosted trees score each
on format and context, and it is flagged if its calibrated probability meets its kind's threshold.

The trees are compiled to SQL, so detection is a single projection of built-in functions: no
Python runs on the executors and there is no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signtally.llm.expressions import bind_once, prefix_scan
from signtally.llm.pii_candidates import KINDS, find_base_spans, find_candidates
from signtally.llm.rows import clean_text
from signtally.llm.trees import Tree, fit_boosted_trees, fit_calibration, logistic

MAX_TRAINING_CANDIDATES = 50_000
TARGET_PRECISION = 0.98

_N_TREES = 40
_TREE_DEPTH = 4
_CALIBRATION_FOLDS = 3
_THRESHOLDS = np.arange(0.3, 0.96, 0.05)
_WIDE_CHARSET = "UTF-32"
_WIDE_BYTES = 4
_WIDE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanModel:
    """Boosted-tree span classifier with logistic calibration and per-kind thresholds."""

    trees: list[Tree]
    n_features: int
    slope: float
    intercept: float
    thresholds: list[float]

    def accepts(self, candidate: str) -> str:
        """Return a SQL predicate that is true if the struct named ``candidate`` is PII."""
        features = [f"{candidate}.features[{i}]" for i in range(self.n_features)]
        margin = " + ".join(tree.sql(features) for tree in self.trees)
        probability = (
            f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"
        )
        thresholds = ", ".join(f"{threshold!r}D" for threshold in self.thresholds)
        return f"{probability} >= array({thresholds})[{candidate}.span.kind]"


def fit_span_model(
    labelled_df: DataFrame,
    precision: float = TARGET_PRECISION,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> SpanModel:
    """Train the span classifier on texts with ground-truth ``spans`` (kind, start, end).

    See ``generate_training_examples`` for suitable input. At most ``max_candidates`` candidates are
    sampled by hash and collected to the driver. Candidates from a third of the texts are held out
    to calibrate the scores and select, per kind, the lowest threshold that achieves ``precision``.
    """
    candidates_df = labelled_df.select(
        "text", "spans", F.inline(find_candidates(clean_text()))
    )
    is_pii = F.exists(
        "spans",
        lambda span: _format_span(span) == _format_span(_with_kind_name(F.col("span"))),
    )
    sampled_df = candidates_df.orderBy(F.xxhash64("text", "span")).limit(max_candidates)
    sample_rows = sampled_df.select(
        "features",
        "span.kind",
        F.coalesce(is_pii, F.lit(False)),
        F.pmod(F.hash("text"), _CALIBRATION_FOLDS) == 0,
    ).take(max_candidates)
    if not sample_rows:
        raise ValueError(
            "the labelled texts hold nothing that looks like personal data"
        )
    features, kinds, labels, held_out = map(np.array, zip(*sample_rows))

    trees = fit_boosted_trees(
        features[~held_out], labels[~held_out], _N_TREES, _TREE_DEPTH
    )
    features, kinds, labels = features[held_out], kinds[held_out], labels[held_out]
    margins = sum(tree.predict(features) for tree in trees)
    slope, intercept = fit_calibration(margins, labels)
    probabilities = logistic(slope * margins + intercept)
    thresholds = [
        _find_lowest_threshold(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in range(len(KINDS))
    ]
    return SpanModel(trees, features.shape[1], slope, intercept, thresholds)


def detect_pii(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Return each document as a ``row`` struct, with rule-based ``base`` spans and all ``spans``.

    A span is (kind, start, end), with code point offsets into the full ``text`` and an exclusive
    end. Spans may overlap and are sorted by start, kind (in ``KINDS`` order) and end. Null or empty
    text has no spans. Rows are processed independently, so null ids, duplicate rows and extra
    columns do not affect detection.
    """
    candidates_df = docs_df.select(F.struct("*").alias("row"), clean_text()).select(
        "row",
        find_base_spans(F.col("text")).alias("base"),
        find_candidates(F.col("text")).alias("proposals"),
    )
    accepted_spans = F.expr(
        f"transform(filter(proposals, p -> {model.accepts('p')}), p -> p.span)"
    )
    # Deduplicate by sorting and comparing adjacent spans; array_distinct is slow on large arrays.
    distinct_spans = bind_once(
        F.sort_array(F.concat("base", accepted_spans)),
        lambda spans: F.filter(
            spans, lambda span, i: ~span.eqNullSafe(F.get(spans, i - 1))
        ),
    )
    return candidates_df.select(
        "row",
        F.transform(F.sort_array("base"), _with_kind_name).alias("base"),
        F.transform(distinct_spans, _with_kind_name).alias("spans"),
    )


def redact(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder, and ``n_chars`` is updated if present.
    Rows without PII, including those with null text, are returned unchanged.
    """
    detected_df = detect_pii(docs_df, model)
    row, spans = F.col("row"), F.col("spans")

    def with_text(text: Column) -> Column:
        updated = row.withField("text", text)
        return (
            updated.withField("n_chars", F.length(text))
            if "n_chars" in docs_df.columns
            else updated
        )

    redacted_row = bind_once(
        _replace_spans(F.make_valid_utf8(row["text"]), spans), with_text
    )
    return detected_df.select(
        F.inline(F.array(F.when(F.size(spans) > 0, redacted_row).otherwise(row)))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(F.transform(spans, _format_span), ",")


def _format_span(span: Column) -> Column:
    return F.concat_ws(":", span["kind"], span["start"], span["end"])


def _with_kind_name(span: Column) -> Column:
    kind = F.lit(list(KINDS))[span["kind"]]
    return F.struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    )


def _find_lowest_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in _THRESHOLDS.tolist():
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            break
    return threshold


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing in UTF-32 because indexing UTF-8 needs a scan."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def decode_slice(start: Column, n_bytes: Column) -> Column:
            chunk = F.substring(utf32, start * _WIDE_BYTES + 1, n_bytes)
            return F.decode(F.concat(F.lit(_WIDE_ORDER_MARK), chunk), _WIDE_CHARSET)

        def redact_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            text_before = decode_slice(
                prev_end, (span["start"] - prev_end) * _WIDE_BYTES
            )
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start"] >= prev_end, F.concat(text_before, placeholder))

        tail = decode_slice(F.element_at(max_ends, -1), F.length(utf32))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), tail)

    ends = prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest)
    return bind_once(
        F.encode(text, _WIDE_CHARSET),
        lambda utf32: bind_once(ends, lambda e: build_redacted_text(utf32, e)),
    )
