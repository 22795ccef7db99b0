"""Finding and masking personal data: e-mail and IP addresses, card numbers and phone numbers.

Patterns find the standard forms. A character-level tagger adds what they miss, such as disguised addresses, national
phone numbers and numbers that run into each other. Neither needs a shuffle.
"""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passnet.llm.pii_examples import labelled_text
from passnet.llm.pii_patterns import PII_KINDS, is_plausible, find_pattern_spans
from passnet.llm.staging import bounded_sample, materialize_to_table
from passnet.llm.tagger import (
    TRAINING_STEPS,
    Span,
    Tagger,
    fit_tagger,
    training_windows,
)
from passnet.llm.tasks import add_columns, share, sanitize_text

MAX_DOCUMENTS = 2_000
MAX_WINDOWS = 20_000

LABELLED_SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
_PII_SPANS_SCHEMA = (
    "pii_spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT, by_pattern: BOOLEAN>>"
)

PiiSpan = tuple[str, int, int, bool]


def label_examples(
    docs: DataFrame, max_documents: int = MAX_DOCUMENTS, text_col: str = "text"
) -> DataFrame:
    """Generate examples for ``train_tagger`` from a hash-based sample of at most ``max_documents`` distinct texts."""

    def label_batch(texts: pa.Array) -> list:
        return list(zip(*map(labelled_text, texts.to_pylist())))

    sample_df = bounded_sample(
        docs.select(sanitize_text(text_col).alias("text")), max_documents
    )
    return materialize_to_table(
        add_columns(
            sample_df,
            [F.col("text")],
            f"text STRING, spans {LABELLED_SPANS_SCHEMA}",
            label_batch,
        )
    )


def train_tagger(
    examples: DataFrame,
    kinds: Sequence[str] = PII_KINDS,
    max_windows: int = MAX_WINDOWS,
    steps: int = TRAINING_STEPS,
) -> Tagger:
    """Train a tagger on a sample of at most ``max_windows`` windows, extracted from ``text`` and ``spans`` on executors.

    Spans whose kind is not in ``kinds`` are treated as plain text. Null and out-of-bounds spans are ignored.
    """

    def extract_windows(texts: pa.Array, spans: pa.ListArray) -> tuple:
        labels = (
            [Span(**span) for span in row or [] if span] for row in spans.to_pylist()
        )
        return (
            [
                training_windows(text, text_spans, kinds)
                for text, text_spans in zip(texts.to_pylist(), labels)
            ],
        )

    input_cols = [sanitize_text("text"), F.col("spans").cast(LABELLED_SPANS_SCHEMA)]
    windows_df = materialize_to_table(
        add_columns(examples, input_cols, "cuts ARRAY<BINARY>", extract_windows).select(
            F.explode("cuts").alias("cut")
        )
    )
    return fit_tagger(
        bounded_sample(windows_df, max_windows).toArrow()["cut"].to_pylist(),
        kinds,
        steps,
    )


def detect_pii(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """Add ``pii_spans`` with code point offsets, sorted by kind and then position. Null or empty texts have no spans.

    All regex matches are kept, even where different kinds overlap. A tagger span is added only if it overlaps no regex
    match of the same kind and passes format-independent validation, such as the Luhn check for card numbers.
    """
    shared_tagger = share(docs.sparkSession, tagger)
    return add_columns(
        docs,
        [sanitize_text(text_col)],
        _PII_SPANS_SCHEMA,
        lambda texts: (_find_pii_spans(texts.to_pylist(), shared_tagger.value),),
    )


def redact_pii(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text``, with a placeholder like ``[EMAIL]`` per span. Overlapping spans share one."""
    shared_tagger = share(docs.sparkSession, tagger)

    def redact_batch(text_array: pa.Array) -> tuple:
        findings = _find_pii_spans(texts := text_array.to_pylist(), shared_tagger.value)
        return findings, list(map(_mask_spans, texts, findings))

    return add_columns(
        docs,
        [sanitize_text(text_col)],
        f"{_PII_SPANS_SCHEMA}, redacted_text STRING",
        redact_batch,
    )


def _find_pii_spans(texts: list[str], tagger: Tagger) -> list[list[PiiSpan]]:
    kinds = [*PII_KINDS, *tagger.kinds]

    def merge_spans(text: str, tagger_spans: list[Span]) -> list[PiiSpan]:
        findings = []
        pattern_masks = defaultdict(lambda: bytearray(len(text)))
        for kind, start, end in find_pattern_spans(text):
            findings.append((kind, start, end, True))
            pattern_masks[kind][start:end] = b"\1" * (end - start)
        for kind, start, end in tagger_spans:
            if not any(pattern_masks[kind][start:end]) and is_plausible(
                kind, text[start:end]
            ):
                findings.append((kind, start, end, False))
        return sorted(
            findings, key=lambda finding: (kinds.index(finding[0]), finding[1])
        )

    return list(map(merge_spans, texts, tagger.spans(texts)))


def _mask_spans(text: str, findings: list[PiiSpan]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(findings, key=lambda finding: finding[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
