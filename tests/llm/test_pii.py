"""Patterns against their plain definition, and the tagger on held-out text. All personal data here is made up."""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passnet.llm import crf, pii, queries
from passnet.llm.lstm import Network
from passnet.llm.pii_examples import labelled_text
from passnet.llm.pii_patterns import PII_KINDS, find_pattern_spans
from passnet.llm.tagger import OVERLAP, STRIDE, Tagger, loss_gradients
from tests.llm.corpora import documents, load_dataset_texts, with_edge_case_rows
from tests.support import assert_rows_equal, dataset, make_df

FRAGMENTS = [*"a@._+- (1é", "256", "007", "1.2.", "b.c", "4111111111111111", "555 0100"]


def find_expected_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        doubled = "".join(
            str(digit * (1 + position % 2))
            for position, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(extract_digits(doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def score_path(emissions: np.ndarray, transitions: np.ndarray, path: tuple) -> float:
    return (
        emissions[range(len(path)), path].sum() + transitions[path[:-1], path[1:]].sum()
    )


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    return pii.train_tagger(
        pii.label_examples(documents(spark, load_dataset_texts("sf0.01")[:800]))
    )


def test_document_pii_query_reports_pattern_spans(spark):
    rows_by_doc_id = {
        row.doc_id: row
        for row in queries.document_pii(spark, dataset("sf0.001")).collect()
    }
    for doc_id, text in load_dataset_texts():
        row, spans = rows_by_doc_id[doc_id], [
            ":".join(map(str, span)) for span in find_expected_spans(text)
        ]
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span.startswith(kind) for span in spans) for kind in PII_KINDS
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert (
            set(spans) <= set(row.spans.split(","))
            if re.search("[0-9]{3}", text)
            else row.spans == ",".join(spans)
        )


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_patterns_match_reference_regexes(text):
    assert list(find_pattern_spans(text)) == find_expected_spans(text)


def test_patterns_run_in_linear_time():
    assert not list(find_pattern_spans("a" * 500_000 + " @ +" + "7" * 500_000))


def test_tagger_has_high_precision_and_recall_on_held_out_text(tagger):
    examples = [labelled_text(text) for _, text in load_dataset_texts("sf0.01")[800:]]
    expected = {
        (row, span)
        for row, (_, spans) in enumerate(examples)
        for span in spans
        if span.kind
    }
    predicted = {
        (row, span)
        for row, spans in enumerate(tagger.spans([text for text, _ in examples]))
        for span in spans
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_span_near_window_boundary_is_tagged_exactly_once(tagger):
    filler = "the reing of on " * 50
    phone_number = "(202) 555-0147"
    starts = range(STRIDE - 2 * OVERLAP, STRIDE + OVERLAP)
    predicted = tagger.spans(
        [f"{filler[: start - 1]} {phone_number} {filler}" for start in starts]
    )
    assert predicted == [
        [("phone", start, start + len(phone_number))] for start in starts
    ]


def test_redacts_only_spans_detected_by_patterns_or_tagger(spark, tagger):
    cases = {
        "é🙂 mail jo@example.org or 192.0.2.7 now": "é🙂 mail [EMAIL] or [IP] now",
        "call 202-555-0147 or jane.roe [at] example [dot] org soon": "call [PHONE] or [EMAIL] soon",
        "both 4111111111111111 4012888888881881 are in": "both [CARD] [CARD] are in",
        "to 4111111111111111@example.com then": "to [EMAIL] then",
        "order 4111111111111112 of 2031-03-04 cost $12.50": "order 4111111111111112 of 2031-03-04 cost $12.50",
    }
    rows = with_edge_case_rows(cases)
    result_df = pii.redact_pii(documents(spark, rows), tagger).select(
        "doc_id", "redacted_text"
    )
    assert_rows_equal(
        result_df, [(doc_id, cases.get(text, text or "")) for doc_id, text in rows]
    )


def test_training_learns_custom_kinds_and_ignores_invalid_spans(spark):
    texts = [f"{'so ' * (n % 9)}badge Q{n}Z is {n}" for n in range(100, 400)]
    rows = [(text, [("badge", text.index("Q"), text.index("Z") + 1)]) for text in texts]
    invalid_rows = [
        (None, None),
        ("short", [None, ("badge", 3, 99), ("badge", None, 2), ("other", 0, 2)]),
    ]
    examples_df = make_df(
        spark, f"text STRING, spans {pii.LABELLED_SPANS_SCHEMA}", [*rows, *invalid_rows]
    )
    assert pii.train_tagger(examples_df, ["badge"], steps=60).spans(
        ["badge Q987Z is 987"]
    ) == [[("badge", 6, 11)]]
    assert pii.train_tagger(examples_df.limit(0)).spans(["jo@example.org", ""]) == [
        [],
        [],
    ]


def test_viterbi_finds_best_path_for_each_sequence():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 7, 8, 12])
    emissions = rng.normal(0, 2, (12, 5))
    transitions = crf.constrain_transitions(rng.normal(size=(5, 5)))
    expected = []
    for sequence in np.split(emissions, offsets[1:-1]):
        paths = ((0, *path, 0) for path in product(range(5), repeat=len(sequence)))
        expected += max(
            paths,
            key=lambda path: score_path(
                np.pad(sequence, [(1, 1), (0, 0)]), transitions, path
            ),
        )[1:-1]
    assert crf.viterbi_decode(emissions, offsets, transitions).tolist() == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    gold_tags = (0, 1, 2, 0)
    network = Network.untrained(4, 3, rng)
    transitions = rng.normal(size=(3, 3))
    symbols = np.c_[[2, 0, 3, 2]]

    def compute_loss() -> float:
        emissions = network.emissions(network.read(symbols)).astype(float)
        constrained = crf.constrain_transitions(transitions)
        log_partition = np.logaddexp.reduce(
            [
                score_path(emissions[..., 0], constrained, path)
                for path in product(range(3), repeat=4)
            ]
        )
        return (
            log_partition
            - score_path(emissions[..., 0], constrained, gold_tags)
            - np.log(crf.softmax(emissions)[range(4), gold_tags]).sum()
        )

    for weights, gradient in zip(
        [*network, transitions],
        loss_gradients(network, transitions, symbols, np.c_[list(gold_tags)]),
    ):
        perturbation = rng.normal(0, 0.002, weights.shape)
        weights += perturbation
        loss_plus = compute_loss()
        weights -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            np.sum(gradient * perturbation), rel=0.02
        )
        weights += perturbation
