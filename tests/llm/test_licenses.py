"""Test the license scan against a brute-force comparison of every passage with every template."""

import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest
import regex

from passnet.llm import queries
from passnet.llm.license_templates import (
    LicenseTemplate,
    build_default_templates,
    load_published_texts,
)
from passnet.llm.licenses import scan_licenses
from tests.llm.corpora import (
    documents,
    replace_random_words,
    load_dataset_texts,
    generate_words,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, dataset, to_sorted_tuples

MIT = max((text for name, text in build_default_templates() if name == "MIT"), key=len)


def bigrams(text: str) -> set:
    return set(
        pairwise(
            regex.findall(r"[\p{L}\p{N}]+", text.lower().replace("licence", "license"))
        )
    )


def find_best_licenses(
    text: str | None, templates: list[tuple[str, set]], threshold: float = 0.8
) -> dict[str, float]:
    matches = []
    passages = (
        passage
        for separator in (r"\n\W*\n", r"\n", r"\n|[.!?][ \t]")
        for passage in re.split(separator, text)
    )
    for passage_bigrams in map(bigrams, [text, *passages] if text else []):
        sizes = (
            (
                len(passage_bigrams & template_bigrams),
                len(passage_bigrams) + len(template_bigrams),
                name,
            )
            for name, template_bigrams in templates
        )
        candidates = (
            (-2 * overlap / total_size, -overlap, name)
            for overlap, total_size, name in sizes
        )
        matches.append(min(candidates))
    scores = {}
    for neg_dice, _, name in sorted(matches):
        if -neg_dice >= threshold:
            scores.setdefault(name, -neg_dice)
    return scores


def find_licenses_in_line_runs(
    lines: list[str], templates: list[tuple[str, set]], threshold: float
) -> dict[str, float]:
    matches = []
    for start, stop in combinations(range(len(lines) + 1), 2):
        passage_bigrams = bigrams(" ".join(lines[start:stop]))
        sizes = (
            (
                len(passage_bigrams & template_bigrams),
                len(passage_bigrams) + len(template_bigrams),
                name,
            )
            for name, template_bigrams in templates
        )
        best_match = min(
            (-2 * overlap / total_size, -overlap, name)
            for overlap, total_size, name in sizes
        )
        if -best_match[0] >= threshold:
            matches.append(
                (-best_match[0] * best_match[1], stop - start, start, best_match)
            )
    covered_lines = set()
    selected_matches = []
    scores = {}
    for _, length, start, best_match in sorted(matches):
        if covered_lines.isdisjoint(range(start, start + length)):
            covered_lines.update(range(start, start + length))
            selected_matches.append(best_match)
    for neg_dice, _, name in sorted(selected_matches):
        scores.setdefault(name, -neg_dice)
    return scores


def short_text(identifier: str) -> str:
    """Return the full text of a short license, or the file header of a long one."""
    return max(
        (
            text
            for name, text in build_default_templates()
            if name == identifier and len(text) < 2_000
        ),
        key=len,
    )


def test_query_matches_brute_force(spark):
    templates = [(name, bigrams(text)) for name, text in build_default_templates()]
    doc_scores = [
        (doc_id, find_best_licenses(text, templates))
        for doc_id, text in load_dataset_texts()
    ]
    expected = [
        (doc_id, *next(iter(scores.items()), (None, None)), ",".join(scores))
        for doc_id, scores in doc_scores
    ]
    assert any(scores for _, scores in doc_scores)
    assert_rows_equal(queries.document_licenses(spark, dataset("sf0.001")), expected)


def test_detects_licenses_in_full_texts_paragraphs_lines_and_sentences(spark):
    filler = " ".join(generate_words(1, 400))
    cases = {
        f"Copyright (c) 2031 A. N. Other\n\n{MIT}": ["MIT"],
        "".join(f" * {line}\r\n" for line in MIT.splitlines())
        + f" */\n{filler}": ["MIT"],
        f"{filler}\nRELEASED!! UNDER!! THE!! MIT!! LICENCE.!!\n{filler}": ["MIT"],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "Copyright 2031 Someone. All rights reserved.\nLicensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        f"{filler}. Licensed under the Apache License, Version 2.0. {filler}": [
            "Apache-2.0"
        ],
        f"{filler}! Copyright 2031 Someone. All rights reserved. {filler}": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "// SPDX-License-Identifier: BSD-3-Clause\nint main() {}": ["BSD-3-Clause"],
        "They were released under the terms of a treaty and studied at MIT.": [],
    }
    rows = with_edge_case_rows(cases)
    result = scan_licenses(documents(spark, rows)).select("doc_id", "licenses.license")
    assert_rows_equal(result, [(doc_id, cases.get(text, [])) for doc_id, text in rows])


@pytest.mark.parametrize("threshold", [0.5, 0.9])
def test_size_filter_does_not_drop_matches(spark, threshold):
    templates = [
        LicenseTemplate(f"L{length}", " ".join(generate_words(1, length)))
        for length in (4, 10, 11, 25, 60)
    ]
    texts = [
        " ".join(replace_random_words(generate_words(1, length), length, length % 3))
        for length in range(2, 190, 3)
    ]
    template_bigrams = [(name, bigrams(text)) for name, text in templates]
    result = scan_licenses(documents(spark, enumerate(texts)), templates, threshold)
    best_matches = [
        next(
            iter(find_best_licenses(text, template_bigrams, threshold).items()),
            (None, None),
        )
        for text in texts
    ]
    assert_rows_equal(
        result.select("doc_id", "license", "license_dice"),
        [(doc_id, *match) for doc_id, match in enumerate(best_matches)],
    )


def test_detects_line_wrapped_licenses_in_long_document(spark):
    filler, cases = textwrap.fill(" ".join(generate_words(1, 1_000))), []
    for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "GPL-3.0"):
        text = short_text(name)
        lines = textwrap.wrap(text, 60)
        layouts = [
            f"\n{separator.join(lines)}\n" for separator in ("\n", "\n\n", "\r\n * ")
        ] + [f". {' '.join(lines)} "]
        cases += [(name, filler + layout + filler) for layout in layouts]
    result = scan_licenses(documents(spark, enumerate(text for _, text in cases)))
    expected = [(doc_id, [name], 1.0) for doc_id, (name, _) in enumerate(cases)]
    assert_rows_equal(
        result.select("doc_id", "licenses.license", "license_dice"), expected
    )


def test_detects_adjacent_and_repeated_licenses(spark):
    cases = {
        "\n".join(map(short_text, ("BSD-2-Clause", "BSD-3-Clause", "ISC"))): [
            "BSD-2-Clause",
            "BSD-3-Clause",
            "ISC",
        ],
        "Licensed under the MIT License.\nLicensed under the Apache License, Version 2.0.": [
            "Apache-2.0",
            "MIT",
        ],
        "Released under\nthe MIT License\n" * 500
        + short_text("MPL-2.0"): ["MIT", "MPL-2.0"],
    }
    result = scan_licenses(documents(spark, enumerate(cases))).select(
        "doc_id", "licenses.license"
    )
    assert [sorted(names) for _, names in to_sorted_tuples(result)] == list(
        cases.values()
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_scan_matches_brute_force_over_all_line_ranges(spark, threshold):
    rng = random.Random(1)
    words = [f"w{number}" for number in range(25)]
    templates = [
        LicenseTemplate(f"L{length}", " ".join(rng.choices(words, k=length)))
        for length in (3, 8, 15, 30)
    ]
    texts = []
    for _ in range(80):
        parts = [
            *(text for _, text in rng.choices(templates, k=3)),
            " ".join(rng.choices(words, k=20)),
        ]
        noisy_words = [
            word if rng.random() < 0.9 else "other"
            for word in " ".join(rng.sample(parts, 4)).split()
        ]
        lines = textwrap.wrap(" ".join(noisy_words), rng.choice([5, 12, 30]))
        texts.append(
            [line for line in lines for _ in range(rng.choice([1, 1, 1, 1, 3]))]
        )
    template_bigrams = [(name, bigrams(text)) for name, text in templates]
    doc_scores = [
        find_licenses_in_line_runs(lines, template_bigrams, threshold)
        for lines in texts
    ]
    result = scan_licenses(
        documents(spark, enumerate(map("\n".join, texts))), templates, threshold
    )
    expected = [
        (doc_id, list(scores), list(scores.values()))
        for doc_id, scores in enumerate(doc_scores)
    ]
    assert any(doc_scores)
    assert_rows_equal(
        result.select("doc_id", "licenses.license", "licenses.dice"), expected
    )


def test_published_texts_match_only_their_own_license(spark):
    texts = load_published_texts()
    filler = " ".join(generate_words(1, 400))
    assert {"BSL-1.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "LGPL-3.0"} <= texts.keys()
    cases = [*texts.items(), ("CC0-1.0", f"{filler}\n{texts['CC0-1.0']}{filler}")]
    # Synthetic case: the body of one Creative Commons license with the title of another.
    cases.append(
        ("CC-BY-NC-4.0", texts["CC-BY-SA-4.0"].replace("ShareAlike", "NonCommercial"))
    )
    result = scan_licenses(documents(spark, enumerate(text for _, text in cases)))
    assert_rows_equal(
        result.select("doc_id", "licenses.license"),
        [(doc_id, [name]) for doc_id, (name, _) in enumerate(cases)],
    )


def test_empty_template_list_returns_no_matches(spark):
    assert to_sorted_tuples(
        scan_licenses(documents(spark, [(1, MIT)]), []).drop("text")
    ) == [(1, [], None, None)]


def test_scan_plan_has_no_python_udf_shuffle_or_join(spark):
    result = scan_licenses(queries.read_table(spark, dataset("sf0.001"), "documents"))
    assert not re.search(
        "Python|Arrow|Exchange|Join",
        result._jdf.queryExecution().executedPlan().toString(),
    )
