"""Licence detection by the Dice coefficient of word bigrams, using only built-in column expressions.

A licence can appear anywhere in a document, with any line wrapping. Each text is therefore split into segments at line
and sentence boundaries, and a passage is any run of consecutive segments. A template with m bigrams can reach threshold
t only if the text contains at least m*t/(2-t) of them, and only in a passage of at most m*(2-t)/t bigrams. This bounds
the work per segment. Templates are embedded in the query plan, so the scan needs no shuffle or Python UDF.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passnet.llm.license_templates import LicenseTemplate, build_default_templates
from passnet.llm.tasks import sanitize_text

DICE_THRESHOLD = 0.8

# All templates are sent to every task. This limit is large enough for the full SPDX licence list.
MAX_TEMPLATE_BYTES = 8 << 20

# Copyright statements differ in every copy of a licence.
_COPYRIGHT_PATTERN = r"copyright *(?:\(c\)|©|\d)[^.\n]*"

# Runs of characters other than letters, digits and line feeds. Skips a single space before a word, which needs no change.
_SEPARATOR_PATTERN = r"(?! [\p{L}\p{N}])[^\p{L}\p{N}\n]+"

# Require trailing whitespace so that the dot in a version number does not end a sentence.
_SENTENCE_END_PATTERN = r"[.!?][ \t]"

_BIGRAM_PATTERN = r"([^ ]++ [^ ]++)"

# ``first`` and ``last`` are a passage's inclusive segment indices. Scores are negated so that its best match sorts first.
_MATCHES_SCHEMA = "ARRAY<STRUCT<first: INT, last: INT, minus_dice: DOUBLE, minus_shared: INT, license: STRING>>"

_LICENSES_SCHEMA = "ARRAY<STRUCT<license: STRING, dice: DOUBLE>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = DICE_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``licenses``, each with its best ``dice`` coefficient, and the top match as ``license`` and ``license_dice``.

    Matching ignores case, punctuation and copyright statements, and treats 'licence' as 'license'. Each passage keeps
    only its best template, ranked by highest coefficient, then most shared bigrams, then lowest identifier. Among
    overlapping passages, the one with the highest product of coefficient and shared bigrams is kept, so that part of one
    licence is not mistaken for another. Texts with no match, including null or empty ones, get an empty array and nulls.
    """
    if threshold <= 0:
        raise ValueError("the threshold must be positive")
    template_bigrams = _collect_template_bigrams(
        docs.sparkSession, build_default_templates() if templates is None else templates
    )

    def detect_licenses(normalised_text: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            matches = _drop_overlapping_matches(
                _evaluate_once(
                    _split_segments(normalised_text),
                    lambda segments: _find_matches(segments, candidates, threshold),
                )
            )
            return F.when(
                F.size(candidates) > 0, _best_match_per_license(matches)
            ).otherwise(_nested_literal([], _LICENSES_SCHEMA))

        return _evaluate_once(
            _find_candidate_templates(normalised_text, template_bigrams, threshold),
            match_candidates,
        )

    scanned_df = docs.withColumn(
        "licenses",
        _evaluate_once(_normalise_text(sanitize_text(text_col)), detect_licenses),
    )
    best_match = F.get("licenses", 0)
    return scanned_df.withColumns(
        {"license": best_match["license"], "license_dice": best_match["dice"]}
    )


def _collect_template_bigrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Collect each template's distinct bigrams, using the same Spark expressions as for documents."""
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"the templates exceed {MAX_TEMPLATE_BYTES} bytes; scan for them in several passes"
        )
    template_array = _nested_literal(
        [template._asdict() for template in templates],
        "ARRAY<STRUCT<license: STRING, text: STRING>>",
    )
    templates_df = spark.range(1, numPartitions=1).select(F.inline(template_array))
    bigrams_df = templates_df.select(
        "license",
        F.array_distinct(
            _extract_bigrams(_words(_normalise_text(F.col("text"))))
        ).alias("bigrams"),
    )
    return [row.asDict() for row in bigrams_df.collect()]


def _normalise_text(text: Column) -> Column:
    """Lowercase the text, remove copyright statements and replace 'licence' with 'license'."""
    return F.replace(
        F.regexp_replace(F.lower(text), _COPYRIGHT_PATTERN, ""),
        F.lit("licence"),
        F.lit("license"),
    )


def _words(text: Column) -> Column:
    """Replace each run of separators with a single space, preserving line breaks."""
    return F.regexp_replace(text, _SEPARATOR_PATTERN, " ")


def _split_segments(normalised_text: Column) -> Column:
    """Split at line and sentence boundaries into non-empty segments of space-separated words."""
    segments = F.split(
        _words(F.regexp_replace(normalised_text, _SENTENCE_END_PATTERN, "\n")), "\n"
    )
    return F.array_remove(F.transform(segments, lambda segment: F.trim(segment)), "")


def _extract_bigrams(passage: Column) -> Column:
    """Extract overlapping word bigrams. The lookahead captures two words, while each match consumes only one."""
    single_line = F.when(
        passage.contains("\n"), F.regexp_replace(passage, r" ?\n[ \n]*", " ")
    ).otherwise(passage)
    return F.regexp_extract_all(
        single_line, F.lit(rf"(?<![^ ])(?={_BIGRAM_PATTERN})[^ ]++ "), 1
    )


def _dice_coefficient(
    shared_count: Column, passage_size: Column, template: Column
) -> Column:
    return 2 * shared_count / F.greatest(passage_size + template["size"], F.lit(1))


def _find_candidate_templates(
    normalised_text: Column, template_bigrams: list[dict], threshold: float
) -> Column:
    """Return the templates that could match a passage, each with its full ``size`` and the bigrams found in the text."""
    sized_templates = [
        {**template, "size": len(template["bigrams"])} for template in template_bigrams
    ]
    template_array = _nested_literal(
        sized_templates,
        "ARRAY<STRUCT<license: STRING, size: INT, bigrams: ARRAY<STRING>>>",
    )
    # Use SQL because ``isin`` makes a JVM call per value. Bigrams need no escaping: they hold only letters, digits and a space.
    vocabulary = ", ".join(
        sorted(
            {
                f"'{bigram}'"
                for template in template_bigrams
                for bigram in template["bigrams"]
            }
        )
    )
    in_vocabulary = F.expr(f"bigram -> bigram IN ({vocabulary or 'NULL'})")

    def filter_templates(text_bigrams: Column) -> Column:
        def intersect_bigrams(template: Column) -> Column:
            return template.withField(
                "bigrams", F.array_intersect(text_bigrams, template["bigrams"])
            )

        def can_reach_threshold(bigrams: Column, template: Column) -> Column:
            return (
                _dice_coefficient(F.size(bigrams), F.size(bigrams), template)
                >= threshold
            )

        size_filtered = F.filter(
            template_array, lambda template: can_reach_threshold(text_bigrams, template)
        )
        return F.filter(
            F.transform(size_filtered, intersect_bigrams),
            lambda template: can_reach_threshold(template["bigrams"], template),
        )

    return _evaluate_once(
        F.array_distinct(
            F.call_function(
                "filter", _extract_bigrams(_words(normalised_text)), in_vocabulary
            )
        ),
        filter_templates,
    )


def _find_matches(segments: Column, candidates: Column, threshold: float) -> Column:
    """Match every passage whose last segment shares a bigram with a candidate, in a single pass over the segments.

    The pass maintains a lookback buffer (``trail``) of distinct bigrams, latest segment first, with each segment's index
    as a boundary marker after its bigrams. The bigrams before a marker are exactly those from that segment to the latest.
    """

    def process_segment(state: Column, index: Column) -> Column:
        segment = F.get(segments, index)
        boundary_bigram = F.concat(
            F.substring_index(F.get(segments, index - 1), " ", -1),
            F.lit(" "),
            F.substring_index(segment, " ", 1),
        )

        def update_state(new_entries: Column) -> Column:
            def with_matches(lookback: Column) -> Column:
                def append_matches(new_matches: Column) -> Column:
                    return F.when(
                        F.size(new_matches) > 0,
                        F.concat(state["found"], F.array(new_matches)),
                    )

                new_matches = _matches_ending_at(index, lookback, candidates, threshold)
                matches = F.coalesce(
                    F.when(
                        F.arrays_overlap(new_entries, state["wanted"]),
                        _evaluate_once(new_matches, append_matches),
                    ),
                    state["found"],
                )
                return build_state(state["wanted"], state["reach"], lookback, matches)

            return _evaluate_once(
                _extend_lookback(state["trail"], new_entries, state["reach"]),
                with_matches,
            )

        return _evaluate_once(
            F.concat(
                _extract_bigrams(segment),
                F.filter(F.array(index.cast("string"), boundary_bigram), F.isnotnull),
            ),
            update_state,
        )

    def build_state(
        candidate_bigrams: Column, max_length: Column, lookback: Column, matches: Column
    ) -> Column:
        return F.struct(
            candidate_bigrams.alias("wanted"),
            max_length.alias("reach"),
            lookback.alias("trail"),
            matches.alias("found"),
        )

    initial_state = build_state(
        F.array_distinct(F.flatten(candidates["bigrams"])),
        _max_lookback(F.array_max(candidates["size"]), threshold),
        _nested_literal([], "ARRAY<STRING>"),
        _nested_literal([], f"ARRAY<{_MATCHES_SCHEMA}>"),
    )
    return F.flatten(
        F.aggregate(
            F.transform(segments, lambda _, index: index),
            initial_state,
            process_segment,
        )["found"]
    )


def _max_lookback(template_size: Column, threshold: float) -> Column:
    """Return the buffer length that covers any passage able to match the template, allowing one marker per bigram."""
    return (2 * F.ceil(template_size * ((2 - threshold) / threshold)) + 1).cast("int")


def _is_boundary_marker(entry: Column) -> Column:
    return ~entry.contains(" ")


def _extend_lookback(
    lookback: Column, new_entries: Column, max_length: Column
) -> Column:
    """Prepend ``new_entries``, deduplicate and truncate. Drop any marker right after another, as it adds no bigrams."""

    def drop_redundant_markers(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: ~(
                _is_boundary_marker(entry)
                & (index > 0)
                & _is_boundary_marker(F.get(entries, index - 1))
            ),
        )

    return F.slice(
        _evaluate_once(F.array_union(new_entries, lookback), drop_redundant_markers),
        1,
        max_length,
    )


def _count_bigrams_before_markers(lookback: Column) -> Column:
    """Return the number of bigrams before each boundary marker."""
    marker_positions = F.filter(
        F.transform(
            lookback,
            lambda entry, position: F.when(_is_boundary_marker(entry), position),
        ),
        F.isnotnull,
    )
    return F.transform(
        marker_positions, lambda position, marker_index: position - marker_index
    )


def _matches_ending_at(
    last_index: Column, lookback: Column, candidates: Column, threshold: float
) -> Column:
    """Return the best match, if any, for each passage in the lookback buffer."""

    def match_passages(passages: Column) -> Column:
        def match_template(template: Column) -> Column:
            def score_passage(unmatched_count: Column, index: Column) -> Column:
                passage_size = F.get(passages["sizes"], index)
                score = _dice_coefficient(
                    passage_size - unmatched_count, passage_size, template
                )
                first_index = F.get(passages["marks"], index).cast("int")
                return F.when(
                    score >= threshold,
                    F.struct(
                        first_index,
                        last_index,
                        -score,
                        unmatched_count - passage_size,
                        template["license"],
                    ),
                )

            unmatched_entries = F.array_except(
                F.slice(lookback, 1, _max_lookback(template["size"], threshold)),
                template["bigrams"],
            )
            return F.filter(
                F.transform(
                    _count_bigrams_before_markers(unmatched_entries), score_passage
                ),
                F.isnotnull,
            )

        return F.sort_array(
            F.flatten(F.transform(candidates, match_template)).cast(_MATCHES_SCHEMA)
        )

    def keep_best_per_passage(matches: Column) -> Column:
        return F.filter(
            matches,
            lambda match, index: ~match["first"].eqNullSafe(
                F.get(matches, index - 1)["first"]
            ),
        )

    passages = F.struct(
        F.filter(lookback, _is_boundary_marker).alias("marks"),
        _count_bigrams_before_markers(lookback).alias("sizes"),
    )
    return _evaluate_once(
        _evaluate_once(passages, match_passages), keep_best_per_passage
    )


def _drop_overlapping_matches(matches: Column) -> Column:
    """Greedily select non-overlapping matches by highest weight (Dice times shared bigrams), then shortest passage."""

    def with_sort_key(match: Column) -> Column:
        weight = match["minus_dice"] * match["minus_shared"]
        return F.struct(-weight, match["last"] - match["first"], match.alias("match"))

    def add_if_disjoint(selected: Column, match: Column) -> Column:
        has_overlap = F.exists(
            selected,
            lambda other: (other["first"] <= match["last"])
            & (match["first"] <= other["last"]),
        )
        return F.when(has_overlap, selected).otherwise(
            F.concat(F.array(match), selected)
        )

    return F.aggregate(
        F.sort_array(F.transform(matches, with_sort_key))["match"],
        _nested_literal([], _MATCHES_SCHEMA),
        add_if_disjoint,
    )


def _best_match_per_license(matches: Column) -> Column:
    def to_sort_key(match: Column) -> Column:
        return F.struct(
            *(
                match[name].alias(name)
                for name in ("minus_dice", "minus_shared", "license")
            )
        )

    return _evaluate_once(
        F.sort_array(F.transform(matches, to_sort_key)), _first_match_per_license
    )


def _first_match_per_license(matches: Column) -> Column:
    first_matches = F.filter(
        matches,
        lambda match, index: F.array_position(matches["license"], match["license"])
        > index,
    )
    return F.transform(
        first_matches, lambda match: F.struct(match["license"], -match["minus_dice"])
    ).cast(_LICENSES_SCHEMA)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. In higher-order functions, Spark re-evaluates every reference."""
    return F.get(F.transform(F.array(value), func), 0)


def _nested_literal(value: list, ddl: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses only once."""
    return F.from_json(F.lit(json.dumps(value)), ddl)
