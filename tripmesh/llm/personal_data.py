"""PII detection (email addresses, IP addresses, card numbers and phone numbers) and text span replacement.

A span is a struct with a ``start`` and an exclusive ``end``, both zero-based code point offsets.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmesh.llm.expressions import bind_once, prefix_scan, with_substrings


class Detector(NamedTuple):
    """A rule that detects the leftmost, non-overlapping matches of ``pattern`` that pass the ``valid`` check.

    ``clue`` is a prefilter regex that every valid match must contain.
    """

    kind: str
    clue: str
    pattern: str
    valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.length(_extract_digits(value)).between(14, 19) & passes_luhn


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


# The possessive quantifiers and lookbehinds do not affect what matches. They prevent quadratic backtracking and
# stack overflows on very long words or numbers.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    Detector(
        "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address
    ),
    Detector("card", r"[0-9](?:[ -]?[0-9]){13}", r"[0-9](?:[ -]?[0-9])++", _is_card),
    Detector("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)


def find_personal_data(text: Column) -> Column:
    """Return all PII findings as spans with a ``kind`` and ``value``, sorted by start and then by detector order."""

    def run_detector(order: int, detector: Detector) -> Column:
        valid_matches = F.filter(
            find_matches(text, detector.pattern),
            lambda match: detector.valid(match["value"]),
        )
        spans = F.transform(
            valid_matches, lambda match: to_finding(match, order, F.lit(detector.kind))
        )
        return F.when(text.rlike(detector.clue), spans).otherwise(F.array())

    findings = F.sort_array(
        F.concat(
            *(run_detector(order, detector) for order, detector in enumerate(DETECTORS))
        )
    )
    return F.when(text.rlike("[@0-9]"), findings).otherwise(F.array())


def to_finding(match: Column, order: int, kind: Column) -> Column:
    """Convert a match to a finding struct that sorts by ``start`` and then by ``order``."""
    start, end, value = (match[name].alias(name) for name in ("start", "end", "value"))
    return F.struct(start, F.lit(order).alias("order"), end, kind.alias("kind"), value)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the span and ``value`` of every match. Offsets are the cumulative lengths of the matches and gaps."""

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda a, b: a + b,
        )
        return F.zip_with(values, ends, to_span)

    def to_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span, length)``. Spans must be sorted by start.

    When spans overlap, ``length`` excludes the part covered by earlier spans, and fully covered spans are skipped.
    """

    def rebuild_text(
        substring: Callable[[Column, Column], Column], max_ends: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            length = span["end"] - F.greatest(span["start"], max_ends[index])
            return F.when(
                length > 0,
                F.concat(
                    substring(max_ends[index], span["start"]), replacement(span, length)
                ),
            )

        suffix = substring(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_max_ends = F.concat(
        F.array(F.lit(0)), prefix_scan(spans["end"], lambda a, b: F.greatest(a, b))
    )
    return with_substrings(
        text,
        lambda substring: bind_once(
            running_max_ends, lambda max_ends: rebuild_text(substring, max_ends)
        ),
    )
