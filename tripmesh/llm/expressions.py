"""Column expressions over texts and arrays whose cost stays in proportion to the length of a text."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are separated by ASCII white space alone, just as bytes.split() separates them.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_SCAN_CHUNK = 256
_CHUNK_CHARACTERS = 128


def words(text: Column) -> Column:
    """The words of a text, unchanged and in order."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    """The text with A to Z, and no other letter, in lower case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Used directly in an array function, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_substrings(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Give ``body`` a function ``between(start, end)`` for any number of substrings, in code points from 0.

    ``substring`` walks from the beginning of the text each time. Here it walks within a short chunk.
    """

    def with_chunks(chunks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first, last = (
                (place / _CHUNK_CHARACTERS).cast("int")
                for place in (start, F.greatest(start, end))
            )
            around = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return F.substring(around, start % _CHUNK_CHARACTERS + 1, end - start)

        return body(between)

    return bind_once(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}"), 0),
        with_chunks,
    )


def covered_length(spans: Column) -> Column:
    """The total length of disjoint spans, each with a ``start`` and an exclusive ``end``."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda so_far, span: so_far + span["end"] - span["start"],
    )


def gaps_between(
    spans: Column, length: Column, cut: Callable[[Column, Column], Column]
) -> Column:
    """``cut(position from 1, length)`` for each stretch before, between and after ordered, disjoint spans."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(length))
    return F.zip_with(starts, ends, lambda start, end: cut(start + 1, end - start))


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum or maximum of an array of non-negative integers, each element included.

    Appending copies the array so far, so this scans short chunks first and then the chunks' results.
    """

    def scan(values: Column) -> Column:
        def extend(so_far: Column, value: Column) -> Column:
            return F.concat(so_far, F.array(combine(F.element_at(so_far, -1), value)))

        return F.aggregate(values, F.array(F.lit(0)), extend)

    def scanned_chunks(values: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SCAN_CHUNK))
        return F.transform(
            firsts, lambda first: scan(F.slice(values, first, _SCAN_CHUNK))
        )

    def continued(chunk: Column, carry: Column) -> Column:
        return F.transform(
            F.slice(chunk, 2, _SCAN_CHUNK), lambda value: combine(carry, value)
        )

    def joined(chunks: Column) -> Column:
        carries = scan(F.transform(chunks, lambda chunk: F.element_at(chunk, -1)))
        return F.flatten(
            F.zip_with(chunks, F.slice(carries, 1, F.size(chunks)), continued)
        )

    return bind_once(bind_once(numbers, scanned_chunks), joined)
