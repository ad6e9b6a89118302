"""Column expressions to detect and mask PII: email and IP addresses, card and phone numbers.

A *span* has a ``kind``, a ``start`` and an exclusive ``end`` in code points, the matched ``value``,
and the ``mask`` that replaces it. Spans are never compared pairwise, so the cost per identifier
stays roughly constant even in texts that contain many of them, such as address lists.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.columns import evaluate_once, prefix_scan, substrings

_SPANS_TYPE = (
    "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, value: STRING, mask: STRING>>"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda a, b: a + b
    )
    return F.when(F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


class _IdentifierKind(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]
    may_occur: Callable[[Column], Column]


# The patterns use possessive quantifiers and only match at the start of a run of their characters
# or at the end of the previous match. This does not change the matches, but keeps matching time
# linear and avoids stack overflows on long runs.
IDENTIFIER_KINDS = {
    "email": _IdentifierKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        lambda text: text.contains("@"),
    ),
    "ip": _IdentifierKind(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip, lambda text: text.rlike("[0-9]")
    ),
    "card": _IdentifierKind(
        r"[0-9](?:[ -]?[0-9])++", _is_card, lambda text: text.rlike("[0-9]")
    ),
    "phone": _IdentifierKind(
        r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, lambda text: text.contains("+")
    ),
}


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(_SPANS_TYPE)


def find_identifier_spans(text: Column) -> Column:
    """Return the identifier spans in a text, ordered by kind as in ``IDENTIFIER_KINDS``, then by start.

    Each kind uses its leftmost non-overlapping matches. Matches that fail validation are dropped
    and not searched for shorter matches. Spans of different kinds may overlap. A null text has no
    spans.
    """

    def find_spans_of_kind(name: str, kind: _IdentifierKind) -> Column:
        mask = f"[{name.upper()}]"
        spans = find_spans(
            text, name, kind.pattern, lambda v: F.when(kind.is_valid(v), mask)
        )
        return F.when(kind.may_occur(text), spans).otherwise(empty_spans())

    return F.concat(
        *(find_spans_of_kind(name, kind) for name, kind in IDENTIFIER_KINDS.items())
    )


def identity(span: Column) -> Column:
    """Hash a span's kind and normalized value, so that formatting variants get the same hash."""
    is_number = span["kind"].isin("card", "phone")
    normalized = F.when(is_number, _extract_digits(span["value"])).otherwise(
        F.lower(span["value"])
    )
    return F.xxhash64(span["kind"], normalized)


def find_spans(
    text: Column, kind: str, pattern: str, mask_fn: Callable[[Column], Column]
) -> Column:
    """Return a span for each match of ``pattern`` for which ``mask_fn`` returns a non-null mask.

    ``text`` must not be null.
    """

    def segment_length(gap: Column, value: Column) -> Column:
        return F.length(gap) + F.length(value)

    def to_span(value: Column, end: Column) -> Column:
        return F.struct(F.lit(kind), end - F.length(value), end, value, mask_fn(value))

    def build_spans(matches: Column) -> Column:
        ends = prefix_scan(
            F.zip_with(F.split(text, pattern), matches, segment_length),
            lambda a, b: a + b,
        )
        spans = F.zip_with(matches, ends, to_span).cast(_SPANS_TYPE)
        has_valid_match = F.exists(matches, lambda value: mask_fn(value).isNotNull())
        return F.when(has_valid_match, spans).otherwise(empty_spans())

    spans = evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)
    return F.filter(spans, lambda span: span["mask"].isNotNull())


def drop_overlapping_spans(spans: Column, other_spans: Column) -> Column:
    """Return the spans that do not overlap any of ``other_spans``, sorted by end offset."""

    def make_event(position: Column, end: Column, span: Column) -> Column:
        return F.struct(position.alias("at"), end.alias("reach"), span.alias("span"))

    def keep_if_disjoint(span: Column, max_end: Column) -> Column:
        return F.when(max_end <= span["start"], span)

    def sweep(events: Column) -> Column:
        return F.zip_with(
            events["span"], prefix_scan(events["reach"], F.greatest), keep_if_disjoint
        )

    # Sweep line: keep a span if all other spans that start before its end finish at or before its start.
    end_events = F.transform(
        spans, lambda span: make_event(span["end"], F.lit(0), span)
    )
    start_events = F.transform(
        other_spans, lambda other: make_event(other["start"], other["end"], other)
    )
    return F.array_compact(
        evaluate_once(F.sort_array(F.concat(end_events, start_events)), sweep)
    )


def apply_masks(text: Column, spans: Column) -> Column:
    """Replace each span in a text with its mask. Overlapping spans are merged and use the first mask."""

    def to_sort_key(span: Column) -> Column:
        return F.struct(span["start"], -span["end"], span.alias("span"))

    def gap_before(span: Column, max_end: Column) -> Column:
        gap_end = F.coalesce(span["start"], F.length(text))
        gap = F.struct(
            max_end.alias("start"), gap_end.alias("end"), span["mask"].alias("mask")
        )
        return F.when(max_end <= gap_end, gap)

    def find_gaps(sorted_spans: Column) -> Column:
        # max_ends has one more element than sorted_spans, which yields the text after the last span.
        max_ends = F.concat(
            F.array(F.lit(0)), prefix_scan(sorted_spans["end"], F.greatest)
        )
        return F.array_compact(F.zip_with(sorted_spans, max_ends, gap_before))

    def build_masked_text(gaps: Column) -> Column:
        segments = F.zip_with(
            substrings(text, gaps), gaps["mask"], lambda a, b: F.array(a, b)
        )
        return F.array_join(F.flatten(segments), "")

    sorted_spans = F.sort_array(F.transform(spans, to_sort_key))["span"]
    return F.when(
        F.size(spans) > 0,
        evaluate_once(evaluate_once(sorted_spans, find_gaps), build_masked_text),
    ).otherwise(text)
