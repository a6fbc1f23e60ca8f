"""Column expressions for detecting identifiers by pattern and replacing spans of text.

Offsets are in code points, and a span's ``end`` is exclusive.
"""

from collections.abc import Callable, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.llm.arrays import let, prefix_scan, array_sum

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,value:string>>"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"


class IdentifierType(NamedTuple):
    """An identifier type, detected as the valid leftmost non-overlapping matches of ``pattern``.

    ``hint`` is a cheaper prefilter pattern; texts that do not match it are skipped. ``identity``
    normalises every format of an identifier to the same canonical value.
    """

    name: str
    pattern: str
    hint: str = ""
    is_valid: Callable[[Column], Column] = F.isnotnull
    identity: Callable[[Column], Column] = F.lower


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def _is_card_number(value: Column) -> Column:
    """Check that ``value`` has 16 to 19 digits and a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    return F.size(reversed_digits).between(16, 19) & (
        array_sum(F.transform(reversed_digits, apply_luhn_weight)) % 10 == 0
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# runtime and stack overflows on long runs of letters or digits.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    IdentifierType(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ipv4_address
    ),
    IdentifierType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        r"[0-9][\x20-]?[0-9]",
        _is_card_number,
        _extract_digits,
    ),
    IdentifierType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        _is_phone_number,
        _extract_digits,
    ),
)


def find_spans(
    text: Column, identifier_types: Sequence[IdentifierType] = IDENTIFIER_TYPES
) -> Column:
    """Return spans (``kind``, ``start``, ``end``, canonical ``value``), ordered by type and start."""
    return F.concat(
        *[_find_spans_of_type(text, id_type) for id_type in identifier_types]
    )


def _find_spans_of_type(text: Column, id_type: IdentifierType) -> Column:
    def build_span(match: Column, end: Column) -> Column:
        fields = (
            F.lit(id_type.name),
            end - F.length(match),
            end,
            id_type.identity(match),
        )
        return F.when(match.isNotNull() & id_type.is_valid(match), F.struct(*fields))

    def locate_matches(matches: Column) -> Column:
        gaps = F.split(text, id_type.pattern)
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.array_compact(
            F.zip_with(matches, prefix_scan(offset_deltas, add), build_span)
        ).cast(SPANS_TYPE)

    spans = let(F.regexp_extract_all(text, F.lit(id_type.pattern), 0), locate_matches)
    return F.when(text.rlike(id_type.hint), spans).otherwise(F.array().cast(SPANS_TYPE))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text``, trimming any overlap with earlier spans.

    ``replacement`` receives the trimmed span and returns its new text.
    """

    def splice(utf32_bytes: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            start = F.greatest(span["start"], prev_end)
            new_text = replacement(span.withField("start", start))
            return F.when(
                start < span["end"], F.concat(slice_text(prev_end, start), new_text)
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(sorted_spans, build_segment), suffix)

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        # Use fixed-width UTF-32: in UTF-8, every slice would count code points from the start.
        utf32_bytes = F.encode(F.make_valid_utf8(text), "UTF-32")
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return let(
            utf32_bytes,
            lambda utf32_bytes: let(
                max_ends, lambda max_ends: splice(utf32_bytes, sorted_spans, max_ends)
            ),
        )

    def compare_spans(left: Column, right: Column) -> Column:
        start_diff = left["start"] - right["start"]
        return F.when(start_diff != 0, start_diff).otherwise(right["end"] - left["end"])

    return let(
        F.array_sort(spans, compare_spans),
        lambda sorted_spans: F.when(
            F.size(sorted_spans) > 0, replace_sorted_spans(sorted_spans)
        ).otherwise(text),
    )
