"""Column expressions that find, sort and redact text spans, evaluated per row and entirely in the JVM.

A span is a struct with ``kind``, ``start`` and ``end``, using zero-based code point offsets and an exclusive end.
Every expression runs in ``O(n log n)`` time for a text with ``n`` spans.
"""

import codecs
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zeroifnull,
)

# Number of context characters captured on each side of a match.
CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Inside a higher-order function, Spark would otherwise re-evaluate it for every reference and array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over non-negative integers, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def find_matches(
    text: Column, patterns: Sequence[str], conditions: Sequence[Column] | None = None
) -> Column:
    """Find the leftmost non-overlapping matches of each pattern, or only of those enabled by ``conditions``.

    Each match has its ``pattern`` index, ``start``, ``end`` and ``value``, plus the context ``before`` and
    ``after`` it, truncated at adjacent matches of the same pattern. Patterns must not match the empty string.
    Null text has no matches.
    """
    results = []
    for index, pattern in enumerate(patterns):
        values = regexp_extract_all(text, lit(pattern), 0)
        values = values if conditions is None else when(conditions[index], values)
        results.append(
            struct(
                lit(index).alias("number"),
                lit(pattern).alias("pattern"),
                values.alias("values"),
            )
        )

    def locate_matches(result: Column) -> Column:
        return let(
            split(text, result["pattern"]), lambda gaps: build_matches(gaps, result)
        )

    def build_matches(gaps: Column, result: Column) -> Column:
        values = result["values"]
        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, operator.add),
            lambda end, i: struct(
                result["number"].alias("pattern"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    matched = F.filter(array(*results), lambda result: size(result["values"]) > 0)
    return flatten(transform(matched, locate_matches))


def select_by_index(index: Column, options: Sequence[Column]) -> Column:
    """Return the option at ``index`` without evaluating the others."""
    case_expr = when(index == 0, options[0])
    for i, option in enumerate(options[1:], 1):
        case_expr = case_expr.when(index == i, option)
    return case_expr


def resolve_nested_spans(spans: Column) -> Column:
    """Drop spans nested inside another span, except for base spans.

    Input spans need a ``rank`` for their kind and a ``base`` flag. The result is sorted by start, then rank,
    and has the fields ``kind``, ``start``, ``end`` and ``base``.
    """

    def sort_spans(
        span_array: Column, key: Callable[[Column], Sequence[Column]]
    ) -> Column:
        keyed = transform(
            span_array,
            lambda span: struct(array(*key(span)).alias("key"), span.alias("span")),
        )
        return sort_array(keyed)["span"]

    def drop_nested(span_array: Column, max_ends: Column) -> Column:
        return F.filter(
            span_array,
            lambda span, i: span["base"]
            | (i == 0)
            | (span["end"] > get(max_ends, i - 1)),
        )

    widest_first = sort_spans(
        spans,
        lambda span: (
            span["start"],
            -span["end"],
            (~span["base"]).cast("int"),
            span["rank"],
        ),
    )
    resolved = let(
        widest_first,
        lambda arr: let(
            prefix_scan(arr["end"], greatest),
            lambda max_ends: drop_nested(arr, max_ends),
        ),
    )
    return transform(
        sort_spans(resolved, lambda span: (span["start"], span["rank"], span["end"])),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "base"))
        ),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a ``[KIND]`` placeholder.

    Spans must be sorted by start. Overlapping spans share the first span's placeholder.
    """

    def replace_spans(span_array: Column, utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so seeking is O(1). Prepend a BOM so decoding doesn't strip one from the text.
            code_points = substr(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), code_points), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(
                slice_text(prev_end, span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            return when(span["start"] >= prev_end, segment)

        suffix = slice_text(element_at(max_ends, -1), shiftright(length(utf32), 2))
        return concat(array_join(transform(span_array, render_segment), ""), suffix)

    def redact_text(arr: Column) -> Column:
        encoded = encode(make_valid_utf8(text), "UTF-32")
        return let(
            encoded,
            lambda utf32: let(
                prefix_scan(arr["end"], greatest),
                lambda max_ends: replace_spans(arr, utf32, max_ends),
            ),
        )

    return let(spans, lambda arr: when(size(arr) > 0, redact_text(arr)).otherwise(text))


def as_text(span: Column) -> Column:
    return concat_ws(":", span["kind"], span["start"], span["end"])


def summary(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return report columns: base span counts per kind, their ``base_sha256`` digest, and all ``spans`` as text."""

    def format_spans(span_array: Column) -> Column:
        return array_join(transform(span_array, as_text), ",")

    def count_base_spans(kind: str) -> Column:
        base_spans = F.filter(spans, lambda span: span["base"] & (span["kind"] == kind))
        return size(base_spans).cast("long").alias(f"n_{kind}")

    digest = sha2(format_spans(F.filter(spans, lambda span: span["base"])), 256)
    return [
        *map(count_base_spans, kinds),
        digest.alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
