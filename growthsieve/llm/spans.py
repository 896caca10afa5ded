"""Find and replace text spans using only column expressions.

Spark can extract all matches of a pattern but not their offsets. Splitting on the same pattern gives the gaps
between matches, and prefix sums of the lengths give the offsets. Each document's spans stay in an array column,
so there is no shuffle, and no step is quadratic in the text length or the number of spans.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    array_prepend,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

CONTEXT_CHARS = 40


class SpanGenerator(NamedTuple):
    """Generates candidate spans of a ``kind`` from ``pattern``. ``trigger`` is a cheap regex that prefilters texts."""

    kind: str
    trigger: str
    pattern: str


def find_spans(text: Column, generators: Sequence[SpanGenerator]) -> Column:
    """Return each generator's leftmost non-overlapping matches in a non-null text.

    Each match has a ``span`` (``kind``; ``start`` and exclusive ``end`` in code points; ``byte_start`` and ``byte_end``
    in UTF-8), its ``value``, and the context ``before`` and ``after`` it. ``before`` can include the generator's two
    previous matches, so that one context cue can apply to a list of values; ``after`` stops at its next match.
    """

    def extract_matches(generator: SpanGenerator) -> Column:
        def with_gaps(values: Column) -> Column:
            kind = lit(generator.kind).alias("kind")
            gaps = split(text, generator.pattern).alias("gaps")
            return when(size(values) > 0, struct(kind, values.alias("values"), gaps))

        return bind_once(regexp_extract_all(text, lit(generator.pattern), 0), with_gaps)

    matches_by_trigger = [
        when(
            text.rlike(trigger),
            F.array(
                *[extract_matches(gen) for gen in generators if gen.trigger == trigger]
            ),
        )
        for trigger in dict.fromkeys(generator.trigger for generator in generators)
    ]
    return flatten(
        transform(
            array_compact(flatten(array_compact(F.array(*matches_by_trigger)))),
            _locate_matches,
        )
    )


def drop_nested_spans(
    spans: Column, kinds: Sequence[str], protected: Sequence[str]
) -> Column:
    """Drop spans contained in another span, unless their kind is ``protected``, and sort by start and then kind.

    For spans with identical boundaries, the kind listed first in ``kinds`` takes precedence.
    """

    def kind_rank(span: Column) -> Column:
        return array_position(lit(list(kinds)), span["kind"])

    def drop_nested(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span["kind"].isin(*protected)
            | (span["byte_end"] > max_ends[i]),
        )

    filtered_spans = _sweep_spans(
        _sort_by(spans, lambda span: [span["start"], -span["end"], kind_rank(span)]),
        drop_nested,
    )
    return _sort_by(filtered_spans, lambda span: [span["start"], kind_rank(span)])


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Spans must be sorted by start, and overlapping spans share one marker."""

    def splice(text_bytes: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def gap_and_marker(span: Column, i: Column) -> Column:
            gap = substr(
                text_bytes, max_ends[i] + 1, span["byte_start"] - max_ends[i]
            ).cast("string")
            marker = format_string("[%s]", upper(span["kind"]))
            return when(span["byte_start"] >= max_ends[i], concat(gap, marker))

        suffix = substr(text_bytes, element_at(max_ends, -1) + 1).cast("string")
        return concat_ws("", transform(sorted_spans, gap_and_marker), suffix)

    # Slice as binary: seeking to a byte offset is O(1), whereas slicing a string scans from the start.
    return bind_once(
        text.cast("binary"),
        lambda text_bytes: _sweep_spans(spans, lambda *args: splice(text_bytes, *args)),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by doubling the stride on each pass (Hillis-Steele), in ``O(n log n)``."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(size(array) + 1)))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return bind_once(values, scan)


def _sweep_spans(
    sorted_spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return ``func(spans, max_ends)``, where ``max_ends[i]`` is the maximum ``byte_end`` of the first ``i`` spans."""

    def running_max_end(spans: Column) -> Column:
        return prefix_scan(array_prepend(spans["byte_end"], 0), greatest)

    return bind_once(
        sorted_spans,
        lambda spans: bind_once(
            running_max_end(spans), lambda max_ends: func(spans, max_ends)
        ),
    )


def _sort_by(values: Column, key: Callable[[Column], list[Column]]) -> Column:
    return sort_array(
        transform(values, lambda value: struct(*key(value), value.alias("value")))
    )["value"]


def _locate_matches(found: Column) -> Column:
    values, gaps = found["values"], found["gaps"]

    def segment_lengths(value: Column, i: Column) -> Column:
        return F.array(
            *[
                length_fn(gaps[i]) + length_fn(value)
                for length_fn in (length, octet_length)
            ]
        )

    def build_match(end: Column, i: Column) -> Column:
        span = struct(
            found["kind"].alias("kind"),
            (end[0] - length(values[i])).alias("start"),
            end[0].alias("end"),
            (end[1] - octet_length(values[i])).alias("byte_start"),
            end[1].alias("byte_end"),
        )
        context_len = lit(CONTEXT_CHARS)
        preceding = [get(parts, i - lag) for lag in (2, 1) for parts in (gaps, values)]
        before = F.right(
            concat_ws(
                "", *[F.right(part, context_len) for part in (*preceding, gaps[i])]
            ),
            context_len,
        )
        after = F.left(gaps[i + 1], context_len)
        return struct(
            span.alias("span"),
            values[i].alias("value"),
            before.alias("before"),
            after.alias("after"),
        )

    end_offsets = prefix_scan(
        transform(values, segment_lengths),
        lambda left, right: F.array(left[0] + right[0], left[1] + right[1]),
    )
    return transform(end_offsets, build_match)
