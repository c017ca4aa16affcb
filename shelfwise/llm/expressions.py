"""Column expressions for texts and spans, using only built-in Spark functions.

A span is a struct with ``start`` as its first field and an exclusive ``end``, both zero-based code point offsets.
All expressions are subquadratic in the number of spans, so they scale to texts with many spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 1024


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert null to an empty string and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside lambdas, Spark would re-evaluate every reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine``, in O(log n) doubling steps."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return let(
        values,
        lambda v: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(v) + 1).cast("int")), v, scan_step
        ),
    )


def merge_spans(spans: Column, *extra_end_fields: str) -> Column:
    """Merge overlapping spans, which must be sorted by start. Each group keeps its first span with the maximum ends."""

    def merge(ordered: Column, max_ends: Column) -> Column:
        starts = F.transform(
            ordered,
            lambda span, i: F.when(
                (i == 0) | (span.start >= F.get(max_ends.end, i - 1)), i
            ),
        )

        def merge_group(first_idx: Column, next_group_idx: Column) -> Column:
            span = ordered[first_idx]
            last_idx = F.coalesce(next_group_idx, F.size(ordered)) - 1
            for name in ("end", *extra_end_fields):
                span = span.withField(name, max_ends[name][last_idx])
            return span

        return let(
            F.array_compact(starts),
            lambda xs: F.transform(xs, lambda x, i: merge_group(x, F.get(xs, i + 1))),
        )

    def running_max_ends(ordered: Column) -> Column:
        return F.struct(
            *(
                prefix_scan(ordered[name], F.greatest).alias(name)
                for name in ("end", *extra_end_fields)
            )
        )

    return let(
        spans,
        lambda ordered: let(
            running_max_ends(ordered), lambda max_ends: merge(ordered, max_ends)
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span)``. ``spans`` must be sorted and disjoint."""

    def rebuild(span_array: Column, chunks: Column) -> Column:
        # Slice from chunks: a substring of the full text would rescan it from the start for every span.
        def slice_text(start: Column, end: Column) -> Column:
            start, length = start.cast("int"), (end - start).cast("int")
            window = F.slice(
                chunks,
                (start / _CHUNK_SIZE).cast("int") + 1,
                (length / _CHUNK_SIZE).cast("int") + 2,
            )
            return F.substring(
                F.array_join(window, ""), start % _CHUNK_SIZE + 1, length
            )

        def splice(span: Column, i: Column) -> Column:
            stop = F.coalesce(
                F.get(span_array, i + 1).start, F.size(chunks) * _CHUNK_SIZE
            )
            return F.concat(replacement(span), slice_text(span.end, stop))

        return F.concat(
            slice_text(F.lit(0), span_array[0].start),
            F.array_join(F.transform(span_array, splice), ""),
        )

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
    return let(
        spans,
        lambda s: F.when(F.size(s) > 0, let(chunks, lambda c: rebuild(s, c))).otherwise(
            text
        ),
    )
