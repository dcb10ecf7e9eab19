"""Finding and rewriting stretches of a text with built-in functions only.

A span has a ``start`` and an exclusive ``end``, counted in code points from 0.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    repeat,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Appending to an array copies it, so running totals are built in chunks of this many values.
_CHUNK_SIZE = 64
_UTF32_MARK = b"\x00\x00\xfe\xff"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, evaluating ``value`` once per row even if ``use`` loops over an array."""
    return transform(array(value), lambda bound: use(bound))[0]


def find_spans(
    text: Column,
    pattern: str,
    accept: Callable[[Column], Column] | None = None,
    hint: str = "",
) -> Column:
    """The leftmost non-overlapping matches of a Java ``pattern``, as (start, end, value).

    A match that fails ``accept`` is dropped, and its characters are not searched again. Texts
    without the ``hint``, which every match must contain, are passed over. The pattern must not
    match an empty string.
    """

    def span(value: Column, end: Column) -> Column:
        wanted = value.isNotNull() & accept(value) if accept else value.isNotNull()
        start = end - length(value)
        return when(
            wanted, struct(start.alias("start"), end.alias("end"), value.alias("value"))
        )

    def locate(values: Column) -> Column:
        strides = zip_with(
            split(text, pattern),
            values,
            lambda gap, value: length(concat_ws("", gap, value)),
        )
        spans = zip_with(values, bind(strides, _running_totals), span)
        return when(size(values) > 0, array_compact(spans))

    found = bind(regexp_extract_all(text, lit(pattern), 0), locate)
    return coalesce(when(text.contains(hint), found), array())


def _running_totals(values: Column) -> Column:
    def totals(chunk: Column) -> Column:
        return aggregate(
            chunk,
            array().cast("array<int>"),
            lambda sums, value: concat(
                sums, array(value + _previous_or_zero(sums, size(sums)))
            ),
        )

    def chunk_totals(first: Column) -> Column:
        places = sequence(first, least(first + _CHUNK_SIZE, size(values)) - 1)
        return totals(transform(places, lambda place: values[place]))

    def carry(chunks: Column) -> Column:
        closings = totals(transform(chunks, lambda chunk: element_at(chunk, -1)))
        return zip_with(
            chunks,
            closings,
            lambda chunk, closing: transform(
                chunk, lambda total: total + closing - element_at(chunk, -1)
            ),
        )

    firsts = sequence(lit(0), size(values) - 1, lit(_CHUNK_SIZE))
    return flatten(bind(transform(firsts, chunk_totals), carry))


def _previous_or_zero(values: Column, place: Column) -> Column:
    return coalesce(get(values, place - 1), lit(0))


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the place of their ``kind`` in ``kinds``."""

    def keyed(span: Column) -> Column:
        rank = array_position(lit(list(kinds)), span["kind"])
        return struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    return sort_array(transform(spans, keyed))["span"]


def format_spans(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans that are sorted by start. Those that overlap go as one, named by the first."""
    return _rewrite_spans(
        text, spans, lambda span, is_first, _: when(is_first, replacement(span))
    )


def blank_spans(text: Column, spans: Column) -> Column:
    """Overwrite spans that are sorted by start with spaces, so that all else keeps its place."""
    return _rewrite_spans(
        text, spans, lambda _span, _is_first, width: repeat(lit(" "), width)
    )


def _rewrite_spans(
    text: Column, spans: Column, fill: Callable[[Column, Column, Column], Column]
) -> Column:
    def splice(wide: Column, ends: Column) -> Column:
        # At four bytes a character, a cut needs no walk from the start of the text.
        def cut(start: Column, end: Column) -> Column:
            piece = substring(wide, start * 4 + 1, greatest(end - start, lit(0)) * 4)
            return decode(concat(lit(_UTF32_MARK), piece), "UTF-32")

        def through(span: Column, place: Column) -> Column:
            done = _previous_or_zero(ends, place)
            start = span["start"]
            filled = fill(span, start >= done, ends[place] - greatest(start, done))
            return concat_ws("", cut(done, start), filled)

        tail = cut(element_at(ends, -1), length(text))
        return concat(array_join(transform(spans, through), ""), tail)

    rewritten = bind(
        encode(text, "UTF-32"),
        lambda wide: bind(sort_array(spans["end"]), lambda ends: splice(wide, ends)),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)
