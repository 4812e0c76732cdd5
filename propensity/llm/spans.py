"""Spans of regular-expression matches as native column expressions.

A span is ``struct<kind int, start int, end int, match string>`` in code
points, end exclusive.  ``kind`` is the index of its rule in the caller's list,
so sorting spans orders them by start and then by rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,kind:int,end:int,match:string>>"


def no_spans() -> Column:
    return F.array().cast(SPAN_TYPE)


def regex_spans(text: Column, pattern: str, kind: int) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` (Java syntax, no empty match).

    ``split`` returns the text between the matches, so running lengths of the
    gaps and the matches give every position.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("match"))  # one gap more than matches
    start = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + pair["gap"]
        end = begin + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(
            begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["match"].alias("match")
        )
        spans = F.when(pair["match"].isNull(), acc["spans"]).otherwise(F.array_append(acc["spans"], span))
        return F.struct(end.alias("at"), spans.cast(SPAN_TYPE).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step, lambda acc: acc["spans"])).otherwise(no_spans())


def merged(parts: Sequence[Column]) -> Column:
    """Spans of several rules in one array, by start and then by rule."""
    return F.array_sort(F.concat(*parts))


def rendered(spans: Column, names: Sequence[str]) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*[F.lit(n) for n in names])
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(
                ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")
            ),
        ),
        ",",
    )


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
