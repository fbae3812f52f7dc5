"""Positions of pattern matches inside texts, as SQL expressions.

Spark's functions return what a pattern matches but not where.  Splitting the
text at the same matches gives the pieces between them, and the running length
of pieces and matches gives every position, in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,text:string,before:string,after:string>"
CONTEXT_CHARS = 24


def match_spans(text: Column, pattern: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """The leftmost non-overlapping matches of a pattern as an array of spans.

    Each span has start, end (exclusive), the matched text and a few characters
    before and after it.  Matches for which `valid` is not true are left out.
    The pattern must not match the empty string.
    """
    regex = F.lit(pattern)
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, regex, F.lit(0))
    steps = F.zip_with(F.slice(pieces, 1, F.size(found)), F.arrays_zip(
        found.alias("text"), F.slice(pieces, 2, F.size(found)).alias("after")),
        lambda piece, m: F.struct(piece.alias("before"), m["text"].alias("text"), m["after"].alias("after")))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["before"])
        end = start + F.length(step["text"])
        span = F.struct(start.alias("start"), end.alias("end"), step["text"].alias("text"),
                        F.right(step["before"], F.lit(CONTEXT_CHARS)).alias("before"),
                        F.left(step["after"], F.lit(CONTEXT_CHARS)).alias("after"))
        ok = F.lit(True) if valid is None else F.coalesce(valid(step["text"]), F.lit(False))
        return F.struct(end.alias("at"), F.when(ok, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.size(found) > 0, F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    ).otherwise(none)
