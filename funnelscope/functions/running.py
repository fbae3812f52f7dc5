"""Running totals over long histories, worked out in slices.

A window over a whole history puts all of it into one task.  Here the history
is cut into slices of equal width: rows are gathered inside their slice, and what
the other slices add comes from a summary with one row per slice.  A task
holds one slice of one history, however long the history is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Gather:
    """How values are gathered, and whether rows at the very same place take part."""

    value: Column
    how: str = "sum"
    same_place: bool = True


def _sum(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def _product(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(1.0)) * F.coalesce(b, F.lit(1.0))


# The aggregate of each kind, and how two of its results combine (NULL: no value).
KINDS: dict[str, tuple[Callable, Callable]] = {
    "sum": (F.sum, _sum), "product": (F.product, _product), "min": (F.min, F.least), "max": (F.max, F.greatest)}


def running(df: DataFrame, keys: list[str], place: str, width: int | Column | None, backwards: bool = False,
            then_by: tuple[str, ...] = (), **gathered: Gather) -> DataFrame:
    """Add one column per `gathered` entry: its values over the rows up to this one.

    Rows of equal `keys` are ordered by the integer column `place`, and by
    `then_by` where that ties; `width` is how much of it a slice covers; `backwards` gathers from the end instead.  Keys
    and places must not be NULL.  A sum over no rows is 0, a product 1, others NULL.
    df is read twice, so write it first where it takes long to work out.

    With None as `width` a history is not cut, and one task holds all of it.  For short
    histories that moves far less: df is read once and shuffled once, and not again by
    further calls whose keys include these.
    """
    order = [place, *then_by]
    by = [F.desc(c) for c in order] if backwards else [F.asc(c) for c in order]
    slice_order = F.desc("_slice") if backwards else F.asc("_slice")
    earlier = Window.partitionBy(*keys).orderBy(slice_order).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys, *([] if width is None else ["_slice"])).orderBy(*by)
    here = {name: KINDS[g.how][0](g.value).over(inside.rangeBetween(
        Window.unboundedPreceding, Window.currentRow if g.same_place else -1)) for name, g in gathered.items()}
    if width is None:
        return df.select(*df.columns, *[KINDS[g.how][1](F.lit(None), here[name]).alias(name)
                                        for name, g in gathered.items()])

    rows = df.withColumn("_slice", F.floor(F.col(place) / F.lit(width)).cast("long"))
    slices = rows.groupBy(*keys, "_slice").agg(*[
        KINDS[g.how][0](g.value).alias(name) for name, g in gathered.items()])
    slices = slices.select(*keys, "_slice", *[
        KINDS[g.how][0](name).over(earlier).alias(f"_before_{name}") for name, g in gathered.items()])
    return rows.withColumns({f"_here_{name}": c for name, c in here.items()}).join(slices, [*keys, "_slice"]).select(
        *df.columns, *[KINDS[g.how][1](F.col(f"_before_{name}"), F.col(f"_here_{name}")).alias(name)
                       for name, g in gathered.items()])
