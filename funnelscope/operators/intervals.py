"""Which segments truly differ from all other visitors: bootstrap intervals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("device_type", "traffic_source", "country")
#: Enough draws that the ends of a 95% interval lie within half a percentile of their place.
DRAWS = 4_000
# The chances that a visitor is drawn 0, 1, 2, ... times at most: a Poisson distribution with mean 1.
_TIMES = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 17)]))


def draw_weights(seeds: np.ndarray, draws: int) -> np.ndarray:
    """How often each visitor is drawn in each draw, fixed by the visitor's seed alone.

    Seeds and draw numbers are mixed by the SplitMix64 generator.
    """
    with np.errstate(over="ignore"):
        x = seeds.astype(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return np.searchsorted(_TIMES, (x >> np.uint64(11)) / 2.0**53, side="right").astype(np.int64)


def _drawn_totals(draws: int):
    """Per partition, segment and draw: visitors, payers and cents, each counted as often as drawn."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                part = batch.iloc[start:start + 1_000]
                weights = draw_weights(part["seed"].to_numpy(), draws)
                values = np.stack([np.ones(len(part), np.int64), part["paid"].to_numpy(np.int64),
                                   part["cents"].to_numpy(np.int64)])
                for dimension in DIMENSIONS:
                    for value, rows in part.groupby(dimension, dropna=False).indices.items():
                        key = (dimension, None if pd.isna(value) else value)
                        found = values[:, rows] @ weights[rows]
                        totals[key] = totals[key] + found if key in totals else found
        for (dimension, value), (users, paid, cents) in totals.items():
            yield pd.DataFrame({"dimension": dimension, "segment_value": pd.Series([value] * draws, dtype=object),
                                "draw": np.arange(draws), "users": users, "conversion": paid, "revenue": cents})
    return run


def _differences(totals: DataFrame, by: list[str]) -> DataFrame:
    """Means of both metrics over each segment and over all other visitors, from totals per segment."""
    sums = ["users", "conversion", "revenue"]
    whole = totals.groupBy("dimension", *by).agg(*[F.sum(c).alias(f"all_{c}") for c in sums])
    both = totals.join(whole, ["dimension", *by])
    rest = F.nullif(F.col("all_users") - F.col("users"), F.lit(0))
    metrics = F.explode(F.array(*[F.struct(
        F.lit(name).alias("metric"), (F.col(total) / F.nullif("users", F.lit(0)) / scale).alias("segment_mean"),
        ((F.col(f"all_{total}") - F.col(total)) / rest / scale).alias("rest_mean"))
        for name, total, scale in (("conversion", "conversion", 1), ("revenue_per_visitor", "revenue", 100))]))
    return both.select("dimension", "segment_value", *by, "users", metrics.alias("m")).select(
        "dimension", "segment_value", *by, "users", "m.*")


def segment_difference_intervals(visitors: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Conversion and revenue per visitor of each segment against all others, with a 95% interval.

    `visitors` has one row per visitor with the segment columns, did_payment and
    revenue.  Visitors are redrawn `draws` times in one pass: each is taken a
    random number of times that depends on the user id alone, and totals are whole
    numbers, so partitioning doesn't change the result.
    """
    people = visitors.select(
        *DIMENSIONS, F.xxhash64("user_id").alias("seed"), F.col("did_payment").cast("long").alias("paid"),
        (F.col("revenue") * 100).cast("long").alias("cents"))
    drawn = people.mapInPandas(_drawn_totals(draws), "dimension string, segment_value string, draw long, "
                               "users long, conversion long, revenue long").groupBy(
        "dimension", "segment_value", "draw").agg(*[F.sum(c).alias(c) for c in ("users", "conversion", "revenue")])
    difference = F.col("segment_mean") - F.col("rest_mean")
    ends = _differences(drawn, ["draw"]).groupBy("dimension", "segment_value", "metric").agg(
        F.percentile(difference, F.lit(0.025)).alias("diff_low"),
        F.percentile(difference, F.lit(0.975)).alias("diff_high"))

    one = people.select(F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment_value"))
                                            for d in DIMENSIONS])).alias("s"), "paid", "cents").groupBy("s").agg(
        F.count(F.lit(1)).alias("users"), F.sum("paid").alias("conversion"), F.sum("cents").alias("revenue"))
    found = _differences(one.select("s.*", "users", "conversion", "revenue"), [])
    same = (found["dimension"] == ends["dimension"]) & (found["metric"] == ends["metric"]) & found[
        "segment_value"].eqNullSafe(ends["segment_value"])
    known = F.col("rest_mean").isNotNull()
    return found.join(ends, same, "left").select(
        found["dimension"], found["segment_value"], found["metric"], "users", "segment_mean", "rest_mean",
        F.when(known, F.col("diff_low")).alias("diff_low"), F.when(known, F.col("diff_high")).alias("diff_high"))
