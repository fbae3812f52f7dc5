"""Active visitors per day, week and month from one stored summary per day.

A summary is a HyperLogLog sketch of the day's visitors.  Sketches of several
days merge into one that counts a user once, so no span reads old events again,
and a day can have several summaries, for example one per batch of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope import config

#: Sketches of 2^14 registers: a standard error below 1 %, in at most 16 KB a day.
SKETCH_BITS = 14
SPANS = (1, 7, 30)


def visitor_days(events: DataFrame) -> DataFrame:
    """(day, visitors): a sketch of the users with a visit on each day, for events of known users."""
    visits = events.where((F.col("event_name") == config.FUNNEL_STAGES[0]) & F.col("timestamp").isNotNull())
    return visits.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("visitors"))


def rolling_visitors(days: DataFrame) -> DataFrame:
    """Estimated visitors of every day with visits, and of the 7 and 30 days that end with it.

    Every summary is handed to the days whose span it lies in: at most 30 rows
    per calendar day, however many events there were.
    """
    spans = days.select("visitors", F.posexplode(F.sequence(
        "day", F.date_add("day", max(SPANS) - 1))).alias("age", "day"))
    merged = spans.groupBy("day").agg(F.min("age").alias("newest"), *[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("visitors")))).cast("double")
        .alias(f"visitors_{n}d") for n in SPANS])
    return merged.where("newest = 0").drop("newest")
