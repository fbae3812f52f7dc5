"""Accounts that are far more active than people are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.exact import pct
from funnelscope.functions.keys import micros

DAY = 86_400_000_000


def busiest_spans(events: DataFrame, days: int = 30) -> DataFrame:
    """(user_id, peak_events, peak_start, total_events): each user's fullest span of `days`, the earliest on ties.

    A span starts at an event and ends just before the same time `days` later.
    It holds the events before its end less those before its start.  Time is cut
    into blocks as long as a span, so that a span lies in the block of its start
    and the next one: every event is sent to its own block and the one before, and a
    task holds two blocks of a user at a time, however long the history is.
    """
    width = days * DAY
    times = events.where("timestamp is not null").select("user_id", "timestamp", micros("timestamp").alias("_at")).withColumn(
        "_own", F.floor(F.col("_at") / F.lit(width)).cast("long"))
    blocks = times.select("user_id", "timestamp", "_at", F.explode(F.array("_own", F.col("_own") - 1)).alias("_block"))
    by_time = Window.partitionBy("user_id", "_block").orderBy("_at")
    count = F.count(F.lit(1))
    spans = blocks.select(
        "user_id", "_block", "_at", "timestamp",
        (count.over(by_time.rangeBetween(Window.unboundedPreceding, width - 1))
         - count.over(by_time.rangeBetween(Window.unboundedPreceding, -1))).alias("events")).where(
        F.col("_at") < (F.col("_block") + 1) * width)
    fullest = spans.groupBy("user_id", "_block", "events").agg(
        F.min("timestamp").alias("timestamp"), count.alias("n"))
    peak = F.min(F.struct((-F.col("events")).alias("less"), "timestamp"))
    return fullest.groupBy("user_id").agg(peak.alias("peak"), F.sum("n").alias("total_events")).select(
        "user_id", (-F.col("peak.less")).alias("peak_events"), F.col("peak.timestamp").alias("peak_start"),
        "total_events")


def overactive_users(spans: DataFrame, times_typical: int = 3, percent: int = 99) -> DataFrame:
    """Users whose fullest span holds more than `times_typical` times that of `percent` percent of users."""
    sizes = spans.groupBy("peak_events").agg(F.count(F.lit(1)).alias("users"), F.sum("total_events").alias("events"))
    # One row per distinct size, so these windows stay small however many users there are.
    upto = Window.orderBy("peak_events")
    typical = sizes.select(
        "peak_events", F.sum("users").over(upto).alias("upto"), F.sum("users").over(Window.partitionBy()).alias("all"),
        F.sum("events").over(Window.partitionBy()).alias("all_events")).where(
        F.col("upto") * 100 >= F.col("all") * percent).agg(
        F.min("peak_events").alias("typical"), F.first("all_events").alias("all_events"))
    return spans.crossJoin(F.broadcast(typical)).where(F.col("peak_events") > times_typical * F.col("typical")).select(
        "user_id", "peak_events", "peak_start", "total_events",
        pct(F.col("total_events"), F.col("all_events")).alias("events_share_pct"))
