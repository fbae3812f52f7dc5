"""How long visitors take to pay, counting those who haven't paid yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.running import Gather, running
from funnelscope.sources.store import written_once


def payment_curve_by_source(events: DataFrame, users_clean: DataFrame) -> DataFrame:
    """Kaplan-Meier curve per traffic source: the share unpaid after each time at which someone paid.

    `events` are deduplicated events of known users.  A user is followed from
    the first visit to the first payment at or after it, or else to the latest
    event of all, so users who came lately count only for the time they were
    seen.  The running products come from one row per second and source.
    """
    timed = events.where("timestamp is not null")
    end = timed.agg(F.max("timestamp").alias("end"))
    visits = timed.where("event_name = 'visit'").groupBy("user_id").agg(F.min("timestamp").alias("visited"))
    paid = timed.where("event_name = 'payment'").join(visits, "user_id").where("timestamp >= visited").groupBy(
        "user_id").agg(F.min("timestamp").alias("paid_at"))
    # `end` is a single row.
    followed = visits.join(paid, "user_id", "left").crossJoin(F.broadcast(end)).join(
        users_clean.select("user_id", "traffic_source"), "user_id").select(
        "traffic_source", F.col("paid_at").isNotNull().cast("long").alias("paid"),
        F.expr("cast(cast(coalesce(paid_at, end) - visited as interval second) as decimal(20,6))").alias("seconds"))
    times = written_once(followed.groupBy("traffic_source", "seconds").agg(
        F.sum("paid").alias("paid"), F.count(F.lit(1)).alias("users")).withColumn(
        "_at", (F.col("seconds") * 1_000_000).cast("long")))
    times = running(times, ["traffic_source"], "_at", 1_000_000, backwards=True, at_risk=Gather(F.col("users")))
    curve = running(times.where("paid > 0"), ["traffic_source"], "_at", 1_000_000,
                    unpaid_share=Gather(1 - F.col("paid") / F.col("at_risk"), "product"))
    return curve.select("traffic_source", "seconds", "paid", "at_risk", "unpaid_share")
