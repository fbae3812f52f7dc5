"""Approximate distinct users for very large event logs.

Exact distinct counts shuffle every distinct (key, user) pair.  HyperLogLog++
sketches (`approx_count_distinct`) are merged map-side instead, so each task
sends one fixed-size sketch per group; the relative standard error is `rsd`.
At rsd = 0.01 a 5% error bound is five standard errors, and small counts are
estimated by linear counting, which is close to exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope import config
from funnelscope.operators.cleaning import drop_orphans
from funnelscope.operators.segments import DIMENSIONS

DEFAULT_RSD = 0.01


def approx_funnel_stage_users(events: DataFrame, users_clean: DataFrame,
                              stages=config.FUNNEL_STAGES, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Per reached stage: estimated distinct users and the estimate's share of visit.

    Takes raw events: repeated ones cannot change a distinct count.
    """
    at_stage = events.filter(F.col("event_name").isin(list(stages))).select("user_id", "event_name")
    est = (drop_orphans(at_stage, users_clean)
           .groupBy(F.col("event_name").alias("stage"))
           .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")))
    visit = F.max(F.when(F.col("stage") == stages[0], F.col("approx_users"))).over(Window.partitionBy())
    return est.select("stage", "approx_users",
                      (F.lit(100.0) * F.col("approx_users") / visit).alias("approx_overall_pct"))


def approx_segment_visitors(users_clean: DataFrame, events: DataFrame) -> DataFrame:
    """Per dimension and segment value: visiting and paying users.

    Visitors are clean users with a 'visit' event; payers are those of them
    with a 'payment' event.  Telling payers who never visited apart takes one
    row per user, and from there a plain count is both cheaper than a sketch and
    exact.  Takes raw events, as repeated ones cannot change the result.
    """
    ev = (events.filter(F.col("event_name").isin("visit", "payment"))
          .groupBy("user_id")
          .agg(F.max(F.col("event_name") == "visit").alias("v"),
               F.max(F.col("event_name") == "payment").alias("p"))
          .filter(F.col("v")))
    base = users_clean.select("user_id", *DIMENSIONS.values()).join(ev, "user_id")
    stacked = base.select("p", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(c).alias("segment_value"))
        for d, c in DIMENSIONS.items()])).alias("s")).select("p", "s.*")
    return stacked.groupBy("dimension", "segment_value").agg(
        F.count(F.lit(1)).cast("double").alias("approx_visitors"),
        F.count_if("p").cast("double").alias("approx_payers"))
