"""Where users give up or payments fail more often than overall.

Each cause is a table of segments: how many users or orders it counts
(base_count), how many of them have the problem, the rate, and the points by
which the rate exceeds the cause's overall rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.exact import pct


def _cause(df: DataFrame, cause: str, segment: str, detail: Column, base: Column, problem: Column) -> DataFrame:
    counts = df.select(F.lit(cause).alias("cause"), F.col(segment).alias("segment"),
                       detail.cast("string").alias("detail"), base.cast("long").alias("base_count"),
                       problem.cast("long").alias("problem_count"))
    whole = Window.partitionBy("cause")    # one row per segment
    rate = pct(F.col("problem_count"), F.col("base_count"))
    overall = pct(F.sum("problem_count").over(whole), F.sum("base_count").over(whole))
    return counts.select("*", rate.cast("decimal(20,2)").alias("rate_pct"),
                         (rate - overall).cast("decimal(20,2)").alias("excess_pts"))


def checkout_abandonment(by_country: DataFrame) -> DataFrame:
    """Per country: checkout users who did not pay.

    Stages are counted independently, so the count can be negative.
    """
    return _cause(by_country, "checkout_abandonment", "country", F.lit(None), F.col("checkout_users"),
                  F.col("checkout_users") - F.col("payment_users"))


def payment_failure(by_device_source: DataFrame) -> DataFrame:
    """Per device type and traffic source: failed orders."""
    return _cause(by_device_source, "payment_failure", "device_type", F.col("traffic_source"),
                  F.col("total_orders"), F.col("failed_orders"))


def no_product_view(user_funnel: DataFrame, events: DataFrame) -> DataFrame:
    """Per traffic source and hour of the first visit: visitors who viewed no product.

    Raw events will do, as repeated ones cannot change the earliest visit.
    """
    first = events.where(F.col("event_name") == "visit").groupBy("user_id").agg(
        F.hour(F.min("timestamp")).alias("visit_hour"))
    visitors = user_funnel.join(first, "user_id", "left").groupBy("traffic_source", "visit_hour").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("did_product_view") == 0).alias("without_view"))
    return _cause(visitors, "no_product_view", "traffic_source", F.col("visit_hour"), F.col("users"),
                  F.col("without_view"))
