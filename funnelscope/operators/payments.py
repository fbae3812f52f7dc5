"""Payments that failed and came back, and payments that the two logs disagree on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope import config
from funnelscope.functions.keys import micros
from funnelscope.functions.running import Gather, running
from funnelscope.sources.store import written_once


def failed_payment_recovery(orders: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Each failed clean order with the user's first later success of the same amount.

    Successes come from the raw orders, because a retry within the same minute
    is dropped by cleaning.  One at the very time of the failure counts; ties go to the
    smallest order_id.  Both recovery columns are NULL when there is none.

    Failures and successes of a user and amount are read once from the latest to
    the earliest, carrying the last success seen, so many retries never pair up
    with many failures.
    """
    columns = ["order_id", "user_id", "order_amount", "order_timestamp"]
    failed = orders_clean.where(F.col("payment_status") == config.FAILED).select(
        *columns, F.lit(True).alias("failed"))
    paid = orders.where((F.col("payment_status") == config.SUCCESS) & F.col("order_timestamp").isNotNull()).select(
        *columns, F.lit(False).alias("failed"))
    latest_first = Window.partitionBy("user_id", "order_amount").orderBy(
        F.desc_nulls_first("order_timestamp"), "failed", F.desc("order_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    success = F.when(~F.col("failed"), F.struct("order_id", "order_timestamp"))
    return failed.union(paid).withColumn("retry", F.last(success, ignorenulls=True).over(latest_first)).where(
        "failed").select(
        "order_id", "user_id", "order_amount", F.col("order_timestamp").alias("failed_at"),
        F.col("retry.order_id").alias("recovered_order_id"),
        F.col("retry.order_timestamp").alias("recovered_at"))


def payment_order_reconciliation(events: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Users with payment events, with orders, or with both: always three rows.

    Takes deduplicated events of known users.  Both logs are matched by user,
    not by time.
    """
    paid = events.where(F.col("event_name") == "payment").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payment_events"))
    ordered = orders_clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(F.col("payment_status") == config.SUCCESS, F.col("order_amount"))).alias("revenue"))
    status = (F.when(F.col("orders").isNull(), "payment_event_only")
              .when(F.col("payment_events").isNull(), "order_only").otherwise("both"))
    found = paid.join(ordered, "user_id", "full").groupBy(status.alias("match_status")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("payment_events").alias("payment_events"),
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    every = events.sparkSession.createDataFrame(
        [("both",), ("payment_event_only",), ("order_only",)], "match_status string")
    zero = F.lit(0)
    return every.join(found, "match_status", "left").select(
        "match_status", *[F.coalesce(c, zero).cast("long").alias(c) for c in ("users", "payment_events", "orders")],
        F.coalesce("revenue", zero).cast("decimal(20,2)").alias("revenue"))


def payment_outages(orders_clean: DataFrame, fewest_orders: int = 3) -> DataFrame:
    """Unbroken runs of at least `fewest_orders` failed orders over the whole shop, by time and order_id.

    Failed orders with the same last success before them form a run.  The last
    success is carried from hour to hour, so no task sorts all orders.
    """
    known = orders_clean.where(
        F.col("order_timestamp").isNotNull() & F.col("payment_status").isin(config.SUCCESS, config.FAILED))
    place = F.struct("order_timestamp", "order_id")
    ordered = running(written_once(known.withColumn("_at", micros("order_timestamp"))), [], "_at", 3_600_000_000,
                      then_by=("order_id",),
                      last_paid=Gather(F.when(F.col("payment_status") == config.SUCCESS, place), "max"))
    return ordered.where(F.col("payment_status") == config.FAILED).groupBy("last_paid").agg(
        F.min(place).alias("first"), F.max("order_timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("failed_orders"), F.count_distinct("user_id").alias("users"),
        F.sum("order_amount").cast("decimal(20,2)").alias("revenue_lost")).where(
        F.col("failed_orders") >= fewest_orders).select(
        F.col("first.order_id").alias("first_order_id"), F.col("first.order_timestamp").alias("started_at"),
        "ended_at", "failed_orders", "users", "revenue_lost")
