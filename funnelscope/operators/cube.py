"""Revenue for every combination of segment values and month, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope import config
from funnelscope.functions.keys import month_start

DIMENSIONS = ["device_type", "traffic_source", "country", "month"]


def revenue_cube(orders_clean: DataFrame, users_clean: DataFrame) -> DataFrame:
    """One row per subset of DIMENSIONS and combination of its values that has orders.

    grouped_by names the subset; other dimensions are NULL.  All subsets come from
    one pass over the orders.  A user's orders of a month are added up first, so
    the rows that are repeated for every subset are fewer than the orders.
    """
    def amount(status):
        return F.coalesce(F.sum(F.when(F.col("payment_status") == status, F.col("order_amount"))), F.lit(0))

    monthly = orders_clean.groupBy("user_id", month_start("order_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("payment_status") == config.SUCCESS).alias("paid"),
        amount(config.SUCCESS).alias("revenue"), amount(config.FAILED).alias("lost"))
    rows = monthly.join(users_clean.select("user_id", *DIMENSIONS[:3]), "user_id")
    return rows.cube(*DIMENSIONS).agg(
        F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]).alias("grouped_by"),
        F.sum("orders").alias("total_orders"),
        F.count_distinct(F.when(F.col("paid") > 0, F.col("user_id"))).alias("buyers"),
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("lost").cast("decimal(20,2)").alias("failed_payment_revenue_lost"),
    ).select("grouped_by", *DIMENSIONS, "total_orders", "buyers", "total_revenue", "failed_payment_revenue_lost")
