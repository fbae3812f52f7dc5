"""Retention: which share of each month's new users orders in later months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.exact import pct


def cohort_retention_monthly(users_clean: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """One row per signup month and order month, from the signup month on.

    Order months are those in which anyone ordered, plus the signup month
    itself.  A user counts once a month, whatever the payment status.  Users
    without a signup date and orders without a time take no part.
    """
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    users = users_clean.where("signup_date is not null").select("user_id", month("signup_date").alias("signup_month"))
    orders = orders_clean.where("order_timestamp is not null").select(
        "user_id", month("order_timestamp").alias("order_month")).distinct()
    cohorts = users.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    # Both sides have one row per calendar month.
    later = cohorts.select("signup_month").join(
        orders.select("order_month").distinct(), F.col("order_month") > F.col("signup_month"))
    months = later.union(cohorts.select("signup_month", F.col("signup_month").alias("order_month")))
    active = users.join(orders, "user_id").groupBy("signup_month", "order_month").agg(
        F.count(F.lit(1)).alias("ordering_users"))
    return months.join(cohorts, "signup_month").join(active, ["signup_month", "order_month"], "left").select(
        "signup_month", "order_month",
        F.months_between("order_month", "signup_month").cast("int").alias("months_since_signup"), "cohort_users",
        F.coalesce("ordering_users", F.lit(0)).cast("long").alias("ordering_users"),
        pct(F.coalesce("ordering_users", F.lit(0)), F.col("cohort_users")).cast("decimal(20,2)").alias("retention_pct"))
