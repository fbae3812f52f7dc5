"""The raw rows that cleaning leaves out, each with its reason.

Every raw row is either one clean row or rejected, so raw counts equal clean
counts plus rejected counts.  The functions return the rejected rows with all
their columns, `reason` and `kept_id`: for a duplicate the id of the row kept
in its place, otherwise NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.keys import minute_key
from funnelscope.operators.cleaning import known_slices, with_slice


def _beyond_first(rows: DataFrame, keys: list, order: list[str], row_id: str) -> DataFrame:
    """All rows but the first of each key, marked as its duplicates."""
    w = Window.partitionBy(*keys).orderBy(*[F.asc_nulls_last(c) for c in order])
    return (rows.withColumn("kept_id", F.first(row_id).over(w)).withColumn("_n", F.row_number().over(w))
            .where("_n > 1").drop("_n").withColumn("reason", F.lit("duplicate"))
            .select(*rows.columns, "reason", "kept_id"))


def _left_out(facts: DataFrame, users: DataFrame, time: str, keys: list, order: list[str], row_id: str,
              invalid: Column | None = None) -> DataFrame:
    """Rows of unknown users, then the `invalid` ones, then all but the first of each user and key.

    Rows are shuffled once, by user and a slice of time that the key determines, so
    that a very active user's rows spread over many tasks.
    """
    sliced = with_slice(facts, time)
    known = known_slices(sliced, users).withColumn("_known", F.lit(True))
    w = Window.partitionBy("user_id", "_slice", *keys).orderBy(*[F.asc_nulls_last(c) for c in order])
    rows = (sliced.repartition("user_id", "_slice")
            .withColumn("_first", F.first(row_id).over(w)).withColumn("_n", F.row_number().over(w))
            .join(known, ["user_id", "_slice"], "left"))
    reason = F.when(F.col("_known").isNull(), "unknown_user")
    if invalid is not None:
        reason = reason.when(invalid, "invalid_amount")
    return rows.withColumn("reason", reason.when(F.col("_n") > 1, "duplicate")).where("reason is not null").select(
        *facts.columns, "reason", F.when(F.col("reason") == "duplicate", F.col("_first")).alias("kept_id"))


def rejected_users(users: DataFrame) -> DataFrame:
    """Later signups of a user."""
    return _beyond_first(users, ["user_id"], ["signup_date", "country", "device_type", "traffic_source"], "user_id")


def rejected_events(events: DataFrame, users_clean: DataFrame) -> DataFrame:
    """Events of unknown users, and repeats of a user's event name and time."""
    return _left_out(events, users_clean, "timestamp", ["event_name", "timestamp"], ["event_id"], "event_id")


def rejected_orders(orders: DataFrame, users_clean: DataFrame) -> DataFrame:
    """Orders of unknown users, those without a positive amount, and same-minute resubmissions."""
    return _left_out(orders, users_clean, "order_timestamp", ["order_amount", minute_key("order_timestamp")],
                     ["order_timestamp", "order_id"], "order_id",
                     invalid=F.coalesce(F.col("order_amount") <= 0, F.lit(True)))


def rejected_counts(source_table: str, rejected: DataFrame, row_id: str) -> DataFrame:
    """Rejected rows per raw id, with their reason and the id kept in their place."""
    return rejected.groupBy(
        F.lit(source_table).alias("source_table"), F.col(row_id).alias("row_id"), "reason", "kept_id").agg(
        F.count(F.lit(1)).alias("rejected_rows"))
