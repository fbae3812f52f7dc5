"""Structured Streaming jobs over the event and order feeds.

Feeds are folders of Parquet files that grow over time; each micro-batch may
hold any rows, in any order, late or repeated.  Nothing is dropped for
lateness, because the cleaning rules keep the first row per key by a fixed
ordering, not by arrival.

* `clean_event_feed` and `clean_order_feed` add each micro-batch to a sink table
  (`incremental.merge_*`) whose reader picks the winner per key, so a late row
  with a smaller event_id or an earlier order time takes the place of the
  earlier one.  The sink itself is the state; merging is idempotent, so a
  micro-batch replayed after a restart from the checkpoint changes nothing.
  Every `compact_every` batches the sink is rewritten without the losers.
* `monthly_revenue` sums the order sink per month, so a replaced order moves its
  amount with it.
* `cart_reminder_feed` plans a user's cart reminders anew whenever cart events of the
  user arrive.  A reminder falls due when the newest event of anybody passes its
  time, so it needs no further event of its user.
* `funnel_stage_feed` keeps exact distinct users per stage with Spark's state
  store: (stage, user) pairs are deduplicated in state, then counted.  The
  state holds at most one entry per user and stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from funnelscope import config
from funnelscope.functions.keys import month_start
from funnelscope.operators import incremental as inc
from funnelscope.operators.carts import cart_reminders, is_cart_event
from funnelscope.sources.store import latest_version, new_version


def read_feed(spark: SparkSession, path: str, schema: StructType,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed folder of Parquet files as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(df: DataFrame, batch_fn, checkpoint: str, available_now: bool,
           output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(batch_fn)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def clean_event_feed(spark: SparkSession, events: DataFrame, users_clean: DataFrame,
                     sink: str, checkpoint: str, available_now: bool = True,
                     compact_every: int = 100) -> StreamingQuery:
    """Keep `sink` equal to deduplicated events of known users (no flags)."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        inc.merge_events(spark, sink, batch, users_clean)
        if (batch_id + 1) % compact_every == 0:
            inc.compact(spark, sink, inc.EVENTS)

    return _start(events, merge, checkpoint, available_now)


def clean_order_feed(spark: SparkSession, orders: DataFrame, users_clean: DataFrame,
                     sink: str, checkpoint: str, available_now: bool = True,
                     compact_every: int = 100) -> StreamingQuery:
    """Keep `sink` equal to clean orders."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        inc.merge_orders(spark, sink, batch, users_clean)
        if (batch_id + 1) % compact_every == 0:
            inc.compact(spark, sink, inc.ORDERS)

    return _start(orders, merge, checkpoint, available_now)


def monthly_revenue(orders_clean: DataFrame) -> DataFrame:
    """Order counts and successful and failed sums: one row per month (NULL month last)."""
    def total(status):
        amount = F.when(F.col("payment_status") == status, F.col("order_amount")).otherwise(F.lit(0))
        return F.sum(amount).cast("decimal(20,2)")

    return orders_clean.groupBy(month_start("order_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("payment_status") == config.SUCCESS).alias("successful_orders"),
        F.count_if(F.col("payment_status") == config.FAILED).alias("failed_orders"),
        total(config.SUCCESS).alias("monthly_revenue"),
        total(config.FAILED).alias("monthly_failed_revenue"),
    ).orderBy(F.asc_nulls_last("month"))


def funnel_stage_feed(spark: SparkSession, events: DataFrame, users_clean: DataFrame,
                      sink: str, checkpoint: str, stages=config.FUNNEL_STAGES,
                      available_now: bool = True) -> StreamingQuery:
    """Keep `sink` as (stage, users_at_stage): exact distinct clean users per stage."""
    pairs = (events.filter(F.col("event_name").isin(list(stages)))
             .join(users_clean.select("user_id"), "user_id", "left_semi")
             .select(F.col("event_name").alias("stage"), "user_id")
             .dropDuplicates(["stage", "user_id"]))
    counts = pairs.groupBy("stage").agg(F.count(F.lit(1)).alias("users_at_stage"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(new_version(spark, sink))

    return _start(counts, write, checkpoint, available_now, output_mode="complete")


def read_stage_users(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(latest_version(spark, sink)).select(
        "stage", F.col("users_at_stage").cast("long"))


def cart_reminder_feed(spark: SparkSession, events: DataFrame, users_clean: DataFrame,
                       sink: str, checkpoint: str, available_now: bool = True,
                       compact_every: int = 100) -> StreamingQuery:
    """Keep under `sink` the events so far and the cart reminders planned from them.

    Each micro-batch adds one row per user whose cart events are in it, with all
    reminders of that user, and the row of the latest batch counts.  So a late event
    can change or withdraw a reminder, and a batch replayed after a restart changes
    nothing.  One more row, without a user, holds the time of the newest event so far.
    """
    def plan(batch: DataFrame, batch_id: int) -> None:
        inc.merge_events(spark, f"{sink}/events", batch, users_clean)
        if (batch_id + 1) % compact_every == 0:
            inc.compact(spark, f"{sink}/events", inc.EVENTS)
        stored = inc.read_deduped_events(spark, f"{sink}/events").where(is_cart_event())
        users = batch.where(is_cart_event() & F.col("user_id").isNotNull()).select("user_id").distinct()
        reminders = cart_reminders(stored.join(users, "user_id", "left_semi")).select(
            "user_id", F.struct("remind_at", "products").alias("reminder"))
        # A user without any reminder left gets an empty list.
        planned = reminders.unionByName(users, allowMissingColumns=True).groupBy("user_id").agg(
            F.collect_list("reminder").alias("reminders"))
        newest = inc.newest_event(spark, f"{sink}/events").toDF("latest")
        planned.unionByName(newest, allowMissingColumns=True).withColumn("batch", F.lit(batch_id)).write.mode(
            "append").parquet(f"{sink}/reminders")

    return _start(events, plan, checkpoint, available_now)


def read_cart_reminders(spark: SparkSession, sink: str) -> DataFrame:
    """The reminders due by the newest event: (user_id, remind_at, products)."""
    planned = spark.read.parquet(f"{sink}/reminders")
    newest = planned.agg(F.max("latest").alias("now"))  # a single row
    current = planned.groupBy("user_id").agg(F.max(F.struct("batch", "reminders")).alias("last"))
    return current.select("user_id", F.inline("last.reminders")).crossJoin(F.broadcast(newest)).where(
        "remind_at <= now").drop("now")
