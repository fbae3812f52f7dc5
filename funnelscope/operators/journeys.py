"""What users do between their events: sessions, time to convert, carts left behind.

All functions take deduplicated events of known users (flags are not needed).
Events without a time take part only where no time is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope import config
from funnelscope.functions.exact import pct
from funnelscope.operators.cleaning import with_slice

PERCENTILES = (25, 50, 75, 90)


def _latest(event_name: str) -> Column:
    return F.max(F.when(F.col("event_name") == event_name, F.col("timestamp")))


def user_sessions(events: DataFrame, gap_seconds: int = config.SESSION_GAP_SECONDS,
                  stages=config.FUNNEL_STAGES) -> DataFrame:
    """One row per session: a user's events with gaps of at most `gap_seconds`.

    furthest_stage is the last funnel stage that occurs in the session, whatever
    the order of its events, and NULL when none does.  A very active user's
    events spread over many tasks, one for each short slice of time: each slice
    is cut into stretches without a long gap, and only these are put together
    per user.  Their number is bounded by time, however many events there are.
    """
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    timed = events.where("timestamp is not null")
    timed = (timed if "_slice" in events.columns else with_slice(timed)).select(
        "user_id", "_slice", "event_name", "timestamp")

    def begins(previous: Column, start: str) -> Column:
        return (previous.isNull() | (F.col(start) > previous + gap)).cast("long")

    inside = Window.partitionBy("user_id", "_slice").orderBy("timestamp")
    names = F.array(*[F.lit(s) for s in stages])
    stretches = (timed.withColumn("_begins", begins(F.lag("timestamp").over(inside), "timestamp"))
                 .withColumn("_stretch", F.sum("_begins").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("user_id", "_slice", "_stretch").agg(
                     F.min("timestamp").alias("_start"), F.max("timestamp").alias("_end"),
                     F.count(F.lit(1)).alias("_events"),
                     F.max(F.array_position(names, F.col("event_name"))).alias("_stage")))
    by_user = Window.partitionBy("user_id").orderBy("_start")
    sessions = (stretches.withColumn("_begins", begins(F.lag("_end").over(by_user), "_start"))
                .withColumn("session_number", F.sum("_begins").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("user_id", "session_number").agg(
                    F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
                    F.sum("_events").alias("event_count"), F.max("_stage").alias("_stage")))
    return sessions.select(
        "user_id", "session_number", "session_start", "session_end", "event_count",
        F.when(F.col("_stage") > 0, F.get(names, F.col("_stage").cast("int") - 1)).alias("furthest_stage"))


def funnel_time_to_convert(events: DataFrame, stages=config.FUNNEL_STAGES) -> DataFrame:
    """Per later stage: how long users take from their first visit to reach it.

    A user's time runs to their earliest event of the stage at or after the
    first visit; stages in between may be missing.  Percentiles are values that
    occur, the smallest that at least p percent of the users do not exceed.

    They are exact without sorting all users in one task: users are counted per
    whole second, the running count finds the second that holds a percentile,
    and only times within that second are ordered.
    """
    timed = events.where(F.col("timestamp").isNotNull() & F.col("event_name").isin(list(stages)))
    visits = timed.where(F.col("event_name") == stages[0]).groupBy("user_id").agg(
        F.min("timestamp").alias("visited"))
    stage_order = F.array_position(F.array(*[F.lit(s) for s in stages]), F.col("event_name"))
    times = (timed.where(F.col("event_name") != stages[0]).join(visits, "user_id")
             .where("timestamp >= visited")
             .groupBy("user_id", "event_name").agg(F.min("timestamp").alias("at"), F.first("visited").alias("visited"))
             .select(stage_order.cast("int").alias("stage_order"), F.col("event_name").alias("stage"),
                     F.expr("cast(cast(at - visited as interval second) as decimal(20,6))").alias("seconds"))
             .withColumn("second", F.floor("seconds").cast("long")))

    stage = Window.partitionBy("stage")
    running = (times.groupBy("stage_order", "stage", "second").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("users", F.sum("n").over(stage))
               .withColumn("before", F.sum("n").over(stage.orderBy("second")) - F.col("n")))
    wanted = F.explode(F.array(*[
        F.struct(F.lit(p).alias("p"), F.ceil(F.col("users") * p / F.lit(100)).alias("rank"))
        for p in PERCENTILES])).alias("want")
    # At most one row per stage and percentile.
    holders = running.select("*", wanted).where("want.rank > before and want.rank <= before + n").select(
        "stage", "second", "users", "want.p", (F.col("want.rank") - F.col("before")).alias("rank"))

    same = Window.partitionBy("stage", "p").orderBy("seconds")
    found = (times.join(F.broadcast(holders), ["stage", "second"])
             .groupBy("stage_order", "stage", "users", "p", "rank", "seconds").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("upto", F.sum("n").over(same)).where("upto >= rank"))
    return found.groupBy("stage_order", "stage", "users").agg(*[
        F.min(F.when(F.col("p") == p, F.col("seconds"))).alias(f"p{p}_seconds") for p in PERCENTILES])


def abandoned_cart_items(events: DataFrame) -> DataFrame:
    """Products put in the cart and since then neither removed nor followed by a payment.

    A removal or payment at the very time of the last add counts.
    reached_checkout tells whether the user went to checkout at or after it.
    """
    users = events.where(F.col("event_name").isin("payment", "checkout")).groupBy("user_id").agg(
        _latest("payment").alias("paid_at"), _latest("checkout").alias("checkout_at"))
    items = events.where(F.col("event_name").isin("add_to_cart", "remove_from_cart")).groupBy(
        "user_id", "product_id").agg(
        _latest("add_to_cart").alias("added_at"), _latest("remove_from_cart").alias("removed_at")).where(
        "added_at is not null and (removed_at is null or removed_at < added_at)")
    return items.join(users, "user_id", "left").where("paid_at is null or paid_at < added_at").select(
        "user_id", "product_id", "added_at",
        F.coalesce(F.col("checkout_at") >= F.col("added_at"), F.lit(False)).alias("reached_checkout"))


def product_view_to_cart(events: DataFrame) -> DataFrame:
    """Per product: users who viewed it, users who put it in the cart, and their ratio.

    The two are counted independently, so the ratio can exceed 100.  Events are
    reduced to one row per product and user first, which spreads a popular
    product over many tasks.
    """
    def did(name):
        return F.bool_or(F.col("event_name") == name)

    pairs = events.where(F.col("event_name").isin("product_view", "add_to_cart")).groupBy(
        "product_id", "user_id").agg(did("product_view").alias("viewed"), did("add_to_cart").alias("carted"))
    return pairs.groupBy("product_id").agg(
        F.count_if("viewed").alias("viewers"), F.count_if("carted").alias("carters")).withColumn(
        "view_to_cart_pct", pct(F.col("carters"), F.col("viewers")).cast("decimal(20,2)"))
