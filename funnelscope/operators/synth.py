"""Synthetic shop tables of any size, for load tests.

Every random draw is a hash of (seed, row key, purpose), so a row's values
depend only on its key: the same inputs give identical rows at any partition
count, and generation is a map over `spark.range` or over the user ids, with
no shuffle.  Distributions follow the shop's own data: weighted countries,
devices and sources with missing values, five-stage journeys with skipped
steps and long gaps, log-normal order amounts with spikes, failed payments and
near-duplicate submissions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope import config

# Category weights: (value, probability), in the order the cumulative draw uses.
COUNTRY_WEIGHTS = [("India", 0.30), ("USA", 0.25), ("UK", 0.10), ("Germany", 0.08),
                   ("Brazil", 0.08), ("Canada", 0.07), ("Australia", 0.07), ("France", 0.05)]
DEVICE_WEIGHTS = [("mobile", 0.60), ("desktop", 0.32), ("tablet", 0.08)]
SOURCE_WEIGHTS = [("google", 0.35), ("instagram", 0.25), ("direct", 0.15), ("email", 0.12),
                  ("tiktok", 0.08), ("referral", 0.05)]
DEPTH_WEIGHTS = [(1, 0.35), (2, 0.25), (3, 0.16), (4, 0.11), (5, 0.13)]
NULL_DEVICE, NULL_SOURCE = 0.03, 0.02
SKIP_SHARE, LONG_GAP_SHARE, DUPLICATE_EVENT_SHARE = 0.02, 0.03, 0.04
ORDER_FRACTION, SPIKE_SHARE, FAILED_SHARE, DUPLICATE_ORDER_SHARE = 0.4, 0.02, 0.15, 0.05
DUPLICATE_USER_SHARE = 0.015
PRODUCTS = 500
YEAR_START = "2024-01-01 00:00:00"
SIGNUP_SPAN_SECONDS = 365 * 86_400   # up to 2024-12-31 00:00:00
YEAR_SECONDS = 366 * 86_400          # all of 2024

_MASK = (1 << 53) - 1


def uniform(seed: int, key, purpose: str) -> Column:
    """A uniform draw in [0, 1) from the hash of (seed, key, purpose)."""
    keys = key if isinstance(key, (list, tuple)) else [key]
    h = F.xxhash64(F.lit(seed), *keys, F.lit(purpose))
    return (h.bitwiseAND(F.lit(_MASK))).cast("double") / float(1 << 53)


def pick(u: Column, weights) -> Column:
    """The weighted category of a uniform draw, by cumulative weights."""
    expr, acc = None, 0.0
    for value, w in weights[:-1]:
        acc += w
        expr = F.when(u < acc, F.lit(value)) if expr is None else expr.when(u < acc, F.lit(value))
    return expr.otherwise(F.lit(weights[-1][0]))


def uuid_like(seed: int, key, purpose: str) -> Column:
    """A UUID-shaped id from the md5 of (seed, key, purpose)."""
    keys = key if isinstance(key, (list, tuple)) else [key]
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), *[k.cast("string") for k in keys], F.lit(purpose)))
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4),
                       h.substr(21, 12))


def _at(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds.cast("long"), F.lit(YEAR_START).cast("timestamp_ntz"))


def synth_users(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """Exactly n users with distinct ids, weighted segments and injected NULLs."""
    i = F.col("id")
    return spark.range(n).select(
        uuid_like(seed, i, "user").alias("user_id"),
        _at(F.floor(uniform(seed, i, "signup") * SIGNUP_SPAN_SECONDS)).alias("signup_date"),
        pick(uniform(seed, i, "country"), COUNTRY_WEIGHTS).alias("country"),
        F.when(uniform(seed, i, "device_null") < NULL_DEVICE, F.lit(None).cast("string"))
         .otherwise(pick(uniform(seed, i, "device"), DEVICE_WEIGHTS)).alias("device_type"),
        F.when(uniform(seed, i, "source_null") < NULL_SOURCE, F.lit(None).cast("string"))
         .otherwise(pick(uniform(seed, i, "source"), SOURCE_WEIGHTS)).alias("traffic_source"),
    )


def duplicate_users(users: DataFrame, seed: int = 42, share: float = DUPLICATE_USER_SHARE) -> DataFrame:
    """The users plus a second row for a share of them, with another signup time."""
    u = F.col("user_id")
    extra = users.filter(uniform(seed, u, "dup_user") < share).withColumn(
        "signup_date",
        F.timestamp_add("SECOND", (F.floor(uniform(seed, u, "dup_shift") * 160 * 86_400)
                                   - 40 * 86_400).cast("long"), F.col("signup_date")))
    return users.unionByName(extra)


def _gap(seed: int, u: Column, k: Column) -> Column:
    """Seconds between a journey's step at position k and the step before it."""
    long_gap = uniform(seed, [u, k], "long_gap") < LONG_GAP_SHARE
    g = uniform(seed, [u, k], "gap")
    return F.when(long_gap, 86_400 + F.floor(g * (604_800 - 86_400 + 1))).otherwise(
        60 + F.floor(g * (7_200 - 60 + 1))).cast("long")


def synth_events(user_ids: DataFrame, seed: int = 42) -> DataFrame:
    """One journey per user id, with skipped steps, long gaps and duplicated events.

    A journey is the first `depth` stages; skipped journeys omit product_view
    and add_to_cart.  Each step's time is the journey start plus the gaps of
    the kept steps up to it, summed within the row.
    """
    u = F.col("user_id")
    depth = pick(uniform(seed, u, "depth"), [(str(d), w) for d, w in DEPTH_WEIGHTS]).cast("int")
    skip = (depth >= 4) & (uniform(seed, u, "skip") < SKIP_SHARE)
    stages = F.array(*[F.lit(s) for s in config.FUNNEL_STAGES])
    journeys = user_ids.select("user_id").distinct().select(
        "user_id", depth.alias("_depth"), skip.alias("_skip"),
        F.floor(uniform(seed, u, "start") * YEAR_SECONDS).cast("long").alias("_start"))
    kept = F.filter(F.sequence(F.lit(0), F.col("_depth") - 1),
                    lambda k: ~(F.col("_skip") & ((k == 1) | (k == 2))))
    steps = journeys.select("*", F.size(kept).alias("_n"),
                            F.posexplode(kept).alias("_j", "_pos"))
    before = F.filter(kept, lambda k: (k > 0) & (k <= F.col("_pos")))
    offset = F.aggregate(before, F.lit(0).cast("long"), lambda acc, k: acc + _gap(seed, u, k))
    name = F.element_at(stages, F.col("_pos") + 1)
    product = F.concat(F.lit("PROD_"), F.lpad(
        (F.floor(uniform(seed, [u, F.col("_pos")], "product") * PRODUCTS) + 1).cast("string"), 4, "0"))
    events = steps.select(
        uuid_like(seed, [u, F.col("_pos")], "event").alias("event_id"), "user_id",
        name.alias("event_name"),
        _at(F.col("_start") + offset).alias("timestamp"),
        F.when(name.isin("product_view", "add_to_cart"), product).alias("product_id"),
        "_j", "_n")
    dup_at = F.floor(uniform(seed, u, "dup_pick") * F.col("_n"))
    again = events.filter((uniform(seed, u, "dup_event") < DUPLICATE_EVENT_SHARE)
                          & (F.col("_j") == dup_at)).withColumn(
        "event_id", uuid_like(seed, [u, F.col("_j")], "event_dup"))
    return events.unionByName(again).drop("_j", "_n")


def _box_muller(u1: Column, u2: Column) -> Column:
    return F.sqrt(-2.0 * F.log(F.greatest(u1, F.lit(1e-300)))) * F.cos(2.0 * math.pi * u2)


def synth_orders(user_ids: DataFrame, seed: int = 42, fraction: float = ORDER_FRACTION) -> DataFrame:
    """One order for a `fraction` of the user ids, plus near-duplicate resubmissions."""
    u = F.col("user_id")
    buyers = user_ids.select("user_id").distinct().filter(uniform(seed, u, "buys") < fraction)
    normal = F.exp(4.5 + 0.8 * _box_muller(uniform(seed, u, "amt1"), uniform(seed, u, "amt2")))
    spike = 5_000 + uniform(seed, u, "spike_amt") * 15_000
    amount = F.when(uniform(seed, u, "spike") < SPIKE_SHARE, spike).otherwise(
        F.least(F.greatest(normal, F.lit(5.0)), F.lit(2_000.0)))
    orders = buyers.select(
        uuid_like(seed, u, "order").alias("order_id"), "user_id",
        F.round(amount, 2).cast("decimal(10,2)").alias("order_amount"),
        F.when(uniform(seed, u, "failed") < FAILED_SHARE, F.lit(config.FAILED))
         .otherwise(F.lit(config.SUCCESS)).alias("payment_status"),
        _at(F.floor(uniform(seed, u, "order_time") * YEAR_SECONDS)).alias("order_timestamp"),
    )
    again = orders.filter(uniform(seed, u, "dup_order") < DUPLICATE_ORDER_SHARE).select(
        uuid_like(seed, u, "order_dup").alias("order_id"), "user_id", "order_amount", "payment_status",
        F.timestamp_add("SECOND", (1 + F.floor(uniform(seed, u, "dup_delay") * 30)).cast("long"),
                        F.col("order_timestamp")).alias("order_timestamp"))
    return orders.unionByName(again)
