"""Scores that rank customers by what they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope import config
from funnelscope.functions.keys import micros
from funnelscope.functions.running import Gather, running
from funnelscope.sources.store import written_once

SCORES = 5


def _rated() -> dict:
    """Each score, the column it rates as a whole number, and the width of the slices it is counted in."""
    return {
        "recency_score": (F.coalesce(micros("last_order_at"), F.lit(-2**62)), 3_600_000_000),
        "frequency_score": (F.col("orders"), 1_000),
        "value_score": ((F.col("revenue") * 100).cast("long"), 10_000),
    }


def customer_value_scores(orders_clean: DataFrame) -> DataFrame:
    """Each buyer's last order, number of orders and revenue, each rated from 1 to 5 against all buyers.

    A score is 1 plus the fifths of all buyers who have a smaller value.  Buyers are
    counted per distinct value, which gives the four values where each score goes
    up; every buyer is then compared with those, so buyers are never sorted.
    """
    buyers = written_once(orders_clean.where(F.col("payment_status") == config.SUCCESS).groupBy("user_id").agg(
        F.max("order_timestamp").alias("last_order_at"), F.count(F.lit(1)).alias("orders"),
        F.sum("order_amount").cast("decimal(20,2)").alias("revenue")))
    measures = _rated()
    rated = F.explode(F.array(*[F.struct(F.lit(score).alias("score"), value.alias("value"), F.lit(width).cast(
        "long").alias("width")) for score, (value, width) in measures.items()]))
    values = buyers.select(rated.alias("r")).groupBy("r.score", "r.width", "r.value").agg(
        F.count(F.lit(1)).alias("n"))
    counted = running(values, ["score"], "value", F.col("width"), smaller=Gather(F.col("n"), same_place=False))
    everyone = values.groupBy("score").agg(F.sum("n").alias("buyers"))  # one row per score
    steps = counted.join(F.broadcast(everyone), "score").agg(*[
        F.min(F.when((F.col("score") == score) & (SCORES * F.col("smaller") >= k * F.col("buyers")), F.col("value")))
        .alias(f"{score}_{k}") for score in measures for k in range(1, SCORES)])  # a single row
    return buyers.crossJoin(F.broadcast(steps)).select("user_id", "last_order_at", "orders", "revenue", *[
        (1 + sum(F.coalesce((value >= F.col(f"{score}_{k}")).cast("int"), F.lit(0)) for k in range(1, SCORES)))
        .cast("int").alias(score) for score, (value, _) in measures.items()])
