"""What each kind of event contributes to payment, by a Markov chain over users' steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.running import Gather, running
from funnelscope.sources.store import written_once

PAYMENT = "payment"
SCHEMA = ("event_name string, journeys long, payment_rate double, rate_without double, "
          "payments_lost_pct decimal(20,4)")


def moves(paths: DataFrame) -> DataFrame:
    """(before, after, n): how often one step follows another; NULL is a journey's start or its end unpaid.

    A journey ends with a payment, and the next one starts after it.
    """
    none = F.array(F.lit(None).cast("string"))
    pairs = paths.where("size(steps) > 0").select(F.explode(F.arrays_zip(
        F.concat(none, "steps").alias("before"), F.concat("steps", none).alias("after"))).alias("move")).select("move.*")
    return pairs.where(~F.coalesce(F.col("before") == PAYMENT, F.lit(False)) | F.col("after").isNotNull()).groupBy(
        F.nullif("before", F.lit(PAYMENT)).alias("before"), "after").agg(F.count(F.lit(1)).alias("n"))


def journeys_with(paths: DataFrame) -> DataFrame:
    """(event_name, journeys): the number of journeys that contain each name."""
    steps = paths.select("user_id", F.posexplode("steps").alias("place", "event_name"))
    numbered = running(steps, ["user_id"], "place", 10_000, journey=Gather(
        (F.col("event_name") == PAYMENT).cast("long"), same_place=False))
    return numbered.select("user_id", "journey", "event_name").distinct().groupBy("event_name").agg(
        F.count(F.lit(1)).alias("journeys"))


def removal_effects(counted: list[tuple]) -> tuple[float, dict[str, float]]:
    """The chance of payment, and what it would be without each step, from (before, after, n) rows.

    Without a step, everybody who would reach it gives up.  What is lost is the
    chance of ever reaching the step times the chance of payment from there, and
    both come from the expected number of visits to every state.
    """
    states = {None: 0}
    for before, _, _ in counted:
        states.setdefault(before, len(states))
    step, pays = np.zeros((len(states), len(states))), np.zeros(len(states))
    total = np.zeros(len(states))
    for before, after, n in counted:
        total[states[before]] += n
        if after == PAYMENT:
            pays[states[before]] += n
        elif after is not None:
            step[states[before], states[after]] += n
    visits = np.linalg.inv(np.eye(len(states)) - step / total[:, None])
    paid = visits @ (pays / total)
    reached = visits[0] / np.diag(visits)
    return pays.sum() / total[0], {
        name: max(0.0, float(paid[0] - reached[i] * paid[i])) for name, i in states.items() if name is not None}


def step_contribution(user_paths: DataFrame, most_names: int = 2_000) -> DataFrame:
    """Per event name: the share of payments lost if users gave up on reaching it.

    Spark counts the moves between names over all users.  What the driver solves
    has one unknown per distinct name, a vocabulary that doesn't grow with the
    events; more than `most_names` of them raise an error.
    """
    spark = user_paths.sparkSession
    paths = written_once(user_paths.select(
        "user_id", F.filter("steps_taken", lambda s: s.isNotNull()).alias("steps")))
    journeys = journeys_with(paths).where(F.col("event_name") != PAYMENT).limit(most_names + 1).collect()
    if len(journeys) > most_names:
        raise ValueError(f"more than {most_names} distinct event names")
    if not journeys:
        return spark.createDataFrame([], SCHEMA)
    rate, without = removal_effects([tuple(r) for r in moves(paths).collect()])
    rows = [(r.event_name, r.journeys, float(rate), without[r.event_name]) for r in journeys]
    found = spark.createDataFrame(rows, "event_name string, journeys long, payment_rate double, rate_without double")
    return found.withColumn("payments_lost_pct", F.round(
        100 * (1 - F.col("rate_without") / F.nullif("payment_rate", F.lit(0.0))), 4).cast("decimal(20,4)"))
