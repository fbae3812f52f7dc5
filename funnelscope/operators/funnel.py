"""The five-stage purchase funnel: reach per stage, drop-off and its price.

Stages are counted independently: a user is at a stage when they have an event
of that exact name, in any order and at any time.  Drops can therefore be
negative and conversion can exceed 100%.  A stage nobody reached has no row,
and "previous" and "first" skip it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope import config
from funnelscope.functions.exact import mean, pct, ratio
from funnelscope.operators.cleaning import drop_orphans


def _all_stages():
    return Window.orderBy("stage_order").rowsBetween(Window.unboundedPreceding,
                                                     Window.unboundedFollowing)


def stages_frame(spark: SparkSession, stages=config.FUNNEL_STAGES) -> DataFrame:
    """(stage_order, stage) for the ordered stage names, numbered from 1."""
    return spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(stages)], "stage_order int, stage string")


def stage_users(events: DataFrame, stages=config.FUNNEL_STAGES,
                users_clean: DataFrame | None = None) -> DataFrame:
    """(stage, users_at_stage): distinct users with an event of each stage name.

    Repeated events cannot change the result, so raw events do as well as clean
    ones when `users_clean` names the known users.  Distinct (stage, user) pairs
    are found first, so a very active user sends a few rows from each task.
    """
    pairs = (events.filter(F.col("event_name").isin(list(stages)))
             .select(F.col("event_name").alias("stage"), "user_id").distinct())
    if users_clean is not None:
        pairs = drop_orphans(pairs, users_clean)
    return pairs.groupBy("stage").agg(F.count(F.lit(1)).alias("users_at_stage"))


def funnel_stage_metrics(events: DataFrame, stages=config.FUNNEL_STAGES,
                         users_clean: DataFrame | None = None) -> DataFrame:
    """Per reached stage: users, previous stage's users, drops and three rates.

    `events` and `users_clean` are as in `stage_users`.
    """
    spark = events.sparkSession
    counts = stage_users(events, stages, users_clean).join(
        F.broadcast(stages_frame(spark, stages)), "stage")
    w = Window.orderBy("stage_order")
    m = (counts.withColumn("prev_stage_users", F.lag("users_at_stage").over(w))
               .withColumn("_first", F.first("users_at_stage").over(_all_stages())))
    n, p = F.col("users_at_stage"), F.col("prev_stage_users")
    first = p.isNull()
    return m.select(
        F.col("stage_order").cast("int").alias("stage_order"), "stage",
        n.cast("long").alias("users_at_stage"), p.cast("long").alias("prev_stage_users"),
        F.when(first, F.lit(0)).otherwise(p - n).cast("long").alias("users_dropped"),
        F.when(first, F.lit(100).cast("decimal(20,2)")).otherwise(pct(n, p)).alias("stage_conversion_pct"),
        F.when(first, F.lit(0).cast("decimal(20,2)")).otherwise(pct(p - n, p)).alias("stage_dropoff_pct"),
        pct(n, F.col("_first")).alias("overall_conversion_pct"),
    )


def _clean_aov(orders_clean: DataFrame) -> DataFrame:
    """One row: avg_order_value of successful, non-anomalous orders (2 places)."""
    ok = (F.col("payment_status") == config.SUCCESS) & ~F.col("is_anomalous")
    return orders_clean.agg(
        F.sum(F.when(ok, F.col("order_amount"))).alias("_s"),
        F.count(F.when(ok, F.lit(1))).alias("_c"),
    ).select(mean(F.col("_s"), F.col("_c")).alias("avg_order_value"))


def _payment_rate(stage_metrics: DataFrame) -> DataFrame:
    """One row: users at payment / users at visit, 4 places (NULL if either is absent)."""
    v = F.max(F.when(F.col("stage") == "visit", F.col("users_at_stage")))
    pay = F.max(F.when(F.col("stage") == "payment", F.col("users_at_stage")))
    return stage_metrics.agg(ratio(pay, v, 4).alias("payment_rate"))


def funnel_dropoff_revenue(stage_metrics: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Revenue lost at each stage that loses users.

    estimated_revenue_lost = users_dropped * avg_order_value * payment_rate,
    each factor rounded first (AOV to 2 places, rate to 4), the product to 2.
    """
    scalars = _clean_aov(orders_clean).crossJoin(_payment_rate(stage_metrics))
    dropped = stage_metrics.filter(F.col("users_dropped") > 0)
    est = F.round(F.col("users_dropped").cast("decimal(20,0)") * F.col("avg_order_value")
                  * F.col("payment_rate"), 2).cast("decimal(20,2)")
    return dropped.crossJoin(F.broadcast(scalars)).select(
        "stage_order", "stage", "users_dropped",
        F.col("avg_order_value").cast("decimal(20,2)").alias("avg_order_value"),
        F.col("payment_rate").cast("decimal(20,4)").alias("payment_rate"),
        est.alias("estimated_revenue_lost"),
    )


def order_totals(orders_clean: DataFrame) -> DataFrame:
    """One row of order totals over all clean orders, any status."""
    failed = F.col("payment_status") == config.FAILED
    return orders_clean.agg(
        F.sum("order_amount").alias("_sum"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(failed, F.lit(1))).alias("failed_orders"),
        F.sum(F.when(failed, F.col("order_amount")).otherwise(F.lit(0))).alias("_failed_sum"),
    )


def funnel_summary(stage_metrics: DataFrame, dropoff: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """One row, or none when nobody visited or nobody paid.

    Revenue here covers all clean orders, failed ones included.  The biggest
    drop-off is the stage with most users dropped, the earlier stage on ties.
    """
    sm = stage_metrics
    head = sm.agg(
        F.max(F.when(F.col("stage") == "visit", F.col("users_at_stage"))).alias("total_visitors"),
        F.max(F.when(F.col("stage") == "payment", F.col("users_at_stage"))).alias("total_converters"),
        F.min(F.struct(-F.col("users_dropped"), F.col("stage_order"), F.col("stage"),
                       F.col("users_dropped").alias("d"))).alias("_worst"),
    ).filter(F.col("total_visitors").isNotNull() & F.col("total_converters").isNotNull())
    est = dropoff.agg(F.sum("estimated_revenue_lost").alias("total_estimated_revenue_lost"))
    tot = order_totals(orders_clean)
    return head.crossJoin(tot).crossJoin(est).select(
        F.col("total_visitors").cast("long").alias("total_visitors"),
        F.col("total_converters").cast("long").alias("total_converters"),
        pct(F.col("total_converters"), F.col("total_visitors")).alias("end_to_end_conversion_pct"),
        F.col("_sum").cast("decimal(20,2)").alias("total_revenue"),
        mean(F.col("_sum"), F.col("total_orders")).alias("avg_order_value"),
        "total_orders", "failed_orders",
        pct(F.col("failed_orders"), F.col("total_orders")).alias("failed_payment_pct"),
        F.coalesce("_failed_sum", F.lit(0)).cast("decimal(20,2)").alias("revenue_lost_to_failures"),
        F.col("_worst.stage").alias("biggest_dropoff_stage"),
        F.col("_worst.d").cast("long").alias("biggest_dropoff_users"),
        F.col("total_estimated_revenue_lost").cast("decimal(20,2)").alias("total_estimated_revenue_lost"),
    )


def funnel_stage_report(stage_metrics: DataFrame) -> DataFrame:
    """Stage metrics for display, in stage order, with relabelled rate columns.

    Display labels: stage_to_next_pct 'stage→next %', drop_off_pct 'drop-off %',
    overall_pct 'overall %'.
    """
    return stage_metrics.orderBy("stage_order").select(
        "stage_order", "stage", "users_at_stage", "users_dropped",
        F.col("stage_conversion_pct").alias("stage_to_next_pct"),
        F.col("stage_dropoff_pct").alias("drop_off_pct"),
        F.col("overall_conversion_pct").alias("overall_pct"),
    )


def funnel_dropoff_report(dropoff: DataFrame) -> DataFrame:
    """Drop-off revenue for display, with the payment rate as a percentage."""
    return dropoff.orderBy("stage_order").select(
        "stage", "users_dropped", "avg_order_value",
        F.round(F.col("payment_rate") * 100, 2).cast("decimal(20,2)").alias("payment_conv_pct"),
        "estimated_revenue_lost",
    )


# Identifier name -> display label of the executive funnel report.
EXECUTIVE_LABELS = {
    "total_visitors": "total visitors",
    "total_converters": "total converters",
    "end_to_end_conv_pct": "end-to-end conv %",
    "actual_revenue_usd": "actual revenue ($)",
    "aov_usd": "AOV ($)",
    "total_orders": "total orders",
    "failed_orders": "failed orders",
    "failed_payment_pct": "failed payment %",
    "lost_to_failures_usd": "lost to failures ($)",
    "worst_stage": "worst stage",
    "users_lost_there": "users lost there",
    "total_est_lost_usd": "total est. lost ($)",
}


def funnel_executive_report(summary: DataFrame) -> DataFrame:
    """The funnel summary under executive identifier names (labels in EXECUTIVE_LABELS)."""
    return summary.select(
        "total_visitors", "total_converters",
        F.col("end_to_end_conversion_pct").alias("end_to_end_conv_pct"),
        F.col("total_revenue").alias("actual_revenue_usd"),
        F.col("avg_order_value").alias("aov_usd"),
        "total_orders", "failed_orders", "failed_payment_pct",
        F.col("revenue_lost_to_failures").alias("lost_to_failures_usd"),
        F.col("biggest_dropoff_stage").alias("worst_stage"),
        F.col("biggest_dropoff_users").alias("users_lost_there"),
        F.col("total_estimated_revenue_lost").alias("total_est_lost_usd"),
    )


__all__ = [
    "funnel_stage_metrics", "funnel_dropoff_revenue", "funnel_summary",
    "funnel_stage_report", "funnel_dropoff_report", "funnel_executive_report",
    "stage_users", "stages_frame", "order_totals",
]
