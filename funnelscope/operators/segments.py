"""Funnel and revenue by segment: device type, traffic source and country.

Everything starts from a per-user base of visiting users.  Events and orders
are each aggregated per user before they are joined, so a very active user
becomes one row before any join, and segment rollups group that base.
Segment tables are small (one row per segment value), so their totals and
flags use windows over the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope import config
from funnelscope.functions.exact import Frac, money_pct, pct, ratio, units


def _total():
    return Window.partitionBy()


# Stage flag columns of the per-user base, in funnel order.
STAGE_FLAGS = ["did_visit", "did_product_view", "did_add_to_cart", "did_checkout", "did_payment"]
_STAGE_USERS = ["users_visit", "users_product_view", "users_add_to_cart", "users_checkout",
                "users_payment"]
_DROPPED = ["dropped_at_product_view", "dropped_at_add_to_cart", "dropped_at_checkout",
            "dropped_at_payment"]
_CONV = ["conv_visit_to_product_view", "conv_product_view_to_cart", "conv_cart_to_checkout",
         "conv_checkout_to_payment"]

DIMENSIONS = {"device": "device_type", "traffic_source": "traffic_source", "country": "country"}


def user_stage_flags(events_clean: DataFrame, stages=config.FUNNEL_STAGES) -> DataFrame:
    """Per user with a funnel event: 0/1 flags for each stage reached."""
    ev = events_clean.filter(F.col("event_name").isin(list(stages)))
    return ev.groupBy("user_id").agg(*[
        F.max(F.when(F.col("event_name") == s, F.lit(1)).otherwise(F.lit(0))).alias(flag)
        for s, flag in zip(stages, STAGE_FLAGS)
    ])


def user_order_stats(orders_clean: DataFrame) -> DataFrame:
    """Per user with clean orders: successful revenue and order counts by status."""
    ok = F.col("payment_status") == config.SUCCESS
    failed = F.col("payment_status") == config.FAILED
    return orders_clean.groupBy("user_id").agg(
        F.sum(F.when(ok, F.col("order_amount"))).alias("revenue"),
        F.count(F.when(ok, F.lit(1))).alias("successful_orders"),
        F.count(F.when(failed, F.lit(1))).alias("failed_orders"),
    )


def segment_user_funnel(users_clean: DataFrame, events_clean: DataFrame,
                        orders_clean: DataFrame) -> DataFrame:
    """One row per clean user with a 'visit' event: segment, stage flags, order figures.

    Users without orders get revenue 0 and zero counts.
    """
    flags = user_stage_flags(events_clean).filter(F.col("did_visit") == 1)
    base = users_clean.select("user_id", "country", "device_type", "traffic_source").join(
        flags, "user_id")
    base = base.join(user_order_stats(orders_clean), "user_id", "left")
    return base.select(
        "user_id", "country", "device_type", "traffic_source",
        *[F.col(f).cast("int").alias(f) for f in STAGE_FLAGS],
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.coalesce("successful_orders", F.lit(0)).cast("long").alias("successful_orders"),
        F.coalesce("failed_orders", F.lit(0)).cast("long").alias("failed_orders"),
    )


def successful_order_mean(orders_clean: DataFrame) -> DataFrame:
    """One row: sum and count of successful clean orders, for the unrounded AOV."""
    ok = F.col("payment_status") == config.SUCCESS
    return orders_clean.agg(
        F.sum(F.when(ok, F.col("order_amount"))).alias("_aov_sum"),
        F.count(F.when(ok, F.lit(1))).alias("_aov_count"),
    )


def segment_funnel(base: DataFrame, orders_clean: DataFrame, dim: str) -> DataFrame:
    """Funnel counts, conversions, revenue and estimated loss per value of `dim`.

    est_revenue_lost = (V - P) * A * P / V, where V and P are the segment's
    visitors and payers and A is the unrounded mean of all successful clean
    orders; it is computed as one exact fraction and rounded once.
    traffic_share_pct is the segment's share of all segments' visitors.
    """
    g = base.groupBy(dim).agg(
        F.count(F.lit(1)).alias("users_visit"),
        *[F.sum(f).cast("long").alias(u) for f, u in zip(STAGE_FLAGS[1:], _STAGE_USERS[1:])],
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("failed_orders").cast("long").alias("total_failed_orders"),
    )
    g = g.crossJoin(F.broadcast(successful_order_mean(orders_clean)))
    v, p = F.col("users_visit"), F.col("users_payment")
    lost = Frac(units(F.col("_aov_sum"), 2) * (v - p) * p, units(F.col("_aov_count"), 0) * v * 100)
    cols = [dim, F.col("users_visit").cast("long").alias("users_visit"), *_STAGE_USERS[1:]]
    cols += [(F.col(a) - F.col(b)).cast("long").alias(d)
             for a, b, d in zip(_STAGE_USERS[:-1], _STAGE_USERS[1:], _DROPPED)]
    cols += [pct(F.col(b), F.col(a)).alias(c)
             for a, b, c in zip(_STAGE_USERS[:-1], _STAGE_USERS[1:], _CONV)]
    cols += [
        pct(p, v).alias("end_to_end_conv_pct"), "total_revenue", "total_failed_orders",
        lost.round(2).alias("est_revenue_lost"),
        pct(v, F.sum(v).over(_total())).alias("traffic_share_pct"),
    ]
    return g.select(*cols)


def segment_device_funnel(base: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Segment funnel by device type, most visitors first."""
    return segment_funnel(base, orders_clean, "device_type").orderBy(
        F.desc("users_visit"), F.asc_nulls_first("device_type"))


def segment_source_funnel(base: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Segment funnel by traffic source, plus a relative quality score, best first.

    source_quality_score = (P / V) / (all P / all V) at 3 places, NULL when
    nobody paid in any source.
    """
    f = segment_funnel(base, orders_clean, "traffic_source")
    v, p = F.col("users_visit"), F.col("users_payment")
    all_v, all_p = F.sum(v).over(_total()), F.sum(p).over(_total())
    return f.withColumn("source_quality_score", ratio(p * all_v, v * all_p, 3).cast("decimal(20,3)")) \
        .orderBy(F.desc_nulls_last("end_to_end_conv_pct"), F.asc_nulls_first("traffic_source"))


def segment_country_funnel(base: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Segment funnel by country (NULL its own row), plus revenue per payer and share.

    aov_by_country = total_revenue / P at 2 places (NULL when P is 0);
    revenue_share_pct = share of all countries' revenue.  Largest loss first.
    """
    f = segment_funnel(base, orders_clean, "country")
    rev = F.col("total_revenue")
    return f.select(
        "*",
        ratio(rev, F.col("users_payment"), 2, num_scale=2).alias("aov_by_country"),
        money_pct(rev, F.sum(rev).over(_total())).alias("revenue_share_pct"),
    ).orderBy(F.desc_nulls_first("est_revenue_lost"), F.asc_nulls_first("country"))


_SUMMARY_COLS = ["users_visit", "users_payment", "end_to_end_conv_pct", "total_revenue",
                 "est_revenue_lost", "traffic_share_pct"]


def segment_summary(device: DataFrame, source: DataFrame, country: DataFrame) -> DataFrame:
    """The three segment tables stacked, each row flagged within its dimension.

    The flag is the first that holds: 'worst_conversion' (conversion equals the
    dimension's minimum), 'best_conversion' (equals the maximum),
    'biggest_revenue_leak' (loss equals the maximum), else 'mid'.  Rounded
    values are compared, ties all get the flag and NULLs never match.
    """
    parts = [
        t.select(F.lit(name).alias("dimension"), F.col(col).alias("segment_value"), *_SUMMARY_COLS)
        for name, col, t in (("device", "device_type", device),
                             ("traffic_source", "traffic_source", source),
                             ("country", "country", country))
    ]
    s = parts[0].unionByName(parts[1]).unionByName(parts[2])
    w = Window.partitionBy("dimension")
    conv, lost = F.col("end_to_end_conv_pct"), F.col("est_revenue_lost")
    flag = (F.when(conv == F.min(conv).over(w), "worst_conversion")
             .when(conv == F.max(conv).over(w), "best_conversion")
             .when(lost == F.max(lost).over(w), "biggest_revenue_leak")
             .otherwise("mid"))
    return s.withColumn("segment_flag", flag)


def segment_highlights(summary: DataFrame) -> DataFrame:
    """Segments flagged worst, best or biggest leak, by dimension then flag."""
    return summary.filter(F.col("segment_flag") != "mid").orderBy(
        "dimension", "segment_flag", F.asc_nulls_first("segment_value")).select(
        "dimension", "segment_value", "users_visit", "end_to_end_conv_pct", "total_revenue",
        "est_revenue_lost", "segment_flag")


def device_conversion_ranking(device: DataFrame) -> DataFrame:
    """Devices from worst to best end-to-end conversion (NULL last)."""
    return device.orderBy(F.asc_nulls_last("end_to_end_conv_pct"), F.asc_nulls_first("device_type")) \
        .select(F.lit("DEVICE CONVERSION RANKING").alias("question"), "device_type", "users_visit",
                "end_to_end_conv_pct", "traffic_share_pct", "total_revenue", "est_revenue_lost")


def source_quality_ranking(source: DataFrame) -> DataFrame:
    """Sources by quality score, best first (NULL first)."""
    return source.orderBy(F.desc_nulls_first("source_quality_score"),
                          F.asc_nulls_first("traffic_source")) \
        .select(F.lit("SOURCE QUALITY RANKING").alias("question"), "traffic_source", "users_visit",
                "end_to_end_conv_pct", "source_quality_score", "total_revenue", "traffic_share_pct")


def country_revenue_leaks(country: DataFrame, k: int = config.COUNTRY_LEAK_TOP_K) -> DataFrame:
    """The k countries with the largest estimated loss (NULL loss first; ties by country)."""
    return country.orderBy(F.desc_nulls_first("est_revenue_lost"), F.asc_nulls_first("country")) \
        .limit(k).select(F.lit("COUNTRY REVENUE LEAK").alias("question"), "country", "users_visit",
                         "end_to_end_conv_pct", "total_revenue", "est_revenue_lost",
                         "revenue_share_pct")


def biggest_opportunity(summary: DataFrame) -> DataFrame:
    """The one segment, in any dimension, with the largest estimated loss."""
    return summary.orderBy(F.desc_nulls_last("est_revenue_lost"), F.asc_nulls_first("dimension"),
                           F.asc_nulls_first("segment_value")).limit(1) \
        .select(F.lit("BIGGEST OPPORTUNITY").alias("question"), "dimension", "segment_value",
                "users_visit", "end_to_end_conv_pct", "est_revenue_lost")


def checkout_abandonment_by_country(base: DataFrame) -> DataFrame:
    """Per country: checkout users, payers, and pct of checkout users who did not pay.

    Stages are independent, so the rate can be negative; NULL without checkouts.
    """
    g = base.groupBy("country").agg(
        F.sum("did_checkout").cast("long").alias("checkout_users"),
        F.sum("did_payment").cast("long").alias("payment_users"),
    )
    c, p = F.col("checkout_users"), F.col("payment_users")
    return g.select("country", "checkout_users", "payment_users",
                    pct(c - p, c).alias("abandonment_rate_pct"))
