"""Revenue: totals, per-segment and monthly breakdowns, and failed payments.

Per-segment revenue covers the clean orders of every known user, visitors or
not.  Orders are first reduced to one row per user (a partial aggregate, so a
user with many orders costs one row per task), then joined to the user's
segment and grouped; the small result is then joined to the segment funnel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope import config
from funnelscope.functions.exact import mean, money_pct, pct, ratio
from funnelscope.functions.keys import month_start

def _total():
    return Window.partitionBy()


def _ok():
    return F.col("payment_status") == config.SUCCESS


def _failed():
    return F.col("payment_status") == config.FAILED


def _order_sums(amount="order_amount", count=None):
    """Aggregates over orders (or over per-user partial sums when `count` is given)."""
    if count is None:
        return [
            F.count(F.lit(1)).alias("total_orders"),
            F.count(F.when(_ok(), F.lit(1))).alias("successful_orders"),
            F.count(F.when(_failed(), F.lit(1))).alias("failed_orders"),
            F.sum(F.when(_ok(), F.col(amount)).otherwise(F.lit(0))).alias("total_revenue"),
            F.sum(F.when(_failed(), F.col(amount)).otherwise(F.lit(0))).alias("failed_payment_revenue_lost"),
            F.sum(F.col(amount)).alias("_all_amount"),
        ]
    return [F.sum(c).alias(c) for c in ("total_orders", "successful_orders", "failed_orders",
                                         "total_revenue", "failed_payment_revenue_lost",
                                         "_all_amount")]


def _typed(df: DataFrame, extra=()) -> list:
    return [
        *extra,
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("successful_orders").cast("long").alias("successful_orders"),
        F.col("failed_orders").cast("long").alias("failed_orders"),
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
        F.coalesce("failed_payment_revenue_lost", F.lit(0)).cast("decimal(20,2)")
        .alias("failed_payment_revenue_lost"),
        mean(F.col("total_revenue"), F.col("successful_orders")).alias("aov"),
    ]


def revenue_overall(orders_clean: DataFrame) -> DataFrame:
    """One row of revenue totals: counts, successful and failed revenue, rates, anomalies."""
    g = orders_clean.agg(
        *_order_sums(),
        F.count(F.when(F.col("is_anomalous"), F.lit(1))).alias("anomalous_orders"),
        F.sum(F.when(F.col("is_anomalous"), F.col("order_amount")).otherwise(F.lit(0))).alias("_anom"),
    )
    return g.select(
        *_typed(g),
        mean(F.col("failed_payment_revenue_lost"), F.col("failed_orders")).alias("avg_failed_order_value"),
        pct(F.col("failed_orders"), F.col("total_orders")).alias("failed_payment_rate_pct"),
        money_pct(F.col("failed_payment_revenue_lost"), F.col("_all_amount")).alias("failed_revenue_rate_pct"),
        F.col("anomalous_orders").cast("long").alias("anomalous_orders"),
        F.coalesce("_anom", F.lit(0)).cast("decimal(20,2)").alias("anomalous_revenue"),
    )


def user_order_sums(orders_clean: DataFrame) -> DataFrame:
    """Per user: order counts and sums by status (one row per user with orders)."""
    return orders_clean.groupBy("user_id").agg(*_order_sums())


def orders_with_segments(orders_clean: DataFrame, users_clean: DataFrame) -> DataFrame:
    """Per-user order sums joined to the user's device, source and country."""
    return user_order_sums(orders_clean).join(
        users_clean.select("user_id", "device_type", "traffic_source", "country"), "user_id")


def revenue_by(orders_clean: DataFrame, users_clean: DataFrame, segment: DataFrame,
               dim: str) -> DataFrame:
    """Revenue metrics per value of `dim`, with the segment funnel's context columns.

    The segment row is matched by plain equality, so a NULL segment value gets
    NULL funnel context.
    """
    g = orders_with_segments(orders_clean, users_clean).groupBy(dim).agg(
        *_order_sums(count=True))
    ctx = segment.select(F.col(dim).alias("_seg"), "end_to_end_conv_pct", "users_visit",
                         "traffic_share_pct")
    rev = F.col("total_revenue")
    out = g.select(
        *_typed(g, [dim]),
        pct(F.col("failed_orders"), F.col("total_orders")).alias("failed_payment_rate_pct"),
        money_pct(rev, F.sum(rev).over(_total())).alias("revenue_share_pct"),
    )
    return out.join(ctx, out[dim] == ctx["_seg"], "left").drop("_seg")


def _per_visitor(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue_per_visitor",
                         ratio(F.col("total_revenue"), F.col("users_visit"), 2, num_scale=2))


def revenue_by_device(orders_clean, users_clean, device_funnel) -> DataFrame:
    return revenue_by(orders_clean, users_clean, device_funnel, "device_type").orderBy(
        F.desc("total_revenue"), F.asc_nulls_first("device_type"))


def revenue_by_source(orders_clean, users_clean, source_funnel) -> DataFrame:
    """Per source, plus revenue_per_visitor and the source quality score."""
    r = _per_visitor(revenue_by(orders_clean, users_clean, source_funnel, "traffic_source"))
    q = source_funnel.select(F.col("traffic_source").alias("_seg"), "source_quality_score")
    r = r.join(q, r["traffic_source"] == q["_seg"], "left").drop("_seg")
    return r.orderBy(F.desc_nulls_first("revenue_per_visitor"), F.asc_nulls_first("traffic_source"))


def revenue_by_country(orders_clean, users_clean, country_funnel) -> DataFrame:
    """Per country (NULL its own row), plus revenue_per_visitor."""
    return _per_visitor(revenue_by(orders_clean, users_clean, country_funnel, "country")).orderBy(
        F.desc("total_revenue"), F.asc_nulls_first("country"))


def revenue_monthly_trend(orders_clean: DataFrame) -> DataFrame:
    """Per calendar month with orders: counts, revenue, AOV, failure rate, change.

    Clean orders without a time form one NULL-month row after all months.
    The change compares with the previous row in month order; months without
    orders have no row.
    """
    g = orders_clean.groupBy(month_start("order_timestamp").alias("month")).agg(*_order_sums())
    w = Window.orderBy(F.asc_nulls_last("month"))
    rev = F.col("total_revenue").cast("decimal(20,2)")
    prev = F.lag(rev).over(w)
    change = (rev - prev).cast("decimal(20,2)")
    return g.select(
        "month",
        F.date_format("month", "MMM yyyy").alias("month_label"),
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("successful_orders").cast("long").alias("successful_orders"),
        F.col("failed_orders").cast("long").alias("failed_orders"),
        rev.alias("monthly_revenue"),
        F.col("failed_payment_revenue_lost").cast("decimal(20,2)").alias("monthly_failed_revenue"),
        mean(F.col("total_revenue"), F.col("successful_orders")).alias("monthly_aov"),
        pct(F.col("failed_orders"), F.col("total_orders")).alias("failed_payment_rate_pct"),
        change.alias("mom_revenue_change"),
        money_pct(change, prev).alias("mom_revenue_change_pct"),
    ).orderBy(F.asc_nulls_last("month"))


def _top(name: str, metric: str):
    """Aggregate: `name` of the row with the largest metric, a NULL metric first,
    then the smallest name (NULL first)."""
    key = F.struct(F.col(metric).isNotNull(), -F.col(metric), F.col(name).isNotNull(),
                   F.col(name).alias("n"))
    return F.min(key)["n"]


def revenue_summary(overall: DataFrame, device: DataFrame, source: DataFrame,
                    country: DataFrame, monthly: DataFrame) -> DataFrame:
    """One row: overall totals plus the top segment and month for each metric."""
    d = device.agg(
        _top("device_type", "total_revenue").alias("top_device_by_revenue"),
        _top("device_type", "aov").alias("top_device_by_aov"),
        _top("device_type", "failed_payment_rate_pct").alias("worst_device_failed_payments"))
    s = source.agg(
        _top("traffic_source", "total_revenue").alias("top_source_by_revenue"),
        _top("traffic_source", "revenue_per_visitor").alias("most_efficient_source"),
        _top("traffic_source", "failed_payment_rate_pct").alias("worst_source_failed_payments"))
    c = country.agg(
        _top("country", "total_revenue").alias("top_country_by_revenue"),
        _top("country", "revenue_per_visitor").alias("most_efficient_country"),
        _top("country", "failed_payment_revenue_lost").alias("country_biggest_payment_loss"))
    month_key = [F.col("month").isNull(), F.col("month"), F.col("month_label").alias("label")]
    m = monthly.agg(
        F.min(F.struct(-F.col("monthly_revenue"), *month_key))["label"].alias("best_revenue_month"),
        F.min(F.struct(F.col("monthly_revenue"), *month_key))["label"].alias("worst_revenue_month"),
        F.sum("failed_payment_rate_pct").alias("_rate_sum"),
        F.count("failed_payment_rate_pct").alias("_rate_n"),
    )
    o = overall.select("total_orders", "successful_orders", "failed_orders", "total_revenue",
                       "failed_payment_revenue_lost", "aov", "failed_payment_rate_pct",
                       "failed_revenue_rate_pct")
    return o.crossJoin(d).crossJoin(s).crossJoin(c).crossJoin(m).select(
        *o.columns, *d.columns, *s.columns, *c.columns, "best_revenue_month", "worst_revenue_month",
        mean(F.col("_rate_sum"), F.col("_rate_n")).alias("avg_monthly_failed_rate_pct"))


def device_revenue_report(device: DataFrame) -> DataFrame:
    return device.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("device_type")).select(
        F.lit("REVENUE BY DEVICE").alias("report"), "device_type", "total_orders", "total_revenue",
        "aov", "failed_payment_revenue_lost", "failed_payment_rate_pct", "revenue_share_pct",
        "end_to_end_conv_pct")


def source_efficiency_report(source: DataFrame) -> DataFrame:
    return source.orderBy(F.desc_nulls_first("revenue_per_visitor"),
                          F.asc_nulls_first("traffic_source")).select(
        F.lit("SOURCE EFFICIENCY").alias("report"), "traffic_source", "total_revenue",
        "revenue_per_visitor", "aov", "failed_payment_revenue_lost", "failed_payment_rate_pct",
        "source_quality_score")


def country_revenue_report(country: DataFrame) -> DataFrame:
    return country.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("country")).select(
        F.lit("COUNTRY REVENUE").alias("report"), "country", "total_revenue", "aov",
        "revenue_per_visitor", "failed_payment_revenue_lost", "failed_payment_rate_pct",
        "revenue_share_pct")


def monthly_trend_report(monthly: DataFrame) -> DataFrame:
    return monthly.orderBy(F.asc_nulls_last("month")).select(
        F.lit("MONTHLY TREND").alias("report"), "month_label", "monthly_revenue", "monthly_aov",
        "failed_payment_rate_pct", "mom_revenue_change", "mom_revenue_change_pct")


def failed_payment_loss_ranking(device: DataFrame, source: DataFrame, country: DataFrame) -> DataFrame:
    """Every device, source and country segment by revenue lost to failed payments."""
    parts = [
        t.select(F.lit(label).alias("report"), F.col(col).alias("segment"),
                 "failed_payment_revenue_lost", "failed_payment_rate_pct")
        for label, col, t in (("FAILED PAYMENT LOSS BY DEVICE", "device_type", device),
                              ("FAILED PAYMENT LOSS BY SOURCE", "traffic_source", source),
                              ("FAILED PAYMENT LOSS BY COUNTRY", "country", country))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).orderBy(
        F.desc_nulls_last("failed_payment_revenue_lost"), "report", F.asc_nulls_first("segment"))


def payment_failure_by_device_source(orders_clean: DataFrame, users_clean: DataFrame) -> DataFrame:
    """Failure rate per (device, source) pair and its distance above the overall rate.

    excess_pts = pair rate - overall rate, both rounded to 2 places first.
    """
    g = orders_with_segments(orders_clean, users_clean).groupBy(
        "device_type", "traffic_source").agg(
        F.sum("total_orders").cast("long").alias("total_orders"),
        F.sum("failed_orders").cast("long").alias("failed_orders"))
    t, f = F.col("total_orders"), F.col("failed_orders")
    rate = pct(f, t)
    overall = pct(F.sum(f).over(_total()), F.sum(t).over(_total()))
    return g.select("device_type", "traffic_source", "total_orders", "failed_orders",
                    rate.alias("failure_rate_pct"),
                    (rate - overall).cast("decimal(20,2)").alias("excess_pts"))
