"""Data quality: profiles of the clean tables and the nine-row cleaning report.

Each table is scanned once, with all of its counts in one aggregate; the
one-row results are then joined and unpivoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope import config
from funnelscope.functions.exact import mean, pct


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def users_profile(users_clean: DataFrame) -> DataFrame:
    """Rows of clean users and how many device and source values read 'unknown'.

    Values that were already 'unknown' before filling count too.
    """
    return users_clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(F.col("device_type") == config.UNKNOWN).alias("null_device_filled"),
        _count_if(F.col("traffic_source") == config.UNKNOWN).alias("null_source_filled"),
    ).select(F.lit("clean_users").alias("table_name"), "*")


def events_profile(events_clean: DataFrame) -> DataFrame:
    return events_clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(F.col("is_out_of_order")).alias("flagged_out_of_order"),
        _count_if(F.col("is_delayed")).alias("flagged_delayed"),
        _count_if(F.col("product_id") == config.UNKNOWN_PRODUCT).alias("unknown_product"),
    ).select(F.lit("clean_events").alias("table_name"), "*")


def skipped_funnel_profile(flagged: DataFrame) -> DataFrame:
    return flagged.agg(
        F.count(F.lit(1)).alias("users_with_skipped_steps"),
        _count_if(F.col("skipped_add_to_cart")).alias("skipped_add_to_cart"),
        _count_if(F.col("skipped_product_view")).alias("skipped_product_view"),
    ).select(F.lit("flagged_skipped_funnel").alias("table_name"), "*")


def orders_profile(orders_clean: DataFrame) -> DataFrame:
    """Counts by status and anomaly, failure rate, successful revenue and its mean.

    total_revenue and avg_order_value are NULL when no order succeeded.
    """
    ok = F.col("payment_status") == config.SUCCESS
    g = orders_clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(F.col("payment_status") == config.FAILED).alias("failed_payments"),
        _count_if(ok).alias("successful_payments"),
        _count_if(F.col("is_anomalous")).alias("anomalous_orders"),
        F.sum(F.when(ok, F.col("order_amount"))).alias("_rev"),
    )
    return g.select(
        F.lit("clean_orders").alias("table_name"), "total_rows", "failed_payments",
        "successful_payments", "anomalous_orders",
        pct(F.col("failed_payments"), F.col("total_rows")).alias("failed_payment_pct"),
        F.col("_rev").cast("decimal(20,2)").alias("total_revenue"),
        mean(F.col("_rev"), F.col("successful_payments")).alias("avg_order_value"),
    )


# The report's issues in order, with the action each one records.
QUALITY_ISSUES = [
    ("duplicate_events_removed", "Removed"),
    ("out_of_order_events_flagged", "Flagged"),
    ("delayed_events_flagged", "Flagged"),
    ("null_device_filled", "Filled as unknown"),
    ("null_traffic_source_filled", "Filled as unknown"),
    ("duplicate_orders_removed", "Removed"),
    ("failed_payments_flagged", "Flagged"),
    ("anomalous_order_amounts_flagged", "Flagged"),
    ("users_with_skipped_funnel_steps", "Flagged"),
]


def data_quality_report(events_raw: DataFrame, orders_raw: DataFrame, users_clean: DataFrame,
                        events_clean: DataFrame, orders_clean: DataFrame,
                        flagged: DataFrame) -> DataFrame:
    """Nine rows of (issue, records_affected, action_taken), largest count first.

    "Removed" counts are raw minus clean rows, so they include orphans and
    invalid amounts as well as duplicates.
    """
    def n(df, alias):
        return df.agg(F.count(F.lit(1)).alias(alias))

    ue = users_profile(users_clean).select("null_device_filled", "null_source_filled")
    ee = events_profile(events_clean).select(F.col("total_rows").alias("_ce"),
                                             "flagged_out_of_order", "flagged_delayed")
    oe = orders_profile(orders_clean).select(F.col("total_rows").alias("_co"), "failed_payments",
                                             "anomalous_orders")
    one = (n(events_raw, "_re").crossJoin(n(orders_raw, "_ro")).crossJoin(ue).crossJoin(ee)
           .crossJoin(oe).crossJoin(n(flagged, "_fl")))
    values = [
        F.col("_re") - F.col("_ce"), F.col("flagged_out_of_order"), F.col("flagged_delayed"),
        F.col("null_device_filled"), F.col("null_source_filled"), F.col("_ro") - F.col("_co"),
        F.col("failed_payments"), F.col("anomalous_orders"), F.col("_fl"),
    ]
    rows = F.array(*[
        F.struct(F.lit(issue).alias("issue"), v.cast("long").alias("records_affected"),
                 F.lit(action).alias("action_taken"), F.lit(i).alias("_pos"))
        for i, ((issue, action), v) in enumerate(zip(QUALITY_ISSUES, values))
    ])
    return one.select(F.inline(rows)).orderBy(F.desc("records_affected"), "_pos").drop("_pos")
