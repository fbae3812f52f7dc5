"""Reports whose inputs are missing: no clean orders, or no average order value."""

from decimal import Decimal

from funnelscope.operators.funnel import funnel_summary
from funnelscope.operators.scenarios import what_if_checkout_conversion

PARAMS = "scenario_id long, scenario_name string, ease_of_fix string, rate decimal(6,4), segment string, target_segment string"


def test_no_clean_orders_lose_no_revenue_to_failures(spark):
    stages = spark.createDataFrame(
        [(1, "visit", 10, 0), (5, "payment", 4, 6)],
        "stage_order int, stage string, users_at_stage long, users_dropped long")
    dropoff = spark.createDataFrame([], "estimated_revenue_lost decimal(20,2)")
    orders = spark.createDataFrame([], "order_amount decimal(10,2), payment_status string")
    row = funnel_summary(stages, dropoff, orders).first()
    assert (row.total_orders, row.revenue_lost_to_failures, row.total_revenue) == (0, Decimal("0.00"), None)


def test_without_order_value_nobody_counts_as_affected(spark):
    params = spark.createDataFrame([(1, "checkout", "medium", Decimal("0.0500"), None, None)], PARAMS)
    schema = "baseline_revenue decimal(20,2), checkout_users long, aov decimal(20,2)"
    for aov, users in ((None, None), (Decimal("30.00"), Decimal("5.00"))):
        baseline = spark.createDataFrame([(Decimal("0.00"), 100, aov)], schema)
        assert what_if_checkout_conversion(baseline, params).first().users_impacted == users
