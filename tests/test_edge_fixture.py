"""A small hand-made shop with known answers for every rule that has an edge.

All rows are made up for the test.  Dates are in 2024.
"""

from datetime import datetime as dt
from decimal import Decimal as D

import pytest

from funnelscope.operators import cleaning as C
from funnelscope.operators import funnel as FN
from funnelscope.operators import quality as Q
from funnelscope.operators import revenue as R
from funnelscope.operators import segments as S
from funnelscope.sources import schemas

USERS = [
    ("u1", dt(2024, 1, 1), "UK", "mobile", "google"),
    ("u1", dt(2024, 2, 1), "USA", "desktop", "email"),      # later duplicate, dropped
    ("u2", dt(2024, 1, 1), "UK", None, "google"),           # device filled
    ("u3", dt(2024, 1, 1), "USA", "desktop", None),         # source filled
    ("u4", dt(2024, 1, 1), None, "mobile", "email"),        # NULL country
    ("u5", dt(2024, 1, 1), "USA", "tablet", "email"),       # no events
]
EVENTS = [
    ("e01", "u1", "visit", dt(2024, 3, 1, 10, 0, 0), None),
    ("e02", "u1", "visit", dt(2024, 3, 1, 10, 0, 0), None),           # duplicate
    ("e03", "u1", "product_view", dt(2024, 3, 1, 10, 5), "PROD_0001"),
    ("e04", "u1", "add_to_cart", dt(2024, 3, 1, 10, 10), "PROD_0001"),
    ("e05", "u1", "payment", dt(2024, 3, 1, 10, 20), None),           # listed before checkout
    ("e06", "u1", "checkout", dt(2024, 3, 1, 10, 15), None),
    ("e07", "u2", "visit", dt(2024, 3, 1), None),
    ("e08", "u2", "checkout", dt(2024, 3, 8), None),                  # exactly 7 days
    ("e09", "u3", "visit", dt(2024, 3, 1), None),
    ("e10", "u3", "add_to_cart", dt(2024, 3, 8, 0, 0, 0, 500000), None),  # 7 days and 0.5 s
    ("e11", "u4", "visit", dt(2024, 3, 2), None),
    ("e12", "u9", "visit", dt(2024, 3, 2), None),                     # unknown user
]
ORDERS = [
    ("o01", "u1", D("100.00"), "success", dt(2024, 1, 10, 10, 0, 10)),
    ("o02", "u1", D("100.00"), "failed", dt(2024, 1, 10, 10, 0, 50)),    # same minute
    ("o03", "u1", D("100.00"), "success", dt(2024, 1, 10, 10, 1, 5)),    # next minute
    ("o04", "u2", D("5000.00"), "success", dt(2024, 3, 5)),
    ("o05", "u3", D("5000.01"), "success", dt(2024, 3, 6)),
    ("o06", "u5", D("40.00"), "failed", dt(2024, 3, 7)),
    ("o07", "u4", D("60.00"), "success", dt(2024, 3, 8)),
    ("o08", "u4", D("0.00"), "success", dt(2024, 3, 9)),
    ("o09", "u4", None, "success", dt(2024, 3, 10)),
    ("o10", "u9", D("10.00"), "success", dt(2024, 3, 11)),
]


@pytest.fixture(scope="module")
def shop(spark):
    users = spark.createDataFrame(USERS, schemas.USERS)
    events = spark.createDataFrame(EVENTS, schemas.EVENTS)
    orders = spark.createDataFrame(ORDERS, schemas.ORDERS)
    cu = C.clean_users(users)
    ce = C.clean_events(events, cu)
    co = C.clean_orders(orders, cu)
    return dict(users=users, events=events, orders=orders, cu=cu, ce=ce, co=co)


def test_clean_counts(shop):
    assert shop["cu"].count() == 5
    assert shop["ce"].count() == 10
    assert shop["ce"].filter("product_id = 'UNKNOWN_PRODUCT'").count() == 8
    assert sorted(r.order_id for r in shop["co"].collect()) == ["o01", "o03", "o04", "o05", "o06", "o07"]


def test_users_keep_earliest_and_fill(shop):
    rows = {r.user_id: r for r in shop["cu"].collect()}
    assert rows["u1"].country == "UK" and rows["u1"].device_type == "mobile"
    assert rows["u2"].device_type == "unknown"
    assert rows["u3"].traffic_source == "unknown"
    assert rows["u4"].country is None


def test_delay_is_strict(shop):
    delayed = {r.event_id for r in shop["ce"].filter("is_delayed").collect()}
    assert delayed == {"e10"}
    assert shop["ce"].filter("is_out_of_order").count() == 0


def test_quality_report(shop):
    flagged = C.flagged_skipped_funnel(shop["ce"])
    report = Q.data_quality_report(shop["events"], shop["orders"], shop["cu"], shop["ce"],
                                   shop["co"], flagged)
    got = {r.issue: r.records_affected for r in report.collect()}
    expected = [2, 0, 1, 1, 1, 4, 1, 1, 2]
    assert [got[i] for i, _ in Q.QUALITY_ISSUES] == expected
    skipped = {r.user_id: (r.skipped_add_to_cart, r.skipped_product_view) for r in flagged.collect()}
    assert skipped == {"u2": (True, False), "u3": (False, True)}


def test_funnel(shop):
    fm = FN.funnel_stage_metrics(shop["ce"]).orderBy("stage_order").collect()
    assert [r.users_at_stage for r in fm] == [4, 1, 2, 2, 1]
    assert [r.users_dropped for r in fm] == [0, 3, -1, 0, 1]
    assert [r.stage_conversion_pct for r in fm] == [D("100.00"), D("25.00"), D("200.00"),
                                                    D("100.00"), D("50.00")]
    fm_df = FN.funnel_stage_metrics(shop["ce"])
    drop = {r.stage: r for r in FN.funnel_dropoff_revenue(fm_df, shop["co"]).collect()}
    assert set(drop) == {"product_view", "payment"}
    assert drop["product_view"].avg_order_value == D("1315.00")
    assert drop["product_view"].payment_rate == D("0.2500")
    assert drop["product_view"].estimated_revenue_lost == D("986.25")
    assert drop["payment"].estimated_revenue_lost == D("328.75")
    summary = FN.funnel_summary(fm_df, FN.funnel_dropoff_revenue(fm_df, shop["co"]), shop["co"]).collect()
    assert len(summary) == 1
    s = summary[0]
    assert (s.total_revenue, s.avg_order_value, s.failed_payment_pct) == (
        D("10300.01"), D("1716.67"), D("16.67"))
    assert (s.biggest_dropoff_stage, s.total_estimated_revenue_lost) == ("product_view", D("1315.00"))


def test_device_segments_and_flags(shop):
    base = S.segment_user_funnel(shop["cu"], shop["ce"], shop["co"])
    dev = {r.device_type: r for r in S.segment_device_funnel(base, shop["co"]).collect()}
    assert set(dev) == {"mobile", "desktop", "unknown"}
    assert dev["mobile"].users_visit == 2 and dev["mobile"].end_to_end_conv_pct == D("50.00")
    assert dev["mobile"].est_revenue_lost == D("1026.00")
    assert dev["desktop"].end_to_end_conv_pct == D("0.00")
    summary = S.segment_summary(S.segment_device_funnel(base, shop["co"]),
                                S.segment_source_funnel(base, shop["co"]),
                                S.segment_country_funnel(base, shop["co"]))
    flags = {r.segment_value: r.segment_flag for r in summary.filter("dimension = 'device'").collect()}
    assert flags == {"mobile": "best_conversion", "desktop": "worst_conversion",
                     "unknown": "worst_conversion"}


def test_revenue(shop):
    co, cu = shop["co"], shop["cu"]
    ro = R.revenue_overall(co).collect()[0]
    assert (ro.total_revenue, ro.aov, ro.failed_payment_revenue_lost) == (
        D("10260.01"), D("2052.00"), D("40.00"))
    monthly = {r.month_label: r for r in R.revenue_monthly_trend(co).collect()}
    assert set(monthly) == {"Jan 2024", "Mar 2024"}
    assert monthly["Jan 2024"].monthly_revenue == D("200.00")
    assert monthly["Mar 2024"].monthly_revenue == D("10060.01")
    assert monthly["Mar 2024"].mom_revenue_change == D("9860.01")
    assert monthly["Mar 2024"].mom_revenue_change_pct == D("4930.01")
    base = S.segment_user_funnel(cu, shop["ce"], co)
    dev = R.revenue_by_device(co, cu, S.segment_device_funnel(base, co))
    src = R.revenue_by_source(co, cu, S.segment_source_funnel(base, co))
    cty = R.revenue_by_country(co, cu, S.segment_country_funnel(base, co))
    summary = R.revenue_summary(R.revenue_overall(co), dev, src, cty,
                                R.revenue_monthly_trend(co)).collect()[0]
    assert summary.top_device_by_aov == "tablet"
    assert summary.most_efficient_country is None


def test_empty_inputs(spark):
    users = spark.createDataFrame([], schemas.USERS)
    events = spark.createDataFrame([], schemas.EVENTS)
    orders = spark.createDataFrame([], schemas.ORDERS)
    cu = C.clean_users(users)
    ce = C.clean_events(events, cu)
    co = C.clean_orders(orders, cu)
    fm = FN.funnel_stage_metrics(ce)
    assert fm.count() == 0
    assert FN.funnel_summary(fm, FN.funnel_dropoff_revenue(fm, co), co).count() == 0
    ro = R.revenue_overall(co).collect()[0]
    assert ro.total_orders == 0 and ro.total_revenue == D("0.00") and ro.aov is None
    assert ro.failed_payment_rate_pct is None
