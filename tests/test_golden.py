"""Scenario and priority formulas on fixed figures with known results.

The inputs are one published run's aggregates, typed in as one-row tables;
the expected values were worked out by hand from the formulas.
"""

from decimal import Decimal as D

import pytest

from funnelscope.operators import priority as P
from funnelscope.operators import scenarios as W


@pytest.fixture(scope="module")
def inputs(spark):
    baseline = spark.createDataFrame(
        [(D("6545125.83"), 50000, 11859, 6328, D("0.1266"), D("382.33"), 3047, D("1198640.57"),
          D("0.5336"))],
        "baseline_revenue decimal(20,2), total_visitors long, checkout_users long, "
        "payment_converters long, end_to_end_conv_rate decimal(20,4), aov decimal(20,2), "
        "failed_orders long, failed_payment_rev_lost decimal(20,2), checkout_to_payment_rate decimal(20,4)")
    params = spark.createDataFrame(
        [(1, "checkout", "medium", D("0.0500"), None, None),
         (2, "recovery", "high", D("0.1000"), None, None),
         (3, "mobile", "low-to-medium", D("0.0100"), "mobile", None),
         (4, "source", "high", None, None, None),
         (5, "abandonment", "medium", None, None, None)],
        "scenario_id long, scenario_name string, ease_of_fix string, rate decimal(6,4), "
        "segment string, target_segment string")
    device = spark.createDataFrame([("mobile", 29237)], "device_type string, users_visit long")
    source = spark.createDataFrame(
        [("google", 16930, D("294.87"), D("0.977")), ("instagram", 12000, D("310.00"), D("1.014"))],
        "traffic_source string, users_visit long, revenue_per_visitor decimal(20,2), "
        "source_quality_score decimal(20,3)")
    abandon = spark.createDataFrame(
        [("Australia", 801, 406, D("49.31")), ("Canada", 10000, 5516, D("44.84")), (None, 3, 1, D("66.67"))],
        "country string, checkout_users long, payment_users long, abandonment_rate_pct decimal(20,2)")
    country = spark.createDataFrame([("Australia", D("393.91")), ("Canada", D("400.00"))],
                                    "country string, aov decimal(20,2)")
    return dict(baseline=baseline, params=params, device=device, source=source, abandon=abandon,
                country=country)


def _row(df):
    rows = df.collect()
    assert len(rows) == 1
    r = rows[0]
    return (r.users_impacted, r.revenue_uplift, r.simulated_revenue, r.uplift_pct)


def test_scenarios(inputs):
    b, p = inputs["baseline"], inputs["params"]
    assert _row(W.what_if_checkout_conversion(b, p)) == (
        D("592.95"), D("226702.57"), D("6771828.40"), D("3.46"))
    assert _row(W.what_if_payment_recovery(b, p)) == (
        D("304.70"), D("119864.06"), D("6664989.89"), D("1.83"))
    assert _row(W.what_if_segment_conversion(b, inputs["device"], p)) == (
        D("292.37"), D("111781.82"), D("6656907.65"), D("1.71"))
    assert _row(W.what_if_source_quality(b, inputs["source"], p)) == (
        D("16930.00"), D("189057.85"), D("6734183.68"), D("2.89"))
    assert _row(W.what_if_abandonment_gap(b, inputs["abandon"], inputs["country"], p)) == (
        D("35.80"), D("7525.80"), D("6552651.63"), D("0.11"))


def test_combined(inputs):
    b, p = inputs["baseline"], inputs["params"]
    sim = W.what_if_simulation(
        W.what_if_checkout_conversion(b, p), W.what_if_payment_recovery(b, p),
        W.what_if_segment_conversion(b, inputs["device"], p),
        W.what_if_source_quality(b, inputs["source"], p),
        W.what_if_abandonment_gap(b, inputs["abandon"], inputs["country"], p))
    c = W.what_if_combined(sim).collect()[0]
    assert (c.total_revenue_uplift, c.simulated_revenue, c.total_uplift_pct) == (
        D("654932.10"), D("7200057.93"), D("10.01"))
    ranked = W.what_if_ranking(sim).collect()
    assert [r.rank for r in ranked] == [1, 2, 3, 4, 5]
    assert ranked[0].revenue_uplift_fmt == "$226,702.57" and ranked[0].uplift_pct_fmt == "3.46%"
    assert ranked[0].users_impacted == D("593")


SCORED = [
    # problem_id, ceiling, conservative, users, ease, severity, revenue score, user score
    (1, "1198640.57", "119864.06", 3047, 2, "CRITICAL", 5, 2),
    (2, "226702.57", "226702.57", 11859, 3, "HIGH", 4, 3),
    (3, "189057.85", "189057.85", 16930, 4, "HIGH", 4, 5),
    (4, "280726.64", "280726.64", 25000, 3, "HIGH", 4, 5),
    (5, "676477.99", "67647.80", 30000, 3, "HIGH", 5, 5),
    (6, "218628.54", None, 7000, 4, "OPPORTUNITY", 3, 2),
    (7, "7525.80", "7525.80", 801, 4, "MEDIUM", 1, 1),
    (8, "7675.00", "7675.00", 900, 4, "MEDIUM", 1, 1),
]


@pytest.fixture(scope="module")
def scores(spark):
    rows = [(pid, f"p{pid}", "c", D(c), D(s) if s else None, n, "detail", "rec", e, sev, r, u)
            for pid, c, s, n, e, sev, r, u in SCORED]
    return spark.createDataFrame(
        rows, "problem_id long, problem string, category string, revenue_impact_ceiling decimal(20,2), "
              "revenue_impact_10pct_scenario decimal(20,2), users_impacted long, finding_detail string, "
              "recommendation string, ease_of_fix_score int, severity string, "
              "revenue_impact_score int, user_impact_score int")


def test_priority_ranking(scores):
    t = P.priority_table(scores).collect()
    assert [r.problem_id for r in t] == [5, 3, 4, 1, 2, 6, 8, 7]
    assert [r.priority_score for r in t] == [D(x) for x in
                                             ("4.60", "4.30", "4.10", "3.50", "3.50", "2.90", "1.60", "1.60")]
    sev = {r.severity: (r.problem_count, r.total_revenue_ceiling)
           for r in P.opportunity_by_severity(P.priority_table(scores)).collect()}
    assert sev == {"HIGH": (4, D("1372965.05")), "CRITICAL": (1, D("1198640.57")),
                   "OPPORTUNITY": (1, D("218628.54")), "MEDIUM": (2, D("15200.80"))}
    wins = [r.problem for r in P.quick_wins(P.priority_table(scores)).collect()]
    assert wins == ["p3", "p6", "p8", "p7"]


def test_score_bands(spark):
    judgements = spark.createDataFrame([(1, None, None), (2, 3, None)],
                                       "problem_id long, revenue_score_override int, user_score_override int")
    cands = spark.createDataFrame(
        [(1, "a", "c", D("500000.00"), None, 20000, "d", "r", 1, "HIGH"),
         (2, "b", "c", D("500000.01"), None, 20001, "d", "r", 1, "HIGH")],
        "problem_id long, problem string, category string, revenue_impact_ceiling decimal(20,2), "
        "revenue_impact_10pct_scenario decimal(20,2), users_impacted long, finding_detail string, "
        "recommendation string, ease_of_fix_score int, severity string")
    got = {r.problem_id: (r.revenue_impact_score, r.user_impact_score)
           for r in P.impact_scores(cands, judgements).collect()}
    assert got == {1: (4, 4), 2: (3, 5)}
