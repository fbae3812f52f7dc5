"""The eight problems, their scores and their ranks against values worked out by hand.

All figures are made up for the test.
"""

from decimal import Decimal as D

import pytest

from funnelscope.operators import priority as P
from funnelscope.sources.schemas import PROBLEM_JUDGEMENTS

MONEY = "decimal(20,2)"


@pytest.fixture(scope="module")
def judgements(spark):
    rows = [(i, f"category {i}", 3, "high", f"advice {i}", None, None) for i in range(1, 9)]
    rows[5] = (6, "category 6", 5, "low", "advice 6", 4, 2)    # both scores set by hand
    return spark.createDataFrame(rows, PROBLEM_JUDGEMENTS)


@pytest.fixture(scope="module")
def candidates(spark, judgements):
    def frame(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    return P.problem_candidates(
        frame(f"stage_order int, stage string, estimated_revenue_lost {MONEY}, users_dropped long",
              (2, "product_view", D("700.00"), 70), (4, "checkout", D("700.00"), 40), (5, "payment", None, 90)),
        frame(f"failed_payment_revenue_lost {MONEY}, failed_orders long, avg_failed_order_value {MONEY}",
              (D("600000.05"), 1200, D("50.00"))),
        frame(f"country string, failed_payment_revenue_lost {MONEY}, users_visit long, revenue_per_visitor {MONEY}",
              ("DE", D("30.00"), 10, D("2.00")), ("FR", D("30.00"), 20, D("9.00")), ("UK", D("90.15"), 30, D("9.00")),
              (None, D("999.00"), 99, D("99.00"))),
        frame(f"country string, est_revenue_lost {MONEY}, users_visit long",
              ("FR", D("150000.00"), 20), ("UK", D("1.00"), 30)),
        frame(f"device_type string, traffic_source string, excess_pts {MONEY}, total_orders long",
              ("mobile", "ads", D("2.50"), 400), ("desktop", "ads", D("1.00"), 9000), ("tablet", "mail", None, 5)),
        frame("checkout_users long", (5000,)),
        frame(f"scenario_name string, revenue_uplift {MONEY}", ("checkout +5", D("100000.00"))),
        frame(f"revenue_uplift {MONEY}", (D("49999.99"),)),
        frame("weak_source string, target_source string, _us long", ("ads", "mail", 20001)),
        frame(f"revenue_uplift {MONEY}", (D("50000.00"),)),
        frame("worst_country string, target_country string, _cc long", ("DE", "UK", 999)),
        judgements)


def test_rule_of_each_problem(candidates):
    got = {r.problem_id: (r.revenue_impact_ceiling, r.revenue_impact_10pct_scenario, r.users_impacted)
           for r in candidates.collect()}
    assert got == {
        1: (D("600000.05"), D("60000.01"), 1200),    # a tenth, rounded half up
        2: (D("100000.00"), D("100000.00"), 5000),
        3: (D("49999.99"), D("49999.99"), 20001),
        4: (D("700.00"), D("700.00"), 70),           # equal losses: the earlier stage
        5: (D("120.15"), D("12.02"), 40),            # UK, then DE before FR; unknown country left out
        6: (D("150000.00"), None, 20),               # FR before UK at the same revenue per visitor
        7: (D("50000.00"), D("50000.00"), 999),
        8: (D("500.00"), D("500.00"), 400),          # 2.5% of 400 orders at 50.00
    }


def test_scores_ranks_and_reports(candidates, judgements):
    scores = P.impact_scores(candidates, judgements)
    assert {r.problem_id: (r.revenue_impact_score, r.user_impact_score) for r in scores.collect()} == {
        1: (5, 2), 2: (3, 3), 3: (1, 5), 4: (1, 1), 5: (1, 1), 6: (4, 2), 7: (2, 1), 8: (1, 1)}
    table = P.priority_table(scores)
    # 0.5 * revenue + 0.3 * users + 0.2 * ease; equal scores by ceiling.
    assert [(r.priority_rank, r.problem_id, r.priority_score) for r in table.collect()] == [
        (1, 1, D("3.70")), (2, 6, D("3.60")), (3, 2, D("3.00")), (4, 3, D("2.60")), (5, 7, D("1.90")),
        (6, 4, D("1.40")), (7, 8, D("1.40")), (8, 5, D("1.40"))]
    top = P.priority_executive_report(table).first()
    assert (top.problem, top.revenue_ceiling, top.recommendation) == ("Payment failures", "$600,000.05", "advice 1")
    assert [r.priority_rank for r in P.priority_score_breakdown(table).collect()] == list(range(1, 9))
