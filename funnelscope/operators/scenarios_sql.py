"""Reference SQL (DuckDB) for the baseline and the rate-driven scenarios.

Each scenario's users u = un / ud and uplift U = Un / Ud are integer fractions
(money in cents, rates in units of 0.0001) rounded once, like the Spark code.
"""

from funnelscope.operators.funnel_sql import FUNNEL_STAGE_METRICS_CTE
from funnelscope.operators.revenue_sql import REVENUE_TABLES
from funnelscope.operators.sql_text import cents, rdiv, with_ctes

WHAT_IF_BASELINE_CTE = f"""what_if_baseline AS (
  SELECT ro.total_revenue AS baseline_revenue, CAST(v AS BIGINT) AS total_visitors,
         CAST(c AS BIGINT) AS checkout_users, CAST(p AS BIGINT) AS payment_converters,
         {rdiv('p', 'v', 4)} AS end_to_end_conv_rate, ro.aov, ro.failed_orders,
         ro.failed_payment_revenue_lost AS failed_payment_rev_lost,
         {rdiv('p', 'c', 4)} AS checkout_to_payment_rate
  FROM revenue_overall ro,
       (SELECT coalesce(max(users_at_stage) FILTER (WHERE stage = 'visit'), 0) AS v,
               coalesce(max(users_at_stage) FILTER (WHERE stage = 'checkout'), 0) AS c,
               coalesce(max(users_at_stage) FILTER (WHERE stage = 'payment'), 0) AS p
        FROM funnel_stage_metrics))"""

SCENARIO_TABLES = [*REVENUE_TABLES, FUNNEL_STAGE_METRICS_CTE, WHAT_IF_BASELINE_CTE]


def _scenario(scenario_id: int, un: str, ud: str, Un: str, Ud: str, extra_from: str = "") -> str:
    b = cents("b.baseline_revenue")
    return with_ctes(*SCENARIO_TABLES, select=f"""
SELECT sp.scenario_name, b.baseline_revenue,
       {rdiv(f'{b} * ({Ud}) + 100 * ({Un})', f'100 * ({Ud})', 2)} AS simulated_revenue,
       {rdiv(Un, Ud, 2)} AS revenue_uplift,
       {rdiv(f'10000 * ({Un})', f'({Ud}) * {b}', 2)} AS uplift_pct,
       {rdiv(un, ud, 2)} AS users_impacted,
       sp.ease_of_fix
FROM what_if_baseline b
JOIN scenario_params sp ON sp.scenario_id = {scenario_id}{extra_from}""")


_RATE = "CAST(sp.rate * 10000 AS HUGEINT)"

WHAT_IF_BASELINE = with_ctes(*SCENARIO_TABLES, select="SELECT * FROM what_if_baseline")
WHAT_IF_CHECKOUT_CONVERSION = _scenario(
    1, f"b.checkout_users * {_RATE}", "10000",
    f"b.checkout_users * {_RATE} * {cents('b.aov')}", "1000000")
WHAT_IF_PAYMENT_RECOVERY = _scenario(
    2, f"b.failed_orders * {_RATE}", "10000",
    f"{cents('b.failed_payment_rev_lost')} * {_RATE}", "1000000")
WHAT_IF_SEGMENT_CONVERSION = _scenario(
    3, f"coalesce(d.users_visit, 0) * {_RATE}", "10000",
    f"coalesce(d.users_visit, 0) * {_RATE} * {cents('b.aov')}", "1000000",
    "\nLEFT JOIN segment_device_funnel d ON d.device_type = coalesce(sp.segment, 'mobile')")
