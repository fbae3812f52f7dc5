"""Reference SQL (DuckDB) for the funnel queries."""

from funnelscope.operators.cleaning_sql import CLEAN_TABLES
from funnelscope.operators.sql_text import cents, money, pct, rdiv, with_ctes

FUNNEL_STAGE_METRICS_CTE = f"""funnel_stage_metrics AS (
  SELECT CAST(stage_order AS INTEGER) AS stage_order, stage,
         CAST(n AS BIGINT) AS users_at_stage, CAST(p AS BIGINT) AS prev_stage_users,
         CAST(CASE WHEN p IS NULL THEN 0 ELSE p - n END AS BIGINT) AS users_dropped,
         CASE WHEN p IS NULL THEN CAST(100 AS DECIMAL(20,2)) ELSE {pct('n', 'p')} END AS stage_conversion_pct,
         CASE WHEN p IS NULL THEN CAST(0 AS DECIMAL(20,2)) ELSE {pct('p - n', 'p')} END AS stage_dropoff_pct,
         {pct('n', 'f')} AS overall_conversion_pct
  FROM (SELECT s.*, lag(n) OVER (ORDER BY stage_order) AS p,
               first_value(n) OVER (ORDER BY stage_order) AS f
        FROM (SELECT st.stage_order, st.stage, count(DISTINCT e.user_id) AS n
              FROM clean_events e
              JOIN (VALUES (1, 'visit'), (2, 'product_view'), (3, 'add_to_cart'),
                           (4, 'checkout'), (5, 'payment')) st(stage_order, stage)
                ON e.event_name = st.stage
              GROUP BY 1, 2) s))"""

FUNNEL_DROPOFF_REVENUE_CTE = f"""funnel_dropoff_revenue AS (
  SELECT stage_order, stage, users_dropped,
         {money('aov_c')} AS avg_order_value,
         {rdiv('rate_u', '10000', 4)} AS payment_rate,
         {rdiv('users_dropped * aov_c * rate_u', '1000000', 2)} AS estimated_revenue_lost
  FROM funnel_stage_metrics,
       (SELECT {rdiv(f"sum({cents('order_amount')})", 'count(*)', 0)} AS aov_c FROM clean_orders
        WHERE payment_status = 'success' AND NOT is_anomalous),
       (SELECT CAST({rdiv("max(users_at_stage) FILTER (WHERE stage = 'payment')",
                          "max(users_at_stage) FILTER (WHERE stage = 'visit')", 4)} * 10000 AS HUGEINT)
               AS rate_u FROM funnel_stage_metrics)
  WHERE users_dropped > 0)"""

FUNNEL_SUMMARY_CTE = f"""funnel_summary AS (
  SELECT CAST(v AS BIGINT) AS total_visitors, CAST(pay AS BIGINT) AS total_converters,
         {pct('pay', 'v')} AS end_to_end_conversion_pct,
         {money('rev_c')} AS total_revenue, {rdiv('rev_c', '100 * n_orders', 2)} AS avg_order_value,
         CAST(n_orders AS BIGINT) AS total_orders, CAST(n_failed AS BIGINT) AS failed_orders,
         {pct('n_failed', 'n_orders')} AS failed_payment_pct,
         {money('failed_c')} AS revenue_lost_to_failures,
         worst_stage AS biggest_dropoff_stage, CAST(worst_users AS BIGINT) AS biggest_dropoff_users,
         CAST(est AS DECIMAL(20,2)) AS total_estimated_revenue_lost
  FROM (SELECT max(users_at_stage) FILTER (WHERE stage = 'visit') AS v,
               max(users_at_stage) FILTER (WHERE stage = 'payment') AS pay,
               arg_min_null(stage, (-users_dropped, stage_order)) AS worst_stage,
               arg_min_null(users_dropped, (-users_dropped, stage_order)) AS worst_users
        FROM funnel_stage_metrics),
       (SELECT sum({cents('order_amount')}) AS rev_c, count(*) AS n_orders,
               count(*) FILTER (WHERE payment_status = 'failed') AS n_failed,
               coalesce(sum({cents('order_amount')}) FILTER (WHERE payment_status = 'failed'), 0) AS failed_c
        FROM clean_orders),
       (SELECT sum(estimated_revenue_lost) AS est FROM funnel_dropoff_revenue)
  WHERE v IS NOT NULL AND pay IS NOT NULL)"""

FUNNEL_TABLES = [*CLEAN_TABLES, FUNNEL_STAGE_METRICS_CTE, FUNNEL_DROPOFF_REVENUE_CTE,
                 FUNNEL_SUMMARY_CTE]

FUNNEL_STAGE_METRICS = with_ctes(*FUNNEL_TABLES, select="SELECT * FROM funnel_stage_metrics")
FUNNEL_DROPOFF_REVENUE = with_ctes(*FUNNEL_TABLES, select="SELECT * FROM funnel_dropoff_revenue")
FUNNEL_SUMMARY = with_ctes(*FUNNEL_TABLES, select="SELECT * FROM funnel_summary")
FUNNEL_STAGE_REPORT = with_ctes(*FUNNEL_TABLES, select="""
SELECT stage_order, stage, users_at_stage, users_dropped, stage_conversion_pct AS stage_to_next_pct,
       stage_dropoff_pct AS drop_off_pct, overall_conversion_pct AS overall_pct
FROM funnel_stage_metrics ORDER BY stage_order""")
FUNNEL_DROPOFF_REPORT = with_ctes(*FUNNEL_TABLES, select="""
SELECT stage, users_dropped, avg_order_value,
       CAST(round(payment_rate * 100, 2) AS DECIMAL(20,2)) AS payment_conv_pct, estimated_revenue_lost
FROM funnel_dropoff_revenue ORDER BY stage_order""")
FUNNEL_EXECUTIVE_REPORT = with_ctes(*FUNNEL_TABLES, select="""
SELECT total_visitors, total_converters, end_to_end_conversion_pct AS end_to_end_conv_pct,
       total_revenue AS actual_revenue_usd, avg_order_value AS aov_usd, total_orders, failed_orders,
       failed_payment_pct, revenue_lost_to_failures AS lost_to_failures_usd,
       biggest_dropoff_stage AS worst_stage, biggest_dropoff_users AS users_lost_there,
       total_estimated_revenue_lost AS total_est_lost_usd
FROM funnel_summary""")
