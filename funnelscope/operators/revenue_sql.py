"""Reference SQL (DuckDB) for the revenue queries."""

from funnelscope.operators.segments_sql import SEGMENT_TABLES
from funnelscope.operators.sql_text import cents, money, pct, rdiv, with_ctes

_SUMS = f"""count(*) AS n,
               count(*) FILTER (WHERE payment_status = 'success') AS s,
               count(*) FILTER (WHERE payment_status = 'failed') AS f,
               coalesce(sum({cents('order_amount')}) FILTER (WHERE payment_status = 'success'), 0) AS rev_c,
               coalesce(sum({cents('order_amount')}) FILTER (WHERE payment_status = 'failed'), 0) AS fail_c,
               sum({cents('order_amount')}) AS all_c"""

_SHARED = f"""CAST(n AS BIGINT) AS total_orders, CAST(s AS BIGINT) AS successful_orders,
         CAST(f AS BIGINT) AS failed_orders, {money('rev_c')} AS total_revenue,
         {money('fail_c')} AS failed_payment_revenue_lost, {rdiv('rev_c', '100 * s', 2)} AS aov"""

REVENUE_OVERALL_CTE = f"""revenue_overall AS (
  SELECT {_SHARED},
         {rdiv('fail_c', '100 * f', 2)} AS avg_failed_order_value,
         {pct('f', 'n')} AS failed_payment_rate_pct, {pct('fail_c', 'all_c')} AS failed_revenue_rate_pct,
         CAST(an AS BIGINT) AS anomalous_orders, {money('anom_c')} AS anomalous_revenue
  FROM (SELECT {_SUMS}, count(*) FILTER (WHERE is_anomalous) AS an,
               coalesce(sum({cents('order_amount')}) FILTER (WHERE is_anomalous), 0) AS anom_c
        FROM clean_orders))"""


def revenue_by_cte(name: str, dim: str, segment: str, extra: str = "") -> str:
    return f"""{name} AS (
  SELECT g.{dim}, {_SHARED},
         {pct('f', 'n')} AS failed_payment_rate_pct, {pct('rev_c', 'sum(rev_c) OVER ()')} AS revenue_share_pct,
         sf.end_to_end_conv_pct, sf.users_visit, sf.traffic_share_pct{extra}
  FROM (SELECT u.{dim}, {_SUMS}
        FROM clean_orders o JOIN clean_users u ON o.user_id = u.user_id GROUP BY u.{dim}) g
  LEFT JOIN {segment} sf ON g.{dim} = sf.{dim})"""


_PER_VISITOR = f",\n         {rdiv('rev_c', '100 * sf.users_visit', 2)} AS revenue_per_visitor"

REVENUE_BY_DEVICE_CTE = revenue_by_cte("revenue_by_device", "device_type", "segment_device_funnel")
REVENUE_BY_SOURCE_CTE = revenue_by_cte("revenue_by_source", "traffic_source", "segment_source_funnel",
                                       _PER_VISITOR + ",\n         sf.source_quality_score")
REVENUE_BY_COUNTRY_CTE = revenue_by_cte("revenue_by_country", "country", "segment_country_funnel",
                                        _PER_VISITOR)

REVENUE_MONTHLY_TREND_CTE = f"""revenue_monthly_trend AS (
  SELECT month, CASE WHEN month IS NULL THEN NULL ELSE strftime(month, '%b %Y') END AS month_label,
         CAST(n AS BIGINT) AS total_orders, CAST(s AS BIGINT) AS successful_orders,
         CAST(f AS BIGINT) AS failed_orders, {money('rev_c')} AS monthly_revenue,
         {money('fail_c')} AS monthly_failed_revenue, {rdiv('rev_c', '100 * s', 2)} AS monthly_aov,
         {pct('f', 'n')} AS failed_payment_rate_pct, {money('rev_c - prev')} AS mom_revenue_change,
         {pct('rev_c - prev', 'prev')} AS mom_revenue_change_pct
  FROM (SELECT *, lag(rev_c) OVER (ORDER BY month ASC NULLS LAST) AS prev
        FROM (SELECT CAST(date_trunc('month', order_timestamp) AS DATE) AS month, {_SUMS}
              FROM clean_orders GROUP BY 1)))"""


def _top(name: str, metric: str) -> str:
    return (f"arg_min_null({name}, ({metric} IS NOT NULL, -{metric}, {name} IS NOT NULL, {name}))")


REVENUE_SUMMARY_CTE = f"""revenue_summary AS (
  SELECT o.total_orders, o.successful_orders, o.failed_orders, o.total_revenue,
         o.failed_payment_revenue_lost, o.aov, o.failed_payment_rate_pct, o.failed_revenue_rate_pct,
         d.*, s.*, c.*, m.best_revenue_month, m.worst_revenue_month, m.avg_monthly_failed_rate_pct
  FROM revenue_overall o,
       (SELECT {_top('device_type', 'total_revenue')} AS top_device_by_revenue,
               {_top('device_type', 'aov')} AS top_device_by_aov,
               {_top('device_type', 'failed_payment_rate_pct')} AS worst_device_failed_payments
        FROM revenue_by_device) d,
       (SELECT {_top('traffic_source', 'total_revenue')} AS top_source_by_revenue,
               {_top('traffic_source', 'revenue_per_visitor')} AS most_efficient_source,
               {_top('traffic_source', 'failed_payment_rate_pct')} AS worst_source_failed_payments
        FROM revenue_by_source) s,
       (SELECT {_top('country', 'total_revenue')} AS top_country_by_revenue,
               {_top('country', 'revenue_per_visitor')} AS most_efficient_country,
               {_top('country', 'failed_payment_revenue_lost')} AS country_biggest_payment_loss
        FROM revenue_by_country) c,
       (SELECT arg_min_null(month_label, (-monthly_revenue, month IS NULL, month)) AS best_revenue_month,
               arg_min_null(month_label, (monthly_revenue, month IS NULL, month)) AS worst_revenue_month,
               {rdiv(cents('sum(failed_payment_rate_pct)'), '100 * count(failed_payment_rate_pct)', 2)}
                 AS avg_monthly_failed_rate_pct
        FROM revenue_monthly_trend) m)"""

PAYMENT_FAILURE_BY_DEVICE_SOURCE_CTE = f"""payment_failure_by_device_source AS (
  SELECT device_type, traffic_source, CAST(n AS BIGINT) AS total_orders, CAST(f AS BIGINT) AS failed_orders,
         {pct('f', 'n')} AS failure_rate_pct,
         CAST({pct('f', 'n')} - {pct('sum(f) OVER ()', 'sum(n) OVER ()')} AS DECIMAL(20,2)) AS excess_pts
  FROM (SELECT u.device_type, u.traffic_source, count(*) AS n,
               count(*) FILTER (WHERE payment_status = 'failed') AS f
        FROM clean_orders o JOIN clean_users u ON o.user_id = u.user_id GROUP BY 1, 2))"""

REVENUE_TABLES = [*SEGMENT_TABLES, REVENUE_OVERALL_CTE, REVENUE_BY_DEVICE_CTE, REVENUE_BY_SOURCE_CTE,
                  REVENUE_BY_COUNTRY_CTE, REVENUE_MONTHLY_TREND_CTE, REVENUE_SUMMARY_CTE]

REVENUE_OVERALL = with_ctes(*REVENUE_TABLES, select="SELECT * FROM revenue_overall")
REVENUE_BY_DEVICE = with_ctes(*REVENUE_TABLES, select="SELECT * FROM revenue_by_device")
REVENUE_BY_SOURCE = with_ctes(*REVENUE_TABLES, select="SELECT * FROM revenue_by_source")
REVENUE_BY_COUNTRY = with_ctes(*REVENUE_TABLES, select="SELECT * FROM revenue_by_country")
REVENUE_MONTHLY_TREND = with_ctes(*REVENUE_TABLES, select="SELECT * FROM revenue_monthly_trend")
REVENUE_SUMMARY = with_ctes(*REVENUE_TABLES, select="SELECT * FROM revenue_summary")
DEVICE_REVENUE_REPORT = with_ctes(*REVENUE_TABLES, select="""
SELECT 'REVENUE BY DEVICE' AS report, device_type, total_orders, total_revenue, aov,
       failed_payment_revenue_lost, failed_payment_rate_pct, revenue_share_pct, end_to_end_conv_pct
FROM revenue_by_device ORDER BY total_revenue DESC, device_type NULLS FIRST""")
SOURCE_EFFICIENCY_REPORT = with_ctes(*REVENUE_TABLES, select="""
SELECT 'SOURCE EFFICIENCY' AS report, traffic_source, total_revenue, revenue_per_visitor, aov,
       failed_payment_revenue_lost, failed_payment_rate_pct, source_quality_score
FROM revenue_by_source ORDER BY revenue_per_visitor DESC NULLS FIRST, traffic_source NULLS FIRST""")
COUNTRY_REVENUE_REPORT = with_ctes(*REVENUE_TABLES, select="""
SELECT 'COUNTRY REVENUE' AS report, country, total_revenue, aov, revenue_per_visitor,
       failed_payment_revenue_lost, failed_payment_rate_pct, revenue_share_pct
FROM revenue_by_country ORDER BY total_revenue DESC, country NULLS FIRST""")
MONTHLY_TREND_REPORT = with_ctes(*REVENUE_TABLES, select="""
SELECT 'MONTHLY TREND' AS report, month_label, monthly_revenue, monthly_aov, failed_payment_rate_pct,
       mom_revenue_change, mom_revenue_change_pct
FROM revenue_monthly_trend ORDER BY month ASC NULLS LAST""")
FAILED_PAYMENT_LOSS_RANKING = with_ctes(*REVENUE_TABLES, select="""
SELECT * FROM (
  SELECT 'FAILED PAYMENT LOSS BY DEVICE' AS report, device_type AS segment, failed_payment_revenue_lost,
         failed_payment_rate_pct FROM revenue_by_device
  UNION ALL SELECT 'FAILED PAYMENT LOSS BY SOURCE', traffic_source, failed_payment_revenue_lost,
         failed_payment_rate_pct FROM revenue_by_source
  UNION ALL SELECT 'FAILED PAYMENT LOSS BY COUNTRY', country, failed_payment_revenue_lost,
         failed_payment_rate_pct FROM revenue_by_country)
ORDER BY failed_payment_revenue_lost DESC, report, segment NULLS FIRST""")
PAYMENT_FAILURE_BY_DEVICE_SOURCE = with_ctes(*SEGMENT_TABLES, PAYMENT_FAILURE_BY_DEVICE_SOURCE_CTE,
                                             select="SELECT * FROM payment_failure_by_device_source")
