"""Reference SQL (DuckDB) for the revenue cube and exact rolling visitors."""

from funnelscope.operators.cleaning_sql import CLEAN_TABLES
from funnelscope.operators.sql_text import with_ctes

REVENUE_CUBE = with_ctes(*CLEAN_TABLES, select="""
SELECT concat_ws(',', CASE WHEN grouping(device_type) = 0 THEN 'device_type' END,
                 CASE WHEN grouping(traffic_source) = 0 THEN 'traffic_source' END,
                 CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(month) = 0 THEN 'month' END) AS grouped_by,
       device_type, traffic_source, country, month, count(*) AS total_orders,
       count(DISTINCT CASE WHEN payment_status = 'success' THEN user_id END) AS buyers,
       CAST(coalesce(sum(order_amount) FILTER (WHERE payment_status = 'success'), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(coalesce(sum(order_amount) FILTER (WHERE payment_status = 'failed'), 0) AS DECIMAL(20,2))
         AS failed_payment_revenue_lost
FROM (SELECT *, CAST(date_trunc('month', order_timestamp) AS DATE) AS month
      FROM clean_orders JOIN clean_users USING (user_id))
GROUP BY CUBE (device_type, traffic_source, country, month)""")

# The exact counts that the estimates come close to.
EXACT_ROLLING_VISITORS = with_ctes(*CLEAN_TABLES, """visits AS (
  SELECT DISTINCT CAST("timestamp" AS DATE) AS day, user_id FROM clean_events
  WHERE event_name = 'visit' AND "timestamp" IS NOT NULL)""", select="""
SELECT d.day, count(DISTINCT CASE WHEN v.day = d.day THEN user_id END) AS visitors_1d,
       count(DISTINCT CASE WHEN v.day > d.day - 7 THEN user_id END) AS visitors_7d,
       count(DISTINCT user_id) AS visitors_30d
FROM (SELECT DISTINCT day FROM visits) d JOIN visits v ON v.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day""")
