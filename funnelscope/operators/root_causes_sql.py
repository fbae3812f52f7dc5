"""Reference SQL (DuckDB) for the root-cause tables."""

from funnelscope.operators.revenue_sql import PAYMENT_FAILURE_BY_DEVICE_SOURCE_CTE
from funnelscope.operators.segments_sql import CHECKOUT_ABANDONMENT_BY_COUNTRY_CTE, SEGMENT_TABLES
from funnelscope.operators.sql_text import pct, with_ctes

ROOT_CAUSES = with_ctes(
    *SEGMENT_TABLES, CHECKOUT_ABANDONMENT_BY_COUNTRY_CTE, PAYMENT_FAILURE_BY_DEVICE_SOURCE_CTE, """counts AS (
  SELECT 'checkout_abandonment' AS cause, country AS segment, CAST(NULL AS VARCHAR) AS detail,
         checkout_users AS b, checkout_users - payment_users AS p FROM checkout_abandonment_by_country
  UNION ALL
  SELECT 'payment_failure', device_type, traffic_source, total_orders, failed_orders
  FROM payment_failure_by_device_source
  UNION ALL
  SELECT 'no_product_view', traffic_source, CAST(hour((
           SELECT min("timestamp") FROM clean_events e
           WHERE e.user_id = f.user_id AND event_name = 'visit')) AS VARCHAR) AS h,
         count(*), count(*) FILTER (WHERE did_product_view = 0)
  FROM segment_user_funnel f GROUP BY traffic_source, h)""", select=f"""
SELECT cause, segment, detail, b AS base_count, p AS problem_count, {pct('p', 'b')} AS rate_pct,
       CAST({pct('p', 'b')} - (SELECT {pct('sum(o.p)', 'sum(o.b)')} FROM counts o WHERE o.cause = counts.cause)
            AS DECIMAL(20,2)) AS excess_pts
FROM counts""")
