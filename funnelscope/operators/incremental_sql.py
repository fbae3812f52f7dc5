"""Reference SQL (DuckDB) for ingestion, materialisation and the incremental jobs.

However rows arrive, the incremental jobs end equal to batch cleaning, so their
reference results are stated over the whole tables.
"""

from funnelscope.config import FUNNEL_STAGES
from funnelscope.operators.cleaning_sql import CLEAN_TABLES
from funnelscope.operators.revenue_sql import REVENUE_TABLES
from funnelscope.operators.sql_text import with_ctes

RAW_TABLE_COUNTS = """
SELECT 'users' AS table_name, count(*) AS row_count FROM shop_users
UNION ALL SELECT 'events', count(*) FROM shop_events
UNION ALL SELECT 'orders', count(*) FROM shop_orders"""

CLEAN_EVENTS_PER_MONTH = with_ctes(*CLEAN_TABLES, select="""
SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS event_month, count(*) AS row_count
FROM clean_events GROUP BY 1""")

DEDUPED_EVENTS_OF_KNOWN_USERS = with_ctes(*CLEAN_TABLES, select="""
SELECT * FROM dedupe_events WHERE user_id IN (SELECT user_id FROM clean_users)""")

_STAGE_LIST = ", ".join(f"'{s}'" for s in FUNNEL_STAGES)

STAGE_USERS = with_ctes(*CLEAN_TABLES, select=f"""
SELECT event_name AS stage, CAST(count(DISTINCT user_id) AS BIGINT) AS users_at_stage
FROM clean_events WHERE event_name IN ({_STAGE_LIST}) GROUP BY 1""")

MONTHLY_ORDER_TOTALS = with_ctes(*REVENUE_TABLES, select="""
SELECT month, total_orders, successful_orders, failed_orders, monthly_revenue, monthly_failed_revenue
FROM revenue_monthly_trend""")

DAILY_FIGURES = with_ctes(*CLEAN_TABLES, select="""
SELECT day, count(signup) AS new_users, count(DISTINCT visitor) AS visitors, count(order_id) AS orders,
       CAST(coalesce(sum(order_amount) FILTER (WHERE payment_status = 'success'), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(order_amount) FILTER (WHERE payment_status = 'failed'), 0) AS DECIMAL(20,2)) AS failed_revenue
FROM (SELECT CAST(signup_date AS DATE) AS day, user_id AS signup FROM clean_users
      UNION ALL BY NAME
      SELECT CAST("timestamp" AS DATE) AS day, CASE WHEN event_name = 'visit' THEN user_id END AS visitor
      FROM clean_events
      UNION ALL BY NAME
      SELECT CAST(order_timestamp AS DATE) AS day, order_id, order_amount, payment_status FROM clean_orders)
WHERE day IS NOT NULL GROUP BY day""")
