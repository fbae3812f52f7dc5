"""Reference SQL (DuckDB) for the rows that cleaning rejects."""

from funnelscope.operators.cleaning_sql import CLEAN_TABLES
from funnelscope.operators.sql_text import with_ctes

REJECTED_ROWS = with_ctes(*CLEAN_TABLES, select="""
SELECT 'users' AS source_table, user_id AS row_id, 'duplicate' AS reason, user_id AS kept_id,
       count(*) - 1 AS rejected_rows
FROM shop_users GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'events', r.event_id, CASE WHEN k.event_id IS NULL THEN 'unknown_user' ELSE 'duplicate' END, k.event_id,
       count(*) - CASE WHEN r.event_id = k.event_id THEN 1 ELSE 0 END AS n
FROM shop_events r LEFT JOIN clean_events k
  ON k.user_id = r.user_id AND k.event_name IS NOT DISTINCT FROM r.event_name
     AND k."timestamp" IS NOT DISTINCT FROM r."timestamp"
GROUP BY r.event_id, k.event_id HAVING n > 0
UNION ALL
SELECT 'orders', r.order_id,
       CASE WHEN k.order_id IS NOT NULL THEN 'duplicate'
            WHEN r.user_id IN (SELECT user_id FROM clean_users) THEN 'invalid_amount' ELSE 'unknown_user' END,
       k.order_id, count(*) - CASE WHEN r.order_id = k.order_id THEN 1 ELSE 0 END AS n
FROM shop_orders r LEFT JOIN clean_orders k
  ON k.user_id = r.user_id AND k.order_amount = r.order_amount
     AND date_trunc('minute', k.order_timestamp) IS NOT DISTINCT FROM date_trunc('minute', r.order_timestamp)
GROUP BY r.order_id, r.user_id, k.order_id HAVING n > 0""")
