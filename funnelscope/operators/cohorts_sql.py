"""Reference SQL (DuckDB) for retention by cohort."""

from funnelscope.operators.cleaning_sql import CLEAN_TABLES
from funnelscope.operators.sql_text import pct, with_ctes

COHORT_RETENTION_MONTHLY = with_ctes(*CLEAN_TABLES, select=f"""
SELECT s AS signup_month, m AS order_month, CAST(datediff('month', s, m) AS INTEGER) AS months_since_signup,
       CAST(len(members) AS BIGINT) AS cohort_users, CAST(n AS BIGINT) AS ordering_users,
       {pct('n', 'len(members)')} AS retention_pct
FROM (SELECT s, m, members, (SELECT count(DISTINCT user_id) FROM clean_orders
                             WHERE date_trunc('month', order_timestamp) = m AND list_contains(members, user_id)) AS n
      FROM (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS s, list(user_id) AS members
            FROM clean_users WHERE signup_date IS NOT NULL GROUP BY ALL),
           (SELECT CAST(date_trunc('month', order_timestamp) AS DATE) AS m FROM clean_orders
            WHERE order_timestamp IS NOT NULL
            UNION SELECT CAST(date_trunc('month', signup_date) AS DATE) FROM clean_users WHERE signup_date IS NOT NULL)
      WHERE m >= s AND (m = s OR m IN (SELECT CAST(date_trunc('month', order_timestamp) AS DATE) FROM clean_orders)))""")
