"""Reference SQL (DuckDB) for cart reminders, payment curves, overactive accounts, outages and customer scores."""

from funnelscope.operators.cleaning_sql import CLEAN_TABLES
from funnelscope.operators.sql_text import pct, with_ctes

CART_REMINDERS = with_ctes(*CLEAN_TABLES, """adds AS (
  SELECT user_id, product_id, "timestamp" AS t,
         (SELECT min(p."timestamp") FROM clean_events p
          WHERE p.user_id = a.user_id AND p.event_name = 'payment' AND p."timestamp" >= a."timestamp") AS cart
  FROM clean_events a WHERE event_name = 'add_to_cart' AND "timestamp" IS NOT NULL)""", """due AS (
  SELECT DISTINCT user_id, cart, t, t + INTERVAL 24 HOURS AS remind_at FROM adds d
  WHERE NOT EXISTS (SELECT 1 FROM clean_events e
                    WHERE e.user_id = d.user_id AND e."timestamp" <= d.t + INTERVAL 24 HOURS
                      AND (e.event_name = 'add_to_cart' AND e."timestamp" > d.t
                           OR e.event_name = 'payment' AND e."timestamp" >= d.t)))""", """held AS (
  SELECT d.user_id, d.cart, d.remind_at, a.product_id, max(a.t) AS last_added
  FROM due d JOIN adds a ON a.user_id = d.user_id AND a.cart IS NOT DISTINCT FROM d.cart AND a.t <= d.t
  GROUP BY ALL)""", select="""
SELECT user_id, remind_at, products
FROM (SELECT user_id, cart, remind_at, list(product_id ORDER BY product_id) AS products FROM held h
      WHERE NOT EXISTS (SELECT 1 FROM clean_events r
                        WHERE r.user_id = h.user_id AND r.event_name = 'remove_from_cart'
                          AND r.product_id = h.product_id AND r."timestamp" BETWEEN h.last_added AND h.remind_at)
      GROUP BY user_id, cart, remind_at
      QUALIFY row_number() OVER (PARTITION BY user_id, cart ORDER BY remind_at) = 1)
WHERE remind_at <= (SELECT max("timestamp") FROM clean_events)""")

PAYMENT_CURVE_BY_SOURCE = with_ctes(*CLEAN_TABLES, """visits AS (
  SELECT user_id, min("timestamp") AS visited FROM clean_events WHERE event_name = 'visit' GROUP BY user_id
  HAVING min("timestamp") IS NOT NULL)""", """followed AS (
  SELECT traffic_source, paid_at IS NOT NULL AS paid,
         epoch_us(coalesce(paid_at, (SELECT max("timestamp") FROM clean_events))) - epoch_us(visited) AS us
  FROM (SELECT v.user_id, visited, min("timestamp") AS paid_at
        FROM visits v LEFT JOIN clean_events e
          ON e.user_id = v.user_id AND event_name = 'payment' AND "timestamp" >= visited
        GROUP BY ALL) JOIN clean_users USING (user_id))""", """times AS (
  SELECT traffic_source, us, count(*) FILTER (WHERE paid) AS paid,
         CAST(sum(count(*)) OVER (PARTITION BY traffic_source ORDER BY us DESC) AS BIGINT) AS at_risk
  FROM followed GROUP BY traffic_source, us)""", select="""
SELECT traffic_source, CAST(CAST(us AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) AS seconds, paid, at_risk,
       product(1 - paid / at_risk) OVER (PARTITION BY traffic_source ORDER BY us) AS unpaid_share
FROM times WHERE paid > 0""")

OVERACTIVE_USERS = with_ctes(*CLEAN_TABLES, """timed AS (
  SELECT user_id, "timestamp" AS t FROM clean_events WHERE "timestamp" IS NOT NULL)""", """peaks AS (
  SELECT user_id, max(n) AS peak_events, arg_min(t, (-n, t)) AS peak_start, count(*) AS total_events
  FROM (SELECT user_id, t, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(t)
               RANGE BETWEEN CURRENT ROW AND 2591999999999 FOLLOWING) AS n FROM timed)
  GROUP BY user_id)""", select=f"""
SELECT user_id, peak_events, peak_start, total_events,
       {pct('total_events', '(SELECT count(*) FROM timed)')} AS events_share_pct
FROM peaks
WHERE peak_events > 3 * (SELECT min(peak_events) FROM (
  SELECT peak_events, count(*) OVER (ORDER BY peak_events) AS upto, count(*) OVER () AS n FROM peaks)
  WHERE upto * 100 >= n * 99)""")

PAYMENT_OUTAGES = with_ctes(*CLEAN_TABLES, select="""
SELECT arg_min(order_id, (order_timestamp, order_id)) AS first_order_id, min(order_timestamp) AS started_at,
       max(order_timestamp) AS ended_at, count(*) AS failed_orders, count(DISTINCT user_id) AS users,
       CAST(sum(order_amount) AS DECIMAL(20,2)) AS revenue_lost
FROM (SELECT *, count(*) FILTER (WHERE payment_status = 'success') OVER (
               ORDER BY order_timestamp, order_id) AS successes
      FROM clean_orders WHERE order_timestamp IS NOT NULL AND payment_status IN ('success', 'failed'))
WHERE payment_status = 'failed' GROUP BY successes HAVING count(*) >= 3""")


def _score(column: str) -> str:
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {column} ASC NULLS FIRST) - 1) // count(*) OVER () AS INTEGER)"


CUSTOMER_VALUE_SCORES = with_ctes(*CLEAN_TABLES, select=f"""
SELECT *, {_score('last_order_at')} AS recency_score, {_score('orders')} AS frequency_score,
       {_score('revenue')} AS value_score
FROM (SELECT user_id, max(order_timestamp) AS last_order_at, count(*) AS orders,
             CAST(sum(order_amount) AS DECIMAL(20,2)) AS revenue
      FROM clean_orders WHERE payment_status = 'success' GROUP BY user_id)""")
