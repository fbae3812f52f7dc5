"""Reference SQL (DuckDB) for sessions, time to convert, carts and payment matching."""

from funnelscope.operators.cleaning_sql import CLEAN_TABLES
from funnelscope.operators.sql_text import pct, with_ctes

USER_SESSIONS = with_ctes(*CLEAN_TABLES, select="""
SELECT user_id, session_number, min(t) AS session_start, max(t) AS session_end, count(*) AS event_count,
       CASE WHEN bool_or(event_name = 'payment') THEN 'payment'
            WHEN bool_or(event_name = 'checkout') THEN 'checkout'
            WHEN bool_or(event_name = 'add_to_cart') THEN 'add_to_cart'
            WHEN bool_or(event_name = 'product_view') THEN 'product_view'
            WHEN bool_or(event_name = 'visit') THEN 'visit' END AS furthest_stage
FROM (SELECT *, CAST(sum(CASE WHEN gap <= 7200000000 THEN 0 ELSE 1 END) OVER (
               PARTITION BY user_id ORDER BY t, event_id) AS BIGINT) AS session_number
      FROM (SELECT user_id, event_id, event_name, "timestamp" AS t,
                   epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (
                     PARTITION BY user_id ORDER BY "timestamp", event_id) AS gap
            FROM clean_events WHERE "timestamp" IS NOT NULL))
GROUP BY user_id, session_number""")


def _percentile(p: int) -> str:
    return f"min(s) FILTER (WHERE share >= {p / 100}) AS p{p}_seconds"


FUNNEL_TIME_TO_CONVERT = with_ctes(*CLEAN_TABLES, select=f"""
SELECT CAST(list_position(['visit', 'product_view', 'add_to_cart', 'checkout', 'payment'], stage) AS INTEGER)
         AS stage_order, stage, count(*) AS users, {", ".join(_percentile(p) for p in (25, 50, 75, 90))}
FROM (SELECT stage, s, cume_dist() OVER (PARTITION BY stage ORDER BY s) AS share
      FROM (SELECT e.event_name AS stage,
                   CAST(CAST(min(epoch_us(e."timestamp")) - v.first AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) AS s
            FROM clean_events e JOIN (SELECT user_id, epoch_us(min("timestamp")) AS first FROM clean_events
                                      WHERE event_name = 'visit' GROUP BY user_id) v USING (user_id)
            WHERE e.event_name IN ('product_view', 'add_to_cart', 'checkout', 'payment')
              AND epoch_us(e."timestamp") >= v.first
            GROUP BY e.user_id, e.event_name, v.first))
GROUP BY stage""")

ABANDONED_CART_ITEMS = with_ctes(*CLEAN_TABLES, select="""
SELECT user_id, product_id, added_at,
       EXISTS (SELECT 1 FROM clean_events c WHERE c.user_id = a.user_id AND c.event_name = 'checkout'
               AND c."timestamp" >= a.added_at) AS reached_checkout
FROM (SELECT user_id, product_id, max("timestamp") AS added_at FROM clean_events
      WHERE event_name = 'add_to_cart' AND "timestamp" IS NOT NULL GROUP BY ALL) a
WHERE NOT EXISTS (SELECT 1 FROM clean_events e WHERE e.user_id = a.user_id AND e."timestamp" >= a.added_at
                  AND (e.event_name = 'payment'
                       OR e.event_name = 'remove_from_cart' AND e.product_id = a.product_id))""")

PRODUCT_VIEW_TO_CART = with_ctes(*CLEAN_TABLES, select=f"""
SELECT product_id, viewers, carters, {pct('carters', 'viewers')} AS view_to_cart_pct
FROM (SELECT product_id, count(DISTINCT user_id) FILTER (WHERE event_name = 'product_view') AS viewers,
             count(DISTINCT user_id) FILTER (WHERE event_name = 'add_to_cart') AS carters
      FROM clean_events WHERE event_name IN ('product_view', 'add_to_cart') GROUP BY product_id)""")

FAILED_PAYMENT_RECOVERY = with_ctes(*CLEAN_TABLES, select="""
SELECT f.order_id, f.user_id, f.order_amount, f.order_timestamp AS failed_at,
       arg_min(r.order_id, (r.order_timestamp, r.order_id)) AS recovered_order_id,
       min(r.order_timestamp) AS recovered_at
FROM clean_orders f LEFT JOIN shop_orders r
  ON r.user_id = f.user_id AND r.order_amount = f.order_amount AND r.payment_status = 'success'
     AND r.order_timestamp >= f.order_timestamp
WHERE f.payment_status = 'failed' GROUP BY ALL""")

PAYMENT_ORDER_RECONCILIATION = with_ctes(*CLEAN_TABLES, select="""
SELECT match_status, count(user_id) AS users, CAST(coalesce(sum(p), 0) AS BIGINT) AS payment_events,
       CAST(coalesce(sum(o), 0) AS BIGINT) AS orders, CAST(coalesce(sum(r), 0) AS DECIMAL(20,2)) AS revenue
FROM (VALUES ('both'), ('payment_event_only'), ('order_only')) s(match_status)
LEFT JOIN (SELECT *, CASE WHEN o = 0 THEN 'payment_event_only' WHEN p = 0 THEN 'order_only' ELSE 'both' END AS match_status
           FROM (SELECT user_id,
                        (SELECT count(*) FROM clean_events e WHERE e.user_id = u.user_id AND event_name = 'payment') AS p,
                        (SELECT count(*) FROM clean_orders c WHERE c.user_id = u.user_id) AS o,
                        (SELECT sum(order_amount) FROM clean_orders c
                         WHERE c.user_id = u.user_id AND payment_status = 'success') AS r
                 FROM clean_users u)
           WHERE p + o > 0) USING (match_status)
GROUP BY match_status""")
