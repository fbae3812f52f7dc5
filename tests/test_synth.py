"""Synthetic tables: exact sizes, target shares and independence from partitioning."""

from pyspark.sql import functions as F

from funnelscope.operators import synth as G


def test_users_shares_and_partitioning(spark):
    n = 100_000
    users = G.synth_users(spark, n, seed=11)
    assert users.count() == n
    assert users.select(F.countDistinct("user_id")).first()[0] == n
    shares = {r.country: r["count"] / n for r in users.groupBy("country").count().collect()}
    for country, w in G.COUNTRY_WEIGHTS:
        assert abs(shares[country] - w) < 0.01
    null_dev = users.filter("device_type IS NULL").count() / n
    assert abs(null_dev - G.NULL_DEVICE) < 0.01
    a = sorted(G.synth_users(spark, 2000, seed=11).repartition(5).collect())
    b = sorted(G.synth_users(spark, 2000, seed=11).coalesce(1).collect())
    assert a == b


def test_events_and_orders(spark):
    ids = G.synth_users(spark, 100_000, seed=5).select("user_id")
    events = G.synth_events(ids, seed=5)
    first = events.filter("event_name = 'visit'").groupBy("user_id").count()
    assert first.filter("count > 2").count() == 0
    depth = events.groupBy("user_id").agg(F.countDistinct("event_name").alias("d"))
    share1 = depth.filter("d = 1").count() / 100_000
    assert abs(share1 - 0.35) < 0.01
    assert events.select(F.countDistinct("event_id")).first()[0] == events.count()
    orders = G.synth_orders(ids, seed=5)
    buyers = orders.select("user_id").distinct().count() / 100_000
    assert abs(buyers - G.ORDER_FRACTION) < 0.01
    failed = orders.filter("payment_status = 'failed'").count() / orders.count()
    assert abs(failed - G.FAILED_SHARE) < 0.01
    amounts = orders.agg(F.min("order_amount"), F.max("order_amount")).first()
    assert float(amounts[0]) >= 5 and float(amounts[1]) <= 20_000
    a = sorted(G.synth_orders(ids.repartition(7), seed=5).collect())
    b = sorted(G.synth_orders(ids.coalesce(1), seed=5).collect())
    assert a == b
