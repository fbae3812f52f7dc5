"""The sliced previous-event lookup equals a plain per-user window, and
results do not depend on row order or partition count."""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelscope.operators import cleaning as C
from funnelscope.operators import journeys as J
from funnelscope.operators import rejected as X
from funnelscope.sources import schemas
from funnelscope.sources.io import load_shop_tables


def _events(spark):
    # Made-up events: one very active user spread over many hours, a few
    # ordinary users, ties on time and missing times.
    rnd = random.Random(3)
    base = datetime(2024, 3, 1)
    rows = []
    for i in range(3000):
        t = base + timedelta(seconds=rnd.randint(0, 40 * 86_400))
        rows.append((f"h{i:05d}", "hot", "visit", t if i % 97 else None, None))
    for u in range(20):
        for j in range(rnd.randint(1, 6)):
            t = base + timedelta(days=rnd.choice([0, 0, 3, 8, 9]), seconds=rnd.randint(0, 3) * 30)
            rows.append((f"e{u:02d}{j}", f"u{u}", "visit", t, None))
    return spark.createDataFrame(rows, schemas.EVENTS)


def test_sliced_previous_equals_plain_window(spark):
    ev = _events(spark)
    sliced = C.previous_timestamp(ev, slice_hours=1).select("event_id", "_prev_ts")
    w = Window.partitionBy("user_id").orderBy(F.col("timestamp").asc_nulls_last(), "event_id")
    plain = ev.select("event_id", F.lag("timestamp").over(w).alias("_prev_ts"))
    assert sorted(sliced.collect()) == sorted(plain.collect())


def _most_rows_in_a_partition(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_known_events_spread_a_very_active_user(spark):
    ev = _events(spark)
    users = spark.createDataFrame([("hot",), ("u1",), ("u1",), ("u2",)], "user_id string")
    plain = C.dedupe_events(C.drop_orphans(ev, users))
    known = C.known_events(ev, users)
    assert sorted(known.drop("_slice").collect()) == sorted(plain.collect())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert _most_rows_in_a_partition(C.known_events(ev, users)) < plain.count() / 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_clean_events_leave_out_unknown_users_without_a_shuffle_by_user(spark):
    ev = _events(spark)
    users = spark.createDataFrame([("hot",), ("u1",), ("u1",), ("u2",)], "user_id string")
    clean = C.clean_events(ev, users)
    assert sorted(clean.collect()) == sorted(C.flag_events(C.dedupe_events(C.drop_orphans(ev, users))).collect())
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    # The users meet the summary of each slice; no event is shuffled for that.
    semi = plan[plan.index("Join LeftSemi"):].splitlines()
    assert "Aggregate" in semi[1] or "Aggregate" in semi[2], semi[:4]


def test_rejected_events_spread_a_very_active_user(spark):
    ev = _events(spark)
    twice = ev.union(ev)
    users = spark.createDataFrame([("hot",), ("u1",), ("u2",)], "user_id string")
    rejected = X.rejected_events(twice, users)
    counts = {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()}
    clean = C.dedupe_events(C.drop_orphans(twice, users)).count()
    assert sum(counts.values()) == twice.count() - clean
    assert counts["unknown_user"] == twice.where("user_id not in ('hot', 'u1', 'u2')").count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert _most_rows_in_a_partition(rejected.where("reason = 'duplicate'")) < ev.count() / 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_sessions_cross_slices(spark):
    ev = _events(spark)
    for seconds in (600, 7_200):
        w = Window.partitionBy("user_id").orderBy("timestamp", "event_id")
        starts = F.coalesce(F.col("timestamp") > F.lag("timestamp").over(w) + F.expr(f"INTERVAL {seconds} SECONDS"),
                            F.lit(True)).cast("long")
        plain = (ev.where("timestamp is not null").withColumn("s", starts).withColumn("n", F.sum("s").over(w))
                 .groupBy("user_id", "n").agg(F.min("timestamp"), F.max("timestamp"), F.count("*")))
        got = J.user_sessions(ev, seconds).drop("furthest_stage")
        assert sorted(got.collect()) == sorted(plain.collect())


def test_clean_tables_ignore_partitioning(spark, odd_dir):
    t = load_shop_tables(spark, odd_dir, with_params=False)

    def run(n):
        users = t.users.repartition(n)
        events = t.events.orderBy(F.rand(n)).repartition(n)
        orders = t.orders.repartition(n)
        cu = C.clean_users(users)
        return (sorted(cu.collect()), sorted(C.clean_events(events, cu).collect()),
                sorted(C.clean_orders(orders, cu).collect()))

    assert run(1) == run(7)


def test_cleaning_is_idempotent(spark, odd_dir):
    t = load_shop_tables(spark, odd_dir, with_params=False)
    cu = C.clean_users(t.users)
    assert sorted(C.clean_users(cu).collect()) == sorted(cu.collect())
    co = C.clean_orders(t.orders, cu)
    again = C.clean_orders(co.drop("is_anomalous"), cu)
    assert sorted(again.collect()) == sorted(co.collect())
