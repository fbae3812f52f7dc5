"""Cart reminders, payment curves, common paths, product rules, contributions and overactive accounts."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelscope.functions.running import Gather, running
from funnelscope.operators import activity, attribution, behaviour_sql, carts, cleaning, patterns
from funnelscope.plans import jobs
from funnelscope.sources import schemas
from funnelscope.streaming import feeds
from tests.compare import assert_same, duckdb_rows


@pytest.fixture(params=["sf_small", "odd_dir"])
def shop(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("width", [10, None])
def test_running_totals_equal_one_window(spark, width):
    rows = spark.range(400).selectExpr("id % 3 as k", "id * 7 % 90 as place", "id * 13 % 11 as v")
    whole = Window.partitionBy("k").orderBy(F.desc("place"))
    expected = rows.select("k", "place", "v", F.sum("v").over(whole).alias("total"), F.max("v").over(
        whole.rangeBetween(Window.unboundedPreceding, -1)).alias("highest"))
    found = running(rows, ["k"], "place", width, backwards=True, total=Gather(F.col("v")),
                    highest=Gather(F.col("v"), "max", same_place=False))
    assert Counter(found.collect()) == Counter(expected.collect())


def test_payment_curve(spark, shop):
    found = {tuple(r)[:4]: r.unpaid_share for r in jobs.payment_curve_by_source(spark, shop).collect()}
    expected = {r[:4]: r[4] for r in duckdb_rows(shop, behaviour_sql.PAYMENT_CURVE_BY_SOURCE)[1]}
    assert found.keys() == expected.keys() and found
    assert all(found[k] == pytest.approx(expected[k], abs=1e-12) for k in found)


def test_overactive_accounts(spark, shop):
    assert_same(jobs.bot_traffic_run(spark, shop), shop, behaviour_sql.OVERACTIVE_USERS)


def test_a_span_ends_just_before_its_last_instant(spark):
    start = datetime(2024, 1, 1)
    times = [start, start, start + timedelta(days=30, microseconds=-1), start + timedelta(days=30), None]
    events = spark.createDataFrame([("u", t) for t in times], "user_id string, timestamp timestamp_ntz")
    assert [tuple(r) for r in activity.busiest_spans(events).collect()] == [("u", 3, start, 4)]


def test_cart_reminders(spark, shop):
    m = jobs.model(spark, shop)
    events = cleaning.dedupe_events(cleaning.drop_orphans(m.raw.events, m.table("clean_users")))
    latest = events.agg(F.max("timestamp")).first()[0]
    assert_same(carts.cart_reminders(events).where(F.col("remind_at") <= F.lit(latest)), shop,
                behaviour_sql.CART_REMINDERS)


def test_cart_reminders_with_some_long_histories(spark, shop):
    m = jobs.model(spark, shop)
    events = cleaning.dedupe_events(cleaning.drop_orphans(m.raw.events, m.table("clean_users")))
    long = carts.cart_reminders(events, long_history=2).collect()
    assert long and Counter(map(str, long)) == Counter(map(str, carts.cart_reminders(events).collect()))


def test_short_cart_histories_are_shuffled_once(spark):
    events = spark.createDataFrame([("u", "add_to_cart", datetime(2024, 5, 1), "p")],
                                   "user_id string, event_name string, timestamp timestamp_ntz, product_id string")
    plan = carts.cart_reminders(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_reminders_after_restarts_and_late_events(spark, tmp_path):
    """Invented users: a leaves a cart, b pays, and what they did arrives in parts."""
    day = datetime(2024, 5, 1, 12)
    ids = iter(range(100))

    def arrive(*rows):
        events = [(f"e{next(ids)}", user, name, day + timedelta(hours=h), product) for user, name, h, product in rows]
        spark.createDataFrame(events, schemas.EVENTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        feeds.cart_reminder_feed(spark, feeds.read_feed(spark, f"{tmp_path}/feed", schemas.EVENTS), users,
                                 f"{tmp_path}/sink", f"{tmp_path}/checkpoint").awaitTermination()
        found = feeds.read_cart_reminders(spark, f"{tmp_path}/sink").collect()
        return sorted((r.user_id, (r.remind_at - day) / timedelta(hours=1), r.products) for r in found)

    users = spark.createDataFrame([("a",), ("b",), ("c",)], "user_id string")
    assert arrive(("a", "add_to_cart", 0, "p2"), ("a", "add_to_cart", 1, "p1"), ("b", "add_to_cart", 2, "p3")) == []
    # Somebody else's visit lets the reminders fall due.
    assert arrive(("c", "visit", 30, None)) == [("a", 25, ["p1", "p2"]), ("b", 26, ["p3"])]
    # A late payment withdraws a reminder, and a late removal changes one.
    assert arrive(("b", "payment", 3, None), ("a", "remove_from_cart", 2, "p2")) == [("a", 25, ["p1"])]
    # A removal leaves no reminder, and a visit plans nothing anew.
    assert arrive(("a", "remove_from_cart", 4, "p1"), ("b", "visit", 40, None)) == []
    planned = spark.read.parquet(f"{tmp_path}/sink/reminders").where("batch = 3 and user_id is not null")
    assert [r.user_id for r in planned.collect()] == ["a"]


def test_give_up_paths_equal_brute_force(spark):
    steps = ["visit", "view", "cart", "view", None, "search"]
    paths = [[steps[(i * j + j) % 6] for j in range(i % 6)] + ["payment", "view"] * (i % 4 == 0) for i in range(60)]
    gave_up, payers, counts = 0, 0, defaultdict(lambda: [0, 0])
    for path in paths:
        path = [s for s in path if s is not None]
        paid = "payment" in path
        path = path[:path.index("payment")] if paid else path
        gave_up, payers = gave_up + (not paid), payers + paid
        for pattern in {p for n in range(1, len(path) + 1) for p in combinations(path, n)}:
            counts[pattern][paid] += 1
    expected = {(p, a, b) for p, (a, b) in counts.items() if a * 100 >= 10 * gave_up}
    table = spark.createDataFrame([(str(i), p) for i, p in enumerate(paths)], "user_id string, steps_taken array<string>")
    found = patterns.give_up_paths(table, percent=10).collect()
    assert {(tuple(r.pattern), r.gave_up_users, r.payers) for r in found} == expected and len(found) == len(expected)
    assert all(abs(float(r.payers_pct) - 100 * r.payers / payers) <= 0.005 for r in found)
    assert patterns.give_up_paths(table.limit(0)).count() == 0


def test_product_rules_equal_brute_force(spark):
    baskets = {f"u{i}": {f"p{j}" for j in range(1, 7) if (i * j + i) % 5 < 2} for i in range(24)}
    # One basket holds everything, and much that only one other user looked at.
    baskets |= {"everything": {f"p{j}" for j in range(1, 300)}, "other": {f"p{j}" for j in range(200, 210)}}
    events = [(u, name, p) for u, ps in baskets.items() for p in ps for name in ("product_view", "add_to_cart")]
    events += [("u0", "product_view", "UNKNOWN_PRODUCT"), ("u1", "wishlist_add", "p1")]
    table = spark.createDataFrame(events, "user_id string, event_name string, product_id string")
    full = [b for b in baskets.values() if b]

    def holding(items):
        return sum(items <= b for b in full)

    expected = {}
    products = sorted(p for p in set().union(*full) if holding({p}) >= 3)
    for size in range(2, len(products) + 1):
        for items in map(set, combinations(products, size)):
            if holding(items) >= 3:
                for then in items:
                    rest = items - {then}
                    confidence = holding(items) / holding(rest)
                    expected[tuple(sorted(rest)), then] = (
                        holding(items), holding(items) / len(full), confidence,
                        confidence / (holding({then}) / len(full)))
    found = {(tuple(r[0]), r[1]): tuple(r)[2:] for r in patterns.product_association_rules(table).collect()}
    assert found.keys() == expected.keys() and any(len(k[0]) > 1 for k in found)
    assert all(found[k] == pytest.approx(expected[k]) for k in found)
    assert patterns.product_association_rules(table.limit(0)).count() == 0


def test_contributions_equal_following_the_chain(spark):
    """The chain is followed step by step, with every move into the removed name ending unpaid."""
    paths = [["visit", "view", "payment", "view", "view"], ["visit", "search", "view"], ["search", None, "payment"],
             ["visit"], [None], ["visit", "view", "cart", "payment", "payment"]]
    table = spark.createDataFrame([(str(i), p) for i, p in enumerate(paths)], "user_id string, steps_taken array<string>")
    found = {r.event_name: r for r in attribution.step_contribution(table).collect()}
    journeys = [["visit", "view", "payment"], ["view", "view"], ["visit", "search", "view"], ["search", "payment"],
                ["visit"], ["visit", "view", "cart", "payment"], ["payment"]]
    moves = defaultdict(Counter)
    for j in journeys:
        for before, after in zip(["start", *j], [*j, "end"]):
            if before != "payment":
                moves[before][after] += 1
    assert found.keys() == {"visit", "view", "search", "cart"}
    for name, row in found.items():
        at, paid = {"start": 1.0}, 0.0
        for _ in range(200):
            following = defaultdict(float)
            for before, chance in at.items():
                for after, n in moves[before].items():
                    following[after] += chance * n / moves[before].total()
            paid += following.pop("payment", 0.0)
            at = {s: c for s, c in following.items() if s not in ("end", name)}
        assert row.journeys == sum(name in j for j in journeys)
        assert (row.payment_rate, row.rate_without) == pytest.approx((4 / 7, paid), abs=1e-12)
        assert float(row.payments_lost_pct) == pytest.approx(100 * (1 - paid / (4 / 7)), abs=1e-4)
    assert attribution.step_contribution(table.limit(0)).count() == 0
