"""Patterns that many users share: sequences of actions, and products that go together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope import config
from funnelscope.functions.exact import pct
from funnelscope.sources.store import shared_root


def give_up_paths(paths: DataFrame, percent: int = 1) -> DataFrame:
    """Sequences of actions in the paths of at least `percent` percent of users who never pay.

    Also counts the payers who took the same steps before their first payment.
    Patterns grow by one step at a time, and only common ones grow further.
    After each pattern, only what is left of a path matters, so users with the
    same rest are counted together and never listed one by one.
    """
    shared_root(paths.sparkSession)  # makes sure that there is a folder for checkpoints
    names = F.filter("steps_taken", lambda s: s.isNotNull())
    paid_at = F.array_position("rest", "payment")
    rests = paths.select(names.alias("rest")).select(
        F.when(paid_at > 0, F.slice("rest", 1, F.greatest(paid_at - 1, F.lit(0)).cast("int")))
        .otherwise(F.col("rest")).alias("rest"), (paid_at > 0).alias("paid")).groupBy("rest").agg(
        F.count_if(~F.col("paid")).alias("gave_up_users"), F.count_if("paid").alias("payers")).checkpoint()
    gave_up, payers = rests.agg(F.coalesce(F.sum("gave_up_users"), F.lit(0)),
                                F.coalesce(F.sum("payers"), F.lit(0))).first()

    totals = [F.sum(c).alias(c) for c in ("gave_up_users", "payers")]
    grown = rests.withColumn("pattern", F.array().cast("array<string>"))
    found = None
    while found is None or not common.isEmpty():
        longer = grown.select("*", F.explode(F.array_distinct("rest")).alias("name")).select(
            F.concat("pattern", F.array("name")).alias("pattern"),
            F.expr("slice(rest, cast(array_position(rest, name) as int) + 1, size(rest))").alias("rest"),
            "gave_up_users", "payers").groupBy("pattern", "rest").agg(*totals).checkpoint()
        common = longer.groupBy("pattern").agg(*totals).where(
            (F.col("gave_up_users") > 0) & (F.col("gave_up_users") * 100 >= percent * gave_up)).checkpoint()
        found = common if found is None else found.union(common)
        grown = longer.join(common.select("pattern"), "pattern", "left_semi")
    return found.select(
        "pattern", "gave_up_users", pct(F.col("gave_up_users"), F.lit(gave_up)).alias("gave_up_pct"),
        "payers", pct(F.col("payers"), F.lit(payers)).alias("payers_pct"))


def common_sets(items: DataFrame, fewest_users: int) -> DataFrame:
    """(products, users): every set of products held by at least `fewest_users` users.

    `items` are distinct (user_id, product_id) rows.  Sets grow by one product at a
    time inside the baskets, and only common ones grow further.  The few largest
    baskets are never taken apart: a set that enough users hold also lies in a
    smaller basket, so the sets found there are only looked up in the largest.
    """
    one = F.count(F.lit(1)).alias("users")
    single = items.groupBy("product_id").agg(one).where(F.col("users") >= fewest_users)
    kept = items.join(single, "product_id", "left_semi")
    largest = kept.groupBy("user_id").agg(one).orderBy(F.desc("users"), "user_id").limit(fewest_users - 1)
    large = kept.join(F.broadcast(largest), "user_id", "left_semi").select("user_id", "product_id").checkpoint()
    small = kept.join(F.broadcast(large.select("user_id").distinct()), "user_id", "left_anti").select(
        "user_id", "product_id").checkpoint()

    found = common = single.select(F.array("product_id").alias("products"), "users").checkpoint()
    held = small.select("user_id", F.array("product_id").alias("products"))
    while not common.isEmpty():
        longer = held.join(small, "user_id").where(F.col("product_id") > F.element_at("products", -1)).select(
            "user_id", F.concat("products", F.array("product_id")).alias("products")).checkpoint()
        counted = longer.groupBy("products").agg(one)
        in_large = counted.select("products", F.explode("products").alias("product_id")).join(
            large, "product_id").groupBy("products", "user_id").agg(F.count(F.lit(1)).alias("n")).where(
            F.col("n") == F.size("products")).groupBy("products").agg(F.count(F.lit(1)).alias("more"))
        common = counted.join(in_large, "products", "left").select(
            "products", (F.col("users") + F.coalesce("more", F.lit(0))).alias("users")).where(
            F.col("users") >= fewest_users).checkpoint()
        found = found.union(common)
        held = longer.join(common, "products", "left_semi")
    return found


def product_association_rules(events: DataFrame, fewest_users: int = 3) -> DataFrame:
    """Rules "who looks at these products also looks at that one", shared by at least `fewest_users` users.

    A user's basket is the set of products they viewed or put in the cart.
    """
    shared_root(events.sparkSession)  # makes sure that there is a folder for checkpoints
    items = events.where(F.col("event_name").isin("product_view", "add_to_cart")
                         & (F.col("product_id") != config.UNKNOWN_PRODUCT)).select(
        "user_id", "product_id").distinct().checkpoint()
    baskets = items.select("user_id").distinct().count()
    sets = common_sets(items, fewest_users)
    given = sets.select(F.col("products").alias("if_products"), F.col("users").alias("if_users"))
    then = sets.where("size(products) = 1").select(
        F.col("products")[0].alias("then_product"), F.col("users").alias("then_users"))
    rules = sets.where("size(products) > 1").select("products", "users", F.explode("products").alias("then_product"))
    return rules.withColumn("if_products", F.array_remove("products", F.col("then_product"))).join(
        given, "if_products").join(then, "then_product").select(
        "if_products", "then_product", "users", (F.col("users") / baskets).alias("support"),
        (F.col("users") / F.col("if_users")).alias("confidence"),
        (F.col("users") / F.col("if_users") / (F.col("then_users") / baskets)).alias("lift"))
