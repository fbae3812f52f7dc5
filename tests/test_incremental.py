"""Batch merges and streaming feeds end equal to cleaning everything at once."""

import tempfile

import pytest
from pyspark.sql import functions as F

from funnelscope.operators import cleaning as C
from funnelscope.sources import schemas
from funnelscope.sources.io import load_shop_tables
from funnelscope.streaming import feeds


def _split(df, n, seed):
    b = df.withColumn("_b", F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(n)))
    return [b.filter(F.col("_b") == i).drop("_b") for i in range(n)]


def test_stage_feed_counts_distinct_users(spark, sf_small):
    t = load_shop_tables(spark, sf_small, with_params=False)
    cu = C.clean_users(t.users)
    root = tempfile.mkdtemp(prefix="stagefeed-")
    t.events.repartition(3).write.parquet(f"{root}/feed")
    stream = feeds.read_feed(spark, f"{root}/feed", schemas.EVENTS, max_files_per_trigger=1)
    feeds.funnel_stage_feed(spark, stream, cu, f"{root}/sink", f"{root}/ck").awaitTermination()
    got = {r.stage: r.users_at_stage for r in feeds.read_stage_users(spark, f"{root}/sink").collect()}
    ce = C.clean_events(t.events, cu)
    exact = {r.event_name: r.n for r in ce.filter(F.col("event_name").isin(
        "visit", "product_view", "add_to_cart", "checkout", "payment")).groupBy("event_name").agg(
        F.countDistinct("user_id").alias("n")).collect()}
    assert got == exact
