"""Intermediate tables of multi-step text jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.sources.store import shared_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write df once under the session's shared folder and read it back.

    Later steps start from files that every executor can reach, so a lost
    executor repeats one short stage, and Spark knows the table's true size
    when it picks a join.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/text-jobs/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """At most `rows` rows of df, chosen by a hash of their key columns.

    A first cut by the hash leaves little more than the wanted rows, so the
    final choice is small however large df is.  The same rows are chosen on
    every run.
    """
    total = df.count()
    chance = F.pmod(F.xxhash64(*key), F.lit(1 << 30))
    if total > rows:
        df = df.where(chance < int((1 << 30) * min(1.0, (1.1 * rows + 100) / total)))
    return df.orderBy(F.xxhash64(*key), *key).limit(rows)
