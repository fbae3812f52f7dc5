"""From raw documents to a training corpus, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps, with the columns of documents; the last one adds each document's
sampling rate.  `run` writes every stage's result to the session's shared folder
before the next one starts, so a stopped stage never costs the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.llm import decontaminate, lines, mixing, quality, simhash
from funnelscope.llm.jobs import LANGUAGE_MIX, language_examples
from funnelscope.llm.tables import stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """docs less the documents of ids; rows without doc_id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are probably junk or toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return _without(docs, quality.score(docs, labels).where("not keep"))


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep a line that several documents share only in the first of them."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return lines.drop_shared_lines(docs).select(
        *[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of five words or more."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, decontaminate.leaked_items(docs, benchmark, least_words=5))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `rate`, how often to draw each document for the target mix of languages.

    A document that the mix never draws is left out.  Rows without doc_id have no
    place in the mix and keep rate 1.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rates = mixing.mix(docs, language_examples(docs, labels), LANGUAGE_MIX).select("doc_id", "rate")
    return docs.join(rates, "doc_id", "left").withColumn("rate", F.coalesce("rate", F.lit(1.0))) \
        .where("rate > 0").select(*docs.columns, "rate")


STAGES = [
    ("quality classifier", reject_low_quality),
    ("line dedup", dedup_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("language mix", mix_languages),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of data_dir."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
