"""The text operators over the standard tables.

`data_dir` is a folder with documents, embeddings, pages, benchmark and labels
as Parquet.  Each job reads its whole table and returns its full result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.llm import decontaminate, divergence, licenses, lines, mixing, quality, simhash, topk, warc
from funnelscope.llm import main_text as pages
from funnelscope.llm import personal_data as pii
from funnelscope.llm import ranked_search as ranked
from funnelscope.sources.store import shared_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by SimHash over three-word shingles, up to three bits apart."""
    return simhash.near_duplicate_groups(
        _table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds, as a digest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_shared_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best other vectors for every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return topk.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5).withColumnRenamed("id", "vec_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its containment."""
    return decontaminate.leaked_items(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its probability of being junk or toxic, and whether it stays."""
    return quality.score(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


#: The corpus mix by language.
LANGUAGE_MIX = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def language_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, domain): documents of known language that reviewers found clean."""
    clean = labels.where("quality = 1 and toxic = 0").select("doc_id")
    return docs.select("doc_id", F.col("lang").alias("domain")).join(clean, "doc_id", "left_semi")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rates that bring the documents to the corpus mix by language."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mix(docs, language_examples(docs, _table(spark, data_dir, "labels")), LANGUAGE_MIX)


def _listed(spans: Column, kind: str | None = None) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.lit(kind) if kind else s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of e-mail and IP addresses, card and phone numbers, and all spans."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))
    listed = [F.when(F.size(kind) > 0, _listed(F.col(kind), kind)) for kind in pii.KINDS]
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(F.concat_ws(",", *listed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return pages.main_text(_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence statement in the documents."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back, with equal payloads stored once."""
    folder = f"{shared_root(spark)}/text-jobs/archives-{uuid.uuid4().hex}"
    warc.write_pages(_table(spark, data_dir, "pages"), folder)
    return warc.archived_pages(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ in wording, and the terms that set each apart."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    index = ranked.build_index(_table(spark, data_dir, "documents"))
    return ranked.search(index, _table(spark, data_dir, "benchmark"), k=10)
