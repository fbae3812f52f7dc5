"""Ranked search for many queries over all documents, by Block-Max MaxScore.

Documents stay where they are read: every task indexes its own in shards of
bounded size.  A shard answers a query by going through its documents in
growing ranges.  Terms whose bounds together cannot lift a document above the
k-th best score so far are not essential: only the lists of the others propose
documents.  For these the remaining lists are asked from the highest bound down,
and the bounds of single blocks reject most of them before a block is unpacked.
Each shard's best documents are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.llm import postings
from funnelscope.llm.postings import PostingList
from funnelscope.llm.tables import stored

#: A shard is closed when it has so many different terms, summed over its documents.
POSTINGS_PER_SHARD = 1 << 21
QUERIES_PER_TASK = 2_000
#: The first range of documents, and how much each next one grows.
FIRST_RANGE, GROWTH = 1_024, 4
#: How far a document's length lowers its score, in percent.
LENGTH_WEIGHT = 75


def build_index(docs: DataFrame) -> DataFrame:
    """The block index (see `postings.SCHEMA`) of docs (doc_id, text), stored in the shared folder.

    A term is a run of ASCII letters and digits and of other characters; A-Z
    count as a-z.  Terms are told apart by 64-bit hashes.  Rows without doc_id
    are left out, null texts are empty, and repeated rows are documents of their own.
    """

    def run(batches):
        shard, ids, found, size = TaskContext.get().partitionId() << 32, [], [], 0

        def packed():
            starts = np.cumsum([0] + [len(i) for i in ids])
            rows = np.concatenate([r + start for (r, _, _), start in zip(found, starts)])
            return postings.pack_shard(shard, np.concatenate(ids), rows, *(
                np.concatenate([f[i] for f in found]) for i in (1, 2)))

        for batch in batches:
            ids.append(batch.column(0).to_numpy())
            found.append(postings.document_terms(batch.column(1)))
            size += len(found[-1][0])
            if size >= POSTINGS_PER_SHARD:
                yield packed()
                shard, ids, found, size = shard + 1, [], [], 0
        if ids:
            yield packed()

    docs = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return stored(docs.mapInArrow(run, postings.SCHEMA), "search-index")


def query_terms(queries: DataFrame) -> DataFrame:
    """(item_id, term, uses) of queries (item_id, text)."""

    def run(batches):
        for batch in batches:
            rows, terms, uses = postings.document_terms(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(terms.view(np.int64)), pa.array(uses)],
                ["item_id", "term", "uses"])

    queries = queries.where("item_id is not null").select(
        F.col("item_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return queries.mapInArrow(run, "item_id long, term long, uses long").groupBy("item_id", "term").agg(
        F.sum("uses").alias("uses"))


def best_documents(lists: list[tuple[int, PostingList]], documents: int, k: int,
                   first_range: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of the k best of a shard, ties to the first; lists are (weight, list)."""
    lists = sorted(((w * own.bound, w, own) for w, own in lists if w > 0), key=lambda x: x[0])
    # reach[i]: what the i lists with the lowest bounds can add together.
    reach = np.cumsum([0] + [bound for bound, *_ in lists])
    best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, size = 0, first_range
    while low < documents:
        high = min(documents, low + size)
        least = int(scores[-1]) if len(scores) == k else 0
        essential = int(np.searchsorted(reach, least, "right")) - 1
        if essential == len(lists):
            break  # no later document can do better
        sums = np.zeros(high - low, np.int64)
        for _, weight, own in lists[essential:]:
            docs, gains = own.between(low, high)
            sums[docs - low] += weight * gains
        found = np.flatnonzero(sums + reach[essential] > least)
        found = found[sums[found] > 0]
        sums, found = sums[found], found + low
        for i in range(essential - 1, -1, -1):
            if not len(found):
                break
            _, weight, own = lists[i]
            blocks = own.blocks_of(found)
            bounds = np.where(blocks >= 0, own.bounds[blocks], 0) * weight
            keep = sums + bounds + reach[i] > least
            found, sums, blocks = found[keep], sums[keep], blocks[keep]
            if (blocks >= 0).any():
                sums = sums + weight * own.gains_of(found, blocks)
        keep = sums > least
        best, scores = np.r_[best, found[keep]], np.r_[scores, sums[keep]]
        order = np.lexsort((best, -scores))[:k]
        best, scores = best[order], scores[order]
        low, size = high, size * GROWTH
    return best, scores


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents for every query (item_id, text).

    Let N be the documents with any term, L their words, df the documents with a
    term, tf its uses in a document and n that document's words.  The term weighs
    floor(1000 * ln((2N + 2) / (2df + 1))) and adds weight * (10^9 tf div
    (1000 tf + 8m)) to the score, with m = 25 + 75nN div L; a term that the query
    repeats adds as often.  Documents that score 0 are left out, and ties go to
    the smaller doc_id.  Queries without a known term have no row.  Rows that
    repeat an item_id are one query with the terms of all; those without one take
    no part.  Other columns are not read.
    """
    asked = stored(query_terms(queries), "query-terms")
    shards, documents, words = index.where("term is null").agg(
        F.count(F.lit(1)), F.sum("documents"), F.sum("words")).first()
    documents, words = documents or 0, words or 0
    listed = index.join(asked.select("term").distinct(), "term", "left_semi").select(postings.NAMES)
    weights = listed.groupBy("term").agg(F.sum("documents").alias("df")).select("term", F.floor(
        1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1))).cast("long").alias("weight"))
    weighted = stored(asked.join(weights, "term").groupBy("item_id").agg(F.collect_list(
        F.struct("term", (F.col("weight") * F.col("uses")).alias("weight"))).alias("terms")), "weighted-queries")
    # A grid of bounded tasks: each holds the lists of about one shard and one group of queries.
    groups, buckets = 1 + weighted.count() // QUERIES_PER_TASK, max(1, shards)
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = listed.unionByName(index.where("term is null")).withColumn(
        "bucket", F.pmod(F.xxhash64("shard"), F.lit(buckets)).cast("int")).withColumn("part", spread(groups))
    queries = weighted.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(groups)).cast("int")) \
        .withColumn("bucket", spread(buckets))

    def run(_, own: pa.Table, wanted: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        own = own.sort_by([("shard", "ascending"), ("term", "ascending"), ("first", "ascending")])
        numbers = {c: own.column(c).fill_null(0).to_numpy() for c in postings.NAMES if c != "data"}
        data, is_list = own.column("data"), own.column("term").is_valid().to_numpy()
        asked = [(item, [(t["term"], t["weight"]) for t in terms]) for item, terms in zip(
            wanted.column("item_id").to_pylist(), wanted.column("terms").to_pylist())]
        for shard in np.unique(numbers["shard"]).tolist():
            mine = numbers["shard"] == shard
            doc_ids, length = np.frombuffer(
                data[int(np.flatnonzero(mine & ~is_list)[0])].as_py(), "<i8").reshape(2, -1)

            def gain(uses, docs=None, words=None):
                own_words = length[docs] if words is None else words
                m = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * own_words * documents // total
                return 1_000_000_000 * uses.astype(np.int64) // (1000 * uses.astype(np.int64) + 8 * m)

            at = np.flatnonzero(mine & is_list)
            terms = numbers["term"][at]
            heads = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][:len(at)])
            lists = {}
            for a, b in zip(heads, np.r_[heads[1:], len(at)]):
                rows = at[a:b]
                lists[int(terms[a])] = PostingList({c: v[rows] for c, v in numbers.items()},
                                                   data.slice(int(rows[0]), len(rows)).to_pylist(), gain)
            for item, own_terms in asked:
                docs, scores = best_documents(
                    [(w, lists[t]) for t, w in own_terms if t in lists], len(doc_ids), k, FIRST_RANGE)
                out.append((np.full(len(docs), item), doc_ids[docs], scores))
        return pa.table({name: pa.array(np.concatenate(x), pa.int64())
                         for name, x in zip(("item_id", "doc_id", "score"), zip(*out))})

    total = max(1, words)
    best = rows.groupBy("bucket", "part").cogroup(queries.groupBy("bucket", "part")).applyInArrow(
        run, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
