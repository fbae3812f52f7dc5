"""Ranked search against scoring every document of small invented data."""

import math
import random
import re
from collections import Counter

import pytest

from funnelscope.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, k):
    own = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs if doc_id is not None]
    n_docs, total = sum(bool(c) for _, c in own), sum(sum(c.values()) for _, c in own)
    df = Counter(t for _, c in own for t in c)
    out = set()
    for item_id, text in items:
        found = []
        for doc_id, counts in own:
            m = 25 + 75 * sum(counts.values()) * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if counts[t])
            found += [(-score, doc_id)] if score else []
        out |= {(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(found)[:k])}
    return out


@pytest.mark.parametrize("per_shard, first_range", [(rs.POSTINGS_PER_SHARD, rs.FIRST_RANGE), (3_000, 16)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, per_shard, first_range):
    monkeypatch.setattr(rs, "POSTINGS_PER_SHARD", per_shard)
    monkeypatch.setattr(rs, "FIRST_RANGE", first_range)
    monkeypatch.setattr(rs, "QUERIES_PER_TASK", 15)
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)] + ["É", "日本", "a-b", "X9", "don't"]
    text = lambda most: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randint(0, most)))
    docs = [(i, text(120), "x") for i in range(1500)]
    docs += [(5000 + i, docs[3][1], "x") for i in range(400)]  # a large group of copies
    docs += [(9000, None, None), (9001, "", "x"), (9002, "w1 " * 90_000 + "w250", "x"), (None, "w1 w2", "x")]
    rng.shuffle(docs)
    items = [(i, text(40)) for i in range(40)] + [
        (100, docs[0][1]), (101, None), (102, "unknown"), (103, "w1 w1 w1 W1 w250"), (104, "w0")]
    index = rs.build_index(spark.createDataFrame(docs, "doc_id long, text string, term string").repartition(4))
    found = [tuple(r) for r in rs.search(index, spark.createDataFrame(
        items + [(None, "w1")], "item_id long, text string"), k=10).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(docs, items, 10)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert rs.search(rs.build_index(docs.limit(0)), items).count() == 0
    assert rs.search(rs.build_index(docs), items.limit(0)).count() == 0
    assert rs.search(rs.build_index(docs.where("doc_id = 1").selectExpr("doc_id", "null text")), items).count() == 0
