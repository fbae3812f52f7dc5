"""Top-k search and benchmark leaks against brute force over small invented data."""

import math
import random

import numpy as np
import pytest

from funnelscope.llm import decontaminate, topk

VECTORS = "vec_id long, embedding array<float>, label int"


def test_best_vectors_match_a_full_sort(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0, 0.4, 12).astype(float).tolist(), 1) for i in range(300)]
    rows += [(300 + i, rows[7][1], 1) for i in range(20)]  # ties
    odd = [(900, None, 1), (901, [float("nan")] * 12, 1), (902, [None] + [0.5] * 11, 1),
           (903, [float("inf")] * 12, None), (904, [], 1), (None, [0.5] * 12, 1)]
    vectors = spark.createDataFrame(rows + odd, VECTORS)
    found = {tuple(r) for r in topk.nearest(vectors, vectors.where("vec_id % 10 = 0"), k=5).collect()}
    ids = np.array([r[0] for r in rows])
    whole = np.floor(np.array([r[1] for r in rows], dtype=np.float32).astype(np.float64) * 256).astype(int)
    expected = set()
    for at in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[at]
        best = [i for i in np.lexsort((ids, -scores)) if i != at][:5]
        expected |= {(int(ids[at]), rank + 1, int(ids[i]), int(scores[i])) for rank, i in enumerate(best)}
    assert found == expected


def test_large_finite_vectors_take_part(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(0, 1, 3) * 10.0 ** rng.integers(-3, 6)).tolist()) for i in range(150)]
    rows += [(200, [40_000.0, -1.0, 0.5]), (201, [-3e7, 2e7, 1e-9]), (202, [0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {tuple(r) for r in topk.nearest(vectors, vectors, k=4).collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    expected = set()
    for i, own in whole.items():
        scores = sorted((-sum(a * b for a, b in zip(own, v)), j) for j, v in whole.items() if j != i)
        expected |= {(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores[:4])}
    assert found == expected
    huge = spark.createDataFrame(rows + [(300, [1e30, 0.0, 0.0])], vectors.schema)
    with pytest.raises(OverflowError, match="too large"):
        topk.nearest(huge, vectors, k=4)


def test_few_vectors_give_what_there_is(spark):
    pair = spark.createDataFrame([(1, [1.0], 0), (2, [-2.0], 0)], VECTORS)
    assert sorted(map(tuple, topk.nearest(pair, pair, k=5).collect())) == [(1, 1, 2, -131072), (2, 1, 1, -131072)]
    assert topk.nearest(pair.limit(0), pair.limit(0), k=5).count() == 0
    one = pair.where("vec_id = 1")
    assert topk.nearest(one, one, k=5).count() == 0


def test_leaks_match_exact_containment(spark):
    rng = random.Random(2)
    words = [f"w{i}é" for i in range(400)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(6, 60)))) for i in range(30)]
    docs = []
    for i in range(80):
        text = [rng.choice(words) for _ in range(rng.randint(0, 900))]
        if i % 2:
            leak = rng.choice(items)[1].split()
            for _ in range(rng.randint(0, 2)):
                leak[rng.randrange(len(leak))] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = [w.replace("w", "W") if i % 4 == 1 else w + "," for w in leak]
        docs.append((i, " ".join(text), 0))
    docs += [(100, None, 0), (101, "", 0), (None, items[0][1], 0)]
    items += [(90, None), (91, ""), (92, "not there"), (None, "one two three four five six")]
    found = decontaminate.leaked_items(
        spark.createDataFrame(docs, "doc_id long, text string, item_id int"),
        spark.createDataFrame(items, "item_id long, text string"))

    def shingles(text):
        tokens = "".join(c.lower() if c < "\x80" else c for c in text or "").replace(",", " ").split()
        return set(zip(*(tokens[i:] for i in range(5))))

    expected = set()
    for doc_id, text, _ in docs:
        own = shingles(text)
        for item_id, item in items:
            wanted = shingles(item)
            if wanted and len(wanted & own) >= 0.8 * len(wanted):
                expected.add((doc_id, item_id))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert len(expected) > 15


def test_short_items_and_items_without_spaces_are_found(spark):
    """Made-up items of one to four words, and Chinese, Japanese and Thai ones."""
    items = {1: "Paris", 2: "forty-two apples", 3: "It is so.", 4: "one two three four",
             5: "\u4eca\u5929\u5929\u6c14\u5f88\u597d\uff0c\u6211\u4eec\u53bb\u516c\u56ed\u3002", 6: "\u6771\u4eac", 7: "\u0e2a\u0e27\u0e31\u0e2a\u0e14\u0e35\u0e0a\u0e32\u0e27\u0e42\u0e25\u0e01"}
    texts = ["In PARIS, it is so.", "two three four one two three", "he ate forty two apples", "comparisons",
             f"\u4ed6\u8bf4{items[5]}\u7136\u540e", "\u4eca\u5929\u5f88\u597d", "in \u6771\u4eac\u90fd", "\u4eac\u6771", f"x{items[7]}y", "one two three four five", None, ""]
    found = decontaminate.leaked_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {
        (0, 1), (0, 3), (2, 2), (4, 5), (6, 6), (8, 7), (9, 4)}
