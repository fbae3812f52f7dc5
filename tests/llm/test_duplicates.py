"""Line dedup and near-duplicate groups against brute force over small invented texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelscope.llm import components, cuckoo, lines, simhash

SCHEMA = "doc_id long, text string, row string"
SHARED = "this line is in several documents"


def invented_docs(seed=5, n=120):
    """Made-up documents with shared lines, copies and odd rows."""
    rng = random.Random(seed)
    pool = ["".join(rng.choice("abcdef ") for _ in range(rng.randint(3, 40))) for _ in range(60)]
    rows = []
    for i in range(n):
        text = "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 8)))
        rows.append((i * 3 % 101 + 200 * (i // 101), text, "x"))
    rows += [(9001, None, None), (9002, "", "x"), (9003, f"  {SHARED.upper()}\t\n{SHARED}", "x"),
             (9004, f"{SHARED}\nown line of 9004", "x"), (9005, "\n\n", "x"), (9006, "é" * 10, "x"),
             (9007, "é" * 10, "x"), (9008, "é" * 9, "x"), (9009, "é" * 9, "x"), (9010, "word " * 40_000, "x")]
    return rows


def expected_lines(rows):
    low = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(low)
    holders = {}
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(doc_id)
    out = {}
    for doc_id, text, _ in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if min(holders.get(key(x), {doc_id})) == doc_id]
        out[doc_id] = ("\n".join(kept), len(all_lines), len(all_lines) - len(kept))
    return out


def cleaned(frame):
    return {r[0]: tuple(r[1:]) for r in frame.select("row.doc_id", "text", "n_lines", "n_dropped").collect()}


def test_shared_lines_stay_only_in_the_first_document(spark):
    rows = invented_docs()
    assert cleaned(lines.drop_shared_lines(spark.createDataFrame(rows, SCHEMA))) == expected_lines(rows)


def test_rows_without_id_and_repeated_rows_keep_their_lines(spark):
    rows = [(None, SHARED, "x"), (1, SHARED, "x"), (1, SHARED, "x"), (None, SHARED, "x")]
    result = lines.drop_shared_lines(spark.createDataFrame(rows, SCHEMA))
    assert [r.n_dropped for r in result.collect()] == [0, 0, 0, 0]
    assert lines.drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_inserted_and_deleted_documents_leave_the_index_as_if_built_anew(spark):
    rows = invented_docs()
    frame = lambda part: spark.createDataFrame(part, SCHEMA)
    first, second = rows[:60], rows[60:]
    grown = lines.LineIndex.build(frame(first)).insert(frame(second))
    assert cleaned(grown.clean(frame(rows))) == expected_lines(rows)
    gone = [(r[0],) for r in rows[::4]]
    left = [r for i, r in enumerate(rows) if i % 4]
    shrunk = grown.delete(spark.createDataFrame(gone, "doc_id long"))
    assert cleaned(shrunk.clean(frame(left))) == expected_lines(left)


def test_small_changes_write_little_and_shards_grow(spark, monkeypatch):
    """Every twentieth document comes later, in two parts; the first part goes again and comes back."""
    monkeypatch.setattr(lines, "KEYS_PER_SHARD", 20)
    rows = invented_docs(n=400)
    frame = lambda part: spark.createDataFrame(part, SCHEMA)
    late = rows[::20]
    early = [r for r in rows if r not in late]
    built = lines.LineIndex.build(frame(early))
    grown = built.insert(frame(late[:10])).insert(frame(late[10:]))
    assert grown.base is built.base and len(grown.changes) == 2
    assert sum(c.count() for c in grown.changes) < 0.1 * built.base.count()
    assert cleaned(grown.clean(frame(rows))) == expected_lines(rows)
    gone = grown.delete(spark.createDataFrame([(r[0],) for r in late[:10]], "doc_id long"))
    assert gone.base is built.base
    assert cleaned(gone.insert(frame(late[:10])).clean(frame(rows))) == expected_lines(rows)

    small = lines.LineIndex.build(frame(rows[:2]))
    assert small.shards == 1 and small.insert(frame(rows[2:])).shards > 1


def test_cuckoo_filter_never_loses_a_key():
    rng = np.random.default_rng(0)
    keys = np.frombuffer(rng.bytes(16 * 5000), dtype="V16")
    layers = []
    for part in np.split(keys, 10):
        layers = cuckoo.add(layers, part)
    assert len(layers) > 1 and cuckoo.holds(layers, keys).all()
    layers = cuckoo.remove(layers, keys[:3000])
    assert cuckoo.holds(layers, keys[3000:]).all()
    assert cuckoo.holds(layers, keys[:3000]).mean() < 0.01


def brute_force_groups(prints, max_distance):
    """(smallest reachable id per id) by comparing all pairs."""
    ids = sorted(prints)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= max_distance:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    base = [[rng.choice(words) for _ in range(200)] for _ in range(12)]
    rows = []
    for i in range(150):
        text = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(200)] = rng.choice(words)
        rows.append((1000 - i, " ".join(text), "x"))
    rows += [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "one", "x"), (5, "ONE", "x"), (None, "one", "x")]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found if r.doc_id is not None}
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == brute_force_groups(prints, 3)
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert prints[1] == prints[2] == prints[3] == 0 and prints[4] == prints[5]
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("rows", [10, 10**6, 10**10])
def test_any_allocation_finds_all_near_fingerprints(rows):
    rng = np.random.default_rng(rows)
    sample = rng.integers(-2**63, 2**63 - 1, 500)
    plan = simhash.allocate(sample, rows, 3)
    assert sum(t + 1 for _, t in plan) == 4
    masks = [m % 2**64 for m in simhash._bucket_masks(plan)]
    for value in sample[:100].tolist():
        other = value % 2**64
        for bit in rng.choice(64, 3, replace=False).tolist():
            other ^= 1 << bit
        assert any((value % 2**64) & m == other & m for m in masks)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(500, i) for i in range(501, 540)] + [(7, 7), (None, 3)]
    found = dict(components.smallest_reachable(spark.createDataFrame(links, "node long, other long")).collect())
    assert found == {**{i: 10 for i in range(10, 61)}, **{i: 500 for i in range(500, 540)}}


def test_extra_columns_may_carry_the_names_the_operators_use(spark):
    docs = spark.createDataFrame([(1, SHARED), (2, SHARED)], "doc_id long, text string")
    for name in ("keys", "n_lines", "component_id", "fingerprint", "node"):
        docs = docs.withColumn(name, F.lit(7))
    assert cleaned(lines.drop_shared_lines(docs))[2][2] == 1
    assert simhash.near_duplicate_groups(docs).select("component_id").distinct().count() == 1
