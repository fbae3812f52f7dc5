"""Near-duplicate documents by SimHash and generalised pigeonhole search.

A document's fingerprint has 64 bits; each is the majority of that bit over the
hashes of all its word shingles.  Documents whose fingerprints differ in few
bits are linked, and every document gets the smallest doc_id it can reach.

Finding the links does not compare all pairs.  The bits are dealt into parts,
correlated bits together, and each part i gets its own threshold t_i (-1 skips
the part).  When the thresholds add up to `max_distance - parts + 1`, two
fingerprints within `max_distance` must agree up to t_i bits in some part i.
Dynamic programming picks the cheapest thresholds from the candidate counts
that a sample of fingerprints predicts.  The choice changes the cost of the
search, never its result.
"""

from __future__ import annotations

from itertools import combinations, islice
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.components import smallest_reachable
from funnelscope.llm.tables import bounded_sample, stored

BITS = 64
SHINGLE_SEED = 42
#: Shingle hashes counted at once, which bounds memory for very long texts.
HASHES_AT_ONCE = 1 << 16
#: Relative cost of writing one bucket key and of checking one candidate pair.
KEY_COST, PAIR_COST = 40.0, 1.0


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    total, ones = 0, np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    while hashes := [digest(s, SHINGLE_SEED) for s in islice(shingles, HASHES_AT_ONCE)]:
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) for every row of docs."""

    def run(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(prints, pa.int64())],
                ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bit positions into equal parts, correlated positions together."""
    spread = bits - bits.mean(axis=0)
    scale = np.sqrt((spread ** 2).sum(axis=0)) + 1e-9
    alike = np.abs(spread.T @ spread) / np.outer(scale, scale)
    free, out = set(range(BITS)), []
    for k in range(parts):
        width = len(free) // (parts - k)
        part = [min(free)]
        free.discard(part[0])
        while len(part) < width:
            best = max(sorted(free), key=lambda j: alike[part, j].mean())
            part.append(best)
            free.discard(best)
        out.append(sorted(part))
    return out


def _agreement(bits: np.ndarray, part: list[int]) -> tuple[float, np.ndarray]:
    """Chance that two sampled fingerprints agree in a part, and per single bit.

    Long parts never collide within a sample, so the chance is the product over
    runs of up to eight bits, each measured exactly.
    """
    chance = 1.0
    for i in range(0, len(part), 8):
        values = bits[:, part[i:i + 8]].astype(np.int64) @ (1 << np.arange(len(part[i:i + 8])))
        share = np.bincount(values) / len(values)
        chance *= float((share ** 2).sum())
    ones = bits[:, part].mean(axis=0)
    return chance, ones ** 2 + (1 - ones) ** 2


def allocate(sample: np.ndarray, rows: int, max_distance: int) -> list[tuple[list[int], int]]:
    """The cheapest (bit positions, threshold) parts for `rows` fingerprints."""
    rows = max(rows, 1)  # without rows every plan would seem free, however many keys it writes
    if len(sample) == 0:
        sample = np.zeros(1, dtype=np.int64)
    bits = np.unpackbits(sample.astype(">i8").view(np.uint8)).reshape(-1, BITS).astype(np.float64)
    plans = []
    for count in range(1, max_distance + 2):
        parts = _correlated_parts(bits, count)
        costs = []
        for part in parts:
            chance, single = _agreement(bits, part)
            cost = {-1: 0.0}
            for t in range(max_distance + 1):
                # A key hides t positions; the rest must agree.
                hidden = comb(len(part), t) * float(np.mean(1 / single)) ** t
                cost[t] = (rows * comb(len(part), t) * KEY_COST
                           + rows * rows / 2 * min(1.0, chance * hidden) * PAIR_COST)
            costs.append(cost)
        best = {0: (0.0, [])}  # sum of (threshold + 1) so far -> (cost, thresholds)
        for cost in costs:
            longer: dict[int, tuple[float, list[int]]] = {}
            for spent, (total, chosen) in best.items():
                for t, c in cost.items():
                    now = spent + t + 1
                    if now <= max_distance + 1 and (now not in longer or total + c < longer[now][0]):
                        longer[now] = (total + c, [*chosen, t])
            best = longer
        total, chosen = best[max_distance + 1]
        plans.append((total, [(p, t) for p, t in zip(parts, chosen) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _bucket_masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """One bit mask per kind of bucket: a part's positions without t hidden ones."""
    masks = []
    for part, t in plan:
        for hidden in combinations(part, t):
            mask = sum(1 << (BITS - 1 - p) for p in part if p not in hidden)
            masks.append(mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask)
    return masks


def _links_in_buckets(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray,
                      max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints of each bucket; rows sorted by bucket.

    prints are unsigned, as bits of negative numbers would be miscounted.

    A bucket of b fingerprints gives fewer than 8 * b links: small buckets are
    compared in full, large ones are walked from neighbour to neighbour, where
    each fingerprint leaves the search once it is reached.
    """
    small = 8
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    left, right = [], []
    in_small = np.repeat(sizes <= small, sizes)
    for lag in range(1, small):
        near = (in_small[lag:] & (keys[lag:] == keys[:-lag])
                & (np.bitwise_count(prints[lag:] ^ prints[:-lag]) <= max_distance))
        left.append(ids[lag:][near])
        right.append(ids[:-lag][near])
    for start, size in zip(starts[sizes > small], sizes[sizes > small]):
        todo, names = prints[start:start + size], ids[start:start + size]
        while len(todo) > 1:
            reached, todo, names = [(todo[0], names[0])], todo[1:], names[1:]
            while reached and len(todo):
                value, name = reached.pop()
                near = np.bitwise_count(todo ^ value) <= max_distance
                if near.any():
                    left.append(names[near])
                    right.append(np.full(int(near.sum()), name))
                    reached += zip(todo[near], names[near])
                    todo, names = todo[~near], names[~near]
    return np.concatenate(left), np.concatenate(right)


def near_links(prints: DataFrame, max_distance: int, sample_rows: int = 4096) -> DataFrame:
    """(node, other) links that connect all distinct fingerprints within max_distance.

    prints holds (fingerprint, node), one row per distinct fingerprint.
    """
    rows = prints.count()
    sample = [r[0] for r in bounded_sample(
        prints.select("fingerprint"), sample_rows, "fingerprint").collect()]
    plan = allocate(np.array(sample, dtype=np.int64), rows, max_distance)
    masks = _bucket_masks(plan)
    buckets = prints.select(
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks]))
        .alias("kind", "bits"), "fingerprint", "node")
    dealt = buckets.repartition("kind", "bits").sortWithinPartitions("kind", "bits")

    def run(batches):
        held = None
        for batch in batches:
            now = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            if held is not None:
                now = [np.concatenate(pair) for pair in zip(held, now)]
            kind, bits = now[0], now[1]
            # The last bucket may go on in the next batch.
            end = len(kind) - int(np.argmax((kind != kind[-1])[::-1] | (bits != bits[-1])[::-1])) \
                if (kind[0], bits[0]) != (kind[-1], bits[-1]) else 0
            held = [column[end:] for column in now]
            if end:
                yield found([column[:end] for column in now])
        if held is not None:
            yield found(held)

    def found(columns):
        kind, bits, values, ids = columns
        buckets_of = np.cumsum(np.r_[0, (kind[1:] != kind[:-1]) | (bits[1:] != bits[:-1])])
        left, right = _links_in_buckets(buckets_of, values.view(np.uint64), ids, max_distance)
        return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())],
                                          ["node", "other"])

    return dealt.mapInArrow(run, "node long, other long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3,
                          max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of docs (doc_id, text).

    component_id is the smallest doc_id reachable over links between
    fingerprints that differ in at most max_distance bits, the document itself
    included.  A null or wordless text has fingerprint zero and links like any
    other.  A row without doc_id keeps its fingerprint and gets no component;
    rows that repeat a doc_id each get a row.  An empty table gives an empty
    result.  Other columns of docs are not read.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    # Equal fingerprints meet here first, so copies cost one row in the search.
    distinct = stored(prints.where("doc_id is not null").groupBy("fingerprint")
                      .agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    roots = smallest_reachable(near_links(distinct, max_distance))
    groups = distinct.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
