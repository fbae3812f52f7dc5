"""Benchmark items that leaked into documents, by MinHash containment search.

An item leaks into a document that holds at least 80 % of the item's distinct
word shingles, however long the document is.  Items are partitioned by size; an
item with up to u shingles is represented by the k = (1 - 0.8) * u + 1 smallest
hashes of its shingles (a bottom-k MinHash sketch).  A document that lacks all
k cannot hold 80 % of the item, so probing documents for sketch hashes misses
nothing.  What the probe finds is verified on the words themselves.  An item too
short for a shingle is one shingle of its own length, and in scripts without
spaces every character is a word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.words import shingle_hashes, text_slices, word_hashes

#: Bytes of item text that one pass over the documents carries to each task.
ITEM_BYTES_PER_PASS = 16 << 20
#: Upper ends of the size partitions grow by this factor.
SIZE_STEP = 1.25
_PROBE_BITS = 22
#: Characters of scripts without spaces (Thai to Khmer, Japanese, Chinese), and their punctuation.
_SPACELESS = (r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
              r"\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]")
_WIDE_MARK = r"[\x{3000}-\x{303F}\x{30FB}\x{FF00}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
_NOT_WORD = re.compile(rb"[^0-9a-z\x80-\xff]+")


def spaced(texts: pa.Array) -> pa.Array:
    """The texts with spaces around characters of scripts that write none."""
    if not pc.any(pc.match_substring_regex(texts, f"{_SPACELESS}|{_WIDE_MARK}")).as_py():
        return texts
    texts = pc.replace_substring_regex(texts, _WIDE_MARK, " ")
    return pc.replace_substring_regex(texts, f"({_SPACELESS})", r" \1 ")


def _words(text: str | None) -> list[bytes]:
    return [w for w in _NOT_WORD.split((text or "").encode("utf-8", "replace").lower()) if w]


def _shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = _words(text)
    return set(zip(*(words[i:] for i in range(size))))


@dataclass
class Sketches:
    """Sketch hashes of a bounded set of items, and the items behind each hash."""

    items: list[tuple[int, set]]
    owners: dict[int, list[int]]
    keys: np.ndarray
    probe: np.ndarray

    @staticmethod
    def of(items: list[tuple[int, str]], size: int, threshold: float) -> "Sketches":
        kept, owners = [], defaultdict(list)
        for item_id, text in items:
            shingles = _shingles(text, size)
            if not shingles:
                continue
            _, data, offsets = next(text_slices(pa.array([text])))
            hashes = np.unique(shingle_hashes(*word_hashes(data, offsets), size)[0])
            upper = int(SIZE_STEP ** np.ceil(np.log(len(shingles)) / np.log(SIZE_STEP))) + 1
            for h in hashes[:int((1 - threshold) * upper + 1e-9) + 1].tolist():
                owners[h].append(len(kept))
            kept.append((item_id, shingles))
        keys = np.array(sorted(owners), dtype=np.uint64)
        probe = np.zeros(1 << _PROBE_BITS, dtype=bool)
        probe[keys >> np.uint64(64 - _PROBE_BITS)] = True
        return Sketches(kept, dict(owners), keys, probe)

    def candidates(self, hashes: np.ndarray, rows: np.ndarray) -> dict[int, set[int]]:
        """Per row, the items of which it holds a sketch hash."""
        maybe = np.flatnonzero(self.probe[hashes >> np.uint64(64 - _PROBE_BITS)])
        at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), max(0, len(self.keys) - 1))
        out = defaultdict(set)
        for i in maybe[self.keys[at] == hashes[maybe]] if len(self.keys) else ():
            out[int(rows[i])].update(self.owners[int(hashes[i])])
        return out


def _one_pass(docs: DataFrame, items: list[tuple[int, str]], size: int, threshold: float,
              least_words: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)  # at most about ITEM_BYTES_PER_PASS

    def run(batches):
        by_size = defaultdict(list)
        for item_id, text in shared.value:
            text = spaced(pa.array([text], pa.string()))[0].as_py()
            by_size[min(size, len(_words(text)))].append((item_id, text))
        by_size = {n: Sketches.of(own, n, threshold) for n, own in by_size.items() if n >= min(size, least_words)}
        for batch in batches:
            found, texts = [], spaced(batch.column(1))
            for rows, data, offsets in text_slices(texts):
                words = word_hashes(data, offsets)
                for n, sketches in by_size.items():
                    for row, near in sketches.candidates(*shingle_hashes(*words, n)).items():
                        at = rows.start + row
                        own = _shingles(texts[at].as_py(), n)
                        for i in near:
                            item_id, wanted = sketches.items[i]
                            held = len(wanted & own)
                            if held >= threshold * len(wanted) - 1e-9:
                                found.append((batch.column(0)[at].as_py(), item_id, held / len(wanted)))
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.float64())], ["doc_id", "item_id", "containment"])

    return docs.mapInArrow(run, "doc_id long, item_id long, containment double")


def leaked_items(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5,
                 threshold: float = 0.8, least_words: int = 1) -> DataFrame:
    """(doc_id, item_id, containment): items whose shingles a document holds.

    docs needs doc_id and text, benchmark item_id and text; other columns are
    not read.  Words ignore case (A-Z) and punctuation.  An item of fewer than
    shingle_words words is held by documents with all its words in a row, unless
    it has fewer than least_words, which may be up to shingle_words.  Null
    and empty texts match nothing.  Repeated
    rows are reported as often as they occur; a null id stays null.  A benchmark
    too large for one pass is taken in several, each over all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.where("text is not null").select(
        F.col("item_id").cast("long"), F.col("text").cast("string"))
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    passes = 1 + int(total) // ITEM_BYTES_PER_PASS
    found = None
    for i in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        leaks = _one_pass(docs, [tuple(r) for r in own.collect()], shingle_words, threshold, max(1, least_words))
        found = leaks if found is None else found.union(leaks)
    return found
