"""Inverted lists of one shard of documents, in blocks with their own bounds.

A shard's documents are numbered by ascending doc_id.  The list of a term holds
the documents with it and how often each has it, cut into blocks.  A block is
packed with as few bytes per number as its largest one needs, and carries the
most occurrences and the fewest words of its documents, from which a bound on
any score in it follows without unpacking.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from funnelscope.llm.words import text_slices, word_hashes

BLOCK = 128
#: A row per block, and one per shard (term is null) that holds its documents.
SCHEMA = ("shard long, term long, first int, last int, documents int, words long, most_uses int, "
          "fewest_words long, gap_bytes int, data binary")
KINDS = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(),
         pa.int32(), pa.binary()]
NAMES = [part.split()[0] for part in SCHEMA.split(", ")]


def document_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, uses) of every different term of every text; terms are 64-bit hashes."""
    rows, terms, uses = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part, data, offsets in text_slices(texts):
        words, at = word_hashes(data, offsets)
        order = np.lexsort((words, at))
        words, at = words[order], at[order]
        first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (at[1:] != at[:-1])][:len(words)])
        rows.append(at[first] + part.start)
        terms.append(words[first])
        uses.append(np.diff(np.r_[first, len(words)]))
    return np.concatenate(rows), np.concatenate(terms), np.concatenate(uses)


def _byte_widths(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    most = np.maximum.reduceat(values, starts)
    return 1 + (most > 0xFF) + (most > 0xFFFF) + (most > 0xFFFFFF)


def pack_shard(shard: int, doc_ids: np.ndarray, rows: np.ndarray, terms: np.ndarray,
               uses: np.ndarray) -> pa.RecordBatch:
    """The rows of SCHEMA for documents and the terms found in them."""
    rank = np.argsort(doc_ids, kind="stable")
    place = np.empty(len(rank), np.int64)
    place[rank] = np.arange(len(rank))
    docs = place[rows]
    words = np.bincount(docs, uses, len(doc_ids)).astype(np.int64)
    order = np.lexsort((docs, terms))
    docs, terms, uses = docs[order], terms[order], uses[order]
    n = len(docs)
    heads = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][:n])
    position = np.arange(n) - np.repeat(heads, np.diff(np.r_[heads, n]))
    starts = np.flatnonzero(position % BLOCK == 0)
    sizes = np.diff(np.r_[starts, n])
    columns = [np.zeros(0, np.int64)] * 7
    data, ends = np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if n:
        gaps = np.diff(docs, prepend=0)
        gaps[starts] = 0  # a block's first document is a column of its own
        gap_bytes, use_bytes = _byte_widths(gaps, starts), _byte_widths(uses, starts)
        # Every number in four bytes, of which only those that its block needs are taken.
        numbers = np.stack([gaps, uses], axis=1).astype("<u4").view(np.uint8).reshape(n, 8)
        byte = np.arange(4)
        wanted = np.concatenate([byte < gap_bytes[:, None], byte < use_bytes[:, None]], axis=1)
        data = numbers[np.repeat(wanted, sizes, axis=0)]
        ends = np.r_[0, np.cumsum(sizes * (gap_bytes + use_bytes))]
        columns = [terms[starts].view(np.int64), docs[starts], docs[starts + sizes - 1], sizes,
                   np.add.reduceat(uses, starts), np.maximum.reduceat(uses, starts),
                   np.minimum.reduceat(words[docs], starts), gap_bytes]
    blocks = [np.full(len(starts), shard), *columns]
    own = np.stack([doc_ids[rank], words]).astype("<i8").tobytes()
    arrays = [pa.array(c, pa.int64()).cast(k) for c, k in zip(blocks, KINDS)] if n else [pa.array([], k) for k in KINDS[:-1]]
    packed = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
    listed = pa.RecordBatch.from_arrays([*arrays, packed.cast(pa.binary())], NAMES)
    whole = [shard, None, None, None, int((words > 0).sum()), int(words.sum()), None, None, None, own]
    return pa.concat_batches([listed, pa.RecordBatch.from_arrays(
        [pa.array([v], k) for v, k in zip(whole, KINDS)], NAMES)])


class PostingList:
    """One term's list in a shard.  Blocks are unpacked when first needed, and once."""

    def __init__(self, blocks: dict[str, np.ndarray], data: list[bytes], gain):
        self.first, self.last, self.gap_bytes, self.data = blocks["first"], blocks["last"], blocks["gap_bytes"], data
        self.ends = np.r_[0, np.cumsum(blocks["documents"])]
        self.gain = gain
        #: No document of the block gains more.
        self.bounds = gain(blocks["most_uses"], words=blocks["fewest_words"])
        self.bound = int(self.bounds.max())
        self.docs, self.gains = np.zeros(self.ends[-1], np.int64), np.zeros(self.ends[-1], np.int64)
        self.packed = np.ones(len(data), bool)

    def unpack(self, blocks: np.ndarray) -> None:
        for b in blocks[self.packed[blocks]].tolist():
            start, end, width = self.ends[b], self.ends[b + 1], self.gap_bytes[b]
            raw = np.frombuffer(self.data[b], np.uint8).reshape(end - start, -1).astype(np.int64)
            value = lambda part: part @ (1 << 8 * np.arange(part.shape[1]))
            self.docs[start:end] = self.first[b] + np.cumsum(value(raw[:, :width]))
            self.gains[start:end] = self.gain(value(raw[:, width:]), docs=self.docs[start:end])
            self.packed[b] = False

    def between(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, gains) from document low up to, without, high."""
        a, b = np.searchsorted(self.last, low), np.searchsorted(self.first, high)
        if a >= b:
            return self.docs[:0], self.gains[:0]
        self.unpack(np.arange(a, b))
        docs = self.docs[self.ends[a]:self.ends[b]]
        i, j = np.searchsorted(docs, (low, high))
        return docs[i:j], self.gains[self.ends[a]:self.ends[b]][i:j]

    def blocks_of(self, docs: np.ndarray) -> np.ndarray:
        """The block that may hold each document, or -1."""
        at = np.minimum(np.searchsorted(self.last, docs), len(self.last) - 1)
        return np.where((self.first[at] <= docs) & (docs <= self.last[at]), at, -1)

    def gains_of(self, docs: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Each document's gain, 0 without the term; blocks as from blocks_of, at least one not -1."""
        inside = blocks >= 0
        self.unpack(np.unique(blocks[inside]))
        out = np.zeros(len(docs), np.int64)
        low, high = self.ends[blocks[inside]], self.ends[blocks[inside] + 1]
        # All packed blocks still hold zeros, so search each block by itself.
        wanted = docs[inside]
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (self.docs[np.minimum(middle, len(self.docs) - 1)] < wanted)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        low = np.minimum(low, len(self.docs) - 1)
        out[inside] = np.where(self.docs[low] == wanted, self.gains[low], 0)
        return out
