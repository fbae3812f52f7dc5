"""Exact top-k inner products with a bit-sliced index.

Vectors are quantised to whole numbers.  A block of vectors is stored as bit
slices: for each component and bit, one bitmap over the block's rows.  A query
weights the components, so its scores are a sum of shifted slices; whole
bitmaps are added at once with carry-save adders.  The best rows are then read
off the sum from its most significant slice down, and the rows that tie at the
boundary are resolved exactly by their ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
#: Rows in one block of the index, and queries that one task answers against it.
ROWS_PER_BLOCK = 8192
QUERIES_PER_TASK = 2048


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v): vectors with an id and finite components only, as floor(256 * component)."""
    v = F.col(vector_col)
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * SCALE))
    fine = (v.isNotNull() & F.col(id_col).isNotNull() & (F.size(v) > 0)
            & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return vectors.where(fine).select(F.col(id_col).cast("long").alias("id"), whole.alias("v"))


def sizes(vectors: DataFrame) -> tuple[int, int, float]:
    """(rows, longest vector, largest component by absolute value)."""
    largest = F.array_max(F.transform("v", lambda x: F.abs(x.cast("double"))))
    return tuple(x or 0 for x in vectors.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(largest)).first())


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes),
        np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


class BitSlices:
    """The bit-sliced index of one block: slices[component][bit] is a bitmap of rows."""

    def __init__(self, values: np.ndarray):
        self.rows, self.width = values.shape
        self.low = int(values.min(initial=0))
        lifted = (values - self.low).astype(np.uint64)
        self.bits = max(1, int(lifted.max(initial=0)).bit_length())
        padded = np.zeros((-(-self.rows // 64) * 64, self.width), dtype=np.uint64)
        padded[:self.rows] = lifted
        self.slices = np.stack([
            np.ascontiguousarray(np.packbits((padded.T >> np.uint64(b)).astype(np.uint8) & 1, axis=1))
            .view(np.uint64) for b in range(self.bits)], axis=1)
        ones = np.zeros(len(padded), dtype=np.uint8)
        ones[:self.rows] = 1
        self.all = np.packbits(ones).view(np.uint64)

    def weighted_sum(self, weights: np.ndarray) -> tuple[list[np.ndarray], int]:
        """(slices, offset): the rows' inner products are the slices' value plus offset."""
        ceiling = (1 << self.bits) - 1
        # x = low + lifted; a negative weight adds the complement instead.
        offset = self.low * sum(weights.tolist()) + ceiling * sum(weights[weights < 0].tolist())
        columns: dict[int, list[np.ndarray]] = {}
        size = np.abs(weights)
        for shift in range(int(size.max(initial=0)).bit_length()):
            hit = (size >> shift) & 1 == 1
            for negative in (False, True):
                at = np.flatnonzero(hit & ((weights < 0) == negative))
                if len(at):
                    for b in range(self.bits):
                        own = self.slices[at, b]
                        columns.setdefault(shift + b, []).append(~own if negative else own)
        out, place = [], 0
        while any(k >= place for k in columns):
            found = columns.pop(place, None)
            stack = np.concatenate(found) if found else np.zeros((1, len(self.all)), dtype=np.uint64)
            carries = []
            while len(stack) > 1:
                if len(stack) == 2:
                    carries.append(stack[:1] & stack[1:])
                    stack = stack[:1] ^ stack[1:]
                    break
                third = len(stack) // 3
                a, b, c = stack[:third], stack[third:2 * third], stack[2 * third:3 * third]
                half = a ^ b
                carries.append((a & b) | (half & c))
                stack = np.concatenate([half ^ c, stack[3 * third:]])
            if carries:
                columns.setdefault(place + 1, []).extend(carries)
            out.append(stack[0])
            place += 1
        return out, offset

    def _read(self, slices: list[np.ndarray], rows: np.ndarray, offset: int) -> np.ndarray:
        """The scores of some rows."""
        word, bit = rows // 64, rows % 64
        # Larger values than 64 bits are added up as Python's integers.
        fits = len(slices) < 63 and abs(offset) < 1 << 62
        picked = np.full(len(rows), offset, dtype=np.int64 if fits else object)
        for place, bitmap in enumerate(slices):
            # packbits puts the first row into the highest bit of each byte.
            byte = bitmap.view(np.uint8)[word * 8 + bit // 8]
            picked += ((byte >> (7 - bit % 8)) & 1).astype(picked.dtype) * (1 << place)
        return picked if fits else np.array(picked.tolist(), dtype=np.int64)

    def best(self, weights: np.ndarray, ids: np.ndarray, k: int, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of the k best rows, ties to smaller ids, without own_id."""
        slices, offset = self.weighted_sum(weights)
        sure, level = np.zeros_like(self.all), self.all.copy()
        for place in np.flatnonzero(ids == own_id):
            level.view(np.uint8)[place // 8] &= np.uint8(0xFF ^ (1 << (7 - place % 8)))
        for bitmap in reversed(slices):
            upper = sure | (level & bitmap)
            if int(np.bitwise_count(upper).sum()) > k:
                level = level & bitmap
            else:
                sure, level = upper, level & ~bitmap
        rows = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8)))
        certain, tied = rows(sure), rows(level)
        tied = tied[np.argsort(ids[tied], kind="stable")][:max(0, k - len(certain))]
        found = np.concatenate([certain, tied])
        return found, self._read(slices, found, offset)


def nearest(vectors: DataFrame, queries: DataFrame, k: int,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): each query's k best vectors by inner product.

    Both tables have id_col and vector_col; other columns are not read.  A
    query never finds its own id.  Ties go to the smaller id.  With fewer than
    k other vectors all are returned, with none the query has no row.  Vectors
    that are null or empty or that hold a null or non-finite component take no
    part.  A shorter vector counts as filled up with zeros.  Rows that repeat an
    id are candidates each, but one query.  A component beyond 10^16, or a result whose
    score does not fit a long, is an error.
    """
    index = usable(vectors, id_col, vector_col)
    asked = usable(queries, id_col, vector_col).dropDuplicates(["id"])
    rows, width, largest = sizes(index)
    n_queries, query_width, largest_asked = sizes(asked)
    if max(largest, largest_asked) >= 2.0 ** 62:
        raise OverflowError(f"a component of {max(largest, largest_asked) / SCALE:g} is too large for whole numbers")
    width = max(width, query_width, 1)
    blocks = 1 + rows // ROWS_PER_BLOCK
    groups = 1 + n_queries // QUERIES_PER_TASK
    # A grid of bounded tasks: each holds one block of rows and one group of queries.
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    row_grid = index.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")) \
        .withColumn("part", spread(groups))
    query_grid = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")) \
        .withColumn("block", spread(blocks))

    def run(_, own: pa.Table, wanted: pa.Table) -> pa.Table:
        ids = own.column("id").to_numpy()
        out = [(np.zeros(0, dtype=np.int64),) * 3]
        if len(ids) and wanted.num_rows:
            slices = BitSlices(_matrix(own.column("v"), width))
            for query, weights in zip(wanted.column("id").to_numpy(), _matrix(wanted.column("v"), width)):
                found, scores = slices.best(weights, ids, k, query)
                out.append((np.full(len(found), query), ids[found], scores))
        return pa.table({name: pa.array(np.concatenate(x), pa.int64())
                         for name, x in zip(("query_id", "id", "score"), zip(*out))})

    best = row_grid.groupBy("block", "part").cogroup(query_grid.groupBy("block", "part")).applyInArrow(
        run, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
