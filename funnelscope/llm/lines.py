"""Reversible removal of lines that documents share.

A line's key is its text without white space at the ends and with A-Z in lower
case.  A key is shared once two documents hold it; the smallest doc_id keeps
its lines, every other document loses them.

`LineIndex` keeps what that takes while documents come and go: an exact
reference table with one row per document and key, and cuckoo filters, one per
shard of the key space, over the shared keys.  A line whose key the filter does
not hold stays without a look at the reference table.  Adding documents puts
newly shared keys into the filters; deleting documents takes keys out again
once fewer than two documents hold them, which restores the lines that were
dropped because of the deleted ones.

A change writes its own references only, as additions and removals beside the
first table.  They are merged into one table once they are half as many as its
rows, and the shards are cut anew once they should be twice as many, so the
total written stays in proportion to what changed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm import cuckoo
from funnelscope.llm.tables import stored

MIN_CHARS = 10
#: Mean shared keys in one filter, and references checked against it in one task.
KEYS_PER_SHARD = 500_000
REFERENCES_PER_TASK = 500_000
MOST_SHARDS = 4096


def _key(line: bytes) -> bytes | None:
    """The 128-bit key of a line, or None when the line is too short to count."""
    line = line.strip().lower()
    if len(line) < MIN_CHARS or len(line) < 4 * MIN_CHARS and len(line.decode()) < MIN_CHARS:
        return None
    return xxhash.xxh3_128_digest(line)


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split(b"\n")


def line_references(docs: DataFrame) -> DataFrame:
    """(key, doc_id): one row per document and distinct line key."""

    def run(batches):
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {k for line in _lines(text.as_py()) if (k := _key(line)) is not None}
                keys += own
                ids += [doc_id] * len(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], ["key", "doc_id"])

    return docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            run, "key binary, doc_id long")


def shared_keys(references: DataFrame) -> DataFrame:
    """(key, owner, holders) of the keys that at least two documents hold."""
    return references.groupBy("key").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"),
        F.count(F.lit(1)).alias("holders")).where("owner < last").drop("last")


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")


def _column_keys(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="V16")


FILTER_ROW = "shard int, layers array<binary>"


def _change_filters(filters: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
    """Apply changes (key, added) to the filters; each shard is one small task."""

    def run(_, old: pa.Table, new: pa.Table) -> pa.Table:
        layers = old.column("layers").to_pylist()[0] if old.num_rows else []
        keys, added = _column_keys(new.column("key")), np.array(new.column("added"), dtype=bool)
        layers = cuckoo.add(cuckoo.remove(layers, keys[~added]), keys[added])
        shard = (old if old.num_rows else new).column("shard")[0].as_py()
        return pa.table({"shard": pa.array([shard], pa.int32()),
                         "layers": pa.array([layers], pa.list_(pa.binary()))})

    return filters.groupBy("shard").cogroup(
        changes.select("key", "added", _shard(shards)).groupBy("shard")).applyInArrow(run, FILTER_ROW)


def _wanted_shards(shared: int) -> int:
    return min(MOST_SHARDS, 1 + shared // KEYS_PER_SHARD)


def _current(base: DataFrame, changes) -> DataFrame:
    """(key, doc_id) of the base with all changes applied."""
    if not changes:
        return base
    signed = base.distinct().withColumn("added", F.lit(1))
    for change in changes:
        signed = signed.union(change.select("key", "doc_id", "added"))
    return signed.groupBy("key", "doc_id").agg(F.sum("added").alias("n")).where("n > 0").drop("n")


@dataclass(frozen=True)
class LineIndex:
    """References of all indexed documents, and the filters over their shared keys.

    `base` holds (key, doc_id), and each table of `changes` also `added`: 1 for a
    reference that came after the base was written, and -1 for one that went.
    """

    base: DataFrame
    filters: DataFrame
    shards: int
    shared: int
    changes: tuple[DataFrame, ...] = ()

    @staticmethod
    def build(docs: DataFrame) -> "LineIndex":
        return LineIndex._over(stored(line_references(docs), "line-references"))

    @staticmethod
    def _over(references: DataFrame) -> "LineIndex":
        """A new index over stored references."""
        shared = stored(shared_keys(references), "shared-lines")
        count = shared.count()
        shards = _wanted_shards(count)
        none = references.sparkSession.createDataFrame([], FILTER_ROW)
        filters = _change_filters(none, shared.select("key", F.lit(True).alias("added")), shards)
        return LineIndex(references, stored(filters, "line-filters"), shards, count)

    @property
    def references(self) -> DataFrame:
        """(key, doc_id) of all documents that are indexed now."""
        return _current(self.base, self.changes)

    def _changed(self, change: DataFrame) -> "LineIndex":
        """The index after one more table of changes (key, doc_id, added)."""
        changes = (*self.changes, change)
        if 2 * sum(c.count() for c in changes) > self.base.count():
            return LineIndex._over(stored(_current(self.base, changes), "line-references"))
        touched = stored(change.select("key").distinct(), "touched-lines")
        base, *others = [t.join(touched, "key", "left_semi") for t in (self.base, *changes)]
        before = shared_keys(_current(base, others[:-1])).select("key")
        after = shared_keys(_current(base, others)).select("key")
        moved = stored(after.join(before, "key", "left_anti").withColumn("added", F.lit(True))
                       .union(before.join(after, "key", "left_anti").withColumn("added", F.lit(False))),
                       "changed-lines")
        shared = self.shared + moved.select(F.coalesce(F.sum(F.when(F.col("added"), 1).otherwise(-1)), F.lit(0))).first()[0]
        if _wanted_shards(shared) >= 2 * self.shards:
            return LineIndex._over(stored(_current(self.base, changes), "line-references"))
        filters = _change_filters(self.filters, moved, self.shards)
        return LineIndex(self.base, stored(filters, "line-filters"), self.shards, shared, changes)

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Index more documents; their ids must be new."""
        return self._changed(stored(line_references(docs).distinct().withColumn("added", F.lit(1)), "new-line-references"))

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Forget the documents of doc_ids (doc_id)."""
        gone = self.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
        return self._changed(stored(gone.select("key", "doc_id", F.lit(-1).alias("added")).distinct(), "gone-line-references"))

    def _maybe_shared(self) -> DataFrame:
        """References whose key the filters hold.

        A shard with a very common line has far more references than others, so
        its references are spread over as many tasks as their number asks for,
        each with a copy of the shard's filter.
        """
        references = self.references.select("key", "doc_id", _shard(self.shards))
        parts = references.groupBy("shard").agg(
            F.ceil(F.count(F.lit(1)) / REFERENCES_PER_TASK).cast("int").alias("parts"))
        parts = stored(parts, "line-shards")  # at most MOST_SHARDS rows
        dealt = references.join(F.broadcast(parts), "shard").select(
            "key", "doc_id", "shard", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"))
        copies = self.filters.join(F.broadcast(parts), "shard").select(
            "shard", "layers", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

        def run(_, rows: pa.Table, own: pa.Table) -> pa.Table:
            rows = rows.select(["key", "doc_id"])
            if not own.num_rows or not rows.num_rows:
                return rows.slice(0, 0)
            held = cuckoo.holds(own.column("layers").to_pylist()[0], _column_keys(rows.column("key")))
            return rows.filter(pa.array(held))

        return dealt.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInArrow(
            run, "key binary, doc_id long")

    def dropped(self) -> DataFrame:
        """(doc_id, keys): the line keys that each indexed document loses."""
        hits = stored(self._maybe_shared(), "maybe-shared-lines")
        # The filter keeps all holders of a shared key, so counting the hits is exact.
        # Stored, the counts no longer tie the join to one task per key: a very common line is split.
        return hits.join(stored(shared_keys(hits), "shared-lines"), "key").where("doc_id <> owner").groupBy("doc_id").agg(
            F.collect_set("key").alias("keys"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """(row, text, n_lines, n_dropped) for each row of docs, all indexed.

        row holds the columns of docs as they came; text lacks the lines that
        the document loses.
        """
        rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
        joined = rows.join(self.dropped(), "doc_id", "left").select(
            "row", F.col("row.text").cast("string").alias("text"), "keys")
        schema = joined.select("row", "text", F.lit(0).cast("long").alias("n_lines"),
                               F.lit(0).cast("long").alias("n_dropped")).schema

        def run(batches):
            for batch in batches:
                texts, sizes, losses = [], [], []
                for text, keys in zip(batch.column(1), batch.column(2).to_pylist()):
                    lines = _lines(text.as_py())
                    gone = frozenset(keys or ())
                    kept = [x for x in lines if _key(x) not in gone] if gone else lines
                    texts.append(b"\n".join(kept).decode())
                    sizes.append(len(lines))
                    losses.append(len(lines) - len(kept))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()),
                     pa.array(losses, pa.int64())], ["row", "text", "n_lines", "n_dropped"])

        return joined.mapInArrow(run, schema)


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """Drop from each document the lines that a document with a smaller id holds too.

    docs needs doc_id and text and may have any other columns.  Returns one row
    per row of docs: row (its columns as they came), text, n_lines before the
    drop and n_dropped.  A null or empty text is one empty line.  A row without
    doc_id keeps all its lines and takes none from others; rows that repeat a
    doc_id count as one document.  An empty table gives an empty result.
    """
    return LineIndex.build(docs).clean(docs)
