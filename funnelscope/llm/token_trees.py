"""Token counts that follow edits without encoding whole documents again.

A document is cut into segments of a few hundred characters, and a segment tree
holds the tokens of each segment and of each group of segments.  Cuts fall only
where a non-space character meets a space or a line end.  Byte-pair encoding
first splits text into pre-tokens, and a pre-token always ends there, so the
segments' counts add up to the document's.  An edit encodes the segments it
touches once more, together with a neighbour where the edit undid a cut, and
updates the sums above them.
"""

from __future__ import annotations

import base64
import re
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_CHARS = 512
#: A segment that edits made longer than so many is cut again.
MOST_SEGMENTS = 4
#: How byte-level encoders of this family split text into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=\S)(?=[ \n])")

TREE = "struct<chars:array<int>,sums:array<int>>"
EDITS = "array<struct<start:int,end:int,text:string>>"


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file: lines of a base64 token and its rank."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


def _cut_holds(left: str, right: str) -> bool:
    return not left[-1].isspace() and right[0] in " \n"


class _Part(NamedTuple):
    """The text of segments first to last; new when an edit changed it."""

    first: int
    last: int
    text: str
    new: bool


@dataclass
class TokenTree:
    """Characters per segment, and token sums: sums[1] is the total, sums[n + i] segment i."""

    chars: list[int]
    sums: list[int]

    @staticmethod
    def build(text: str, encoder: tiktoken.Encoding) -> "TokenTree":
        return TokenTree._of(TokenTree._leaves(text, encoder))

    @staticmethod
    def _leaves(text: str, encoder: tiktoken.Encoding) -> list[tuple[int, int]]:
        """(characters, tokens) of the segments of a text."""
        out, start = [], 0
        while len(text) - start > SEGMENT_CHARS:
            cut = _CUT.search(text, start + SEGMENT_CHARS)
            if not cut:
                break
            out.append((cut.start() - start, len(encoder.encode_ordinary(text[start:cut.start()]))))
            start = cut.start()
        return [*out, (len(text) - start, len(encoder.encode_ordinary(text[start:])))]

    @staticmethod
    def _of(leaves: list[tuple[int, int]]) -> "TokenTree":
        n = len(leaves)
        sums = [0] * n + [tokens for _, tokens in leaves]
        for i in range(n - 1, 0, -1):
            sums[i] = sums[2 * i] + sums[2 * i + 1]
        return TokenTree([chars for chars, _ in leaves], sums)

    @property
    def tokens(self) -> int:
        return self.sums[1] if len(self.sums) > 1 else 0

    def _set(self, first: int, last: int, chars: int, tokens: int) -> None:
        """Give the first of some segments all their content, and update the sums above."""
        for segment in range(first, last + 1):
            self.chars[segment] = chars if segment == first else 0
            i = len(self.chars) + segment
            change = (tokens if segment == first else 0) - self.sums[i]
            while i and change:
                self.sums[i] += change
                i //= 2

    def edited(self, text: str, edits: list[tuple[int, int, str]],
               encoder: tiktoken.Encoding) -> tuple[str, int]:
        """Apply edits (start, end, replacement) to the tree; returns (new text, characters encoded).

        Edits refer to the old text, are in order and do not overlap.
        """
        parts = self._parts(text, edits)
        kept: list[_Part] = []
        for part in parts:
            if not part.text:
                self._set(part.first, part.last, 0, 0)
            elif kept and (part.new or kept[-1].new) and not _cut_holds(kept[-1].text, part.text):
                kept[-1] = _Part(kept[-1].first, part.last, kept[-1].text + part.text, True)
            else:
                kept.append(part)
        encoded = sum(len(part.text) for part in kept if part.new)
        if any(part.new and len(part.text) > MOST_SEGMENTS * SEGMENT_CHARS for part in kept):
            # A segment has grown so much that later edits would encode a lot: cut it, and sum up anew.
            leaves, n = [], len(self.chars)
            for part in kept:
                leaves += self._leaves(part.text, encoder) if part.new else [
                    (self.chars[part.first], self.sums[n + part.first])]
            whole = self._of(leaves)
            self.chars, self.sums = whole.chars, whole.sums
            return "".join(part.text for part in kept), encoded
        for part in kept:
            if part.new:
                self._set(part.first, part.last, len(part.text), len(encoder.encode_ordinary(part.text)))
        return "".join(part.text for part in kept), encoded

    def _parts(self, text: str, edits: list[tuple[int, int, str]]) -> list[_Part]:
        """The segments, with those that an edit touches joined into one new part."""
        parts, at, todo = [], 0, edits[::-1]
        segment, n = 0, len(self.chars)
        while segment < n:
            first, start, end = segment, at, at + self.chars[segment]
            pieces, new = [], False
            while todo and (todo[-1][0] < end or segment == n - 1):
                edit_start, edit_end, replacement = todo.pop()
                pieces += [text[at:edit_start], replacement]
                at, new = edit_end, True
                while end < edit_end:
                    segment += 1
                    end += self.chars[segment]
            parts.append(_Part(first, segment, "".join(pieces) + text[at:end] if new else text[start:end], new))
            segment, at = segment + 1, end
        return parts


def apply_edits(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, tokens_before, tokens, encoded_chars, text, tree) after each row's edits.

    docs needs doc_id, text, tree (as TREE; null where none is stored yet, which
    counts the text once) and edits (as EDITS, in code points of text, in any
    order).  encoded_chars is what the edits made the encoder read again.  A null
    text is empty; null edits change nothing; an edit that starts inside an
    earlier one or beyond the text is ignored.  Rows that repeat are each
    counted; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary, a few MB

    def run(batches):
        encoder = encoding(shared.value)
        for batch in batches:
            rows = []
            for text, tree, edits in zip(batch.column(1), batch.column(2), batch.column(3)):
                text, tree = text.as_py() or "", tree.as_py()
                tree = TokenTree(tree["chars"], tree["sums"]) if tree else TokenTree.build(text, encoder)
                before, todo, at = tree.tokens, [], 0
                for e in sorted(edits.as_py() or (), key=lambda e: (e["start"], e["end"])):
                    if at <= e["start"] <= e["end"] <= len(text):
                        todo.append((e["start"], e["end"], e["text"] or ""))
                        at = e["end"]
                encoded = 0
                if todo:
                    text, encoded = tree.edited(text, todo, encoder)
                rows.append((before, tree.tokens, encoded, text, {"chars": tree.chars, "sums": tree.sums}))
            columns = list(zip(*rows)) or [()] * 5
            ints = pa.list_(pa.int32())
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.struct([("chars", ints), ("sums", ints)])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                ["doc_id", "tokens_before", "tokens", "encoded_chars", "text", "tree"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.col("tree").cast(TREE), F.col("edits").cast(EDITS)).mapInArrow(
        run, f"doc_id long, tokens_before long, tokens long, encoded_chars long, text string, tree {TREE}")
