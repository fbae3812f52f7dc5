"""Licence statements in documents, by conditional compression.

Word pairs of the usual wordings lead to the blocks of a text that may restate
one, across line ends.  A block that restates a licence adds little information
to the licence's own wording.  So every block is compressed alone and with each
wording as raw dictionary, and the wordings are ranked by the bytes they save.
From the best one down, a wording wins if the words in which the block differs
from it confirm it.
"""

from __future__ import annotations

import difflib
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.license_texts import TEXTS, TITLES

#: Usual wordings of licence statements, by SPDX identifier.
STATEMENTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); "
                   "you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy "
            "of this software and associated documentation files"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright "
                "and related or neighboring rights to this work."),
    *TEXTS,
    *[(name, f"SPDX-License-Identifier: {name}") for name in TITLES],
    *[(name, f"Licensed under the terms of the {title}") for name, title in TITLES.items()],
]
#: The share of a statement's words that may differ.
DIFFERENT = 0.2
LEAST_REDUCTION = 0.2
LEVEL = 19
#: Words that tell one licence from another, besides versions.  They may not differ.
TELLING = set("""advertising affero apache attribution bsd cc cc0 commons creative general gnu isc lesser library mit
    mozilla nc nd noderivatives noderivs noncommercial sa sharealike""".split())

_WORD = re.compile(r"\bv(?:ersion)?\W{0,9}\d+(?:\.\d+)*|\b\d[\s-]clause\b|\w+(?:\.\w+)*", re.I)
_VERSION = re.compile(r"(?:v(?:ersion)?\W*(\d+(?:\.\d+)*)|(\d+\.\d+))")
_PLAIN = re.compile(r"\w+")
_MARKS = re.compile(r"[^\w\s]*")


@lru_cache(maxsize=1 << 16)
def _key(word: str) -> str:
    """The word as compared: "Version 2.0", "v2" and "2.0" are the same."""
    word = word.lower()
    if version := _VERSION.fullmatch(word):
        return "v" + (version[1] or version[2]).removesuffix(".0")
    return re.sub(r"\s", "-", word)


def _tells(key: str) -> bool:
    return key in TELLING or key.endswith("-clause") or key[0] == "v" and key[1:2].isdigit()


@dataclass(frozen=True, eq=False)
class _Wording:
    license: str
    words: list[str]
    keys: list[str]
    counts: Counter
    #: So many words may differ.
    most: int
    compressor: zstandard.ZstdCompressor
    #: A title counts where it is all that its line says.
    is_title: bool


@lru_cache(maxsize=1)
def _wordings() -> list[_Wording]:
    out = []
    for name, statement, is_title in [*((*s, False) for s in STATEMENTS), *((*t, True) for t in TITLES.items())]:
        words = _WORD.findall(statement)
        keys = [_key(w) for w in words]
        out.append(_Wording(name, words, keys, Counter(keys), int(DIFFERENT * len(words)), zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(
                statement.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)), is_title))
    return out


@lru_cache(maxsize=1)
def _cues() -> dict[tuple[str, str], list[tuple[_Wording, int]]]:
    """Word pairs that lead to a wording, with their places in it.

    A differing word breaks two pairs at most, so one of any 2 * most + 1 pairs is
    whole in every restatement.  Those with the longest words are the rarest.
    Versions are left out, so that the pairs show in plainly split text.
    """
    out = defaultdict(list)
    for wording in _wordings():
        keys, most = wording.keys, wording.most
        pairs = [(i, pair) for i, pair in enumerate(zip(keys, keys[1:]))
                 if all(k.isalnum() and not (k[0] == "v" and _tells(k)) for k in pair)]
        for at, pair in sorted(pairs, key=lambda x: -len("".join(x[1])))[:2 * most + 1]:
            out[pair].append((wording, at))
    return dict(out)


def _restated(wording: _Wording, words: list[str], keys: list[str]) -> tuple[int, int, list[str]] | None:
    """(first word, end, differences) of the wording within a window of words."""
    if sum((wording.counts - Counter(keys)).values()) > wording.most:
        return None
    blocks = difflib.SequenceMatcher(None, wording.keys, keys, autojunk=False).get_matching_blocks()[:-1]
    # Single words before and after the statement may match by chance.
    while len(blocks) > 1 and blocks[0].size < blocks[1].b - blocks[0].b - blocks[0].size:
        del blocks[0]
    while len(blocks) > 1 and blocks[-1].size < blocks[-1].b - blocks[-2].b - blocks[-2].size:
        del blocks[-1]
    start, end = blocks[0].b, blocks[-1].b + blocks[-1].size
    differ, a, b = [], 0, start
    for next_a, next_b, size in [*blocks, (len(wording.keys), end, 0)]:
        differ += ["-" + w for w in wording.words[a:next_a]] + ["+" + w for w in words[b:next_b]]
        a, b = next_a + size, next_b + size
    if len(differ) > wording.most or any(_tells(_key(w[1:])) for w in differ):
        return None
    return start, end, differ


def _windows(places: set[int], wording: _Wording) -> list[tuple[int, int]]:
    """Where to look for a wording that may start about these places; near ones share a window."""
    out, first, last = [], None, None
    for place in sorted(places):
        if first is None or place - first > wording.most:
            out += [] if first is None else [(first, last)]
            first = place
        last = place
    return [(max(0, a - wording.most), b + len(wording.keys) + wording.most) for a, b in [*out, (first, last)]]


def ranked(block: bytes) -> list[tuple[int, _Wording]]:
    """(bytes saved, wording) for every wording, the one that explains most of a block first."""
    alone = len(zstandard.ZstdCompressor(level=LEVEL).compress(block))
    return sorted(((alone - len(w.compressor.compress(block)), w) for w in _wordings()), key=lambda x: -x[0])


def scan(text: str | None) -> list[tuple[int, int, str, float, list[str]]]:
    """(first line, lines, licence, reduction, differences) of every statement in a text.

    Of overlapping ones the one whose wording saves most bytes is returned.
    """
    text, cues = text or "", _cues()
    plain = _PLAIN.findall(text.lower())
    if cues.keys().isdisjoint(zip(plain, plain[1:])):
        return []
    words = _WORD.findall(text)
    keys = list(map(_key, words))
    places = defaultdict(set)
    for i, pair in enumerate(zip(keys, keys[1:])):
        if pair in cues:
            for wording, at in cues[pair]:
                places[wording].add(i - at)
    # Windows that may restate a wording; those that overlap are one block.
    windows = sorted(((a, min(b, len(words)), wording) for wording, starts in places.items()
                      for a, b in _windows(starts, wording)), key=lambda x: x[:2])
    blocks: list[tuple[int, int, dict]] = []
    for a, b, wording in windows:
        start, end, inside = blocks.pop() if blocks and a < blocks[-1][1] else (a, b, defaultdict(list))
        inside[wording].append((a, b))
        blocks.append((start, max(end, b), inside))
    spans, found = [m.span() for m in _WORD.finditer(text)] if blocks else [], []
    for start, end, inside in blocks:
        restated = {w: hits for w, own in inside.items() if (hits := [
            (a + hit[0], a + hit[1], hit[2]) for a, b in own if (hit := _restated(w, words[a:b], keys[a:b]))])}
        taken = set()
        for _, wording in ranked(text[spans[start][0]:spans[end - 1][1]].encode("utf-8", "replace")) if restated else ():
            for first, last, differ in sorted(restated.get(wording, ()), key=lambda hit: len(hit[2])):
                if not taken.isdisjoint(range(first, last)):
                    continue
                a, b = spans[first][0], _MARKS.match(text, spans[last - 1][1]).end()
                if wording.is_title and _PLAIN.search(
                        text[text.rfind("\n", 0, a) + 1:a] + text[b:(text + "\n").index("\n", b)]):
                    continue
                data = text[a:b].encode("utf-8", "replace")
                reduction = 1 - len(wording.compressor.compress(data)) / len(
                    zstandard.ZstdCompressor(level=LEVEL).compress(data))
                # A few words alone hardly get shorter, but a title is confirmed by its line.
                if wording.is_title or reduction >= LEAST_REDUCTION:
                    taken.update(range(first, last))
                    found.append((first, (text.count("\n", 0, a), text.count("\n", a, b) + 1, wording.license,
                                          reduction, differ)))
    return [row for _, row in sorted(found)]


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, line, lines, license, reduction, differences): licence statements in docs.

    docs needs doc_id and text; other columns are not read.  line counts from 0.
    reduction is the share of its compressed size that the passage loses given
    the statement; differences lists missing (-) and added (+) words.  A
    document without a statement, null and empty texts included, has no row;
    one with several has one each.  Repeated rows are each scanned.
    """

    def run(batches):
        for batch in batches:
            rows = [(doc_id, *hit) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for hit in scan(text.as_py())]
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "line", "lines", "license", "reduction", "differences"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, line int, lines int, license string, reduction double, differences array<string>")
