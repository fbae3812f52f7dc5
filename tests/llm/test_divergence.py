"""Source divergence against a plain count of every term in whole numbers."""

import random
import re
from collections import Counter, defaultdict

from funnelscope.llm import divergence

DOCS = "doc_id long, text string, lang string, source string, n long, term string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least, best):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        sources = [s for l, s in counts if l == lang]

        def shares(count):
            below = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // below for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        gap = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(sum(gap(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(gap(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, best)):
                ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ordered)}
    return out


def test_divergence_equals_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TERMS_PER_TASK", 20)
    monkeypatch.setattr(divergence, "CELLS", 30)
    rng = random.Random(5)
    words = ["Fish", "fish", "don't", "x1y", "é", "日本 語", "STRASSE", "a-b", " ", "ÀB", "z" * 2000] + [
        chr(97 + i) * 3 for i in range(26)]
    rows = [(i, " ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randint(0, 30))),
             rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "s3", None]), 1, "x") for i in range(250)]
    rows += [(900, None, "en", "silent", 1, None), (901, "rare words only", "xx", "one", 1, None),
             (902, "", "xx", "two", 1, None), (903, "alone", "yy", "one", 1, None), rows[0]]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = [tuple(r) for r in divergence.source_divergence(docs, least_documents=5, best_terms=4).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, 5, 4)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_stay_exact_for_very_large_counts(spark):
    import numpy as np
    count, total, terms = 4 * 10**15 + 7, 9 * 10**15 + 11, 10**6
    wanted = 1 + 10**9 * (count + 2) // (total + 2 * terms)
    assert divergence._shares(np.array([count]), np.array([total]), terms)[0] == wanted
    row = spark.createDataFrame([(count, total, terms)], "c long, t long, v long")
    assert row.select(divergence.share("c", "t", "v")).first()[0] == wanted
