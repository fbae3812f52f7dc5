"""How the sources of a language differ in the words they use.

Texts are split by a translate table: one pass over the bytes lowers A-Z and
turns every separator into a space, and `bytes.split` gives the terms.  Each
document is counted on its own, so a term's documents and occurrences come from
the same count, and only these sparse counts are aggregated.

A source's profile gives each frequent term of its language a smoothed share p of
the source's terms, in billionths.  Two profiles diverge at a term by
(p - q)^2 / (p + q), rounded down.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.llm.tables import stored

#: A term belongs to a language's vocabulary from so many documents on.
LEAST_DOCUMENTS = 10
BEST_TERMS = 10
PARTS_PER_ONE = 1_000_000_000
#: Terms that one task compares, and cells of its table of shares that it holds at once.
TERMS_PER_TASK, CELLS = 50_000, 1 << 20

#: Letters keep their place in lower case, all other ASCII characters become a space.
TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences, and documents that hold the term."""

    def run(batches):
        for batch in batches:
            total = defaultdict(lambda: [0, 0])
            for lang, source, text in zip(*(batch.column(i) for i in range(3))):
                lang, source = lang.as_py(), source.as_py()
                words = text.as_buffer().to_pybytes().translate(TABLE).split()
                for term, n in Counter(words).items():
                    entry = total[lang, source, term]
                    entry[0] += n
                    entry[1] += 1
            keys, counts = list(zip(*total)) or [()] * 3, list(zip(*total.values())) or [()] * 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.string()),
                 pa.array(keys[2], pa.binary()), *(pa.array(c, pa.int64()) for c in counts)],
                ["lang", "source", "term", "n", "documents"])

    # Terms travel as bytes, so that a text which is not valid UTF-8 is counted as it is.
    parts = docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term binary, n long, documents long")
    return parts.groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(count, total, terms) -> Column:
    """The smoothed share of a term with `count` of `total` occurrences, among so many terms."""
    return F.expr("1 + " + f"({PARTS_PER_ONE} * (cast({count} as decimal(20,0)) + 2)) "
                  f"div (cast({total} as decimal(20,0)) + 2 * cast({terms} as decimal(20,0)))").cast("long")


def _shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """`share` for whole tables of counts; long division keeps every step within 64 bits."""
    below, rest, out = totals + 2 * terms, counts + 2, 0
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // below, rest % below
    return out + 1


def pair_divergence(vocabulary: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): divergence of every two sources of a language over all its terms.

    vocabulary has (lang, term, uses) with uses an array of (source, n); groups
    has (lang, source, total, terms) for every source.  A task takes some terms
    of a language and all its sources, and its sums are added up.
    """
    parts = 1 + vocabulary.count() // TERMS_PER_TASK
    terms = vocabulary.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int"))
    sources = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    columns = ["lang", "source", "item", "value"]

    def run(key, left: pa.Table, right: pa.Table) -> pa.Table:
        names = sorted(right.column("source").to_pylist())
        place = {name: i for i, name in enumerate(names)}
        order = [place[s] for s in right.column("source").to_pylist()]
        totals = np.zeros(len(names), dtype=np.int64)
        totals[order] = right.column("total").to_numpy()
        kept = right.column("terms")[0].as_py() if len(names) else 0
        uses = left.column("uses").to_pylist()
        sums = np.zeros((len(names), len(names)), dtype=np.int64)
        step = max(1, CELLS // max(1, len(names)))
        for at in range(0, len(uses), step):
            some = uses[at:at + step]
            counts = np.zeros((len(names), len(some)), dtype=np.int64)
            for i, row in enumerate(some):
                for use in row:
                    counts[place[use["source"]], i] = use["n"]
            p = _shares(counts, totals[:, None], kept)
            for i in range(len(names)):
                sums[i] += ((p - p[i]) ** 2 // (p + p[i])).sum(axis=1)
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        pick = pa.array(names, pa.string())
        return pa.table([pa.array([key[0].as_py()] * len(one), pa.string()), pick.take(pa.array(one)),
                         pick.take(pa.array(other)), pa.array(sums[one, other], pa.int64())], columns)

    found = terms.groupBy("lang", "part").cogroup(sources.groupBy("lang", "part")).applyInArrow(
        run, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                      best_terms: int = BEST_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part 'pair' compares a source with each other source of its language, over
    all terms that at least `least_documents` documents of the language hold.
    Part 'term' lists up to `best_terms` terms that the source uses more than its
    language does.  Ranks start at 1 for the highest value, ties by the item's
    bytes.

    docs needs lang, source and text; other columns are not read.  Null values
    count as empty text, and sources without any term are compared too.  Repeated
    rows are documents of their own.  An empty table gives an empty result.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    docs = docs.select(blank("lang"), blank("source"), blank("text"))
    # Each term with its sources: as many as the language has, not as many as there are documents.
    vocabulary = stored(term_counts(docs).groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"),
        F.collect_list(F.struct("source", "n")).alias("uses"))
        .where(F.col("documents") >= least_documents).drop("documents"), "language-terms")
    use = vocabulary.select("lang", "term", F.col("n").alias("all_n"), F.inline("uses"))
    langs = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    totals = use.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(docs.select("lang", "source").distinct().join(langs, "lang", "left")
                    .join(totals, ["lang", "source"], "left").fillna(0), "source-totals")

    pairs = pair_divergence(vocabulary, groups).withColumn("part", F.lit("pair"))
    terms = use.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "terms")) \
        .withColumn("q", share("all_n", "lang_total", "terms")).where("p > q").select(
        "lang", "source", F.col("term").cast("string").alias("item"),
        F.expr("(p - q) * (p - q) div (p + q)").alias("value"), F.lit("term").alias("part"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", rank).select(columns).union(
        terms.withColumn("rank", rank).where(F.col("rank") <= best_terms).select(columns))
