"""Document quality by classifier evidence and shrunken site priors.

A sparse logistic regression over text format and tell-tale words gives each
document a probability of being junk or toxic.  Sites (here `source`) and paths
within them (here `lang`) get priors of their own from the evidence of all their
documents.  A site with few documents is shrunk toward the global rate and a
path toward its site; how strongly is estimated from how much sites differ
(empirical Bayes).  A document's verdict combines its evidence with the prior
of its path.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.tables import bounded_sample, stored
from funnelscope.llm.words import text_slices, word_hashes

#: Labelled documents used to fit the classifier, at most.
TRAINING_DOCUMENTS = 20_000
#: Words the classifier may look at, and in how many distinct texts they must occur.
VOCABULARY = 256
MIN_TEXTS = 8
#: Evidence beyond these odds no longer outweighs a site's prior further.
EVIDENCE_LIMIT = 12.0

_BYTE_KINDS = [set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), set(b"0123456789"), set(b"!?"),
               set(b"#$%&*+<=>@\\^_`{}~"), set(b"|[]/"), set(b" \t\r\n")]
_IS_KIND = np.array([[b in kind for b in range(256)] for kind in _BYTE_KINDS])
FORMAT_FEATURES = len(_BYTE_KINDS) + 4


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of values between consecutive offsets."""
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    return total[offsets[1:]] - total[offsets[:-1]]


def features(data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """One row per text: format shares, then which vocabulary words occur."""
    n = len(offsets) - 1
    out = np.zeros((n, FORMAT_FEATURES + len(vocabulary)), dtype=np.float32)
    size = np.maximum(1, np.diff(offsets))
    for k, kind in enumerate(_IS_KIND):
        out[:, k] = _sums(kind[data], offsets) / size
    words, rows = word_hashes(data, offsets)
    count = np.bincount(rows, minlength=n)
    again = np.flatnonzero((words[1:] == words[:-1]) & (rows[1:] == rows[:-1]))
    k = len(_BYTE_KINDS)
    out[:, k] = np.bincount(rows[again], minlength=n) / np.maximum(1, count)
    out[:, k + 1] = size / np.maximum(1, count) / 20
    out[:, k + 2] = np.log1p(count) / 10
    out[:, k + 3] = count == 0
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        hit = vocabulary[at] == words
        out[rows[hit], FORMAT_FEATURES + at[hit]] = 1
    return out


@dataclass
class Classifier:
    vocabulary: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale @ self.weights + self.bias,
                       -EVIDENCE_LIMIT, EVIDENCE_LIMIT)


def fit(vocabulary: np.ndarray, x: np.ndarray, bad: np.ndarray, penalty: float = 2e-4,
        steps: int = 800) -> Classifier:
    """Logistic regression with an L1 penalty, by accelerated proximal gradient."""
    if not len(bad) or bad.min() == bad.max():
        # Nothing to tell apart: every document gets the rate seen, or one half.
        rate = np.clip(bad.mean() if len(bad) else 0.5, 1e-3, 1 - 1e-3)
        width = FORMAT_FEATURES + len(vocabulary)
        return Classifier(vocabulary, np.zeros(width), np.ones(width), np.zeros(width),
                          float(np.log(rate / (1 - rate))))
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = ((x - centre) / scale).astype(np.float32)
    norm = z @ (v := np.ones(z.shape[1], dtype=np.float32) / z.shape[1] ** 0.5)
    for _ in range(20):  # largest eigenvalue, for the step length
        v = z.T @ norm
        v /= np.linalg.norm(v)
        norm = z @ v
    step = 4.0 / (float(norm @ norm) / len(z) * 1.1 + 1)
    w, bias, ahead, t = np.zeros(z.shape[1]), 0.0, np.zeros(z.shape[1]), 1.0
    ahead_bias = 0.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(z @ ahead.astype(np.float32) + ahead_bias))) - bad
        new = ahead - step * (z.T @ error.astype(np.float32)) / len(z)
        new = np.sign(new) * np.maximum(0, np.abs(new) - step * penalty)
        new_bias = ahead_bias - step * error.mean()
        t, last = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, ahead_bias = new + (last - 1) / t * (new - w), new_bias + (last - 1) / t * (new_bias - bias)
        w, bias = new, new_bias
    return Classifier(vocabulary, centre, scale, w, float(bias))


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit the classifier on a fixed-size sample of the labelled documents.

    Each distinct text counts once, so that copies do not lend their chance
    words weight.  A row of labels without quality and toxic teaches nothing.
    """
    bad = F.greatest(1 - F.col("quality"), F.col("toxic")).cast("double")
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), bad.alias("bad"))
              .where("doc_id is not null and bad is not null").dropDuplicates(["doc_id"]))
    chosen = stored(bounded_sample(chosen, TRAINING_DOCUMENTS, "doc_id"), "training-labels")
    sample = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .join(F.broadcast(chosen), "doc_id")  # at most TRAINING_DOCUMENTS rows
        .groupBy(F.xxhash64("text").alias("copy")).agg(F.first("text").alias("text"), F.max("bad").alias("bad")),
        "training-texts")

    def words(batches):
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column(0)):
                found, row = word_hashes(data, offsets)
                pairs = np.unique(np.stack([row.astype(np.uint64), found], axis=1), axis=0)
                bad = batch.column(1).to_numpy()[rows][pairs[:, 0].astype(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs[:, 1].view(np.int64)), pa.array(bad)], ["word", "bad"])

    total, bad_total = sample.agg(F.count(F.lit(1)), F.sum("bad")).first()
    rate = (bad_total or 0.0) / max(1, total)
    seen = sample.select("text", "bad").mapInArrow(words, "word long, bad double").groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bad").alias("b")).where(F.col("n") >= MIN_TEXTS)
    surprise = (F.col("b") - F.col("n") * rate) ** 2 / F.col("n")
    vocabulary = np.sort(np.array([r[0] for r in seen.orderBy(surprise.desc(), "word").limit(VOCABULARY)
                                  .select("word").collect()], dtype=np.int64).view(np.uint64))

    def measured(batches):
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column(0)):
                x = features(data, offsets, vocabulary)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.tobytes() for r in x], pa.binary()), batch.column(1)[rows]], ["x", "bad"])

    table = sample.select("text", "bad").mapInArrow(measured, "x binary, bad double").toArrow()
    x = np.frombuffer(b"".join(table.column("x").to_pylist()), dtype=np.float32)
    return fit(vocabulary, x.reshape(-1, FORMAT_FEATURES + len(vocabulary)), table.column("bad").to_numpy())


def _shrunk(groups: DataFrame, key: str) -> DataFrame:
    """Add column `key`: each group's share of bad documents, shrunk toward p0.

    groups has n, s (sum of probabilities) and p0 (the parent's rate).  The
    strength of the shrinkage is a number of documents, found by the method of
    moments: the less groups differ beyond chance, the larger it is.
    """
    n, s, p0 = (F.col(c) for c in ("n", "s", "p0"))
    spread = groups.agg(
        F.sum(n * (s / n - p0) ** 2).alias("between"), F.sum(p0 * (1 - p0)).alias("chance"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("weight"), F.sum(n * p0 * (1 - p0)).alias("inner"),
        F.sum(n).alias("total")).first()
    if not spread["total"] or not spread["inner"]:
        strength = 1.0
    else:
        variance = max(0.0, spread["between"] - spread["chance"]) / max(spread["weight"], 1.0)
        strength = float(np.clip(spread["inner"] / spread["total"] / max(variance, 1e-9) - 1, 1.0, 1e6))
    return groups.withColumn(key, (s + strength * p0) / (n + strength))


def score(docs: DataFrame, labels: DataFrame, site: str = "source", path: str = "lang",
          limit: float = 0.5) -> DataFrame:
    """(doc_id, site, path, evidence, prior, p_bad, keep) for every row of docs.

    docs needs doc_id, text and the two grouping columns, labels doc_id, quality
    and toxic (0/1); other columns are not read.  evidence is the classifier's
    probability that the document is junk or toxic, prior that of its path, and
    p_bad both combined; keep is false from `limit` on.  Null sites and paths
    form groups of their own.  A null or empty text is scored as a text without
    words.  Repeated rows are each scored.  Without usable labels every
    document has evidence 0.5 and is kept.
    """
    model = train(docs, labels)

    def run(batches):
        for batch in batches:
            odds = [model.log_odds(features(data, offsets, model.vocabulary))
                    for _, data, offsets in text_slices(batch.column(3))]
            odds = np.concatenate(odds) if odds else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(odds, pa.float64())], ["doc_id", "site", "path", "odds"])

    scored = stored(docs.select(
        F.col("doc_id").cast("long"), F.col(site).cast("string"), F.col(path).cast("string"),
        F.col("text").cast("string")).mapInArrow(
            run, "doc_id long, site string, path string, odds double"), "document-evidence")
    p = 1 / (1 + F.exp(-F.col("odds")))
    paths = stored(scored.groupBy("site", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(p).alias("s")),
                   "path-evidence")
    n, s = paths.agg(F.sum("n"), F.sum("s")).first()
    overall = float(np.clip((s or 0.0) / max(1, n or 0), 1e-4, 1 - 1e-4))
    sites = _shrunk(paths.groupBy("site").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
                    .withColumn("p0", F.lit(overall)), "site_rate")
    below = paths.alias("p").join(
        sites.select(F.col("site").alias("of"), F.col("site_rate").alias("p0")), F.col("site").eqNullSafe(F.col("of")))
    priors = stored(_shrunk(below.drop("of"), "prior").select(
        F.col("site").alias("of_site"), F.col("path").alias("of_path"), "prior"), "path-priors")
    logit = lambda c: F.log(c / (1 - c))
    total = F.col("odds") + logit(F.col("prior")) - float(np.log(overall / (1 - overall)))
    return scored.join(priors, F.col("site").eqNullSafe(F.col("of_site"))
                       & F.col("path").eqNullSafe(F.col("of_path"))).select(
        "doc_id", F.col("site").alias(site), F.col("path").alias(path), p.alias("evidence"), "prior",
        (1 / (1 + F.exp(-total))).alias("p_bad"), (total <= float(np.log(limit / (1 - limit)))).alias("keep"))
