"""Document sampling rates that give a corpus its target mix of domains.

Documents belong to domains softly.  A naive Bayes classifier, fitted on a
labelled table, predicts how much of each document falls into each domain.
Projected gradient steps then find nonnegative rates, one per document, for
which the expected tokens per domain come closest to their targets in the
least-squares sense, and among these the ones that stay closest to drawing each
document once.

A gradient step lowers a document's rate by its shares in the domains that have
too many tokens.  So all steps together are one number per domain, and a rate is
what they leave of 1, but never less than 0.  The steps are scaled by how the
documents still drawn overlap, which ends the search after a few aggregates over
a narrow table.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.tables import bounded_sample, stored

#: Labelled rows used to fit the classifier, and words it knows, at most.
TRAINING_ROWS = 20_000
VOCABULARY = 2_000
#: Words of one text are alike, so its evidence counts as that of this many words at most.
EVIDENCE_WORDS = 25
SMOOTHING = 0.5
#: The weight of staying close to rate 1 falls to the last of these, so that the targets decide.
CLOSENESS = [1e-2, 1e-4, 1e-6, 1e-9]
MOST_STEPS, HALVINGS = 30, 12

#: Characters of scripts without spaces (Thai to Khmer, Japanese, Chinese) count as a token each.
_SPACELESS = ("[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
              "\U00020000-\U0003FFFF]")


def _words(text: Column) -> Column:
    """The words of a text between white space; none for a null text."""
    plain = text
    for mark in ("\n", "\t", "\r"):
        plain = F.replace(plain, F.lit(mark), F.lit(" "))
    return F.split(F.coalesce(F.lower(plain), F.lit("")), " ")


def word_weights(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """(word, w0, w1, ...): log-probability of frequent words in each domain."""
    known = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), "domain")
    chosen = stored(bounded_sample(known, TRAINING_ROWS, "doc_id", "domain"), "labelled-rows")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        F.broadcast(chosen), "doc_id")  # at most TRAINING_ROWS rows
    counts = rows.select("domain", F.explode(_words(F.col("text"))).alias("word")).where("word <> ''") \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"), *[
            F.count_if(F.col("domain") == d).alias(f"c{i}") for i, d in enumerate(domains)])
    frequent = stored(counts.where("n > 1").orderBy(F.desc("n"), "word").limit(VOCABULARY), "frequent-words")
    totals = frequent.agg(*[F.sum(f"c{i}") for i in range(len(domains))]).first()
    return frequent.select("word", *[
        F.log((F.col(f"c{i}") + SMOOTHING) / ((totals[i] or 0) + SMOOTHING * VOCABULARY)).alias(f"w{i}")
        for i in range(len(domains))])


def memberships(docs: DataFrame, weights: DataFrame, domains: list[str]) -> DataFrame:
    """(doc_id, tokens, p0, p1, ...): each document's tokens and share in each domain."""
    k = range(len(domains))
    # Counted before the words become rows, so that no row carries the whole text.
    counted = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), _words(F.col("text")).alias("words"),
        F.regexp_count("text", F.lit(_SPACELESS)).alias("single"))
    words = counted.select("doc_id", "single", F.posexplode("words").alias("place", "word"))
    known = words.join(F.broadcast(weights), "word", "left")  # at most VOCABULARY rows
    sums = known.groupBy("doc_id").agg(
        (F.count_if(F.col("word") != "") + F.coalesce(F.sum(F.when(F.col("place") == 0, F.col("single"))), F.lit(0)))
        .alias("tokens"), F.count("w0").alias("known"),
        *[F.sum(f"w{i}").alias(f"s{i}") for i in k])
    # Mean evidence per known word, for at most EVIDENCE_WORDS words.
    sure = F.least(F.col("known"), F.lit(EVIDENCE_WORDS)) / F.greatest(F.col("known"), F.lit(1))
    scores = [F.coalesce(F.col(f"s{i}") * sure, F.lit(0.0)) for i in k]
    top = F.greatest(*scores) if len(domains) > 1 else scores[0]
    odds = sums.select("doc_id", "tokens", *[F.exp(s - top).alias(f"e{i}") for i, s in enumerate(scores)])
    total = reduce(Column.__add__, [F.col(f"e{i}") for i in k])
    return odds.select("doc_id", "tokens", *[(F.col(f"e{i}") / total).alias(f"p{i}") for i in k])


def fit_rates(members: DataFrame, shares: list[float]) -> DataFrame:
    """Add `rate` and `miss` to members (tokens, p0, p1, ...).

    The targets share out as many tokens as the documents have.  miss is the
    largest distance of a domain from its target, as a share of all tokens.
    """
    k = range(len(shares))
    total = float(members.agg(F.sum("tokens")).first()[0] or 0)
    target = np.array(shares, dtype=float) / sum(shares)
    members = members.withColumn("size", F.col("tokens") / F.lit(max(total, 1.0)))

    def rate(steps: np.ndarray) -> str:
        # One array of numbers, so that Spark compiles the expression once for all steps.
        own = f"array({', '.join(f'{float(s)!r}D' for s in steps)})"
        return f"greatest(0D, 1 - ({' + '.join(f'p{i} * get({own}, {i})' for i in k)}))"

    def sums(rows: DataFrame, *expressions: str) -> np.ndarray:
        return np.array([x or 0.0 for x in rows.selectExpr(*[f"sum({e})" for e in expressions]).first()])

    def at(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each domain's share at these steps, and how the documents drawn overlap in every two domains."""
        rows = members.selectExpr("*", f"size * {rate(steps)} as drawn").where("drawn > 0")
        pairs = [(i, j) for i in k for j in range(i + 1)]
        found = sums(rows, *[f"drawn * p{i}" for i in k], *[f"size * p{i} * p{j}" for i, j in pairs])
        overlap = np.zeros((len(shares), len(shares)))
        for (i, j), value in zip(pairs, found[len(shares):]):
            overlap[i, j] = overlap[j, i] = value
        return found[:len(shares)], overlap

    steps = np.zeros(len(shares))
    reached, overlap = at(steps)
    for closeness in CLOSENESS if total else ():
        for _ in range(MOST_STEPS):
            excess = reached - target - closeness * steps
            if np.abs(excess).max() < closeness / 10:
                break
            move = np.linalg.solve(overlap + closeness * np.eye(len(shares)), excess)
            ahead = at(steps + move)
            if np.linalg.norm(ahead[0] - target - closeness * (steps + move)) > np.linalg.norm(excess) / 2:
                # Take the length that lowers the squared distance most; all are tried in one pass.
                tried = [steps + move / 2 ** i for i in range(HALVINGS)]
                costs = sums(members, *[f"size * pow({rate(t)}, 2) / 2" for t in tried]) + [
                    t @ target + closeness * (t @ t) / 2 for t in tried]
                move = tried[int(np.argmin(costs))] - steps
                ahead = at(steps + move)
            steps, (reached, overlap) = steps + move, ahead
    miss = float(np.abs(reached - target).max()) if total else 0.0
    return members.drop("size").withColumn("rate", F.expr(rate(steps))).withColumn("miss", F.lit(miss))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """(doc_id, tokens, share_<domain>..., rate, miss) for every document.

    docs needs doc_id and text, labelled doc_id and domain; other columns are
    not read.  targets gives each domain's weight in the mix.  rate is how often the
    document should be drawn on average; 1 is once.  A null, empty or unknown
    text belongs to all domains alike.  Rows that repeat a doc_id count as one
    document; rows without doc_id take no part.  When no rates reach the
    targets, for example because a domain has no documents, the result is the
    closest mix.  miss, the same on all rows, is the share of all tokens by which
    the domain furthest from its target misses it.  An empty table gives an empty result.
    """
    domains = sorted(targets)
    members = stored(memberships(docs, word_weights(docs, labelled, domains), domains), "memberships")
    return fit_rates(members, [targets[d] for d in domains]).select(
        "doc_id", "tokens", *[F.col(f"p{i}").alias(f"share_{d}") for i, d in enumerate(domains)], "rate", "miss")
