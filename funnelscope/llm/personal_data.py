"""Personal data in texts: fixed formats, and what boosted trees find beside them.

Four formats (e-mail and IP addresses, card and phone numbers) are found by
pattern and check digit; these spans always count.  Generators with a high
recall then propose further, overlapping spans: addresses with letters of any
language, digit runs inside longer rows of numbers, numbers written like phone
numbers.  Gradient-boosted trees score each proposal by its form and its
context.  They learn from a sample of the proposals, of each kind and label alike,
where those that cover a fixed-format span are the examples to find.  The lowest
score that is precise enough over all other proposals becomes the threshold.

Everything runs as DataFrame expressions and Spark ML inside the JVM.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.spans import SPAN, match_spans
from funnelscope.llm.tables import stored

KINDS = ["email", "ip", "card", "phone"]
#: About so many proposals fit the trees at most, and at most this share of each kind and label.
TRAINING_SPANS = 20_000
TRAINING_SHARE = 2 / 3
PRECISION = 0.95

# `\G|(?<!...)` starts a match only where a run begins or the last match ended, and possessive
# quantifiers never step back: the matches stay those of the plain patterns, in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_ADDRESS = rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"

WIDE_EMAIL = r"(?:\G|(?<![\p{L}\p{N}._%+-]))[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)*+"
DIGIT_RUN = r"(?<![0-9])[0-9]{13,19}+(?![0-9])"
WIDE_PHONE = r"(?<![0-9+(])[+(]?[0-9][\x20().0-9-]{5,40}[0-9](?![0-9])"
CUES = r"(?i)(?:mail|phone|tel|fon|call|card|visa|fax|contact|kontakt)"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a digit string is right."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(i % 2 == 0, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _is_card(text: Column) -> Column:
    digits = _digits(text)
    return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)


def fixed_format_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind that pattern and check find."""
    digit = text.rlike("[0-9]")
    none = F.array().cast("array<struct<start:int,end:int>>")
    found = {
        "email": (text.contains("@"), match_spans(text, EMAIL)),
        "ip": (digit, match_spans(text, IP, lambda m: m.rlike(_ADDRESS))),
        "card": (digit, match_spans(text, CARD, _is_card)),
        "phone": (text.contains("+"), match_spans(
            text, PHONE, lambda m: F.length(_digits(m)).between(9, 15))),
    }
    return {kind: F.when(maybe, F.transform(spans, lambda s: F.struct(s["start"], s["end"]))).otherwise(none)
            for kind, (maybe, spans) in found.items()}


def _proposals(text: Column) -> Column:
    """Overlapping spans that may be personal data, with their surroundings."""
    digit, none = text.rlike("[0-9]{3}"), F.array().cast(f"array<{SPAN}>")
    return F.concat(
        F.when(text.contains("@"), match_spans(text, WIDE_EMAIL)).otherwise(none),
        F.when(digit, match_spans(text, DIGIT_RUN)).otherwise(none),
        F.when(digit, match_spans(text, WIDE_PHONE)).otherwise(none))


FEATURES = ["has_at", "chars", "digits", "separators", "groups", "plus", "bracket", "dots", "check_digit",
            "foreign", "cue", "letter_before", "letter_after"]


def _with_features(spans: DataFrame) -> DataFrame:
    text, before, after = F.col("span.text"), F.col("span.before"), F.col("span.after")
    digits = _digits(text)
    measured = {
        "has_at": text.contains("@"), "chars": F.length(text), "digits": F.length(digits),
        "separators": F.length(F.regexp_replace(text, r"[^\x20().-]", "")),
        "groups": F.size(F.split(text, r"[^0-9]+")), "plus": text.startswith("+"),
        "bracket": text.contains("("), "dots": F.length(F.regexp_replace(text, r"[^.]", "")),
        "check_digit": _is_card(text), "foreign": text.rlike(r"[^\x00-\x7F]"), "cue": before.rlike(CUES),
        "letter_before": before.rlike(r"\p{L}$"), "letter_after": after.rlike(r"^\p{L}"),
    }
    return spans.select("*", *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(k) for k, c in measured.items()])


def _fit(proposals: DataFrame) -> tuple[GBTClassificationModel, float] | None:
    """The trees and the score from which on proposals are precise enough."""
    groups = {(r["label"], r["kind"]): r["count"] for r in proposals.groupBy("label", "kind").count().collect()}
    if len({label for label, _ in groups}) < 2:
        return None
    share = {group: min(TRAINING_SHARE, TRAINING_SPANS / len(groups) / n) for group, n in groups.items()}
    limit = F.lit(0)
    for (label, kind), part in share.items():
        limit = F.when((F.col("label") == label) & (F.col("kind") == kind), int(part * (1 << 30))).otherwise(limit)
    chosen = F.pmod(F.xxhash64("row", "span"), F.lit(1 << 30)) < limit
    # In one order, so that every run fits the same trees.
    sample = stored(proposals.where(chosen).repartition(1).sortWithinPartitions("row", "span"), "span-examples")
    if sample.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(labelCol="label", maxIter=10, maxDepth=4, seed=1).fit(sample)
    bins = _scored(model, proposals.where(~chosen)).groupBy(
        F.floor(F.col("score") * 100).alias("bin"), "label", "kind").count().orderBy(F.desc("bin")).collect()
    # Each proposal also stands for those of its kind and label that were taken for the sample.
    threshold, n, hits = None, 0.0, 0.0
    for at, rows in groupby(bins, lambda r: r["bin"]):  # at most 101 bins
        for row in rows:
            weight = row["count"] / (1 - share[row["label"], row["kind"]])
            n, hits = n + weight, hits + weight * row["label"]
        if hits >= PRECISION * n:
            threshold = at / 100
    return None if threshold is None else (model, threshold)


def _scored(model: GBTClassificationModel, proposals: DataFrame) -> DataFrame:
    return model.transform(proposals).withColumn("score", vector_to_array("probability")[1])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, email, ip, card, phone, spans) for every row of docs (doc_id, text).

    The four kinds hold the fixed-format spans as (start, end) in code points,
    end exclusive.  spans holds (kind, start, end) of these and of the spans the
    trees add, in the order of KINDS and then by place; spans may overlap.  A
    null or empty text has none.  Repeated rows and rows without doc_id are
    searched like any other; other columns are not read.  When the texts offer
    nothing to learn from, only fixed-format spans are returned.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        *[spans.alias(kind) for kind, spans in fixed_format_spans(F.col("text")).items()],
        _proposals(F.col("text")).alias("proposals")), "personal-data")
    fixed = F.concat(*KINDS)
    covers = F.exists("fixed", lambda s: (s["start"] >= F.col("span.start")) & (s["end"] <= F.col("span.end")))
    proposals = _with_features(
        found.where(F.size("proposals") > 0).select("row", fixed.alias("fixed"), F.explode("proposals").alias("span"))
        .select("row", "span", covers.cast("double").alias("label")))
    order = {kind: i for i, kind in enumerate(KINDS)}
    kind = F.when(F.col("has_at") > 0, order["email"]).when(
        F.col("span.text").rlike(_ADDRESS), order["ip"]).when(
        F.col("digits").between(13, 19) & (F.col("plus") == 0), order["card"]).otherwise(order["phone"])
    proposals = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(proposals.withColumn("kind", kind))
    as_spans = lambda kind: F.transform(kind, lambda s: F.struct(
        F.lit(order[kind]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    spans = F.concat(*[as_spans(kind) for kind in KINDS])
    fitted = _fit(proposals)
    if fitted is not None:
        model, threshold = fitted
        added = _scored(model, proposals).where(F.col("score") >= threshold).groupBy("row").agg(
            F.collect_set(F.struct("kind", F.col("span.start").alias("start"),
                                   F.col("span.end").alias("end"))).alias("added"))
        found = found.join(added, "row", "left")
        spans = F.concat(spans, F.coalesce("added", F.array().cast("array<struct<kind:int,start:int,end:int>>")))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return found.select("doc_id", *KINDS, F.transform(
        F.array_sort(F.array_distinct(spans)),
        lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        .alias("spans"))
