"""Quality scores and source mixing: held-out accuracy and exact targets on invented texts."""

import random

import numpy as np

import corpus_pipeline
from funnelscope.llm import mixing, quality

GOOD = [f"plain{i}" for i in range(200)]
LANGUAGES = {lang: [f"{lang}{i}" for i in range(80)] for lang in ("aa", "bb", "cc")}


def sentence(rng, words, n=40):
    return " ".join(rng.choice(words) for _ in range(n))


def test_quality_of_held_out_documents(spark):
    """Bad documents are made up: odd symbols, repeated words, or one rude word."""
    rng, rows, labels = random.Random(0), [], []
    for i in range(900):
        kind = i % 4
        text = sentence(rng, GOOD)
        if kind == 1:
            text = text.replace(" ", "### ")
        elif kind == 2 and i % 8 == 2:
            text = " ".join(["again"] * 40)
        elif kind == 3:
            text += " nastyword"
        bad = kind in (1, 3) or i % 8 == 2
        rows.append((i, text, None if i % 50 == 0 else f"site{i % 7}", "en", 1))
        if i < 600:
            labels.append((i, int(kind == 3 or not bad), int(kind == 3)))
    rows += [(5000, None, "site1", None, 1), (5001, "", None, None, 1), (None, "plain1 plain2", "rare", "en", 1)]
    labels += [(1, None, None), (None, 1, 0)]
    found = quality.score(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, p int"),
                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == len(rows)
    held_out = [r.keep == (r.doc_id % 4 == 0 or r.doc_id % 8 == 6) for r in found if 600 <= (r.doc_id or 0) < 900]
    assert np.mean(held_out) > 0.98


def test_quality_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "en")], "doc_id long, text string, source string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.keep for r in quality.score(docs, none).collect()] == [True]
    assert quality.score(docs.limit(0), none).count() == 0


def test_rates_reach_the_target_mix(spark):
    rng, rows = random.Random(1), []
    share = {"aa": 0.7, "bb": 0.2, "cc": 0.1}
    for i in range(600):
        lang = rng.choices(list(share), list(share.values()))[0]
        rows.append((i, sentence(rng, LANGUAGES[lang], rng.randint(5, 80)), lang))
    docs = spark.createDataFrame([*rows, (700, None, None), (701, "", None), (None, "aa1", "aa")],
                                 "doc_id long, text string, tokens string")
    labelled = spark.createDataFrame([(r[0], r[2]) for r in rows[:200]], "doc_id long, domain string")
    found = mixing.mix(docs, labelled, {"aa": 1, "bb": 1, "cc": 2}).collect()
    assert len(found) == 602 and min(r.rate for r in found) >= 0
    total = sum(r.tokens for r in found)
    for domain, target in (("aa", 0.25), ("bb", 0.25), ("cc", 0.5)):
        assert abs(sum(r.tokens * r.rate * r[f"share_{domain}"] for r in found) / total - target) < 1e-3
    true = {r[0]: r[2] for r in rows}
    hits = [max(LANGUAGES, key=lambda d: r[f"share_{d}"]) == true[r.doc_id] for r in found if 200 <= r.doc_id < 600]
    assert np.mean(hits) > 0.98


def test_a_missing_domain_gives_the_closest_mix(spark):
    docs = spark.createDataFrame([(i, "aa1 aa2 aa1") for i in range(5)], "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "aa") for i in range(5)], "doc_id long, domain string")
    found = mixing.mix(docs, labelled, {"aa": 1, "zz": 1}).collect()
    assert len(found) == 5 and all(np.isfinite(r.rate) and r.rate >= 0 for r in found)
    assert mixing.mix(docs.limit(0), labelled, {"aa": 1}).count() == 0


def test_documents_without_id_stay_in_the_mix(spark, tmp_path):
    spark.createDataFrame([(i, 1, 0) for i in range(4)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    rows = [(i, f"{lang}1 {lang}2", lang) for i, lang in enumerate(["en", "de", "fr", "es"])]
    docs = spark.createDataFrame([*rows, (None, "en1", "en"), (None, None, None)], "doc_id long, text string, lang string")
    found = corpus_pipeline.mix_languages(spark, docs, str(tmp_path)).collect()
    assert [(r.text, r.rate) for r in found if r.doc_id is None and r.text] == [("en1", 1.0)]
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == [0, 1, 2, 3] and len(found) == 6


def closest_shares(overlaps, target):
    """The point nearest to the target that nonnegative rates reach, by active sets."""
    rates, drawn = np.zeros(overlaps.shape[1]), []
    while True:
        slope = overlaps.T @ (target - overlaps @ rates)
        slope[drawn] = 0
        if slope.max() < 1e-12:
            return overlaps @ rates
        drawn.append(int(slope.argmax()))
        while True:
            new = np.zeros_like(rates)
            new[drawn] = np.linalg.lstsq(overlaps[:, drawn], target, rcond=None)[0]
            low = [i for i in drawn if new[i] <= 0]
            if not low:
                rates = new
                break
            rates += min(rates[i] / (rates[i] - new[i]) for i in low) * (new - rates)
            drawn = [i for i in drawn if rates[i] > 1e-12]


def test_rates_are_optimal_for_skewed_and_unreachable_targets(spark):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 400, 3000)
    kind = rng.choice(4, 3000, p=[0.7, 0.2, 0.08, 0.02])
    pure = np.eye(4)[kind] * 0.97 + 0.01 * rng.dirichlet(np.ones(4), 3000) + 0.02 / 4
    blurred = rng.dirichlet(np.ones(4) * 3, 3000)
    blurred[:, 3] *= 0.05  # no document holds much of the last domain
    blurred /= blurred.sum(axis=1, keepdims=True)
    for shares in (pure, blurred):
        members = spark.createDataFrame(
            [(i, int(n), *map(float, p)) for i, (n, p) in enumerate(zip(sizes, shares))],
            "doc_id long, tokens long, p0 double, p1 double, p2 double, p3 double")
        found = mixing.fit_rates(members, [10, 10, 10, 70]).orderBy("doc_id").collect()
        target = np.array([0.1, 0.1, 0.1, 0.7])
        reached = (np.array([r.rate for r in found]) * sizes) @ shares / sizes.sum()
        best = closest_shares(shares.T * (sizes / sizes.sum()), target)
        assert np.linalg.norm(reached - target) < np.linalg.norm(best - target) + 1e-4
        assert abs(found[0].miss - np.abs(reached - target).max()) < 1e-9
        assert min(r.rate for r in found) >= 0
    assert found[0].miss > 0.05


def test_texts_without_spaces_count_their_characters(spark):
    docs = spark.createDataFrame([(1, "今天天气 ok"), (2, "two words")], "doc_id long, text string")
    found = mixing.mix(docs, spark.createDataFrame([(1, "x")], "doc_id long, domain string"), {"x": 1})
    assert {r.doc_id: r.tokens for r in found.collect()} == {1: 6, 2: 2}
