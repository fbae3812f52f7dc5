"""Each pipeline stage, and all of them in a row, over invented documents with planted cases."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(3)
WORDS = [f"word{i}" for i in range(3_000)]
ITEM = " ".join(f"question{i}" for i in range(20))
NOTICE = "please read our terms before you copy this page"


def text(n=120):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def row(doc_id, body, lang="en", source="web"):
    return doc_id, body, lang, source, len(body or "")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0 to 299 are clean, 300 to 399 toxic by a made-up word; the first of each kind are labelled."""
    root = str(tmp_path_factory.mktemp("corpus"))
    clean = [row(i, text(), ("en", "de", "fr")[i % 3], f"site{i % 5}") for i in range(300)]
    toxic = [row(i, text() + " nastyword" * 3, "en", f"site{i % 5}") for i in range(300, 400)]
    copied = clean[10][1]
    planted = [row(500, copied), row(501, f"{text(60)} {ITEM} {text(60)}"), row(502, f"{text()}\n{NOTICE}"),
               row(503, f"{text()}\n{NOTICE}"), row(504, None, None, None)]
    labels = [(i, int(i < 300), int(i >= 300)) for i in (*range(200), *range(300, 360))]
    spark.createDataFrame(clean + toxic + planted, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def ids(frame):
    return {r.doc_id for r in frame.select("doc_id").collect()}


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean, everything = set(range(300)), ids(docs)

    kept = corpus_pipeline.reject_low_quality(spark, docs, folder)
    assert clean <= ids(kept) and not ids(kept) & set(range(300, 400)) and kept.columns == docs.columns

    lines = {r.doc_id: r for r in corpus_pipeline.dedup_lines(spark, docs, folder).collect()}
    assert lines.keys() == everything
    assert NOTICE in lines[502].text and NOTICE not in lines[503].text
    assert all(r.n_chars == len(r.text) for r in lines.values())

    assert ids(corpus_pipeline.drop_near_duplicates(spark, docs, folder)) == everything - {500}
    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)) == everything - {501}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*SCHEMA.replace(",", "").split()[::2], "rate"]
    assert not ids(found) & {501, *range(300, 400)}
    assert all(r.rate > 0 for r in found.collect())
