"""Stored tables: keyed by their input files, replaced without disturbing readers."""

import os
import subprocess
import sys
import tempfile
import zipfile
from pathlib import Path

from funnelscope.plans import runs
from funnelscope.sources.store import TableStore, inputs_fingerprint, new_version


def test_fingerprint_is_stable_and_follows_the_files(spark):
    root = tempfile.mkdtemp(prefix="funnelscope-fingerprint-")
    a, b = os.path.join(root, "a"), os.path.join(root, "b")
    spark.range(100).write.parquet(a)
    spark.range(50).write.parquet(b)
    one = inputs_fingerprint(spark, a, b)
    assert one == inputs_fingerprint(spark, b, a)
    assert one != inputs_fingerprint(spark, a)
    spark.range(101).write.mode("overwrite").parquet(a)
    assert one != inputs_fingerprint(spark, a, b)


def test_fingerprint_reads_no_file_content(spark, sf_small):
    events = spark.read.parquet(os.path.join(sf_small, "shop_events.parquet"))
    status = spark.read.format("binaryFile").load(events.inputFiles()).select(
        "path", "length", "modificationTime")
    plan = status._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan


def test_readers_survive_a_rewrite_and_a_stopped_one(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="funnelscope-store-"))
    before = store.write("t", spark.range(3))
    store.write("t", spark.range(5))
    assert before.count() == 3 and store.read("t").count() == 5
    # A write that stopped before its commit leaves a folder without a marker.
    stopped = new_version(spark, f"{store.root}/t")
    os.makedirs(stopped)
    assert store.read("t").count() == 5
    assert store.write("t", spark.range(7)).count() == store.read("t").count() == 7


def test_the_code_hash_is_the_same_from_an_archive(tmp_path):
    package = Path(runs.__file__).parents[2]
    with zipfile.ZipFile(tmp_path / "code.zip", "w") as archive:
        for file in sorted((package / "funnelscope").rglob("*.py"), reverse=True):
            archive.write(file, file.relative_to(package))
    code = "from funnelscope.plans import runs; print(runs.__file__, runs._code_fingerprint())"
    found = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, cwd=tmp_path,
                           env={**os.environ, "PYTHONPATH": str(tmp_path / "code.zip")}).stdout.split()
    assert "code.zip" in found[0] and found[1] == runs._code_fingerprint()
