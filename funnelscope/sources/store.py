"""Where derived tables live, and how they are replaced and merged.

A table is a folder of versions.  Every write makes a new version folder, which
counts once Spark's job commit has written its `_SUCCESS` marker; readers take
the newest complete one.  So a stopped write leaves the table as it was, and a
job that reads a table is not disturbed when another one replaces it.  Old
versions stay on disk until the owner of the folder removes them.

The root comes from the session: the shared folder named by
`spark.checkpoint.dir`, which every executor can reach.  Only a local-mode
session without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.keys import nulls_last


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all version folders of a table, oldest first, complete or not."""
    p, fs = _hadoop_path(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(n for n in names if n.startswith("v"))


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of a table, or None."""
    for name in reversed(_versions(spark, path)):
        marker, fs = _hadoop_path(spark, f"{path}/{name}/_SUCCESS")
        if fs.exists(marker):
            return f"{path}/{name}"
    return None


def new_version(spark: SparkSession, path: str) -> str:
    """A folder for the next version of a table, not used by any other write."""
    names = _versions(spark, path)
    number = int(names[-1][1:].split("-")[0]) + 1 if names else 1
    return f"{path}/v{number:08d}-{uuid.uuid4().hex[:8]}"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for derived tables and checkpoints of this session.

    The session's `spark.checkpoint.dir` comes first, then a folder set with
    `setCheckpointDir`.  A local session with neither gets one scratch folder,
    which stays the same for as long as the session lives.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelscope-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def written_once(df: DataFrame) -> DataFrame:
    """df as a checkpoint in the shared folder, for steps that read it several times."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def inputs_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short hash of the files under the paths: names, sizes and change times.

    The file statuses are read by Spark's binary-file source with the content
    column left out, so no file is opened; each file's status is hashed on the
    executors and the hashes are summed, which does not depend on the order of
    the files.  Only one row comes back to the driver.
    """
    status = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    row = status.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"),
    ).first()
    return hashlib.sha1(f"{row['n']}|{row['h']}".encode()).hexdigest()[:16]


class TableStore:
    """Derived tables under one root folder, replaced in full on every write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """The folder that holds the current rows of table `name`."""
        found = latest_version(self.spark, f"{self.root}/{name}")
        if found is None:
            raise FileNotFoundError(f"no complete table {name} under {self.root}")
        return found

    def is_complete(self, name: str) -> bool:
        return latest_version(self.spark, f"{self.root}/{name}") is not None

    def write(self, name: str, df: DataFrame, partition_by=()) -> DataFrame:
        """Replace table `name` with df and return the stored copy."""
        target = new_version(self.spark, f"{self.root}/{name}")
        df.write.partitionBy(*partition_by).parquet(target)
        return self.spark.read.parquet(target)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_once(self, name: str, build, partition_by=()) -> DataFrame:
        """Write the table built by `build()` unless a complete copy exists."""
        if not self.is_complete(name):
            return self.write(name, build(), partition_by)
        return self.read(name)


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the first by `order` ascending, NULLs last.

    Written as an aggregate so that repeated rows combine before the shuffle.
    """
    cols = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*nulls_last(*order), *[F.col(c).alias(f"_c_{c}") for c in cols]))
    return df.groupBy(*keys).agg(best.alias("_w")).select(
        *keys, *[F.col(f"_w._c_{c}").alias(c) for c in cols]).select(*df.columns)


def merge_first_per_key(spark: SparkSession, path: str, incoming: DataFrame,
                        keys: list[str], order: list[str]) -> None:
    """Merge rows into a stored table that keeps the first row per key.

    The batch's own winners are added as new files; no stored row is read,
    moved or deleted, so the cost follows the batch.  `read_first_per_key` picks
    the winner among all additions.  A batch that stopped halfway or is merged
    again only repeats rows, which changes no winner.  One job at a time may
    merge into or compact a table.
    """
    target = latest_version(spark, path) or new_version(spark, path)
    keep_first(incoming, keys, order).write.mode("append").parquet(target)


def read_additions(spark: SparkSession, path: str) -> DataFrame:
    """All rows merged into a table since it was last compacted, also those that lost."""
    found = latest_version(spark, path)
    if found is None:
        raise FileNotFoundError(f"nothing has been merged into {path}")
    return spark.read.parquet(found)


def read_first_per_key(spark: SparkSession, path: str, keys: list[str],
                       order: list[str]) -> DataFrame:
    """The merged table: the first row per key among all additions."""
    return keep_first(read_additions(spark, path), keys, order)


def compact_first_per_key(spark: SparkSession, path: str, keys: list[str],
                          order: list[str]) -> None:
    """Rewrite the merged table as a new version that holds only the winning rows.

    Until the new version is complete, readers and later merges use the old one.
    """
    read_first_per_key(spark, path, keys, order).write.parquet(new_version(spark, path))
