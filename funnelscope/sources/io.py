"""Loading the raw shop tables and counting their rows.

Each table is read with its declared schema.  Before any data is read the
stored schema is compared with the declared one, so a table with a missing
column or a column of another type fails the job instead of loading partially.
Spark takes the stored schema from one file; ingestion checks every file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from funnelscope.sources.schemas import SHOP_TABLES


class SchemaMismatch(ValueError):
    """A stored table's columns cannot be read as the declared types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def schema_problems(found: StructType, declared: StructType) -> str:
    """How `found` departs from the declared columns; empty if it does not."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return "; ".join(problems)


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    problems = schema_problems(found, declared)
    if problems:
        raise SchemaMismatch(f"{name}: {problems}")


def check_every_file(spark: SparkSession, path: str, declared: StructType, name: str) -> None:
    """Fail if any Parquet file of a table lacks a declared column or its type.

    Tasks read only the files' footers, through pyarrow, which must be able to
    reach the file system.  At most five bad files are reported.
    """
    def bad_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(p, schema_problems(_footer_schema(p), declared)) for p in batch["path"]]
            yield pd.DataFrame([f for f in found if f[1]], columns=["path", "problems"])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", True).load(path).select("path"))
    bad = files.mapInPandas(bad_files, "path string, problems string").limit(5).collect()
    if bad:
        raise SchemaMismatch(f"{name}: " + ", ".join(f"{r.path}: {r.problems}" for r in bad))


def _footer_schema(path: str) -> StructType:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        system, inside = fs.LocalFileSystem(), "/" + rest.lstrip("/")
    else:
        system, inside = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    with system.open_input_file(inside) as file:
        return from_arrow_schema(pq.read_schema(file), prefer_timestamp_ntz=True)


def read_table(spark: SparkSession, path: str, schema: StructType, name: str = "",
               fmt: str = "parquet") -> DataFrame:
    """Read one table with a fixed schema after checking the stored schema.

    Parquet files are listed once: the stored schema comes from that listing,
    and once it is checked the declared columns are selected from the same
    relation, so only they reach the scan.
    """
    if fmt == "parquet":
        stored = spark.read.parquet(path)
        check_schema(stored.schema, schema, name or path)
        return stored.select(*[F.col(f"`{f.name}`") for f in schema.fields])
    return spark.read.schema(schema).format(fmt).load(path)


@dataclass(frozen=True)
class ShopTables:
    """The raw inputs of the analysis, typed as declared in `schemas`."""

    users: DataFrame
    events: DataFrame
    orders: DataFrame
    scenario_params: DataFrame | None = None
    problem_judgements: DataFrame | None = None


def load_shop_tables(spark: SparkSession, data_dir: str, with_params: bool = True,
                     every_file: bool = False) -> ShopTables:
    """Read shop_users, shop_events and shop_orders (and the parameter tables).

    With `every_file`, the schema of each single file is checked first.
    """

    def load(name):
        if every_file:
            check_every_file(spark, table_path(data_dir, name), SHOP_TABLES[name], name)
        return read_table(spark, table_path(data_dir, name), SHOP_TABLES[name], name)

    return ShopTables(
        users=load("shop_users"),
        events=load("shop_events"),
        orders=load("shop_orders"),
        scenario_params=load("scenario_params") if with_params else None,
        problem_judgements=load("problem_judgements") if with_params else None,
    )


def table_row_counts(**tables: DataFrame) -> DataFrame:
    """One (table_name, row_count) row per keyword argument, repeated rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
