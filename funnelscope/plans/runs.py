"""Whole scripts: build and write derived tables, then return their summary.

Each script replaces its own tables in full, so rerunning it gives the same
tables.  Tables of earlier scripts are read from the store when a complete
copy exists and built otherwise.  `full_refresh` writes all 21 tables in
order, skipping those already complete, so a run stopped at any point resumes
after the last finished table; a table whose write was interrupted has no
complete version yet and is written again.
"""

from __future__ import annotations

import hashlib
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from funnelscope import __version__
from funnelscope.functions.keys import month_start
from funnelscope.operators import activity
from funnelscope.operators import funnel as FN
from funnelscope.operators import rejected as rej
from funnelscope.operators import root_causes as rc
from funnelscope.operators import synth as G
from funnelscope.plans.model import RUN_TABLES, STORED_TABLES, ShopModel
from funnelscope.sources import schemas
from funnelscope.sources.io import ShopTables, table_path, table_row_counts
from funnelscope.sources.store import TableStore, inputs_fingerprint, shared_root

# Raw table name in storage -> name reported by ingestion.
RAW_NAMES = {"shop_users": "users", "shop_events": "events", "shop_orders": "orders"}



def _result_order(name: str) -> list:
    """How a script's returned table is ordered for display."""
    return {
        "data_quality_report": [F.desc("records_affected"), F.asc("issue")],
        "what_if_simulation": [F.desc_nulls_last("revenue_uplift"), F.asc("scenario_name")],
        "priority_table": [F.asc("priority_rank")],
        "segment_summary": [F.asc("dimension"), F.asc_nulls_first("segment_value")],
    }.get(name, [])


# Optional session setting that separates stores over the same inputs, for
# example one per environment or per load test.
STORE_TAG_CONF = "spark.funnelscope.storeTag"


def _code_fingerprint() -> str:
    """A short hash of the code behind the stored tables, so that changed code gets a new store.

    Read as package resources, which also works where the package lies in an archive.
    """
    digest, package = hashlib.sha1(), resources.files("funnelscope")
    parts = [package.joinpath(name) for name in ("functions", "operators", "plans", "sources")]
    files = [f for part in parts for f in part.iterdir() if f.name.endswith(".py")]
    for file in [package.joinpath("config.py"), *sorted(files, key=str)]:
        digest.update(file.read_bytes())
    return digest.hexdigest()[:8]


def default_store(spark: SparkSession, data_dir: str) -> TableStore:
    """A store under the session's shared folder, keyed by code and input files.

    The key is the library version, hashes of its source and of the status of the
    input files, and the optional `spark.funnelscope.storeTag` setting.
    """
    inputs = inputs_fingerprint(spark, *[table_path(data_dir, name) for name in schemas.SHOP_TABLES])
    key = f"{__version__}-{_code_fingerprint()}-{inputs}"
    tag = spark.conf.get(STORE_TAG_CONF, None)
    if tag:
        key = f"{key}-{tag}"
    return TableStore(spark, f"{shared_root(spark)}/funnelscope/{key}")


def run_script(raw: ShopTables, store: TableStore, script: str) -> DataFrame:
    """Write the tables of one script, replacing them, and return its last table."""
    names = RUN_TABLES[script]
    model = ShopModel(raw, store, rewrite=tuple(names))
    for name in names:
        model.table(name)
    result = store.read(names[-1])
    order = _result_order(names[-1])
    return result.orderBy(*order) if order else result


def ingest_raw_tables(raw: ShopTables, store: TableStore) -> DataFrame:
    """Write the three typed raw tables, replacing earlier copies; rows per table."""
    written = {
        RAW_NAMES[name]: store.write(f"raw/{name}", df)
        for name, df in (("shop_users", raw.users), ("shop_events", raw.events),
                         ("shop_orders", raw.orders))
    }
    return table_row_counts(**written)


def stored_raw(raw: ShopTables, store: TableStore) -> ShopTables:
    """The raw tables as written by ingestion (written now if not complete)."""
    spark = store.spark

    def one(name, df, schema):
        store.write_once(f"raw/{name}", lambda: df)
        return spark.read.schema(schema).parquet(store.path(f"raw/{name}"))

    return ShopTables(
        users=one("shop_users", raw.users, schemas.USERS),
        events=one("shop_events", raw.events, schemas.EVENTS),
        orders=one("shop_orders", raw.orders, schemas.ORDERS),
        scenario_params=raw.scenario_params,
        problem_judgements=raw.problem_judgements,
    )


def full_refresh(raw: ShopTables, store: TableStore) -> DataFrame:
    """Ingest, then write every derived table not yet complete; rows per table."""
    model = ShopModel(stored_raw(raw, store), store)
    for name in STORED_TABLES:
        model.table(name)
    return table_row_counts(**{name: store.read(name) for name in STORED_TABLES})


def rejected_rows(raw: ShopTables, users_clean: DataFrame, store: TableStore) -> DataFrame:
    """Write the raw rows that cleaning leaves out, one table per source; rows per raw id."""
    written = [
        rej.rejected_counts(name, store.write(f"rejected/{name}", rows), row_id)
        for name, row_id, rows in (
            ("users", "user_id", rej.rejected_users(raw.users)),
            ("events", "event_id", rej.rejected_events(raw.events, users_clean)),
            ("orders", "order_id", rej.rejected_orders(raw.orders, users_clean)))
    ]
    return written[0].union(written[1]).union(written[2])


def root_causes(model: ShopModel, store: TableStore) -> DataFrame:
    """Write one table per cause and a summary of them all, and return the summary."""
    causes = {
        "checkout_abandonment": rc.checkout_abandonment(model.table("checkout_abandonment_by_country")),
        "payment_failure": rc.payment_failure(model.table("payment_failure_by_device_source")),
        "no_product_view": rc.no_product_view(model.table("segment_user_funnel"), model.raw.events),
    }
    first, *others = [store.write(f"root_causes/{name}", df) for name, df in causes.items()]
    for other in others:
        first = first.union(other)
    return store.write("root_causes/summary", first)


def bot_traffic(events_clean: DataFrame, store: TableStore) -> DataFrame:
    """Set aside the events of overactive accounts, and measure the funnel without them.

    Writes the accounts, their events, all other events and the stage metrics
    over those, and returns the accounts.
    """
    events = store.write("bot_traffic/clean_events", events_clean)
    users = store.write("bot_traffic/users", activity.overactive_users(
        store.write("bot_traffic/busiest_spans", activity.busiest_spans(events))))
    store.write("bot_traffic/events", events.join(users, "user_id", "left_semi"))
    people = store.write("bot_traffic/remaining_events", events.join(users, "user_id", "left_anti"))
    store.write("bot_traffic/funnel_stage_metrics", FN.funnel_stage_metrics(people))
    return users


def materialize_clean_events(events_clean: DataFrame, store: TableStore,
                             name: str = "clean_events_by_month") -> DataFrame:
    """Write clean events partitioned by event month; rows per partition.

    The table is replaced in full.  NULL timestamps form their own partition.
    Rows are brought together by month first, in parts of a fair size, so that
    a month has few files and a busy month is still written by many tasks.
    """
    df = events_clean.withColumn("event_month", month_start("timestamp")).hint("rebalance", "event_month")
    store.write(name, df, partition_by=["event_month"])
    back = read_partitioned_clean_events(store, events_clean.schema, name)
    return back.groupBy("event_month").agg(F.count(F.lit(1)).alias("row_count"))


def read_partitioned_clean_events(store: TableStore, schema,
                                  name: str = "clean_events_by_month") -> DataFrame:
    with_month = StructType([*schema.fields, StructField("event_month", DateType())])
    return store.spark.read.schema(with_month).parquet(store.path(name))


def synth_load_test_tables(store: TableStore, n: int, seed: int) -> DataFrame:
    """Write synthetic users (with repeated user rows), events and orders; rows per table.

    Events and orders are generated from the distinct user ids, so each user
    has one journey and possibly one order, as in the shop's own data.
    """
    spark = store.spark
    users = store.write("loadtest/users", G.duplicate_users(G.synth_users(spark, n, seed), seed))
    ids = G.synth_users(spark, n, seed).select("user_id")
    events = store.write("loadtest/events", G.synth_events(ids, seed))
    orders = store.write("loadtest/orders", G.synth_orders(ids, seed))
    return table_row_counts(users=users, events=events, orders=orders)
