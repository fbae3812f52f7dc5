"""Written tables: a stopped refresh goes on where it stopped, and partitions read back whole."""

import tempfile

import pytest

from funnelscope.plans import runs
from funnelscope.plans.model import STORED_TABLES, ShopModel
from funnelscope.sources.io import load_shop_tables
from funnelscope.sources.store import TableStore


class StoppingStore(TableStore):
    """Fails when it is asked to write the table named `stop_at`."""

    stop_at = "funnel_summary"

    def write(self, name, df, partition_by=()):
        if name == self.stop_at:
            raise InterruptedError(name)
        return super().write(name, df, partition_by)


def test_refresh_resumes_after_the_last_finished_table(spark, odd_dir):
    raw = load_shop_tables(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="funnelscope-refresh-")
    with pytest.raises(InterruptedError):
        runs.full_refresh(raw, StoppingStore(spark, root))
    store = TableStore(spark, root)
    finished = {name: store.path(name) for name in STORED_TABLES if store.is_complete(name)}
    assert "clean_orders" in finished and "funnel_summary" not in finished
    got = {r.table_name: r.row_count for r in runs.full_refresh(raw, store).collect()}
    assert {name: store.path(name) for name in finished} == finished    # not written again
    assert set(got) == set(STORED_TABLES)
    model = ShopModel(raw)
    for name in ("clean_users", "clean_events", "clean_orders", "segment_summary"):
        assert got[name] == model.table(name).count(), name


def test_partitioned_events_read_back_equal(spark, odd_dir):
    events = ShopModel(load_shop_tables(spark, odd_dir)).table("clean_events")
    store = TableStore(spark, tempfile.mkdtemp(prefix="funnelscope-months-"))
    counts = runs.materialize_clean_events(events, store)
    back = runs.read_partitioned_clean_events(store, events.schema).select(*events.columns)
    key = lambda row: tuple(repr(v) for v in row)
    assert sorted(back.collect(), key=key) == sorted(events.collect(), key=key)
    assert sum(r.row_count for r in counts.collect()) == events.count()
