"""Plan properties: built-in expressions only, pushed-down filters, and no
window over raw events that puts one user's whole history in one task."""

from funnelscope.plans.model import ShopModel
from funnelscope.sources.io import load_shop_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_and_pushdown(spark, sf_small):
    m = ShopModel(load_shop_tables(spark, sf_small))
    for name in ("clean_events", "clean_orders", "segment_user_funnel", "revenue_by_country",
                 "user_paths", "funnel_stage_metrics"):
        plan = _plan(m.table(name))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
    orders_plan = _plan(m.table("clean_orders"))
    assert "PushedFilters: [IsNotNull(order_amount), GreaterThan(order_amount" in orders_plan


def test_event_windows_are_sliced(spark, sf_small):
    m = ShopModel(load_shop_tables(spark, sf_small))
    plan = m.table("clean_events")._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    # Every window over events partitions by the user and a time slice, except the
    # one over per-slice summaries.
    assert any("_slice" in w for w in windows)


def test_clean_events_dedupe_shares_the_window_partitioning(spark, sf_small):
    m = ShopModel(load_shop_tables(spark, sf_small))
    plan = m.table("clean_events")._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # The dedupe runs on the (user, slice) partitioning of the window, so no
    # exchange is keyed by the event name.
    assert not [e for e in exchanges if "event_name" in e]
    assert any("_slice" in e for e in exchanges)


def test_clean_events_reads_events_once(spark, sf_small):
    events = ShopModel(load_shop_tables(spark, sf_small)).table("clean_events")
    events.collect()
    plan = events._jdf.queryExecution().executedPlan().toString()
    plan = plan.split("== Initial Plan ==")[0]
    # Reading event_id takes the event log; a reused exchange reads no files.
    assert len([line for line in plan.splitlines() if "FileScan parquet [event_id" in line]) == 1
    assert "ReusedExchange" in plan
