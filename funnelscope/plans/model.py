"""The dependency graph of derived tables, built lazily from the raw tables.

`ShopModel` names every derived table and how it is built from the others.
Asking for a table builds the DataFrames it needs once per model.  With a
`TableStore` attached, the tables listed in `STORED_TABLES` are written when
first built and later steps read the stored copies: this cuts each plan's
lineage at table boundaries, keeps plans small, and lets a stopped run resume
from the tables it already finished.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from funnelscope.operators import cleaning as C
from funnelscope.operators import funnel as FN
from funnelscope.operators import priority as P
from funnelscope.operators import quality as Q
from funnelscope.operators import revenue as R
from funnelscope.operators import scenarios as W
from funnelscope.operators import segments as S
from funnelscope.sources.io import ShopTables
from funnelscope.sources.store import TableStore

# The 21 derived tables, grouped by the script that writes them, in run order.
RUN_TABLES = {
    "cleaning_run": ["clean_users", "clean_events", "flagged_skipped_funnel", "clean_orders",
                     "data_quality_report"],
    "funnel_run": ["funnel_stage_metrics", "funnel_dropoff_revenue", "funnel_summary"],
    "segments_run": ["segment_user_funnel", "segment_device_funnel", "segment_source_funnel",
                     "segment_country_funnel", "segment_summary"],
    "revenue_run": ["revenue_overall", "revenue_by_device", "revenue_by_source",
                    "revenue_by_country", "revenue_monthly_trend", "revenue_summary"],
    "what_if_run": ["what_if_simulation"],
    "priority_run": ["priority_table"],
}
STORED_TABLES = [t for tables in RUN_TABLES.values() for t in tables]

def _builders() -> dict[str, Callable[["ShopModel"], DataFrame]]:
    t = ShopModel.table
    return {
        # cleaning
        "clean_users": lambda m: C.clean_users(m.raw.users),
        "clean_events": lambda m: C.clean_events(m.raw.events, t(m, "clean_users")),
        "clean_orders": lambda m: C.clean_orders(m.raw.orders, t(m, "clean_users")),
        "user_paths": lambda m: C.user_paths(t(m, "clean_events")),
        "flagged_skipped_funnel": lambda m: C.flagged_skipped_funnel(t(m, "clean_events")),
        "data_quality_report": lambda m: Q.data_quality_report(
            m.raw.events, m.raw.orders, t(m, "clean_users"), t(m, "clean_events"),
            t(m, "clean_orders"), t(m, "flagged_skipped_funnel")),
        # funnel
        "funnel_stage_metrics": lambda m: (
            FN.funnel_stage_metrics(m.raw.events, users_clean=t(m, "clean_users"))
            if m.store is None else FN.funnel_stage_metrics(t(m, "clean_events"))),
        "funnel_dropoff_revenue": lambda m: FN.funnel_dropoff_revenue(
            t(m, "funnel_stage_metrics"), t(m, "clean_orders")),
        "funnel_summary": lambda m: FN.funnel_summary(
            t(m, "funnel_stage_metrics"), t(m, "funnel_dropoff_revenue"), t(m, "clean_orders")),
        # segments
        "segment_user_funnel": lambda m: S.segment_user_funnel(
            t(m, "clean_users"), t(m, "clean_events"), t(m, "clean_orders")),
        "segment_device_funnel": lambda m: S.segment_device_funnel(
            t(m, "segment_user_funnel"), t(m, "clean_orders")),
        "segment_source_funnel": lambda m: S.segment_source_funnel(
            t(m, "segment_user_funnel"), t(m, "clean_orders")),
        "segment_country_funnel": lambda m: S.segment_country_funnel(
            t(m, "segment_user_funnel"), t(m, "clean_orders")),
        "segment_summary": lambda m: S.segment_summary(
            t(m, "segment_device_funnel"), t(m, "segment_source_funnel"),
            t(m, "segment_country_funnel")),
        "checkout_abandonment_by_country": lambda m: S.checkout_abandonment_by_country(
            t(m, "segment_user_funnel")),
        # revenue
        "revenue_overall": lambda m: R.revenue_overall(t(m, "clean_orders")),
        "revenue_by_device": lambda m: R.revenue_by_device(
            t(m, "clean_orders"), t(m, "clean_users"), t(m, "segment_device_funnel")),
        "revenue_by_source": lambda m: R.revenue_by_source(
            t(m, "clean_orders"), t(m, "clean_users"), t(m, "segment_source_funnel")),
        "revenue_by_country": lambda m: R.revenue_by_country(
            t(m, "clean_orders"), t(m, "clean_users"), t(m, "segment_country_funnel")),
        "revenue_monthly_trend": lambda m: R.revenue_monthly_trend(t(m, "clean_orders")),
        "revenue_summary": lambda m: R.revenue_summary(
            t(m, "revenue_overall"), t(m, "revenue_by_device"), t(m, "revenue_by_source"),
            t(m, "revenue_by_country"), t(m, "revenue_monthly_trend")),
        "payment_failure_by_device_source": lambda m: R.payment_failure_by_device_source(
            t(m, "clean_orders"), t(m, "clean_users")),
        # scenarios
        "what_if_baseline": lambda m: W.what_if_baseline(
            t(m, "funnel_stage_metrics"), t(m, "revenue_overall")),
        "what_if_checkout_conversion": lambda m: W.what_if_checkout_conversion(
            t(m, "what_if_baseline"), m.params),
        "what_if_payment_recovery": lambda m: W.what_if_payment_recovery(
            t(m, "what_if_baseline"), m.params),
        "what_if_segment_conversion": lambda m: W.what_if_segment_conversion(
            t(m, "what_if_baseline"), t(m, "segment_device_funnel"), m.params),
        "source_quality_inputs": lambda m: W.source_quality_inputs(
            t(m, "revenue_by_source"), m.params),
        "what_if_source_quality": lambda m: W.what_if_source_quality(
            t(m, "what_if_baseline"), t(m, "revenue_by_source"), m.params),
        "abandonment_inputs": lambda m: W.abandonment_inputs(
            t(m, "checkout_abandonment_by_country"), t(m, "revenue_by_country"), m.params),
        "what_if_abandonment_gap": lambda m: W.what_if_abandonment_gap(
            t(m, "what_if_baseline"), t(m, "checkout_abandonment_by_country"),
            t(m, "revenue_by_country"), m.params),
        "what_if_simulation": lambda m: W.what_if_simulation(
            t(m, "what_if_checkout_conversion"), t(m, "what_if_payment_recovery"),
            t(m, "what_if_segment_conversion"), t(m, "what_if_source_quality"),
            t(m, "what_if_abandonment_gap")),
        # priorities
        "problem_candidates": lambda m: P.problem_candidates(
            t(m, "funnel_dropoff_revenue"), t(m, "revenue_overall"), t(m, "revenue_by_country"),
            t(m, "segment_country_funnel"), t(m, "payment_failure_by_device_source"),
            t(m, "what_if_baseline"), t(m, "what_if_checkout_conversion"),
            t(m, "what_if_source_quality"), t(m, "source_quality_inputs"),
            t(m, "what_if_abandonment_gap"), t(m, "abandonment_inputs"), m.judgements),
        "impact_scores": lambda m: P.impact_scores(t(m, "problem_candidates"), m.judgements),
        "priority_table": lambda m: P.priority_table(t(m, "impact_scores")),
    }


class ShopModel:
    """Lazily built derived tables of one set of raw shop tables."""

    def __init__(self, raw: ShopTables, store: TableStore | None = None,
                 rewrite: tuple[str, ...] = ()):
        self.raw = raw
        self.store = store
        self.rewrite = set(rewrite)
        self._cache: dict[str, DataFrame] = {}
        self._builders = _builders()

    @property
    def params(self) -> DataFrame:
        return self.raw.scenario_params

    @property
    def judgements(self) -> DataFrame:
        return self.raw.problem_judgements

    def table(self, name: str) -> DataFrame:
        """The derived table `name`, built (or read from the store) once."""
        if name not in self._cache:
            build = self._builders[name]
            if self.store is not None and name in STORED_TABLES:
                if name in self.rewrite or not self.store.is_complete(name):
                    df = self.store.write(name, build(self))
                else:
                    df = self.store.read(name)
            else:
                df = build(self)
            self._cache[name] = df
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.__dict__.get("_builders", {}):
            raise AttributeError(name)
        return self.table(name)
