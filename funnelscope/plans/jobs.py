"""Ready-to-run jobs: each takes a SparkSession and the folder of raw tables.

The folder holds shop_users, shop_events, shop_orders, scenario_params and
problem_judgements as Parquet.  Report jobs return a lazy DataFrame over the
whole tables.  Script jobs (the ones ending in `_run`) and the materialising
jobs write their tables under the session's shared folder
(`spark.checkpoint.dir`), keyed by the input files, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelscope.operators import approx as A
from funnelscope.operators import cleaning as C
from funnelscope.operators import attribution, cohorts, cube, customers, intervals, patterns, rolling, survival
from funnelscope.operators import funnel as FN
from funnelscope.operators import journeys, payments
from funnelscope.operators import priority as P
from funnelscope.operators import quality as Q
from funnelscope.operators import revenue as R
from funnelscope.operators import scenarios as W
from funnelscope.operators import segments as S
from funnelscope.operators import synth as G
from funnelscope.plans import runs
from funnelscope.plans.model import ShopModel
from funnelscope.sources.io import load_shop_tables


def model(spark: SparkSession, data_dir: str) -> ShopModel:
    return ShopModel(load_shop_tables(spark, data_dir))


def deep_model(spark: SparkSession, data_dir: str) -> ShopModel:
    """A model over stored derived tables, for reports built on many others.

    Scenario and priority reports read a dozen derived tables, each of which
    would otherwise repeat the cleaning lineage in one very large plan.  Here
    the derived tables are written once to the shared folder (keyed by the
    input files and the library version) and read back, so each report's plan
    starts from short table scans.
    """
    raw = load_shop_tables(spark, data_dir)
    return ShopModel(raw, store=runs.default_store(spark, data_dir))


# ---- cleaning -------------------------------------------------------------

def clean_users(spark, data_dir):
    return model(spark, data_dir).table("clean_users")


def dedupe_events(spark, data_dir):
    return C.dedupe_events(load_shop_tables(spark, data_dir, with_params=False).events)


def drop_orphan_events(spark, data_dir):
    t = load_shop_tables(spark, data_dir, with_params=False)
    return C.drop_orphans(t.events, t.users)


def clean_events(spark, data_dir):
    return model(spark, data_dir).table("clean_events")


def user_paths(spark, data_dir):
    return model(spark, data_dir).table("user_paths")


def flagged_skipped_funnel(spark, data_dir):
    return model(spark, data_dir).table("flagged_skipped_funnel")


def dedupe_orders(spark, data_dir):
    return C.dedupe_orders(load_shop_tables(spark, data_dir, with_params=False).orders)


def clean_orders(spark, data_dir):
    return model(spark, data_dir).table("clean_orders")


def cohort_retention_monthly(spark, data_dir):
    m = model(spark, data_dir)
    return cohorts.cohort_retention_monthly(m.table("clean_users"), m.table("clean_orders"))


def users_profile(spark, data_dir):
    return Q.users_profile(model(spark, data_dir).table("clean_users"))


def events_profile(spark, data_dir):
    return Q.events_profile(model(spark, data_dir).table("clean_events"))


def skipped_funnel_profile(spark, data_dir):
    return Q.skipped_funnel_profile(model(spark, data_dir).table("flagged_skipped_funnel"))


def orders_profile(spark, data_dir):
    return Q.orders_profile(model(spark, data_dir).table("clean_orders"))


def data_quality_report(spark, data_dir):
    return model(spark, data_dir).table("data_quality_report")


# ---- funnel ---------------------------------------------------------------

def funnel_stage_metrics(spark, data_dir):
    return model(spark, data_dir).table("funnel_stage_metrics")


def funnel_dropoff_revenue(spark, data_dir):
    return model(spark, data_dir).table("funnel_dropoff_revenue")


def funnel_summary(spark, data_dir):
    return model(spark, data_dir).table("funnel_summary")


def funnel_stage_report(spark, data_dir):
    return FN.funnel_stage_report(model(spark, data_dir).table("funnel_stage_metrics"))


def funnel_dropoff_report(spark, data_dir):
    return FN.funnel_dropoff_report(model(spark, data_dir).table("funnel_dropoff_revenue"))


def funnel_executive_report(spark, data_dir):
    return FN.funnel_executive_report(model(spark, data_dir).table("funnel_summary"))


# ---- segments -------------------------------------------------------------

def segment_user_funnel(spark, data_dir):
    return model(spark, data_dir).table("segment_user_funnel")


def segment_device_funnel(spark, data_dir):
    return model(spark, data_dir).table("segment_device_funnel")


def segment_source_funnel(spark, data_dir):
    return model(spark, data_dir).table("segment_source_funnel")


def segment_country_funnel(spark, data_dir):
    return model(spark, data_dir).table("segment_country_funnel")


def segment_summary(spark, data_dir):
    return model(spark, data_dir).table("segment_summary")


def segment_highlights(spark, data_dir):
    return S.segment_highlights(model(spark, data_dir).table("segment_summary"))


def device_conversion_ranking(spark, data_dir):
    return S.device_conversion_ranking(model(spark, data_dir).table("segment_device_funnel"))


def source_quality_ranking(spark, data_dir):
    return S.source_quality_ranking(model(spark, data_dir).table("segment_source_funnel"))


def country_revenue_leaks(spark, data_dir):
    return S.country_revenue_leaks(model(spark, data_dir).table("segment_country_funnel"))


def biggest_opportunity(spark, data_dir):
    return S.biggest_opportunity(model(spark, data_dir).table("segment_summary"))


def checkout_abandonment_by_country(spark, data_dir):
    return model(spark, data_dir).table("checkout_abandonment_by_country")


# ---- revenue --------------------------------------------------------------

def revenue_overall(spark, data_dir):
    return model(spark, data_dir).table("revenue_overall")


def revenue_by_device(spark, data_dir):
    return model(spark, data_dir).table("revenue_by_device")


def revenue_by_source(spark, data_dir):
    return model(spark, data_dir).table("revenue_by_source")


def revenue_by_country(spark, data_dir):
    return model(spark, data_dir).table("revenue_by_country")


def revenue_monthly_trend(spark, data_dir):
    return model(spark, data_dir).table("revenue_monthly_trend")


def revenue_summary(spark, data_dir):
    return model(spark, data_dir).table("revenue_summary")


def device_revenue_report(spark, data_dir):
    return R.device_revenue_report(model(spark, data_dir).table("revenue_by_device"))


def source_efficiency_report(spark, data_dir):
    return R.source_efficiency_report(model(spark, data_dir).table("revenue_by_source"))


def country_revenue_report(spark, data_dir):
    return R.country_revenue_report(model(spark, data_dir).table("revenue_by_country"))


def monthly_trend_report(spark, data_dir):
    return R.monthly_trend_report(model(spark, data_dir).table("revenue_monthly_trend"))


def failed_payment_loss_ranking(spark, data_dir):
    m = model(spark, data_dir)
    return R.failed_payment_loss_ranking(m.table("revenue_by_device"), m.table("revenue_by_source"),
                                         m.table("revenue_by_country"))


def payment_failure_by_device_source(spark, data_dir):
    return model(spark, data_dir).table("payment_failure_by_device_source")


# ---- what-if scenarios ----------------------------------------------------

def what_if_baseline(spark, data_dir):
    return deep_model(spark, data_dir).table("what_if_baseline")


def what_if_checkout_conversion(spark, data_dir):
    return deep_model(spark, data_dir).table("what_if_checkout_conversion")


def what_if_payment_recovery(spark, data_dir):
    return deep_model(spark, data_dir).table("what_if_payment_recovery")


def what_if_segment_conversion(spark, data_dir):
    return deep_model(spark, data_dir).table("what_if_segment_conversion")


def what_if_source_quality(spark, data_dir):
    return deep_model(spark, data_dir).table("what_if_source_quality")


def what_if_abandonment_gap(spark, data_dir):
    return deep_model(spark, data_dir).table("what_if_abandonment_gap")


def what_if_simulation(spark, data_dir):
    return deep_model(spark, data_dir).table("what_if_simulation")


def what_if_ranking(spark, data_dir):
    return W.what_if_ranking(deep_model(spark, data_dir).table("what_if_simulation"))


def what_if_combined(spark, data_dir):
    return W.what_if_combined(deep_model(spark, data_dir).table("what_if_simulation"))


# ---- priorities -----------------------------------------------------------

def problem_candidates(spark, data_dir):
    return deep_model(spark, data_dir).table("problem_candidates")


def impact_scores(spark, data_dir):
    return deep_model(spark, data_dir).table("impact_scores")


def priority_table(spark, data_dir):
    return deep_model(spark, data_dir).table("priority_table")


def priority_executive_report(spark, data_dir):
    return P.priority_executive_report(deep_model(spark, data_dir).table("priority_table"))


def priority_score_breakdown(spark, data_dir):
    return P.priority_score_breakdown(deep_model(spark, data_dir).table("priority_table"))


def opportunity_by_severity(spark, data_dir):
    return P.opportunity_by_severity(deep_model(spark, data_dir).table("priority_table"))


def quick_wins(spark, data_dir):
    return P.quick_wins(deep_model(spark, data_dir).table("priority_table"))


# ---- approximate counts ---------------------------------------------------

def approx_funnel_stage_users(spark, data_dir):
    m = model(spark, data_dir)
    return A.approx_funnel_stage_users(m.raw.events, m.table("clean_users"))


def approx_segment_visitors(spark, data_dir):
    m = model(spark, data_dir)
    return A.approx_segment_visitors(m.table("clean_users"), m.raw.events)


# ---- journeys and payments -------------------------------------------------

def _known_events(m: ShopModel) -> DataFrame:
    """Clean events without the flags, which these reports don't need."""
    return C.known_events(m.raw.events, m.table("clean_users"))


def user_sessions(spark, data_dir):
    return journeys.user_sessions(_known_events(model(spark, data_dir)))


def funnel_time_to_convert(spark, data_dir):
    return journeys.funnel_time_to_convert(_known_events(model(spark, data_dir)))


def abandoned_cart_items(spark, data_dir):
    return journeys.abandoned_cart_items(_known_events(model(spark, data_dir)))


def product_view_to_cart(spark, data_dir):
    return journeys.product_view_to_cart(_known_events(model(spark, data_dir)))


def failed_payment_recovery(spark, data_dir):
    m = model(spark, data_dir)
    return payments.failed_payment_recovery(m.raw.orders, m.table("clean_orders"))


def payment_order_reconciliation(spark, data_dir):
    m = model(spark, data_dir)
    return payments.payment_order_reconciliation(_known_events(m), m.table("clean_orders"))


def revenue_cube(spark, data_dir):
    m = model(spark, data_dir)
    return cube.revenue_cube(m.table("clean_orders"), m.table("clean_users"))


def rolling_visitors(spark, data_dir):
    """Write a summary of each day's visitors, and count every span from the summaries."""
    raw = load_shop_tables(spark, data_dir)
    days = rolling.visitor_days(C.drop_orphans(raw.events, raw.users))
    return rolling.rolling_visitors(runs.default_store(spark, data_dir).write("visitor_days", days))


def payment_outages(spark, data_dir):
    return payments.payment_outages(model(spark, data_dir).table("clean_orders"))


def customer_value_scores(spark, data_dir):
    return customers.customer_value_scores(model(spark, data_dir).table("clean_orders"))


def give_up_paths(spark, data_dir):
    return patterns.give_up_paths(model(spark, data_dir).table("user_paths"))


def product_association_rules(spark, data_dir):
    return patterns.product_association_rules(_known_events(model(spark, data_dir)))


def payment_curve_by_source(spark, data_dir):
    m = model(spark, data_dir)
    return survival.payment_curve_by_source(_known_events(m), m.table("clean_users"))


def step_contribution(spark, data_dir):
    return attribution.step_contribution(model(spark, data_dir).table("user_paths"))


def segment_difference_intervals(spark, data_dir):
    return intervals.segment_difference_intervals(model(spark, data_dir).table("segment_user_funnel"))


# ---- scripts that write tables --------------------------------------------

def _script(spark, data_dir, script):
    raw = load_shop_tables(spark, data_dir)
    return runs.run_script(raw, runs.default_store(spark, data_dir), script)


def cleaning_run(spark, data_dir):
    return _script(spark, data_dir, "cleaning_run")


def funnel_run(spark, data_dir):
    return _script(spark, data_dir, "funnel_run")


def segments_run(spark, data_dir):
    return _script(spark, data_dir, "segments_run")


def revenue_run(spark, data_dir):
    return _script(spark, data_dir, "revenue_run")


def what_if_run(spark, data_dir):
    return _script(spark, data_dir, "what_if_run")


def priority_run(spark, data_dir):
    return _script(spark, data_dir, "priority_run")


def full_refresh_run(spark, data_dir):
    raw = load_shop_tables(spark, data_dir, every_file=True)
    return runs.full_refresh(raw, runs.default_store(spark, data_dir))


def ingest_raw_tables(spark, data_dir):
    raw = load_shop_tables(spark, data_dir, every_file=True)
    return runs.ingest_raw_tables(raw, runs.default_store(spark, data_dir))


def rejected_rows_run(spark, data_dir):
    m = model(spark, data_dir)
    return runs.rejected_rows(m.raw, m.table("clean_users"), runs.default_store(spark, data_dir))


def root_cause_run(spark, data_dir):
    return runs.root_causes(deep_model(spark, data_dir), runs.default_store(spark, data_dir))


def bot_traffic_run(spark, data_dir):
    return runs.bot_traffic(model(spark, data_dir).table("clean_events"), runs.default_store(spark, data_dir))


def materialize_clean_events(spark, data_dir):
    raw = load_shop_tables(spark, data_dir)
    return runs.materialize_clean_events(ShopModel(raw).table("clean_events"),
                                         runs.default_store(spark, data_dir))


# ---- synthetic load-test data ---------------------------------------------

SYNTH_SEED = 42


def _shop_user_ids(spark, data_dir):
    return load_shop_tables(spark, data_dir, with_params=False).users.select("user_id").distinct()


def synth_users(spark, data_dir):
    """As many synthetic users as shop_users has rows."""
    n = load_shop_tables(spark, data_dir, with_params=False).users.count()
    return G.synth_users(spark, n, SYNTH_SEED)


def synth_events(spark, data_dir):
    """One synthetic journey per distinct shop user id."""
    return G.synth_events(_shop_user_ids(spark, data_dir), SYNTH_SEED)


def synth_orders(spark, data_dir):
    """Synthetic orders for a sample of the distinct shop user ids."""
    return G.synth_orders(_shop_user_ids(spark, data_dir), SYNTH_SEED)


def synth_load_test_tables(spark, data_dir):
    """Write load-test users, events and orders sized like shop_users; rows per table."""
    raw = load_shop_tables(spark, data_dir)
    n = raw.users.count()
    return runs.synth_load_test_tables(runs.default_store(spark, data_dir), n, SYNTH_SEED)
