"""What-if sizing: revenue gained by five improvements, priced from the data.

Each scenario turns a few aggregates into users impacted u and an uplift U.
Both are kept as exact fractions and rounded once at the end: with baseline
revenue B, simulated revenue is round(B + U, 2), the uplift round(U, 2) and the
uplift percentage pct(U, B).  Names, ease labels and rates come from a
parameter table with one row per scenario (`scenario_id` 1 to 5).  All inputs
are one-row or per-segment aggregates, so these joins are tiny.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.exact import Frac, money_pct, money_text, ratio

SCENARIO_COLUMNS = ["scenario_name", "baseline_revenue", "simulated_revenue", "revenue_uplift",
                    "uplift_pct", "users_impacted", "ease_of_fix"]

CHECKOUT_CONVERSION, PAYMENT_RECOVERY, SEGMENT_CONVERSION, SOURCE_QUALITY, ABANDONMENT_GAP = 1, 2, 3, 4, 5
# Device segment of the segment-conversion scenario when its parameter row names none.
DEFAULT_DEVICE_SEGMENT = "mobile"


def what_if_baseline(stage_metrics: DataFrame, overall: DataFrame) -> DataFrame:
    """One row of the figures every scenario starts from.

    Stage counts of an absent stage are 0; the two rates are 4-place ratios,
    NULL for a zero divisor.
    """
    def stage(name):
        return F.coalesce(F.max(F.when(F.col("stage") == name, F.col("users_at_stage"))), F.lit(0))

    s = stage_metrics.agg(stage("visit").alias("v"), stage("checkout").alias("c"),
                          stage("payment").alias("p"))
    return overall.crossJoin(s).select(
        F.col("total_revenue").alias("baseline_revenue"),
        F.col("v").cast("long").alias("total_visitors"),
        F.col("c").cast("long").alias("checkout_users"),
        F.col("p").cast("long").alias("payment_converters"),
        ratio(F.col("p"), F.col("v"), 4).cast("decimal(20,4)").alias("end_to_end_conv_rate"),
        "aov", "failed_orders",
        F.col("failed_payment_revenue_lost").alias("failed_payment_rev_lost"),
        ratio(F.col("p"), F.col("c"), 4).cast("decimal(20,4)").alias("checkout_to_payment_rate"),
    )


def scenario_params_row(params: DataFrame, scenario_id: int) -> DataFrame:
    return params.filter(F.col("scenario_id") == scenario_id).select(
        "scenario_name", "ease_of_fix", F.col("rate").alias("_rate"),
        F.col("segment").alias("_segment"), F.col("target_segment").alias("_target"))


def _result(df: DataFrame, u: Frac, uplift: Frac, *inputs: str) -> DataFrame:
    """The scenario's row.  Without one of the `inputs` nobody is counted as affected."""
    base = Frac.of(F.col("baseline_revenue"), 2)
    return df.select(
        "scenario_name",
        F.col("baseline_revenue").cast("decimal(20,2)").alias("baseline_revenue"),
        (base + uplift).round(2).alias("simulated_revenue"),
        uplift.round(2).alias("revenue_uplift"),
        uplift.pct_of(base).alias("uplift_pct"),
        F.when(reduce(Column.__and__, [F.col(c).isNotNull() for c in inputs], F.lit(True)),
               u.round(2)).alias("users_impacted"),
        "ease_of_fix",
    )


def what_if_checkout_conversion(baseline: DataFrame, params: DataFrame) -> DataFrame:
    """Checkout users gain `rate` (0.0500 = 5 points) of conversion at the overall AOV."""
    df = baseline.crossJoin(scenario_params_row(params, CHECKOUT_CONVERSION))
    u = Frac.of(F.col("checkout_users")) * Frac.of(F.col("_rate"), 4)
    return _result(df, u, u * Frac.of(F.col("aov"), 2), "aov")


def what_if_payment_recovery(baseline: DataFrame, params: DataFrame) -> DataFrame:
    """A share `rate` of failed orders and of their value is recovered."""
    df = baseline.crossJoin(scenario_params_row(params, PAYMENT_RECOVERY))
    rate = Frac.of(F.col("_rate"), 4)
    return _result(df, Frac.of(F.col("failed_orders")) * rate,
                   Frac.of(F.col("failed_payment_rev_lost"), 2) * rate)


def what_if_segment_conversion(baseline: DataFrame, device_funnel: DataFrame,
                               params: DataFrame) -> DataFrame:
    """One device segment's visitors gain `rate` of conversion at the overall AOV.

    The segment is the parameter row's (default 'mobile'), matched exactly; a
    device with no visitors gives u = 0.
    """
    p = scenario_params_row(params, SEGMENT_CONVERSION).withColumn(
        "_segment", F.coalesce("_segment", F.lit(DEFAULT_DEVICE_SEGMENT)))
    seg = device_funnel.select(F.col("device_type").alias("_dev"), F.col("users_visit").alias("_uv"))
    df = baseline.crossJoin(p).join(seg, F.col("_segment") == F.col("_dev"), "left")
    u = Frac.of(F.coalesce(F.col("_uv"), F.lit(0))) * Frac.of(F.col("_rate"), 4)
    return _result(df, u, u * Frac.of(F.col("aov"), 2), "aov")


def source_quality_inputs(source_revenue: DataFrame, params: DataFrame) -> DataFrame:
    """One row: the weak source s, the target source t, and their figures.

    Among sources with a quality score, s is the parameter row's segment if set,
    else the lowest score; t is its target_segment if set, else the highest;
    ties go to the smallest name.
    """
    scored = source_revenue.filter(F.col("source_quality_score").isNotNull()).select(
        F.col("traffic_source").alias("n"), F.col("source_quality_score").alias("q"),
        "users_visit", "revenue_per_visitor")
    picks = scored.agg(
        F.min(F.struct(F.col("q"), F.col("n")))["n"].alias("_low"),
        F.min(F.struct(-F.col("q"), F.col("n")))["n"].alias("_high"))
    p = scenario_params_row(params, SOURCE_QUALITY).crossJoin(picks).select(
        "*", F.coalesce("_segment", "_low").alias("weak_source"),
        F.coalesce("_target", "_high").alias("target_source"))
    s = scored.select(F.col("n").alias("_s"), F.col("q").alias("_qs"), F.col("users_visit").alias("_us"),
                      F.col("revenue_per_visitor").alias("_rpv"))
    t = scored.select(F.col("n").alias("_t"), F.col("q").alias("_qt"))
    return (p.join(s, F.col("weak_source") == F.col("_s"), "left")
             .join(t, F.col("target_source") == F.col("_t"), "left"))


def what_if_source_quality(baseline: DataFrame, source_revenue: DataFrame,
                           params: DataFrame) -> DataFrame:
    """The weak source's visitors spend as if it had the target source's quality.

    u = visitors of s; U = u * revenue per visitor of s * (score t / score s - 1).
    """
    df = baseline.crossJoin(source_quality_inputs(source_revenue, params))
    u = Frac.of(F.col("_us"))
    lift = Frac.of(F.col("_qt"), 3) / Frac.of(F.col("_qs"), 3) - Frac.of(F.lit(1))
    return _result(df, u, u * Frac.of(F.col("_rpv"), 2) * lift, "_rpv", "_qs", "_qt")


def abandonment_inputs(abandonment: DataFrame, country_revenue: DataFrame,
                       params: DataFrame) -> DataFrame:
    """One row: the worst country c, the best country t, and their figures.

    Among non-NULL countries with a rate, c is the parameter row's segment if
    set, else the highest abandonment rate; t is its target_segment if set, else
    the lowest; ties go to the smallest name.  Each rate r is
    (checkout - payment) / checkout at 4 places.
    """
    rated = abandonment.filter(F.col("country").isNotNull()
                               & F.col("abandonment_rate_pct").isNotNull()).select(
        F.col("country").alias("n"), F.col("abandonment_rate_pct").alias("a"),
        "checkout_users",
        ratio(F.col("checkout_users") - F.col("payment_users"), F.col("checkout_users"), 4)
        .alias("r"))
    picks = rated.agg(
        F.min(F.struct(-F.col("a"), F.col("n")))["n"].alias("_worst"),
        F.min(F.struct(F.col("a"), F.col("n")))["n"].alias("_best"))
    p = scenario_params_row(params, ABANDONMENT_GAP).crossJoin(picks).select(
        "*", F.coalesce("_segment", "_worst").alias("worst_country"),
        F.coalesce("_target", "_best").alias("target_country"))
    c = rated.select(F.col("n").alias("_c"), F.col("r").alias("_rc"),
                     F.col("checkout_users").alias("_cc"))
    t = rated.select(F.col("n").alias("_t"), F.col("r").alias("_rt"))
    aov = country_revenue.filter(F.col("country").isNotNull()).select(
        F.col("country").alias("_ac"), F.col("aov").alias("_aov_c"))
    return (p.join(c, F.col("worst_country") == F.col("_c"), "left")
             .join(t, F.col("target_country") == F.col("_t"), "left")
             .join(aov, F.col("worst_country") == F.col("_ac"), "left"))


def what_if_abandonment_gap(baseline: DataFrame, abandonment: DataFrame,
                            country_revenue: DataFrame, params: DataFrame) -> DataFrame:
    """The worst country's checkout abandonment falls to the best country's rate.

    u = checkout users of c * (r of c - r of t);
    U = u * overall checkout-to-payment rate * AOV of c.
    """
    df = baseline.crossJoin(abandonment_inputs(abandonment, country_revenue, params))
    u = Frac.of(F.col("_cc")) * (Frac.of(F.col("_rc"), 4) - Frac.of(F.col("_rt"), 4))
    uplift = u * Frac.of(F.col("checkout_to_payment_rate"), 4) * Frac.of(F.col("_aov_c"), 2)
    return _result(df, u, uplift, "_aov_c")


def what_if_simulation(*scenarios: DataFrame) -> DataFrame:
    """The scenarios as one table, largest uplift first."""
    out = scenarios[0].select(*SCENARIO_COLUMNS)
    for s in scenarios[1:]:
        out = out.unionByName(s.select(*SCENARIO_COLUMNS))
    return out.orderBy(F.desc_nulls_last("revenue_uplift"), "scenario_name")


def what_if_ranking(simulation: DataFrame) -> DataFrame:
    """Scenarios ranked by uplift (NULL first, ties by name), money and pct as text."""
    w = Window.orderBy(F.desc_nulls_first("revenue_uplift"), F.asc("scenario_name"))
    return simulation.select(
        F.row_number().over(w).cast("int").alias("rank"), "scenario_name",
        money_text(F.col("revenue_uplift")).alias("revenue_uplift_fmt"),
        F.concat(F.col("uplift_pct").cast("string"), F.lit("%")).alias("uplift_pct_fmt"),
        F.round(F.col("users_impacted"), 0).cast("decimal(20,0)").alias("users_impacted"),
        "ease_of_fix",
    ).orderBy("rank")


def what_if_combined(simulation: DataFrame) -> DataFrame:
    """One additive row over all scenarios; overlap between them is ignored."""
    g = simulation.agg(F.min("baseline_revenue").alias("b"), F.sum("revenue_uplift").alias("u"))
    return g.select(
        F.lit("ALL SCENARIOS COMBINED (additive)").alias("scenario_name"),
        F.col("b").cast("decimal(20,2)").alias("baseline_revenue"),
        (F.col("b") + F.col("u")).cast("decimal(20,2)").alias("simulated_revenue"),
        F.col("u").cast("decimal(20,2)").alias("total_revenue_uplift"),
        money_pct(F.col("u"), F.col("b")).alias("total_uplift_pct"),
    )


__all__ = ["what_if_baseline", "what_if_checkout_conversion", "what_if_payment_recovery",
           "what_if_segment_conversion", "what_if_source_quality", "what_if_abandonment_gap",
           "what_if_simulation", "what_if_ranking", "what_if_combined",
           "source_quality_inputs", "abandonment_inputs"]
