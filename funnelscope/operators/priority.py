"""Prioritisation: eight revenue problems derived from the data, scored and ranked.

Each problem is sized by a rule over the aggregates of the other modules: a
revenue ceiling C, a conservative figure S and the users affected N.  The
judgement columns (category, ease of fix, severity, recommendation and any
hand-set score) come from a small table keyed by problem_id, so no finding is
typed into code.  All inputs are one-row or per-segment aggregates.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope import config
from funnelscope.functions.exact import Frac, money_text, ratio

CANDIDATE_COLUMNS = ["problem_id", "problem", "category", "revenue_impact_ceiling",
                     "revenue_impact_10pct_scenario", "users_impacted", "finding_detail",
                     "recommendation", "ease_of_fix_score", "severity"]


def _row(df: DataFrame, pid: int, problem, ceiling, conservative, users, detail) -> DataFrame:
    return df.select(
        F.lit(pid).cast("long").alias("problem_id"),
        problem.alias("problem"),
        ceiling.cast("decimal(20,2)").alias("revenue_impact_ceiling"),
        conservative.cast("decimal(20,2)").alias("revenue_impact_10pct_scenario"),
        users.cast("long").alias("users_impacted"),
        detail.alias("finding_detail"),
    )


def _tenth(c) -> "F.Column":
    return ratio(c, F.lit(10), 2, num_scale=2)


def problem_candidates(dropoff: DataFrame, overall: DataFrame, country_revenue: DataFrame,
                       country_funnel: DataFrame, failure_pairs: DataFrame,
                       baseline: DataFrame, checkout_scenario: DataFrame,
                       source_scenario: DataFrame, source_inputs: DataFrame,
                       abandonment_scenario: DataFrame, abandonment_inputs: DataFrame,
                       judgements: DataFrame) -> DataFrame:
    """The eight problems with ceiling, conservative figure, users and judgements.

    1 payment failures: all failed revenue, a tenth of it, failed orders.
    2 checkout drop-off: the checkout-conversion uplift, checkout users.
    3 weakest source: the source-quality uplift, that source's visitors.
    4 costliest stage: the largest stage drop-off loss (earlier stage on ties).
    5 the two countries losing most to failed payments: their failed revenue,
      a tenth of it, their visitors.
    6 best country by revenue per visitor: its estimated funnel loss, no
      conservative figure, its visitors.
    7 worst country for checkout abandonment: the abandonment-gap uplift,
      that country's checkout users.
    8 worst device and source pair for payment failures: excess failure rate
      * orders * mean failed order value, its orders.
    Money is at 2 places; ties go to the smaller name.
    """
    fmt = money_text
    c1 = F.col("failed_payment_revenue_lost")
    p1 = _row(overall, 1, F.lit("Payment failures"), c1, _tenth(c1), F.col("failed_orders"),
              F.format_string("%s failed orders lost %s", F.col("failed_orders").cast("string"), fmt(c1)))

    co = checkout_scenario.crossJoin(baseline.select("checkout_users"))
    p2 = _row(co, 2, F.lit("Checkout drop-off"), F.col("revenue_uplift"), F.col("revenue_uplift"),
              F.col("checkout_users"),
              F.format_string("%s users reached checkout; a %s uplift is sized at %s",
                              F.col("checkout_users").cast("string"), F.col("scenario_name"),
                              fmt(F.col("revenue_uplift"))))

    src = source_scenario.crossJoin(source_inputs.select("weak_source", "target_source", "_us"))
    p3 = _row(src, 3, F.concat(F.lit("Weakest traffic source: "), F.coalesce("weak_source", F.lit("none"))),
              F.col("revenue_uplift"), F.col("revenue_uplift"), F.col("_us"),
              F.format_string("%s converting like %s would add %s",
                              F.coalesce("weak_source", F.lit("none")),
                              F.coalesce("target_source", F.lit("none")),
                              fmt(F.col("revenue_uplift"))))

    est = F.col("estimated_revenue_lost")
    worst_stage = dropoff.agg(F.min(F.struct(est.isNull(), -est, F.col("stage_order"),
                                             F.col("stage").alias("s"), est.alias("e"),
                                             F.col("users_dropped").alias("d"))).alias("w"))
    p4 = _row(worst_stage, 4, F.concat(F.lit("Costliest funnel stage: "), F.coalesce("w.s", F.lit("none"))),
              F.col("w.e"), F.col("w.e"), F.col("w.d"),
              F.format_string("%s users dropped at %s, an estimated %s",
                              F.col("w.d").cast("string"), F.coalesce("w.s", F.lit("none")),
                              fmt(F.col("w.e"))))

    lost = F.col("failed_payment_revenue_lost")
    rank = Window.orderBy(F.desc_nulls_last("failed_payment_revenue_lost"), F.asc("country"))
    top2 = (country_revenue.filter(F.col("country").isNotNull())
            .withColumn("_rn", F.row_number().over(rank)).filter(F.col("_rn") <= 2)
            .agg(F.sum(lost).alias("c"), F.sum("users_visit").alias("n"),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_rn", "country"))),
                                          lambda x: x["country"]), " and ").alias("names")))
    p5 = _row(top2, 5, F.concat(F.lit("Failed payments in "), F.coalesce("names", F.lit("none"))),
              F.col("c"), _tenth(F.col("c")), F.col("n"),
              F.format_string("%s lost %s to failed payments", F.coalesce("names", F.lit("none")),
                              fmt(F.col("c"))))

    rpv = F.col("revenue_per_visitor")
    best = country_revenue.filter(F.col("country").isNotNull() & rpv.isNotNull()).agg(
        F.min(F.struct(-rpv, F.col("country").alias("n"), rpv.alias("r"))).alias("b"))
    cf = country_funnel.select(F.col("country").alias("_c"), "est_revenue_lost", "users_visit")
    best = best.join(cf, F.col("b.n") == F.col("_c"), "left")
    p6 = _row(best, 6, F.concat(F.lit("Best country by revenue per visitor: "), F.coalesce("b.n", F.lit("none"))),
              F.col("est_revenue_lost"), F.lit(None), F.col("users_visit"),
              F.format_string("%s earns %s per visitor and loses %s in the funnel",
                              F.coalesce("b.n", F.lit("none")), fmt(F.col("b.r")),
                              fmt(F.col("est_revenue_lost"))))

    ab = abandonment_scenario.crossJoin(abandonment_inputs.select("worst_country", "target_country", "_cc"))
    p7 = _row(ab, 7, F.concat(F.lit("Checkout abandonment in "), F.coalesce("worst_country", F.lit("none"))),
              F.col("revenue_uplift"), F.col("revenue_uplift"), F.col("_cc"),
              F.format_string("closing the gap to %s would add %s",
                              F.coalesce("target_country", F.lit("none")), fmt(F.col("revenue_uplift"))))

    x = F.col("excess_pts")
    pair = failure_pairs.agg(F.min(F.struct(x.isNull(), -x, F.col("device_type").alias("d"),
                                            F.col("traffic_source").alias("s"), x.alias("x"),
                                            F.col("total_orders").alias("t"))).alias("p"))
    pair = pair.crossJoin(overall.select("avg_failed_order_value"))
    c8 = (Frac.of(F.col("p.x"), 2) * Frac(F.lit(Decimal(1)), F.lit(Decimal(100)))
          * Frac.of(F.col("p.t")) * Frac.of(F.col("avg_failed_order_value"), 2)).round(2)
    p8 = _row(pair, 8, F.concat(F.lit("Payment failures on "), F.coalesce("p.d", F.lit("none")),
                                F.lit(" via "), F.coalesce("p.s", F.lit("none"))),
              c8, c8, F.col("p.t"),
              F.format_string("failure rate %s points above the overall rate on %s orders",
                              F.col("p.x").cast("string"), F.col("p.t").cast("string")))

    rows = p1
    for p in (p2, p3, p4, p5, p6, p7, p8):
        rows = rows.unionByName(p)
    j = judgements.select("problem_id", "category", "recommendation", "ease_of_fix_score", "severity")
    return rows.join(F.broadcast(j), "problem_id", "left").select(*CANDIDATE_COLUMNS)


def _band(value, bands):
    expr = None
    for bound, inclusive, score in bands:
        cond = value >= F.lit(bound) if inclusive else value > F.lit(bound)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(1))


def impact_scores(candidates: DataFrame, judgements: DataFrame) -> DataFrame:
    """Revenue and user impact scores from 1 to 5; a supplied override wins.

    Revenue: 5 above 500,000; 4 from 150,000; 3 from 100,000; 2 from 50,000;
    else 1 (NULL included).  Users: 5 above 20,000; 4 from 10,000; 3 from
    5,000; 2 from 1,000; else 1.
    """
    o = judgements.select("problem_id", "revenue_score_override", "user_score_override")
    df = candidates.join(F.broadcast(o), "problem_id", "left")
    return df.select(
        *CANDIDATE_COLUMNS,
        F.coalesce("revenue_score_override",
                   _band(F.col("revenue_impact_ceiling"), config.REVENUE_SCORE_BANDS)).cast("int")
        .alias("revenue_impact_score"),
        F.coalesce("user_score_override",
                   _band(F.col("users_impacted"), config.USER_SCORE_BANDS)).cast("int")
        .alias("user_impact_score"),
    )


PRIORITY_COLUMNS = ["priority_rank", "problem_id", "problem", "category", "severity",
                    "revenue_impact_ceiling", "revenue_impact_conservative", "users_impacted",
                    "finding_detail", "recommendation", "revenue_impact_score", "user_impact_score",
                    "ease_of_fix_score", "priority_score"]


def priority_table(scores: DataFrame, weights=config.PRIORITY_WEIGHTS) -> DataFrame:
    """Weighted priority score (exact, 2 places) and a unique rank.

    Ranked by score, then ceiling (NULL first), both descending, then problem_id.
    """
    wr, wu, we = (F.lit(Decimal(w)) for w in weights)
    score = F.round(F.col("revenue_impact_score").cast("decimal(10,0)") * wr
                    + F.col("user_impact_score").cast("decimal(10,0)") * wu
                    + F.col("ease_of_fix_score").cast("decimal(10,0)") * we, 2).cast("decimal(20,2)")
    df = scores.withColumn("priority_score", score).withColumnRenamed(
        "revenue_impact_10pct_scenario", "revenue_impact_conservative")
    w = Window.orderBy(F.desc_nulls_last("priority_score"),
                       F.desc_nulls_first("revenue_impact_ceiling"), F.asc("problem_id"))
    return df.withColumn("priority_rank", F.row_number().over(w).cast("int")) \
        .select(*PRIORITY_COLUMNS).orderBy("priority_rank")


def priority_executive_report(table: DataFrame) -> DataFrame:
    return table.orderBy("priority_rank").select(
        "priority_rank", "problem", "category", "severity",
        money_text(F.col("revenue_impact_ceiling")).alias("revenue_ceiling"),
        "users_impacted", "priority_score", "recommendation")


def priority_score_breakdown(table: DataFrame) -> DataFrame:
    def out_of_five(c):
        return F.concat(F.col(c).cast("string"), F.lit("/5"))

    return table.orderBy("priority_rank").select(
        "priority_rank", "problem", "severity",
        out_of_five("revenue_impact_score").alias("revenue_score"),
        out_of_five("user_impact_score").alias("user_score"),
        out_of_five("ease_of_fix_score").alias("ease_score"),
        F.col("priority_score").alias("total_score"))


def opportunity_by_severity(table: DataFrame) -> DataFrame:
    """Problems and total revenue ceiling per severity, largest first (NULL first)."""
    g = table.groupBy("severity").agg(
        F.count(F.lit(1)).alias("problem_count"),
        F.sum("revenue_impact_ceiling").cast("decimal(20,2)").alias("total_revenue_ceiling"))
    return g.select("severity", "problem_count", "total_revenue_ceiling",
                    money_text(F.col("total_revenue_ceiling")).alias("total_revenue_ceiling_fmt")) \
        .orderBy(F.desc_nulls_first("total_revenue_ceiling"), F.asc_nulls_first("severity"))


def quick_wins(table: DataFrame, min_ease: int = config.QUICK_WIN_MIN_EASE) -> DataFrame:
    """Problems with ease of fix of at least `min_ease`, keeping their overall rank."""
    return table.filter(F.col("ease_of_fix_score") >= min_ease).orderBy("priority_rank").select(
        "priority_rank", "problem", "category", "ease_of_fix_score",
        money_text(F.col("revenue_impact_ceiling")).alias("revenue_ceiling"), "recommendation")
