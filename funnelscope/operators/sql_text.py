"""Helpers that write DuckDB SQL text for the reference queries.

The reference queries state each result in plain SQL over tables named
shop_users, shop_events, shop_orders, scenario_params and problem_judgements.
Ratios are rounded half away from zero with integer division on HUGEINT, the
same rule as `funnelscope.functions.exact`, because DuckDB divides decimals as
doubles.  Money is carried in integer cents.
"""

from __future__ import annotations


def rdiv(n: str, d: str, scale: int) -> str:
    """n / d rounded half away from zero to `scale` places; NULL when d is 0."""
    N, D = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    q = f"((2 * abs({N}) * {10**scale} + abs({D})) // (2 * abs({D})))"
    signed = f"(CASE WHEN ({N} < 0) <> ({D} < 0) THEN -1 ELSE 1 END) * {q}"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return (f"CAST(CASE WHEN {D} = 0 THEN NULL ELSE CAST({signed} AS DECIMAL(38,0)) * {unit} END "
            f"AS DECIMAL(20,{scale}))")


def pct(a: str, b: str) -> str:
    """100 * a / b for integer counts or integer cents."""
    return rdiv(f"100 * CAST(({a}) AS HUGEINT)", b, 2)


def cents(x: str) -> str:
    """A 2-place amount as integer cents."""
    return f"CAST(({x}) * 100 AS HUGEINT)"


def money(c: str) -> str:
    """Integer cents as decimal(20,2)."""
    return f"CAST(CAST(({c}) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))"


def money_text(x: str) -> str:
    return f"CASE WHEN ({x}) IS NULL THEN NULL ELSE '$' || format('{{:,.2f}}', ({x})) END"


def with_ctes(*ctes: str, select: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + select
