"""Compare a Spark result with a DuckDB reference query over the same files."""

from __future__ import annotations

import duckdb

SHOP_TABLES = ["shop_users", "shop_events", "shop_orders", "scenario_params", "problem_judgements"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    rows = [tuple(r) for r in rel.fetchall()]
    con.close()
    return cols, rows


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalise(rows):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows), key=_key)


def assert_same(df, data_dir: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        got_n = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in got]
        exp_n = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in expected]
    else:
        got_n, exp_n = normalise(got), normalise(expected)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    for g, e in zip(got_n, exp_n):
        assert g == e, (g, e)
