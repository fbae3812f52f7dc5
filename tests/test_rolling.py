"""Rolling visitor estimates against exact counts, and summaries of batches against those of all events."""

from funnelscope.operators import rolling
from funnelscope.operators.cube_sql import EXACT_ROLLING_VISITORS
from funnelscope.plans import jobs
from tests.compare import duckdb_rows


def test_estimates_are_close_to_exact_counts(spark, sf_mid):
    found = {r[0]: r[1:] for r in jobs.rolling_visitors(spark, sf_mid).collect()}
    exact = {r[0]: r[1:] for r in duckdb_rows(sf_mid, EXACT_ROLLING_VISITORS)[1]}
    assert found.keys() == exact.keys() and len(exact) > 300
    for day, counts in exact.items():
        for estimate, count in zip(found[day], counts):
            assert abs(estimate - count) <= (0.05 * count if count >= 20 else 0), (day, estimate, count)


def test_days_without_visits_count_and_batches_add_up(spark):
    """Invented visits: the same user on several days, and a gap of three weeks."""
    rows = [("u1", "2024-01-01"), ("u1", "2024-01-03"), ("u2", "2024-01-03"), ("u3", "2024-01-25"), ("u4", None)]
    events = spark.createDataFrame(rows, "user_id string, at string").selectExpr(
        "user_id", "'visit' as event_name", "cast(at as timestamp_ntz) as timestamp")
    whole = rolling.visitor_days(events)
    parts = rolling.visitor_days(events.where("user_id = 'u1'")).union(rolling.visitor_days(events))
    for days in (whole, parts):
        found = {str(r.day): tuple(r)[1:] for r in rolling.rolling_visitors(days).collect()}
        assert found == {"2024-01-01": (1, 1, 1), "2024-01-03": (2, 2, 2), "2024-01-25": (1, 1, 3)}
    assert rolling.rolling_visitors(whole.limit(0)).count() == 0
