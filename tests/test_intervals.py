"""Intervals of segment differences against redrawing visitors one draw at a time."""

import numpy as np
import pytest

from funnelscope.operators.intervals import segment_difference_intervals

SCHEMA = ("user_id string, device_type string, traffic_source string, country string, "
          "did_payment int, revenue decimal(20,2)")


@pytest.fixture(scope="module")
def visitors(spark):
    """Invented visitors: one in three on mobile, who pay less often; a third of the countries is NULL."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        paid = int(rng.random() < (0.2 if i % 3 == 0 else 0.4))
        rows.append((f"u{i}", "mobile" if i % 3 == 0 else "desktop", "direct", None if i % 3 == 1 else "DE", paid,
                     round(float(rng.exponential(80)) * paid, 2)))
    return [(*r[:5], f"{r[5]:.2f}") for r in rows]


def test_ends_lie_at_their_percentiles(spark, visitors):
    table = spark.createDataFrame(visitors, SCHEMA.replace("decimal(20,2)", "string")).selectExpr(
        "* except (revenue)", "cast(revenue as decimal(20,2)) as revenue")
    found = {tuple(r)[:3]: r for r in segment_difference_intervals(table).collect()}
    assert len(found) == 10 and sum(r.users for r in found.values()) == 600 * 3 * 2
    again = segment_difference_intervals(table.repartition(5, "revenue")).collect()
    assert {tuple(r)[:3]: r for r in again} == found

    # A single source has nobody to compare with.
    alone = found["traffic_source", "direct", "conversion"]
    assert (alone.rest_mean, alone.diff_low, alone.diff_high) == (None, None, None)

    rng = np.random.default_rng(1)
    drawn = rng.integers(0, len(visitors), (20_000, len(visitors)))
    for column, dimension, value in ((1, "device_type", "mobile"), (3, "country", None)):
        inside = np.array([v[column] == value for v in visitors])[drawn]
        for metric, numbers in (("conversion", [v[4] for v in visitors]),
                                ("revenue_per_visitor", [float(v[5]) for v in visitors])):
            x = np.array(numbers, float)[drawn]
            differences = (x * inside).sum(1) / inside.sum(1) - (x * ~inside).sum(1) / (~inside).sum(1)
            row = found[dimension, value, metric]
            assert 0.01 <= (differences <= row.diff_low).mean() <= 0.04
            assert 0.96 <= (differences <= row.diff_high).mean() <= 0.99
