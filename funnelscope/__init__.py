"""funnelscope: find where an online shop loses customers and revenue, on Spark.

The library turns three raw tables (users, events, orders) into cleaned tables,
a five-stage purchase funnel, segment and revenue breakdowns, priced
improvement scenarios and a ranked list of problems.  Every operator is a
function from DataFrames to a DataFrame built from Spark SQL expressions, with
exact decimal arithmetic and deterministic tie-breaking.
"""

__version__ = "0.1.0"
