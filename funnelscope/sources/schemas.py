"""Declared schemas of the raw shop tables and the two parameter tables."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

USERS = StructType([
    StructField("user_id", StringType()),
    StructField("signup_date", TimestampNTZType()),
    StructField("country", StringType()),
    StructField("device_type", StringType()),
    StructField("traffic_source", StringType()),
])

EVENTS = StructType([
    StructField("event_id", StringType()),
    StructField("user_id", StringType()),
    StructField("event_name", StringType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("product_id", StringType()),
])

ORDERS = StructType([
    StructField("order_id", StringType()),
    StructField("user_id", StringType()),
    StructField("order_amount", DecimalType(10, 2)),
    StructField("payment_status", StringType()),
    StructField("order_timestamp", TimestampNTZType()),
])

SCENARIO_PARAMS = StructType([
    StructField("scenario_id", LongType()),
    StructField("scenario_name", StringType()),
    StructField("ease_of_fix", StringType()),
    StructField("rate", DecimalType(6, 4)),
    StructField("segment", StringType()),
    StructField("target_segment", StringType()),
])

PROBLEM_JUDGEMENTS = StructType([
    StructField("problem_id", LongType()),
    StructField("category", StringType()),
    StructField("ease_of_fix_score", IntegerType()),
    StructField("severity", StringType()),
    StructField("recommendation", StringType()),
    StructField("revenue_score_override", IntegerType()),
    StructField("user_score_override", IntegerType()),
])

# Table name in storage -> declared schema.
SHOP_TABLES = {
    "shop_users": USERS,
    "shop_events": EVENTS,
    "shop_orders": ORDERS,
    "scenario_params": SCENARIO_PARAMS,
    "problem_judgements": PROBLEM_JUDGEMENTS,
}
