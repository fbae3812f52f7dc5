"""Raw tables are read with their declared schema, or the read fails."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from funnelscope.sources.io import SchemaMismatch, check_every_file, read_table
from funnelscope.sources.schemas import USERS


def _users(spark):
    return spark.createDataFrame(
        [("u1", "2024-01-02 03:04:05", "DE", "mobile", "ads", "extra")],
        "user_id string, signup_date string, country string, device_type string, "
        "traffic_source string, note string",
    ).withColumn("signup_date", F.to_timestamp_ntz("signup_date"))


def test_declared_columns_only(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="funnelscope-sources-"), "users")
    _users(spark).write.parquet(path)
    df = read_table(spark, path, USERS, "shop_users")
    assert df.columns == [f.name for f in USERS.fields]
    assert [f.dataType for f in df.schema.fields] == [f.dataType for f in USERS.fields]
    assert df.count() == 1


def test_wrong_type_or_missing_column_fails(spark):
    root = tempfile.mkdtemp(prefix="funnelscope-sources-")
    wrong = os.path.join(root, "wrong")
    _users(spark).withColumn("signup_date", F.lit("not a time")).write.parquet(wrong)
    with pytest.raises(SchemaMismatch, match="signup_date"):
        read_table(spark, wrong, USERS, "shop_users")
    missing = os.path.join(root, "missing")
    _users(spark).drop("country").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="missing column country"):
        read_table(spark, missing, USERS, "shop_users")


def test_one_bad_file_among_good_ones_fails(spark):
    root = tempfile.mkdtemp(prefix="funnelscope-sources-")
    good = _users(spark).repartition(1)
    for name, other in (("lacks", good.drop("country")),
                        ("differs", good.withColumn("country", F.lit(7)))):
        path = os.path.join(root, name)
        good.write.parquet(path)
        check_every_file(spark, path, USERS, "shop_users")
        other.write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch, match="country"):
            check_every_file(spark, path, USERS, "shop_users")
