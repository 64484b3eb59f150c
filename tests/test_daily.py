"""The job day by day: its counts, restarts, and deliveries that come one at a time."""

import pytest
from pyspark.sql import functions as F

from kassa import schema
from kassa.plans import daily
from kassa.sources import tables
from kassa.sources.storage import read_table
from tests.conftest import data_dir, norm_rows, sort_key

SALE = list(schema.SALE_COLUMNS)


def rows_of(df):
    return sorted(norm_rows(df.collect()), key=sort_key)


@pytest.fixture()
def small(spark):
    """A few made-up deliveries: a mistyped key, repeats, a typing error and a late rival version."""
    rows = [(None, 1, "branch-one", "1"), (None, 1, "branch-one", "1"), (None, 2, "branch-one", "2"),
            (None, 3, "branch-two", "10000"), *((None, n, "branch-two", str(n)) for n in range(11, 15)),
            ("2024-02-01", 1, "brnach-one", "1"),
            ("2024-02-01", 4, "branch-two", "4"), ("2024-02-02", 2, "branch-one", "7"),
            ("2024-02-02", 3, "branch-two", "3"), ("2024-02-02", 4, " BRANCH-TWO", "4")]
    sales = spark.createDataFrame(rows, "day string, sale_id long, branch_key string, quantity string").select(
        F.col("day").cast("date").alias("delivery_date"), "sale_id",
        F.lit("2024-01-05 10:00:00").cast("timestamp_ntz").alias("sold_at"), "branch_key",
        F.when(F.col("sale_id") > 10, F.col("sale_id").cast("string")).otherwise("tea").alias("product_key"), F.col("quantity").cast("decimal(9,3)").alias("quantity"),
        F.lit(1).cast("decimal(12,2)").alias("price"))
    branches = tables.branches(spark, data_dir("odd")).limit(2).withColumn(
        "branch_key", F.when(F.monotonically_increasing_id() == 0, "branch-one").otherwise("branch-two"))
    products = spark.createDataFrame([("tea",), *((str(n),) for n in range(11, 15))], "product_key string")
    return sales, branches, products, tables.cities(spark, data_dir("odd"))


EXPECTED = {(None, "invalid"): 1, (None, "conflict"): 1, (None, "repeat"): 1, (None, "stored"): 5,
            ("2024-02-01", "repeat"): 1, ("2024-02-01", "stored"): 1,
            ("2024-02-02", "conflict"): 1, ("2024-02-02", "repeat"): 1, ("2024-02-02", "stored"): 1}


def counted(df):
    return {(r[0] and str(r[0]), r[1]): r[2] for r in df.collect() if r[2]}


def test_whole_sales_are_not_shuffled_to_find_their_outcome(spark, scratch_dir, small):
    sales, branches, products, _ = small
    daily.receive(sales, branches, products, scratch_dir)
    daily.merge_latest(spark, scratch_dir)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = daily.judged_rows(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
