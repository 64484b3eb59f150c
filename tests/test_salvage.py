"""The job on unclean tables and the job from an export's raw CSV lines."""

import pytest
from pyspark.sql import functions as F

from kassa import schema
from kassa.operators.rules import PRODUCT_RULES, SALE_RULES, LoadRejected
from kassa.plans import loading, salvage
from kassa.sources import tables
from kassa.sources.storage import read_table
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_row_is_stored_or_set_aside(spark, scratch_dir, scale):
    folder = data_dir(scale)
    counts = salvage.salvage_run(spark, folder, scratch_dir)
    assert_same(counts, duck(folder), salvage.SALVAGE_RUN_SQL)
    rows = {(r["table_name"], r["outcome"]): r["row_count"] for r in counts.collect()}
    for name, rules, read in loading.LOAD_ORDER:
        kept = read_table(spark, f"{scratch_dir}/tables/{name}")
        aside = read_table(spark, f"{scratch_dir}/quarantine/{name}")
        assert kept.count() == rows[name, "stored"]
        assert aside.where("rule IS NULL").isEmpty()
        left = aside.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
        assert kept.count() + left == read(spark, folder).count()
    assert read_table(spark, f"{scratch_dir}/reports/top_stores").count() > 0


def test_outcomes_of_products(spark):
    rows = [(1, "a", "x"), (1, "a", "x"),  # stored and its repeat
            (2, "b", "x"), (2, "c", "x"),  # share an id
            (3, "d", "x"), (None, "d", "x"), (None, "d", "x"),  # share a key
            (4, "e", None), (4, "f", "x"),  # the invalid row is no rival
            (None, "g", ""), (None, "h", "")]  # missing ids don't clash
    df = spark.createDataFrame(rows, "product_id long, product_key string, product_name string")
    got = {(r["product_id"], r["product_key"]): (r["outcome"], r["copies"], r["rule"])
           for r in salvage.judge(df, PRODUCT_RULES).collect()}
    assert got == {
        (1, "a"): ("stored", 2, None),
        (2, "b"): ("conflict", 1, "product_id repeated"),
        (2, "c"): ("conflict", 1, "product_id repeated"),
        (3, "d"): ("conflict", 1, "product_key repeated"),
        (None, "d"): ("conflict", 2, "product_key repeated"),
        (4, "e"): ("invalid", 1, "product_name missing"),
        (4, "f"): ("stored", 1, None),
        (None, "g"): ("stored", 1, None),
        (None, "h"): ("stored", 1, None)}


def test_whole_job_from_csv_lines(spark, scratch_dir):
    folder = data_dir("sf0.01")
    lines = tables.export_csv_lines(spark, folder)
    done = loading.retail_lines_run(spark, lines, scratch_dir)
    assert done.count() == 13
    loaded = done.where(F.col("output").isin([name for name, *_ in loading.LOAD_ORDER]))
    assert_same(loaded, duck(folder), loading.LOAD_EXPORT_LINES_SQL)
    sales = read_table(spark, f"{scratch_dir}/tables/sales")
    assert sales.schema == schema.STORED_SALES_SCHEMA

    # A branch line with a field too many, made up here, leaves branches and all later ones empty.
    broken = lines.withColumn("line", F.when(
        F.col("file_name") == "t_branches.csv", F.concat("line", F.lit(",x"))).otherwise(
        F.col("line")))
    with pytest.raises(LoadRejected, match="wrong number of fields"):
        loading.load_export_lines(spark, broken, f"{scratch_dir}/tables")
    assert read_table(spark, f"{scratch_dir}/tables/cities").count() > 0
    for name in ("branches", "products", "sales", "sales_by_branch", "sales_by_product"):
        assert read_table(spark, f"{scratch_dir}/tables/{name}").isEmpty()


def test_whole_sales_are_not_shuffled_to_find_shared_ids(spark):
    sales = tables.sales(spark, data_dir("sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = salvage.judge(sales, SALE_RULES)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
