"""Sales copies laid out by key, lookups in them, and samples."""

import pytest
from pyspark.sql import functions as F

from kassa.plans import layout
from kassa.sources import tables
from kassa.sources.storage import cluster_table, read_table
from tests.conftest import data_dir, norm_rows, sort_key


def rows_of(df):
    return sorted(norm_rows(df.collect()), key=sort_key)


@pytest.mark.parametrize("key", ["branch_key", "product_key"])
def test_a_lookup_in_a_clustered_copy_needs_few_files(spark, scratch_dir, key):
    """Every third sale is given one key here, to make it a hot one."""
    sales = tables.sales(spark, data_dir("sf0.01"))
    hot = layout.busiest_key(sales, key)
    sales = sales.withColumn(key, F.when(F.col("sale_id") % 3 == 0, F.lit(hot)).otherwise(F.col(key)))
    copy = cluster_table(sales, scratch_dir, key, ("sale_id", "sold_at"), files=12)
    files = (copy.groupBy(F.input_file_name().alias("file"))
             .agg(F.min(key).alias("low"), F.max(key).alias("high"), F.count(F.lit(1)).alias("n")).collect())
    assert len(files) == 12 and max(f["n"] for f in files) < 2 * sales.count() / 12

    def opened(value):
        return sum(f["low"] is not None and f["low"] <= value <= f["high"] for f in files)

    others = [r[0] for r in sales.select(key).where(F.col(key).isNotNull() & (F.col(key) != hot))
              .distinct().collect()]
    assert 4 <= opened(hot) <= 7  # its third of the rows is spread over several files
    assert sum(map(opened, others)) <= len(others) + 12  # a border between files may split a key
    for value in (hot, min(others), max(others)):
        found = layout.sales_of(read_table(spark, scratch_dir), key, value)
        assert rows_of(found) == rows_of(layout.sales_of(sales, key, value))


def test_a_clustered_copy_is_replaced(spark, scratch_dir):
    sales = tables.sales(spark, data_dir("sf0.001"))
    layout.cluster_sales(sales, scratch_dir, "branch_key")
    assert rows_of(read_table(spark, scratch_dir)) == rows_of(sales)
    fewer = sales.where("sale_id % 2 = 0")
    layout.cluster_sales(fewer, scratch_dir, "branch_key")
    assert rows_of(read_table(spark, scratch_dir)) == rows_of(fewer)


def test_samples_hold_their_share_of_rows(spark):
    sales = tables.sales(spark, data_dir("sf0.01"))
    n = sales.count()
    spread = (n * 0.01 * 0.99) ** 0.5
    samples = [layout.sample_sales(sales, 0.01, seed) for seed in (1, 2, 3)]
    for sample in samples:
        assert abs(sample.count() - n * 0.01) < 5 * spread
        assert sample.exceptAll(sales).isEmpty()
    assert rows_of(samples[0]) != rows_of(samples[1])
    assert rows_of(samples[0]) == rows_of(layout.sample_sales(sales, 0.01, 1))
