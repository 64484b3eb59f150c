"""Rankings and profiles against their SQL statements, in row order, on two scales and the
table copy with NULLs, repeated rows and unknown keys."""

import os

import pytest

from kassa.plans import reports
from kassa.sources import tables
from kassa.sources.storage import register_stored, replace_table
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (reports.top_stores_job, reports.TOP_STORES_SQL),
    (reports.top_warehouses_job, reports.TOP_WAREHOUSES_SQL),
    (reports.top_warehouse_products_job, reports.TOP_WAREHOUSE_PRODUCTS_SQL),
    (reports.top_store_products_job, reports.TOP_STORE_PRODUCTS_SQL),
    (reports.top_cities_job, reports.TOP_CITIES_SQL),
    (reports.peak_weekday_and_hour_job, reports.PEAK_WEEKDAY_AND_HOUR_SQL),
    (reports.sales_by_hour_job, reports.SALES_BY_HOUR_SQL),
    (reports.sales_by_weekday_job, reports.SALES_BY_WEEKDAY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, job, sql):
    tables_dir = data_dir(scale)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, ordered=True)


def test_profiles_share_one_total(spark):
    tables_dir = data_dir("odd")
    sales = tables.sales(spark, tables_dir)
    by_hour = reports.sales_by_hour(sales).agg({"units": "sum"}).first()[0]
    by_dow = reports.sales_by_weekday(sales).agg({"units": "sum"}).first()[0]
    assert by_hour == by_dow


@pytest.mark.parametrize("job,sql", [(reports.top_stores_job, reports.TOP_STORES_SQL),
                                     (reports.sales_by_hour_job, reports.SALES_BY_HOUR_SQL)])
def test_sql_over_the_tables_gives_the_same_report(spark, job, sql):
    tables_dir = data_dir("odd")
    got = tables.run_sql(spark, tables_dir, sql).collect()
    assert got == job(spark, tables_dir).collect()


def test_sql_over_stored_tables(spark, scratch_dir):
    sales = tables.sales(spark, data_dir("odd"))
    path = os.path.join(scratch_dir, "sales")
    replace_table(sales.where("quantity > 1"), path)
    register_stored(spark, {"stored_sales": path})
    got = spark.sql("SELECT count(*) FROM stored_sales").first()[0]
    assert got == sales.where("quantity > 1").count()
