"""Physical plans and invariants: built-in expressions only, top lists without full sorts, one
scan of the sales for the two peaks, pruned scans, and results that depend neither on how the
sales are partitioned nor on the session time zone."""

import re

import pytest

from kassa.plans import reports
from kassa.sources import tables
from tests.conftest import data_dir

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas")

REPORT_JOBS = [
    reports.top_stores_job,
    reports.top_warehouses_job,
    reports.top_warehouse_products_job,
    reports.top_store_products_job,
    reports.top_cities_job,
    reports.peak_weekday_and_hour_job,
    reports.sales_by_hour_job,
    reports.sales_by_weekday_job,
]

TOP_JOBS = REPORT_JOBS[:5]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", REPORT_JOBS, ids=[j.__name__ for j in REPORT_JOBS])
def test_reports_run_without_python(spark, capsys, job):
    plan = _plan(job(spark, data_dir("odd")), capsys)
    assert not PYTHON_NODES.search(plan)


@pytest.mark.parametrize("job", TOP_JOBS, ids=[j.__name__ for j in TOP_JOBS])
def test_top_lists_take_ordered_without_full_sort(spark, capsys, job):
    plan = _plan(job(spark, data_dir("odd")), capsys)
    assert "TakeOrderedAndProject" in plan


def test_two_peaks_scan_the_sales_once(spark, capsys):
    plan = _plan(reports.peak_weekday_and_hour_job(spark, data_dir("odd")), capsys)
    scans = re.findall(r"\(\d+\) Scan parquet", plan)
    assert len(scans) == 1, plan


def test_sales_scan_reads_only_needed_columns(spark, capsys):
    plan = _plan(reports.top_stores_job(spark, data_dir("odd")), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    sales_schema = next(s for s in schemas if "quantity" in s)
    assert "price" not in sales_schema and "sold_at" not in sales_schema


def test_results_do_not_depend_on_the_session_time_zone(spark):
    sales = tables.sales(spark, data_dir("odd"))
    before = spark.conf.get("spark.sql.session.timeZone")
    base = (reports.sales_by_hour(sales).collect(), reports.sales_by_weekday(sales).collect())
    try:
        for zone in ("UTC", "Asia/Vladivostok", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = (reports.sales_by_hour(sales).collect(),
                   reports.sales_by_weekday(sales).collect())
            assert got == base, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
