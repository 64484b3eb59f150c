"""Further analyses against their SQL statements; sketches against exact counts."""

import math

import pytest

from kassa.functions import branch_type
from kassa.plans import analytics as an
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (an.top_products_per_store_job, an.TOP_PRODUCTS_PER_STORE_SQL),
    (an.top_products_per_branch_job, an.TOP_PRODUCTS_PER_BRANCH_SQL),
    (an.top_products_per_city_job, an.TOP_PRODUCTS_PER_CITY_SQL),
    (an.units_by_region_job, an.UNITS_BY_REGION_SQL),
    (an.units_by_weekday_hour_job, an.UNITS_BY_WEEKDAY_HOUR_SQL),
    (an.units_by_branch_type_job, an.UNITS_BY_BRANCH_TYPE_SQL),
    (an.peak_hour_per_branch_job, an.PEAK_HOUR_PER_BRANCH_SQL),
    (an.peak_weekday_per_city_job, an.PEAK_WEEKDAY_PER_CITY_SQL),
    (an.returns_by_product_job, an.RETURNS_BY_PRODUCT_SQL),
    (an.daily_units_by_branch_job, an.DAILY_UNITS_BY_BRANCH_SQL),
    (an.rolling_7day_units_by_branch_job, an.ROLLING_7DAY_UNITS_BY_BRANCH_SQL),
    (an.branch_rank_in_city_job, an.BRANCH_RANK_IN_CITY_SQL),
    (an.pareto_product_share_job, an.PARETO_PRODUCT_SHARE_SQL),
    (an.revenue_by_city_job, an.REVENUE_BY_CITY_SQL),
    (an.monthly_units_by_city_job, an.MONTHLY_UNITS_BY_CITY_SQL),
    (an.units_by_hour_per_city_job, an.UNITS_BY_HOUR_PER_CITY_SQL),
    (an.top_products_with_names_job, an.TOP_PRODUCTS_WITH_NAMES_SQL),
    (an.top_cities_by_name_job, an.TOP_CITIES_BY_NAME_SQL),
    (an.price_range_by_product_job, an.PRICE_RANGE_BY_PRODUCT_SQL),
    (an.branch_activity_summary_job, an.BRANCH_ACTIVITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analysis_matches_sql(spark, scale, job, sql):
    tables_dir = data_dir(scale)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_distinct_estimates_within_five_percent(spark):
    tables_dir = data_dir("odd")
    exact = dict(duck(tables_dir).sql(
        "SELECT branch_key, COUNT(DISTINCT product_key) FROM t_sales GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in an.approx_distinct_products_per_branch_job(spark, tables_dir)
           .collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n + 0.5, (key, got[key], n)


def test_heavy_products_meet_the_bounds(spark):
    tables_dir = data_dir("odd")
    con = duck(tables_dir)
    n = con.sql("SELECT COUNT(*) FROM t_sales").fetchall()[0][0]
    exact = dict(con.sql("SELECT product_key, COUNT(*) FROM t_sales "
                         "WHERE product_key IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in an.approx_heavy_products_job(spark, tables_dir).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    for k, est in got.items():
        assert exact[k] >= 0.009 * n and abs(est - exact[k]) <= 0.001 * n


def test_quantity_percentiles_within_rank_tolerance(spark):
    tables_dir = data_dir("odd")
    rows = duck(tables_dir).sql("""
        SELECT b.city_key, CAST(ROUND(s.quantity, 0) AS BIGINT) AS v FROM t_sales s
        JOIN t_branches b ON s.branch_key = b.branch_key JOIN t_cities c ON c.city_key = b.city_key
        WHERE s.quantity IS NOT NULL""").fetchall()
    values = {}
    for city, v in rows:
        values.setdefault(city, []).append(v)
    got = {r[0]: (r[1], r[2]) for r in
           an.approx_quantity_percentiles_by_city_job(spark, tables_dir).collect()}
    assert set(got) == set(values)
    for city, vs in values.items():
        vs.sort()
        m = len(vs)
        for p, est in zip((0.5, 0.95), got[city]):
            target = p * (m - 1)
            lo, hi = math.floor(target - 0.01 * m), math.ceil(target + 0.01 * m)
            assert est in vs[max(lo, 0): hi + 1], (city, p, est)


def test_branch_type_of_odd_names(spark):
    # Made-up branch names: the kind precedes the short name; without a usable short name the
    # first word is taken.
    rows = [
        ("Магазин Северный ТЦ Орбита", "Северный ТЦ Орбита", "Магазин"),
        ("Пункт выдачи Северный", "Северный", "Пункт выдачи"),
        ("Склад Северный, корпус 4", "Северный", "Склад"),
        ("Интернет-склад Главный", None, "Интернет-склад"),
        ("Склад Южный", "", "Склад"),
        ("Южный", "Южный", "Южный"),
        ("Магазин Восток", "Запад", "Магазин"),
        (None, "Запад", None),
    ]
    df = spark.createDataFrame(rows, "branch_name string, short_name string, want string")
    got = [(r["got"], r["want"]) for r in df.select(branch_type().alias("got"), "want").collect()]
    assert all(g == w for g, w in got), got
