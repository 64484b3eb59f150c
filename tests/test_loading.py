"""All-or-nothing loads: rejection cases, values that must load, the full refresh and the
whole job on a copy of the tables cleaned by Spark."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassa import schema
from kassa.operators.rules import (
    BRANCH_RULES,
    CITY_RULES,
    PRODUCT_RULES,
    SALE_RULES,
    LoadRejected,
    quantity_overflows,
    too_long,
)
from kassa.plans import loading
from kassa.sources import tables
from kassa.sources.storage import read_table
from tests.conftest import data_dir

CITY_SCHEMA = "city_id bigint, city_key string, city_name string"
BRANCH_SCHEMA = ("branch_id bigint, branch_key string, branch_name string, city_key string, "
                 "short_name string, region string")
PRODUCT_SCHEMA = "product_id bigint, product_key string, product_name string"

CITIES = [(0, "c1", "Владивосток"), (1, "c2", "Хабаровск"), (2, "c3", "No branches")]
BRANCHES = [
    (0, "b1", "North Store", "c1", "North", "East"),
    (1, "b2", "North Depot", "c1", "North", "East"),
    (2, "b3", "South Store", "c2", None, "East"),
    (3, "b4", "South Store", "c9", "Lost", None),
    (4, "b5", "Idle", "c2", "", "East"),
]
PRODUCTS = [(0, "p1", 'TV 15", black'), (1, "p2", "Cable"), (2, "p3", "Mouse")]


def _sale(i, ts, b, p, q, price):
    t = dt.datetime.fromisoformat(ts) if ts else None
    return (i, t, b, p, None if q is None else Decimal(q), None if price is None else Decimal(price))


SALES = [
    _sale(0, "2024-01-07 10:00:00", "b1", "p1", "5", "100.50"),
    _sale(1, "2024-01-07 18:30:00", "b2", "p1", "4", "100.50"),
    _sale(2, "2024-01-07 00:00:00", "b1", "p2", "2.5", "9.99"),
    _sale(3, "2024-01-08 18:00:00", "b3", "p2", "-2.5", "9.99"),
    _sale(4, None, "b9", None, None, None),
]


def _load(spark, rows, ddl, rules, path):
    return loading.load_table(spark.createDataFrame(rows, ddl), rules, path)


def test_values_load_unchanged_but_rounded(spark, scratch_dir):
    sales = spark.createDataFrame(SALES, schema.EXPORTED_SALES_SCHEMA)
    stored = loading.load_table(sales, SALE_RULES, os.path.join(scratch_dir, "sales"))
    assert stored.schema == schema.STORED_SALES_SCHEMA
    q = {r["sale_id"]: r["quantity"] for r in stored.collect()}
    assert q[2] == Decimal(3) and q[3] == Decimal(-3) and q[4] is None
    products = _load(spark, PRODUCTS + [(None, "p4", ""), (None, "p5", "x")], PRODUCT_SCHEMA,
                     PRODUCT_RULES, os.path.join(scratch_dir, "products"))
    assert products.count() == 5


def test_trailing_spaces_are_cut_not_rejected(spark, scratch_dir):
    name = "Ж" * 50
    rows = BRANCHES + [(5, "b6", name + "   ", "c1", "x", None)]
    stored = _load(spark, rows, BRANCH_SCHEMA, BRANCH_RULES, os.path.join(scratch_dir, "b"))
    got = stored.where("branch_key = 'b6'").first()["branch_name"]
    assert got == name


@pytest.mark.parametrize(
    "rows,ddl,rules,rule",
    [
        (CITIES + [(3, "c1", "Again")], CITY_SCHEMA, CITY_RULES, "city_key repeated"),
        (CITIES + [(3, None, "Keyless")], CITY_SCHEMA, CITY_RULES, "city_key missing"),
        (CITIES + [(0, "c4", "Same id")], CITY_SCHEMA, CITY_RULES, "city_id repeated"),
        (PRODUCTS + [(6, "p7", None)], PRODUCT_SCHEMA, PRODUCT_RULES, "product_name missing"),
        (BRANCHES + [(5, "b6", "Ж" * 51, "c1", None, None)], BRANCH_SCHEMA, BRANCH_RULES,
         "branch_name longer than 50"),
        (PRODUCTS + [(32768, "p7", "Big")], PRODUCT_SCHEMA, PRODUCT_RULES,
         "product_id out of range"),
    ],
)
def test_rejected_load_keeps_previous_table(spark, scratch_dir, rows, ddl, rules, rule):
    path = os.path.join(scratch_dir, rules.name)
    good = [r for r in rows[:-1]]
    _load(spark, good, ddl, rules, path)
    with pytest.raises(LoadRejected) as err:
        _load(spark, rows, ddl, rules, path)
    assert rule in err.value.violations
    assert read_table(spark, path).count() == len(good)


@pytest.mark.parametrize(
    "extra,rule",
    [
        (_sale(0, "2024-01-07 10:00:00", "b1", "p1", "1", "1"), "sale_id repeated"),
        (_sale(11, "2024-01-07 10:00:00", "b1", "p1", "9999.5", "1"),
         "quantity overflows four digits"),
        (_sale(2147483648, "2024-01-07 10:00:00", "b1", "p1", "1", "1"), "sale_id out of range"),
        (_sale(12, "2024-01-07 10:00:00", "b" * 37, "p1", "1", "1"), "branch_key longer than 36"),
    ],
)
def test_rejected_sales(spark, scratch_dir, extra, rule):
    sales = spark.createDataFrame(SALES + [extra], schema.EXPORTED_SALES_SCHEMA)
    with pytest.raises(LoadRejected) as err:
        loading.load_table(sales, SALE_RULES, os.path.join(scratch_dir, "sales"))
    assert rule in err.value.violations


def test_refresh_stops_at_first_rejected_table(spark, scratch_dir):
    # The table copy with planted faults has over-long branch names.
    with pytest.raises(LoadRejected) as err:
        loading.load_all_tables(spark, data_dir("odd"), scratch_dir)
    assert err.value.table == "branches"
    counts = {n: read_table(spark, os.path.join(scratch_dir, n)).count()
              for n in ("cities", "branches", "products", "sales")}
    assert counts["cities"] > 0
    assert counts["branches"] == counts["products"] == counts["sales"] == 0


def _clean_copy(spark, source, target):
    """Write the tables without the rows that break a rule, so every load passes."""
    cities = tables.cities(spark, source)
    cities.write.parquet(os.path.join(target, "t_cities.parquet"))
    branches = tables.branches(spark, source)
    long_text = None
    for c, n in BRANCH_RULES.lengths.items():
        cond = F.coalesce(too_long(c, n), F.lit(False))
        long_text = cond if long_text is None else long_text | cond
    branches.where(~long_text).write.parquet(os.path.join(target, "t_branches.parquet"))
    tables.products(spark, source).where("product_name IS NOT NULL").write.parquet(
        os.path.join(target, "t_products.parquet"))
    sales = tables.sales(spark, source).where(~quantity_overflows("quantity"))
    first = sales.groupBy("sale_id").agg(F.min_by(F.struct("*"), "sold_at").alias("r"))
    first.select("r.*").write.parquet(os.path.join(target, "t_sales.parquet"))
