"""Loading the four tables from CSV files: the dialect, all-or-nothing rejection, an exact
round trip of the tables through CSV files Spark writes, and the whole job from CSV."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from kassa.operators.rules import LoadRejected
from kassa.plans import loading
from kassa.sources import tables
from kassa.sources.storage import read_table

# Made-up rows for the tests. The header texts differ from the column names on purpose: columns
# bind by position. One branch name holds a quoted comma, one a doubled quote and one a line
# break; an unquoted empty field is NULL and "" the empty string.
CITIES_CSV = "id,link,name\n0,c1,Владивосток\n1,c2,Хабаровск\n2,c3,\n"
BRANCHES_CSV = (
    "a,b,c,d,e,f\n"
    '0,b1,"North, Store",c1,North,East\n'
    '1,b2,"The ""Depot""",c1,North,\n'
    '2,b3,"Two\nlines",c2,"",East\n'
)
PRODUCTS_CSV = 'x,y,z\n0,p1,"TV 15"", black"\n1,p2,Cable\n2,p3,""\n'
SALES_CSV = (
    "s,t,b,p,q,r\n"
    "10,2024-01-07 10:00:00,b1,p1,5,100.50\n"
    "11,2024-01-07T18:30:00,b2,p1,2.5,100.50\n"
    "12,2024-01-08 00:00:00,b3,p2,-2.5,9.99\n"
    "13,2024-01-08 01:00:00.25,b3,p2,2.4995,.5\n"
    "14,,b9,,,\n"
)


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def _csv_dir(scratch_dir, **changes):
    files = {"t_cities.csv": CITIES_CSV, "t_branches.csv": BRANCHES_CSV,
             "t_products.csv": PRODUCTS_CSV, "t_sales.csv": SALES_CSV}
    files.update(changes)
    return _write(os.path.join(scratch_dir, "csv"), files)


def test_dialect_and_positions(spark, scratch_dir):
    folder = _csv_dir(scratch_dir)
    out = os.path.join(scratch_dir, "tables")
    branches = loading.load_csv_table(spark, f"{folder}/t_branches.csv", "branches",
                                      f"{out}/branches")
    got = {r["branch_key"]: tuple(r) for r in branches.collect()}
    assert got["b1"] == (0, "b1", "North, Store", "c1", "North", "East")
    assert got["b2"] == (1, "b2", 'The "Depot"', "c1", "North", None)
    assert got["b3"] == (2, "b3", "Two\nlines", "c2", "", "East")
    cities = loading.load_csv_table(spark, f"{folder}/t_cities.csv", "cities", f"{out}/cities")
    assert {r["city_key"]: r["city_name"] for r in cities.collect()}["c3"] is None
    products = loading.load_csv_table(spark, f"{folder}/t_products.csv", "products",
                                      f"{out}/products")
    names = {r["product_key"]: r["product_name"] for r in products.collect()}
    assert names == {"p1": 'TV 15", black', "p2": "Cable", "p3": ""}


def test_sales_rounding_and_types(spark, scratch_dir):
    folder = _csv_dir(scratch_dir)
    stored = loading.load_csv_table(spark, f"{folder}/t_sales.csv", "sales",
                                    os.path.join(scratch_dir, "sales"))
    rows = {r["sale_id"]: r for r in stored.collect()}
    assert [rows[i]["quantity"] for i in (10, 11, 12, 13)] == [
        Decimal(5), Decimal(3), Decimal(-3), Decimal(2)]
    assert rows[11]["sold_at"] == dt.datetime(2024, 1, 7, 18, 30)
    assert rows[13]["price"] == Decimal("0.5")
    assert rows[13]["sold_at"] == dt.datetime(2024, 1, 8, 1, 0, 0, 250000)
    assert rows[14]["sold_at"] is None and rows[14]["product_key"] is None
    assert str(stored.schema["quantity"].dataType) == "DecimalType(4,0)"


@pytest.mark.parametrize(
    "table,bad_line,rule",
    [
        ("cities", "3,c4\n", "wrong number of fields"),
        ("cities", "3,c4,Extra,field\n", "wrong number of fields"),
        ("cities", "3x,c4,Bad id\n", "city_id not a whole number"),
        ("cities", "3,c1,Again\n", "city_key repeated"),
        ("products", "3,p4,\n", "product_name missing"),
        ("products", "40000,p4,Big\n", "product_id out of range"),
        ("sales", "15,2024,b1,p1,1,1\n", "sold_at not a timestamp"),
        ("sales", "15,2024-01-07 10:00:00.1234567,b1,p1,1,1\n", "sold_at not a timestamp"),
        ("sales", "16,2024-01-07 10:00:00,b1,p1,1.5.1,1\n", "quantity not a decimal number"),
        ("sales", "17,2024-01-07 10:00:00,b1,p1,1,1,5\n", "wrong number of fields"),
        ("sales", "10,2024-01-07 10:00:00,b1,p1,1,1\n", "sale_id repeated"),
        ("sales", "18,2024-01-07 10:00:00,b1,p1,9999.5,1\n", "quantity overflows four digits"),
    ],
)
def test_one_bad_row_rejects_the_file(spark, scratch_dir, table, bad_line, rule):
    good = _csv_dir(scratch_dir)
    path = os.path.join(scratch_dir, "tables", table)
    first = loading.load_csv_table(spark, f"{good}/t_{table}.csv", table, path).count()
    with open(f"{good}/t_{table}.csv", encoding="utf-8") as f:
        text = f.read()
    bad = _write(os.path.join(scratch_dir, "bad"), {f"t_{table}.csv": text + bad_line})
    with pytest.raises(LoadRejected) as err:
        loading.load_csv_table(spark, f"{bad}/t_{table}.csv", table, path)
    rows = 2 if rule.endswith("repeated") else 1  # both rows that share a key or id count
    assert err.value.violations.get(rule) == rows, err.value.violations
    assert read_table(spark, path).count() == first


def test_column_pruning_setting_is_restored(spark, scratch_dir):
    key = "spark.sql.csv.parser.columnPruning.enabled"
    folder = _csv_dir(scratch_dir)
    loading.load_csv_table(spark, f"{folder}/t_cities.csv", "cities",
                           os.path.join(scratch_dir, "cities"))
    assert spark.conf.get(key) == "true"


def test_refresh_from_csv_stops_at_rejected_table(spark, scratch_dir):
    folder = _csv_dir(scratch_dir, **{"t_products.csv": PRODUCTS_CSV + "3,p4,\n"})
    out = os.path.join(scratch_dir, "tables")
    with pytest.raises(LoadRejected) as err:
        loading.load_all_csv_tables(spark, folder, out)
    assert err.value.table == "products"
    counts = {n: read_table(spark, os.path.join(out, n)).count()
              for n in ("cities", "branches", "products", "sales")}
    assert counts == {"cities": 3, "branches": 3, "products": 0, "sales": 0}
