"""Missing days, rhythm changes, classes by period and repaired keys."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kassa.plans import periods, repair, rhythm
from kassa.sources import tables
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missing_days(spark, scale):
    assert_same(rhythm.missing_sales_days_job(spark, data_dir(scale)), duck(data_dir(scale)),
                rhythm.MISSING_SALES_DAYS_SQL)


def test_a_silent_last_week_and_a_branch_of_one_day(spark):
    days = [("a", 1), ("a", 1), ("a", 2), ("a", 5), ("b", 12), ("c", 3), (None, 20), ("d", None)]
    sales = spark.createDataFrame([(b, d and dt.datetime(2024, 1, d, 23)) for b, d in days],
                                  "branch_key string, sold_at timestamp_ntz")
    got = sorted((r[0], r[1].day, r[2].day, r[3]) for r in rhythm.missing_sales_days(sales).collect())
    assert got == [("a", 3, 4, 2), ("a", 6, 12, 7), ("c", 4, 12, 9)]
    assert rhythm.missing_sales_days(sales.limit(0)).count() == 0


def test_rhythm_changes_are_found_and_few_are_false(spark):
    till = tables.till_sales(spark, data_dir("sf0.1")).withColumn(  # several branches together keep
        "branch_key", F.expr("string(pmod(hash(branch_key), 80))"))  # a rhythm too, with more rows
    week = F.date_trunc("week", "sold_at")
    counts = till.groupBy("branch_key", week.alias("w")).count().where("count >= 50")
    judged = counts.alias("a").join(counts.alias("b"), F.expr(
        "a.branch_key = b.branch_key AND a.w = b.w + INTERVAL 7 DAYS")).count()
    assert judged >= 150
    assert rhythm.rhythm_changes(till).count() <= 0.03 * judged

    # From the fifth week on, all sales come six hours later within their day.
    turn = F.lit(dt.date(2025, 12, 1))
    later = F.when(F.hour("sold_at") >= 18, F.expr("sold_at - INTERVAL 18 HOURS")).otherwise(
        F.expr("sold_at + INTERVAL 6 HOURS"))
    moved = till.withColumn("sold_at", F.when(F.to_date("sold_at") >= turn, later).otherwise(F.col("sold_at")))
    due = counts.where("w IN (TIMESTAMP_NTZ'2025-11-24', TIMESTAMP_NTZ'2025-12-01')").groupBy(
        "branch_key").count().where("count = 2").count()
    found = rhythm.rhythm_changes(moved).where(F.col("week_start") == turn).count()
    assert due >= 20 and found >= 0.95 * due


def test_classes_by_period(spark):
    folder = data_dir("odd")
    assert_same(periods.product_classes_by_period_job(spark, folder), duck(folder),
                periods.PRODUCT_CLASSES_BY_PERIOD_SQL)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repaired_keys_equal_a_full_comparison(spark):
    draw = random.Random(7)
    known = ["".join(draw.choice("ab1") for _ in range(draw.choice([1, 2, 5, 8, 12]))) for _ in range(80)]
    known += [known[-1] + "x", "Same", "SAME", "о-кириллица"]
    unknown = ["", " ", "same", "o-кириллица", *known[:5]]
    for key in known * 2:  # keys with mistakes made up for the test
        for _ in range(draw.randint(1, 3)):
            at = draw.randrange(len(key) + 1)
            key = key[:at] + draw.choice(["", "a", "Z"]) + key[at + draw.randint(0, 1):]
        unknown.append(draw.choice([key, key.upper(), f" {key} "]))
    sales = spark.createDataFrame([(k, None) for k in unknown] + [(None, "p")],
                                  "branch_key string, product_key string")
    branches = spark.createDataFrame([(k,) for k in known], "branch_key string")
    products = spark.createDataFrame([("p",)], "product_key string")
    got = {r["key_value"]: (r["known_key"], r["distance"], r["row_count"])
           for r in repair.repaired_keys(sales, branches, products).collect()}
    plain = lambda k: k.strip(" ").lower()
    want = {}
    for key in {*unknown} - {*known}:
        near = sorted((edits(plain(key), plain(k)), k) for k in {*known})
        single = near[0][0] <= 2 and near[0][0] < near[1][0]
        want[key] = (*(near[0][::-1] if single else (None, None)), unknown.count(key))
    assert got == want
