"""Rankings and demand profiles of units sold.

Stores and warehouses are the same branch rows: a store is a branch ``short_name``, a warehouse a
full ``branch_name`` (or, in the pair report, a ``branch_key``); branches sharing a name merge.
Each top list is global, ordered by units descending with NULL first and ties broken by the keys
ascending with NULL last. Reports that need a dimension first tally the sales by the join key and
join the dimension to the tally, so the join never sees individual sales rows.

Each report has a DuckDB SQL statement beside it stating the same result over the tables
registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.measures import day_of_week, hour_of_day, weekday_label
from kassa.operators.aggregates import resum, units_by
from kassa.operators.joins import join_dimension
from kassa.operators.ranking import peak_choice, top_k
from kassa.sources import tables

TOP = 10

UNITS_SQL = "CAST(SUM(CAST(ROUND(s.quantity, 0) AS BIGINT)) AS BIGINT)"


# ---------------------------------------------------------------- tallies joined to dimensions


def branch_tally(sales: DataFrame) -> DataFrame:
    """Units per (branch_key, product_key): the one fact scan the ranking reports share."""
    return units_by(sales, ["branch_key", "product_key"])


def _with_branch(tally: DataFrame, branches: DataFrame, *cols: str) -> DataFrame:
    dim = branches.select("branch_key", *cols)
    return join_dimension(tally, dim, "branch_key")


def _with_city(tally: DataFrame, branches: DataFrame, cities: DataFrame) -> DataFrame:
    """Tally rows whose branch and the branch's city both exist, keyed by city_key."""
    by_branch = _with_branch(tally, branches, "city_key")
    return join_dimension(by_branch, cities.select("city_key"), "city_key")


# ---------------------------------------------------------------------------- top-ten reports


def top_stores_of(tally: DataFrame, branches: DataFrame, k: int = TOP) -> DataFrame:
    joined = _with_branch(resum(tally, ["branch_key"]), branches, "short_name")
    return top_k(resum(joined, ["short_name"]), "units", ["short_name"], k)


def top_stores(sales: DataFrame, branches: DataFrame, k: int = TOP) -> DataFrame:
    """Store short names with the most units (columns short_name, units)."""
    return top_stores_of(units_by(sales, ["branch_key"]), branches, k)


TOP_STORES_SQL = f"""
SELECT b.short_name, {UNITS_SQL} AS units
FROM t_sales s JOIN t_branches b ON s.branch_key = b.branch_key
GROUP BY b.short_name
ORDER BY units DESC NULLS FIRST, b.short_name ASC NULLS LAST
LIMIT 10
"""


def top_warehouses_of(tally: DataFrame, branches: DataFrame, k: int = TOP) -> DataFrame:
    joined = _with_branch(resum(tally, ["branch_key"]), branches, "branch_name")
    return top_k(resum(joined, ["branch_name"]), "units", ["branch_name"], k)


def top_warehouses(sales: DataFrame, branches: DataFrame, k: int = TOP) -> DataFrame:
    """Branch full names with the most units (columns branch_name, units)."""
    return top_warehouses_of(units_by(sales, ["branch_key"]), branches, k)


TOP_WAREHOUSES_SQL = f"""
SELECT b.branch_name, {UNITS_SQL} AS units
FROM t_sales s JOIN t_branches b ON s.branch_key = b.branch_key
GROUP BY b.branch_name
ORDER BY units DESC NULLS FIRST, b.branch_name ASC NULLS LAST
LIMIT 10
"""


def top_warehouse_products_of(tally: DataFrame, k: int = TOP) -> DataFrame:
    return top_k(tally, "units", ["branch_key", "product_key"], k)


def top_warehouse_products(sales: DataFrame, k: int = TOP) -> DataFrame:
    """(branch_key, product_key) pairs with the most units, unknown and NULL keys included."""
    return top_warehouse_products_of(branch_tally(sales), k)


TOP_WAREHOUSE_PRODUCTS_SQL = f"""
SELECT s.branch_key, s.product_key, {UNITS_SQL} AS units
FROM t_sales s
GROUP BY s.branch_key, s.product_key
ORDER BY units DESC NULLS FIRST, s.branch_key ASC NULLS LAST, s.product_key ASC NULLS LAST
LIMIT 10
"""


def top_store_products_of(tally: DataFrame, branches: DataFrame, k: int = TOP) -> DataFrame:
    joined = _with_branch(tally, branches, "short_name")
    pairs = resum(joined, ["short_name", "product_key"])
    return top_k(pairs, "units", ["short_name", "product_key"], k)


def top_store_products(sales: DataFrame, branches: DataFrame, k: int = TOP) -> DataFrame:
    """(short_name, product_key) pairs with the most units."""
    return top_store_products_of(branch_tally(sales), branches, k)


TOP_STORE_PRODUCTS_SQL = f"""
SELECT b.short_name, s.product_key, {UNITS_SQL} AS units
FROM t_sales s JOIN t_branches b ON s.branch_key = b.branch_key
GROUP BY b.short_name, s.product_key
ORDER BY units DESC NULLS FIRST, b.short_name ASC NULLS LAST, s.product_key ASC NULLS LAST
LIMIT 10
"""


def top_cities_of(
    tally: DataFrame, branches: DataFrame, cities: DataFrame, k: int = TOP
) -> DataFrame:
    joined = _with_city(resum(tally, ["branch_key"]), branches, cities)
    return top_k(resum(joined, ["city_key"]), "units", ["city_key"], k)


def top_cities(
    sales: DataFrame, branches: DataFrame, cities: DataFrame, k: int = TOP
) -> DataFrame:
    """City keys with the most units; sales of unknown branches or cities drop out."""
    return top_cities_of(units_by(sales, ["branch_key"]), branches, cities, k)


TOP_CITIES_SQL = f"""
SELECT b.city_key, {UNITS_SQL} AS units
FROM t_sales s
JOIN t_branches b ON s.branch_key = b.branch_key
JOIN t_cities c ON c.city_key = b.city_key
GROUP BY b.city_key
ORDER BY units DESC NULLS FIRST, b.city_key ASC NULLS LAST
LIMIT 10
"""


# ------------------------------------------------------------------------------ time profiles


def week_cells(sales: DataFrame) -> DataFrame:
    """Units per (dow, sale_hour) cell of the week; NULL times form the (NULL, NULL) cell."""
    return units_by(
        sales, [day_of_week("sold_at").alias("dow"), hour_of_day("sold_at").alias("sale_hour")]
    )


def peak_weekday_and_hour_of(cells: DataFrame) -> DataFrame:
    """One row: the best weekday and, independently, the best hour of a cell tally.

    The weekday and hour sums come from one grouping-sets aggregate over the (at most 169) cells;
    one global aggregate then picks both peaks. No row when there are no sales.
    """
    axes = cells.groupingSets(
        [["dow"], ["sale_hour"]], "dow", "sale_hour"
    ).agg(F.sum("units").alias("units"), F.grouping_id().alias("_set"))
    peaks = axes.agg(
        F.max(F.when(F.col("_set") == 1, peak_choice("units", "dow"))).alias("d"),
        F.max(F.when(F.col("_set") == 2, peak_choice("units", "sale_hour"))).alias("h"),
    )
    return peaks.where(F.col("d").isNotNull()).select(
        F.col("d.candidate").alias("dow"),
        F.col("d.measure").alias("dow_units"),
        F.col("h.candidate").alias("sale_hour"),
        F.col("h.measure").alias("hour_units"),
    )


def peak_weekday_and_hour(sales: DataFrame) -> DataFrame:
    """The weekday (0 = Sunday) with most units beside the hour with most units."""
    return peak_weekday_and_hour_of(week_cells(sales))


PEAK_WEEKDAY_AND_HOUR_SQL = f"""
WITH by_dow AS (
  SELECT CAST(dayofweek(s.sold_at) AS INTEGER) AS dow, {UNITS_SQL} AS units
  FROM t_sales s GROUP BY 1
  ORDER BY units DESC NULLS FIRST, dow ASC NULLS LAST LIMIT 1
), by_hour AS (
  SELECT CAST(hour(s.sold_at) AS INTEGER) AS sale_hour, {UNITS_SQL} AS units
  FROM t_sales s GROUP BY 1
  ORDER BY units DESC NULLS FIRST, sale_hour ASC NULLS LAST LIMIT 1
)
SELECT d.dow, d.units AS dow_units, h.sale_hour, h.units AS hour_units
FROM by_dow d, by_hour h
"""


def sales_by_hour_of(cells: DataFrame) -> DataFrame:
    return resum(cells, ["sale_hour"]).orderBy(F.desc_nulls_first("sale_hour"))


def sales_by_hour(sales: DataFrame) -> DataFrame:
    """Units per hour of day that has sales, hours descending, a NULL hour first."""
    cells = units_by(sales, [hour_of_day("sold_at").alias("sale_hour")])
    return cells.orderBy(F.desc_nulls_first("sale_hour"))


SALES_BY_HOUR_SQL = f"""
SELECT CAST(hour(s.sold_at) AS INTEGER) AS sale_hour, {UNITS_SQL} AS units
FROM t_sales s GROUP BY 1 ORDER BY sale_hour DESC NULLS FIRST
"""


def sales_by_weekday_of(cells: DataFrame) -> DataFrame:
    by_dow = resum(cells, ["dow"])
    return by_dow.select(
        "dow", weekday_label("dow").alias("dow_label"), "units"
    ).orderBy(F.desc_nulls_first("dow"))


def sales_by_weekday(sales: DataFrame) -> DataFrame:
    """Units per weekday that has sales with its short label, weekdays descending."""
    return sales_by_weekday_of(units_by(sales, [day_of_week("sold_at").alias("dow")]))


SALES_BY_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek(s.sold_at) AS INTEGER) AS dow,
       CASE CAST(dayofweek(s.sold_at) AS INTEGER)
         WHEN 0 THEN 'Вскр' WHEN 1 THEN 'Пон' WHEN 2 THEN 'Втор' WHEN 3 THEN 'Сред'
         WHEN 4 THEN 'Четв' WHEN 5 THEN 'Пятн' WHEN 6 THEN 'Суббо' END AS dow_label,
       {UNITS_SQL} AS units
FROM t_sales s GROUP BY 1, 2 ORDER BY dow DESC NULLS FIRST
"""


# ------------------------------------------------------------------------------------- jobs


def top_stores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_stores(tables.sales(spark, tables_dir), tables.branches(spark, tables_dir))


def top_warehouses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_warehouses(tables.sales(spark, tables_dir), tables.branches(spark, tables_dir))


def top_warehouse_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_warehouse_products(tables.sales(spark, tables_dir))


def top_store_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_store_products(
        tables.sales(spark, tables_dir), tables.branches(spark, tables_dir)
    )


def top_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_cities(
        tables.sales(spark, tables_dir),
        tables.branches(spark, tables_dir),
        tables.cities(spark, tables_dir),
    )


def peak_weekday_and_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_weekday_and_hour(tables.sales(spark, tables_dir))


def sales_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_hour(tables.sales(spark, tables_dir))


def sales_by_weekday_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_weekday(tables.sales(spark, tables_dir))
