"""Data-quality reports over the exported tables.

Each report lists the rows or values that break one declared constraint, so a data team can fix
the source before a load rejects it, together with the gaps between the tables: sales naming no
branch or product, branches naming no city, and catalogue entries that nothing refers to.
Anti joins compare keys exactly (case and spaces matter); the sales side is reduced to its
distinct keys first, so a hot key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa import schema
from kassa.functions.measures import units
from kassa.operators.rules import (
    BRANCH_RULES,
    CITY_RULES,
    PRODUCT_RULES,
    SALE_RULES,
    out_of_range,
    quantity_overflows,
    repeated_values,
    text_length,
)
from kassa.sources import tables


def primary_key_violations(
    cities: DataFrame, branches: DataFrame, products: DataFrame
) -> DataFrame:
    """(table_name, key_value, row_count) for dimension keys that are NULL or repeated."""
    parts = []
    for name, df, key in (
        (schema.CITIES, cities, "city_key"),
        (schema.BRANCHES, branches, "branch_key"),
        (schema.PRODUCTS, products, "product_key"),
    ):
        bad = repeated_values(df.select(key), key, keep_null=True)
        parts.append(bad.select(F.lit(name).alias("table_name"),
                                F.col(key).alias("key_value"), "row_count"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, COUNT(*) AS row_count FROM {t} "
    f"GROUP BY {k} HAVING COUNT(*) > 1 OR {k} IS NULL"
    for t, k in (("t_cities", "city_key"), ("t_branches", "branch_key"),
                 ("t_products", "product_key"))
)


def sale_id_duplicates(sales: DataFrame) -> DataFrame:
    """(sale_id, row_count, versions) for ids on several rows; versions counts distinct rows.

    Two aggregates, each combined map-side: first per distinct row, then per id.
    """
    per_row = sales.where(F.col("sale_id").isNotNull()).groupBy(*schema.SALE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_id = per_row.groupBy("sale_id").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("row_count") > 1)


SALE_ID_DUPLICATES_SQL = """
WITH per_row AS (
  SELECT sale_id, COUNT(*) AS n FROM t_sales WHERE sale_id IS NOT NULL
  GROUP BY sale_id, sold_at, branch_key, product_key, quantity, price
)
SELECT sale_id, CAST(SUM(n) AS BIGINT) AS row_count, COUNT(*) AS versions
FROM per_row GROUP BY sale_id HAVING SUM(n) > 1
"""


def product_name_nulls(products: DataFrame) -> DataFrame:
    """(product_id, product_key) of products without a name; an empty name is allowed."""
    return products.where(F.col("product_name").isNull()).select("product_id", "product_key")


PRODUCT_NAME_NULLS_SQL = """
SELECT product_id, product_key FROM t_products WHERE product_name IS NULL
"""

_LENGTH_LIMITS = (
    (schema.CITIES, "city_id", CITY_RULES.lengths),
    (schema.BRANCHES, "branch_id", BRANCH_RULES.lengths),
    (schema.PRODUCTS, "product_id", PRODUCT_RULES.lengths),
    (schema.SALES, "sale_id", SALE_RULES.lengths),
)


def text_length_violations(
    cities: DataFrame, branches: DataFrame, products: DataFrame, sales: DataFrame
) -> DataFrame:
    """(table_name, column_name, row_id, value_length), one row per row and column over its
    limit. Each table is scanned once; its over-long values are unpacked from one array."""
    frames = {schema.CITIES: cities, schema.BRANCHES: branches,
              schema.PRODUCTS: products, schema.SALES: sales}
    parts = []
    for name, id_col, limits in _LENGTH_LIMITS:
        items = [
            F.when(text_length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                                text_length(c).alias("value_length")))
            for c, n in limits.items()
        ]
        found = F.filter(F.array(*items), lambda x: x.isNotNull())
        df = frames[name].select(F.col(id_col).alias("row_id"), found.alias("_bad"))
        parts.append(
            df.where(F.size("_bad") > 0)
            .select(F.lit(name).alias("table_name"), "row_id", F.inline("_bad"))
            .select("table_name", "column_name", "row_id", "value_length")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TEXT_LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i} AS row_id, "
    f"CAST(length(rtrim({c})) AS INTEGER) AS value_length FROM {t} WHERE length(rtrim({c})) > {n}"
    for t, i, limits in _LENGTH_LIMITS
    for c, n in limits.items()
)

_ID_RANGES = (
    (schema.CITIES, "city_id", schema.SMALLINT_RANGE),
    (schema.BRANCHES, "branch_id", schema.SMALLINT_RANGE),
    (schema.PRODUCTS, "product_id", schema.SMALLINT_RANGE),
    (schema.SALES, "sale_id", schema.INTEGER_RANGE),
)


def id_range_violations(
    cities: DataFrame, branches: DataFrame, products: DataFrame, sales: DataFrame
) -> DataFrame:
    """(table_name, id_value) for ids outside their declared integer range."""
    frames = {schema.CITIES: cities, schema.BRANCHES: branches,
              schema.PRODUCTS: products, schema.SALES: sales}
    parts = [
        frames[t].where(out_of_range(c, bounds)).select(
            F.lit(t).alias("table_name"), F.col(c).alias("id_value"))
        for t, c, bounds in _ID_RANGES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


ID_RANGE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {c} AS id_value FROM {t} "
    f"WHERE {c} < {lo} OR {c} > {hi}"
    for t, c, (lo, hi) in _ID_RANGES
)


def quantity_overflow_rows(sales: DataFrame) -> DataFrame:
    """(sale_id, quantity) of rows whose rounded quantity needs more than four digits."""
    return sales.where(quantity_overflows("quantity")).select("sale_id", "quantity")


QUANTITY_OVERFLOW_ROWS_SQL = """
SELECT sale_id, quantity FROM t_sales WHERE abs(round(quantity, 0)) > 9999
"""


def sales_orphan_keys(
    sales: DataFrame, branches: DataFrame, products: DataFrame
) -> DataFrame:
    """(side, key_value, row_count, units) for sales keys that are NULL or name nothing."""
    parts = []
    for side, key, dim in (("branch", "branch_key", branches), ("product", "product_key", products)):
        per_key = sales.groupBy(key).agg(
            F.count(F.lit(1)).alias("row_count"), F.sum(units("quantity")).alias("units")
        )
        orphans = per_key.join(dim.select(key), key, "left_anti")
        parts.append(orphans.select(F.lit(side).alias("side"), F.col(key).alias("key_value"),
                                    "row_count", "units"))
    return parts[0].unionByName(parts[1])


SALES_ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{side}' AS side, s.{key} AS key_value, COUNT(*) AS row_count,
       CAST(SUM(CAST(ROUND(s.quantity, 0) AS BIGINT)) AS BIGINT) AS units
FROM t_sales s WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = s.{key})
GROUP BY s.{key}"""
    for side, key, dim in (("branch", "branch_key", "t_branches"),
                           ("product", "product_key", "t_products"))
)


def branch_city_orphans(branches: DataFrame, cities: DataFrame) -> DataFrame:
    """(branch_key, city_key) of branches whose city is NULL or names no city."""
    return branches.join(cities.select("city_key"), "city_key", "left_anti").select(
        "branch_key", "city_key"
    )


BRANCH_CITY_ORPHANS_SQL = """
SELECT b.branch_key, b.city_key FROM t_branches b
WHERE NOT EXISTS (SELECT 1 FROM t_cities c WHERE c.city_key = b.city_key)
"""


def unsold_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Catalogue rows whose key no sales row names (NULL or zero quantities count as sold)."""
    sold = sales.select("product_key").distinct()
    return products.join(sold, "product_key", "left_anti").select(*schema.PRODUCT_COLUMNS)


UNSOLD_PRODUCTS_SQL = """
SELECT p.product_id, p.product_key, p.product_name FROM t_products p
WHERE NOT EXISTS (SELECT 1 FROM t_sales s WHERE s.product_key = p.product_key)
"""


def idle_branches(branches: DataFrame, sales: DataFrame) -> DataFrame:
    """Branch rows whose key no sales row names."""
    active = sales.select("branch_key").distinct()
    return branches.join(active, "branch_key", "left_anti").select(
        "branch_id", "branch_key", "branch_name"
    )


IDLE_BRANCHES_SQL = """
SELECT b.branch_id, b.branch_key, b.branch_name FROM t_branches b
WHERE NOT EXISTS (SELECT 1 FROM t_sales s WHERE s.branch_key = b.branch_key)
"""


def cities_without_branches(cities: DataFrame, branches: DataFrame) -> DataFrame:
    """City rows whose key no branch names."""
    used = branches.select("city_key").distinct()
    return cities.join(used, "city_key", "left_anti").select(*schema.CITY_COLUMNS)


CITIES_WITHOUT_BRANCHES_SQL = """
SELECT c.city_id, c.city_key, c.city_name FROM t_cities c
WHERE NOT EXISTS (SELECT 1 FROM t_branches b WHERE b.city_key = c.city_key)
"""


# ------------------------------------------------------------------------------------- jobs


def primary_key_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primary_key_violations(tables.cities(spark, tables_dir),
                                  tables.branches(spark, tables_dir),
                                  tables.products(spark, tables_dir))


def sale_id_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_id_duplicates(tables.sales(spark, tables_dir))


def product_name_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_name_nulls(tables.products(spark, tables_dir))


def text_length_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_length_violations(tables.cities(spark, tables_dir),
                                  tables.branches(spark, tables_dir),
                                  tables.products(spark, tables_dir),
                                  tables.sales(spark, tables_dir))


def id_range_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return id_range_violations(tables.cities(spark, tables_dir),
                               tables.branches(spark, tables_dir),
                               tables.products(spark, tables_dir),
                               tables.sales(spark, tables_dir))


def quantity_overflow_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantity_overflow_rows(tables.sales(spark, tables_dir))


def sales_orphan_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_orphan_keys(tables.sales(spark, tables_dir),
                             tables.branches(spark, tables_dir),
                             tables.products(spark, tables_dir))


def branch_city_orphans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_city_orphans(tables.branches(spark, tables_dir), tables.cities(spark, tables_dir))


def unsold_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unsold_products(tables.products(spark, tables_dir), tables.sales(spark, tables_dir))


def idle_branches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return idle_branches(tables.branches(spark, tables_dir), tables.sales(spark, tables_dir))


def cities_without_branches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cities_without_branches(tables.cities(spark, tables_dir),
                                   tables.branches(spark, tables_dir))
