"""Further analyses of units sold: per-group rankings and peaks, calendars, returns, revenue,
Pareto shares, price checks, branch activity and sketches of distinct counts and heavy products.

As in the main reports, sales are tallied by the join key before any dimension is joined, and a
per-group ranking works on tallies (one row per group and key), never on sales rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.functions.measures import branch_type, day_of_week, hour_of_day, units
from kassa.operators.aggregates import resum, units_by
from kassa.operators.joins import join_dimension
from kassa.operators.positions import with_positions
from kassa.operators.ranking import peak_per_group, top_k, top_k_per_group
from kassa.plans.reports import TOP, UNITS_SQL, branch_tally, week_cells
from kassa.session import ensure_checkpoint_dir
from kassa.sources import tables


def _city_of(tally: DataFrame, branches: DataFrame, cities: DataFrame, *city_cols: str):
    """Tally rows whose branch and city exist, with the city key (and ``city_cols``)."""
    with_branch = join_dimension(tally, branches.select("branch_key", "city_key"), "branch_key")
    return join_dimension(with_branch, cities.select("city_key", *city_cols), "city_key")


_CITY_JOIN_SQL = """FROM t_sales s JOIN t_branches b ON s.branch_key = b.branch_key
JOIN t_cities c ON c.city_key = b.city_key"""


def _ranked_sql(group: str, source: str) -> str:
    return f"""
WITH t AS (SELECT {group}, s.product_key, {UNITS_SQL} AS units {source}
           GROUP BY {group}, s.product_key),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY {group.split('.')[-1]}
        ORDER BY units DESC NULLS FIRST, product_key ASC NULLS LAST) AS rank FROM t)
SELECT {group.split('.')[-1]}, CAST(rank AS INTEGER) AS rank, product_key, units
FROM r WHERE rank <= 10
"""


def top_products_per_store(sales: DataFrame, branches: DataFrame, k: int = TOP) -> DataFrame:
    """Each store short name's ten products with the most units, ranked 1..10."""
    tally = join_dimension(branch_tally(sales), branches.select("branch_key", "short_name"),
                           "branch_key")
    ranked = top_k_per_group(resum(tally, ["short_name", "product_key"]), ["short_name"],
                             "units", ["product_key"], k)
    return ranked.select("short_name", "rank", "product_key", "units")


TOP_PRODUCTS_PER_STORE_SQL = _ranked_sql(
    "b.short_name", "FROM t_sales s JOIN t_branches b ON s.branch_key = b.branch_key")


def top_products_per_branch(sales: DataFrame, k: int = TOP) -> DataFrame:
    """Each sales branch key's ten products with the most units, ranked 1..10."""
    ranked = top_k_per_group(branch_tally(sales), ["branch_key"], "units", ["product_key"], k)
    return ranked.select("branch_key", "rank", "product_key", "units")


TOP_PRODUCTS_PER_BRANCH_SQL = _ranked_sql("s.branch_key", "FROM t_sales s")


def top_products_per_city(
    sales: DataFrame, branches: DataFrame, cities: DataFrame, k: int = TOP
) -> DataFrame:
    """Each city's ten products with the most units, ranked 1..10."""
    tally = _city_of(branch_tally(sales), branches, cities)
    ranked = top_k_per_group(resum(tally, ["city_key", "product_key"]), ["city_key"], "units",
                             ["product_key"], k)
    return ranked.select("city_key", "rank", "product_key", "units")


TOP_PRODUCTS_PER_CITY_SQL = _ranked_sql("b.city_key", _CITY_JOIN_SQL)


def units_by_region(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Units per sales region of the selling branch."""
    tally = join_dimension(units_by(sales, ["branch_key"]),
                           branches.select("branch_key", "region"), "branch_key")
    return resum(tally, ["region"])


UNITS_BY_REGION_SQL = f"""
SELECT b.region, {UNITS_SQL} AS units
FROM t_sales s JOIN t_branches b ON s.branch_key = b.branch_key GROUP BY b.region
"""


def units_by_branch_type(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """(branch_type, branches, units): units per kind of branch (store, warehouse, pick-up
    point, ...) and how many branches of that kind sold, keeping apart the stores and
    warehouses that the name rankings merge. Sales at unknown branches are left out."""
    kinds = branches.select("branch_key", branch_type().alias("branch_type"))
    tally = join_dimension(units_by(sales, ["branch_key"]), kinds, "branch_key")
    return tally.groupBy("branch_type").agg(
        F.countDistinct("branch_key").alias("branches"), F.sum("units").alias("units"))


_BRANCH_TYPE_SQL = """CASE WHEN b.short_name IS NOT NULL AND b.short_name <> ''
            AND strpos(b.branch_name, b.short_name) > 1
       THEN rtrim(substr(b.branch_name, 1, strpos(b.branch_name, b.short_name) - 1))
       ELSE split_part(b.branch_name, ' ', 1) END"""

UNITS_BY_BRANCH_TYPE_SQL = f"""
SELECT {_BRANCH_TYPE_SQL} AS branch_type, CAST(COUNT(DISTINCT b.branch_key) AS BIGINT) AS branches,
       {UNITS_SQL} AS units
FROM t_sales s JOIN t_branches b ON s.branch_key = b.branch_key GROUP BY 1
"""


def units_by_weekday_hour(sales: DataFrame) -> DataFrame:
    """Units per (weekday, hour) cell of the week."""
    return week_cells(sales).select("dow", "sale_hour", "units")


UNITS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(dayofweek(s.sold_at) AS INTEGER) AS dow, CAST(hour(s.sold_at) AS INTEGER) AS sale_hour,
       {UNITS_SQL} AS units
FROM t_sales s GROUP BY 1, 2
"""


def peak_hour_per_branch(sales: DataFrame) -> DataFrame:
    """Each sales branch key's hour of day with the most units (timed sales only)."""
    timed = sales.where(F.col("sold_at").isNotNull())
    tally = units_by(timed, ["branch_key", hour_of_day("sold_at").alias("sale_hour")])
    return peak_per_group(tally, ["branch_key"], "units", "sale_hour").select(
        "branch_key", "sale_hour", "units")


PEAK_HOUR_PER_BRANCH_SQL = f"""
WITH t AS (SELECT s.branch_key, CAST(hour(s.sold_at) AS INTEGER) AS sale_hour, {UNITS_SQL} AS units
           FROM t_sales s WHERE s.sold_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY branch_key
        ORDER BY units DESC NULLS FIRST, sale_hour ASC) AS rn FROM t)
SELECT branch_key, sale_hour, units FROM r WHERE rn = 1
"""


def peak_weekday_per_city(
    sales: DataFrame, branches: DataFrame, cities: DataFrame
) -> DataFrame:
    """Each city's weekday (0 = Sunday) with the most units (timed sales only)."""
    timed = sales.where(F.col("sold_at").isNotNull())
    tally = _city_of(units_by(timed, ["branch_key", day_of_week("sold_at").alias("dow")]),
                     branches, cities)
    return peak_per_group(resum(tally, ["city_key", "dow"]), ["city_key"], "units", "dow").select(
        "city_key", "dow", "units")


PEAK_WEEKDAY_PER_CITY_SQL = f"""
WITH t AS (SELECT b.city_key, CAST(dayofweek(s.sold_at) AS INTEGER) AS dow, {UNITS_SQL} AS units
           {_CITY_JOIN_SQL} WHERE s.sold_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY city_key
        ORDER BY units DESC NULLS FIRST, dow ASC) AS rn FROM t)
SELECT city_key, dow, units FROM r WHERE rn = 1
"""


def returns_by_product(sales: DataFrame) -> DataFrame:
    """Return rows and returned units (positive) per product with at least one return."""
    returned = sales.where(units("quantity") < 0)
    return returned.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("return_rows"),
        (-F.sum(units("quantity"))).alias("returned_units"),
    )


RETURNS_BY_PRODUCT_SQL = """
SELECT product_key, COUNT(*) AS return_rows,
       CAST(-SUM(CAST(ROUND(quantity, 0) AS BIGINT)) AS BIGINT) AS returned_units
FROM t_sales WHERE ROUND(quantity, 0) < 0 GROUP BY product_key
"""


def daily_units_by_branch(sales: DataFrame) -> DataFrame:
    """Units per (sales branch key, calendar day) with sales."""
    timed = sales.where(F.col("sold_at").isNotNull())
    return units_by(timed, ["branch_key", F.to_date("sold_at").alias("sale_date")])


DAILY_UNITS_BY_BRANCH_SQL = f"""
SELECT s.branch_key, CAST(s.sold_at AS DATE) AS sale_date, {UNITS_SQL} AS units
FROM t_sales s WHERE s.sold_at IS NOT NULL GROUP BY 1, 2
"""


def rolling_7day_units_by_branch(sales: DataFrame) -> DataFrame:
    """Per branch and sales day, units over that day and the six calendar days before it.

    The window runs over daily tallies, so a branch holds one row per day it sold on.
    """
    daily = daily_units_by_branch(sales)
    week = Window.partitionBy("branch_key").orderBy(F.unix_date("sale_date")).rangeBetween(-6, 0)
    return daily.select("branch_key", "sale_date", F.sum("units").over(week).alias("units_7d"))


ROLLING_7DAY_UNITS_BY_BRANCH_SQL = f"""
WITH d AS ({DAILY_UNITS_BY_BRANCH_SQL})
SELECT branch_key, sale_date, CAST(SUM(units) OVER (PARTITION BY branch_key ORDER BY sale_date
       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS units_7d
FROM d
"""


def branch_rank_in_city(sales: DataFrame, branches: DataFrame, cities: DataFrame) -> DataFrame:
    """Branches ranked within their city by units (equal units share a rank, then skip)."""
    tally = _city_of(units_by(sales, ["branch_key"]), branches, cities)
    per_branch = resum(tally, ["city_key", "branch_key"])
    order = Window.partitionBy("city_key").orderBy(F.desc_nulls_first("units"))
    return per_branch.select("city_key", "branch_key", "units",
                             F.rank().over(order).alias("rank"))


BRANCH_RANK_IN_CITY_SQL = f"""
WITH t AS (SELECT b.city_key, s.branch_key, {UNITS_SQL} AS units {_CITY_JOIN_SQL} GROUP BY 1, 2)
SELECT city_key, branch_key, units,
       CAST(RANK() OVER (PARTITION BY city_key ORDER BY units DESC NULLS FIRST) AS INTEGER) AS rank
FROM t
"""


def pareto_product_share(sales: DataFrame) -> DataFrame:
    """Products by units descending with their 1-based position and the cumulative share of
    all units up to and including them. Running sums come from the distributed positions
    operator, so the product list is never gathered into one task."""
    ensure_checkpoint_dir(sales.sparkSession)
    per_product = units_by(sales.where(F.col("product_key").isNotNull()), ["product_key"]).checkpoint()
    ordered = with_positions(
        per_product,
        [F.desc_nulls_last("units"), F.asc("product_key")],
        position="_pos",
        running_sum="units",
        running_name="_running",
    )
    total = per_product.agg(F.sum(F.coalesce(F.col("units"), F.lit(0)))).scalar()
    share = F.when(total != 0, F.col("_running").cast("double") / total.cast("double"))
    return ordered.select("product_key", "units", (F.col("_pos") + 1).alias("position"),
                          share.alias("cumulative_share"))


PARETO_PRODUCT_SHARE_SQL = f"""
WITH t AS (SELECT s.product_key, {UNITS_SQL} AS units FROM t_sales s
           WHERE s.product_key IS NOT NULL GROUP BY 1)
SELECT product_key, units,
       ROW_NUMBER() OVER (ORDER BY units DESC NULLS LAST, product_key) AS position,
       CASE WHEN SUM(COALESCE(units, 0)) OVER () <> 0 THEN
         CAST(SUM(COALESCE(units, 0)) OVER (ORDER BY units DESC NULLS LAST, product_key
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / CAST(SUM(COALESCE(units, 0)) OVER () AS DOUBLE) END AS cumulative_share
FROM t
"""


def revenue_by_city(sales: DataFrame, branches: DataFrame, cities: DataFrame) -> DataFrame:
    """Units and revenue (rounded quantity times unit price) per city."""
    line_revenue = F.round("quantity", 0) * F.col("price")
    per_branch = sales.groupBy("branch_key").agg(
        F.sum(units("quantity")).alias("units"), F.sum(line_revenue).alias("revenue"))
    joined = _city_of(per_branch, branches, cities)
    return joined.groupBy("city_key").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )


REVENUE_BY_CITY_SQL = f"""
SELECT b.city_key, {UNITS_SQL} AS units,
       CAST(SUM(ROUND(s.quantity, 0) * s.price) AS DECIMAL(38,2)) AS revenue
{_CITY_JOIN_SQL} GROUP BY b.city_key
"""


def monthly_units_by_city(sales: DataFrame, branches: DataFrame, cities: DataFrame) -> DataFrame:
    """Units per (city, first day of the month) with sales."""
    timed = sales.where(F.col("sold_at").isNotNull())
    month = F.trunc(F.to_date("sold_at"), "month").alias("month_start")
    tally = _city_of(units_by(timed, ["branch_key", month]), branches, cities)
    return resum(tally, ["city_key", "month_start"])


MONTHLY_UNITS_BY_CITY_SQL = f"""
SELECT b.city_key, CAST(date_trunc('month', s.sold_at) AS DATE) AS month_start, {UNITS_SQL} AS units
{_CITY_JOIN_SQL} WHERE s.sold_at IS NOT NULL GROUP BY 1, 2
"""


def units_by_hour_per_city(sales: DataFrame, branches: DataFrame, cities: DataFrame) -> DataFrame:
    """Units per (city, hour of day); a NULL time is a NULL hour."""
    tally = _city_of(units_by(sales, ["branch_key", hour_of_day("sold_at").alias("sale_hour")]),
                     branches, cities)
    return resum(tally, ["city_key", "sale_hour"])


UNITS_BY_HOUR_PER_CITY_SQL = f"""
SELECT b.city_key, CAST(hour(s.sold_at) AS INTEGER) AS sale_hour, {UNITS_SQL} AS units
{_CITY_JOIN_SQL} GROUP BY 1, 2
"""


def top_products_with_names(sales: DataFrame, products: DataFrame, k: int = TOP) -> DataFrame:
    """The ten catalogue products with the most units, with their names."""
    tally = join_dimension(units_by(sales, ["product_key"]),
                           products.select("product_key", "product_name"), "product_key")
    best = top_k(resum(tally, ["product_key", "product_name"]), "units",
                 ["product_key", "product_name"], k)
    return best.select("product_key", "product_name", "units")


TOP_PRODUCTS_WITH_NAMES_SQL = f"""
SELECT s.product_key, p.product_name, {UNITS_SQL} AS units
FROM t_sales s JOIN t_products p ON s.product_key = p.product_key
GROUP BY s.product_key, p.product_name
ORDER BY units DESC NULLS FIRST, s.product_key ASC NULLS LAST, p.product_name ASC NULLS LAST
LIMIT 10
"""


def top_cities_by_name(
    sales: DataFrame, branches: DataFrame, cities: DataFrame, k: int = TOP
) -> DataFrame:
    """The ten city names with the most units; cities sharing a name merge."""
    tally = _city_of(units_by(sales, ["branch_key"]), branches, cities, "city_name")
    return top_k(resum(tally, ["city_name"]), "units", ["city_name"], k)


TOP_CITIES_BY_NAME_SQL = f"""
SELECT c.city_name, {UNITS_SQL} AS units {_CITY_JOIN_SQL}
GROUP BY c.city_name ORDER BY units DESC NULLS FIRST, c.city_name ASC NULLS LAST LIMIT 10
"""


def price_range_by_product(sales: DataFrame) -> DataFrame:
    """Lowest and highest price, distinct prices and priced rows per product."""
    return sales.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.countDistinct("price").alias("price_points"),
        F.count("price").alias("priced_rows"),
    )


PRICE_RANGE_BY_PRODUCT_SQL = """
SELECT product_key, MIN(price) AS min_price, MAX(price) AS max_price,
       COUNT(DISTINCT price) AS price_points, COUNT(price) AS priced_rows
FROM t_sales WHERE product_key IS NOT NULL GROUP BY product_key
"""


def branch_activity_summary(sales: DataFrame) -> DataFrame:
    """Rows, units, distinct products and first and last sale time per sales branch key."""
    return sales.groupBy("branch_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(units("quantity")).alias("units"),
        F.countDistinct("product_key").alias("distinct_products"),
        F.min("sold_at").alias("first_sale"),
        F.max("sold_at").alias("last_sale"),
    )


BRANCH_ACTIVITY_SUMMARY_SQL = f"""
SELECT s.branch_key, COUNT(*) AS row_count, {UNITS_SQL} AS units,
       COUNT(DISTINCT s.product_key) AS distinct_products,
       MIN(s.sold_at) AS first_sale, MAX(s.sold_at) AS last_sale
FROM t_sales s GROUP BY s.branch_key
"""


def approx_distinct_products_per_branch(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per sales branch key (HyperLogLog++, relative error rsd)."""
    estimate = F.approx_count_distinct("product_key", rsd).cast("bigint")
    return sales.groupBy("branch_key").agg(estimate.alias("distinct_products"))


def approx_heavy_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all sales rows with their row counts.

    Counting per product key is one aggregate combined map-side (at most one row per product
    per task), which is cheaper than a sketch at catalogue cardinality and has no error. The
    total row count is a scalar over the same per-key counts.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    per_key = sales.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("row_estimate")).checkpoint()
    n = per_key.agg(F.sum("row_estimate")).scalar()
    return per_key.where(
        F.col("product_key").isNotNull() & (F.col("row_estimate") >= n * share)
    ).select("product_key", "row_estimate")


def approx_quantity_percentiles_by_city(
    sales: DataFrame, branches: DataFrame, cities: DataFrame
) -> DataFrame:
    """Median and 95th percentile of rounded quantity per sales row, for each city.

    Rows are counted per (branch, rounded quantity) first; after the joins each city holds one
    row per distinct quantity, and a running count picks the value at the lower nearest rank,
    which is exact and so within any rank tolerance.
    """
    valued = sales.where(F.col("quantity").isNotNull())
    per_value = valued.groupBy("branch_key", units("quantity").alias("v")).agg(
        F.count(F.lit(1)).alias("n"))
    counts = _city_of(per_value, branches, cities).groupBy("city_key", "v").agg(
        F.sum("n").alias("n"))
    upto = Window.partitionBy("city_key").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("city_key")
    running = counts.select("city_key", "v", "n", F.sum("n").over(upto).alias("_upto"),
                            F.sum("n").over(whole).alias("_m"))

    def at(p: float):
        target = F.floor(F.lit(p) * (F.col("_m") - 1))
        hit = (F.col("_upto") - F.col("n") <= target) & (target < F.col("_upto"))
        return F.max(F.when(hit, F.col("v")))

    return running.groupBy("city_key").agg(
        at(0.5).alias("median_units"), at(0.95).alias("p95_units"))


# ------------------------------------------------------------------------------------- jobs


def _s(spark, d):
    return tables.sales(spark, d)


def top_products_per_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_per_store(_s(spark, tables_dir), tables.branches(spark, tables_dir))


def top_products_per_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_per_branch(_s(spark, tables_dir))


def top_products_per_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_per_city(_s(spark, tables_dir), tables.branches(spark, tables_dir),
                                 tables.cities(spark, tables_dir))


def units_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return units_by_region(_s(spark, tables_dir), tables.branches(spark, tables_dir))


def units_by_branch_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return units_by_branch_type(_s(spark, tables_dir), tables.branches(spark, tables_dir))


def units_by_weekday_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return units_by_weekday_hour(_s(spark, tables_dir))


def peak_hour_per_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_hour_per_branch(_s(spark, tables_dir))


def peak_weekday_per_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_weekday_per_city(_s(spark, tables_dir), tables.branches(spark, tables_dir),
                                 tables.cities(spark, tables_dir))


def returns_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns_by_product(_s(spark, tables_dir))


def daily_units_by_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_units_by_branch(_s(spark, tables_dir))


def rolling_7day_units_by_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_7day_units_by_branch(_s(spark, tables_dir))


def branch_rank_in_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_rank_in_city(_s(spark, tables_dir), tables.branches(spark, tables_dir),
                               tables.cities(spark, tables_dir))


def pareto_product_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pareto_product_share(_s(spark, tables_dir))


def revenue_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_city(_s(spark, tables_dir), tables.branches(spark, tables_dir),
                           tables.cities(spark, tables_dir))


def monthly_units_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_units_by_city(_s(spark, tables_dir), tables.branches(spark, tables_dir),
                                 tables.cities(spark, tables_dir))


def units_by_hour_per_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return units_by_hour_per_city(_s(spark, tables_dir), tables.branches(spark, tables_dir),
                                  tables.cities(spark, tables_dir))


def top_products_with_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_with_names(_s(spark, tables_dir), tables.products(spark, tables_dir))


def top_cities_by_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_cities_by_name(_s(spark, tables_dir), tables.branches(spark, tables_dir),
                              tables.cities(spark, tables_dir))


def price_range_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_range_by_product(_s(spark, tables_dir))


def branch_activity_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_activity_summary(_s(spark, tables_dir))


def approx_distinct_products_per_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_products_per_branch(_s(spark, tables_dir))


def approx_heavy_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_heavy_products(_s(spark, tables_dir))


def approx_quantity_percentiles_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_quantity_percentiles_by_city(_s(spark, tables_dir),
                                               tables.branches(spark, tables_dir),
                                               tables.cities(spark, tables_dir))
