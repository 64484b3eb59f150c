"""Sales copies laid out for lookups, lookups by key, repeats removed, and samples.

A clustered copy keeps the rows of one key together and sorted, so Parquet's per-row-group
min/max statistics let a filter on one key skip the rest of the data. The lookups push their
filter into the scan; on a clustered copy that filter reads only the key's share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.session import job_dir
from kassa.sources import tables
from kassa.sources.storage import cluster_table


def cluster_sales(sales: DataFrame, path: str, key: str) -> DataFrame:
    """Store every sales row, clustered by ``key``; a hot key spans several files."""
    return cluster_table(sales, path, key, tiebreak=("sale_id", "sold_at"))


def sales_of(sales: DataFrame, column: str, value: str | None) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; a NULL value matches nothing."""
    return sales.where(F.col(column) == F.lit(value))


def busiest_key(sales: DataFrame, column: str) -> str | None:
    """The non-NULL value of ``column`` on the most rows (ties to the smaller value)."""
    top = (
        sales.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(column))
        .limit(1)
        .collect()
    )
    return top[0][column] if top else None


def deduplicated_sales(sales: DataFrame) -> DataFrame:
    """One row per distinct sales row, NULL equal to NULL; combined map-side before shuffling."""
    return sales.dropDuplicates()


DEDUPLICATED_SALES_SQL = "SELECT DISTINCT * FROM t_sales"


def sample_sales(sales: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    return sales.sample(withReplacement=False, fraction=fraction, seed=seed)


_BUSIEST_SQL = (
    "(SELECT {c} FROM t_sales WHERE {c} IS NOT NULL GROUP BY {c} "
    "ORDER BY COUNT(*) DESC, {c} LIMIT 1)"
)
SALES_OF_BRANCH_SQL = (
    "SELECT * FROM t_sales WHERE branch_key = " + _BUSIEST_SQL.format(c="branch_key")
)
SALES_OF_PRODUCT_SQL = (
    "SELECT * FROM t_sales WHERE product_key = " + _BUSIEST_SQL.format(c="product_key")
)
CLUSTERED_SALES_SQL = "SELECT * FROM t_sales"


# ------------------------------------------------------------------------------------- jobs


def cluster_sales_by_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = job_dir(spark, "sales_by_branch", tables_dir)
    return cluster_sales(tables.sales(spark, tables_dir), path, "branch_key")


def cluster_sales_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = job_dir(spark, "sales_by_product", tables_dir)
    return cluster_sales(tables.sales(spark, tables_dir), path, "product_key")


def sales_of_branch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of the branch with the most rows, the heaviest lookup."""
    sales = tables.sales(spark, tables_dir)
    return sales_of(sales, "branch_key", busiest_key(sales, "branch_key"))


def sales_of_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of the product on the most rows, the heaviest lookup."""
    sales = tables.sales(spark, tables_dir)
    return sales_of(sales, "product_key", busiest_key(sales, "product_key"))


def deduplicated_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduplicated_sales(tables.sales(spark, tables_dir))


def sample_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_sales(tables.sales(spark, tables_dir), 0.01, seed=20240101)
