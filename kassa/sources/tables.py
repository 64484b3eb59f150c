"""Readers for the four tables of the retail model and the raw sales CSV lines.

Each table is one Parquet dataset named after the table inside a tables folder. Readers return
lazy DataFrames, so Catalyst prunes columns and pushes filters into the scan. ``run_sql`` makes
the tables queryable by name for analysts who write SQL; the statement is planned by Catalyst
like any DataFrame query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa import schema


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schema.CITIES)


def branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schema.BRANCHES)


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schema.PRODUCTS)


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schema.SALES)


def sales_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schema.SALES_CSV_LINES)


def export_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schema.EXPORT_CSV_LINES)


def till_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schema.TILL_SALES)


def sales_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schema.SALES_FEED)


TABLE_NAMES = (schema.CITIES, schema.BRANCHES, schema.PRODUCTS, schema.SALES,
               schema.SALES_CSV_LINES)


def register_views(spark: SparkSession, tables_dir: str, names=TABLE_NAMES) -> None:
    """Name each table as a temporary view of this session (t_cities, t_branches, ...)."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables_dir: str, statement: str, names=TABLE_NAMES) -> DataFrame:
    """A SQL statement over the tables of ``tables_dir`` as a lazy DataFrame."""
    register_views(spark, tables_dir, names)
    return spark.sql(statement)
