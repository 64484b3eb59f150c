"""Loading the four tables, delivering the reports, and the whole job.

A load validates every rule first and replaces the stored table only when nothing breaks one,
so a rejected load leaves the previous table as it was; stored tables are versioned (see
``kassa.sources.storage``), so a failed write does too. The full refresh empties all four tables,
loads cities, branches, products and sales in that order, stops at the first rejected table
(leaving it and the later ones empty), and finally stores two copies of the sales clustered by
branch and by product for fast lookups. Rerunning replaces every output; nothing appends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kassa.operators.rules import (
    BRANCH_RULES,
    CITY_RULES,
    PRODUCT_RULES,
    SALE_RULES,
    LoadRejected,
    TableRules,
    violations,
)
from kassa.plans import classes, reports
from kassa.session import job_dir
from kassa.sources import csv_files, tables
from kassa.sources.storage import cluster_table, empty_table, read_table, replace_table

LOAD_ORDER: tuple[tuple[str, TableRules, Callable[[SparkSession, str], DataFrame]], ...] = (
    ("cities", CITY_RULES, tables.cities),
    ("branches", BRANCH_RULES, tables.branches),
    ("products", PRODUCT_RULES, tables.products),
    ("sales", SALE_RULES, tables.sales),
)


RULES = {name: rules for name, rules, _ in LOAD_ORDER}


def load_table(df: DataFrame, rules: TableRules, path: str) -> DataFrame:
    """Validate ``df`` against ``rules`` and replace the table at ``path``; raise LoadRejected
    (storing nothing) when any row breaks a rule."""
    found = violations(df, rules)
    if found:
        raise LoadRejected(rules.name, found)
    return replace_table(rules.stored(df), path)


def load_csv_table(spark: SparkSession, csv_path: str, name: str, path: str) -> DataFrame:
    """Load one table from its CSV file(s), all or nothing, into the table at ``path``.

    The text is parsed once: typed rows with each row's first CSV error are staged as a Parquet
    version under ``path/staging``, the rules are counted on that columnar copy, and only a
    sound table becomes the current version at ``path``. Malformed rows and values that lack
    their column's form count as violations, so a bad row rejects the whole file.
    """
    with csv_files.whole_row_parsing(spark):
        staged = replace_table(csv_files.read_table_csv(spark, csv_path, name), f"{path}/staging")
    return _load_staged(staged, name, path)


def load_table_lines(lines: DataFrame, name: str, path: str) -> DataFrame:
    """Like ``load_csv_table`` from the raw lines (line_id, file_name, line) of an export."""
    staged = replace_table(csv_files.read_table_lines(lines, name), f"{path}/staging")
    return _load_staged(staged, name, path)


def _load_staged(staged: DataFrame, name: str, path: str) -> DataFrame:
    rules = RULES[name]
    reasons = csv_files.error_reasons(csv_files.COLUMN_KINDS[name])
    found = violations(staged, rules, {r: F.col("csv_error") == r for r in reasons})
    if found:
        raise LoadRejected(rules.name, found)
    return replace_table(rules.stored(staged), path)


def counts_of(frames: dict[str, DataFrame], label: str) -> DataFrame:
    """(label, row_count) per frame, all counted in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _refresh(
    spark: SparkSession,
    out_root: str,
    stored_schema: Callable[[str], StructType],
    load: Callable[[str, str], DataFrame],
) -> DataFrame:
    """Empty the four tables and the clustered sales copies, load the tables in order with
    ``load(name, path)``, then store the copies anew; returns (table_name, row_count)."""
    paths = {name: f"{out_root}/{name}" for name, _, _ in LOAD_ORDER}
    for name, _, _ in LOAD_ORDER:
        empty_table(spark, stored_schema(name), paths[name])
    for copy in ("sales_by_branch", "sales_by_product"):
        empty_table(spark, stored_schema("sales"), f"{out_root}/{copy}")
    stored = {name: load(name, paths[name]) for name, _, _ in LOAD_ORDER}
    cluster_table(stored["sales"], f"{out_root}/sales_by_branch", "branch_key", ("sale_id",))
    cluster_table(stored["sales"], f"{out_root}/sales_by_product", "product_key", ("sale_id",))
    return counts_of(stored, "table_name")


def load_all_tables(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Full refresh from the Parquet tables in ``tables_dir`` into ``out_root``; returns
    (table_name, row_count) or raises LoadRejected."""
    readers = {name: read for name, _, read in LOAD_ORDER}
    return _refresh(
        spark,
        out_root,
        lambda name: RULES[name].stored(readers[name](spark, tables_dir)).schema,
        lambda name, path: load_table(readers[name](spark, tables_dir), RULES[name], path),
    )


def load_all_csv_tables(spark: SparkSession, csv_dir: str, out_root: str) -> DataFrame:
    """Full refresh from the four CSV files in ``csv_dir`` (t_cities.csv, t_branches.csv,
    t_products.csv, t_sales.csv) into ``out_root``; returns (table_name, row_count) or raises
    LoadRejected."""
    def stored_schema(name: str):
        typed = csv_files.read_table_csv(spark, csv_files.csv_path(csv_dir, name), name)
        return RULES[name].stored(typed).schema

    return _refresh(
        spark,
        out_root,
        stored_schema,
        lambda name, path: load_csv_table(spark, csv_files.csv_path(csv_dir, name), name, path),
    )


def load_export_lines(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Full refresh from the raw lines (line_id, file_name, line) of an export's four CSV files;
    returns (table_name, row_count) or raises LoadRejected."""
    return _refresh(
        spark,
        out_root,
        lambda name: RULES[name].stored(csv_files.read_table_lines(lines, name)).schema,
        lambda name, path: load_table_lines(lines, name, path),
    )


LOAD_EXPORT_LINES_SQL = """
SELECT replace(replace(file_name, 't_', ''), '.csv', '') AS table_name, COUNT(*) - 1 AS row_count
FROM export_csv_lines
WHERE rtrim(line, chr(13)) <> ''
GROUP BY file_name
"""


def deliver(outputs: dict[str, DataFrame], out_root: str) -> dict[str, DataFrame]:
    """Store each output as ``out_root/<name>``; returns the stored rows by name."""
    return {name: replace_table(df, f"{out_root}/{name}") for name, df in outputs.items()}


def ranking_reports(
    sales: DataFrame, branches: DataFrame, cities: DataFrame, out_root: str
) -> DataFrame:
    """Store the five top-ten lists and the peak report; returns (report, row_count).

    The sales are scanned once for a (branch, product) tally and once for the week cells; both
    are stored and every report is derived from them.
    """
    work = deliver({"_tally": reports.branch_tally(sales), "_cells": reports.week_cells(sales)},
                   out_root)
    tally, cells = work["_tally"], work["_cells"]
    outputs = {
        "top_stores": reports.top_stores_of(tally, branches),
        "top_warehouses": reports.top_warehouses_of(tally, branches),
        "top_warehouse_products": reports.top_warehouse_products_of(tally),
        "top_store_products": reports.top_store_products_of(tally, branches),
        "top_cities": reports.top_cities_of(tally, branches, cities),
        "peak_weekday_and_hour": reports.peak_weekday_and_hour_of(cells),
    }
    return counts_of(deliver(outputs, out_root), "report")


def time_profiles(sales: DataFrame, out_root: str) -> DataFrame:
    """Store units per hour and per weekday from one scan; returns (report, row_count)."""
    cells = deliver({"_cells": reports.week_cells(sales)}, out_root)["_cells"]
    outputs = {
        "sales_by_hour": reports.sales_by_hour_of(cells),
        "sales_by_weekday": reports.sales_by_weekday_of(cells),
    }
    return counts_of(deliver(outputs, out_root), "report")


def retail_full_run(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Reload the tables, deliver the eight reports and save the product classes.

    Stops at the first failure by raising it. Returns (output, row_count) for the four tables,
    the eight reports and the class table.
    """
    loaded = load_all_tables(spark, tables_dir, f"{out_root}/tables")
    return _reports_and_classes(spark, loaded, tables.sales(spark, tables_dir), out_root)


def retail_csv_run(spark: SparkSession, csv_dir: str, out_root: str) -> DataFrame:
    """The whole job from the four CSV files: reload, the eight reports, and product classes
    over the sales file read in place (fractional quantities kept, as it was exported).

    Stops at the first failure by raising it; returns (output, row_count) like retail_full_run.
    """
    loaded = load_all_csv_tables(spark, csv_dir, f"{out_root}/tables")
    exported = csv_files.scan_sales_csv(spark, csv_files.csv_path(csv_dir, "sales"))
    return _reports_and_classes(spark, loaded, exported, out_root)


def retail_lines_run(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """The whole job from the raw lines of an export's CSV files: reload, the eight reports, and
    product classes over the sales with their quantities as written.

    Stops at the first failure by raising it; returns (output, row_count) like retail_full_run.
    """
    loaded = load_export_lines(spark, lines, f"{out_root}/tables")
    exported = read_table(spark, f"{out_root}/tables/sales/staging")
    return _reports_and_classes(spark, loaded, exported, out_root)


def _reports_and_classes(
    spark: SparkSession, loaded: DataFrame, exported_sales: DataFrame, out_root: str
) -> DataFrame:
    stored = {name: f"{out_root}/tables/{name}" for name, _, _ in LOAD_ORDER}
    sales = read_table(spark, stored["sales"])
    branches = read_table(spark, stored["branches"])
    cities = read_table(spark, stored["cities"])
    ranked = ranking_reports(sales, branches, cities, f"{out_root}/reports")
    profiles = time_profiles(sales, f"{out_root}/profiles")
    saved = counts_of({"product_classes": classes.save_product_classes(
        exported_sales, f"{out_root}/product_classes")}, "output")
    return (
        loaded.withColumnRenamed("table_name", "output")
        .unionByName(ranked.withColumnRenamed("report", "output"))
        .unionByName(profiles.withColumnRenamed("report", "output"))
        .unionByName(saved)
    )


# ------------------------------------------------------------------------------------- jobs


def _load_job(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    _, rules, read = next(step for step in LOAD_ORDER if step[0] == name)
    return load_table(read(spark, tables_dir), rules,
                      f"{job_dir(spark, 'tables', tables_dir)}/{name}")


def load_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_job(spark, tables_dir, "cities")


def load_branches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_job(spark, tables_dir, "branches")


def load_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_job(spark, tables_dir, "products")


def load_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_job(spark, tables_dir, "sales")


def load_all_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_all_tables(spark, tables_dir, job_dir(spark, "refresh", tables_dir))


def ranking_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking_reports(tables.sales(spark, tables_dir), tables.branches(spark, tables_dir),
                           tables.cities(spark, tables_dir),
                           job_dir(spark, "ranking_reports", tables_dir))


def time_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_profiles(tables.sales(spark, tables_dir),
                         job_dir(spark, "time_profiles", tables_dir))


def retail_full_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_full_run(spark, tables_dir, job_dir(spark, "full_run", tables_dir))


def load_all_csv_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_export_lines(spark, tables.export_csv_lines(spark, tables_dir),
                             job_dir(spark, "csv_refresh", tables_dir))


def retail_csv_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_lines_run(spark, tables.export_csv_lines(spark, tables_dir),
                            job_dir(spark, "csv_run", tables_dir))
