"""What a new export would change in the stored cities, branches and products.

A full load replaces every row, so a wrong export shows only afterwards. This compares the two before
the load and stores nothing: one row per key added or removed, and one per value changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators.rules import (BRANCH_RULES, CITY_RULES, PRODUCT_RULES, LoadRejected, TableRules,
                                   violations)
from kassa.session import ensure_checkpoint_dir
from kassa.sources import csv_files, tables

DIMENSIONS = {rules.name: rules for rules in (CITY_RULES, BRANCH_RULES, PRODUCT_RULES)}


def _check(df: DataFrame, rules: TableRules, unread: dict[str, Column] | None = None) -> None:
    """Raise LoadRejected unless every row was read and has a key of its own."""
    found = violations(df, TableRules(rules.name, rules.columns, key=rules.key), unread)
    if found:
        raise LoadRejected(rules.name, found)


def _change(kind: str, column: str | None = None, old: Column | None = None,
            new: Column | None = None) -> Column:
    values = {"column_name": F.lit(column), "old_value": F.lit(old), "new_value": F.lit(new)}
    return F.struct(F.lit(kind).alias("change"), *[v.cast("string").alias(c) for c, v in values.items()])


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(key_value, change, column_name, old_value, new_value) from ``old`` to ``new``, two tables of the
    same columns with a ``key`` that is never NULL nor repeated. NULL equals NULL, but not ''."""
    values = [c for c in new.columns if c != key]
    both = old.select(F.col(key).alias("_old"), F.struct(*values).alias("o")).join(
        new.select(F.col(key).alias("_new"), F.struct(*values).alias("n")),
        F.col("_old") == F.col("_new"), "full_outer")
    changed = F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")),
                               _change("changed", c, F.col(f"o.{c}"), F.col(f"n.{c}"))) for c in values])
    changes = (F.when(F.col("_old").isNull(), F.array(_change("added")))
               .when(F.col("_new").isNull(), F.array(_change("removed")))
               .otherwise(F.array_compact(changed)))
    return both.select(F.coalesce("_old", "_new").alias("key_value"), F.inline(changes))


def export_changes(lines: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """The changes from the ``stored`` tables, by name, to the files of the same tables in an export's
    raw ``lines`` (line_id, file_name, line), with the table's name in front.

    Raises LoadRejected when a line can't be read, or a key is missing or repeated on either side.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    parts = []
    for name, old in stored.items():
        rules = DIMENSIONS[name]
        new = csv_files.read_table_lines(lines, name).checkpoint()
        _check(new, rules, {reason: F.col("csv_error") == reason for reason in
                            csv_files.error_reasons(csv_files.COLUMN_KINDS[name])})
        _check(old, rules)
        changes = table_changes(old.select(*rules.columns), new.select(*rules.columns), rules.key)
        parts.append(changes.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def export_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_changes(tables.export_csv_lines(spark, tables_dir),
                          {"cities": tables.cities(spark, tables_dir),
                           "branches": tables.branches(spark, tables_dir),
                           "products": tables.products(spark, tables_dir)})
