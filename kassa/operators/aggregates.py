"""Unit tallies: sums of units per key, the building block of every report.

A tally is a DataFrame of key columns plus ``units``. Sums are partial-aggregated in each task
before the shuffle, so a key that holds a third of all rows leaves each task as a single row.
Re-summing a tally at a coarser key gives the same result as summing the sales rows directly:
NULL quantities add nothing, and a group is NULL only when all its rows are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.measures import units


def units_by(sales: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Units per value of ``keys`` (columns or named expressions) over sales rows."""
    return sales.groupBy(*keys).agg(F.sum(units("quantity")).alias("units"))


def resum(tally: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Coarsen a tally to ``keys``."""
    return tally.groupBy(*keys).agg(F.sum("units").alias("units"))
