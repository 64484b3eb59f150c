"""Top-k lists and peaks.

Ranking measures sort descending with NULL first (a NULL total outranks any number) and break
ties by the key columns ascending with NULL last, so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(measure: str, keys: Sequence[str]) -> list[Column]:
    return [F.desc_nulls_first(measure), *[F.asc_nulls_last(k) for k in keys]]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; planned as a per-task top-k and one merge."""
    return df.orderBy(*ranking_order(measure, keys)).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    measure: str,
    keys: Sequence[str],
    k: int = 10,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` best rows of every group with their 1-based rank.

    Input rows are already aggregated (one per group and key), so a group holds at most one row
    per distinct key; Spark keeps only the first ``k`` per group in each task before the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy(*ranking_order(measure, keys))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def peak_choice(measure: str, candidate: str) -> Column:
    """A struct whose maximum is the peak: largest ``measure`` (NULL largest), ties to the
    smaller ``candidate``, a NULL candidate losing ties. Use inside an aggregate."""
    return F.struct(
        F.col(measure).isNull().alias("_null_measure"),
        F.col(measure).alias("_measure"),
        F.col(candidate).isNotNull().alias("_has_candidate"),
        (-F.col(candidate)).alias("_neg_candidate"),
        F.col(candidate).alias("candidate"),
        F.col(measure).alias("measure"),
    )


def peak_per_group(
    df: DataFrame, groups: Sequence[str], measure: str, candidate: str
) -> DataFrame:
    """One row per group with the ``candidate`` that has the largest ``measure``.

    A plain aggregate of a max over a struct: combined map-side, no window, no sort.
    """
    best = F.max(peak_choice(measure, candidate)).alias("_best")
    return df.groupBy(*groups).agg(best).select(
        *groups,
        F.col("_best.candidate").alias(candidate),
        F.col("_best.measure").alias(measure),
    )
