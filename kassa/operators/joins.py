"""Joining facts to dimensions.

Reports aggregate the fact rows by the join key first and join the dimension to that result, so
the join sees one row per key instead of one per sale, and a key that holds a third of all rows
is folded by map-side partial aggregation before anything is shuffled. Whether the dimension is
broadcast is left to Spark, which knows its size in bytes when the plan runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.session import ensure_checkpoint_dir

# So many ids take some hundred MB in each executor.
BROADCAST_ROWS = 5_000_000


def join_dimension(
    facts: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``facts`` to the dimension ``dim``."""
    return facts.join(dim, on=on, how=how)


def small_side(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, a few narrow columns worked out once, for a join with a large table. Up to ``most`` rows
    are sent to every executor, so that the large table isn't shuffled; more are joined as usual."""
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= most else df


def split_by_repeats(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` is on no other row, and all others, those without a key included.

    Only the keys are shuffled to tell them apart. Steps that compare whole rows, such as finding
    identical ones, then need to shuffle the second part alone."""
    repeated = small_side(df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                          .where("n > 1").select(key))
    single = df.where(F.col(key).isNotNull()).join(repeated, key, "left_anti")
    others = df.join(repeated, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    return single.select(*df.columns), others.select(*df.columns)
