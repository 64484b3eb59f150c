"""Stored tables: versioned replacement, empty tables and clustered copies.

A stored table at ``path`` is a series of versions. Replacing it writes the new rows into a fresh
folder ``path/data/version=V`` and only then a one-row marker ``path/versions/version=V``;
readers take the newest marked version. So a rerun never appends, nothing is deleted, and a
write that fails half-way leaves no marker, keeping the previous version current. Old versions
stay until the data team's own retention removes them.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class TableNotFound(LookupError):
    """No version of the table has been written yet."""


def new_version() -> str:
    """A version name that sorts after every earlier one written from this driver."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the current version of the table at ``path`` and return the stored rows."""
    spark = df.sparkSession
    version = new_version()
    data = f"{path}/data/version={version}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(data)
    marker = spark.createDataFrame([(dt.datetime.now(),)], "written_at timestamp_ntz")
    marker.write.mode("errorifexists").parquet(f"{path}/versions/version={version}")
    return spark.read.parquet(data)


def current_version(spark: SparkSession, path: str) -> str | None:
    try:
        marks = spark.read.parquet(f"{path}/versions")
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return marks.agg(F.max(F.col("version").cast("string"))).first()[0]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise TableNotFound(path)
    return spark.read.parquet(f"{path}/data/version={version}")


def register_stored(spark: SparkSession, paths: dict[str, str]) -> None:
    """Name the current version of each stored table as a temporary view of this session."""
    for name, path in paths.items():
        read_table(spark, path).createOrReplaceTempView(name)


def empty_table(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Make an empty table of ``schema`` the current version at ``path``."""
    return replace_table(spark.createDataFrame([], schema), path)


def cluster_table(
    df: DataFrame, path: str, key: str, tiebreak: Sequence[str] = (), files: int | None = None
) -> DataFrame:
    """Store ``df`` with rows of equal ``key`` together, sorted by ``key`` in each file.

    Range partitioning on (key, tiebreak...) spreads a key holding a third of all rows over
    several files instead of one, while each file covers a narrow key range. Parquet keeps the
    min and max of ``key`` per row group, so a filter on one key skips every other row group.
    """
    order = [key, *tiebreak]
    ranged = df.repartitionByRange(files, *order) if files else df.repartitionByRange(*order)
    return replace_table(ranged.sortWithinPartitions(*order), path)
