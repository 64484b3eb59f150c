"""Mistyped branch and product keys, matched to the known keys they were meant to be.

Comparing every unknown key with every known one grows with their product. But a key at most
``MOST`` edits away keeps at least one of ``MOST`` + 1 pieces of the known key intact, moved by no
more than ``MOST`` characters. So known keys are joined on their pieces, and only keys that share one
are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.sources import tables

MOST = 2


def _plain(key: str | Column) -> Column:
    """Case and outer spaces don't count in a comparison."""
    return F.lower(F.trim(key))


def _pieces(length: Column) -> Column:
    """(piece, begin from 1, size) of the pieces of a text of ``length`` characters."""
    cuts = [F.floor(length * i / (MOST + 1)).cast("int") for i in range(MOST + 2)]
    return F.array(*[F.struct(F.lit(i).alias("piece"), (cuts[i] + 1).alias("begin"),
                              (cuts[i + 1] - cuts[i]).alias("size")) for i in range(MOST + 1)])


def nearest_keys(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """(plain, known_key, distance) for each value ``plain`` of ``unknown`` that has a single nearest
    key in ``known`` (key), at most ``MOST`` inserted, deleted or replaced characters away."""
    known = known.where(F.col("key").isNotNull()).select("key", _plain("key").alias("known")).distinct()
    length = F.length("known")
    held = (known.select("key", "known", length.alias("length"), F.inline(_pieces(length)))
            .select("key", "known", "length", "piece",
                    F.substring("known", F.col("begin"), F.col("size")).alias("text")))
    shift = F.explode(F.sequence(F.lit(-MOST), F.lit(MOST)))
    probes = (unknown.select("plain", shift.alias("longer"))
              .select("plain", (F.length("plain") + F.col("longer")).alias("length"))
              .where("length >= 0")
              .select("plain", "length", F.inline(_pieces(F.col("length"))))
              .select("plain", "length", "piece", "begin", "size", shift.alias("moved"))
              .where("begin + moved >= 1")
              .select("plain", "length", "piece",
                      F.substring("plain", F.col("begin") + F.col("moved"), F.col("size")).alias("text"))
              .distinct())
    pairs = probes.join(held, ["length", "piece", "text"]).select("plain", "key", "known").distinct()
    near = pairs.withColumn("distance", F.levenshtein("plain", "known", MOST)).where("distance >= 0")
    best = near.groupBy("plain", "distance").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key"))
    return (best.groupBy("plain").agg(F.min(F.struct("distance", "n", "key")).alias("b")).where("b.n = 1")
            .select("plain", F.col("b.key").alias("known_key"), F.col("b.distance").alias("distance")))


def repaired_keys(sales: DataFrame, branches: DataFrame, products: DataFrame) -> DataFrame:
    """(side, key_value, known_key, distance, row_count) for every key on ``sales`` that names no
    branch or product; known_key and distance are NULL where no single known key is nearest."""
    out = None
    for side, dim in (("branch", branches), ("product", products)):
        known = dim.select(F.col(f"{side}_key").alias("key"))
        unknown = (sales.where(F.col(f"{side}_key").isNotNull())
                   .groupBy(F.col(f"{side}_key").alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
                   .join(known, F.col("key_value") == F.col("key"), "left_anti")
                   .withColumn("plain", _plain("key_value")))
        found = nearest_keys(unknown.select("plain").distinct(), known)
        rows = unknown.join(found, "plain", "left").select(
            F.lit(side).alias("side"), "key_value", "known_key", "distance", "row_count")
        out = rows if out is None else out.unionByName(rows)
    return out


def repair_sales_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = ["branch_key", "product_key"]
    sales = tables.sales(spark, tables_dir).select(*keys).unionAll(
        tables.sales_feed(spark, tables_dir).select(*keys))
    return repaired_keys(sales, tables.branches(spark, tables_dir), tables.products(spark, tables_dir))
