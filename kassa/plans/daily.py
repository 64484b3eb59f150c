"""The whole job day by day: each day's received sales are repaired, judged and merged into the stored
sales, then all reports and the product classes are brought up to date.

Under the job's folder:

- ``repaired_keys``: the mistyped branch and product keys of the latest deliveries, and what they meant;
- ``received``: every row ever received, identical ones of a delivery as one, by delivery;
- ``sales``: the merged sales by day, where a delivery rewrites only the days it touches;
- ``quarantine``: every row that isn't stored, with its outcome and the rule that it breaks;
- ``reports``, ``profiles`` and ``product_classes``.

A delivery is received whole or not at all and never twice; merging it again alters nothing. So a job
that stopped anywhere is simply started again. A sale stored earlier becomes a conflict once another
version of it arrives, so outcomes are derived anew from what was received and what is stored now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from kassa import schema
from kassa.operators.joins import small_side, split_by_repeats
from kassa.operators.rules import SALE_RULES
from kassa.plans import classes, loading
from kassa.plans.repair import repaired_keys
from kassa.plans.salvage import OUTCOMES, first_of, quarantined
from kassa.plans.upkeep import merge_sales, merged_sales, quarantined_sales
from kassa.session import ensure_checkpoint_dir, job_dir
from kassa.sources import tables
from kassa.sources.partitioned import current_parts, read_parts, replace_parts
from kassa.sources.storage import replace_table

_SALE = list(schema.SALE_COLUMNS)
FEW_DELIVERIES = 31
RECEIVED = StructType([
    *schema.EXPORTED_SALES_SCHEMA.fields, StructField("copies", LongType()),
    StructField("rule", StringType()), StructField("first", BooleanType()),
    StructField("delivery_date", DateType())])


def _delivered(days: list[str | None]) -> Column:
    """Whether a row belongs to one of ``days``; None is the delivery without a date."""
    return F.coalesce(F.col("delivery_date").cast("string"), F.lit("")).isin([d or "" for d in days])


def with_repaired_keys(sales: DataFrame, repairs: DataFrame) -> DataFrame:
    """``sales`` with each key that ``repairs`` matches replaced by the known key."""
    for side in ("branch", "product"):
        known = repairs.where((F.col("side") == side) & F.col("known_key").isNotNull()).select(
            F.col("key_value").alias(f"{side}_key"), F.col("known_key").alias("_known"))
        sales = sales.join(known, f"{side}_key", "left").withColumn(
            f"{side}_key", F.coalesce("_known", f"{side}_key")).drop("_known")
    return sales


def receive(sales: DataFrame, branches: DataFrame, products: DataFrame, root: str) -> None:
    """Take in those deliveries of ``sales`` (delivery_date and the six sale columns) that haven't been
    received yet. ``first`` marks the earliest delivery of each row."""
    spark, path = sales.sparkSession, f"{root}/received"
    known = current_parts(spark, path)
    days = [d for (d,) in sales.select(F.col("delivery_date").cast("string")).distinct().collect()
            if d not in known]
    if not days:
        return
    pending = sales.where(_delivered(days))
    repairs = replace_table(repaired_keys(pending, branches, products), f"{root}/repaired_keys")
    # Sales received before count as the earliest delivery, with no rows of their own here.
    before = read_parts(spark, path, "delivery_date", RECEIVED).where("first").select(
        F.lit(None).cast("date").alias("delivery_date"), *_SALE, F.lit(False).alias("new"))
    rows = with_repaired_keys(pending, repairs).select("delivery_date", *_SALE, F.lit(True).alias("new"))
    # A sale whose id is on no other row is the first and only one of its kind.
    single, others = split_by_repeats(rows.unionByName(before), "sale_id")
    order = Window.partitionBy(*_SALE).orderBy("new", F.asc_nulls_first("delivery_date"))
    counted = (others.groupBy(*others.columns).agg(F.count(F.lit(1)).alias("copies"))
               .withColumn("first", F.row_number().over(order) == 1))
    judged = counted.unionByName(single.withColumns(
        {"copies": F.lit(1).cast("long"), "first": F.lit(True)})).where("new").withColumn(
        "rule", first_of(SALE_RULES.row_rules()))
    # Few deliveries make few files, even when every task writes into each.
    replace_parts(judged.select(*RECEIVED.fieldNames()), path, "delivery_date", days,
                  dealt=len(days) <= FEW_DELIVERIES)


def merge_latest(spark: SparkSession, root: str) -> None:
    """Merge the sound rows of the deliveries received last into the stored sales."""
    parts = current_parts(spark, f"{root}/received")
    latest = [day for day, version in parts.items() if version == max(parts.values())]
    rows = read_parts(spark, f"{root}/received", "delivery_date", RECEIVED, latest)
    merge_sales(rows.where("rule IS NULL AND first"), f"{root}/sales")


def judged_rows(spark: SparkSession, root: str) -> DataFrame:
    """All received rows with ``copies``, ``outcome`` and ``rule``; of a stored row with several copies
    one is stored and the others are repeats."""
    clashing = small_side(quarantined_sales(spark, f"{root}/sales").select(
        "sale_id", F.lit("sale_id repeated").alias("clash")).distinct())
    rows = read_parts(spark, f"{root}/received", "delivery_date", RECEIVED).join(clashing, "sale_id", "left")
    repeat = F.when(~F.col("first"), "row repeated")
    return rows.select(
        "delivery_date", *_SALE, "copies",
        F.when(F.col("rule").isNotNull(), "invalid").when(F.col("clash").isNotNull(), "conflict")
        .when(repeat.isNotNull(), "repeat").otherwise("stored").alias("outcome"),
        F.coalesce("rule", "clash", repeat).alias("rule"))


def daily_run(sales: DataFrame, branches: DataFrame, products: DataFrame, cities: DataFrame,
              root: str) -> DataFrame:
    """Merge all new deliveries of ``sales`` and deliver the eight reports and the product classes, the
    last from quantities before rounding; returns (delivery_date, outcome, row_count), 0 included.

    Any number of new deliveries is merged in one pass, with the result of merging them in turn.
    Without any sales there is no delivery, and the result and the reports are empty.
    """
    spark = sales.sparkSession
    ensure_checkpoint_dir(spark)
    receive(sales, branches, products, root)
    merge_latest(spark, root)
    judged = judged_rows(spark, root)
    aside = replace_table(quarantined(judged), f"{root}/quarantine")
    stored = merged_sales(spark, f"{root}/sales")
    rounded = SALE_RULES.stored(stored)
    loading.ranking_reports(rounded, branches, cities, f"{root}/reports")
    loading.time_profiles(rounded, f"{root}/profiles")
    classes.save_product_classes(stored, f"{root}/product_classes")
    days = spark.createDataFrame([(d,) for d in current_parts(spark, f"{root}/received")], "day string")
    none = days.select(F.col("day").cast("date").alias("delivery_date"),
                       F.explode(F.array(*map(F.lit, OUTCOMES))).alias("outcome"),
                       F.lit(0).cast("long").alias("copies"))
    kept = judged.where("outcome = 'stored'").select("delivery_date", "outcome", F.lit(1).alias("copies"))
    return (none.unionByName(aside.select(*none.columns)).unionByName(kept)
            .groupBy("delivery_date", "outcome").agg(F.sum("copies").alias("row_count")))


def retail_daily_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales export is the first delivery, then the sales received on each day."""
    export = tables.sales(spark, tables_dir).select(F.lit(None).cast("date").alias("delivery_date"), *_SALE)
    feed = tables.sales_feed(spark, tables_dir).select(
        F.to_date("received_at").alias("delivery_date"), *_SALE)
    return daily_run(export.unionByName(feed), tables.branches(spark, tables_dir),
                     tables.products(spark, tables_dir), tables.cities(spark, tables_dir),
                     job_dir(spark, "daily_run", tables_dir))


# DuckDB counts edits in bytes, so a letter outside ASCII, which no known key holds, becomes one "?".
RETAIL_DAILY_RUN_SQL = r"""
WITH received AS (
  SELECT CAST(NULL AS DATE) AS day, sale_id, sold_at, branch_key, product_key, quantity, price FROM t_sales
  UNION ALL
  SELECT CAST(received_at AS DATE), sale_id, sold_at, branch_key, product_key, quantity, price
  FROM sales_feed),
known AS (
  SELECT DISTINCT 'branch' AS side, branch_key AS k FROM t_branches WHERE branch_key IS NOT NULL
  UNION ALL SELECT DISTINCT 'product', product_key FROM t_products WHERE product_key IS NOT NULL),
unknown AS (
  SELECT side, u FROM (SELECT DISTINCT 'branch' AS side, branch_key AS u FROM received
                       UNION SELECT DISTINCT 'product', product_key FROM received)
  WHERE u IS NOT NULL AND (side, u) NOT IN (SELECT side, k FROM known)),
near AS (
  SELECT u.side, u, k, levenshtein(regexp_replace(lower(trim(u, ' ')), '[^\x00-\x7F]', '?', 'g'),
                                 lower(trim(k, ' '))) AS d
  FROM unknown u JOIN known USING (side)),
repairs AS (
  SELECT side, u, min(k) AS k
  FROM (SELECT * FROM near WHERE d <= 2 QUALIFY d = min(d) OVER (PARTITION BY side, u))
  GROUP BY side, u HAVING COUNT(*) = 1),
repaired AS (
  SELECT day, sale_id, sold_at, coalesce(b.k, branch_key) AS branch_key,
         coalesce(p.k, product_key) AS product_key, quantity, price
  FROM received LEFT JOIN repairs b ON b.side = 'branch' AND b.u = branch_key
  LEFT JOIN repairs p ON p.side = 'product' AND p.u = product_key),
judged AS (
  SELECT *, coalesce(length(rtrim(branch_key, ' ')) > 36, false)
         OR coalesce(length(rtrim(product_key, ' ')) > 36, false)
         OR coalesce(abs(round(quantity, 0)) > 9999, false)
         OR coalesce(sale_id NOT BETWEEN -2147483648 AND 2147483647, false) AS bad
  FROM repaired),
clashing AS (
  SELECT sale_id FROM (SELECT DISTINCT sale_id, sold_at, branch_key, product_key, quantity, price
                       FROM judged WHERE NOT bad)
  GROUP BY sale_id HAVING COUNT(*) > 1),
outcomes AS (
  SELECT day, CASE WHEN bad THEN 'invalid'
                   WHEN sale_id IN (SELECT sale_id FROM clashing WHERE sale_id IS NOT NULL) THEN 'conflict'
                   WHEN row_number() OVER (PARTITION BY sale_id, sold_at, branch_key, product_key, quantity,
                                           price ORDER BY day NULLS FIRST) > 1 THEN 'repeat'
                   ELSE 'stored' END AS outcome
  FROM judged)
SELECT day AS delivery_date, o AS outcome, COUNT(*) FILTER (outcome = o) AS row_count
FROM outcomes, (VALUES ('invalid'), ('conflict'), ('repeat'), ('stored')) AS every(o)
GROUP BY day, o
"""
