"""Product classes of every month, quarter and year, from stored daily totals.

The sales are read once, to keep each product's exact quantity per day; any period is then summed
from those days. Edges and classes are those of ``kassa.plans.classes``, applied to each period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa import schema
from kassa.operators.quantiles import CLASS_PROBS, class_of, quantile_edges
from kassa.plans.upkeep import FIRST_EXPORT, QUANTITY_BY_PRODUCT, add_to_daily_totals
from kassa.session import job_dir
from kassa.sources import tables

PERIODS = {"month": 1, "quarter": 3, "year": 12}  # with their months


def classes_by_period(daily: DataFrame) -> DataFrame:
    """(period_kind, period_start, product_key, sales_class, previous_class) from daily totals
    (product_key, sale_date, total).

    Periods with fewer than two products or with equal edges get no rows. previous_class is that of
    the period of the same kind directly before, NULL where the product has none there.
    """
    starts = F.array(*[F.struct(F.lit(kind).alias("period_kind"),
                                F.to_date(F.date_trunc(kind, "sale_date")).alias("period_start"))
                       for kind in PERIODS])
    period = ["period_kind", "period_start"]
    totals = (daily.where(F.col("product_key").isNotNull())
              .select("product_key", "total", F.inline(starts))
              .groupBy(*period, "product_key")
              .agg(F.coalesce(F.sum("total"), F.lit(0)).cast(schema.TOTAL_QUANTITY).alias("total")))
    edges = quantile_edges(totals, "total", CLASS_PROBS, groups=period).groupBy(*period).agg(
        F.sort_array(F.collect_list(F.struct("p", "edge"))).alias("edges"))
    usable = edges.where(F.size(F.array_distinct("edges.edge")) == len(CLASS_PROBS))
    label = class_of(F.col("total").cast("double"), [F.col("edges")[1]["edge"], F.col("edges")[2]["edge"]])
    classed = totals.join(usable, period).select(*period, "product_key", label.alias("sales_class"))
    earlier = Window.partitionBy("period_kind", "product_key").orderBy("period_start")
    months = F.element_at(F.create_map(*[F.lit(x) for kv in PERIODS.items() for x in kv]), F.col("period_kind"))
    follows = F.add_months(F.lag("period_start").over(earlier), months) == F.col("period_start")
    return classed.withColumn("previous_class", F.when(follows, F.lag("sales_class").over(earlier)))


PRODUCT_CLASSES_BY_PERIOD_SQL = """
WITH kinds(period_kind, months) AS (VALUES ('month', 1), ('quarter', 3), ('year', 12)),
totals AS (
  SELECT period_kind, months, CAST(date_trunc(period_kind, sold_at) AS DATE) AS period_start,
         product_key, COALESCE(SUM(quantity), 0) AS total
  FROM t_sales, kinds WHERE sold_at IS NOT NULL AND product_key IS NOT NULL GROUP BY ALL),
edges AS (
  SELECT period_kind, period_start, quantile_cont(CAST(total AS DOUBLE), [0, 0.3, 0.9, 1]) AS e
  FROM totals GROUP BY ALL),
classed AS (
  SELECT t.*, CASE WHEN CAST(total AS DOUBLE) <= e[2] THEN 'min'
                   WHEN CAST(total AS DOUBLE) <= e[3] THEN 'average' ELSE 'max' END AS sales_class
  FROM totals t JOIN edges USING (period_kind, period_start)
  WHERE e[1] <> e[2] AND e[2] <> e[3] AND e[3] <> e[4])
SELECT c.period_kind, c.period_start, c.product_key, c.sales_class, p.sales_class AS previous_class
FROM classed c LEFT JOIN classed p ON p.period_kind = c.period_kind AND p.product_key = c.product_key
  AND p.period_start + to_months(CAST(c.months AS INTEGER)) = c.period_start
"""


def product_classes_by_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = tables.sales(spark, tables_dir).withColumn("file_name", F.lit(FIRST_EXPORT))
    return classes_by_period(add_to_daily_totals(
        export, job_dir(spark, "daily_quantities", tables_dir), QUANTITY_BY_PRODUCT))
