"""When branches sell: days without any sales, and weeks in which customers changed their habits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.session import ensure_checkpoint_dir
from kassa.sources import tables

LEAST_ROWS = 50  # a branch's rows in a week that is judged
# Normal deviates beyond which hours or weekdays have changed: each is wrong in 1 of 400 weeks.
SURPRISE = 2.807


def missing_sales_days(sales: DataFrame) -> DataFrame:
    """(branch_key, first_day, last_day, days) for each longest run of dates without a row of the
    branch, from its first sale to the last date in ``sales``.

    The dates with sales are few beside the sales, and a gap lies between two neighbours among them,
    so no calendar is made. Rows without a branch or a time are left out.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    days = (sales.where(F.col("branch_key").isNotNull() & F.col("sold_at").isNotNull())
            .select("branch_key", F.to_date("sold_at").alias("day")).distinct().checkpoint())
    end = F.date_add(days.agg(F.max("day")).scalar(), 1)
    after = F.lead("day").over(Window.partitionBy("branch_key").orderBy("day"))
    gaps = days.withColumn("next", F.coalesce(after, end)).where(F.datediff("next", "day") > 1)
    return gaps.select("branch_key", F.date_add("day", 1).alias("first_day"),
                       F.date_sub("next", 1).alias("last_day"),
                       (F.datediff("next", "day") - 1).cast("bigint").alias("days"))


MISSING_SALES_DAYS_SQL = """
WITH d AS (SELECT DISTINCT branch_key, CAST(sold_at AS DATE) AS day FROM t_sales
           WHERE branch_key IS NOT NULL AND sold_at IS NOT NULL),
every AS (SELECT branch_key, CAST(unnest(generate_series(MIN(day), (SELECT MAX(day) FROM d),
                                                         INTERVAL 1 DAY)) AS DATE) AS day
          FROM d GROUP BY branch_key),
missing AS (SELECT * FROM every EXCEPT SELECT * FROM d),
runs AS (SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY branch_key ORDER BY day) AS INTEGER) AS run
         FROM missing)
SELECT branch_key, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS days
FROM runs GROUP BY branch_key, run
"""


def _surprise(chi: Column, freedom: Column) -> Column:
    """How many standard deviations a chi-square value lies above chance (Wilson and Hilferty)."""
    spread = 2 / (9 * freedom)
    return (F.pow(chi / freedom, 1 / 3) - (1 - spread)) / F.sqrt(spread)


def rhythm_changes(till_sales: DataFrame, surprise: float = SURPRISE) -> DataFrame:
    """(branch_key, week_start) of the weeks whose rows spread over the hours of the day or over the
    weekdays otherwise than in the week before, by more than chance.

    Both weeks need ``LEAST_ROWS`` rows. Hours and weekdays are each judged by a chi-square test of
    the two weeks' shares, so selling more or less in the same rhythm is no change. Rows without a
    branch or a time are left out.
    """
    week = F.to_date(F.date_trunc("week", "sold_at")).alias("week_start")
    cells = (till_sales.where(F.col("branch_key").isNotNull() & F.col("sold_at").isNotNull())
             .groupBy("branch_key", week, F.hour("sold_at").alias("hour"),
                      F.weekday("sold_at").alias("weekday")).agg(F.count(F.lit(1)).alias("n")))
    by_part = (cells.select("branch_key", "week_start", "n", F.explode(F.array(
        F.struct(F.lit("hour").alias("part"), F.col("hour").alias("slot")),
        F.struct(F.lit("weekday").alias("part"), F.col("weekday").alias("slot")))).alias("c"))
        .groupBy("branch_key", "c.part", "week_start", "c.slot").agg(F.sum("n").alias("n")))
    # Every count takes part twice: as this week's, and as the week before of the next one.
    paired = by_part.select("branch_key", "part", "slot", F.explode(F.array(
        F.struct("week_start", F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(F.date_add("week_start", 7).alias("week_start"), F.lit(0).cast("long").alias("now"),
                 F.col("n").alias("before")))).alias("w"))
    slots = paired.groupBy("branch_key", "part", "w.week_start", "slot").agg(
        F.sum("w.now").alias("now"), F.sum("w.before").alias("before"))
    now, before = (F.sum(c).over(Window.partitionBy("branch_key", "part", "week_start"))
                   for c in ("now", "before"))
    slots = slots.withColumns({"all_now": now, "all_before": before}).where(
        (F.col("all_now") >= LEAST_ROWS) & (F.col("all_before") >= LEAST_ROWS))
    share = F.sqrt(F.col("all_before") / F.col("all_now"))
    difference = F.pow(share * F.col("now") - F.col("before") / share, 2) / (
        F.col("now") + F.col("before"))
    judged = slots.groupBy("branch_key", "part", "week_start").agg(
        F.sum(difference).alias("chi"), (F.count(F.lit(1)) - 1).alias("freedom"))
    return (judged.where((F.col("freedom") > 0) & (_surprise(F.col("chi"), F.col("freedom")) > surprise))
            .select("branch_key", "week_start").distinct())


# ------------------------------------------------------------------------------------- jobs


def missing_sales_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_sales_days(tables.sales(spark, tables_dir))


def branch_rhythm_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rhythm_changes(tables.till_sales(spark, tables_dir))
