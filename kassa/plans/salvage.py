"""The whole job on unclean tables: sound rows are stored, all others set aside with a reason.

Where the strict loads reject a table for one bad row, the salvage load judges row by row:

- ``invalid``: the row breaks a rule of its table by itself, such as an over-long name;
- ``conflict``: a different valid row has the same key or the same id, so neither can be trusted;
- ``repeat``: a further copy of an identical row;
- ``stored``: everything else.

Identical rows are counted together before anything is compared, so a row that arrives a billion
times is one row from then on, and rows without an id never meet in one task. Rows set aside are
kept in full in the ``quarantine`` of their table, identical ones as one row with their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators.joins import small_side, split_by_repeats
from kassa.operators.rules import TableRules
from kassa.plans import classes, loading
from kassa.session import job_dir
from kassa.sources.storage import replace_table

OUTCOMES = ("invalid", "conflict", "repeat", "stored")


def first_of(reasons: dict[str, Column]) -> Column:
    return F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in reasons.items()])


def judge(df: DataFrame, rules: TableRules) -> DataFrame:
    """The distinct rows of ``df`` with ``copies``, ``outcome`` (invalid, conflict or stored) and
    ``rule``, the first rule broken."""
    # A row whose id is on no other row has no copies, so only the others are grouped as a whole.
    single, others = split_by_repeats(df, rules.id_column)
    rows = (others.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .unionByName(single.withColumn("copies", F.lit(1).cast("long")))
            .withColumn("rule", first_of(rules.row_rules())))
    shared = {}
    for c in rules.unique_columns():
        values = (rows.where(F.col("rule").isNull() & F.col(c).isNotNull()).groupBy(c)
                  .agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                  .select(c, F.lit(True).alias(f"_{c}_shared")))
        rows = rows.join(small_side(values), c, "left")
        shared[f"{c} repeated"] = F.col(f"_{c}_shared")
    clash = F.when(F.col("rule").isNull(), first_of(shared))
    return rows.select(
        *df.columns, "copies",
        F.when(F.col("rule").isNotNull(), "invalid").when(clash.isNotNull(), "conflict")
        .otherwise("stored").alias("outcome"),
        F.coalesce("rule", clash).alias("rule"))


def quarantined(judged: DataFrame) -> DataFrame:
    """Every row that isn't stored, with its outcome, rule and number of copies."""
    again = (judged.where("outcome = 'stored' AND copies > 1")
             .withColumns({"copies": F.col("copies") - 1, "outcome": F.lit("repeat"),
                           "rule": F.lit("row repeated")}))
    return judged.where("outcome <> 'stored'").unionByName(again)


def outcome_counts(judged: DataFrame, name: str) -> DataFrame:
    """(table_name, outcome, row_count) for each outcome, 0 included."""
    stored = F.col("outcome") == "stored"
    counts = {o: F.sum(F.when(F.col("outcome") == o, F.col("copies"))) for o in OUTCOMES[:2]}
    counts |= {"repeat": F.sum(F.when(stored, F.col("copies") - 1)), "stored": F.count_if(stored)}
    one = judged.agg(*[F.coalesce(n, F.lit(0)).cast("long").alias(o) for o, n in counts.items()])
    return one.select(F.lit(name).alias("table_name"), F.inline(F.array(
        *[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("row_count")) for o in OUTCOMES])))


def salvage_run(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Store the sound rows of the four tables, set the others aside, deliver the eight reports
    and the product classes; returns (table_name, outcome, row_count).

    Under ``out_root``: ``tables/<name>``, ``quarantine/<name>``, ``reports``, ``profiles`` and
    ``product_classes``, the last from quantities before rounding. A rerun replaces all of them.
    """
    stored, judged = {}, {}
    for name, rules, read in loading.LOAD_ORDER:
        judged[name] = replace_table(judge(read(spark, tables_dir), rules),
                                     f"{out_root}/judged/{name}")
        stored[name] = replace_table(rules.stored(judged[name].where("outcome = 'stored'")),
                                     f"{out_root}/tables/{name}")
        replace_table(quarantined(judged[name]), f"{out_root}/quarantine/{name}")
    loading.ranking_reports(stored["sales"], stored["branches"], stored["cities"],
                            f"{out_root}/reports")
    loading.time_profiles(stored["sales"], f"{out_root}/profiles")
    classes.save_product_classes(judged["sales"].where("outcome = 'stored'"),
                                 f"{out_root}/product_classes")
    counts = [outcome_counts(rows, name) for name, rows in judged.items()]
    return counts[0].union(counts[1]).union(counts[2]).union(counts[3])


def salvage_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salvage_run(spark, tables_dir, job_dir(spark, "salvage_run", tables_dir))


SALVAGE_RUN_SQL = """
WITH cities AS (
  SELECT 'cities' AS t, city_key AS k, city_id AS id, md5(CAST(c AS VARCHAR)) AS whole,
         city_key IS NULL OR length(rtrim(city_key, ' ')) > 36
         OR coalesce(city_id NOT BETWEEN -32768 AND 32767, false) AS bad
  FROM t_cities c),
branches AS (
  SELECT 'branches', branch_key, branch_id, md5(CAST(b AS VARCHAR)),
         branch_key IS NULL OR length(rtrim(branch_key, ' ')) > 36
         OR coalesce(length(rtrim(city_key, ' ')) > 36, false)
         OR coalesce(length(rtrim(branch_name, ' ')) > 50, false)
         OR coalesce(length(rtrim(short_name, ' ')) > 50, false)
         OR coalesce(length(rtrim(region, ' ')) > 50, false)
         OR coalesce(branch_id NOT BETWEEN -32768 AND 32767, false)
  FROM t_branches b),
products AS (
  SELECT 'products', product_key, product_id, md5(CAST(p AS VARCHAR)),
         product_key IS NULL OR length(rtrim(product_key, ' ')) > 36 OR product_name IS NULL
         OR coalesce(product_id NOT BETWEEN -32768 AND 32767, false)
  FROM t_products p),
sales AS (
  SELECT 'sales', NULL, sale_id, md5(CAST(s AS VARCHAR)),
         coalesce(length(rtrim(branch_key, ' ')) > 36, false)
         OR coalesce(length(rtrim(product_key, ' ')) > 36, false)
         OR coalesce(abs(round(quantity, 0)) > 9999, false)
         OR coalesce(sale_id NOT BETWEEN -2147483648 AND 2147483647, false)
  FROM t_sales s),
every AS (SELECT * FROM cities UNION ALL SELECT * FROM branches
          UNION ALL SELECT * FROM products UNION ALL SELECT * FROM sales),
once AS (SELECT t, k, id, whole, bad, COUNT(*) AS n FROM every GROUP BY ALL),
judged AS (
  SELECT t, n, bad,
         k IS NOT NULL AND COUNT(*) OVER (PARTITION BY t, bad, k) > 1
         OR id IS NOT NULL AND COUNT(*) OVER (PARTITION BY t, bad, id) > 1 AS clash
  FROM once)
SELECT t AS table_name, o AS outcome, CAST(coalesce(SUM(CASE
         WHEN o = 'invalid' AND bad THEN n
         WHEN o = 'conflict' AND NOT bad AND clash THEN n
         WHEN o = 'repeat' AND NOT bad AND NOT clash THEN n - 1
         WHEN o = 'stored' AND NOT bad AND NOT clash THEN 1 END), 0) AS BIGINT) AS row_count
FROM judged, (VALUES ('invalid'), ('conflict'), ('repeat'), ('stored')) AS outcomes(o)
GROUP BY t, o
"""
