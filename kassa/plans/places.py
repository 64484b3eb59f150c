"""City rows that name the same place, so that their sales can be counted together.

Names are compared in plain form: lower case, without outer spaces and the abbreviation "г." (city).
Equal names belong together, and so do names of some length that one inserted, deleted or replaced
character tells apart. Comparing all names with each other grows with their square. But such names are
equal once at most one character of each is left out, so names are joined on those shortened forms,
of which a name has one per character, and only names that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.session import ensure_checkpoint_dir
from kassa.sources import tables

# Names shorter than this must be equal: one character makes another name of them.
SHORTEST = 5


def plain_name(name: str | Column) -> Column:
    """The name as it is compared; NULL when nothing is left of it."""
    plain = F.regexp_replace(F.trim(F.lower(name)), "^г[.] *", "")
    return F.when(plain != "", plain)


def near_names(names: DataFrame) -> DataFrame:
    """Pairs (name, other), both ways round, of the distinct ``names`` (name) that differ by a single
    character."""
    size = F.length("name")
    left_out = F.transform(F.sequence(F.lit(0), size), lambda i: F.xxhash64(F.concat(
        F.substring("name", F.lit(1), i), F.substring("name", i + 2, size))))  # the last: nothing
    forms = names.where(size >= SHORTEST).select("name", F.explode(F.array_distinct(left_out)).alias("form"))
    others = forms.select(F.col("name").alias("other"), "form")
    return (forms.join(others, "form").where("name <> other").select("name", "other").distinct()
            .where(F.levenshtein("name", "other", 1) == 1))


def _joined_up(names: DataFrame, links: DataFrame) -> DataFrame:
    """``names`` (name, main) with the least ``main`` of all names they are linked to, directly or
    through others. ``main`` is a struct that holds its own name, so that each step can also take
    over what that name has found, and long chains need few steps."""
    while True:
        heard = links.join(names, "name").select(F.col("other").alias("name"), "main")
        near = names.select("name", "main").union(heard).groupBy("name").agg(F.min("main").alias("main"))
        ahead = near.select(F.col("name").alias("_main"), F.col("main").alias("_further"))
        after = (near.join(ahead, F.col("main.name") == F.col("_main"))
                 .select("name", F.least("main", "_further").alias("main")))
        before = names.select("name", F.col("main").alias("_before"))
        names = after.join(before, "name").select(
            "name", "main", (F.col("main") != F.col("_before")).alias("moved")).checkpoint()
        if names.where("moved").isEmpty():
            return names.select("name", "main")


def doubled_cities(cities: DataFrame) -> DataFrame:
    """(city_key, main_city_key, match) for each row of ``cities`` (city_id, city_key, city_name) whose
    place has further rows. The main row has the smallest city_id; ``match`` is 'same' when the plain
    names are equal and 'near' otherwise. Rows without a name belong to no place."""
    ensure_checkpoint_dir(cities.sparkSession)
    rows = cities.select("city_id", "city_key", plain_name("city_name").alias("name")).where("name IS NOT NULL")
    names = rows.groupBy("name").agg(
        F.min(F.struct("city_id", "city_key", "name")).alias("main"),
        F.count(F.lit(1)).alias("n")).checkpoint()
    found = _joined_up(names.select("name", "main"), near_names(names.select("name")).checkpoint())
    doubled = (found.join(names.select("name", "n"), "name").groupBy("main")
               .agg(F.sum("n").alias("rows")).where("rows > 1").select("main"))
    places = found.join(doubled, "main").select("name", "main")
    return rows.join(places, "name").select(
        "city_key", F.col("main.city_key").alias("main_city_key"),
        F.when(F.col("name") == F.col("main.name"), "same").otherwise("near").alias("match"))


def doubled_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return doubled_cities(tables.cities(spark, tables_dir))
