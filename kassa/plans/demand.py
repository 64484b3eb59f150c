"""Demand shapes and forecasts per branch.

Branch clusters group branches whose weekday-by-hour profile of units has the same shape, for
instance shops busy on weekend afternoons versus pick-up points busy on weekday evenings. The
hourly forecast predicts each branch's units for every hour of the week after the data ends as
the average of the same weekday and hour over the last few weeks, the seasonal baseline a
planner checks first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.functions.measures import day_of_week, hour_of_day
from kassa.operators.aggregates import units_by
from kassa.operators.joins import join_dimension
from kassa.operators.rules import quantity_overflows
from kassa.session import ensure_checkpoint_dir
from kassa.sources import tables

WEEK_CELLS = 7 * 24


def _cell(ts: str = "sold_at"):
    return day_of_week(ts) * 24 + hour_of_day(ts)


def branch_profiles(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """(branch_key, units, shape): ``shape`` holds each week cell's share of the branch's units,
    cell = dow*24 + hour, as a 168-element array.

    Only timed sales of known branches with a positive total count, without returns and typing
    errors, which say nothing about when customers come. Cells are tallied per
    branch first, so a branch contributes at most 168 rows to its own list.
    """
    timed = sales.where(F.col("sold_at").isNotNull() & (F.col("quantity") > 0)
                        & ~F.coalesce(quantity_overflows(), F.lit(False)))
    tally = units_by(timed, ["branch_key", _cell().alias("cell")])
    known = join_dimension(tally, branches.select("branch_key").distinct(), "branch_key",
                           "left_semi")
    per_branch = known.groupBy("branch_key").agg(
        F.map_from_entries(F.collect_list(F.struct("cell", F.coalesce("units", F.lit(0)))))
        .alias("_cells"),
        F.sum(F.coalesce("units", F.lit(0))).alias("units"),
    ).where(F.col("units") > 0)
    shape = F.transform(
        F.sequence(F.lit(0), F.lit(WEEK_CELLS - 1)),
        lambda i: F.coalesce(F.element_at("_cells", i), F.lit(0)) / F.col("units"),
    )
    return per_branch.select("branch_key", "units", shape.alias("shape"))


def _features():
    """24 hour shares and 7 weekday shares of a shape."""
    def share(cells: int, cell_of):
        def of(i):
            own = F.filter("shape", lambda _, cell: cell_of(cell) == i)
            return F.aggregate(own, F.lit(0.0), lambda total, x: total + x)

        return F.transform(F.sequence(F.lit(0), F.lit(cells - 1)), of)

    return F.concat(share(24, lambda c: c % 24), share(7, lambda c: F.floor(c / 24)))


def branch_profile_clusters(
    sales: DataFrame, branches: DataFrame, k: int = 4, seed: int = 7, starts: int = 8
) -> DataFrame:
    """(branch_key, cluster, units, peak_dow, peak_hour): k-means on the branches' shares by hour
    and by weekday, with each branch's own busiest cell for reading the clusters.

    Most of a small branch's 168 cells are empty by chance, so clusters compare the 24 hours and 7
    weekdays instead. K-means can end in a poor split, so the best of several starts is taken.

    The profiles (one row per branch) are checkpointed before fitting, because k-means passes
    over them once per iteration.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    profiles = branch_profiles(sales, branches).select(
        "branch_key", "units", "shape", array_to_vector(_features()).alias("features")
    ).checkpoint()
    models = [KMeans(k=k, seed=seed + i, predictionCol="cluster").fit(profiles)
              for i in range(starts)]
    model = min(models, key=lambda m: m.summary.trainingCost)
    peak_cell = F.array_position("shape", F.array_max("shape")) - 1
    return model.transform(profiles).select(
        "branch_key",
        F.col("cluster").cast("int").alias("cluster"),
        "units",
        (peak_cell / 24).cast("int").alias("peak_dow"),
        (peak_cell % 24).cast("int").alias("peak_hour"),
    )


def hourly_demand_forecast(
    sales: DataFrame,
    branches: DataFrame,
    weeks: int = 4,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """(branch_key, forecast_hour, units_forecast) for the 168 hours from ``as_of``.

    ``as_of`` defaults to the hour after the last sale; only sales before it are used. A
    branch's forecast for an hour is its recent level (mean units per hour over the ``weeks``
    weeks before ``as_of``) spread over the week by its long-run shape (the share of its units
    that fell in that weekday and hour over all history), so sparse hours borrow strength from
    the whole history. A branch whose history nets to zero or less gets a flat week. Lines
    whose quantity breaks the four-digit rule are typing errors and are left out. Every known
    branch gets all 168 hours, generated per branch rather than by a join.
    """
    timed = sales.where(F.col("sold_at").isNotNull() & ~F.coalesce(quantity_overflows(),
                                                                    F.lit(False)))
    if as_of is None:
        last = timed.agg(F.max("sold_at")).first()[0]
        if last is None:
            return sales.sparkSession.createDataFrame(
                [], "branch_key string, forecast_hour timestamp_ntz, units_forecast double")
        as_of = last.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
    history = timed.where(F.col("sold_at") < F.lit(as_of))
    recent = history.where(F.col("sold_at") >= F.lit(as_of - dt.timedelta(weeks=weeks)))

    cells = units_by(history, ["branch_key", _cell().alias("cell")])
    per_branch = Window.partitionBy("branch_key")
    shape = cells.select(
        "branch_key", "cell",
        (F.coalesce("units", F.lit(0)) / F.sum(F.coalesce("units", F.lit(0))).over(per_branch)
         ).alias("share"),
        (F.sum(F.coalesce("units", F.lit(0))).over(per_branch) > 0).alias("_shaped"),
    )
    level = units_by(recent, ["branch_key"]).select(
        "branch_key", (F.coalesce("units", F.lit(0)) / (weeks * WEEK_CELLS)).alias("level"))
    shaped = shape.groupBy("branch_key").agg(F.max("_shaped").alias("_shaped"))

    base = F.lit(as_of).cast("timestamp_ntz")
    hours = branches.select("branch_key").distinct().select(
        "branch_key", F.explode(F.sequence(F.lit(0), F.lit(WEEK_CELLS - 1))).alias("h"))
    calendar = hours.select(
        "branch_key", (base + F.make_dt_interval(hours=F.col("h"))).alias("forecast_hour"),
    ).withColumn("cell", _cell("forecast_hour"))
    joined = (
        calendar.join(shape.select("branch_key", "cell", "share"), ["branch_key", "cell"],
                      "left_outer")
        .join(shaped, "branch_key", "left_outer")
        .join(level, "branch_key", "left_outer")
    )
    share = F.when(F.col("_shaped"), F.coalesce("share", F.lit(0.0))).otherwise(
        1.0 / WEEK_CELLS)
    forecast = F.coalesce(F.col("level"), F.lit(0.0)) * WEEK_CELLS * share
    forecast = F.greatest(forecast, F.lit(0.0))  # returns can outweigh sales in a sparse hour
    return joined.select("branch_key", "forecast_hour", forecast.alias("units_forecast"))


# ------------------------------------------------------------------------------------- jobs


def branch_profile_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_profile_clusters(tables.sales(spark, tables_dir),
                                   tables.branches(spark, tables_dir))


def hourly_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_demand_forecast(tables.sales(spark, tables_dir),
                                  tables.branches(spark, tables_dir))
