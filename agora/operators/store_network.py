"""Several new stores planned together, each where it adds the most online demand to what the others reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agora.functions.lineage import materialize
from agora.operators.cities import EARTH_RADIUS_KM, distance_km
from agora.schemas import MONEY_SUM

REACH_KM = 80.0


def near_cities(cities: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """Pairs (a, b) of places less than ``reach_km`` apart, each with itself too, and the demand of b.

    Space is cut into cubes of that width. Two near places lie in the same
    cube or in touching ones, so only these are compared.
    """
    latitude, longitude = F.radians("at.latitude"), F.radians("at.longitude")
    axes = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    cubes = cities.select("*", *[F.floor(axis * EARTH_RADIUS_KM / reach_km).alias(name) for axis, name in zip(axes, "xyz")])
    around = cubes.select(F.col("place").alias("a"), F.col("at").alias("_from"), "x", "y", "z")
    for name in "xyz":
        around = around.withColumn(name, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])))
    pairs = around.join(cubes.withColumnRenamed("place", "b"), ["x", "y", "z"])
    apart = distance_km(F.col("_from.latitude"), F.col("_from.longitude"), F.col("at"))
    return pairs.filter(apart < reach_km).select("a", "b", "demand")


def _next_sites(unserved: DataFrame) -> DataFrame:
    """Places that come before every other one that could serve a city of theirs.

    Their gain can't change before their turn, so all of them are chosen in one step.
    """
    gains = unserved.groupBy("a").agg(F.sum("demand").cast(MONEY_SUM).alias("gain"), F.count("*").alias("new_cities"))
    turns = gains.filter("gain > 0").withColumn("turn", F.struct((-F.col("gain")).alias("less"), "a"))
    first_for = unserved.join(turns, "a").groupBy("b").agg(F.min("turn").alias("first"))
    rivals = unserved.join(first_for, "b").groupBy("a").agg(F.min("first").alias("first"))
    return turns.join(rivals, "a").filter("turn = first").select("a", "gain", "new_cities")


def plan_store_network(sites: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """Chosen sites in order, with what each adds and the share of all demand served so far.

    ``sites`` has ``state``, ``city``, ``online_sales`` and the position
    ``at``. A site serves the cities less than ``reach_km`` away. The next
    site is always the unserved city whose unserved surroundings have the
    largest online sales; ties go to the smaller state, then city. Missing
    and negative sales count as 0, and choosing ends when only such cities
    are left, so no sales at all give no rows.
    """
    demand = F.greatest(F.coalesce("online_sales", F.lit(0)), F.lit(0)).cast(MONEY_SUM)
    cities = materialize(sites.select(F.struct("state", "city").alias("place"), "at", demand.alias("demand")), "cities")
    unserved = materialize(near_cities(cities, reach_km), "near-cities")
    chosen = found = materialize(_next_sites(unserved), "sites")
    while not found.isEmpty():
        served = unserved.join(found, "a", "left_semi").select("b").distinct()
        left = unserved.join(served, "b", "left_anti").join(served.withColumnRenamed("b", "a"), "a", "left_anti")
        unserved = materialize(left.select("a", "b", "demand"), "near-cities")
        found = materialize(_next_sites(unserved), "sites")
        chosen = chosen.union(found)
    # One window over all sites: they lie apart, so the whole Earth has room for about 100,000 at 80 km.
    in_order = Window.orderBy(F.desc("gain"), "a")
    total = cities.agg(F.sum("demand").cast("double")).scalar()
    so_far = F.sum("gain").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("double")
    return chosen.select(
        F.row_number().over(in_order).alias("site_number"), "a.state", "a.city", "new_cities",
        F.col("gain").alias("new_online_sales"), so_far.alias("_served"),
    ).withColumn("served_share", F.col("_served") / total).drop("_served")
