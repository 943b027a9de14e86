"""Cities as one place each: common spellings, demand over time, and where to open new stores.

Addresses spell some cities in several ways. ``conformed_addresses`` gives
each city one spelling; the reports here build on it, so that a city's sales
come together in one row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agora.functions.money import money_sum
from agora.functions.shipping import ship_task_code
from agora.functions.time import utc_day
from agora.operators import retail
from agora.schemas import MONEY_SUM

EARTH_RADIUS_KM = 6371.0
NEAREST_HUB_KM = 80.0  # about an hour's drive


def tidy(city: str | None) -> str | None:
    """Composed Unicode form, single spaces, none at the ends."""
    return None if city is None else " ".join(unicodedata.normalize("NFC", city).split())


def _tidied(city: Column) -> Column:
    """``tidy`` as a column. Python, as Spark has no Unicode normal forms; use it on distinct spellings."""
    ship_task_code("agora.operators.cities")
    return F.pandas_udf(lambda cities: cities.map(tidy, na_action="ignore"), "string")(city)


def _same_city(tidied: Column) -> Column:
    """Equal for two tidy spellings of one city; accents, hyphens and apostrophes still tell cities apart."""
    return F.lower(tidied)


def spellings(address: DataFrame) -> DataFrame:
    """Per state and stored ``city``: ``same``, which all spellings of the city share, and the ``usual`` one.

    The usual spelling is the tidy form that most addresses have; ties go to
    the smallest in code-point order. One row per distinct spelling.
    """
    counts = address.groupBy("state_province_id", "city").agg(F.count("*").alias("n"))
    forms = counts.withColumn("tidy", _tidied(F.col("city"))).withColumn("same", _same_city(F.col("tidy")))
    votes = forms.groupBy("state_province_id", "same", "tidy").agg(F.sum("n").alias("votes"))
    best = F.min(F.struct((-F.col("votes")).alias("votes"), "tidy"))["tidy"]
    usual = votes.groupBy("state_province_id", "same").agg(best.alias("usual"))
    return forms.join(usual, ["state_province_id", "same"]).select("state_province_id", "city", "same", "usual")


def conformed_addresses(address: DataFrame) -> DataFrame:
    """The address table with one spelling per city of a state; all other columns stay.

    Applying it again changes nothing. Addresses without a city or a state
    keep what they have.
    """
    changed = spellings(address).filter("city != usual").select("state_province_id", "city", "usual")
    joined = address.join(changed, ["state_province_id", "city"], "left")
    return joined.withColumn("city", F.coalesce("usual", "city")).select(*address.columns)


def city_demand_trend(t, country: str = retail.UNITED_STATES) -> DataFrame:
    """Online sales per city and month, with the sums of the last and the previous 12 months and their difference.

    Months are calendar months in UTC; those without orders add nothing. The
    previous sum and the difference are null where those months begin before
    the first month of any order.
    """
    t = t.replaced(address=conformed_addresses(t.address))
    number = F.year("day") * 12 + F.month("day")
    orders = (
        retail.unique_orders(t.order_header, "customer_id", "ship_to_address_id", "online_order_flag", "sub_total", "order_date")
        .filter("online_order_flag")
        .withColumn("day", utc_day(F.col("order_date")).cast("date"))
        .groupBy("customer_id", F.col("ship_to_address_id").alias("address_id"), number.alias("number"))
        .agg(F.sum("sub_total").alias("sales"))
    )
    cities = (
        orders.join(retail.online_customers(t), "customer_id")
        .join(retail.places(t, country), "address_id")
        .groupBy("state", "city", "number")
        .agg(money_sum(F.col("sales")).alias("online_sales"))
    )
    first = t.order_header.select(utc_day(F.min("order_date")).cast("date").alias("day")).select(number).scalar()
    by_month = Window.partitionBy("state", "city").orderBy("number")

    def total(begin: int, end: int) -> Column:
        return F.coalesce(F.sum("online_sales").over(by_month.rangeBetween(begin, end)), F.lit(0)).cast(MONEY_SUM)

    sums = cities.select("*", total(-11, 0).alias("last_12_months"), total(-23, -12).alias("_previous"), first.alias("_first"))
    previous = F.when(F.col("number") - 23 >= F.col("_first"), F.col("_previous"))
    month = F.make_date(F.expr("(number - 1) div 12").cast("int"), F.pmod(F.col("number") - 1, F.lit(12)) + 1, F.lit(1))
    return sums.select(
        "state", "city", month.alias("month"), "online_sales", "last_12_months",
        previous.alias("previous_12_months"), (F.col("last_12_months") - previous).cast(MONEY_SUM).alias("change"),
    )


def distance_km(latitude: Column, longitude: Column, other: Column) -> Column:
    """Great-circle distance to ``other.latitude`` and ``other.longitude``, in degrees, on a sphere."""
    north, east = (F.radians(a - b) / 2 for a, b in ((latitude, other["latitude"]), (longitude, other["longitude"])))
    square = F.sin(north) ** 2 + F.cos(F.radians(latitude)) * F.cos(F.radians(other["latitude"])) * F.sin(east) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def store_sites(t, country: str = retail.UNITED_STATES, nearest_km: float = NEAREST_HUB_KM) -> DataFrame:
    """Cities with online demand and no top reseller within ``nearest_km``: their sales, position ``at`` and nearest hub.

    Cities without a known position are left out. Where no top reseller's
    city has one, the distance is null and all cities with a position stay.
    """
    known = spellings(t.address).join(retail.states(t, country), "state_province_id")
    sales = retail.city_gaps(t.replaced(address=conformed_addresses(t.address)), retail.SHIP_TO, country)
    usual = known.select("state", F.col("usual").alias("city"), "same").distinct()
    positions = (
        t.city_location.join(retail.states(t, country), "state_province_id")
        .withColumn("same", _same_city(_tidied(F.col("city"))))
        .groupBy("state", "same")
        .agg(F.min_by(F.struct("latitude", "longitude"), "city_id").alias("at"))
    )
    placed = usual.join(positions, ["state", "same"], "left").select("state", "city", "at")
    # At most as many as there are top resellers.
    hubs = (
        retail.excluded_cities(t, country=country)
        .join(known.select("state", "city", "usual"), ["state", "city"])
        .select("state", F.col("usual").alias("city")).distinct()
    )
    points = hubs.join(placed, ["state", "city"]).agg(F.collect_list("at")).scalar()
    here = F.col("at")
    distances = F.transform(F.col("_hubs"), lambda hub: distance_km(here["latitude"], here["longitude"], hub))
    return (
        sales.join(F.broadcast(hubs), ["state", "city"], "left_anti")
        .join(placed.filter("at IS NOT NULL"), ["state", "city"])
        .withColumn("_hubs", points)
        .withColumn("nearest_hub_km", F.array_min(distances))
        .filter(F.col("nearest_hub_km").isNull() | (F.col("nearest_hub_km") >= nearest_km))
    )


def recommend_store_sites(t, country: str = retail.UNITED_STATES, nearest_km: float = NEAREST_HUB_KM) -> DataFrame:
    """The cities of ``store_sites``, ranked in their state by online sales."""
    rank = F.rank().over(Window.partitionBy("state").orderBy(F.desc_nulls_last("online_sales")))
    return store_sites(t, country, nearest_km).select(
        "state", "city", "online_sales", "reseller_sales", "market_gap", "nearest_hub_km", rank.alias("state_rank")
    )
