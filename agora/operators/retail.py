"""Retail location analytics: where online demand outruns reseller sales.

Orders are placed on the map in two ways:

- **registered**: at every address linked to the customer's person (online)
  or store (reseller) in ``entity_address``; two links into one city count
  an order twice there, on purpose.
- **ship_to**: at the order's own ``ship_to_address_id``.

An order is *online* when its customer's person is an individual
(``person_type = 'IN'``); under ship-to attribution the online flag must
also be set. It is *reseller* when the customer's store exists. The two
channels are not exclusive.

Scale notes. The order table is the only fact; everything else is a
dimension keyed by customer, entity or address. Orders are de-duplicated on
``sales_order_id`` (a uniform key, so the shuffle has no hot partition) and
summed per customer (and ship-to address) *before* any dimension join, with
map-side partial aggregation. The joins then carry one row per customer
instead of one per order, which also removes the skew of very active
customers. Only the fixed state table and top-n sets are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agora.functions.joins import bounded_broadcast
from agora.functions.money import money_sum
from agora.schemas import MONEY_SUM

UNITED_STATES = "United States"
ONLINE, RESELLER = "online", "reseller"
REGISTERED, SHIP_TO = "registered", "ship_to"


# ---------------------------------------------------------------- building blocks


def unique_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per ``sales_order_id``; rows sharing the id are copies.

    The projected columns are fixed-width, so this stays a hash aggregate
    keyed by the id, partially applied before the shuffle.
    """
    cols = ["sales_order_id", *[c for c in columns if c != "sales_order_id"]]
    return orders.select(*cols).dropDuplicates(["sales_order_id"])


def unique_links(entity_address: DataFrame) -> DataFrame:
    """Entity-to-address links with exact repeated rows counted once.

    A pair linked under two address types stays two links.
    """
    return entity_address.select("business_entity_id", "address_id", "address_type").distinct()


def states(t, country: str = UNITED_STATES, state: str | None = None) -> DataFrame:
    """(state_province_id, state) of one country, optionally one state by name."""
    sp = t.state_province.filter(F.col("country_name") == country)
    if state is not None:
        sp = sp.filter(F.col("name") == state)
    return sp.select("state_province_id", F.col("name").alias("state"))


def places(t, country: str = UNITED_STATES, state: str | None = None) -> DataFrame:
    """(address_id, city, state) for addresses of the country; unknown states drop out."""
    return (
        t.address.select("address_id", "city", "state_province_id")
        .join(states(t, country, state), "state_province_id")
        .drop("state_province_id")
    )


def online_customers(t) -> DataFrame:
    """(customer_id, entity_id): customers whose person is an individual."""
    individuals = t.person.filter(F.col("person_type") == "IN").select(
        F.col("business_entity_id").alias("entity_id")
    )
    return t.sales_customer.select("customer_id", F.col("person_id").alias("entity_id")).join(
        individuals, "entity_id"
    )


def reseller_customers(t) -> DataFrame:
    """(customer_id, entity_id, store_id, store_name): customers whose store exists."""
    stores = t.store.select(
        F.col("business_entity_id").alias("entity_id"), F.col("name").alias("store_name")
    )
    return (
        t.sales_customer.select("customer_id", F.col("store_id").alias("entity_id"))
        .join(stores, "entity_id")
        .withColumn("store_id", F.col("entity_id"))
    )


def customer_sales(t, attribution: str, online_flag: bool | None) -> DataFrame:
    """Order sales pre-aggregated per customer (and ship-to address).

    registered → (customer_id, sales); ship_to → (customer_id, address_id,
    sales). ``online_flag`` keeps only orders with that flag. Sums ignore
    nulls and are null when every order's sub_total is null, so summing
    these partial sums again gives exactly the per-order sum.
    """
    orders = unique_orders(
        t.order_header, "customer_id", "ship_to_address_id", "online_order_flag", "sub_total"
    )
    if online_flag is not None:
        orders = orders.filter(F.col("online_order_flag") == F.lit(online_flag))
    keys = ["customer_id"]
    if attribution == SHIP_TO:
        orders = orders.withColumnRenamed("ship_to_address_id", "address_id")
        keys.append("address_id")
    elif attribution != REGISTERED:
        raise ValueError(f"unknown attribution {attribution!r}")
    return orders.groupBy(*keys).agg(F.sum("sub_total").alias("sales"))


def channel_links(
    t,
    channel: str,
    attribution: str,
    country: str = UNITED_STATES,
    state: str | None = None,
) -> DataFrame:
    """Sales placed on cities: (store_id, store_name, city, state, sales).

    One row per (customer, address placement), before grouping; store
    columns are null for the online channel. Online under ship-to requires
    the online flag, as in the final store-site queries.
    """
    if channel == ONLINE:
        customers = online_customers(t).withColumn("store_id", F.lit(None).cast("bigint"))
        customers = customers.withColumn("store_name", F.lit(None).cast("string"))
        flag = True if attribution == SHIP_TO else None
    elif channel == RESELLER:
        customers = reseller_customers(t)
        flag = None
    else:
        raise ValueError(f"unknown channel {channel!r}")

    sales = customer_sales(t, attribution, flag).join(customers, "customer_id")
    if attribution == REGISTERED:
        links = unique_links(t.entity_address).select(
            F.col("business_entity_id").alias("entity_id"), "address_id"
        )
        sales = sales.join(links, "entity_id")
    return sales.join(places(t, country, state), "address_id").select(
        "store_id", "store_name", "city", "state", "sales"
    )


def sales_by_city(
    t,
    channel: str,
    attribution: str,
    country: str = UNITED_STATES,
    state: str | None = None,
    name: str = "sales",
) -> DataFrame:
    """(city, state, <name>): one channel's sales per city."""
    return (
        channel_links(t, channel, attribution, country, state)
        .groupBy("city", "state")
        .agg(money_sum(F.col("sales")).alias(name))
    )


def _with_absent_as_zero(left: DataFrame, right: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Left join ``right[value]``; rows with no match get 0, a matched null stays null."""
    hit = "_matched"
    joined = left.join(right.withColumn(hit, F.lit(True)), keys, "left")
    filled = F.when(F.col(hit).isNull(), F.lit(0).cast(MONEY_SUM)).otherwise(F.col(value))
    return joined.withColumn(value, filled).drop(hit)


def _gap(online: str = "online_sales", reseller: str = "reseller_sales") -> Column:
    return (F.col(online) - F.col(reseller)).cast(MONEY_SUM)


# ---------------------------------------------------------------- queries


def channel_sales(t, country: str = UNITED_STATES) -> DataFrame:
    """Sales per (channel, attribution, store, city, state), all four forms."""
    parts = [
        channel_links(t, channel, attribution, country)
        .groupBy("store_id", "store_name", "city", "state")
        .agg(money_sum(F.col("sales")).alias("sales"))
        .select(
            F.lit(channel).alias("channel"),
            F.lit(attribution).alias("attribution"),
            "store_id",
            "store_name",
            "city",
            "state",
            "sales",
        )
        for channel in (ONLINE, RESELLER)
        for attribution in (REGISTERED, SHIP_TO)
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def reseller_groups(t, country: str = UNITED_STATES) -> DataFrame:
    """Registered reseller sales per (store_id, store_name, city, state) as total_sales.

    The one store-level aggregate behind the top-reseller list and the
    per-city reseller sums, so both reuse the same plan.
    """
    return (
        channel_links(t, RESELLER, REGISTERED, country)
        .groupBy("store_id", "store_name", "city", "state")
        .agg(money_sum(F.col("sales")).alias("total_sales"))
    )


def top_resellers(t, n: int = 30, country: str = UNITED_STATES) -> DataFrame:
    """The n largest reseller (store, city, state) groups by registered address.

    A store with addresses in two cities forms two groups. Ties at the cut
    go to the smaller store_id, then city, then state.
    """
    groups = reseller_groups(t, country)
    return groups.orderBy(
        F.desc_nulls_last("total_sales"), F.asc("store_id"), F.asc("city"), F.asc("state")
    ).limit(n)


def top_reseller_cities(t, n: int = 30, country: str = UNITED_STATES) -> DataFrame:
    """The top-n reseller groups summed per city; other stores do not count."""
    return (
        top_resellers(t, n, country)
        .groupBy("city", "state")
        .agg(money_sum(F.col("total_sales")).alias("total_city_sales"))
    )


def online_sales_by_city(t, country: str = UNITED_STATES) -> DataFrame:
    """Online sales to individuals per city, by registered address."""
    return sales_by_city(t, ONLINE, REGISTERED, country, name="online_sales")


def reseller_sales_by_city(t, country: str = UNITED_STATES) -> DataFrame:
    """Reseller sales per city, by the stores' registered addresses.

    Rolled up from the store-level groups: a sum of group sums (nulls
    ignored) equals the sum over the orders' links.
    """
    return (
        reseller_groups(t, country)
        .groupBy("city", "state")
        .agg(money_sum(F.col("total_sales")).alias("reseller_sales"))
    )


def excluded_cities(t, n: int = 30, country: str = UNITED_STATES) -> DataFrame:
    """Cities hosting one of the top-n reseller groups (at most n rows)."""
    return top_resellers(t, n, country).select("city", "state").distinct()


def market_gap_ranking(t, k: int = 10, n: int = 30, country: str = UNITED_STATES) -> DataFrame:
    """Top-k cities by online minus reseller sales, leaving out top-reseller cities.

    Starts from the online side, so reseller-only cities never appear; a
    city name in another state than an excluded one stays.
    """
    ranked = _with_absent_as_zero(
        online_sales_by_city(t, country),
        reseller_sales_by_city(t, country),
        ["city", "state"],
        "reseller_sales",
    )
    ranked = ranked.join(bounded_broadcast(excluded_cities(t, n, country)), ["city", "state"], "left_anti")
    return (
        ranked.withColumn("market_gap", _gap())
        .orderBy(F.desc_nulls_last("market_gap"), F.asc("city"), F.asc("state"))
        .limit(k)
        .select("city", "state", "online_sales", "reseller_sales", "market_gap")
    )


def state_channel_rank(
    t, attribution: str, country: str = UNITED_STATES, fill_missing: bool = False
) -> DataFrame:
    """Rank the states with online sales by online and by reseller sales.

    ``fill_missing`` counts a state without reseller sales as 0 before
    ranking; otherwise its reseller_sales stays null and ranks last. Ties
    share a rank, with gaps after them.
    """
    online = (
        channel_links(t, ONLINE, attribution, country)
        .groupBy("state")
        .agg(money_sum(F.col("sales")).alias("online_sales"))
    )
    reseller = (
        channel_links(t, RESELLER, attribution, country)
        .groupBy("state")
        .agg(money_sum(F.col("sales")).alias("reseller_sales"))
    )
    states_ = online.join(reseller, "state", "left")
    if fill_missing:
        states_ = states_.withColumn(
            "reseller_sales", F.coalesce("reseller_sales", F.lit(0).cast(MONEY_SUM))
        )
    # One row per state of a fixed geography: a global window is cheap here.
    by_online = Window.orderBy(F.desc_nulls_last("online_sales"))
    by_reseller = Window.orderBy(F.desc_nulls_last("reseller_sales"))
    return states_.select(
        "state",
        "online_sales",
        "reseller_sales",
        F.rank().over(by_online).alias("online_rank"),
        F.rank().over(by_reseller).alias("reseller_rank"),
    )


def city_gaps(t, attribution: str, country: str = UNITED_STATES, state: str | None = None) -> DataFrame:
    """(state, city, online_sales, reseller_sales, market_gap) for every online city.

    ``reseller_sales`` is 0 without reseller orders, and also when none of them has an amount.
    """
    online = sales_by_city(t, ONLINE, attribution, country, state, name="online_sales")
    reseller = sales_by_city(t, RESELLER, attribution, country, state, name="reseller_sales")
    gaps = online.join(reseller, ["city", "state"], "left").withColumn(
        "reseller_sales", F.coalesce("reseller_sales", F.lit(0).cast(MONEY_SUM))
    )
    return gaps.withColumn("market_gap", _gap()).select(
        "state", "city", "online_sales", "reseller_sales", "market_gap"
    )


def city_market_gap(t, state: str, attribution: str, country: str = UNITED_STATES) -> DataFrame:
    """Gap for every online city of one state; no exclusion and no limit."""
    return city_gaps(t, attribution, country, state).drop("state")


def city_gap_all_states(t, country: str = UNITED_STATES) -> DataFrame:
    """Gap for every online city of every state, by ship-to address."""
    return city_gaps(t, SHIP_TO, country)


def state_online_cities(t, state: str, attribution: str, country: str = UNITED_STATES) -> DataFrame:
    """(city, online_sales) for the cities of one state."""
    return sales_by_city(t, ONLINE, attribution, country, state, name="online_sales").drop("state")


def top_online_city_per_state(t, country: str = UNITED_STATES) -> DataFrame:
    """Per state, every city whose ship-to online sales equal the state's largest."""
    cities = sales_by_city(t, ONLINE, SHIP_TO, country, name="online_sales")
    best = cities.groupBy("state").agg(F.max("online_sales").alias("best"))
    # At most one row per state of the geography.
    return (
        cities.join(best, "state")
        .filter(F.col("online_sales") == F.col("best"))
        .select("state", "city", "online_sales")
    )


def attribution_comparison(t, country: str = UNITED_STATES) -> DataFrame:
    """Reseller sales per city by registered address next to ship-to address."""
    registered = sales_by_city(t, RESELLER, REGISTERED, country, name="registered_sales")
    ship_to = sales_by_city(t, RESELLER, SHIP_TO, country, name="ship_to_sales")
    zero = F.lit(0).cast(MONEY_SUM)
    return registered.join(ship_to, ["city", "state"], "full").select(
        "city",
        "state",
        "registered_sales",
        "ship_to_sales",
        (F.coalesce("registered_sales", zero) - F.coalesce("ship_to_sales", zero))
        .cast(MONEY_SUM)
        .alias("difference"),
    )


def territory_city_sales(t, code: str = "US", n: int = 30) -> DataFrame:
    """Top-n cities by total due, linking each order to every store of its salesperson.

    Not city revenue: an order counts once for every store its salesperson
    serves and every distinct address link of that store, and the country
    filter is on the order's territory, not the store's address. Grouped by
    (city, state_province_id); the state id is not output, so a city name
    can repeat.
    """
    territories = t.sales_territory.filter(F.col("country_region_code") == code).select("territory_id")
    per_salesperson = (
        unique_orders(t.order_header, "territory_id", "sales_person_id", "total_due")
        .filter(F.col("sales_person_id").isNotNull())
        .join(territories, "territory_id", "left_semi")
        .groupBy("sales_person_id")
        .agg(F.sum("total_due").alias("total_due"))
    )
    stores = t.store.filter(F.col("sales_person_id").isNotNull()).select(
        F.col("business_entity_id").alias("store_id"), "sales_person_id"
    )
    links = unique_links(t.entity_address).select(
        F.col("business_entity_id").alias("store_id"), "address_id"
    )
    addresses = t.address.select("address_id", "city", "state_province_id")
    return (
        per_salesperson.join(stores, "sales_person_id")
        .join(links, "store_id")
        .join(addresses, "address_id")
        .groupBy("city", "state_province_id")
        .agg(money_sum(F.col("total_due")).alias("total_by_city"))
        .orderBy(F.desc_nulls_last("total_by_city"), F.asc("city"), F.asc("state_province_id"))
        .limit(n)
        .select("city", "total_by_city")
    )


OREGON, MARYLAND = "Oregon", "Maryland"


def site_selection_reports(t, country: str = UNITED_STATES) -> dict[str, DataFrame]:
    """The final store-site report set, one DataFrame per report."""
    return {
        "gap_top10": market_gap_ranking(t, 10, 30, country),
        "state_rank": state_channel_rank(t, SHIP_TO, country, fill_missing=True),
        "oregon_gap": city_market_gap(t, OREGON, SHIP_TO, country),
        "maryland_online": state_online_cities(t, MARYLAND, SHIP_TO, country),
    }


def site_selection_report(t, country: str = UNITED_STATES) -> DataFrame:
    """The four reports as one table, tagged by report; absent columns are null."""
    reports = site_selection_reports(t, country)
    columns = {
        "state": "string",
        "city": "string",
        "online_sales": "decimal(38,4)",
        "reseller_sales": "decimal(38,4)",
        "market_gap": "decimal(38,4)",
        "online_rank": "int",
        "reseller_rank": "int",
    }
    fixed = {"oregon_gap": {"state": OREGON}, "maryland_online": {"state": MARYLAND}}
    result = None
    for report, df in reports.items():
        cols = [F.lit(report).alias("report")]
        for name, dtype in columns.items():
            if name in df.columns:
                cols.append(F.col(name).cast(dtype).alias(name))
            elif name in fixed.get(report, {}):
                cols.append(F.lit(fixed[report][name]).cast(dtype).alias(name))
            else:
                cols.append(F.lit(None).cast(dtype).alias(name))
        part = df.select(*cols)
        result = part if result is None else result.unionByName(part)
    return result
