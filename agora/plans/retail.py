"""Retail jobs over a table folder: one function per report, taking (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from agora.operators import cities, retail, store_network
from agora.sources import Tables
from agora.sources.sinks import write_table


def channel_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """United States sales per channel, attribution, store and city."""
    return retail.channel_sales(Tables(spark, base_dir))


def top_resellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30 largest reseller (store, city, state) groups by registered address."""
    return retail.top_resellers(Tables(spark, base_dir))


def top_reseller_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales of the top 30 reseller groups, summed by city."""
    return retail.top_reseller_cities(Tables(spark, base_dir))


def online_sales_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online sales to individuals per city, by registered address."""
    return retail.online_sales_by_city(Tables(spark, base_dir))


def reseller_sales_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reseller sales per city, by the stores' registered addresses."""
    return retail.reseller_sales_by_city(Tables(spark, base_dir))


def excluded_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities hosting a top-30 reseller group."""
    return retail.excluded_cities(Tables(spark, base_dir))


def market_gap_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 cities by online minus reseller sales, top-reseller cities left out."""
    return retail.market_gap_ranking(Tables(spark, base_dir))


def state_rank_registered(spark: SparkSession, base_dir: str) -> DataFrame:
    """States ranked by online and reseller sales, registered addresses."""
    return retail.state_channel_rank(Tables(spark, base_dir), retail.REGISTERED)


def state_rank_ship_to(spark: SparkSession, base_dir: str) -> DataFrame:
    """States ranked by ship-to online and reseller sales; missing reseller sales are 0."""
    return retail.state_channel_rank(Tables(spark, base_dir), retail.SHIP_TO, fill_missing=True)


def city_gap_registered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market gap of every online city of Oregon, registered addresses."""
    return retail.city_market_gap(Tables(spark, base_dir), retail.OREGON, retail.REGISTERED)


def city_gap_ship_to(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market gap of every online city of Oregon, ship-to addresses."""
    return retail.city_market_gap(Tables(spark, base_dir), retail.OREGON, retail.SHIP_TO)


def state_online_registered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maryland cities by online sales, registered addresses."""
    return retail.state_online_cities(Tables(spark, base_dir), retail.MARYLAND, retail.REGISTERED)


def state_online_ship_to(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maryland cities by online sales, ship-to addresses with the online flag."""
    return retail.state_online_cities(Tables(spark, base_dir), retail.MARYLAND, retail.SHIP_TO)


def territory_city_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 30 cities by total due of US-territory orders, through the salesperson's stores."""
    return retail.territory_city_sales(Tables(spark, base_dir))


def city_gap_all_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market gap of every online city of every state, ship-to addresses."""
    return retail.city_gap_all_states(Tables(spark, base_dir))


def top_online_city_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top ship-to online city of each state, ties kept."""
    return retail.top_online_city_per_state(Tables(spark, base_dir))


def attribution_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reseller sales per city by registered and by ship-to address."""
    return retail.attribution_comparison(Tables(spark, base_dir))


def site_selection_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final store-site report set as one tagged table."""
    return retail.site_selection_report(Tables(spark, base_dir))


def conformed_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The address table with one spelling per city."""
    return cities.conformed_addresses(Tables(spark, base_dir).address)


def city_demand_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly online sales per United States city with the change over a year."""
    return cities.city_demand_trend(Tables(spark, base_dir))


def recommend_store_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities for new stores: online demand, and no top reseller within about an hour's drive."""
    return cities.recommend_store_sites(Tables(spark, base_dir))


def plan_store_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """New stores in the order to open them, each adding the most online demand that no earlier one reaches."""
    return store_network.plan_store_network(cities.store_sites(Tables(spark, base_dir)))


def write_conformed_addresses(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the conformed address table; a rerun replaces it."""
    return write_table(conformed_addresses(spark, base_dir), os.path.join(out_dir, "address"))


def write_store_sites(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the recommended sites as a table; a rerun replaces it."""
    return write_table(recommend_store_sites(spark, base_dir), os.path.join(out_dir, "store_sites"))


def write_market_gap_ranking(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the ranking as a table; a rerun replaces it."""
    return write_table(market_gap_ranking(spark, base_dir), os.path.join(out_dir, "market_gap_ranking"))


def write_site_selection_reports(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write each of the four store-site reports as its own table; reruns replace them."""
    reports = retail.site_selection_reports(Tables(spark, base_dir))
    return {name: write_table(df, os.path.join(out_dir, name)) for name, df in reports.items()}
