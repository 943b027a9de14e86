"""One spelling per city, and the reports that build on it."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from agora.operators import cities, retail
from agora.plans import retail as jobs
from agora.plans.reference_sql import reference_sql
from agora.sources import Tables
from compare import assert_same, duck, duck_rows, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["conformed_addresses", "city_demand_trend", "recommend_store_sites"])
def test_matches_reference_sql(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = getattr(jobs, name)(spark, base)
    if "nearest_hub_km" in found.columns:
        found = found.withColumn("nearest_hub_km", F.round("nearest_hub_km", 3))
    expected = duck_rows(duck(base), reference_sql(name))
    assert len(expected) > 0
    assert_same(rows_of(found), expected)


def test_spellings_of_one_city_become_the_usual_one(spark):
    # Made up for the test: case, spaces, decomposed accents, and look-alikes that are other cities.
    names = [(1, "Québec"), (1, "Québec"), (1, "QUÉBEC"), (1, " Québec "), (1, "Quebec"),
             (2, "B  a"), (2, "b a"), (1, "St-Jean"), (1, "St Jean"), (None, "x "), (3, None), (3, "　")]
    rows = [(k, None, None, city, state, None) for k, (state, city) in enumerate(names)]
    address = spark.createDataFrame(rows, "address_id long, address_line1 string, address_line2 string, city string, "
                                          "state_province_id long, postal_code string")
    once = cities.conformed_addresses(address)
    found = [r.city for r in once.orderBy("address_id").collect()]
    assert found == ["Québec"] * 4 + ["Quebec", "B a", "B a", "St-Jean", "St Jean", "x ", None, ""]
    assert rows_of(cities.conformed_addresses(once)) == rows_of(once)
    assert once.columns == address.columns and cities.conformed_addresses(address.limit(0)).count() == 0


def test_distance(spark):
    row = spark.createDataFrame([(0.0, 0.0, (0.0, 90.0))], "a double, b double, c struct<latitude: double, longitude: double>")
    found = row.select(cities.distance_km(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert found == pytest.approx(6371 * 3.141592653589793 / 2)


def test_reseller_orders_without_amounts_count_as_zero(spark, sf0001):
    """Worked out by hand: one online order of 10 and one reseller order without an amount in the same city."""
    t = Tables(spark, sf0001)
    state = t.state_province.filter("country_name = 'United States'").first()
    t = t.replaced(
        order_header=t.order_header.limit(0).unionByName(spark.createDataFrame(
            [(1, 1, True, 1, Decimal(10)), (2, 2, False, 1, None)],
            "sales_order_id long, customer_id long, online_order_flag boolean, ship_to_address_id long, sub_total decimal(19,4)"),
            allowMissingColumns=True),
        sales_customer=spark.createDataFrame([(1, 7, None), (2, None, 8)], "customer_id long, person_id long, store_id long"),
        person=spark.createDataFrame([(7, "IN")], "business_entity_id long, person_type string"),
        store=spark.createDataFrame([(8, "s")], "business_entity_id long, name string"),
        address=spark.createDataFrame([(1, "Town", state.state_province_id)], "address_id long, city string, state_province_id long"),
    )
    (row,) = retail.city_gap_all_states(t).collect()
    assert (row.city, row.online_sales, row.reseller_sales, row.market_gap) == ("Town", 10, 0, 10)
