"""The order in which new stores open, against a plain greedy choice."""

import math
import os
import random
from decimal import Decimal

import pytest

from agora.operators import cities, store_network
from agora.sources import Tables

SITES = "state string, city string, online_sales decimal(38,4), at struct<latitude: double, longitude: double>"


def km(a, b):
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    return 6371 * 2 * math.asin(math.sqrt(math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2))


def greedy(rows, reach_km=80):
    sales = {(s, c): max(x or Decimal(0), Decimal(0)) for s, c, x, _ in rows}
    at = {(s, c): p for s, c, _, p in rows}
    near = {a: [b for b in at if km(at[a], at[b]) < reach_km] for a in at}
    unserved, served, found = set(at), Decimal(0), []
    while any(sales[x] for x in unserved):
        gain, site = min((-sum(sales[b] for b in near[a] if b in unserved), a) for a in unserved)
        new = unserved.intersection(near[site])
        unserved -= new
        served -= gain
        found.append((len(found) + 1, *site, len(new), -gain, float(served) / float(sum(sales.values()))))
    return found


def planned(sites):
    return [tuple(r) for r in store_network.plan_store_network(sites).orderBy("site_number").collect()]


def assert_same_plan(found, expected):
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    assert [r[5] for r in found] == pytest.approx([r[5] for r in expected])


def test_equals_a_plain_greedy_choice(spark):
    """Made-up cities: a crowded region with many ties, both sides of the date line, and the pole."""
    draw = random.Random(5)
    rows = [(draw.choice("AB"), f"c{k}", draw.choice([None, Decimal(-3), Decimal(0), Decimal(10), Decimal(10), Decimal(25)]),
             (draw.uniform(44, 48), draw.uniform(-100, -95))) for k in range(120)]
    rows += [("D", "east", Decimal(4), (10.0, 179.9)), ("D", "west", Decimal(4), (10.0, -179.9)),
             ("P", "one", Decimal(1), (89.9, 0.0)), ("P", "two", Decimal(2), (89.9, 180.0)), ("Z", "none", None, (0.0, 0.0))]
    found = planned(spark.createDataFrame(rows, SITES))
    assert_same_plan(found, greedy(rows))
    assert found[-1][5] == 1.0


def test_no_sales_give_no_sites(spark):
    none = spark.createDataFrame([("A", "a", None, (1.0, 1.0)), ("A", "b", Decimal(-1), (1.0, 1.0))], SITES)
    assert planned(none) == [] and planned(none.limit(0)) == []


def test_whole_tables(spark, sf001):
    sites = cities.store_sites(Tables(spark, sf001)).select("state", "city", "online_sales", "at")
    rows = [(r.state, r.city, r.online_sales, tuple(r.at)) for r in sites.collect()]
    found = planned(sites)
    assert len(found) > 10
    assert_same_plan(found, greedy(rows))
