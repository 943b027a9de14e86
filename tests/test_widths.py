"""Large tables are dealt to more tasks than the shuffle setting names, so that the memory of a task stays bounded."""

import os
import re

import pytest

from agora.functions import widths
from agora.operators import replay as RP
from agora.plans import bidding, quality
from agora.sources import Tables
from compare import rows_of


QUERIES = [
    bidding.place_bids, quality.ingest_orders, bidding.bid_outcome_summary,
    bidding.place_bids_open_cap, bidding.place_bids_snapshot,
]


@pytest.mark.parametrize("query", QUERIES)
def test_width_grows_with_the_table(spark, monkeypatch, query):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    expected = rows_of(query(spark, base))
    monkeypatch.setattr(widths, "BYTES_PER_TASK", 2000)
    table = query(spark, base)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert max(int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)) > 8
    assert rows_of(table) == expected


def test_tables_of_unknown_size_keep_the_setting(spark):
    assert widths.tasks_for(spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "a bigint")) == 1


def test_a_cached_micro_batch_has_a_size(spark, monkeypatch):
    """The order stream caches each micro-batch, whose rows Spark can't size otherwise."""
    monkeypatch.setattr(widths, "BYTES_PER_TASK", 2000)
    rows = spark.createDataFrame(spark.sparkContext.parallelize([(n,) for n in range(10_000)]), "a bigint").persist()
    rows.count()
    assert widths.tasks_for(rows.select("a")) > 8
    rows.unpersist()


def test_a_bid_is_sorted_without_the_columns_of_listings(spark):
    """All bids of a busy product are sorted in one task, so its memory follows the width of a row."""
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    bids = RP.prepare_commands(t.auction_command.filter("kind = 'BID'"), t.product, t.sales_customer)[0]
    assert len(bids.columns) <= 8
    assert bids.count() > 0 and bids.filter("terms IS NOT NULL").count() == 0


def test_a_command_is_dealt_by_the_number_of_its_stretch(spark):
    """The points that split a busy product are not shuffled with each of its commands."""
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    commands = RP.prepare_commands(t.auction_command, t.product, t.sales_customer)[0]
    ordered = RP.in_order(commands, RP.quiet_points(t.auction_command, least=50))
    plan = ordered._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(product_id#\d+L, stretch#\d+, \d+\)", plan)
