"""Physical plans: no Cartesian products, Python only in the ordered fold, pruned scans."""

import os

import pytest

from agora.plans import auction, bidding, quality, retail

BATCH = {
    **{name: getattr(retail, name) for name in (
        "channel_sales", "top_resellers", "top_reseller_cities", "online_sales_by_city", "reseller_sales_by_city",
        "excluded_cities", "market_gap_ranking", "state_rank_registered", "state_rank_ship_to",
        "city_gap_registered", "city_gap_ship_to", "state_online_registered", "state_online_ship_to",
        "territory_city_sales", "city_gap_all_states", "top_online_city_per_state", "attribution_comparison",
        "site_selection_report")},
    **{name: getattr(auction, name) for name in (
        "eligible_products", "listing_defaults", "list_products", "bid_quote", "auction_winners",
        "close_expired", "auction_final_prices", "remove_products", "auction_status", "active_auction_bids",
        "latest_bid")},
    **{name: getattr(quality, name) for name in (
        "audit_keys", "audit_references", "audit_single_active", "audit_listings", "audit_bids",
        "audit_auction_tables", "audit_commands", "audit_retail_keys", "audit_retail_references",
        "ingest_commands", "ingest_orders")},
}
FOLD = {name: getattr(bidding, name) for name in (
    "place_bids", "place_bids_open_cap", "replay_commands", "replay_open_cap")}
PYTHON_NODES = ("MapInArrow", "MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("name", sorted(BATCH))
def test_relational_plans_stay_in_the_jvm(spark, base, name):
    plan = plan_text(BATCH[name](spark, base))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", sorted(FOLD))
def test_fold_plans_have_one_python_stage(spark, base, name):
    plan = plan_text(FOLD[name](spark, base))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("MapInArrow") == 1
    assert not any(node in plan for node in PYTHON_NODES if node != "MapInArrow")


def test_the_snapshot_after_a_bid_batch_judges_it_once(spark, base):
    assert plan_text(bidding.place_bids_snapshot(spark, base)).count("MapInArrow") == 1


def test_judged_bids_are_counted_without_another_join(spark, base):
    """A join by product would gather the bids of a busy one in a single task again."""
    assert "Join" not in plan_text(bidding.bid_outcome_summary(spark, base)).split("MapInArrow")[0]


def test_order_scan_reads_only_needed_columns(spark, base):
    plan = plan_text(retail.market_gap_ranking(spark, base))
    scans = [line for line in plan.splitlines() if "order_header" in line and "FileScan" in line]
    assert scans
    for scan in scans:
        assert "comment" not in scan and "tax_amt" not in scan and "freight" not in scan


def test_building_a_batch_query_starts_no_job(spark):
    """Schemas are declared and sizes are Spark's to judge, so nothing runs before the result is asked for."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    context = spark.sparkContext
    context.setJobGroup("building", "plans only")
    try:
        for query in {**BATCH, **FOLD}.values():
            query(spark, base)
        assert not context.statusTracker().getJobIdsForGroup("building")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
