"""Physical plans of the batch jobs: no Python evaluation, no pairwise joins, broadcast dimensions."""

import pytest

from spreadlens import jobs

# Batch jobs that only build a plan (no writes, no streams), so planning them is cheap.
BATCH_JOBS = [
    "dedup_ticks", "filter_venues", "bound_lateness", "late_ticks", "foreign_average", "korean_average", "premium",
    "pair_premium", "premium_daily", "top_premiums", "premium_quantiles", "premium_summary", "premium_alerts",
    "alert_episodes", "market_overview", "price_bars", "feed_gaps", "stale_quotes", "exchange_spread",
    "route_fee_table", "route_breakeven", "attach_fees", "route_values_wide", "route_values",
    "route_values_all_assets", "dedup_routes", "route_series", "route_profit", "best_route", "route_profit_daily", "route_profit_episodes",
    "normalize_feeds", "normalize_feeds_literal", "normalize_binance", "split_rejects", "attach_fx",
    "krw_usdt_rates", "tracked_markets", "untracked_markets", "canonical_symbols", "coerce_numerics",
    "feed_health", "decode_messages", "stamp_ticks", "undecodable_messages", "encode_messages",
    "premium_from_responses",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(spark, root, name) -> str:
    return getattr(jobs, name)(spark, root)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_stays_in_the_jvm_without_pairwise_joins(spark, mid_root, name):
    plan = _plan(spark, mid_root, name)
    assert not [node for node in PYTHON_NODES if node in plan]
    assert not [node for node in PAIRWISE_NODES if node in plan]


@pytest.mark.parametrize("name", ["route_values", "dedup_routes", "route_profit", "premium_alerts", "normalize_feeds"])
def test_dimension_joins_are_broadcast(spark, mid_root, name):
    plan = _plan(spark, mid_root, name)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["premium", "pair_premium", "route_profit", "exchange_spread", "dedup_routes",
                                  "price_bars", "stale_quotes"])
def test_price_only_jobs_read_only_the_columns_they_use(spark, mid_root, name):
    plan = _plan(spark, mid_root, name)
    scans = [line for line in plan.splitlines() if "prices.parquet" in line]
    assert scans
    for scan in scans:
        schema = scan.split("ReadSchema:", 1)[1]
        for unused in ("opening_price", "high_price", "low_price", "volume", "price_change"):
            assert unused not in schema, (name, unused)
