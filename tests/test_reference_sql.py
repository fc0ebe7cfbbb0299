"""Every query that has reference SQL matches it on the stored tables."""

import pytest

from spreadlens import jobs
from spreadlens.operators import dimensions, monitor, premium, routes, ticks, transfers
from spreadlens.plans import batch
from tests.conftest import TABLES
from tests.frames import assert_same_rows, duck_connection

CASES = {
    "dedup_ticks": (jobs.dedup_ticks, ticks.DEDUP_TICKS_SQL),
    "filter_venues": (jobs.filter_venues, ticks.FILTER_VENUES_SQL),
    "bound_lateness": (jobs.bound_lateness, ticks.BOUND_LATENESS_SQL),
    "late_ticks": (jobs.late_ticks, ticks.LATE_TICKS_SQL),
    "foreign_average": (jobs.foreign_average, premium.FOREIGN_AVERAGE_SQL),
    "korean_average": (jobs.korean_average, premium.KOREAN_AVERAGE_SQL),
    "premium": (jobs.premium, premium.PREMIUM_SQL),
    "pair_premium": (jobs.pair_premium, premium.PAIR_PREMIUM_SQL),
    "premium_daily": (jobs.premium_daily, premium.PREMIUM_DAILY_SQL),
    "top_premiums": (jobs.top_premiums, premium.TOP_PREMIUMS_SQL),
    "premium_summary": (jobs.premium_summary, premium.PREMIUM_SUMMARY_SQL),
    "premium_alerts": (jobs.premium_alerts, monitor.PREMIUM_ALERTS_SQL),
    "alert_episodes": (jobs.alert_episodes, monitor.ALERT_EPISODES_SQL),
    "market_overview": (jobs.market_overview, monitor.MARKET_OVERVIEW_SQL),
    "price_bars": (jobs.price_bars, monitor.PRICE_BARS_SQL),
    "feed_gaps": (jobs.feed_gaps, monitor.FEED_GAPS_SQL),
    "stale_quotes": (jobs.stale_quotes, monitor.STALE_QUOTES_SQL),
    "exchange_spread": (jobs.exchange_spread, monitor.EXCHANGE_SPREAD_SQL),
    "route_fee_table": (jobs.route_fee_table, dimensions.ROUTE_FEE_TABLE_SQL),
    "route_breakeven": (jobs.route_breakeven, routes.ROUTE_BREAKEVEN_SQL),
    "attach_fees": (jobs.attach_fees, routes.ATTACH_FEES_SQL),
    "route_values_wide": (jobs.route_values_wide, routes.ROUTE_VALUES_WIDE_SQL),
    "route_values": (jobs.route_values, routes.ROUTE_VALUES_SQL),
    "route_values_all_assets": (jobs.route_values_all_assets, routes.ROUTE_VALUES_ALL_ASSETS_SQL),
    "dedup_routes": (jobs.dedup_routes, routes.DEDUP_ROUTES_SQL),
    "route_series": (jobs.route_series, routes.ROUTE_SERIES_SQL),
    "route_profit": (jobs.route_profit, routes.ROUTE_PROFIT_SQL),
    "best_route": (jobs.best_route, routes.BEST_ROUTE_SQL),
    "route_profit_daily": (jobs.route_profit_daily, routes.ROUTE_PROFIT_DAILY_SQL),
    "premium_in_krw": (jobs.premium_in_krw, premium.PREMIUM_IN_KRW_SQL),
    "premium_persistence": (jobs.premium_persistence, premium.PREMIUM_PERSISTENCE_SQL),
    "route_profit_alerts": (jobs.route_profit_alerts, routes.ROUTE_PROFIT_ALERTS_SQL),
    "transfer_backtest": (jobs.transfer_backtest, transfers.TRANSFER_BACKTEST_SQL),
    "backfill_prices": (jobs.backfill_prices, batch.BACKFILL_PRICES_SQL),
    "route_profit_episodes": (jobs.route_profit_episodes, routes.PROFIT_EPISODES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, mid_root, name):
    job, sql = CASES[name]
    actual = job(spark, mid_root).toPandas()
    expected = duck_connection(mid_root, TABLES).execute(sql).fetchdf()
    assert_same_rows(actual, expected)
