"""Venue groups, the market dimension and the transfer routes derived from it.

The market universe is a dimension: it grows with listings, not with traffic. It is joined
plainly, so Spark broadcasts it as long as its size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOREIGN_EXCHANGES = ("Binance", "Kucoin")
KOREAN_EXCHANGES = ("Upbit", "Bithumb")
EXCHANGES = FOREIGN_EXCHANGES + KOREAN_EXCHANGES

# The four transfer routes shown on the dashboard, foreign buy leg first.
ROUTES = tuple(f"{buy}-{sell}" for buy in FOREIGN_EXCHANGES for sell in KOREAN_EXCHANGES)

# Market code of the KRW per USDT rate that converts Bithumb's KRW quotes.
RATE_MARKET = "KRW-USDT"

# Fixed fee schedule of the legacy fee-cost formula, used only by the literal fee-cost
# formulas: trade fee rate per exchange, and withdrawal fee in coins per (exchange, asset).
LEGACY_TRADE_FEE_RATES = {"Binance": 0.001, "Kucoin": 0.001, "Upbit": 0.0005, "Bithumb": 0.0025}
LEGACY_WITHDRAW_FEES = {
    ("Binance", "BTC"): 0.0002,
    ("Binance", "ETH"): 0.0015,
    ("Kucoin", "BTC"): 0.0005,
    ("Kucoin", "ETH"): 0.0015,
}
LEGACY_FEE_ASSETS = ("BTC", "ETH")


def venue_group(exchange):
    """'foreign' or 'korean' for an exactly spelled exchange name, else null."""
    return (
        F.when(exchange.isin(*FOREIGN_EXCHANGES), F.lit("foreign"))
        .when(exchange.isin(*KOREAN_EXCHANGES), F.lit("korean"))
    )


def route_fee_table(markets: DataFrame) -> DataFrame:
    """Every foreign-to-Korean exchange pair that lists an asset, with its fee terms.

    ``buy_keep`` and ``sell_keep`` are the fractions kept after each trade fee;
    ``withdraw_fee`` is charged in coins of the asset on the foreign leg.
    """
    buy = markets.filter(F.col("exchange_name").isin(*FOREIGN_EXCHANGES)).select(
        "symbol",
        F.col("exchange_name").alias("buy_exchange"),
        (F.lit(1.0) - F.col("trade_fee_rate")).alias("buy_keep"),
        F.col("withdraw_fee"),
    )
    sell = markets.filter(F.col("exchange_name").isin(*KOREAN_EXCHANGES)).select(
        "symbol",
        F.col("exchange_name").alias("sell_exchange"),
        (F.lit(1.0) - F.col("trade_fee_rate")).alias("sell_keep"),
    )
    return buy.join(sell, "symbol").select(
        "symbol",
        F.concat_ws("-", "buy_exchange", "sell_exchange").alias("exchange_pair"),
        "buy_keep",
        "withdraw_fee",
        "sell_keep",
        "buy_exchange",
        "sell_exchange",
    )


def symbol_lookup(markets: DataFrame) -> DataFrame:
    """Upper-cased market code to canonical symbol, one row per code."""
    return markets.groupBy(F.upper("market").alias("market_key")).agg(
        F.min("symbol").alias("canonical_symbol")
    )


ROUTE_FEE_TABLE_SQL = """
SELECT b.symbol, b.exchange_name || '-' || s.exchange_name AS exchange_pair,
       1.0::DOUBLE - b.trade_fee_rate AS buy_keep, b.withdraw_fee,
       1.0::DOUBLE - s.trade_fee_rate AS sell_keep
FROM markets b JOIN markets s ON b.symbol = s.symbol
WHERE b.exchange_name IN ('Binance', 'Kucoin') AND s.exchange_name IN ('Upbit', 'Bithumb')
"""
