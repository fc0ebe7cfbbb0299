"""What transfers of coins to Korea really earned, with the price at arrival and not at purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.operators.asof import asof_join, periods
from spreadlens.operators.dimensions import FOREIGN_EXCHANGES, KOREAN_EXCHANGES
from spreadlens.operators.ticks import USABLE_TICKS_CTE


def transfer_backtest(ticks: DataFrame, routes: DataFrame, withdraw_fees: DataFrame, minutes: int = 10) -> DataFrame:
    """Profit of every coin bought abroad and sold in Korea once it has arrived.

    ``ticks`` are usable prices. Each foreign tick buys one coin; after ``minutes`` it is sold at
    the Korean exchange's next price, also if that comes days later. The withdrawal fee is the one
    in force at the purchase. While withdrawals are suspended, and without a later price, there is
    no transfer.
    """
    fees = periods(withdraw_fees, ["exchange_name", "symbol"], F.col("withdraw_fee"), "effective_from", "fee_id") \
        .where(F.col("value").isNotNull() & ~F.isnan("value")) \
        .select("symbol", F.col("exchange_name").alias("buy_exchange"), F.col("value").alias("fee"), "since", "until")
    buys = ticks.where(F.col("exchange_name").isin(*FOREIGN_EXCHANGES)) \
        .select("seq", "symbol", F.col("exchange_name").alias("buy_exchange"), "timestamp", F.col("price").alias("buy_price"))
    in_force = (buys["symbol"] == fees["symbol"]) & (buys["buy_exchange"] == fees["buy_exchange"]) \
        & (buys["timestamp"] >= fees["since"]) & (fees["until"].isNull() | (buys["timestamp"] < fees["until"]))
    sent = buys.join(fees, in_force).select(buys["*"], "fee") \
        .join(routes.select("symbol", "buy_exchange", "sell_exchange", "exchange_pair", "buy_keep", "sell_keep"), ["symbol", "buy_exchange"]) \
        .withColumn("arrival", F.col("timestamp") + F.make_dt_interval(mins=F.lit(minutes)))
    sales = ticks.where(F.col("exchange_name").isin(*KOREAN_EXCHANGES)) \
        .select("symbol", F.col("exchange_name").alias("sell_exchange"), F.col("timestamp").alias("arrival"),
                F.struct(F.col("timestamp").alias("at"), "price").alias("sale"))
    sold = asof_join(sent, sales, ["symbol", "sell_exchange"], "sale", time="arrival", later=True).where("sale is not null")
    profit = (F.col("buy_keep") - F.col("fee")) * F.col("sale.price") * F.col("sell_keep") - F.col("buy_price")
    return sold.select("seq", "symbol", "exchange_pair", "timestamp", "buy_price", F.col("fee").alias("withdraw_fee"),
                       F.col("sale.at").alias("sold_at"), F.col("sale.price").alias("sell_price"), profit.alias("profit_value"))


TRANSFER_BACKTEST_SQL = "WITH " + USABLE_TICKS_CTE + """,
fees AS (
  SELECT *, lead(effective_from) OVER (PARTITION BY exchange_name, symbol ORDER BY effective_from) AS until
  FROM (SELECT *, row_number() OVER (PARTITION BY exchange_name, symbol, effective_from ORDER BY fee_id DESC) AS rn FROM withdraw_fees)
  WHERE rn = 1
),
sent AS (
  SELECT u.seq, u.symbol, u.exchange_name AS f, s.exchange_name AS k, u."timestamp", u.price AS buy_price, w.withdraw_fee,
         1.0::DOUBLE - b.trade_fee_rate AS buy_keep, 1.0::DOUBLE - s.trade_fee_rate AS sell_keep,
         u."timestamp" + INTERVAL 10 MINUTE AS arrival
  FROM usable u
  JOIN markets b ON b.symbol = u.symbol AND b.exchange_name = u.exchange_name
  JOIN markets s ON s.symbol = u.symbol AND s.exchange_name IN ('Upbit', 'Bithumb')
  JOIN fees w ON w.symbol = u.symbol AND w.exchange_name = u.exchange_name AND u."timestamp" >= w.effective_from
             AND (w.until IS NULL OR u."timestamp" < w.until)
  WHERE u.exchange_name IN ('Binance', 'Kucoin') AND NOT isnan(w.withdraw_fee)
)
SELECT t.seq, t.symbol, t.f || '-' || t.k AS exchange_pair, t."timestamp", t.buy_price, t.withdraw_fee,
       u."timestamp" AS sold_at, u.price AS sell_price,
       (t.buy_keep - t.withdraw_fee) * u.price * t.sell_keep - t.buy_price AS profit_value
FROM sent t ASOF JOIN usable u ON t.symbol = u.symbol AND t.k = u.exchange_name AND t.arrival <= u."timestamp"
"""
