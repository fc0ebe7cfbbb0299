"""Transfer routes: buy an asset on a foreign exchange, withdraw it, sell it in Korea.

Two families live here. The *fee-cost* values reproduce the legacy formula, which prices
both legs with the single price of one tick and so only measures fees. The *route profit*
is the real two-price result: the foreign tick is the buy leg, the Korean tick of the same
5-second bucket the sell leg.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.functions import is_usable_price, utc_date
from spreadlens.operators.dimensions import (
    EXCHANGES, FOREIGN_EXCHANGES, KOREAN_EXCHANGES, LEGACY_FEE_ASSETS,
    LEGACY_TRADE_FEE_RATES, LEGACY_WITHDRAW_FEES, ROUTES,
)
from spreadlens.operators.islands import runs
from spreadlens.operators.ticks import USABLE_TICKS_CTE

_MICROS = 1_000_000
ROUTE_KEY = ["symbol", "exchange_pair"]


def fee_cost(price: Column, buy_keep: Column, withdraw_fee: Column, sell_keep: Column) -> Column:
    """Legacy per-tick value: ``(price * buy_keep - withdraw_fee) * sell_keep - price``."""
    return (price * buy_keep - withdraw_fee) * sell_keep - price


def _legacy_terms(route: str, asset: str):
    buy, sell = route.split("-")
    return (
        F.lit(1.0 - LEGACY_TRADE_FEE_RATES[buy]),
        F.lit(LEGACY_WITHDRAW_FEES[(buy, asset)]),
        F.lit(1.0 - LEGACY_TRADE_FEE_RATES[sell]),
    )


def _legacy_column(route: str, asset: str) -> str:
    return "profit_" + route.lower().replace("-", "_") + "_" + asset.lower()


def route_values_wide(ticks: DataFrame) -> DataFrame:
    """Eight legacy fee-cost columns on every tick: 4 routes x 2 fee assets."""
    values = []
    for route in ROUTES:
        for asset in LEGACY_FEE_ASSETS:
            buy_keep, withdraw, sell_keep = _legacy_terms(route, asset)
            values.append(fee_cost(F.col("price"), buy_keep, withdraw, sell_keep).alias(_legacy_column(route, asset)))
    return ticks.select("seq", "symbol", "exchange_name", "price", "timestamp", *values)


def route_values_all_assets(ticks: DataFrame) -> DataFrame:
    """The legacy unpivot: eight rows per tick, whatever the tick's own asset."""
    entries = []
    for route in ROUTES:
        for asset in LEGACY_FEE_ASSETS:
            buy_keep, withdraw, sell_keep = _legacy_terms(route, asset)
            entries.append(F.struct(
                F.lit(route).alias("exchange_pair"),
                F.lit(asset).alias("fee_asset"),
                fee_cost(F.col("price"), buy_keep, withdraw, sell_keep).alias("profit_value"),
            ))
    return ticks.select("seq", "symbol", "exchange_name", "timestamp", F.inline(F.array(*entries))).select(
        "seq", "symbol", "exchange_name", "exchange_pair", "fee_asset", "profit_value", "timestamp")


def attach_fees(ticks: DataFrame, routes: DataFrame) -> DataFrame:
    """Each tick joined to every transfer route of its own asset (at most four per asset)."""
    terms = routes.select("symbol", "exchange_pair", "buy_keep", "withdraw_fee", "sell_keep")
    return ticks.join(terms, "symbol").select(
        "seq", "symbol", "exchange_name", "price", "timestamp",
        "exchange_pair", "buy_keep", "withdraw_fee", "sell_keep",
    )


def route_values(ticks: DataFrame, routes: DataFrame) -> DataFrame:
    """Long-form fee-cost value per tick and route of the tick's own asset."""
    return attach_fees(ticks, routes).select(
        "seq", "symbol", "exchange_name",
        F.col("symbol").alias("fee_asset"),
        "exchange_pair",
        fee_cost(F.col("price"), F.col("buy_keep"), F.col("withdraw_fee"), F.col("sell_keep")).alias("profit_value"),
        "timestamp",
    )


def dedup_routes(values: DataFrame) -> DataFrame:
    """One stored value per (symbol, exchange_pair, timestamp).

    The candidate with the smallest (exchange_name, fee_asset) wins, null exchange last,
    so the stored value no longer depends on which duplicate a batch happened to see.
    """
    order = F.struct(F.col("exchange_name").isNull(), F.col("exchange_name"), F.col("fee_asset"))
    return values.groupBy("symbol", "exchange_pair", "timestamp").agg(
        F.min_by("profit_value", order).alias("profit_value")
    ).select("symbol", "exchange_pair", "profit_value", "timestamp")


def stored_route_values(prices: DataFrame, routes: DataFrame) -> DataFrame:
    """The stored fee-cost value per (symbol, exchange_pair, timestamp), straight from ticks.

    Equal to :func:`dedup_routes` over :func:`route_values`: every route of a symbol sees
    the same candidate ticks, so the winning tick (smallest exchange name, null last, then
    first arrival) is chosen once per (symbol, bucket) in one aggregation that also does
    the first-arrival dedup, and only then meets its routes.
    """
    usable = prices.filter(is_usable_price(F.col("price")))
    rank = F.struct(F.col("exchange_name").isNull(), F.col("exchange_name"), F.col("seq"))
    chosen = usable.groupBy("symbol", "timestamp").agg(F.min_by("price", rank).alias("price"))
    terms = routes.select("symbol", "exchange_pair", "buy_keep", "withdraw_fee", "sell_keep")
    return chosen.join(terms, "symbol").select(
        "symbol", "exchange_pair",
        fee_cost(F.col("price"), F.col("buy_keep"), F.col("withdraw_fee"), F.col("sell_keep")).alias("profit_value"),
        "timestamp",
    )


def route_series(stored: DataFrame) -> DataFrame:
    """The four dashboard routes side by side per symbol and 5-second time."""
    cols = [
        F.max(F.when(F.col("exchange_pair") == route, F.col("profit_value"))).alias(route.lower().replace("-", "_"))
        for route in ROUTES
    ]
    return stored.filter(F.col("exchange_pair").isin(*ROUTES)).groupBy("symbol", "timestamp").agg(*cols)


def bucket_quotes(prices: DataFrame) -> DataFrame:
    """Per (symbol, timestamp): the first-arrived usable price of each of the four exchanges.

    Deduplication and the pivot happen in one aggregation (``min_by`` price by ``seq``,
    restricted to each exchange), so two-leg questions need no self-join.
    """
    usable = prices.filter(is_usable_price(F.col("price")) & F.col("exchange_name").isin(*EXCHANGES))
    return usable.groupBy("symbol", "timestamp").agg(*[
        F.min_by(F.col("price"), F.when(F.col("exchange_name") == ex, F.col("seq"))).alias(ex)
        for ex in EXCHANGES
    ])


def _leg(exchange_col: str, exchanges) -> Column:
    expr = None
    for ex in exchanges:
        expr = F.when(F.col(exchange_col) == ex, F.col(ex)) if expr is None else expr.when(F.col(exchange_col) == ex, F.col(ex))
    return expr


def route_profit_from_quotes(quotes: DataFrame, routes: DataFrame) -> DataFrame:
    """Two-price route profit for every route whose both legs quoted in the bucket.

    ``(buy_keep - withdraw_fee) * sell_price * sell_keep - buy_price``: the USDT gained by
    buying one coin abroad, withdrawing it and selling what arrives in Korea.
    """
    terms = routes.select(
        "symbol", "exchange_pair", "buy_exchange", "sell_exchange", "buy_keep", "withdraw_fee", "sell_keep")
    joined = quotes.join(terms, "symbol")
    buy_price = _leg("buy_exchange", FOREIGN_EXCHANGES)
    sell_price = _leg("sell_exchange", KOREAN_EXCHANGES)
    profit = (F.col("buy_keep") - F.col("withdraw_fee")) * sell_price * F.col("sell_keep") - buy_price
    return joined.select(
        "symbol", "exchange_pair", profit.alias("profit_value"), "timestamp"
    ).filter(F.col("profit_value").isNotNull())


def route_profit(prices: DataFrame, routes: DataFrame) -> DataFrame:
    """Real two-price route profit per symbol, route and 5-second bucket."""
    return route_profit_from_quotes(bucket_quotes(prices), routes)


def best_route(profits: DataFrame) -> DataFrame:
    """The most profitable route per symbol and bucket; ties go to the smallest route name."""
    return profits.groupBy("symbol", "timestamp").agg(
        F.count("*").alias("routes"),
        F.min_by(F.struct("exchange_pair", "profit_value"),
                 F.struct(-F.col("profit_value"), F.col("exchange_pair"))).alias("best"),
    ).select("symbol", "timestamp", "routes", "best.exchange_pair", "best.profit_value")


def route_profit_daily(profits: DataFrame) -> DataFrame:
    """Per route and UTC day: buckets priced, how many were profitable, best and mean."""
    return profits.groupBy("symbol", "exchange_pair", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("buckets"),
        F.count(F.when(F.col("profit_value") > 0, 1)).alias("profitable"),
        F.max("profit_value").alias("max_profit"),
        F.avg("profit_value").alias("avg_profit"),
    )


def profit_runs(profits: DataFrame, max_step_seconds: int) -> DataFrame:
    """Stretches of a route's buckets with a positive profit, each at most so long after the one before.

    ``first`` and ``last`` row, number of ``buckets``, ``peak_profit`` and ``total_profit`` of each.
    """
    def stays_positive(previous: Column, current: Column) -> Column:
        step = F.unix_micros(current["timestamp"]) - F.unix_micros(previous["timestamp"])
        return ((current["profit_value"] > 0) == (previous["profit_value"] > 0)) & (step <= F.lit(max_step_seconds * _MICROS))

    totals = {"buckets": (F.count("*"), F.sum), "peak_profit": (F.max("profit_value"), F.max), "total_profit": (F.sum("profit_value"), F.sum)}
    return runs(profits.select(*ROUTE_KEY, "profit_value", "timestamp"), ROUTE_KEY, stays_positive, totals) \
        .where(F.col("first.profit_value") > 0)


def _episode_end(bucket_seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros("last.timestamp") + F.lit(bucket_seconds * _MICROS)).alias("episode_end")


def profit_episodes(profits: DataFrame, bucket_seconds: int = 5) -> DataFrame:
    """Stretches of consecutive buckets in which a route's two-price profit stays positive."""
    return profit_runs(profits, bucket_seconds).select(
        *ROUTE_KEY, F.col("first.timestamp").alias("episode_start"), _episode_end(bucket_seconds), "buckets", "peak_profit",
        (F.col("total_profit") / F.col("buckets")).alias("avg_profit"))


def route_profit_alerts(profits: DataFrame, rules: DataFrame, max_step_seconds: int = 180, bucket_seconds: int = 5) -> DataFrame:
    """One notice for each rule and profitable episode that lasts longer or peaks higher than the rule says.

    Polls skip buckets, so an episode goes on over up to ``max_step_seconds`` without a price; a bucket
    without profit ends it. A rule without an exchange pair watches all routes of its symbol.
    A missing threshold never fires.
    """
    seconds = ((F.unix_micros("episode_end") - F.unix_micros("episode_start")) / F.lit(_MICROS)).cast("long")
    episodes = profit_runs(profits, max_step_seconds).select(
        *ROUTE_KEY, F.col("first.timestamp").alias("episode_start"), _episode_end(bucket_seconds), "peak_profit").withColumn("seconds", seconds)
    watching = rules.select("rule_id", F.upper(F.regexp_replace("symbol", r"^\s+|\s+$", "")).alias("symbol"),
                            F.col("exchange_pair").alias("watched_pair"), "min_seconds", "min_profit", "channel")
    fires = F.coalesce(F.col("seconds") > F.col("min_seconds"), F.lit(False)) \
        | F.coalesce(F.col("peak_profit") > F.col("min_profit"), F.lit(False))
    return episodes.join(watching, "symbol").where((F.col("watched_pair").isNull() | (F.col("watched_pair") == F.col("exchange_pair"))) & fires) \
        .select("rule_id", *ROUTE_KEY, "episode_start", "episode_end", "seconds", "peak_profit", "channel")


def route_breakeven(routes: DataFrame) -> DataFrame:
    """The Korean premium in percent at which a route's profit is exactly zero.

    Profit is zero when ``sell_price / buy_price = 1 / (coins_delivered * sell_keep)``.
    """
    delivered = F.col("buy_keep") - F.col("withdraw_fee")
    breakeven = F.when(delivered > 0, (F.lit(1.0) / (delivered * F.col("sell_keep")) - F.lit(1.0)) * F.lit(100.0))
    return routes.select("symbol", "exchange_pair", delivered.alias("coins_delivered"), breakeven.alias("breakeven_percent"))


_ROUTES_CTE = """
routes AS (
  SELECT b.symbol, b.exchange_name AS buy_ex, s.exchange_name AS sell_ex,
         b.exchange_name || '-' || s.exchange_name AS exchange_pair,
         1.0::DOUBLE - b.trade_fee_rate AS buy_keep, b.withdraw_fee,
         1.0::DOUBLE - s.trade_fee_rate AS sell_keep
  FROM markets b JOIN markets s ON b.symbol = s.symbol
  WHERE b.exchange_name IN ('Binance', 'Kucoin') AND s.exchange_name IN ('Upbit', 'Bithumb')
)"""

ATTACH_FEES_SQL = "WITH " + USABLE_TICKS_CTE + "," + _ROUTES_CTE + """
SELECT u.seq, u.symbol, u.exchange_name, u.price, u."timestamp", r.exchange_pair, r.buy_keep,
       r.withdraw_fee, r.sell_keep
FROM usable u JOIN routes r ON u.symbol = r.symbol
"""

ROUTE_VALUES_SQL = "WITH " + USABLE_TICKS_CTE + "," + _ROUTES_CTE + """
SELECT u.seq, u.symbol, u.exchange_name, u.symbol AS fee_asset, r.exchange_pair,
       (u.price * r.buy_keep - r.withdraw_fee) * r.sell_keep - u.price AS profit_value, u."timestamp"
FROM usable u JOIN routes r ON u.symbol = r.symbol
"""

DEDUP_ROUTES_SQL = "WITH " + USABLE_TICKS_CTE + "," + _ROUTES_CTE + """,
v AS (
  SELECT u.symbol, u.exchange_name, r.exchange_pair, u."timestamp",
         (u.price * r.buy_keep - r.withdraw_fee) * r.sell_keep - u.price AS profit_value
  FROM usable u JOIN routes r ON u.symbol = r.symbol
)
SELECT symbol, exchange_pair, profit_value, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, exchange_pair, "timestamp"
                               ORDER BY exchange_name IS NULL, exchange_name) AS rn FROM v
) WHERE rn = 1
"""

ROUTE_SERIES_SQL = "WITH " + USABLE_TICKS_CTE + "," + _ROUTES_CTE + """,
v AS (
  SELECT u.symbol, u.exchange_name, r.exchange_pair, u."timestamp",
         (u.price * r.buy_keep - r.withdraw_fee) * r.sell_keep - u.price AS profit_value
  FROM usable u JOIN routes r ON u.symbol = r.symbol
),
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, exchange_pair, "timestamp"
                                 ORDER BY exchange_name IS NULL, exchange_name) AS rn FROM v
  ) WHERE rn = 1
)
SELECT symbol, "timestamp",
       max(profit_value) FILTER (WHERE exchange_pair = 'Binance-Upbit') AS binance_upbit,
       max(profit_value) FILTER (WHERE exchange_pair = 'Binance-Bithumb') AS binance_bithumb,
       max(profit_value) FILTER (WHERE exchange_pair = 'Kucoin-Upbit') AS kucoin_upbit,
       max(profit_value) FILTER (WHERE exchange_pair = 'Kucoin-Bithumb') AS kucoin_bithumb
FROM d WHERE exchange_pair IN ('Binance-Upbit', 'Binance-Bithumb', 'Kucoin-Upbit', 'Kucoin-Bithumb')
GROUP BY symbol, "timestamp"
"""

_ROUTE_PROFIT_CTE = USABLE_TICKS_CTE + "," + _ROUTES_CTE + """,
route_profit AS (
  SELECT r.symbol, r.exchange_pair,
         (r.buy_keep - r.withdraw_fee) * s.price * r.sell_keep - b.price AS profit_value, b."timestamp"
  FROM routes r
  JOIN usable b ON b.symbol = r.symbol AND b.exchange_name = r.buy_ex
  JOIN usable s ON s.symbol = r.symbol AND s.exchange_name = r.sell_ex AND s."timestamp" = b."timestamp"
)"""

ROUTE_PROFIT_SQL = "WITH " + _ROUTE_PROFIT_CTE + "\nSELECT * FROM route_profit"

BEST_ROUTE_SQL = "WITH " + _ROUTE_PROFIT_CTE + """
SELECT symbol, "timestamp", routes, exchange_pair, profit_value FROM (
  SELECT *, count(*) OVER (PARTITION BY symbol, "timestamp") AS routes,
         row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY profit_value DESC, exchange_pair) AS rn
  FROM route_profit
) WHERE rn = 1
"""

ROUTE_PROFIT_DAILY_SQL = "WITH " + _ROUTE_PROFIT_CTE + """
SELECT symbol, exchange_pair, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS buckets,
       count(*) FILTER (WHERE profit_value > 0) AS profitable, max(profit_value) AS max_profit,
       avg(profit_value) AS avg_profit
FROM route_profit GROUP BY ALL
"""

ROUTE_BREAKEVEN_SQL = "WITH " + _ROUTES_CTE + """
SELECT symbol, exchange_pair, buy_keep - withdraw_fee AS coins_delivered,
       CASE WHEN buy_keep - withdraw_fee > 0
            THEN (1.0 / ((buy_keep - withdraw_fee) * sell_keep) - 1.0) * 100 END AS breakeven_percent
FROM routes
"""

_LEGACY_TERMS = """
legacy AS (
  SELECT * FROM (VALUES
    ('Binance-Upbit', 'BTC', 0.001, 0.0002, 0.0005), ('Binance-Upbit', 'ETH', 0.001, 0.0015, 0.0005),
    ('Binance-Bithumb', 'BTC', 0.001, 0.0002, 0.0025), ('Binance-Bithumb', 'ETH', 0.001, 0.0015, 0.0025),
    ('Kucoin-Upbit', 'BTC', 0.001, 0.0005, 0.0005), ('Kucoin-Upbit', 'ETH', 0.001, 0.0015, 0.0005),
    ('Kucoin-Bithumb', 'BTC', 0.001, 0.0005, 0.0025), ('Kucoin-Bithumb', 'ETH', 0.001, 0.0015, 0.0025)
  ) AS t(exchange_pair, fee_asset, buy_fee, withdraw, sell_fee)
)"""

ROUTE_VALUES_ALL_ASSETS_SQL = "WITH " + USABLE_TICKS_CTE + "," + _LEGACY_TERMS + """
SELECT u.seq, u.symbol, u.exchange_name, l.exchange_pair, l.fee_asset,
       (u.price * (1.0::DOUBLE - l.buy_fee::DOUBLE) - l.withdraw::DOUBLE) * (1.0::DOUBLE - l.sell_fee::DOUBLE)
         - u.price AS profit_value,
       u."timestamp"
FROM usable u CROSS JOIN legacy l
"""


def _wide_sql() -> str:
    cols = []
    for route in ROUTES:
        for asset in LEGACY_FEE_ASSETS:
            buy, sell = route.split("-")
            cols.append(
                f"(price * (1.0::DOUBLE - {LEGACY_TRADE_FEE_RATES[buy]}::DOUBLE) - "
                f"{LEGACY_WITHDRAW_FEES[(buy, asset)]}::DOUBLE) * "
                f"(1.0::DOUBLE - {LEGACY_TRADE_FEE_RATES[sell]}::DOUBLE) - price AS {_legacy_column(route, asset)}"
            )
    return ("WITH " + USABLE_TICKS_CTE + "\nSELECT seq, symbol, exchange_name, price, \"timestamp\",\n  "
            + ",\n  ".join(cols) + "\nFROM usable\n")


ROUTE_VALUES_WIDE_SQL = _wide_sql()

_CLOSED_BUCKETS = "\"timestamp\" + INTERVAL 5 SECOND <= (SELECT max(\"timestamp\") - INTERVAL 30 SECOND FROM prices)"

ROUTE_PROFIT_STREAM_SQL = ROUTE_PROFIT_SQL + "\nWHERE " + _CLOSED_BUCKETS

PROFIT_EPISODES_SQL = "WITH " + _ROUTE_PROFIT_CTE + """,
p AS (SELECT * FROM route_profit WHERE profit_value > 0),
f AS (
  SELECT *, CASE WHEN epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (
                   PARTITION BY symbol, exchange_pair ORDER BY "timestamp")) = 5000000 THEN 0 ELSE 1 END AS starts
  FROM p
),
r AS (
  SELECT *, sum(starts) OVER (PARTITION BY symbol, exchange_pair ORDER BY "timestamp"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM f
)
SELECT symbol, exchange_pair, min("timestamp") AS episode_start,
       max("timestamp") + INTERVAL 5 SECOND AS episode_end, count(*) AS buckets,
       max(profit_value) AS peak_profit, avg(profit_value) AS avg_profit
FROM r GROUP BY symbol, exchange_pair, run
"""

ROUTE_PROFIT_ALERTS_SQL = "WITH " + _ROUTE_PROFIT_CTE + """,
f AS (
  SELECT *, CASE WHEN lag(profit_value) OVER route > 0
                  AND epoch_us("timestamp") - epoch_us(lag("timestamp") OVER route) <= 180000000 THEN 0 ELSE 1 END AS starts
  FROM route_profit WINDOW route AS (PARTITION BY symbol, exchange_pair ORDER BY "timestamp")
),
r AS (
  SELECT *, sum(starts) OVER (PARTITION BY symbol, exchange_pair ORDER BY "timestamp"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM f
),
e AS (
  SELECT symbol, exchange_pair, min("timestamp") AS episode_start, max("timestamp") + INTERVAL 5 SECOND AS episode_end,
         CAST((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000 AS BIGINT) + 5 AS seconds,
         max(profit_value) AS peak_profit
  FROM r WHERE profit_value > 0 GROUP BY symbol, exchange_pair, run
)
SELECT a.rule_id, e.*, a.channel FROM e JOIN route_alert_rules a ON upper(trim(a.symbol)) = e.symbol
WHERE (a.exchange_pair IS NULL OR a.exchange_pair = e.exchange_pair)
  AND (coalesce(e.seconds > a.min_seconds, FALSE) OR coalesce(e.peak_profit > a.min_profit, FALSE))
"""
