"""The Korean premium: pooled Korean mean price over pooled foreign mean price per window.

All window statistics are conditional aggregates of one ``groupBy(symbol, window)``, so the
foreign and Korean sides never need a join: each window is computed once, in one shuffle
keyed by symbol and window start, which also spreads a hot symbol over its windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.functions import is_usable_price, utc_date
from spreadlens.operators.asof import asof_join
from spreadlens.operators.dimensions import EXCHANGES, FOREIGN_EXCHANGES, KOREAN_EXCHANGES, ROUTES
from spreadlens.operators.ticks import USABLE_TICKS_CTE

WINDOW = "3 minutes"
#: The columns of a stored premium table.
PREMIUM_ROWS = "timestamp timestamp, foreign_avg double, korean_avg double, profit_percent double, symbol string"


def _price_where(exchanges) -> Column:
    return F.when(F.col("exchange_name").isin(*exchanges), F.col("price"))


def window_means(ticks: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Per symbol and epoch-aligned window: pooled foreign and Korean mean price.

    Each tick weighs one: a mean over ticks, not of exchange means, not volume weighted.
    A side without ticks in the window has a null mean.
    """
    return (
        ticks.filter(F.col("exchange_name").isin(*EXCHANGES))
        .groupBy("symbol", F.window("timestamp", duration).alias("window"))
        .agg(
            F.avg(_price_where(FOREIGN_EXCHANGES)).alias("foreign_avg"),
            F.avg(_price_where(KOREAN_EXCHANGES)).alias("korean_avg"),
        )
    )


def _side_average(ticks: DataFrame, exchanges, name: str, duration: str) -> DataFrame:
    return (
        ticks.filter(F.col("exchange_name").isin(*exchanges))
        .groupBy("symbol", F.window("timestamp", duration).alias("window"))
        .agg(F.avg("price").alias(name))
        .select("symbol", F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"), name)
    )


def foreign_average(ticks: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Mean price over all Binance and Kucoin ticks per symbol and window."""
    return _side_average(ticks, FOREIGN_EXCHANGES, "foreign_avg", duration)


def korean_average(ticks: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Mean price over all Upbit and Bithumb ticks per symbol and window."""
    return _side_average(ticks, KOREAN_EXCHANGES, "korean_avg", duration)


def profit_percent(korean: Column, foreign: Column) -> Column:
    return (korean - foreign) / foreign * F.lit(100.0)


def premium(ticks: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Korean premium in percent per symbol and window, without fees.

    Only windows where both venue groups have ticks give a row; ``timestamp`` is the window
    start. Scaling every price by one factor leaves the premium unchanged.
    """
    means = window_means(ticks, duration)
    return means.filter(F.col("foreign_avg").isNotNull() & F.col("korean_avg").isNotNull()).select(
        F.col("window.start").alias("timestamp"),
        "foreign_avg",
        "korean_avg",
        profit_percent(F.col("korean_avg"), F.col("foreign_avg")).alias("profit_percent"),
        "symbol",
    )


def premium_in_krw(ticks: DataFrame, krw_quotes: DataFrame, official_rates: DataFrame, duration: str = WINDOW) -> DataFrame:
    """The premium with Korean prices turned into dollars by the official rate, one USDT counting as one dollar.

    :func:`premium` gets its USDT prices from Korea, so a premium on USDT itself cancels out there;
    here it shows. Each quote takes the latest rate published until then, also over nights and
    weekends. Of rates published again for the same time the later entry counts.
    """
    rates = official_rates.where(is_usable_price(F.col("krw_per_usd"))) \
        .groupBy(F.col("published_at").alias("timestamp")).agg(F.max_by("krw_per_usd", "rate_id").alias("krw_per_usd"))
    rated = asof_join(krw_quotes, rates, [], "krw_per_usd", slice_seconds=600).where("krw_per_usd is not null")
    dollars = rated.withColumn("price", F.col("price") / F.col("krw_per_usd")).drop("krw_per_usd")
    foreign = ticks.where(F.col("exchange_name").isin(*FOREIGN_EXCHANGES)).select(*dollars.columns)
    return premium(foreign.unionByName(dollars), duration)


def premium_persistence(premiums: DataFrame, delays=(3, 6, 15, 30, 60)) -> DataFrame:
    """How the premium some minutes later depends on the present one, as a least-squares line per symbol and delay.

    Coins take time to arrive, so a premium is only worth what is left of it by then. A slope near
    one means that it lasts, near zero that it is gone. Windows without a partner exactly so much
    later count nowhere. If all present premiums are equal there is no line.
    """
    now = premiums.select("symbol", F.explode(F.array(*[F.lit(d) for d in delays])).alias("delay_minutes"), F.col("profit_percent").alias("now"),
                          "timestamp").withColumn("timestamp", F.col("timestamp") + F.make_dt_interval(mins=F.col("delay_minutes")))
    pairs = now.join(premiums.select("symbol", "timestamp", F.col("profit_percent").alias("later")), ["symbol", "timestamp"])
    varied = F.min("now") < F.max("now")
    return pairs.groupBy("symbol", "delay_minutes").agg(
        F.count("*").alias("pairs"), F.avg("now").alias("mean_now"), F.avg("later").alias("mean_later"),
        F.when(varied, F.regr_slope("later", "now")).alias("slope"), F.when(varied, F.regr_intercept("later", "now")).alias("intercept"))


def pair_premium(ticks: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Premium per exchange pair: each Korean exchange's mean over each foreign one's.

    One aggregation yields the four exchange means of a window; the four fixed pairs are
    then unpivoted from that row, so no join or second shuffle is needed.
    """
    means = (
        ticks.filter(F.col("exchange_name").isin(*EXCHANGES))
        .groupBy("symbol", F.window("timestamp", duration).alias("window"))
        .agg(*[F.avg(_price_where([ex])).alias(ex) for ex in EXCHANGES])
    )
    pairs = F.array(*[
        F.struct(F.lit(route).alias("exchange_pair"),
                 F.col(route.split("-")[0]).alias("foreign_avg"),
                 F.col(route.split("-")[1]).alias("korean_avg"))
        for route in ROUTES
    ])
    return (
        means.select("symbol", F.col("window.start").alias("timestamp"), F.inline(pairs))
        .filter(F.col("foreign_avg").isNotNull() & F.col("korean_avg").isNotNull())
        .select("symbol", "timestamp", "exchange_pair", "foreign_avg", "korean_avg",
                profit_percent(F.col("korean_avg"), F.col("foreign_avg")).alias("profit_percent"))
    )


def premium_daily(premiums: DataFrame) -> DataFrame:
    """Per asset and UTC day: window count, mean, extremes and windows above zero."""
    return premiums.groupBy("symbol", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("windows"),
        F.avg("profit_percent").alias("avg_percent"),
        F.min("profit_percent").alias("min_percent"),
        F.max("profit_percent").alias("max_percent"),
        F.count(F.when(F.col("profit_percent") > 0, 1)).alias("above_zero"),
    )


def top_premiums(premiums: DataFrame, k: int = 5) -> DataFrame:
    """Each day's ``k`` assets with the highest mean premium, ranked 1..k.

    The ranking window is partitioned by day and holds one row per asset and day, so its
    size is bounded by the asset universe, not by traffic.
    """
    daily = premiums.groupBy(utc_date(F.col("timestamp")).alias("day"), "symbol").agg(
        F.avg("profit_percent").alias("avg_percent"), F.count("*").alias("windows"))
    order = Window.partitionBy("day").orderBy(F.col("avg_percent").desc(), F.col("symbol").asc())
    return (
        daily.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "symbol", "avg_percent", "windows")
    )


def premium_quantiles(premiums: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each asset's premium.

    ``percentile_approx`` keeps a mergeable sketch per partition, so no asset's history is
    ever gathered in one place; its rank error is at most ``n / accuracy``.
    """
    qs = F.percentile_approx("profit_percent", [0.05, 0.5, 0.95], accuracy)
    return premiums.groupBy("symbol").agg(F.count("*").alias("windows"), qs.alias("q")).select(
        "symbol", "windows",
        F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"),
    )


def premium_summary(premiums: DataFrame, start=None, end=None) -> DataFrame:
    """Latest, minimum, maximum and mean premium per symbol for windows in [start, end)."""
    rows = premiums
    if start is not None:
        rows = rows.filter(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.filter(F.col("timestamp") < F.lit(end).cast("timestamp"))
    return rows.groupBy("symbol").agg(
        F.count("*").alias("windows"),
        F.max("timestamp").alias("latest_timestamp"),
        F.max_by("profit_percent", "timestamp").alias("latest_percent"),
        F.min("profit_percent").alias("min_percent"),
        F.max("profit_percent").alias("max_percent"),
        F.avg("profit_percent").alias("avg_percent"),
    )


_WINDOW_START = "to_timestamp((epoch_us(\"timestamp\") - epoch_us(\"timestamp\") % 180000000) / 1000000)"

PREMIUM_WINDOWS_CTE = USABLE_TICKS_CTE + f""",
windowed AS (
  SELECT symbol, {_WINDOW_START} AS ws,
         avg(price) FILTER (WHERE exchange_name IN ('Binance', 'Kucoin')) AS foreign_avg,
         avg(price) FILTER (WHERE exchange_name IN ('Upbit', 'Bithumb')) AS korean_avg
  FROM usable GROUP BY ALL
),
premium AS (
  SELECT ws AS "timestamp", foreign_avg, korean_avg,
         (korean_avg - foreign_avg) / foreign_avg * 100 AS profit_percent, symbol
  FROM windowed WHERE foreign_avg IS NOT NULL AND korean_avg IS NOT NULL
)"""

PREMIUM_SQL = "WITH " + PREMIUM_WINDOWS_CTE + "\nSELECT * FROM premium"

FOREIGN_AVERAGE_SQL = "WITH " + USABLE_TICKS_CTE + f"""
SELECT symbol, {_WINDOW_START} AS window_start, {_WINDOW_START} + INTERVAL 3 MINUTE AS window_end,
       avg(price) AS foreign_avg
FROM usable WHERE exchange_name IN ('Binance', 'Kucoin') GROUP BY ALL
"""

KOREAN_AVERAGE_SQL = "WITH " + USABLE_TICKS_CTE + f"""
SELECT symbol, {_WINDOW_START} AS window_start, {_WINDOW_START} + INTERVAL 3 MINUTE AS window_end,
       avg(price) AS korean_avg
FROM usable WHERE exchange_name IN ('Upbit', 'Bithumb') GROUP BY ALL
"""

PAIR_PREMIUM_SQL = "WITH " + USABLE_TICKS_CTE + f""",
per_exchange AS (
  SELECT symbol, {_WINDOW_START} AS ws, exchange_name, avg(price) AS avg_price
  FROM usable WHERE exchange_name IN ('Binance', 'Kucoin', 'Upbit', 'Bithumb') GROUP BY ALL
)
SELECT f.symbol, f.ws AS "timestamp", f.exchange_name || '-' || k.exchange_name AS exchange_pair,
       f.avg_price AS foreign_avg, k.avg_price AS korean_avg,
       (k.avg_price - f.avg_price) / f.avg_price * 100 AS profit_percent
FROM per_exchange f JOIN per_exchange k ON f.symbol = k.symbol AND f.ws = k.ws
WHERE f.exchange_name IN ('Binance', 'Kucoin') AND k.exchange_name IN ('Upbit', 'Bithumb')
"""

PREMIUM_DAILY_SQL = "WITH " + PREMIUM_WINDOWS_CTE + """
SELECT symbol, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS windows,
       avg(profit_percent) AS avg_percent, min(profit_percent) AS min_percent,
       max(profit_percent) AS max_percent, count(*) FILTER (WHERE profit_percent > 0) AS above_zero
FROM premium GROUP BY ALL
"""

TOP_PREMIUMS_SQL = "WITH " + PREMIUM_WINDOWS_CTE + """,
daily AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, symbol,
         avg(profit_percent) AS avg_percent, count(*) AS windows
  FROM premium GROUP BY ALL
)
SELECT day, CAST(rank AS INTEGER) AS rank, symbol, avg_percent, windows FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY avg_percent DESC, symbol) AS rank FROM daily
) WHERE rank <= 5
"""

PREMIUM_SUMMARY_SQL = "WITH " + PREMIUM_WINDOWS_CTE + """
SELECT symbol, count(*) AS windows, max("timestamp") AS latest_timestamp,
       arg_max(profit_percent, "timestamp") AS latest_percent,
       min(profit_percent) AS min_percent, max(profit_percent) AS max_percent,
       avg(profit_percent) AS avg_percent
FROM premium GROUP BY symbol
"""

PREMIUM_PERSISTENCE_SQL = "WITH " + PREMIUM_WINDOWS_CTE + """
SELECT a.symbol, d.delay_minutes, count(*) AS pairs, avg(a.profit_percent) AS mean_now, avg(b.profit_percent) AS mean_later,
       CASE WHEN min(a.profit_percent) < max(a.profit_percent) THEN regr_slope(b.profit_percent, a.profit_percent) END AS slope,
       CASE WHEN min(a.profit_percent) < max(a.profit_percent) THEN regr_intercept(b.profit_percent, a.profit_percent) END AS intercept
FROM premium a CROSS JOIN (SELECT unnest([3, 6, 15, 30, 60])::INTEGER AS delay_minutes) d
JOIN premium b ON b.symbol = a.symbol AND b."timestamp" = a."timestamp" + to_minutes(d.delay_minutes)
GROUP BY a.symbol, d.delay_minutes
"""

PREMIUM_IN_KRW_SQL = "WITH " + USABLE_TICKS_CTE + f""",
bodies AS (
  SELECT DISTINCT poll_id, upper(substr(market, 5)) AS symbol, fetched_at, body::JSON AS v
  FROM responses
  WHERE exchange_name = 'Bithumb' AND upper(market) LIKE 'KRW-%' AND upper(market) <> 'KRW-USDT'
    AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
),
parsed AS (
  SELECT symbol, fetched_at, v ->> '$[0].trade_price' AS text FROM bodies
  WHERE json_type(v, '$[0].trade_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR')
    AND len(list_distinct(json_keys(v, '$[0]'))) = len(json_keys(v, '$[0]'))
),
quotes AS (
  SELECT symbol, fetched_at, text::DOUBLE AS krw FROM parsed
  WHERE regexp_full_match(text, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND text::DOUBLE > 0 AND isfinite(text::DOUBLE)
),
rates AS (
  SELECT published_at, arg_max(krw_per_usd, rate_id) AS krw_per_usd FROM official_rates
  WHERE krw_per_usd > 0 AND isfinite(krw_per_usd) GROUP BY published_at
),
ticks AS (
  SELECT symbol, "timestamp", price, NULL AS dollars FROM usable WHERE exchange_name IN ('Binance', 'Kucoin')
  UNION ALL
  SELECT q.symbol, q.fetched_at, NULL, q.krw / r.krw_per_usd FROM quotes q ASOF JOIN rates r ON q.fetched_at >= r.published_at
),
windows AS (SELECT symbol, {_WINDOW_START} AS ws, avg(price) AS foreign_avg, avg(dollars) AS korean_avg FROM ticks GROUP BY ALL)
SELECT ws AS "timestamp", foreign_avg, korean_avg, (korean_avg - foreign_avg) / foreign_avg * 100 AS profit_percent, symbol
FROM windows WHERE foreign_avg IS NOT NULL AND korean_avg IS NOT NULL
"""
