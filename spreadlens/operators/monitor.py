"""Dashboard panels and alerts over stored ticks and premium windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.functions import floor_time, is_usable_price, utc_date
from spreadlens.operators.dimensions import EXCHANGES, venue_group
from spreadlens.operators.islands import join_same_market_day, runs
from spreadlens.operators.premium import PREMIUM_WINDOWS_CTE
from spreadlens.operators.ticks import USABLE_TICKS_CTE

_MICROS = 1_000_000


def market_overview(prices: DataFrame, as_of=None) -> DataFrame:
    """Market status per symbol and exchange as of a time: the latest usable tick.

    The latest tick is picked with ``max_by`` over (timestamp, -seq), a partial aggregate,
    so a hot market is combined map-side. Volume is a 24-hour figure and is never summed.
    """
    rows = prices.filter(is_usable_price(F.col("price")))
    if as_of is not None:
        rows = rows.filter(F.col("timestamp") <= F.lit(as_of).cast("timestamp"))
    latest = F.max_by(
        F.struct("price", "opening_price", "high_price", "low_price", "volume", "price_change_percent", "timestamp"),
        F.struct(F.col("timestamp"), -F.col("seq")),
    ).alias("t")
    return rows.groupBy("symbol", "exchange_name").agg(latest).select(
        "symbol", "exchange_name", venue_group(F.col("exchange_name")).alias("venue_group"),
        "t.price", "t.opening_price", "t.high_price", "t.low_price", "t.volume",
        "t.price_change_percent", "t.timestamp",
    )


def active_rules(rules: DataFrame) -> DataFrame:
    """Enabled alert rules with their symbol trimmed and upper-cased for matching."""
    return rules.filter(F.col("threshold_percent").isNotNull() & ~F.isnan("threshold_percent")).select(
        "rule_id", F.upper(F.regexp_replace("symbol", r"^\s+|\s+$", "")).alias("symbol"), "threshold_percent", "channel")


def premium_alerts(premiums: DataFrame, rules: DataFrame) -> DataFrame:
    """One alert per rule and premium window whose premium reaches the rule's threshold."""
    matched = premiums.join(active_rules(rules), "symbol")
    return matched.filter(F.col("profit_percent") >= F.col("threshold_percent")).select(
        "rule_id", "symbol", "timestamp", "profit_percent", "threshold_percent", "channel")


def alert_episodes(alerts: DataFrame, duration_seconds: int = 180) -> DataFrame:
    """Chain alerts of back-to-back windows into one episode per rule.

    A gaps-and-islands pass: an alert starts an episode unless the rule alerted in the
    window just before. The window is partitioned by rule and holds one row per alerting
    window, which is bounded by the length of history over 3 minutes, not by tick volume.
    """
    step = duration_seconds * _MICROS
    by_rule = Window.partitionBy("rule_id").orderBy("timestamp")
    prev = F.lag("timestamp").over(by_rule)
    starts = alerts.withColumn(
        "starts",
        F.when(prev.isNull() | (F.unix_micros("timestamp") - F.unix_micros(prev) != F.lit(step)), 1).otherwise(0),
    )
    numbered = starts.withColumn("episode", F.sum("starts").over(by_rule.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("rule_id", "episode").agg(
        F.first("symbol").alias("symbol"),
        F.first("channel").alias("channel"),
        F.min("timestamp").alias("episode_start"),
        F.max("timestamp").alias("last_start"),
        F.count("*").alias("windows"),
        F.max("profit_percent").alias("peak_percent"),
    ).select(
        "rule_id", "symbol", "channel", "episode_start",
        F.timestamp_micros(F.unix_micros("last_start") + F.lit(step)).alias("episode_end"),
        "windows", "peak_percent",
    )


def price_bars(ticks: DataFrame) -> DataFrame:
    """One-minute bars per symbol and exchange: open, high, low, close and tick count."""
    return ticks.groupBy("symbol", "exchange_name", floor_time(F.col("timestamp"), 60).alias("minute")).agg(
        F.min_by("price", "timestamp").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "timestamp").alias("close"),
        F.count("*").alias("ticks"),
    )


def feed_gaps(prices: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Stretches longer than ``max_gap_seconds`` between consecutive ticks of a market.

    Ordering a market's whole history in one task does not scale, so timestamps are
    ordered within (market, UTC day) partitions, and a small per-day table supplies the
    previous non-empty day's last timestamp for each day's first tick.
    """
    stamps = (
        prices.filter(is_usable_price(F.col("price")))
        .select("symbol", "exchange_name", "timestamp", utc_date(F.col("timestamp")).alias("day"))
        .distinct()
    )
    market = ["symbol", "exchange_name"]
    days = stamps.groupBy(*market, "day").agg(F.max("timestamp").alias("day_last"))
    prev_day_last = days.withColumn(
        "prev_day_last", F.lag("day_last").over(Window.partitionBy(*market).orderBy("day"))
    ).select(*market, "day", "prev_day_last")
    in_day = Window.partitionBy(*market, "day").orderBy("timestamp")
    previous = F.coalesce(F.lag("timestamp").over(in_day), F.col("prev_day_last"))
    with_prev = join_same_market_day(stamps, prev_day_last).withColumn("gap_start", previous)
    seconds = (F.unix_micros("timestamp") - F.unix_micros("gap_start")) / F.lit(_MICROS)
    return (
        with_prev.filter(F.col("gap_start").isNotNull())
        .withColumn("gap_seconds", seconds.cast("long"))
        .filter(seconds > F.lit(max_gap_seconds))
        .select("symbol", "exchange_name", "gap_start", F.col("timestamp").alias("gap_end"), "gap_seconds")
    )


def stale_quotes(ticks: DataFrame, min_ticks: int = 3, max_gap_seconds: int = 60) -> DataFrame:
    """Runs of at least ``min_ticks`` consecutive usable ticks of a market at one unchanged price.

    A feed that keeps answering with the same last price is frozen, not quiet, and unlike a
    gap it still looks alive. More than ``max_gap_seconds`` without a tick end a run. A run may
    span days.
    """
    def frozen(previous: Column, current: Column) -> Column:
        silence = F.unix_micros(current["timestamp"]) - F.unix_micros(previous["timestamp"])
        return (current["price"] == previous["price"]) & (silence <= F.lit(max_gap_seconds * _MICROS))

    market = ["symbol", "exchange_name"]
    found = runs(ticks.select(*market, "price", "timestamp"), market, frozen, {"ticks": (F.count("*"), F.sum)})
    seconds = ((F.unix_micros("last.timestamp") - F.unix_micros("first.timestamp")) / F.lit(_MICROS)).cast("long")
    return found.filter(F.col("ticks") >= F.lit(min_ticks)).select(
        *market, "first.price", F.col("first.timestamp").alias("run_start"), F.col("last.timestamp").alias("run_end"),
        "ticks", seconds.alias("stale_seconds"))


def exchange_spread(prices: DataFrame) -> DataFrame:
    """Highest and lowest price among the four exchanges per symbol and 5-second time.

    First-arrival dedup and the pivot to four exchange prices happen in one aggregation;
    extremes are then taken across the row. Ties go to the alphabetically smallest exchange.
    """
    usable = prices.filter(is_usable_price(F.col("price")) & F.col("exchange_name").isin(*EXCHANGES))
    quotes = usable.groupBy("symbol", "timestamp").agg(*[
        F.min_by(F.col("price"), F.when(F.col("exchange_name") == ex, F.col("seq"))).alias(ex) for ex in EXCHANGES
    ])
    entries = F.filter(
        F.array(*[F.struct(F.col(ex).alias("price"), F.lit(ex).alias("exchange")) for ex in sorted(EXCHANGES)]),
        lambda e: e["price"].isNotNull(),
    )
    by_price = F.array_sort(entries, lambda a, b: F.when(a["price"] < b["price"], -1)
                            .when(a["price"] > b["price"], 1)
                            .when(a["exchange"] < b["exchange"], -1)
                            .when(a["exchange"] > b["exchange"], 1).otherwise(0))
    by_price_desc = F.array_sort(entries, lambda a, b: F.when(a["price"] > b["price"], -1)
                                 .when(a["price"] < b["price"], 1)
                                 .when(a["exchange"] < b["exchange"], -1)
                                 .when(a["exchange"] > b["exchange"], 1).otherwise(0))
    spread = quotes.select(
        "symbol", "timestamp", F.size(entries).cast("long").alias("exchanges"),
        F.element_at(by_price_desc, 1).alias("hi"), F.element_at(by_price, 1).alias("lo"),
    ).filter(F.col("exchanges") >= 2)
    return spread.select(
        "symbol", "timestamp", "exchanges",
        F.col("hi.price").alias("max_price"), F.col("hi.exchange").alias("max_exchange"),
        F.col("lo.price").alias("min_price"), F.col("lo.exchange").alias("min_exchange"),
        ((F.col("hi.price") - F.col("lo.price")) / F.col("lo.price") * F.lit(100.0)).alias("spread_percent"),
    )


MARKET_OVERVIEW_SQL = """
SELECT symbol, exchange_name,
       CASE WHEN exchange_name IN ('Binance', 'Kucoin') THEN 'foreign'
            WHEN exchange_name IN ('Upbit', 'Bithumb') THEN 'korean' END AS venue_group,
       price, opening_price, high_price, low_price, volume, price_change_percent, "timestamp"
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, exchange_name ORDER BY "timestamp" DESC, seq ASC) AS rn
  FROM prices WHERE price > 0 AND isfinite(price)
) WHERE rn = 1
"""

_ALERTS_CTE = PREMIUM_WINDOWS_CTE + """,
alerts AS (
  SELECT r.rule_id, p.symbol, p."timestamp", p.profit_percent, r.threshold_percent, r.channel
  FROM premium p JOIN alert_rules r ON upper(trim(r.symbol)) = p.symbol
  WHERE r.threshold_percent IS NOT NULL AND NOT isnan(r.threshold_percent)
    AND p.profit_percent >= r.threshold_percent
)"""

PREMIUM_ALERTS_SQL = "WITH " + _ALERTS_CTE + "\nSELECT * FROM alerts"

ALERT_EPISODES_SQL = "WITH " + _ALERTS_CTE + """,
marked AS (
  SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                   OR "timestamp" - lag("timestamp") OVER w <> INTERVAL 3 MINUTE THEN 1 ELSE 0 END AS starts
  FROM alerts WINDOW w AS (PARTITION BY rule_id ORDER BY "timestamp")
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY rule_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS episode
  FROM marked
)
SELECT rule_id, any_value(symbol) AS symbol, any_value(channel) AS channel,
       min("timestamp") AS episode_start, max("timestamp") + INTERVAL 3 MINUTE AS episode_end,
       count(*) AS windows, max(profit_percent) AS peak_percent
FROM numbered GROUP BY rule_id, episode
"""

PRICE_BARS_SQL = "WITH " + USABLE_TICKS_CTE + """
SELECT symbol, exchange_name,
       to_timestamp((epoch_us("timestamp") - epoch_us("timestamp") % 60000000) / 1000000) AS minute,
       arg_min(price, "timestamp") AS open, max(price) AS high, min(price) AS low,
       arg_max(price, "timestamp") AS close, count(*) AS ticks
FROM usable GROUP BY ALL
"""

FEED_GAPS_SQL = """
WITH s AS (SELECT DISTINCT symbol, exchange_name, "timestamp" FROM prices WHERE price > 0 AND isfinite(price)),
l AS (SELECT *, lag("timestamp") OVER (PARTITION BY symbol, exchange_name ORDER BY "timestamp") AS prev FROM s)
SELECT symbol, exchange_name, prev AS gap_start, "timestamp" AS gap_end,
       CAST((epoch_us("timestamp") - epoch_us(prev)) / 1000000 AS BIGINT) AS gap_seconds
FROM l WHERE prev IS NOT NULL AND epoch_us("timestamp") - epoch_us(prev) > 60000000
"""

EXCHANGE_SPREAD_SQL = "WITH " + USABLE_TICKS_CTE + """,
q AS (SELECT * FROM usable WHERE exchange_name IN ('Binance', 'Kucoin', 'Upbit', 'Bithumb'))
SELECT symbol, "timestamp", count(*) AS exchanges,
       max(price) AS max_price, arg_min(exchange_name, (-price, exchange_name)) AS max_exchange,
       min(price) AS min_price, arg_min(exchange_name, (price, exchange_name)) AS min_exchange,
       (max(price) - min(price)) / min(price) * 100 AS spread_percent
FROM q GROUP BY symbol, "timestamp" HAVING count(*) >= 2
"""

PREMIUM_ALERTS_STREAM_SQL = ("WITH " + _ALERTS_CTE + "\nSELECT * FROM alerts WHERE \"timestamp\" + INTERVAL 3 MINUTE"
                             " <= (SELECT max(\"timestamp\") - INTERVAL 30 SECOND FROM prices)")

STALE_QUOTES_SQL = "WITH " + USABLE_TICKS_CTE + """,
f AS (
  SELECT *, CASE WHEN price = lag(price) OVER market AND "timestamp" <= lag("timestamp") OVER market + INTERVAL 60 SECOND
                 THEN 0 ELSE 1 END AS changed
  FROM usable WINDOW market AS (PARTITION BY symbol, exchange_name ORDER BY "timestamp")
),
r AS (
  SELECT *, sum(changed) OVER (PARTITION BY symbol, exchange_name ORDER BY "timestamp"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM f
)
SELECT symbol, exchange_name, any_value(price) AS price, min("timestamp") AS run_start, max("timestamp") AS run_end,
       count(*) AS ticks, CAST((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000 AS BIGINT) AS stale_seconds
FROM r GROUP BY symbol, exchange_name, run HAVING count(*) >= 3
"""
