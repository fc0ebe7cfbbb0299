"""Stored-tick operators: usability, first-arrival deduplication, venue filters, lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.functions import is_usable_price
from spreadlens.operators.dimensions import EXCHANGES, venue_group

TICK_KEY = ("symbol", "exchange_name", "timestamp")


def keep_first(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order``, all columns kept.

    A hash aggregation with ``min_by`` instead of a sort-based window: it combines
    map-side and never has to hold a whole key group in order.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    others = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in others]), order_col).alias("_first")
    return (
        df.groupBy(*keys)
        .agg(picked)
        .select(*[F.col(k) for k in keys], *[F.col(f"_first.{c}").alias(c) for c in others])
        .select(*df.columns)
    )


def dedup_ticks(prices: DataFrame) -> DataFrame:
    """One tick per (symbol, exchange_name, timestamp): the first to arrive, by ``seq``.

    Null exchange names form a key of their own and text compares exactly.
    """
    return keep_first(prices, TICK_KEY, "seq")


def usable_ticks(prices: DataFrame) -> DataFrame:
    """Ticks with a positive finite price, deduplicated by first arrival."""
    return dedup_ticks(prices.filter(is_usable_price(F.col("price"))))


def usable_prices(prices: DataFrame) -> DataFrame:
    """Usable ticks narrowed to (seq, symbol, exchange_name, price, timestamp).

    Same rows as :func:`usable_ticks` for jobs that only need the price. Both aggregates
    (smallest seq, price at the smallest seq) have fixed-width buffers, so Spark runs a
    hash aggregation with a map-side partial stage instead of sorting whole rows.
    """
    rows = prices.filter(is_usable_price(F.col("price")))
    return rows.groupBy(*TICK_KEY).agg(
        F.min("seq").alias("seq"), F.min_by("price", "seq").alias("price"),
    ).select("seq", "symbol", "exchange_name", "price", "timestamp")


def filter_venues(prices: DataFrame, exchanges: Sequence[str] = EXCHANGES) -> DataFrame:
    """Ticks of the named exchanges, exactly spelled, tagged with their venue group.

    A multiset filter: repeated rows stay, nothing is deduplicated or price-checked.
    """
    return prices.filter(F.col("exchange_name").isin(*exchanges)).select(
        "seq", "symbol", "exchange_name", "price", "timestamp",
        venue_group(F.col("exchange_name")).alias("venue_group"),
    )


#: Arrival numbers in one range. A range holds at most so many distinct ticks, whatever the numbers' span.
ARRIVAL_RANGE = 1_000_000


def arrival_watermarks(prices: DataFrame, delay_seconds: int = 30, range_size: int = ARRIVAL_RANGE) -> DataFrame:
    """Distinct ticks with the watermark in force when each arrived.

    Arrival order is ``seq``. A tick's watermark is the greatest timestamp among ticks
    with a smaller ``seq``, minus ``delay_seconds``; the first tick has none.

    The running maximum never funnels the table through one task: ``seq`` is cut into ranges of
    fixed size, the table of each range's maximum gets a prefix maximum, and within a range a
    window partitioned by the range finishes the job.
    """
    tagged = prices.withColumn("bucket", F.floor(F.col("seq") / F.lit(range_size)))
    per_range = tagged.groupBy("bucket").agg(F.max("timestamp").alias("range_max"))
    prior = per_range.withColumn(
        "prior_max",
        F.max("range_max").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("bucket", "prior_max")
    within = Window.partitionBy("bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    # Copies share seq; they are combined map-side before any shuffle, so a huge group
    # of copies never reaches one task whole.
    with_prior = tagged.dropDuplicates(["bucket", "seq"]).join(prior, "bucket", "left")
    greatest_before = F.greatest(F.max("timestamp").over(within), F.col("prior_max"))
    return with_prior.withColumn("greatest_before", greatest_before).withColumn(
        "watermark", F.col("greatest_before") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    ).drop("bucket", "prior_max")


def bound_lateness(prices: DataFrame, delay_seconds: int = 30) -> DataFrame:
    """Ticks that are not behind the arrival watermark, all columns unchanged."""
    marked = arrival_watermarks(prices, delay_seconds)
    on_time = F.col("watermark").isNull() | (F.col("timestamp") > F.col("watermark"))
    return marked.filter(on_time).select(*prices.columns)


def late_ticks(prices: DataFrame, delay_seconds: int = 30, report: Observation | str = "late_ticks") -> DataFrame:
    """Ticks the lateness bound drops, with their watermark and how late they were.

    Each run reports their number as the metric ``dropped`` of ``report``: pass an
    ``Observation`` to read it, or a name under which query listeners get it.
    """
    marked = arrival_watermarks(prices, delay_seconds)
    late = F.col("watermark").isNotNull() & (F.col("timestamp") <= F.col("watermark"))
    lateness = (F.unix_micros("greatest_before") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return marked.filter(late).select(
        "seq", "symbol", "exchange_name", "timestamp", "watermark",
        lateness.alias("lateness_seconds"),
    ).observe(report, F.count(F.lit(1)).alias("dropped"))


USABLE_TICKS_CTE = """
usable AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, exchange_name, "timestamp" ORDER BY seq) AS rn
    FROM prices WHERE price > 0 AND isfinite(price)
  ) WHERE rn = 1
)"""

DEDUP_TICKS_SQL = """
SELECT seq, symbol, exchange_name, opening_price, high_price, low_price, price, volume,
       price_change, price_change_percent, "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, exchange_name, "timestamp" ORDER BY seq) AS rn
      FROM prices) WHERE rn = 1
"""

FILTER_VENUES_SQL = """
SELECT seq, symbol, exchange_name, price, "timestamp",
       CASE WHEN exchange_name IN ('Binance', 'Kucoin') THEN 'foreign' ELSE 'korean' END AS venue_group
FROM prices WHERE exchange_name IN ('Binance', 'Kucoin', 'Upbit', 'Bithumb')
"""

_ARRIVAL_SQL = """
WITH d AS (SELECT DISTINCT * FROM prices),
m AS (SELECT *, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM d)
"""

BOUND_LATENESS_SQL = _ARRIVAL_SQL + """
SELECT seq, symbol, exchange_name, opening_price, high_price, low_price, price, volume,
       price_change, price_change_percent, "timestamp"
FROM m WHERE before IS NULL OR "timestamp" > before - INTERVAL 30 SECOND
"""

LATE_TICKS_SQL = _ARRIVAL_SQL + """
SELECT seq, symbol, exchange_name, "timestamp", before - INTERVAL 30 SECOND AS watermark,
       (epoch_us(before) - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds
FROM m WHERE before IS NOT NULL AND "timestamp" <= before - INTERVAL 30 SECOND
"""
