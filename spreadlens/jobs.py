"""Runnable jobs: each takes a session and the folder holding the stored tables.

These are the entry points a scheduler calls. Each reads the tables it needs with their
declared schemas and returns the result DataFrame, leaving the action to the caller.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlens.operators import feeds, history, monitor, premium as prem, routes as rt, ticks as tk, transfers
from spreadlens.operators.dimensions import route_fee_table as _route_fee_table
from spreadlens.plans import batch
from spreadlens.schemas import PRICES
from spreadlens.session import scratch_path
from spreadlens.sources import sinks, wire
from spreadlens.sources.tables import read_table, stream_path, stream_table
from spreadlens.streaming import consumer as streams_consumer, ingest, publish, streams


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prices")


def _usable(spark: SparkSession, root: str) -> DataFrame:
    return tk.usable_prices(_prices(spark, root))


def _routes(spark: SparkSession, root: str) -> DataFrame:
    return _route_fee_table(read_table(spark, root, "markets"))


def _premiums(spark: SparkSession, root: str) -> DataFrame:
    return prem.premium(_usable(spark, root))


# Stored ticks ------------------------------------------------------------------------

def dedup_ticks(spark: SparkSession, root: str) -> DataFrame:
    return tk.dedup_ticks(_prices(spark, root))


def filter_venues(spark: SparkSession, root: str) -> DataFrame:
    return tk.filter_venues(_prices(spark, root))


def bound_lateness(spark: SparkSession, root: str) -> DataFrame:
    return tk.bound_lateness(_prices(spark, root))


def late_ticks(spark: SparkSession, root: str) -> DataFrame:
    return tk.late_ticks(_prices(spark, root))


# Premium -------------------------------------------------------------------------------

def foreign_average(spark: SparkSession, root: str) -> DataFrame:
    return prem.foreign_average(_usable(spark, root))


def korean_average(spark: SparkSession, root: str) -> DataFrame:
    return prem.korean_average(_usable(spark, root))


def premium(spark: SparkSession, root: str) -> DataFrame:
    return _premiums(spark, root)


def pair_premium(spark: SparkSession, root: str) -> DataFrame:
    return prem.pair_premium(_usable(spark, root))


def premium_daily(spark: SparkSession, root: str) -> DataFrame:
    return prem.premium_daily(_premiums(spark, root))


def top_premiums(spark: SparkSession, root: str) -> DataFrame:
    return prem.top_premiums(_premiums(spark, root), k=5)


def premium_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return prem.premium_quantiles(_premiums(spark, root))


def premium_summary(spark: SparkSession, root: str) -> DataFrame:
    return prem.premium_summary(_premiums(spark, root))


def premium_in_krw(spark: SparkSession, root: str) -> DataFrame:
    """The quotes are staged first, so that no response is parsed twice."""
    parsed, path = feeds.krw_quotes(_responses(spark, root)), scratch_path(spark, "krw-quotes")
    parsed.write.parquet(path)
    quotes = spark.read.schema(parsed.schema).parquet(path)
    return prem.premium_in_krw(_usable(spark, root), quotes, read_table(spark, root, "official_rates"))


def premium_persistence(spark: SparkSession, root: str) -> DataFrame:
    return prem.premium_persistence(_premiums(spark, root))


def premium_alerts(spark: SparkSession, root: str) -> DataFrame:
    return monitor.premium_alerts(_premiums(spark, root), read_table(spark, root, "alert_rules"))


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    return monitor.alert_episodes(premium_alerts(spark, root))


# Routes --------------------------------------------------------------------------------

def route_fee_table(spark: SparkSession, root: str) -> DataFrame:
    return _routes(spark, root).drop("buy_exchange", "sell_exchange")


def route_breakeven(spark: SparkSession, root: str) -> DataFrame:
    return rt.route_breakeven(_routes(spark, root))


def attach_fees(spark: SparkSession, root: str) -> DataFrame:
    return rt.attach_fees(_usable(spark, root), _routes(spark, root))


def route_values_wide(spark: SparkSession, root: str) -> DataFrame:
    return rt.route_values_wide(_usable(spark, root))


def route_values(spark: SparkSession, root: str) -> DataFrame:
    return rt.route_values(_usable(spark, root), _routes(spark, root))


def route_values_all_assets(spark: SparkSession, root: str) -> DataFrame:
    return rt.route_values_all_assets(_usable(spark, root))


def dedup_routes(spark: SparkSession, root: str) -> DataFrame:
    return rt.stored_route_values(_prices(spark, root), _routes(spark, root))


def route_series(spark: SparkSession, root: str) -> DataFrame:
    return rt.route_series(dedup_routes(spark, root))


def route_profit(spark: SparkSession, root: str) -> DataFrame:
    return rt.route_profit(_prices(spark, root), _routes(spark, root))


def best_route(spark: SparkSession, root: str) -> DataFrame:
    return rt.best_route(route_profit(spark, root))


def route_profit_episodes(spark: SparkSession, root: str) -> DataFrame:
    return rt.profit_episodes(route_profit(spark, root))


def route_profit_daily(spark: SparkSession, root: str) -> DataFrame:
    return rt.route_profit_daily(route_profit(spark, root))


def route_profit_alerts(spark: SparkSession, root: str) -> DataFrame:
    return rt.route_profit_alerts(route_profit(spark, root), read_table(spark, root, "route_alert_rules"))


def transfer_backtest(spark: SparkSession, root: str) -> DataFrame:
    return transfers.transfer_backtest(_usable(spark, root), _routes(spark, root), read_table(spark, root, "withdraw_fees"))


# Dashboard panels ------------------------------------------------------------------------

def market_overview(spark: SparkSession, root: str) -> DataFrame:
    return monitor.market_overview(_prices(spark, root))


def price_bars(spark: SparkSession, root: str) -> DataFrame:
    return monitor.price_bars(_usable(spark, root))


def feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    return monitor.feed_gaps(_prices(spark, root), max_gap_seconds=60)


def stale_quotes(spark: SparkSession, root: str) -> DataFrame:
    return monitor.stale_quotes(_usable(spark, root), min_ticks=3)


def exchange_spread(spark: SparkSession, root: str) -> DataFrame:
    return monitor.exchange_spread(_prices(spark, root))


# Landed responses --------------------------------------------------------------------

def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "responses")


def _markets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "markets")


def normalize_feeds(spark: SparkSession, root: str) -> DataFrame:
    return feeds.normalize_feeds(_responses(spark, root), _markets(spark, root))


def normalize_feeds_literal(spark: SparkSession, root: str) -> DataFrame:
    return feeds.normalize_feeds_literal(_responses(spark, root), _markets(spark, root))


def normalize_binance(spark: SparkSession, root: str) -> DataFrame:
    return feeds.normalize_exchange(_responses(spark, root), _markets(spark, root), "Binance")


def normalize_kucoin(spark: SparkSession, root: str) -> DataFrame:
    return feeds.normalize_exchange(_responses(spark, root), _markets(spark, root), "Kucoin")


def normalize_upbit(spark: SparkSession, root: str) -> DataFrame:
    return feeds.normalize_exchange(_responses(spark, root), _markets(spark, root), "Upbit")


def normalize_bithumb(spark: SparkSession, root: str) -> DataFrame:
    return feeds.normalize_exchange(_responses(spark, root), _markets(spark, root), "Bithumb")


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    return feeds.split_rejects(_responses(spark, root), _markets(spark, root))


def attach_fx(spark: SparkSession, root: str) -> DataFrame:
    return feeds.attach_fx(_responses(spark, root))


def krw_usdt_rates(spark: SparkSession, root: str) -> DataFrame:
    return feeds.krw_usdt_rates(_responses(spark, root))


def tracked_markets(spark: SparkSession, root: str) -> DataFrame:
    return feeds.tracked_markets(_responses(spark, root), _markets(spark, root))


def untracked_markets(spark: SparkSession, root: str) -> DataFrame:
    return feeds.untracked_markets(_responses(spark, root), _markets(spark, root))


def canonical_symbols(spark: SparkSession, root: str) -> DataFrame:
    return feeds.canonical_symbols(_responses(spark, root), _markets(spark, root))


def coerce_numerics(spark: SparkSession, root: str) -> DataFrame:
    return feeds.coerce_numerics(_responses(spark, root))


def coerce_numerics_literal(spark: SparkSession, root: str) -> DataFrame:
    return feeds.coerce_numerics(_responses(spark, root), literal=True)


def feed_health(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_health(_responses(spark, root), _markets(spark, root))


# Topic records ------------------------------------------------------------------------

def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "messages")


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return wire.decode_messages(_messages(spark, root))


def decode_messages_float(spark: SparkSession, root: str) -> DataFrame:
    return wire.decode_messages(_messages(spark, root), price_type="float")


def stamp_ticks(spark: SparkSession, root: str) -> DataFrame:
    return wire.stamp_ticks(_messages(spark, root))


def undecodable_messages(spark: SparkSession, root: str) -> DataFrame:
    return wire.undecodable_messages(_messages(spark, root))


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    return wire.encode_messages(_prices(spark, root))


# End-to-end batch jobs -------------------------------------------------------------------

def responses_to_prices(spark: SparkSession, root: str) -> DataFrame:
    """Write the tick table and its quarantine from landed responses, then read it back."""
    out = scratch_path(spark, "responses-to-prices")
    table = batch.write_prices_job(spark, _responses(spark, root), _markets(spark, root), out)
    return sinks.read_written(spark, table, PRICES)


def premium_from_responses(spark: SparkSession, root: str) -> DataFrame:
    return batch.premium_from_responses(_responses(spark, root), _markets(spark, root))


def responses_to_topics(spark: SparkSession, root: str) -> DataFrame:
    """Publish tick records of all landed responses to the file-backed topic store and read them back."""
    out = scratch_path(spark, "responses-to-topics")
    landed = streams.read_responses(spark, stream_path(root, "responses"))
    publish.start_publishing(landed, _markets(spark, root), f"{out}/topics", f"{out}/response_rejects", f"{out}/checkpoint").awaitTermination()
    return sinks.read_written(spark, f"{out}/topics", wire.PUBLISHED).select("poll_id", "topic", "key", "value")


def _arrival_batches(prices: DataFrame, count: int) -> list[DataFrame]:
    """Cut the table into ``count`` contiguous arrival (``seq``) ranges covering all rows."""
    bounds = prices.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if bounds["lo"] is None:
        return [prices]
    lo, hi = bounds["lo"], bounds["hi"]
    width = -(-(hi - lo + 1) // count)
    return [prices.filter((F.col("seq") >= lo + i * width) & (F.col("seq") < lo + (i + 1) * width))
            for i in range(count)]


def crypto_prices_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the stored ticks into an empty crypto_prices table in arrival batches, newest first."""
    target = scratch_path(spark, "crypto-prices") + "/crypto_prices"
    for part in reversed(_arrival_batches(_prices(spark, root), 4)):
        batch.merge_prices(spark, part, target)
    return sinks.read_written(spark, target, PRICES)


def arbitrage_average_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert premium windows batch by batch as ticks arrive, late ticks included."""
    base = scratch_path(spark, "arbitrage-average")
    for part in _arrival_batches(_prices(spark, root), 4):
        batch.upsert_premium_windows(spark, part, f"{base}/crypto_prices", f"{base}/arbitrage_average")
    return sinks.read_written(spark, f"{base}/arbitrage_average", prem.PREMIUM_ROWS)


def premium_history(spark: SparkSession, root: str) -> DataFrame:
    """Build the daily premium states batch by batch as ticks arrive, then answer all spans from them."""
    base = scratch_path(spark, "premium-history")
    for part in _arrival_batches(_prices(spark, root), 4):
        batch.renew_premium_states(spark, part, f"{base}/crypto_prices", f"{base}/premium_states")
    return history.premium_history(sinks.read_written(spark, f"{base}/premium_states", history.DAILY_STATES))


def backfill_prices(spark: SparkSession, root: str) -> DataFrame:
    """Fill the holes of a stored tick table from the records that the topics still hold; returns what was added."""
    base = scratch_path(spark, "backfill")
    sinks.write_by_date(_prices(spark, root), f"{base}/crypto_prices")
    return batch.backfill_prices(spark, _messages(spark, root), f"{base}/crypto_prices", f"{base}/added")


TICK_TABLE_COLUMNS = [
    ("symbol", "VARCHAR(4000)"), ("exchange_name", "VARCHAR(4000)"), ("opening_price", "DOUBLE"),
    ("high_price", "DOUBLE"), ("low_price", "DOUBLE"), ("price", "DOUBLE"), ("volume", "DOUBLE"),
    ("price_change", "DOUBLE"), ("price_change_percent", "DOUBLE"), ("timestamp", "TIMESTAMP"),
]


def jdbc_append_prices(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Append deduplicated ticks to a database table, one committed batch per arrival range.

    Without ``url`` an embedded in-memory database private to this process is used.
    """
    sink = sinks.JdbcBatchSink(spark, url or _private_database(), "crypto_prices", TICK_TABLE_COLUMNS)
    sink.create()
    ticks = tk.usable_ticks(_prices(spark, root)).select(*[name for name, _ in TICK_TABLE_COLUMNS], "seq")
    for batch_id, part in enumerate(_arrival_batches(ticks, 4)):
        sink.append(part, batch_id)
    return sink.read().select(*[name for name, _ in TICK_TABLE_COLUMNS])


# Streaming jobs ------------------------------------------------------------------------------
# Each runs its stream over everything landed so far (an ``availableNow`` trigger) into a
# fresh checkpointed table in the shared folder, and returns that table.

def read_messages(spark: SparkSession, root: str) -> DataFrame:
    stream = streams.read_messages(spark, path=stream_path(root, "messages"))
    return streams.drain(spark, stream, "read-messages")


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    stream = streams.read_responses(spark, stream_path(root, "responses"))
    return streams.drain(spark, stream, "read-responses")


def stamp_ticks_processing_clock(spark: SparkSession, root: str) -> DataFrame:
    stream = streams.read_messages(spark, path=stream_path(root, "messages"))
    return streams.drain(spark, wire.stamp_ticks_processing_clock(stream), "processing-clock")


def premium_stream(spark: SparkSession, root: str) -> DataFrame:
    return streams.drain(spark, streams.premium_stream(stream_table(spark, root, "prices")), "premium-stream")


def route_profit_stream(spark: SparkSession, root: str) -> DataFrame:
    stream = streams.route_profit_stream(stream_table(spark, root, "prices"), _routes(spark, root))
    return streams.drain(spark, stream, "route-profit-stream")


def premium_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    stream = streams.premium_alerts_stream(stream_table(spark, root, "prices"), read_table(spark, root, "alert_rules"))
    return streams.drain(spark, stream, "premium-alerts-stream")


def crypto_prices_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the topics into crypto_prices, with the quarantine written alongside."""
    base = scratch_path(spark, "crypto-prices-ingest")
    messages = streams.read_messages(spark, path=stream_path(root, "messages"))
    ingest.start_ingest(messages, f"{base}/crypto_prices", f"{base}/message_quarantine", f"{base}/checkpoint").awaitTermination()
    return ingest.ingested(spark, f"{base}/crypto_prices")


def _private_database() -> str:
    """An embedded in-memory database that only this process can reach."""
    return f"jdbc:derby:memory:spreadlens_{uuid.uuid4().hex[:12]};create=true"


def stream_to_database(spark: SparkSession, root: str, url: str | None = None, text: str = "CLOB") -> DataFrame:
    """Run the consumer over all landed records into three database tables, and read them back as one.

    Without ``url`` an embedded database private to this process is used.
    """
    tables = streams_consumer.run_to_database(
        spark, streams.read_messages(spark, path=stream_path(root, "messages")), _routes(spark, root),
        scratch_path(spark, "stream-to-database"), url or _private_database(), text)
    labels = {"crypto_prices": ("exchange_name", "price"), "arbitrage_average": (None, "profit_percent"),
              "arbitrage_values": ("exchange_pair", "profit_value")}
    rows = [tables[name].read().select(
        F.lit(name).alias("table_name"), "symbol", (F.col(label) if label else F.lit("")).alias("label"), "timestamp",
        F.col(value).alias("value")) for name, (label, value) in labels.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def arbitrage_average_stream(spark: SparkSession, root: str) -> DataFrame:
    stream = streams.arbitrage_average_stream(streams.read_messages(spark, path=stream_path(root, "messages")))
    return streams.drain(spark, stream, "arbitrage-average-stream")


def arbitrage_values_stream(spark: SparkSession, root: str) -> DataFrame:
    stream = streams.arbitrage_values_stream(
        streams.read_messages(spark, path=stream_path(root, "messages")), _routes(spark, root))
    return streams.drain(spark, stream, "arbitrage-values-stream")


def latest_prices_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "latest-prices")
    query = streams.maintain_latest_prices(stream_table(spark, root, "prices"), f"{base}/latest_prices",
                                           f"{base}/checkpoint")
    query.awaitTermination()
    return streams.current_prices(spark, f"{base}/latest_prices")


def consumer_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Run the consumer (ticks, premium, route values) once over all landed records.

    Returns one row per output table with its row count.
    """
    base = scratch_path(spark, "consumer")
    tables = streams_consumer.run_consumer(
        spark, streams.read_messages(spark, path=stream_path(root, "messages")), _routes(spark, root), base)
    counts = [sinks.read_written(spark, path, "timestamp timestamp").agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name, path in tables.items()]
    result = counts[0]
    for extra in counts[1:]:
        result = result.unionByName(extra)
    return result
