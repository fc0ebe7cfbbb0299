"""Batch jobs from landed responses to stored ticks, topic records and indicator tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from spreadlens.functions import floor_time, is_usable_price
from spreadlens.operators import feeds, history, premium as prem
from spreadlens.operators.dimensions import RATE_MARKET
from spreadlens.operators.ticks import TICK_KEY, keep_first, usable_prices, usable_ticks
from spreadlens.schemas import PRICE_COLUMNS, PRICES
from spreadlens.sources import sinks, wire
from spreadlens.streaming.streams import CRYPTO_PRICES_INGEST_SQL

#: The tick table as it is stored, partitioned by date.
STORED_PRICES = StructType([*PRICES.fields, StructField(sinks.DATE_COLUMN, DateType())])


def tracked_judgements(judged: DataFrame, markets: DataFrame) -> DataFrame:
    """Judged quote responses of markets in the universe (exchange exact, market any case)."""
    keys = feeds.market_keys(markets).filter(F.col("market_key") != RATE_MARKET)
    return judged.join(
        keys, (judged["exchange_name"] == keys["exchange_name"]) & (F.upper(judged["market"]) == keys["market_key"]),
        "left_semi")


def judged_to_prices(judged: DataFrame, markets: DataFrame, bucket_seconds: int = 5) -> DataFrame:
    """Usable ticks of tracked markets, stamped to the poll grid and deduplicated.

    ``seq`` is the poll id, so the first fetched tick of a bucket wins.
    """
    ticks = tracked_judgements(judged, markets).filter(
        F.col("reason").isNull() & is_usable_price(F.col("last_price")))
    stamped = ticks.select(
        F.col("poll_id").alias("seq"), "symbol", "exchange_name", "opening_price", "high_price", "low_price",
        F.col("last_price").alias("price"), "volume", "price_change", "price_change_percent",
        floor_time(F.col("fetched_at"), bucket_seconds).alias("timestamp"),
    )
    return keep_first(stamped, TICK_KEY, "seq").select(*PRICE_COLUMNS)


def response_rejects(responses: DataFrame, markets: DataFrame) -> DataFrame:
    """Quarantine rows for the tick table: every rejected response with its reason."""
    return feeds.split_rejects(responses, markets)


def premium_from_responses(responses: DataFrame, markets: DataFrame) -> DataFrame:
    """The 3-minute Korean premium straight from landed responses."""
    return prem.premium(judged_to_prices(feeds.judged_responses(responses, markets), markets))


def responses_to_topics(judged: DataFrame, markets: DataFrame) -> DataFrame:
    """Tick records, one per usable judged response of a tracked market: (poll_id, topic, key, value)."""
    ticks = tracked_judgements(judged, markets).filter(F.col("reason").isNull())
    # Judged quotes are one row per (poll_id, market), and a poll fetches one quote.
    records = wire.encode_messages(ticks.select(
        F.col("poll_id").alias("seq"), "symbol", "exchange_name", "opening_price", "high_price", "low_price",
        F.col("last_price").alias("price"), "volume", "price_change", "price_change_percent"), drop_copies=False)
    return records.withColumnRenamed("seq", "poll_id")


def stage_judgements(spark: SparkSession, responses: DataFrame, markets: DataFrame, out: str) -> DataFrame:
    """Judge every response once into ``<out>/judged_responses`` and read it back.

    The staged table is compact (verdict and ticker values, no bodies), so tables derived
    from it never parse a body again, and a lost executor never forces a re-parse.
    """
    staged = f"{out}/judged_responses"
    judged = feeds.judged_responses(responses, markets)
    judged.write.mode("overwrite").parquet(staged)
    return spark.read.schema(judged.schema).parquet(staged)


def _write_rejects(judged: DataFrame, out: str) -> None:
    rejects = judged.filter(F.col("reason").isNotNull()).select("poll_id", "exchange_name", "market", "fetched_at", "reason")
    sinks.write_by_date(rejects, f"{out}/response_rejects", time_column="fetched_at")


def write_prices_job(spark: SparkSession, responses: DataFrame, markets: DataFrame, out: str) -> str:
    """Write the tick table (partitioned by date) and its quarantine table under ``out``."""
    judged = stage_judgements(spark, responses, markets, out)
    sinks.write_by_date(judged_to_prices(judged, markets), f"{out}/crypto_prices")
    _write_rejects(judged, out)
    return f"{out}/crypto_prices"


def merge_prices(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Upsert a batch of stored ticks into a crypto_prices table by tick key.

    Only usable ticks are merged; per (symbol, exchange_name, timestamp) the earliest
    arrived (smallest ``seq``) wins, so batches may come in any order or be repeated.
    """
    usable = batch.filter(is_usable_price(F.col("price"))).select(*PRICE_COLUMNS)
    sinks.merge_by_key(spark, usable, target, TICK_KEY, "seq")


def upsert_premium_windows(spark: SparkSession, batch: DataFrame, ticks_table: str, premium_table: str) -> None:
    """Merge a batch of ticks, then rewrite the premium of every date the batch touched.

    3-minute windows never cross a UTC day, so recomputing the touched days from the
    merged tick table rewrites each changed window exactly once and keeps the rest.
    """
    merge_prices(spark, batch, ticks_table)
    days = sinks.with_date(batch.filter(is_usable_price(F.col("price")))).select("date").distinct()
    ticks = sinks.read_written(spark, ticks_table, STORED_PRICES).join(F.broadcast(days), "date", "left_semi").select(*PRICE_COLUMNS)
    sinks.replace_dates(spark, prem.premium(usable_ticks(ticks)), premium_table)


def renew_premium_states(spark: SparkSession, batch: DataFrame, ticks_table: str, states_table: str) -> None:
    """Merge a batch of ticks, then renew the stored premium states of the days that it touches.

    Late ticks count like others: their day's states are built anew from that day's ticks alone.
    """
    merge_prices(spark, batch, ticks_table)
    days = sinks.with_date(batch.filter(is_usable_price(F.col("price")))).select("date").distinct()
    ticks = sinks.read_written(spark, ticks_table, STORED_PRICES).join(F.broadcast(days), "date", "left_semi").select(*PRICE_COLUMNS)
    states = history.daily_states(prem.premium(usable_prices(ticks)))
    sinks.write_partitions(states, states_table, "date")


def missing_ticks(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Ticks of topic records for which ``stored``, partitioned by ``date``, has no usable price.

    Only the dates that the records touch are read. Stored ticks without a usable price count as holes.
    """
    ticks = sinks.with_date(wire.first_records(wire.judged_ticks(messages)))
    touched = F.broadcast(ticks.select(sinks.DATE_COLUMN).distinct())
    known = stored.where(is_usable_price(F.col("price"))).join(touched, sinks.DATE_COLUMN, "left_semi").select(*TICK_KEY)
    return ticks.join(known, list(TICK_KEY), "left_anti")


def backfill_prices(spark: SparkSession, messages: DataFrame, table: str, out: str) -> DataFrame:
    """Add to the tick table what it lacks of the topics' records; returns the ticks added.

    Stored rows stay as they are, and a second run adds nothing. Added ticks are numbered as the
    latest to arrive. They are staged under ``out``, so what is added is also what is returned.
    """
    stored = sinks.read_written(spark, table, STORED_PRICES)
    missing_ticks(messages, stored).write.parquet(out)
    added = sinks.read_written(spark, out, STORED_PRICES).drop("seq")
    latest = stored.agg(F.max("seq")).first()[0] or 0
    numbered = added.withColumn("seq", F.monotonically_increasing_id() + latest + 1)
    sinks.write_partitions(numbered.select(*STORED_PRICES.fieldNames()), table, sinks.DATE_COLUMN, mode="append")
    return added.drop(sinks.DATE_COLUMN)


BACKFILL_PRICES_SQL = f"""
SELECT i.* FROM ({CRYPTO_PRICES_INGEST_SQL}) i
WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.symbol = i.symbol AND p.exchange_name = i.exchange_name
                  AND p."timestamp" = i."timestamp" AND p.price > 0 AND isfinite(p.price))
"""
