"""Streaming jobs: final output equals the batch result over closed windows; lateness,
restart and exactly-once behaviour on hand-made micro-batches."""

import datetime as dt
import json
import uuid

import pytest

from spreadlens import jobs
from spreadlens.operators.dimensions import route_fee_table
from spreadlens.schemas import MESSAGES, PRICES


T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _tick(seq, exchange, second, price):
    return (seq, "BTC", exchange, price, price, price, price, 1.0, 0.0, 0.0, T0 + dt.timedelta(seconds=second))


# Micro-batches of one symbol: the duplicate in batch 0 is removed, batch 2 moves the
# watermark past two window ends, and the first row of batch 4 is too late.
BATCHES = [
    [_tick(1, "Binance", 10, 1.0), _tick(2, "Binance", 10, 1.0), _tick(3, "Kucoin", 15, 4.0), _tick(4, "Upbit", 20, 3.0)],
    [_tick(5, "Binance", 200, 5.0), _tick(6, "Upbit", 203, 7.0)],
    [_tick(7, "Binance", 400, 9.0)],
    [_tick(8, "Binance", 410, 9.0)],
    [_tick(9, "Binance", 40, 1000.0), _tick(10, "Upbit", 420, 9.0)],
]


def _land(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, PRICES).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={i:03d}")


def _source(spark, folder):
    return spark.readStream.schema(PRICES).option("maxFilesPerTrigger", "1").parquet(f"{folder}/*")


def _record(offset, second, price, exchange="Binance", **fields):
    """A made-up topic record; the offset also tells records of one tick apart."""
    value = json.dumps({"symbol": "BTC", "exchange_name": exchange, "last_price": price} | fields).encode()
    return (b"BTC", value, f"{exchange.lower()}-topic", 0, offset, T0 + dt.timedelta(seconds=second), 0)


def _land_records(spark, landing, batches, start=0):
    for i, rows in enumerate(batches, start):
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(f"{landing}/batch={i:03d}")


# The first tick is sent three times over two batches. After a batch an hour later, two ticks come
# 5 and 20 minutes late for their time, one of them twice, and across midnight.
RECORDS = [
    [_record(10, 1, 1.5), _record(11, 1, 1.6), _record(12, 7, None)],
    [_record(13, 3, 1.7), _record(14, 3600, 2.0)],
    [_record(15, 3300, 3.0), _record(16, 2400, 4.0), _record(17, -5, 5.0)],
    [_record(18, 2402, 4.5), _record(19, 7200, 6.0)],
]
STORED_ONCE = [1.5, 2.0, 3.0, 4.0, 5.0, 6.0]


def _response(poll, exchange, market, minute, body):
    return (poll, exchange, market, T0 + dt.timedelta(minutes=minute), body)


def test_processing_clock_is_constant_per_batch(spark, mid_root):
    out = jobs.stamp_ticks_processing_clock(spark, mid_root)
    assert out.select("timestamp").distinct().count() == 1
    assert out.count() == jobs.stamp_ticks(spark, mid_root).count()
