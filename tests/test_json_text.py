"""Only complete JSON counts as JSON, wherever text is read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spreadlens.functions import parse_json
from spreadlens.operators import feeds, monitor
from spreadlens.schemas import TABLES

# Bodies made up for the test.
TICKER = '{"lastPrice": "2", "openPrice": "1", "highPrice": "3", "lowPrice": "1", "volume": "5", "priceChange": "1", "priceChangePercent": "100"}'
BROKEN = ["404 Not Found", TICKER + TICKER, TICKER + " junk }", TICKER[:-1], "[1] [2]", ""]


@pytest.mark.parametrize("text,valid", [(TICKER, True), (" [1, {}] ", True), ("12", True), ('"a"', True), ("1,2", False),
                                        *[(text, False) for text in BROKEN]])
def test_parse_json(spark, text, valid):
    assert spark.range(1).select(parse_json(F.lit(text)).isNotNull()).first()[0] == valid


def responses(spark):
    at = dt.datetime(2026, 3, 2)
    rows = [(i, "Binance", "BTCUSDT", at, body) for i, body in enumerate([TICKER, *BROKEN])]
    return spark.createDataFrame(rows, TABLES["responses"])


def test_broken_bodies_are_rejected_as_not_json(spark, small_root):
    markets = spark.read.parquet(f"{small_root}/markets.parquet")
    rejects = feeds.split_rejects(responses(spark), markets).collect()
    assert {r.poll_id: r.reason for r in rejects} == {i: "not_json" for i in range(1, len(BROKEN) + 1)}
    assert [r.last_price for r in feeds.normalize_feeds(responses(spark), markets).collect()] == [2.0]


def test_rules_are_trimmed_of_all_white_space(spark):
    rules = spark.createDataFrame([(1, "\tbtc \n", 1.0, "desk")], "rule_id long, symbol string, threshold_percent double, channel string")
    assert monitor.active_rules(rules).first().symbol == "BTC"
