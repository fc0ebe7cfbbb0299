"""Declared schemas of the stored tables and of the tick record on the wire.

Nothing is inferred: every read names its schema, so a streaming source and a batch scan of
the same folder agree, and a malformed file fails loudly instead of widening a column.
"""

from pyspark.sql import types as T

RESPONSES = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("exchange_name", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

PRICE_FIELDS = [
    "opening_price", "high_price", "low_price", "price", "volume",
    "price_change", "price_change_percent",
]

PRICES = T.StructType(
    [T.StructField("seq", T.LongType()),
     T.StructField("symbol", T.StringType()),
     T.StructField("exchange_name", T.StringType())]
    + [T.StructField(name, T.DoubleType()) for name in PRICE_FIELDS]
    + [T.StructField("timestamp", T.TimestampType())]
)

PRICE_COLUMNS = [f.name for f in PRICES.fields]

MARKETS = T.StructType([
    T.StructField("market_id", T.LongType()),
    T.StructField("exchange_name", T.StringType()),
    T.StructField("venue_group", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("trade_fee_rate", T.DoubleType()),
    T.StructField("withdraw_fee", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])

ALERT_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("threshold_percent", T.DoubleType()),
    T.StructField("channel", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ROUTE_ALERT_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange_pair", T.StringType()),
    T.StructField("min_seconds", T.LongType()),
    T.StructField("min_profit", T.DoubleType()),
    T.StructField("channel", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

WITHDRAW_FEES = T.StructType([
    T.StructField("fee_id", T.LongType()),
    T.StructField("exchange_name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("withdraw_fee", T.DoubleType()),
    T.StructField("effective_from", T.TimestampType()),
])

OFFICIAL_RATES = T.StructType([
    T.StructField("rate_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("krw_per_usd", T.DoubleType()),
])

# The tick as serialised on the exchange topics, in wire order.
TICK_NUMERIC_FIELDS = [
    "opening_price", "high_price", "low_price", "last_price", "volume",
    "price_change", "price_change_percent",
]
TICK_FIELDS = ["symbol", "exchange_name"] + TICK_NUMERIC_FIELDS

TABLES = {
    "responses": RESPONSES,
    "messages": MESSAGES,
    "prices": PRICES,
    "markets": MARKETS,
    "alert_rules": ALERT_RULES,
    "route_alert_rules": ROUTE_ALERT_RULES,
    "withdraw_fees": WITHDRAW_FEES,
    "official_rates": OFFICIAL_RATES,
}
