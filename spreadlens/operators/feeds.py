"""Raw ticker responses to ticks.

One scan serves all four exchanges: each row is parsed map-side with the field mapping of
its own exchange (a CASE over ``exchange_name``), so only compact numeric columns, never
response bodies, reach a shuffle. The only shuffle is keyed by ``poll_id``: it removes
landed copies and pairs each Bithumb KRW quote with the KRW-USDT rate fetched in the same
adapter call.

Two readings are offered. The strict one (the default) rejects responses that cannot give
a usable tick and says why. The literal one zero-fills: anything unparseable reads as 0.0,
so error bodies become all-zero ticks, as in tick tables written by zero-filling producers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.functions import (
    finite_or_null, is_number_kind, is_object_kind, is_usable_price, member, number_of, parse_json, starts_array,
    starts_object, with_members,
)
from spreadlens.functions.jsonfields import END, closed
from spreadlens.functions.numbers import FLOAT_GRAMMAR
from spreadlens.operators.dimensions import EXCHANGES, RATE_MARKET, symbol_lookup

# Ticker fields of each exchange's public REST response, by tick field. Kucoin and the
# Korean exchanges report the change as a fraction (``change_rate``), scaled to percent.
FEED_FIELDS = {
    "Binance": {
        "opening_price": "openPrice", "high_price": "highPrice", "low_price": "lowPrice",
        "last_price": "lastPrice", "volume": "volume", "price_change": "priceChange",
        "price_change_percent": "priceChangePercent",
    },
    "Kucoin": {
        "high_price": "high", "low_price": "low", "last_price": "last", "volume": "vol",
        "price_change": "changePrice", "change_rate": "changeRate",
    },
    "Upbit": {
        "opening_price": "opening_price", "high_price": "high_price", "low_price": "low_price",
        "last_price": "trade_price", "volume": "acc_trade_volume_24h",
        "price_change": "signed_change_price", "change_rate": "signed_change_rate",
    },
    "Bithumb": {
        "opening_price": "opening_price", "high_price": "high_price", "low_price": "low_price",
        "last_price": "trade_price", "volume": "acc_trade_volume_24h",
        "price_change": "signed_change_price", "change_rate": "signed_change_rate",
    },
}
# Where the ticker record sits in each exchange's response.
FEED_ROOTS = {"Binance": "$", "Kucoin": "$.data", "Upbit": "$[0]", "Bithumb": "$[0]"}

TICK_VALUES = [
    "opening_price", "high_price", "low_price", "last_price", "volume", "price_change", "price_change_percent",
]
# Fields that are prices and so are converted from KRW on Bithumb.
KRW_PRICED = ("opening_price", "high_price", "low_price", "last_price", "price_change")
_RAW_VALUES = (
    "opening_price", "high_price", "low_price", "last_price", "volume", "price_change",
    "price_change_percent", "change_rate",
)

REJECT_REASONS = ("unknown_exchange", "fetch_failed", "not_json", "bad_shape", "no_rate", "no_price")

NORMALIZED_COLUMNS = ["poll_id", "market", "symbol", "exchange_name", *TICK_VALUES, "fetched_at"]

# Number words that a zero-filling float parser accepts: NaN and infinities, any case.
_SPECIAL_NUMBER = r"(?i)\A[+-]?(nan|inf|infinity)\z"


def _is_rate_market(market: Column) -> Column:
    return F.upper(market) == RATE_MARKET


def _by_exchange(values: dict[str, Column]) -> Column:
    expr = None
    for exchange, value in values.items():
        cond = F.col("exchange_name") == exchange
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def parse_responses(responses: DataFrame) -> DataFrame:
    """Map-side parse of every response row (no shuffle).

    Adds ``is_rate`` (a KRW-USDT rate row), ``rate`` (its usable KRW per USDT),
    ``early_reason`` (the first reject reason decided by the row alone) and the raw ticker
    values of the row's exchange, read by the strict number grammar. The body is parsed
    once; each ticker field is then read from the path of the row's own exchange.
    """
    body = F.col("body")
    base = responses.select(
        "poll_id", "exchange_name", "market", "fetched_at", "body",
        F.col("body").isNotNull().alias("has_body"),
        starts_object(body).alias("is_object"),
        starts_array(body).alias("is_array"),
    )
    parsed = base.withColumn("v", parse_json(body)).drop("body")
    v = F.col("v")
    shaped = parsed.withColumn("record_kind", F.schema_of_variant(_by_exchange({
        "Kucoin": member(v, "$.data"), "Upbit": member(v, "$[0]"), "Bithumb": member(v, "$[0]"),
        "Binance": F.lit(None).cast("variant")}))).withColumn(
        "rate_source", F.when(F.col("is_array"), member(v, "$[0].trade_price")))
    members = {"rate": F.col("rate_source")}
    for name in _RAW_VALUES:
        paths = {ex: member(v, f"{FEED_ROOTS[ex]}.{fields[name]}") for ex, fields in FEED_FIELDS.items()
                 if name in fields}
        members[name] = _by_exchange(paths)
    staged = with_members(shaped, members)
    shape_ok = _by_exchange({
        "Binance": F.col("is_object"),
        "Kucoin": F.col("is_object") & is_object_kind(F.col("record_kind")),
        "Upbit": F.col("is_array") & is_object_kind(F.col("record_kind")),
        "Bithumb": F.col("is_array") & is_object_kind(F.col("record_kind")),
    })
    early = (
        F.when(~F.coalesce(F.col("exchange_name").isin(*EXCHANGES), F.lit(False)), F.lit("unknown_exchange"))
        .when(~F.col("has_body"), F.lit("fetch_failed"))
        .when(F.col("v").isNull(), F.lit("not_json"))
        .when(~F.coalesce(shape_ok, F.lit(False)), F.lit("bad_shape"))
    )
    rate = number_of("rate")
    return staged.select(
        "poll_id", "exchange_name", "market", "fetched_at", "has_body",
        _is_rate_market(F.col("market")).alias("is_rate"),
        F.when(rate > 0, rate).alias("rate"),
        early.alias("early_reason"),
        *[number_of(name).alias(name) for name in _RAW_VALUES],
    )


def pair_rates(parsed: DataFrame, keep_rate_rows: bool = False) -> DataFrame:
    """Remove landed copies and attach to each row the usable rate of its poll.

    Copies share (poll_id, market) and are removed first, by an aggregation with a
    map-side partial stage, so even a huge group of copies is combined before it is
    shuffled. A quote shares ``poll_id`` with its rate; once copies are gone a poll holds
    at most those two rows, and a window over the poll attaches the rate without a second
    scan or parse.
    """
    deduped = parsed.dropDuplicates(["poll_id", "market"])
    poll_rate = F.max(F.when(F.col("is_rate"), F.col("rate"))).over(Window.partitionBy("poll_id"))
    rows = deduped.withColumn("fx", poll_rate)
    return rows if keep_rate_rows else rows.filter(~F.col("is_rate"))


def _ticks_from_raw(df: DataFrame) -> DataFrame:
    ex = F.col("exchange_name")
    fx = F.col("fx")

    def value(name: str) -> Column:
        if name == "opening_price":
            derived = F.col("last_price") - F.col("price_change")
            raw = F.when(ex == "Kucoin", derived).otherwise(F.col("opening_price"))
        elif name == "price_change_percent":
            raw = F.when(ex == "Binance", F.col("price_change_percent")).otherwise(F.col("change_rate") * F.lit(100.0))
        else:
            raw = F.col(name)
        if name in KRW_PRICED:
            raw = F.when(ex == "Bithumb", F.try_divide(raw, fx)).otherwise(raw)
        return finite_or_null(raw).alias(name)

    return df.select(
        "poll_id", "exchange_name", "market", "fetched_at", "has_body", "early_reason", "fx",
        *[value(name) for name in TICK_VALUES],
    )


def with_symbols(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Canonical symbol by market code, ignoring case and exchange; unknown codes pass through."""
    lookup = symbol_lookup(markets)
    joined = ticks.join(lookup, F.upper(ticks["market"]) == lookup["market_key"], "left")
    return joined.withColumn("symbol", F.coalesce(F.col("canonical_symbol"), F.col("market"))).drop(
        "market_key", "canonical_symbol")


def judge(quotes: DataFrame, markets: DataFrame) -> DataFrame:
    """Parsed quotes, each once and with the ``fx`` rate of its poll, to ticks with a verdict."""
    ticks = _ticks_from_raw(quotes)
    reason = F.coalesce(
        F.col("early_reason"),
        F.when((F.col("exchange_name") == "Bithumb") & F.col("fx").isNull(), F.lit("no_rate")),
        F.when(~F.coalesce(F.col("last_price") > 0, F.lit(False)), F.lit("no_price")),
    )
    return with_symbols(ticks.withColumn("reason", reason), markets)


def judged_responses(responses: DataFrame, markets: DataFrame) -> DataFrame:
    """Every quote response (rate rows excluded), copies once, with its tick and verdict.

    ``reason`` is null for a usable tick and otherwise the first reject reason among
    unknown_exchange, fetch_failed, not_json, bad_shape, no_rate and no_price.
    """
    return judge(pair_rates(parse_responses(responses)), markets)


def normalize_feeds(responses: DataFrame, markets: DataFrame) -> DataFrame:
    """Union of the four exchange normalisers, leaving out rejected responses."""
    return judged_responses(responses, markets).filter(F.col("reason").isNull()).select(*NORMALIZED_COLUMNS)


def normalize_exchange(responses: DataFrame, markets: DataFrame, exchange: str) -> DataFrame:
    """Ticks of one exchange's well-formed responses, prices possibly null."""
    own = responses.filter((F.col("exchange_name") == exchange) | _is_rate_market(F.col("market")))
    judged = judged_responses(own, markets).filter(F.col("exchange_name") == exchange)
    return judged.filter(F.col("reason").isNull() | (F.col("reason") == "no_price")).select(*NORMALIZED_COLUMNS)


def split_rejects(responses: DataFrame, markets: DataFrame) -> DataFrame:
    """Responses that cannot give a usable tick, with the first reason that applies."""
    return judged_responses(responses, markets).filter(F.col("reason").isNotNull()).select(
        "poll_id", "exchange_name", "market", "fetched_at", "reason")


def attach_fx(responses: DataFrame) -> DataFrame:
    """Bithumb quotes paired with the usable KRW-USDT rate of the same poll."""
    bithumb = responses.filter(F.col("exchange_name") == "Bithumb")
    rates = responses.filter(_is_rate_market(F.col("market")))
    paired = pair_rates(parse_responses(bithumb.unionByName(rates)))
    return paired.filter(
        (F.col("exchange_name") == "Bithumb") & F.col("has_body") & F.col("fx").isNotNull()
    ).select("poll_id", "market", "fetched_at", "fx")


def krw_usdt_rates(responses: DataFrame) -> DataFrame:
    """Minute series of the usable KRW per USDT rate."""
    from spreadlens.functions import floor_time

    rates = parse_responses(responses.filter(_is_rate_market(F.col("market"))))
    distinct = rates.filter(F.col("rate").isNotNull()).dropDuplicates(["poll_id", "market"])
    return distinct.groupBy(floor_time(F.col("fetched_at"), 60).alias("minute")).agg(
        F.count("*").alias("rates"), F.avg("rate").alias("avg_fx"),
        F.min("rate").alias("min_fx"), F.max("rate").alias("max_fx"),
    )


def krw_quotes(responses: DataFrame) -> DataFrame:
    """``symbol, exchange_name, price, timestamp``: Bithumb's quotes as fetched, in KRW, landed copies once."""
    quoted = responses.filter((F.col("exchange_name") == "Bithumb") & F.upper("market").startswith("KRW-")
                              & ~_is_rate_market(F.col("market")))
    parsed = parse_responses(quoted).filter(F.col("early_reason").isNull() & is_usable_price(F.col("last_price")))
    return parsed.dropDuplicates(["poll_id", "market"]).select(
        F.upper(F.substring("market", 5, 1 << 30)).alias("symbol"), "exchange_name", F.col("last_price").alias("price"),
        F.col("fetched_at").alias("timestamp"))


def market_keys(markets: DataFrame) -> DataFrame:
    """(exchange_name, upper-cased market) of the universe, one row each, with its symbol."""
    return markets.groupBy("exchange_name", F.upper("market").alias("market_key")).agg(
        F.min("symbol").alias("universe_symbol"))


def tracked_markets(responses: DataFrame, markets: DataFrame) -> DataFrame:
    """Responses of markets in the universe (exchange exact, market ignoring case)."""
    keys = market_keys(markets)
    joined = responses.join(
        keys, (responses["exchange_name"] == keys["exchange_name"]) & (F.upper(responses["market"]) == keys["market_key"]))
    return joined.select(
        responses["poll_id"], responses["exchange_name"], responses["market"], responses["fetched_at"],
        responses["body"], F.col("universe_symbol").alias("symbol"))


def untracked_markets(responses: DataFrame, markets: DataFrame) -> DataFrame:
    """Markets that feeds deliver but the universe does not know, with when they were seen."""
    keys = market_keys(markets)
    rows = responses.join(
        keys, (responses["exchange_name"] == keys["exchange_name"]) & (F.upper(responses["market"]) == keys["market_key"]),
        "left_anti")
    return rows.groupBy("exchange_name", F.upper("market").alias("market_code")).agg(
        F.count("*").alias("rows"),
        F.countDistinct("poll_id").alias("polls"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def canonical_symbols(responses: DataFrame, markets: DataFrame) -> DataFrame:
    """Canonical symbol of every (exchange_name, market) pair the feeds delivered."""
    pairs = responses.select("exchange_name", "market").distinct()
    return with_symbols(pairs, markets).select("exchange_name", "market", "symbol")


_BINANCE_FIELD_ORDER = ("openPrice", "highPrice", "lowPrice", "lastPrice", "volume", "priceChange", "priceChangePercent")


def _literal_number(text: Column) -> Column:
    """The producer's float reading of a field's text: number, NaN/infinity word, else 0.0."""
    special = (
        F.when(F.lower(text).contains("nan"), F.lit(float("nan")))
        .when(text.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(text.rlike(FLOAT_GRAMMAR), text.try_cast("double"))
        .when(text.rlike(_SPECIAL_NUMBER), special)
        .otherwise(F.lit(0.0))
    )


def _literal_field_value(name: str) -> Column:
    kind, text = F.col(f"{name}_kind"), F.col(f"{name}_text")
    return (
        F.when(is_number_kind(kind), finite_or_null(text.try_cast("double")))
        .when((kind == "STRING") & text.rlike(FLOAT_GRAMMAR), finite_or_null(text.try_cast("double")))
        .when((kind == "STRING") & text.rlike(_SPECIAL_NUMBER), F.lit(None).cast("double"))
        .otherwise(F.lit(0.0))
    )


def coerce_numerics(responses: DataFrame, literal: bool = False) -> DataFrame:
    """Binance number fields read one per row: (poll_id, market, field, value).

    Strict reading: numbers and grammar-conforming numeric strings, else null. The literal
    reading turns every other value into 0.0, except NaN and infinity words, which give
    null because they cannot be sent on.
    """
    binance = responses.filter(F.col("exchange_name") == "Binance")
    rows = binance.select("poll_id", "market", F.when(starts_object(F.col("body")), parse_json(F.col("body"))).alias("v"))
    distinct = rows.filter(F.col("v").isNotNull()).dropDuplicates(["poll_id", "market"])
    staged = with_members(distinct, {field: member(F.col("v"), f"$.{field}") for field in _BINANCE_FIELD_ORDER})
    entries = []
    for field in _BINANCE_FIELD_ORDER:
        value = _literal_field_value(field) if literal else number_of(field)
        entries.append(F.struct(F.lit(field).alias("field"), value.alias("value")))
    return staged.select("poll_id", "market", F.inline(F.array(*entries)))


def _lenient_json_ok(body: Column) -> Column:
    """Valid JSON read leniently about repeated keys (the last value wins)."""
    pair = F.from_json(closed(body), "array<string>", {"allowNonNumericNumbers": "false"})
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == END), F.lit(False))


def _record_text(body: Column, exchange: Column, is_rate: Column) -> Column:
    """JSON text of the ticker record: the body, its ``data`` member or its first element."""
    opts = {"allowNonNumericNumbers": "false"}
    data = F.from_json(F.when(starts_object(body), body), "data string", opts)["data"]
    first = F.get(F.from_json(F.when(starts_array(body), body), "array<string>", opts), 0)
    text = (
        F.when(is_rate | exchange.isin("Upbit", "Bithumb"), first)
        .when(exchange == "Kucoin", data)
        .when(exchange == "Binance", body)
    )
    return F.when(starts_object(text), text)


def normalize_feeds_literal(responses: DataFrame, markets: DataFrame) -> DataFrame:
    """Zero-filling normalisation: unreadable fields become 0.0, never rejects.

    Responses that are not JSON, or Bithumb quotes whose rate response is not JSON, give
    no tick; an error body gives an all-zero tick and a zero rate gives null prices.
    Repeated keys are read leniently, the last value winning.
    """
    rows = responses.filter(F.col("exchange_name").isin(*EXCHANGES)).select(
        "poll_id", "exchange_name", "market", "fetched_at", "body",
        _is_rate_market(F.col("market")).alias("is_rate"))
    valid = rows.withColumn("ok", F.coalesce(_lenient_json_ok(F.col("body")), F.lit(False))).filter("ok")
    texts = valid.withColumn("record_text", _record_text(F.col("body"), F.col("exchange_name"), F.col("is_rate")))
    names = sorted({path for fields in FEED_FIELDS.values() for path in fields.values()})
    schema = ", ".join(f"`{name}` string" for name in names)
    records = texts.withColumn("record", F.from_json(F.col("record_text"), schema, {"allowNonNumericNumbers": "false"}))
    raw = {}
    for name in _RAW_VALUES:
        values = {ex: F.coalesce(_literal_number(F.col("record")[fields[name]]), F.lit(0.0))
                  for ex, fields in FEED_FIELDS.items() if name in fields}
        raw[name] = F.coalesce(_by_exchange(values), F.lit(0.0))
    parsed = records.select(
        "poll_id", "exchange_name", "market", "fetched_at", "is_rate",
        F.coalesce(_literal_number(F.col("record")["trade_price"]), F.lit(0.0)).alias("rate"),
        *[raw[name].alias(name) for name in _RAW_VALUES],
    )
    by_poll = parsed.dropDuplicates(["poll_id", "market"])
    rates = by_poll.filter(F.col("is_rate")).groupBy("poll_id").agg(F.first("rate").alias("fx"))
    quotes = by_poll.filter(~F.col("is_rate")).join(rates, "poll_id", "left")
    quotes = quotes.filter((F.col("exchange_name") != "Bithumb") | F.col("fx").isNotNull())
    ex = F.col("exchange_name")

    def value(name: str) -> Column:
        if name == "opening_price":
            raw_value = F.when(ex == "Kucoin", F.col("last_price") - F.col("price_change")).otherwise(F.col(name))
        elif name == "price_change_percent":
            raw_value = F.when(ex == "Binance", F.col(name)).otherwise(F.col("change_rate") * F.lit(100.0))
        else:
            raw_value = F.col(name)
        if name in KRW_PRICED:
            quotient = F.when(F.col("fx") == 0, F.lit(None).cast("double")).otherwise(raw_value / F.col("fx"))
            raw_value = F.when(ex == "Bithumb", quotient).otherwise(raw_value)
        return finite_or_null(raw_value).alias(name)

    ticks = quotes.select("poll_id", "exchange_name", "market", "fetched_at", "fx",
                          *[value(name) for name in TICK_VALUES])
    return with_symbols(ticks, markets).select(*NORMALIZED_COLUMNS)


def feed_health(responses: DataFrame, markets: DataFrame) -> DataFrame:
    """Hourly health per exchange feed: responses landed, usable, rejected by reason."""
    from spreadlens.functions import floor_time

    quotes = responses.filter(~_is_rate_market(F.col("market")))
    hour = floor_time(F.col("fetched_at"), 3600)
    landed = quotes.groupBy("exchange_name", hour.alias("hour")).agg(
        F.count("*").alias("landed"), F.countDistinct("poll_id", "market").alias("responses"))
    verdicts = judged_responses(responses, markets).groupBy(
        "exchange_name", floor_time(F.col("fetched_at"), 3600).alias("hour")
    ).agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("ok"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REJECT_REASONS],
    )
    joined = landed.join(verdicts, ["exchange_name", "hour"], "left")
    return joined.select(
        "exchange_name", "hour", "responses",
        (F.col("landed") - F.col("responses")).alias("repeated"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
            "ok", "fetch_failed", "not_json", "bad_shape", "no_rate", "no_price", "unknown_exchange")],
    )
