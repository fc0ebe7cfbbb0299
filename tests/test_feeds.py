"""Feed normalisation checked against a plain-Python model over whole tables."""

import math

import pandas as pd
import pytest

from spreadlens import jobs
from tests import feed_model
from tests.frames import assert_same_rows

COLUMNS = ["poll_id", "market", "symbol", "exchange_name", "opening_price", "high_price", "low_price",
           "last_price", "volume", "price_change", "price_change_percent", "fetched_at"]


@pytest.fixture(scope="module")
def tables(mid_root):
    responses = pd.read_parquet(f"{mid_root}/responses.parquet")
    markets = pd.read_parquet(f"{mid_root}/markets.parquet")
    return responses, markets


@pytest.fixture(scope="module")
def judged(tables):
    return feed_model.judge(*tables)


def test_normalize_feeds(spark, mid_root, judged):
    expected = judged[judged["reason"].isna()][COLUMNS]
    actual = jobs.normalize_feeds(spark, mid_root).toPandas()
    assert_same_rows(actual, expected)
    assert (actual["last_price"] > 0).all()


@pytest.mark.parametrize("exchange", ["Binance", "Kucoin", "Upbit", "Bithumb"])
def test_normalize_exchange(spark, mid_root, judged, exchange):
    job = getattr(jobs, f"normalize_{exchange.lower()}")
    keep = judged[(judged["exchange_name"] == exchange) & (judged["reason"].isna() | (judged["reason"] == "no_price"))]
    assert_same_rows(job(spark, mid_root).toPandas(), keep[COLUMNS])


def test_split_rejects(spark, mid_root, judged):
    expected = judged[judged["reason"].notna()][["poll_id", "exchange_name", "market", "fetched_at", "reason"]]
    actual = jobs.split_rejects(spark, mid_root).toPandas()
    assert_same_rows(actual, expected)
    assert set(actual["reason"]) >= {"fetch_failed", "not_json", "bad_shape", "no_price"}


def test_attach_fx(spark, mid_root, judged):
    quotes = judged[(judged["exchange_name"] == "Bithumb") & judged["has_body"] & judged["fx"].notna()]
    assert_same_rows(jobs.attach_fx(spark, mid_root).toPandas(), quotes[["poll_id", "market", "fetched_at", "fx"]])


def test_normalize_feeds_literal(spark, mid_root, tables):
    expected = feed_model.literal_ticks(*tables)[COLUMNS]
    actual = jobs.normalize_feeds_literal(spark, mid_root).toPandas()
    assert_same_rows(actual, expected)
    zero = actual[(actual["last_price"] == 0) & (actual["volume"] == 0)]
    assert len(zero) > 0


def test_coerce_numerics(spark, mid_root, tables):
    responses, _ = tables
    fields = ["openPrice", "highPrice", "lowPrice", "lastPrice", "volume", "priceChange", "priceChangePercent"]
    strict, literal = [], []
    for r in responses[responses["exchange_name"] == "Binance"].drop_duplicates(["poll_id", "market"]).itertuples():
        doc = feed_model.strict_json(r.body)
        if not isinstance(doc, dict):
            continue
        for f in fields:
            strict.append((r.poll_id, r.market, f, feed_model.number(doc.get(f))))
            v = feed_model.literal_number(doc.get(f))
            literal.append((r.poll_id, r.market, f, v if math.isfinite(v) else None))
    cols = ["poll_id", "market", "field", "value"]
    assert_same_rows(jobs.coerce_numerics(spark, mid_root).toPandas(), pd.DataFrame(strict, columns=cols))
    assert_same_rows(jobs.coerce_numerics_literal(spark, mid_root).toPandas(), pd.DataFrame(literal, columns=cols))


def test_canonical_symbols(spark, mid_root, tables):
    responses, markets = tables
    sym = feed_model.symbol_map(markets)
    pairs = responses[["exchange_name", "market"]].drop_duplicates()
    expected = pairs.assign(symbol=[sym.get(m.upper(), m) for m in pairs["market"]])
    actual = jobs.canonical_symbols(spark, mid_root).toPandas()
    assert_same_rows(actual, expected)
    mapped = actual[actual["market"].str.upper().isin(sym)]
    assert (mapped["symbol"] == mapped["symbol"].str.upper()).all()


def test_tracked_and_untracked(spark, mid_root, tables):
    responses, markets = tables
    keys = {(e, m.upper()): s for e, m, s in zip(markets["exchange_name"], markets["market"], markets["symbol"])}
    tracked = responses[[(e, m.upper()) in keys for e, m in zip(responses["exchange_name"], responses["market"])]]
    tracked = tracked.assign(symbol=[keys[(e, m.upper())] for e, m in zip(tracked["exchange_name"], tracked["market"])])
    assert_same_rows(jobs.tracked_markets(spark, mid_root).toPandas(), tracked)
    untracked = responses[[(e, m.upper()) not in keys for e, m in zip(responses["exchange_name"], responses["market"])]]
    expected = untracked.assign(market_code=untracked["market"].str.upper()).groupby(
        ["exchange_name", "market_code"], as_index=False).agg(
        rows=("poll_id", "size"), polls=("poll_id", "nunique"),
        first_seen=("fetched_at", "min"), last_seen=("fetched_at", "max"))
    assert_same_rows(jobs.untracked_markets(spark, mid_root).toPandas(), expected)


def test_krw_usdt_rates(spark, mid_root, tables):
    responses, _ = tables
    rows = []
    for r in responses[responses["market"].str.upper() == "KRW-USDT"].drop_duplicates(["poll_id", "market"]).itertuples():
        v = feed_model._rate(feed_model.strict_json(r.body))
        if v is not None:
            rows.append((r.fetched_at.floor("min"), v))
    df = pd.DataFrame(rows, columns=["minute", "fx"])
    expected = df.groupby("minute", as_index=False).agg(
        rates=("fx", "size"), avg_fx=("fx", "mean"), min_fx=("fx", "min"), max_fx=("fx", "max"))
    assert_same_rows(jobs.krw_usdt_rates(spark, mid_root).toPandas(), expected)


def test_feed_health(spark, mid_root, tables, judged):
    responses, _ = tables
    quotes = responses[responses["market"].str.upper() != "KRW-USDT"]
    hour = quotes["fetched_at"].dt.floor("h")
    landed = quotes.assign(hour=hour).groupby(["exchange_name", "hour"], as_index=False).agg(landed=("poll_id", "size"))
    j = judged.assign(hour=judged["fetched_at"].dt.floor("h"))
    counts = j.groupby(["exchange_name", "hour"]).agg(
        responses=("poll_id", "size"),
        ok=("reason", lambda s: int(s.isna().sum())),
        **{r: ("reason", (lambda rr: (lambda s: int((s == rr).sum())))(r)) for r in
           ["fetch_failed", "not_json", "bad_shape", "no_rate", "no_price", "unknown_exchange"]},
    ).reset_index()
    merged = landed.merge(counts, on=["exchange_name", "hour"])
    merged["repeated"] = merged["landed"] - merged["responses"]
    expected = merged[["exchange_name", "hour", "responses", "repeated", "ok", "fetch_failed", "not_json",
                       "bad_shape", "no_rate", "no_price", "unknown_exchange"]]
    actual = jobs.feed_health(spark, mid_root).toPandas()
    assert_same_rows(actual, expected)
    sums = actual[["ok", "fetch_failed", "not_json", "bad_shape", "no_rate", "no_price", "unknown_exchange"]].sum(axis=1)
    assert (sums == actual["responses"]).all()
