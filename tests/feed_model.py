"""A plain-Python model of the feed rules, used as a brute-force check of the Spark jobs.

It reads whole tables into memory, so it is only meant for the small test table sets.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd

GRAMMAR = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
SPECIAL = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)
EXCHANGES = ("Binance", "Kucoin", "Upbit", "Bithumb")
FIELDS = {
    "Binance": dict(opening_price="openPrice", high_price="highPrice", low_price="lowPrice",
                    last_price="lastPrice", volume="volume", price_change="priceChange",
                    price_change_percent="priceChangePercent"),
    "Kucoin": dict(high_price="high", low_price="low", last_price="last", volume="vol",
                   price_change="changePrice", change_rate="changeRate"),
    "Upbit": dict(opening_price="opening_price", high_price="high_price", low_price="low_price",
                  last_price="trade_price", volume="acc_trade_volume_24h",
                  price_change="signed_change_price", change_rate="signed_change_rate"),
}
FIELDS["Bithumb"] = FIELDS["Upbit"]
VALUES = ["opening_price", "high_price", "low_price", "last_price", "volume", "price_change", "price_change_percent"]
INVALID = object()


class _Duplicate(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate()
    return dict(pairs)


def _reject_constant(_):
    raise ValueError("non-standard number")


def strict_json(body):
    if body is None:
        return INVALID
    try:
        return json.loads(body, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return INVALID


def lenient_json(body):
    if body is None:
        return INVALID
    try:
        return json.loads(body, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return INVALID


def _finite(x):
    return x if x is not None and math.isfinite(x) else None


def number(value, strings=True):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        try:
            return _finite(float(value))
        except OverflowError:
            return None
    if strings and isinstance(value, str) and GRAMMAR.fullmatch(value):
        return _finite(float(value))
    return None


def literal_number(value):
    if isinstance(value, bool) or value is None:
        return 0.0
    if isinstance(value, (int, float)):
        try:
            return float(value)
        except OverflowError:
            return math.inf
    if isinstance(value, str):
        if GRAMMAR.fullmatch(value):
            return float(value)
        if SPECIAL.fullmatch(value):
            low = value.lower()
            if "nan" in low:
                return math.nan
            return -math.inf if value.startswith("-") else math.inf
    return 0.0


def record(doc, exchange):
    if exchange == "Binance":
        return doc if isinstance(doc, dict) else None
    if exchange == "Kucoin":
        data = doc.get("data") if isinstance(doc, dict) else None
        return data if isinstance(data, dict) else None
    if isinstance(doc, list) and doc and isinstance(doc[0], dict):
        return doc[0]
    return None


def _rate(doc):
    if isinstance(doc, list) and doc and isinstance(doc[0], dict):
        v = number(doc[0].get("trade_price"))
        if v is not None and v > 0:
            return v
    return None


def symbol_map(markets: pd.DataFrame) -> dict:
    out = {}
    for market, symbol in zip(markets["market"], markets["symbol"]):
        key = market.upper()
        out[key] = min(out.get(key, symbol), symbol)
    return out


def _ticks(rec, exchange, fx, reader):
    raw = {name: reader(rec.get(path)) if rec is not None else reader(None)
           for name, path in FIELDS[exchange].items()}
    out = {}
    for name in VALUES:
        if name == "opening_price" and exchange == "Kucoin":
            a, b = raw.get("last_price"), raw.get("price_change")
            v = a - b if a is not None and b is not None else None
        elif name == "price_change_percent" and exchange != "Binance":
            r = raw.get("change_rate")
            v = r * 100.0 if r is not None else None
        else:
            v = raw.get(name)
        if exchange == "Bithumb" and name in ("opening_price", "high_price", "low_price", "last_price", "price_change"):
            if v is None or fx is None or fx == 0:
                v = None
            else:
                v = v / fx
        out[name] = _finite(v) if v is not None else None
    return out


def judge(responses: pd.DataFrame, markets: pd.DataFrame) -> pd.DataFrame:
    """One row per quote response (copies once): tick values and the reject reason."""
    sym = symbol_map(markets)
    rows = responses.drop_duplicates(subset=["poll_id", "market"])
    rates = {}
    for r in rows.itertuples(index=False):
        if r.market.upper() == "KRW-USDT":
            v = _rate(strict_json(r.body))
            if v is not None:
                rates[r.poll_id] = v
    out = []
    for r in rows.itertuples(index=False):
        if r.market.upper() == "KRW-USDT":
            continue
        doc = strict_json(r.body)
        ex = r.exchange_name
        fx = rates.get(r.poll_id)
        reason = None
        ticks = {name: None for name in VALUES}
        if ex not in EXCHANGES:
            reason = "unknown_exchange"
        elif r.body is None:
            reason = "fetch_failed"
        elif doc is INVALID:
            reason = "not_json"
        elif record(doc, ex) is None:
            reason = "bad_shape"
        else:
            ticks = _ticks(record(doc, ex), ex, fx, number)
            if ex == "Bithumb" and fx is None:
                reason = "no_rate"
            elif ticks["last_price"] is None or ticks["last_price"] <= 0:
                reason = "no_price"
        out.append(dict(poll_id=r.poll_id, market=r.market, symbol=sym.get(r.market.upper(), r.market),
                        exchange_name=ex, **ticks, fetched_at=r.fetched_at, reason=reason,
                        has_body=r.body is not None, fx=fx))
    return pd.DataFrame(out)


def literal_ticks(responses: pd.DataFrame, markets: pd.DataFrame) -> pd.DataFrame:
    sym = symbol_map(markets)
    rows = responses[responses["exchange_name"].isin(EXCHANGES)].drop_duplicates(subset=["poll_id", "market"])
    rates = {}
    for r in rows.itertuples(index=False):
        if r.market.upper() == "KRW-USDT":
            doc = lenient_json(r.body)
            if doc is INVALID:
                continue
            first = doc[0] if isinstance(doc, list) and doc and isinstance(doc[0], dict) else {}
            rates[r.poll_id] = literal_number(first.get("trade_price"))
    out = []
    for r in rows.itertuples(index=False):
        if r.market.upper() == "KRW-USDT":
            continue
        doc = lenient_json(r.body)
        if doc is INVALID:
            continue
        ex = r.exchange_name
        if ex == "Bithumb" and r.poll_id not in rates:
            continue
        rec = record(doc, ex) or {}
        fx = rates.get(r.poll_id)
        raw = {name: literal_number(rec.get(path)) for name, path in FIELDS[ex].items()}
        vals = {}
        for name in VALUES:
            if name == "opening_price" and ex == "Kucoin":
                v = raw["last_price"] - raw["price_change"]
            elif name == "price_change_percent" and ex != "Binance":
                v = raw["change_rate"] * 100.0
            else:
                v = raw[name]
            if ex == "Bithumb" and name in ("opening_price", "high_price", "low_price", "last_price", "price_change"):
                v = math.nan if fx == 0 else v / fx
            vals[name] = v if math.isfinite(v) else None
        out.append(dict(poll_id=r.poll_id, market=r.market, symbol=sym.get(r.market.upper(), r.market),
                        exchange_name=ex, **vals, fetched_at=r.fetched_at))
    return pd.DataFrame(out)
