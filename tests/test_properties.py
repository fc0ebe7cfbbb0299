"""Properties that hold for any input: round trips, idempotence, signs and scale invariance.

Every row here is generated by the test; symbols and exchange names are made up, and
include quotes, backslashes, non-ASCII text and white space on purpose.
"""

import datetime
import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spreadlens.operators import premium, routes, ticks
from spreadlens.schemas import PRICES
from tests.frames import assert_same_rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
START = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)

texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=1, max_size=8)
exchanges = st.sampled_from(["Binance", "Kucoin", "Upbit", "Bithumb", "KuCoin", "binance "])
numbers = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
positive = st.floats(min_value=1e-6, max_value=1e7, allow_nan=False, allow_infinity=False)


tick = st.tuples(texts, exchanges, numbers, numbers, numbers, numbers, numbers, numbers, numbers,
                 st.integers(min_value=0, max_value=40))


def _prices_frame(spark, rows):
    data = []
    for seq, (symbol, exchange, o, h, low, p, v, c, cp, step) in enumerate(rows):
        stamp = START + datetime.timedelta(seconds=5 * step)
        data.append((seq, symbol, exchange, o, h, low, p, v, c, cp, stamp))
    return spark.createDataFrame(data, PRICES)


def _finite(x):
    return x if x is not None and math.isfinite(x) else None


@SETTINGS
@given(rows=st.lists(tick, min_size=1, max_size=16))
def test_dedup_is_idempotent_and_ignores_copies(spark, rows):
    prices = _prices_frame(spark, rows)
    once = ticks.dedup_ticks(prices)
    assert_same_rows(ticks.dedup_ticks(once).toPandas(), once.toPandas())
    assert_same_rows(ticks.dedup_ticks(prices.unionByName(prices)).toPandas(), once.toPandas())


@SETTINGS
@given(price_list=st.lists(positive, min_size=1, max_size=10))
def test_fee_cost_is_negative_for_every_positive_price(spark, price_list):
    rows = [(s, "BTC", "Binance", None, None, None, p, None, None, None, START + datetime.timedelta(seconds=5 * s))
            for s, p in enumerate(price_list)]
    wide = routes.route_values_wide(spark.createDataFrame(rows, PRICES)).toPandas()
    values = wide[[c for c in wide.columns if c.startswith("profit_")]].to_numpy()
    assert (values < 0).all()


window_tick = st.tuples(st.sampled_from(["BTC", "ETH"]), st.sampled_from(["Binance", "Kucoin", "Upbit", "Bithumb"]),
                        st.integers(min_value=1, max_value=1 << 20), st.integers(min_value=0, max_value=100))


@SETTINGS
@given(rows=st.lists(window_tick, min_size=2, max_size=20), power=st.integers(min_value=-8, max_value=8))
def test_premium_is_unchanged_when_all_prices_scale(spark, rows, power):
    data = [(seq, sym, ex, None, None, None, units / 128.0, None, None, None,
             START + datetime.timedelta(seconds=5 * step)) for seq, (sym, ex, units, step) in enumerate(rows)]
    prices = spark.createDataFrame(data, PRICES)
    scaled = prices.withColumn("price", F.col("price") * F.lit(2.0 ** power))
    base = premium.premium(ticks.usable_prices(prices)).select("symbol", "timestamp", "profit_percent").toPandas()
    other = premium.premium(ticks.usable_prices(scaled)).select("symbol", "timestamp", "profit_percent").toPandas()
    assert_same_rows(other, base, rel=1e-12)
