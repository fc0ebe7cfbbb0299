"""End-to-end batch jobs: responses to ticks, merges, upserts and the JDBC sink."""

import json
import math

import duckdb
import pandas as pd
import pytest

from spreadlens import jobs
from spreadlens.operators import history, premium, ticks
from spreadlens.plans import batch
from spreadlens.schemas import TICK_FIELDS
from spreadlens.session import scratch_path
from spreadlens.sources.tables import read_table
from tests import feed_model
from tests.conftest import TABLES
from tests.frames import assert_same_rows, duck_connection

PRICE_COLUMNS = ["seq", "symbol", "exchange_name", "opening_price", "high_price", "low_price", "price", "volume",
                 "price_change", "price_change_percent", "timestamp"]


@pytest.fixture(scope="module")
def model_judged(mid_root):
    responses = pd.read_parquet(f"{mid_root}/responses.parquet")
    markets = pd.read_parquet(f"{mid_root}/markets.parquet")
    judged = feed_model.judge(responses, markets)
    keys = {(e, m.upper()) for e, m in zip(markets["exchange_name"], markets["market"]) if m.upper() != "KRW-USDT"}
    tracked = judged[[(e, m.upper()) in keys for e, m in zip(judged["exchange_name"], judged["market"])]]
    return tracked[tracked["reason"].isna()].copy()


@pytest.fixture(scope="module")
def model_ticks(model_judged):
    good = model_judged.copy()
    good["seq"] = good["poll_id"]
    good["price"] = good["last_price"]
    good["timestamp"] = good["fetched_at"].dt.floor("5s")
    good = good.sort_values("seq").drop_duplicates(["symbol", "exchange_name", "timestamp"])
    return good[PRICE_COLUMNS]


def test_responses_to_prices(spark, mid_root, model_ticks):
    assert_same_rows(jobs.responses_to_prices(spark, mid_root).toPandas(), model_ticks)


def test_premium_from_responses(spark, mid_root, model_ticks):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("prices", model_ticks)
    expected = con.execute(premium.PREMIUM_SQL).fetchdf()
    assert_same_rows(jobs.premium_from_responses(spark, mid_root).toPandas(), expected)


def test_responses_to_topics(spark, mid_root, model_judged):
    """Every record's value, decoded again, equals the model's tick of its response."""
    out = jobs.responses_to_topics(spark, mid_root).toPandas()
    assert set(out["topic"]) <= {"binance-topic", "kucoin-topic", "upbit-topic", "bithumb-topic"}
    decoded = pd.DataFrame(out["value"].map(json.loads).tolist(), columns=TICK_FIELDS)
    assert (decoded["symbol"] == out["key"]).all()
    assert (decoded["exchange_name"].str.lower() + "-topic" == out["topic"]).all()
    decoded.insert(0, "poll_id", out["poll_id"])
    assert_same_rows(decoded, model_judged[["poll_id", *TICK_FIELDS]])


def test_premium_history_from_states(spark, mid_root):
    """Exact where the day's sketches merge exactly, and every quantile within a hundredth of its rank."""
    actual = jobs.premium_history(spark, mid_root).toPandas()
    expected = duck_connection(mid_root, TABLES).execute(history.PREMIUM_HISTORY_SQL).fetchdf()
    percents = {(r.symbol, str(r.day)[:10], r.span_days): sorted(r.percents) for r in expected.itertuples()}
    assert_same_rows(actual[list(actual.columns[:7])], expected[list(actual.columns[:7])])
    for row in actual.itertuples():
        own = percents[row.symbol, str(row.day)[:10], row.span_days]
        for share, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            rank = math.ceil(share * len(own))
            assert min(abs(i - rank) for i, v in enumerate(own, 1) if abs(v - value) < 1e-9) <= max(1, 0.01 * len(own))


def _usable_sql(mid_root):
    return duck_connection(mid_root, TABLES).execute(
        "WITH " + ticks.USABLE_TICKS_CTE + " SELECT * FROM usable").fetchdf()


def test_merge_any_order_and_replay(spark, mid_root):
    prices = read_table(spark, mid_root, "prices")
    parts = [prices.filter(f"seq < {b}") for b in (3000,)] + [prices.filter("seq >= 3000 AND seq < 6000"),
                                                              prices.filter("seq >= 6000")]
    target = scratch_path(spark, "merge-test") + "/t"
    for part in [parts[2], parts[0], parts[1], parts[0]]:
        batch.merge_prices(spark, part, target)
    actual = spark.read.parquet(target).select(*PRICE_COLUMNS).toPandas()
    assert_same_rows(actual, _usable_sql(mid_root)[PRICE_COLUMNS])


def test_crypto_prices_merge_job(spark, mid_root):
    assert_same_rows(jobs.crypto_prices_merge(spark, mid_root).toPandas(), _usable_sql(mid_root)[PRICE_COLUMNS])


def test_arbitrage_average_upsert(spark, mid_root):
    expected = duck_connection(mid_root, TABLES).execute(premium.PREMIUM_SQL).fetchdf()
    assert_same_rows(jobs.arbitrage_average_upsert(spark, mid_root).toPandas(), expected)


def test_jdbc_append_exactly_once(spark, small_root):
    url = "jdbc:derby:memory:spreadlens_test_once;create=true"
    first = jobs.jdbc_append_prices(spark, small_root, url=url).toPandas()
    expected = _usable_sql(small_root)[PRICE_COLUMNS[1:]]
    assert_same_rows(first, expected)
    again = jobs.jdbc_append_prices(spark, small_root, url=url).toPandas()
    assert len(again) == len(first)
