"""As-of joins, runs and the jobs built on them, against plain loops over rows made up here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from spreadlens.operators import asof, islands, premium, routes, transfers
from spreadlens.schemas import OFFICIAL_RATES, ROUTE_ALERT_RULES, WITHDRAW_FEES

START = dt.datetime(2026, 3, 6, 22, 0)
TICKS = "seq long, symbol string, exchange_name string, price double, timestamp timestamp"
ROUTES = "symbol string, buy_exchange string, sell_exchange string, exchange_pair string, buy_keep double, withdraw_fee double, sell_keep double"


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("later", [False, True])
def test_nearest_value_over_any_gap(spark, later):
    """Slices of a minute, gaps of days, equal times, keys without values and rows before the first value."""
    chance = random.Random(1)
    times = [0, 1, 1, 30, 60, 3 * 1440, 3 * 1440 + 0.5, 9 * 1440]
    rows = [(i, chance.choice("ab"), at(chance.choice(times) + chance.choice([-0.1, 0, 0, 2]))) for i in range(80)] + [(99, "c", at(5))]
    values = [(key, at(t), float(i)) for key in "ab" for i, t in enumerate(dict.fromkeys(times)) if (key, i) != ("b", 0)]
    found = asof.asof_join(spark.createDataFrame(rows, "id int, key string, timestamp timestamp"),
                           spark.createDataFrame(values, "key string, timestamp timestamp, value double"), ["key"], "value",
                           later=later, slice_seconds=60).collect()

    def nearest(key, time):
        fits = [(t, v) for k, t, v in values if k == key and (t >= time if later else t <= time)]
        return (min(fits) if later else max(fits))[1] if fits else None

    assert sorted((r.id, r.value) for r in found) == sorted((i, nearest(key, time)) for i, key, time in rows)


def test_transfers_pay_the_fee_in_force_and_sell_at_the_first_later_price(spark):
    ticks = [(1, "BTC", "Binance", 100.0, at(0)), (2, "BTC", "Binance", 101.0, at(20)), (3, "BTC", "Binance", 102.0, at(40)),
             (4, "BTC", "Upbit", 90.0, at(9)), (5, "BTC", "Upbit", 110.0, at(10)), (6, "BTC", "Upbit", 120.0, at(4 * 1440)),
             (7, "BTC", "Binance", 103.0, at(4 * 1440)), (8, "ETH", "Binance", 5.0, at(0))]
    fees = [(1, "Binance", "BTC", 0.5, at(-60)), (2, "Binance", "BTC", 0.1, at(-60)), (3, "Binance", "BTC", None, at(20)),
            (4, "Binance", "BTC", 0.2, at(30)), (5, "Binance", "ETH", 0.1, at(1))]
    terms = [(s, "Binance", "Upbit", "Binance-Upbit", 1.0, 9.9, 0.5) for s in ("BTC", "ETH")]
    found = transfers.transfer_backtest(spark.createDataFrame(ticks, TICKS), spark.createDataFrame(terms, ROUTES),
                                        spark.createDataFrame(fees, WITHDRAW_FEES)).collect()
    assert sorted((r.seq, r.withdraw_fee, r.sold_at, r.sell_price, round(r.profit_value, 9)) for r in found) == [
        (1, 0.1, at(10), 110.0, -50.5), (3, 0.2, at(4 * 1440), 120.0, -54.0)]


def test_official_rate_holds_over_the_weekend_and_the_later_entry_counts(spark):
    """Made-up rates: published on Friday, entered twice, then null until Monday."""
    rates = [(1, at(0), 1000.0), (3, at(30), 2000.0), (2, at(30), 5000.0), (4, at(60), None), (5, at(3 * 1440), 4000.0)]
    quotes = [("BTC", "Bithumb", 8000.0, at(t)) for t in (-3, 0, 30, 2 * 1440, 3 * 1440)]
    foreign = [(i, "BTC", "Kucoin", 2.0, q[3]) for i, q in enumerate(quotes)]
    found = premium.premium_in_krw(spark.createDataFrame(foreign, TICKS), spark.createDataFrame(quotes, "symbol string, exchange_name string, price double, timestamp timestamp"),
                                   spark.createDataFrame(rates, OFFICIAL_RATES)).collect()
    assert [r.korean_avg for r in sorted(found, key=lambda r: r.timestamp)] == [8.0, 4.0, 4.0, 2.0]


def test_runs_equal_a_loop_over_sorted_rows(spark):
    """Runs within a day, over one and two midnights, and equal values on either side of another run."""
    chance = random.Random(2)
    rows, limit = [], dt.timedelta(hours=7)
    for key in ("a", None, "b"):
        time = START
        for _ in range(150):
            time += dt.timedelta(hours=chance.choice([1, 1, 2, 6, 8]))
            rows.append((key, chance.choice([1, 1, 1, 2]), time))
    expected, last = {}, {}
    for key, value, time in rows:
        before = last.get(key)
        if before and before[0] == value and time - before[1] <= limit:
            expected[key][-1][1:] = [time, expected[key][-1][2] + 1]
        else:
            expected.setdefault(key, []).append([time, time, 1])
        last[key] = (value, time)
    step = lambda a, b: (a["value"] == b["value"]) & (F.unix_micros(b["timestamp"]) - F.unix_micros(a["timestamp"]) <= 7 * 3600 * 1_000_000)
    found = islands.runs(spark.createDataFrame(rows, "key string, value int, timestamp timestamp"), ["key"], step, {"n": (F.count("*"), F.sum)})
    found = [(r["key"], r["first"].timestamp, r["last"].timestamp, r.n) for r in found.collect()]
    order = lambda r: (r[0] or "", r[1])
    assert sorted(found, key=order) == sorted(((k, *run) for k, own in expected.items() for run in own), key=order)


def test_alerts_of_an_episode_across_midnight(spark):
    """Made-up profits: positive from before to after midnight with gaps of 3 minutes, then a loss, then a short profit."""
    profits = [("BTC", "Binance-Upbit", 1.0 + i, at(114 + 3 * i)) for i in range(4)]
    profits += [("BTC", "Binance-Upbit", -1.0, at(124)), ("BTC", "Binance-Upbit", 9.0, at(125))]
    rules = [(1, " btc", None, 544, None, "long", START), (2, "BTC", "Binance-Upbit", None, 5.0, "high", START), (3, "BTC", "Kucoin-Upbit", 1, 0.0, "other", START),
             (4, "BTC", None, None, None, "off", START), (5, "BTC", None, 545, float("nan"), "never", START)]
    found = routes.route_profit_alerts(spark.createDataFrame(profits, "symbol string, exchange_pair string, profit_value double, timestamp timestamp"),
                                       spark.createDataFrame(rules, ROUTE_ALERT_RULES)).collect()
    assert sorted((r.rule_id, r.episode_start, r.episode_end, r.seconds, r.peak_profit) for r in found) == [
        (1, at(114), at(123) + dt.timedelta(seconds=5), 545, 4.0), (2, at(125), at(125) + dt.timedelta(seconds=5), 5, 9.0)]


def test_no_line_through_equal_premiums(spark):
    rows = [("FLAT", at(3 * i), 1.0) for i in range(5)] + [("UP", at(3 * i), float(i)) for i in range(4)]
    found = premium.premium_persistence(spark.createDataFrame(rows, "symbol string, timestamp timestamp, profit_percent double"), delays=(3, 60)).collect()
    assert sorted((r.symbol, r.delay_minutes, r.pairs, r.mean_now, r.mean_later, r.slope, r.intercept) for r in found) == [
        ("FLAT", 3, 4, 1.0, 1.0, None, None), ("UP", 3, 3, 1.0, 2.0, 1.0, 1.0)]
