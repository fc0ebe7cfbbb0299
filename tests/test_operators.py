"""Fused operators equal the step-by-step compositions they replace, on rows with nulls and copies."""

import os

from spreadlens.operators import routes, ticks
from spreadlens.operators.dimensions import route_fee_table
from spreadlens.sources.tables import read_table
from tests.frames import assert_same_rows


def _odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_usable_prices_equals_usable_ticks(spark, mid_root):
    for root in (_odd_root(), mid_root):
        prices = read_table(spark, root, "prices")
        narrow = ticks.usable_prices(prices).toPandas()
        full = ticks.usable_ticks(prices).select(*narrow.columns).toPandas()
        assert_same_rows(narrow, full)


def test_stored_route_values_equals_dedup_of_route_values(spark, mid_root):
    for root in (_odd_root(), mid_root):
        prices = read_table(spark, root, "prices")
        fee_routes = route_fee_table(read_table(spark, root, "markets"))
        fused = routes.stored_route_values(prices, fee_routes).toPandas()
        stepwise = routes.dedup_routes(routes.route_values(ticks.usable_ticks(prices), fee_routes)).toPandas()
        assert_same_rows(fused, stepwise)


def test_premium_quantiles_within_rank_error(spark, mid_root):
    import math

    from spreadlens import jobs
    from spreadlens.operators.premium import PREMIUM_SQL
    from tests.conftest import TABLES
    from tests.frames import duck_connection

    for root in (_odd_root(), mid_root):
        got = jobs.premium_quantiles(spark, root).toPandas().set_index("symbol")
        windows = duck_connection(root, TABLES).execute(PREMIUM_SQL).fetchdf()
        assert set(got.index) == set(windows["symbol"])
        for symbol, rows in windows.groupby("symbol"):
            values = sorted(rows["profit_percent"])
            n = len(values)
            assert got.loc[symbol, "windows"] == n
            for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
                target = math.ceil(q * n)
                allowed = max(1.0, 0.01 * n)
                value = got.loc[symbol, col]
                ranks = [r for r, v in enumerate(values, start=1) if math.isclose(v, value, rel_tol=1e-9, abs_tol=1e-12)]
                assert any(abs(r - target) <= allowed for r in ranks), (symbol, q, got.loc[symbol, col])


def test_feed_gaps_across_midnight_with_null_exchange(spark):
    import datetime

    import pandas as pd

    from spreadlens.operators.monitor import feed_gaps
    from spreadlens.schemas import PRICES

    day_end = datetime.datetime(2026, 3, 2, 23, 59, 30, tzinfo=datetime.timezone.utc)
    rows = []
    for seq, (exchange, offset) in enumerate([(None, 0), (None, 90), ("Upbit", 0), ("Upbit", 45), ("Upbit", 200)]):
        rows.append((seq, "BTC", exchange, None, None, None, 100.0, None, None, None,
                     day_end + datetime.timedelta(seconds=offset)))
    got = feed_gaps(spark.createDataFrame(rows, PRICES), max_gap_seconds=60).toPandas()
    expected = pd.DataFrame([
        ("BTC", None, day_end, day_end + datetime.timedelta(seconds=90), 90),
        ("BTC", "Upbit", day_end + datetime.timedelta(seconds=45), day_end + datetime.timedelta(seconds=200), 155),
    ], columns=["symbol", "exchange_name", "gap_start", "gap_end", "gap_seconds"])
    assert_same_rows(got, expected)


def test_stale_quotes_run_spans_midnight(spark):
    import datetime

    import pandas as pd

    from spreadlens.operators.monitor import stale_quotes
    from spreadlens.schemas import PRICES

    start = datetime.datetime(2026, 3, 2, 23, 59, 50, tzinfo=datetime.timezone.utc)
    prices = [101.0, 100.0, 100.0, 100.0, 100.0, 102.0, 100.0, 100.0]
    rows = [(seq, "ETH", exchange, None, None, None, price, None, None, None, start + datetime.timedelta(seconds=5 * i))
            for exchange in (None, "Bithumb") for i, price in enumerate(prices) for seq in [len(prices) * (exchange is None) + i]]
    ticks = spark.createDataFrame(rows, PRICES).select("seq", "symbol", "exchange_name", "price", "timestamp")
    got = stale_quotes(ticks, min_ticks=3).toPandas()
    run = ("ETH", 100.0, start + datetime.timedelta(seconds=5), start + datetime.timedelta(seconds=20), 4, 15)
    expected = pd.DataFrame([(run[0], ex, *run[1:]) for ex in (None, "Bithumb")],
                            columns=["symbol", "exchange_name", "price", "run_start", "run_end", "ticks", "stale_seconds"])
    assert_same_rows(got, expected)


def test_profit_episodes_join_buckets_across_midnight(spark):
    import datetime

    import pandas as pd
    from pyspark.sql import types as T

    from spreadlens.operators.routes import profit_episodes

    start = datetime.datetime(2026, 3, 2, 23, 59, 50, tzinfo=datetime.timezone.utc)
    at = [start + datetime.timedelta(seconds=5 * i) for i in range(7)]
    # Positive at 0-3 (crossing midnight at step 2), negative at 4, positive at 5 and 6.
    values = [1.0, 3.0, 2.0, 0.5, -1.0, 4.0, 4.0]
    schema = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("exchange_pair", T.StringType()),
                           T.StructField("profit_value", T.DoubleType()), T.StructField("timestamp", T.TimestampType())])
    profits = spark.createDataFrame([("BTC", "Binance-Upbit", v, t) for v, t in zip(values, at)], schema)
    got = profit_episodes(profits).toPandas()
    step = datetime.timedelta(seconds=5)
    expected = pd.DataFrame([
        ("BTC", "Binance-Upbit", at[0], at[3] + step, 4, 3.0, 1.625),
        ("BTC", "Binance-Upbit", at[5], at[6] + step, 2, 4.0, 4.0),
    ], columns=["symbol", "exchange_pair", "episode_start", "episode_end", "buckets", "peak_profit", "avg_profit"])
    assert_same_rows(got, expected)


def _ticks(spark, rows):
    """BTC ticks of Upbit from ``(seq, seconds, price)``, made up for the tests."""
    import datetime

    from spreadlens.schemas import PRICES

    start = datetime.datetime(2026, 3, 2, 12, tzinfo=datetime.timezone.utc)
    return spark.createDataFrame([(seq, "BTC", "Upbit", None, None, None, price, None, None, None, start + datetime.timedelta(seconds=seconds))
                                  for seq, seconds, price in rows], PRICES)


def test_an_outage_ends_a_run_of_equal_prices(spark):
    from spreadlens.operators.monitor import stale_quotes

    outage = _ticks(spark, [(0, 0, 5.0), (1, 5, 5.0), (2, 21_600, 5.0), (3, 21_605, 5.0), (4, 21_665, 5.0)])
    assert [(r["ticks"], r["stale_seconds"]) for r in stale_quotes(outage).collect()] == [(3, 65)]


def test_arrival_ranges_stay_bounded_with_a_far_off_arrival_number(spark):
    from pyspark.sql import Observation

    rows = [(seq, 5 * seq, 1.0) for seq in range(40)] + [(40, 10, 1.0), (40, 10, 1.0), (10**15, 20, 1.0), (-7, 0, 1.0)]
    for range_size in (8, 1_000_000):
        marked = ticks.arrival_watermarks(_ticks(spark, rows), range_size=range_size)
        late = {r["seq"] for r in marked.where("timestamp <= watermark").collect()}
        assert late == {40, 10**15}
    report = Observation()
    assert ticks.late_ticks(_ticks(spark, rows), report=report).count() == 2
    assert report.get == {"dropped": 2}
