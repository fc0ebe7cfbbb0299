"""Topic record decoding, stamping, quarantine and encoding."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from spreadlens import jobs


def test_encode_round_trip(spark, mid_root):
    encoded = jobs.encode_messages(spark, mid_root).toPandas()
    prices = pd.read_parquet(f"{mid_root}/prices.parquet")
    prices = prices[prices["exchange_name"].notna()].drop_duplicates("seq").set_index("seq")
    assert len(encoded) == len(prices)
    fields = ["symbol", "exchange_name", "opening_price", "high_price", "low_price", "last_price", "volume",
              "price_change", "price_change_percent"]
    for r in encoded.itertuples():
        doc = json.loads(r.value)
        assert list(doc) == fields
        src = prices.loc[r.seq]
        assert r.topic == src["exchange_name"].lower() + "-topic" and r.key == src["symbol"]
        for f in fields[2:]:
            want = src["price" if f == "last_price" else f]
            if want is None or (isinstance(want, float) and not math.isfinite(want)):
                assert doc[f] is None
            else:
                assert doc[f] == want
