"""Premium statistics over long spans from one small stored state per symbol and day.

A state holds count, sum, least, greatest and a KLL sketch of the day's premiums. States of several
days merge into that of all of them, so a month's panel reads 30 small rows and no ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.functions import utc_date
from spreadlens.operators.premium import PREMIUM_WINDOWS_CTE

#: Size of the sketches. Up to so many premiums they are exact; beyond, ranks are off by about 0.2%.
SKETCH_SIZE = 1600
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
DAILY_STATES = ("symbol string, windows bigint, total double, min_percent double, max_percent double, "
                "sketch binary, date date")


def daily_states(premiums: DataFrame) -> DataFrame:
    """The mergeable state of each symbol's premiums on each UTC day."""
    percent = F.col("profit_percent")
    return premiums.groupBy("symbol", utc_date(F.col("timestamp")).alias("date")).agg(
        F.count("*").alias("windows"), F.sum(percent).alias("total"), F.min(percent).alias("min_percent"),
        F.max(percent).alias("max_percent"), F.kll_sketch_agg_double(percent, SKETCH_SIZE).alias("sketch"))


def premium_history(states: DataFrame, spans=(1, 7, 30)) -> DataFrame:
    """Premium statistics of each symbol over the last days up to every day that has premiums.

    Each state is handed to the days whose spans cover it, and merged there. Days without
    premiums get no row, but a span may lie across them.
    """
    span = F.explode(F.array(*[F.lit(days) for days in spans])).alias("span_days")
    covering = states.select("*", span).withColumn("day", F.explode(F.sequence(F.lit(0), F.col("span_days") - 1))) \
        .withColumn("day", F.date_add("date", F.col("day")))
    days = states.select("symbol", F.col("date").alias("day"))
    merged = covering.join(days, ["symbol", "day"]).groupBy("symbol", "day", "span_days").agg(
        F.sum("windows").alias("windows"), (F.sum("total") / F.sum("windows")).alias("avg_percent"),
        F.min("min_percent").alias("min_percent"), F.max("max_percent").alias("max_percent"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("symbol", "day", "span_days", "windows", "avg_percent", "min_percent", "max_percent", *quantiles)


#: Every column but the quantiles, which are approximate.
PREMIUM_HISTORY_SQL = "WITH " + PREMIUM_WINDOWS_CTE + """,
dated AS (SELECT symbol, CAST(timezone('UTC', "timestamp") AS DATE) AS day, profit_percent FROM premium)
SELECT d.symbol, d.day, s.span_days, count(*) AS windows, avg(p.profit_percent) AS avg_percent,
       min(p.profit_percent) AS min_percent, max(p.profit_percent) AS max_percent, list(p.profit_percent ORDER BY p.profit_percent) AS percents
FROM (SELECT DISTINCT symbol, day FROM dated) d CROSS JOIN (SELECT unnest([1, 7, 30])::INTEGER AS span_days) s
JOIN dated p ON p.symbol = d.symbol AND p.day <= d.day AND p.day > d.day - s.span_days
GROUP BY ALL
"""
