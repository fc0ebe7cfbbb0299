"""Islands in time series: maximal stretches of a key's rows, without ordering its whole
history in one task.

Rows are ordered within (key, UTC day) partitions, and small tables carry what crosses
midnight. A hot key therefore spreads over its days, and each day of one key is bounded by
time, not by the key's share of the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.functions import utc_date


def join_same_market_day(rows: DataFrame, per_day: DataFrame, keys=("symbol", "exchange_name", "day")) -> DataFrame:
    """Left join of ``rows`` to a per-(key, day) table, a null key part matching itself.

    A null exchange name is a market of its own, so a plain equi-join, which never
    matches null keys, would drop its context. The per-day table is derived from the
    data, so no separate job counts it: adaptive execution broadcasts it when its
    measured shuffle output is small, and joins by shuffle otherwise.
    """
    renamed = per_day.select(*[F.col(c).alias(f"_day_{c}") if c in keys else F.col(c) for c in per_day.columns])
    condition = None
    for k in keys:
        term = rows[k].eqNullSafe(renamed[f"_day_{k}"])
        condition = term if condition is None else condition & term
    joined = rows.join(renamed, condition, "left")
    return joined.drop(*[f"_day_{k}" for k in keys])


def runs(rows: DataFrame, keys, goes_on: Callable[[Column, Column], Column], totals: dict[str, tuple[Column, Callable]],
         time: str = "timestamp") -> DataFrame:
    """One row for each maximal stretch of a key's rows in which every row goes on from the one before.

    ``goes_on(previous, current)`` gets two rows as structs of all columns but the keys. ``totals``
    names what is kept of a stretch: an aggregate over rows, and the function that merges it.
    Returns the keys, the ``first`` and ``last`` row, and the totals.

    Stretches are found within (key, UTC day), where each shrinks to one row. Only a day's first
    and last stretch can be part of a longer one, so only these are put in order over all days.
    """
    keys = list(keys)
    row = F.struct(*[F.col(name) for name in rows.columns if name not in keys])
    in_day = Window.partitionBy(*keys, "_day").orderBy(time)
    follows = lambda previous, current: F.coalesce(goes_on(previous, current), F.lit(False))
    numbered = rows.withColumns({"_day": utc_date(F.col(time)), "_row": row}) \
        .withColumn("_starts", (~follows(F.lag("_row").over(in_day), F.col("_row"))).cast("int")) \
        .withColumn("_run", F.sum("_starts").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    in_days = numbered.groupBy(*keys, "_day", "_run").agg(
        F.min_by("_row", time).alias("first"), F.max_by("_row", time).alias("last"), *[part.alias(name) for name, (part, _) in totals.items()])
    inner = (F.col("_run") > 1) & (F.col("_run") < F.max("_run").over(Window.partitionBy(*keys, "_day")))
    placed = in_days.withColumn("_inner_day", F.when(inner, F.col("_day")))
    across = Window.partitionBy(*keys, "_inner_day").orderBy(f"first.{time}")
    continued = (F.col("_run") == 1) & follows(F.lag("last").over(across), F.col("first"))
    stitched = placed.withColumn("_starts", (~continued).cast("int")) \
        .withColumn("_run", F.sum("_starts").over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return stitched.groupBy(*keys, "_inner_day", "_run").agg(
        F.min_by("first", f"first.{time}").alias("first"), F.max_by("last", f"last.{time}").alias("last"),
        *[merge(name).alias(name) for name, (_, merge) in totals.items()]).drop("_inner_day", "_run")
