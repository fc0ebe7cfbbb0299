"""Joining each row with the nearest earlier or later value of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def asof_join(rows: DataFrame, values: DataFrame, keys: Sequence[str], value: str, time: str = "timestamp",
              later: bool = False, slice_seconds: int = 86_400) -> DataFrame:
    """``rows`` with ``value``, the one of ``values`` that is nearest in time under the same keys.

    That is the latest at or before the row's ``time``, or with ``later`` the earliest at or
    after it, however far away. Rows without one get null. ``values`` holds the keys, ``time`` and
    the column ``value``, with one row at most for each key and time.

    Rows and values never meet in pairs. Both are put in one order within slices of time, so a
    busy key spreads over many tasks; a table with one row for each key and slice carries the
    nearest value over to slices that have none.
    """
    keys = list(keys)
    sign = -1 if later else 1
    held = values.schema[value].dataType.simpleString()
    row = F.struct(*[F.col(name) for name in rows.columns])
    events = rows.select(*keys, (F.unix_micros(time) * sign).alias("_at"), row.alias("_row"), F.lit(None).cast(held).alias("_value")) \
        .unionByName(values.select(*keys, (F.unix_micros(time) * sign).alias("_at"), F.col(value).alias("_value")), allowMissingColumns=True) \
        .withColumn("_slice", F.floor(F.col("_at") / (slice_seconds * _MICROS)))
    in_slice = Window.partitionBy(*keys, "_slice").orderBy("_at", F.col("_row").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nearest = events.withColumn("_value", F.last("_value", ignorenulls=True).over(in_slice)).where(F.col("_row").isNotNull())
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*keys, "_slice").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_at"))).alias("_last")) \
        .withColumn("_carried", F.last("_last", ignorenulls=True).over(before)).drop("_last")
    return nearest.join(carried, [*keys, "_slice"], "left").select("_row.*", F.coalesce("_value", "_carried").alias(value))


def periods(changes: DataFrame, keys: Sequence[str], value: Column, since: str, order: str) -> DataFrame:
    """``keys, value, since, until``: how long each value of a table of changes holds.

    Of several changes for one time that with the greatest ``order`` counts. The last value holds
    without end (``until`` is null). Null values are kept, as they end the one before.
    """
    right = changes.groupBy(*keys, F.col(since).alias("since")).agg(F.max_by(F.struct(value.alias("value")), order)["value"].alias("value"))
    return right.withColumn("until", F.lead("since").over(Window.partitionBy(*keys).orderBy("since")))
