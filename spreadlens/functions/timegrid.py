"""Epoch-aligned time arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000
_DAY_MICROS = 86_400 * _MICROS


def floor_time(col: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    step = F.lit(seconds * _MICROS)
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def utc_date(col: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(col)
    days = F.floor(micros / F.lit(_DAY_MICROS)).cast("int")
    return F.date_from_unix_date(days)
