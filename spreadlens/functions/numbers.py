"""Number handling shared by the feed normalisers and the tick filters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal float text accepted from exchange feeds: optional sign, digits with an optional
# point and fraction (or a point and digits), optional exponent; nothing else, so no white
# space, thousands separators, suffixes, hex or NaN/infinity words.
FLOAT_GRAMMAR = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

_INF = float("inf")


def finite_or_null(col: Column) -> Column:
    """``col`` when it is a finite number, else null (NaN and infinities become null)."""
    return F.when((col > -_INF) & (col < _INF), col)


def is_usable_price(col: Column) -> Column:
    """True for a positive finite price; null, NaN, zero and negatives are not usable.

    Spark orders NaN above every number, so ``col < inf`` is what rules NaN out.
    """
    return F.coalesce((col > 0) & (col < _INF), F.lit(False))


def parse_decimal_text(text: Column) -> Column:
    """Parse text that follows :data:`FLOAT_GRAMMAR` as a double, else null."""
    return F.when(text.rlike(FLOAT_GRAMMAR), text.try_cast("double"))
