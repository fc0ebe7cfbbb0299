"""Column-expression helpers built only from Spark built-ins, so they stay inside codegen."""

from spreadlens.functions.jsonfields import (
    is_number_kind, is_object_kind, member, number_of, parse_json, starts_array, starts_object,
    text_of, with_members,
)
from spreadlens.functions.numbers import (
    FLOAT_GRAMMAR, finite_or_null, is_usable_price, parse_decimal_text,
)
from spreadlens.functions.timegrid import floor_time, utc_date

__all__ = [
    "FLOAT_GRAMMAR", "finite_or_null", "floor_time", "is_number_kind", "is_object_kind",
    "is_usable_price", "member", "number_of", "parse_decimal_text", "parse_json", "starts_array",
    "starts_object", "text_of", "utc_date", "with_members",
]
