"""Reading fields out of JSON text with strict validity and type checks.

Text is parsed once into a VARIANT with ``try_parse_json``, which rejects malformed text,
NaN tokens and repeated keys. The parser tolerates trailing text after a complete value, so
the text is parsed as an array element with a known element after it.

Extraction is staged over DataFrames: the VARIANT is one column, each wanted member one
column, and its kind and text two more. Every expensive expression is then evaluated once
per row and the generated code stays small enough to compile.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.functions.numbers import finite_or_null, parse_decimal_text

END = "~end"
_NUMBER_KIND = r"\A(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))\z"


def starts_object(text: Column) -> Column:
    return text.rlike(r"\A\s*\{")


def starts_array(text: Column) -> Column:
    return text.rlike(r"\A\s*\[")


def closed(text: Column) -> Column:
    """``text`` as the first of two array elements, so that a parser has to read it to its end."""
    return F.concat(F.lit("["), text, F.lit(f',"{END}"]'))


def parse_json(text: Column) -> Column:
    """VARIANT of ``text`` when it is one complete JSON value and nothing else, else null."""
    pair = F.try_parse_json(closed(text))
    alone = (F.try_variant_get(pair, "$[1]", "string") == END) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def member(value: Column, path: str) -> Column:
    """The member at ``path`` as a VARIANT; null when absent."""
    return F.try_variant_get(value, path, "variant")


def with_members(df: DataFrame, members: Mapping[str, Column]) -> DataFrame:
    """Add ``<name>_kind`` (schema_of_variant) and ``<name>_text`` for each member expression."""
    staged = df.select("*", *[expr.alias(f"{name}_member") for name, expr in members.items()])
    described = []
    for name in members:
        m = F.col(f"{name}_member")
        described += [F.schema_of_variant(m).alias(f"{name}_kind"),
                      F.try_variant_get(m, "$", "string").alias(f"{name}_text")]
    return staged.select(*df.columns, *described)


def is_number_kind(kind: Column) -> Column:
    return F.coalesce(kind.rlike(_NUMBER_KIND), F.lit(False))


def is_object_kind(kind: Column) -> Column:
    return F.coalesce(kind.startswith("OBJECT"), F.lit(False))


def number_of(name: str, strings: bool = True) -> Column:
    """Member ``name`` (staged by :func:`with_members`) read as a finite double.

    JSON numbers are converted from their exact decimal text, so the result is correctly
    rounded. With ``strings``, a JSON string following the decimal float grammar is parsed
    too. Every other value, and a non-finite result, gives null.
    """
    kind, text = F.col(f"{name}_kind"), F.col(f"{name}_text")
    number = F.when(is_number_kind(kind), text.try_cast("double"))
    if strings:
        number = number.when(kind == "STRING", parse_decimal_text(text))
    return finite_or_null(number)


def text_of(name: str) -> Column:
    """A JSON string's text; other JSON values as their JSON text; null when missing or null."""
    return F.col(f"{name}_text")
