"""JSON validity and lenient scalar casts.

A quoted number reads as that number, a bare ``NaN`` stays NaN and any other
value of the wrong type becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE = " \t\r\n\f\u000b"


def is_blank(text: Column) -> Column:
    """True for an empty or whitespace-only line."""
    return F.trim(text, F.lit(_WHITE)) == F.lit("")


def _is_value(text: Column, allow_nan: bool) -> Column:
    """True when the text is one object or null, and nothing else.

    It is read as the first of two array elements, so text behind it makes the
    array invalid or longer; no field is built.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), "array<struct<_none:string>>",
                           {"allowNonNumericNumbers": str(allow_nan).lower(), "allowSingleQuotes": "false"})
    return F.coalesce(F.size(elements) == 2, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object (bare NaN allowed)."""
    # The parser takes infinities wherever it takes NaN; lines that may hold one are read strictly.
    strict = _is_value(F.replace(text, F.lit("NaN"), F.lit("0")), False)
    value = F.when(text.rlike("INF|Infinity"), strict).otherwise(_is_value(text, True))
    return F.trim(text, F.lit(_WHITE)).startswith("{") & value


def as_text(value: Column) -> Column:
    """A variant as text if it is a string."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def as_identifier(value: Column) -> Column:
    """A variant as text if it is a string or a decimal number."""
    return F.when(F.schema_of_variant(value).rlike("^(STRING|BIGINT|DECIMAL)"), F.variant_get(value, "$", "string"))


def _unquote(value: Column) -> Column:
    # A quoted number arrives with its quotes only when it came from a bare
    # token such as NaN; strings arrive unquoted.  Either way, drop them.
    return F.btrim(value, F.lit('"'))


def as_double(value: Column) -> Column:
    """A text cell as double: numbers and quoted numbers parse, NaN stays NaN."""
    plain = _unquote(value)
    # Casts alone would also take words such as "12d" or "Infinity".
    numeric = F.translate(plain, "0123456789+-.eE ", "").isin("", "NaN")
    return F.when(numeric, _try_cast(plain, "double"))


def as_long(value: Column) -> Column:
    """A text cell as bigint: integers and quoted integers parse, others are null."""
    return _try_cast(_unquote(value), "bigint")


def _try_cast(value: Column, type_name: str) -> Column:
    return value.try_cast(type_name)
