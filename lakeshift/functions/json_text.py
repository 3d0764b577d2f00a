"""Strict JSON parsing of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "\\u0001end"


def one_json_value(text: Column) -> Column:
    """The VARIANT value of a text that is exactly one JSON value, else NULL.

    Spark's parser stops after the first value. With the text as the first element of an array that
    ends in a marker, anything that follows the value moves the marker or breaks the array.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    marked = F.try_variant_get(wrapped, "$[1]", "string") == "\u0001end"
    return F.when(marked, F.try_variant_get(wrapped, "$[0]", "variant"))
