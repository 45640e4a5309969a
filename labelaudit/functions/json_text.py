"""Strict reading of JSON text.

Spark's JSON functions read the first value of a text and ignore what follows,
so ``{"a": 1} and more`` passes as an object.  Here a text counts as JSON only
if all of it is one value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of the value"


def json_value(text: Column) -> Column:
    """The text itself if it is exactly one JSON value, else null."""
    closed = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "array<string>", _STRICT)
    return F.when((F.size(closed) == 2) & (F.get(closed, F.lit(1)) == _END), text)


def starts(value: Column, mark: str) -> Column:
    """Whether a JSON value is an object (``{``) or an array (``[``); false for null."""
    return F.coalesce(F.ltrim(F.translate(value, "\t\r\n", "   ")).startswith(mark), F.lit(False))


def json_fields(value: Column) -> Column:
    """The fields of a JSON object as text, null for any other value."""
    return F.when(starts(value, "{"), F.from_json(value, "map<string,string>", _STRICT))


def json_elements(value: Column) -> Column:
    """The elements of a JSON array as JSON text, null for any other value."""
    return F.when(starts(value, "["), F.from_json(value, "array<string>", _STRICT))
