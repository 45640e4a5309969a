"""Text helpers: white-space trimming, length checks, snippets and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() removes it: ASCII controls \t..\r and
# \x1c..\x1f, space, NEL, no-break space and the Unicode space separators.
WHITESPACE_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}"
                    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}"
                    r"\x{3000}]")
_EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_ws(c: Column) -> Column:
    """Remove white space of any kind at both ends (Spark's trim only
    removes spaces)."""
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def is_blank(c: Column) -> Column:
    """Null, or nothing but white space."""
    return c.isNull() | (F.length(strip_ws(c)) == 0)


def non_empty(c: Column) -> Column:
    """Non-null and not the empty string (white space counts as content)."""
    return c.isNotNull() & (c != "")


def enough_text(c: Column, n: int = 10) -> Column:
    """At least ``n`` code points after trimming white space; null fails."""
    return F.coalesce(F.char_length(strip_ws(c)) >= n, F.lit(False))


def decimal(c: Column) -> Column:
    """The number that a text states in decimal digits (white space around it
    is ignored); null for anything else, such as ``nan`` or ``0.5d``."""
    plain = strip_ws(c)
    return F.when(plain.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), plain.try_cast("double"))


def snippet(c: Column, n: int = 200) -> Column:
    """The text cut to ``n`` code points plus '...' when it is longer."""
    return F.when(F.char_length(c) > n,
                  F.concat(F.substring(c, 1, n), F.lit("..."))).otherwise(c)


def evaluation_key(response_id: Column, model: str) -> Column:
    """Lower-case hex SHA-256 of ``<id>_<model>``."""
    return F.sha2(F.concat(response_id, F.lit("_"), F.lit(model)), 256)


def squeezed(c: Column) -> Column:
    """A text in lower case with one space for any white space, to compare comments by."""
    return F.regexp_replace(F.regexp_replace(F.lower(c), f"{WHITESPACE_CLASS}+", " "), "^ | $", "")
