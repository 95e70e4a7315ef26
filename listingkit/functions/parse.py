"""Column expressions that turn scraped attribute text into typed values.

Every function here is a pure ``Column -> Column`` expression built from
Spark's own functions, so it stays inside whole-stage code generation and
behaves the same whether ANSI mode is on or off: bad text gives NULL, never
an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, point and exponent, surrounded by
# optional white space.
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_LENIENT_NUMBER = rf"^\s*({_NUMBER})\s*$"
_NOT_A_NUMBER = r"(?i)^\s*[+-]?nan\s*$"
# A plain decimal (no exponent) with optional sign and white space; the
# integer part and the sign are captured for truncation.
_INT_HEAD = r"^\s*([+-]?[0-9]*)"
_PLAIN_DECIMAL_CHECK = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: Column | str) -> Column:
    """Parse number text to a double.

    Surrounding white space is ignored; sign, decimal point and exponent are
    allowed; ``NaN`` keeps its meaning; anything else (``N/A``, ``''``,
    ``1,200``, ``120 sqm``, ``5d``, ``Infinity``) gives NULL.  One pattern
    check decides the common case; Spark's own string-to-double cast (which
    ignores surrounding white space) then converts the text.
    """
    c = _col(c)
    return F.when(c.rlike(_LENIENT_NUMBER), c.try_cast("double")).when(c.rlike(_NOT_A_NUMBER), F.lit(float("nan")))


def truncating_int(c: Column | str) -> Column:
    """Parse a plain decimal to an int, truncating toward zero.

    ``' 2.5'`` gives 2, ``'-2.9'`` gives -2 and ``'.5'`` gives 0.  Exponents,
    other text and values beyond 32 bits give NULL.  The integer part is
    taken from the text itself, so no precision is lost on long numbers.
    """
    c = _col(c)
    head = F.regexp_extract(c, _INT_HEAD, 1)
    whole = F.when(head.isin("", "+", "-"), F.lit(0)).otherwise(head.try_cast("int"))
    return F.when(c.rlike(_PLAIN_DECIMAL_CHECK), whole)


# A Python-style list of quoted strings: ["a", 'b'] or [].  Possessive
# repetition never backtracks, so labels of any length need no stack.
_QUOTED = r"(?:\"[^\"\\]*+(?:\\.[^\"\\]*+)*+\"|'[^'\\]*+(?:\\.[^'\\]*+)*+')"
_STRING_LIST = rf"(?s)^\s*\[\s*(?:{_QUOTED}(?:\s*,\s*{_QUOTED})*+)?\s*\]\s*$"
# A two-digit escape such as \xe9, after any number of escaped backslashes.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x([0-9A-Fa-f]{2})"
# A list of numbers, each optionally quoted: [14.6,121.0] or ["14.6", "121"].
_QNUM = rf"(?:{_NUMBER}|\"\s*{_NUMBER}\s*\"|'\s*{_NUMBER}\s*')"
_NUMBER_LIST = rf"^\s*\[\s*(?:{_QNUM}(?:\s*,\s*{_QNUM})*+)?\s*\]\s*$"


def parse_string_list(c: Column | str) -> Column:
    """Parse list text such as ``["house","detached"]`` into ``array<string>``.

    Either quote style is accepted.  Text that is not a plain list of quoted
    strings (tuples, ``None``, trailing commas, code, ``[N/A]``) gives NULL;
    nothing is ever evaluated.  Labels may hold tabs, line breaks and escapes
    such as ``\\xe9``.
    """
    c = _col(c)
    options = ("allowSingleQuotes", "allowBackslashEscapingAnyCharacter", "allowUnquotedControlChars")
    text = F.regexp_replace(c, _HEX_ESCAPE, r"$1\\u00$2")
    return F.when(c.rlike(_STRING_LIST), F.from_json(text, "array<string>", dict.fromkeys(options, "true")))


def parse_number_list(c: Column | str) -> Column:
    """Parse coordinate text such as ``[14.6,121.0]`` into ``array<double>``.

    Numbers may be quoted.  Malformed text (``[N/A, N/A]``, ``[None]``,
    tuples) gives NULL.
    """
    c = _col(c)
    inner = F.regexp_extract(c, r"(?s)^\s*\[(.*)\]\s*$", 1)
    parts = F.split(F.regexp_replace(inner, r"[\"'\s]", ""), ",")
    values = F.when(inner.rlike(r"^\s*$"), F.array().cast("array<double>")).otherwise(
        F.transform(parts, lambda x: x.try_cast("double"))
    )
    return F.when(c.rlike(_NUMBER_LIST), values)


def split_geo_point(c: Column | str) -> tuple[Column, Column]:
    """Latitude (element 0) and longitude (element 1) of an ``array<double>`` geo point.

    Missing elements give NULL; no range check and no reordering is done.
    Geo points stored as text go through :func:`split_geo_text` instead.
    """
    c = _col(c)
    return F.get(c, 0), F.get(c, 1)


def split_geo_text(c: Column | str) -> tuple[Column, Column]:
    """As :func:`split_geo_point`, for text such as ``'14.5,121'`` or ``'[14.5,121]'``."""
    parts = F.split(F.translate(_col(c), "[]", ""), ",")
    return (
        F.trim(F.get(parts, 0)).try_cast("double"),
        F.trim(F.get(parts, 1)).try_cast("double"),
    )


def counted_price(c: Column | str) -> Column:
    """The price when it counts in price statistics (not NULL, not NaN), else NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def positive_finite(c: Column | str) -> Column:
    """The value when it is finite and above 0, else NULL."""
    c = _col(c)
    return F.when(
        (c > 0) & ~F.isnan(c) & (c != F.lit(float("inf"))), c
    )
