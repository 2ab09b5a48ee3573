"""Number parsing that turns every failure into NULL, evaluated inside the JVM.

Spark's ``try_cast`` accepts texts such as ``'NaN'``, ``'Infinity'`` or ``'1d'`` and rejects
``'3.0'`` as an integer, so text is first matched against an explicit grammar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.binding import let

# A decimal number with optional sign, fraction and exponent ('3.0', '-.5', '1e3').
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer: optional sign and ASCII digits. \z is the very end; $ also matches before a last line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# White space removed around numbers: space, tab, CR, LF, vertical tab and form feed.
_EDGE_SPACE = " \t\r\n\x0b\x0c"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (plain ``trim`` keeps tabs and line breaks)."""
    return F.btrim(c, F.lit(_EDGE_SPACE))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def parse_double(c: Column, trim: bool = True) -> Column:
    """Text to DOUBLE when it is a finite decimal number, else NULL."""
    text = strip_space(c.cast("string")) if trim else c.cast("string")

    def finite(t: Column) -> Column:
        return let(F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")),
                   lambda v: F.when(F.abs(v) < F.lit(float("inf")), v))

    return let(text, finite)


def parse_long(c: Column, trim: bool = False) -> Column:
    """Text to BIGINT when it is an integer (sign and digits) that fits, else NULL."""
    text = strip_space(c.cast("string")) if trim else c.cast("string")
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def number_to_long(c: Column) -> Column:
    """A decimal number text to BIGINT, dropping any fraction; NULL when it is no number."""
    text = c.cast("string")
    whole = parse_long(text)
    as_decimal = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(38,6)"))
    return F.coalesce(whole, as_decimal.try_cast("bigint"))
