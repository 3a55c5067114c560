"""Text normalisation and number recognition as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around answers: space, tab, carriage return, line feed.
ASCII_SPACE = " \t\r\n"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# optional sign, digits, optional fraction
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# the same with an optional exponent
DECIMAL_WITH_EXPONENT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def trim_ascii(col: Column) -> Column:
    """Remove leading and trailing ASCII white space only (not NBSP or other Unicode spaces)."""
    return F.btrim(col, F.lit(ASCII_SPACE))


def fold_ascii(col: Column) -> Column:
    """Lower-case ASCII letters only.

    ``lower`` would also fold look-alikes such as the Kelvin sign into ASCII
    letters, which must stay unknown.
    """
    return F.translate(col, _UPPER, _LOWER)


def match_key(col: Column) -> Column:
    """The key under which an answer is compared with dictionary levels."""
    return fold_ascii(trim_ascii(col))


def match_key_py(text: str) -> str:
    """Python twin of :func:`match_key`, for building lookup maps from the dictionary."""
    return text.strip(ASCII_SPACE).translate(str.maketrans(_UPPER, _LOWER))


def parse_decimal(text: Column, pattern: str = PLAIN_DECIMAL) -> Column:
    """A double when the trimmed text is a plain decimal number, else null."""
    t = F.trim(text)
    return F.when(t.rlike(pattern), t.try_cast("double"))


def finite_or_null(x: Column) -> Column:
    """Null for NaN and infinities."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
