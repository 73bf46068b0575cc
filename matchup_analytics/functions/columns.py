"""Column expressions shared by the operators.

All of them stay inside Spark's JVM expressions (no Python UDFs) and are safe
under ANSI mode: bad text becomes null instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole decimal integer with an optional sign, surrounded by optional spaces.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# A plain decimal number such as 3, -2.5, +.5 or 1e3.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c) -> Column:
    """Text to INT when it is a whole number, else null."""
    c = col_(c)
    return F.when(c.rlike(INT_PATTERN), F.trim(c).try_cast("int"))


def parse_number(c) -> Column:
    """Text to DOUBLE when it is a plain decimal number, else null."""
    c = col_(c)
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def nan_to_null(c) -> Column:
    c = col_(c)
    return F.when(~F.isnan(c), c)


def nz(c) -> Column:
    """A zero denominator counts as 1; null stays null."""
    c = col_(c)
    return F.when(c == 0, F.lit(1)).otherwise(c)


def ratio_nz(num, den) -> Column:
    """num / den with a zero denominator replaced by 1, so the result is num."""
    return col_(num).cast("double") / nz(den).cast("double")


def ratio_or_zero(num, den) -> Column:
    """num / den, or 0 when the denominator is zero or missing."""
    num, den = col_(num), col_(den)
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def round_half_even_exact(c, digits: int) -> Column:
    """Round the exact binary value of a double to ``digits`` places.

    ``format_number`` formats the exact value of the double (so 1818/3600
    gives 0.51 and 1782/3600 gives 0.49), which is how decimal notation of a
    binary double rounds; the thousands separators it inserts are removed.
    """
    c = col_(c)
    return F.regexp_replace(F.format_number(c, digits), ",", "").try_cast("double")
