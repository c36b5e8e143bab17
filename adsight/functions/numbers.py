"""Numeric coercion of text-typed attributes.

All helpers return NULL instead of raising, so they are safe under ANSI mode
(the Spark 4 default) without touching the session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string patterns.  \A and \z anchor at the true ends of the value; a
# plain $ would also accept a trailing newline.
DECIMAL_TEXT = r"\A[0-9.]+\z"
INTEGER_TEXT = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_decimal(c: Column | str) -> Column:
    """Digits and dots only, read as a double; anything else is NULL.

    '5.' gives 5.0, while '1.2.3', '.', ' 9.99', '$5' and '' give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def strict_int(c: Column | str) -> Column:
    """Digits only, read as a 32-bit integer; NULL when malformed or too large."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def repair_price_text(c: Column | str) -> Column:
    """Lossy repair of a price written as free text.

    Keeps the ASCII digits and dots, drops every dot after the first and reads
    the rest as a double.  NULL when nothing but '' or '.' remains.  Examples:
    '$1,299.99' -> 1299.99, '$10 - $20' -> 1020.0, '1.2.3' -> 1.23,
    'Rs. 500' -> 0.5, '-5' -> 5.0.
    """
    kept = F.regexp_replace(_col(c), r"[^0-9.]", "")
    first_dot = F.instr(kept, ".")
    single_dot = F.when(
        first_dot > 0,
        F.concat(F.substring_index(kept, ".", 1), F.lit("."),
                 F.replace(F.substr(kept, first_dot + 1), F.lit("."), F.lit(""))),
    ).otherwise(kept)
    return F.when(~single_dot.isin("", "."), single_dot.try_cast("double"))


def ratio(numerator: Column | str, denominator: Column | str, smoothing: float = 0.0,
          scale: float = 1.0) -> Column:
    """``scale * numerator / (denominator + smoothing)``; NULL on a zero denominator."""
    den = _col(denominator).cast("double")
    if smoothing:
        den = den + F.lit(smoothing)
    num = _col(numerator).cast("double")
    if scale != 1.0:
        num = F.lit(scale) * num
    return F.try_divide(num, den)


def click_through_rate(clicks: Column | str, views: Column | str, smoothing: float = 0.0,
                       percent: bool = False) -> Column:
    """Click-through rate as a fraction, a smoothed fraction or a percentage."""
    return ratio(clicks, views, smoothing, 100.0 if percent else 1.0)
