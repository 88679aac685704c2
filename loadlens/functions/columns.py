"""Scalar column helpers: null rules, exact rounding, status labels, calendar names.

All of them build native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal used to round doubles "on the exact value": a double converts through
# its shortest decimal text, so 1.005 stays 1.005 instead of 1.00499999...
EXACT = DecimalType(38, 12)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_as_null(c) -> Column:
    """Provider fields where 0 means "not measured"."""
    c = col(c)
    return F.when(c != 0, c)


def exact(c) -> Column:
    """A double as an exact decimal, for sums and means that get rounded."""
    return col(c).cast(EXACT)


def round_exact(c, scale: int) -> Column:
    """Round half away from zero on the exact decimal value, returned as a double."""
    return F.round(col(c).cast(EXACT), scale).cast("double")


def ratio_half_up(num, den, scale: int) -> Column:
    """Round ``num / den`` (non-negative integers, den > 0) half up to ``scale`` decimals, exactly.

    ``floor((2 * num * 10^s + den) / (2 * den))`` is an integer computation; the
    double division is exact enough because the distance to the next integer is
    at least ``1 / (2 * den)``, far above double resolution for any day or
    second count.
    """
    num, den = col(num).cast("long"), col(den).cast("long")
    p = 10 ** scale
    q = F.floor((num * (2 * p) + den) / (den * 2))
    return F.when(den > 0, q / F.lit(p)).cast("double")


def target_status(value, lo, hi) -> Column:
    """'below_target' under ``lo``, 'above_target' over ``hi``, else 'within_target'.

    A NULL bound never triggers, and a NULL value is 'within_target' as a SQL
    CASE would make it.
    """
    value, lo, hi = col(value), col(lo), col(hi)
    return (
        F.when(value < lo, F.lit("below_target"))
        .when(value > hi, F.lit("above_target"))
        .otherwise(F.lit("within_target"))
    )


def weekday_name(ts) -> Column:
    """English weekday name right-padded to nine characters ('Monday   ')."""
    return F.rpad(F.date_format(col(ts), "EEEE"), 9, " ")


def weekday_index(d) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(col(d))


def is_number_text(c) -> Column:
    """Text that is a plain decimal number: optional sign, digits of any script, optional exponent."""
    return col(c).rlike(r"^[+-]?(\p{Nd}+(\.\p{Nd}*)?|\.\p{Nd}+)([eE][+-]?\p{Nd}+)?$")


def _decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII value, from the Unicode database."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS = _decimal_digit_table()


def ascii_digits(c) -> Column:
    """Map decimal digits of any script (full-width, Arabic-Indic, ...) to ASCII.

    Spark's number casts accept only ASCII digits, so typed-in text is
    normalised first with one ``translate`` over the whole Unicode digit table.
    """
    return F.translate(col(c), _DIGITS[0], _DIGITS[1])
