"""Lenient integer conversion of text fields, as a Spark column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, then an optional fraction, with white space around.
INTEGER_TEXT_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*$"


def lenient_int(c: Column | str) -> Column:
    """Integer part (toward zero) of a decimal text, NULL for junk or 32-bit overflow.

    '5', ' 5 ', '5.0' and '5.' give 5, '4.5' gives 4; 'five', '1e1', '4,5',
    '.5' and '' give NULL. Never raises, also under ANSI mode.
    """
    col = F.col(c) if isinstance(c, str) else c
    # Without a match the integer part is '', which casts to NULL.
    return F.regexp_extract(col, INTEGER_TEXT_PATTERN, 1).try_cast("int")
