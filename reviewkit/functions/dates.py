"""Tolerant parsing of review dates, as Spark column expressions.

Raw exports carry dates as ``yyyy-MM-dd``, as month/day/year with two- or
four-digit years, padded with spaces, followed by a time, or as junk. All
functions here return NULL for anything they cannot read and never raise,
whatever the session's ANSI setting, because they only use ``try_`` forms
behind shape checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading date-shaped token: month/day/year with '/' or '-' separators, or 4-2-2 ISO digits.
DATE_TOKEN_PATTERN = r"^(\d{1,2}[/-]\d{1,2}[/-]\d{2,4}|\d{4}-\d{2}-\d{2})"
ISO_START_PATTERN = r"^\d{4}-\d{2}-\d{2}"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
US_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})\z"

# Two-digit years below the pivot are 20yy, the others 19yy.
DEFAULT_CENTURY_PIVOT = 50


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso_text_to_date(text: Column) -> Column:
    """Date of a ``yyyy-MM-dd`` text naming a real day, else NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_iso_date(c: Column | str) -> Column:
    """Strict ISO day: the whole text is exactly ``yyyy-MM-dd`` and a real day, else NULL.

    Nothing is trimmed, so a padded value or one with a time is NULL.
    """
    return _iso_text_to_date(_col(c))


def extract_date_prefix(c: Column | str) -> Column:
    """The leading date-shaped token after trimming spaces (U+0020 only).

    Returns '' when the trimmed text does not start with a date shape and NULL
    for NULL input. Text after the token (a time, a zone) is ignored.
    """
    return F.regexp_extract(F.trim(_col(c)), DATE_TOKEN_PATTERN, 1)


def parse_us_date(token: Column | str, pivot: int = DEFAULT_CENTURY_PIVOT) -> Column:
    """Month/day/year token with a 2- or 4-digit year to a date, else NULL.

    A two-digit year ``yy`` is ``20yy`` below ``pivot`` and ``19yy`` from it on.
    Dashes as separators, 3-digit years and impossible days give NULL.
    """
    t = _col(token)
    month = F.regexp_extract(t, US_DATE_PATTERN, 1)
    day = F.regexp_extract(t, US_DATE_PATTERN, 2)
    year_text = F.regexp_extract(t, US_DATE_PATTERN, 3)
    short_year = F.length(year_text) == 2
    year_number = year_text.try_cast("int")
    year = F.when(
        short_year,
        F.when(year_number < pivot, year_number + 2000).otherwise(year_number + 1900),
    ).otherwise(year_number)
    iso_text = F.concat_ws(
        "-", F.lpad(year.cast("string"), 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0")
    )
    return F.when(t.rlike(US_DATE_PATTERN), F.try_to_date(iso_text, "yyyy-MM-dd"))


def _token_to_date(token: Column, pivot: int) -> Column:
    """Date of a token cut by ``extract_date_prefix``, without further regular expressions.

    Such a token is either 4-2-2 ISO digits (the only shape of length 10 with
    '-' as fifth character) or month, day and year runs of 1-2, 1-2 and 2-4
    digits; only the all-slash form with a 2- or 4-digit year is read as
    month/day/year.
    """
    iso = F.when(
        (F.length(token) == 10) & (F.substring(token, 5, 1) == "-"), F.try_to_date(token, "yyyy-MM-dd")
    )
    parts = F.split(token, "/")
    year_text = F.element_at(parts, -1)
    year_number = year_text.try_cast("int")
    year = (
        F.when(F.length(year_text) == 2, F.when(year_number < pivot, year_number + 2000).otherwise(year_number + 1900))
        .when(F.length(year_text) == 4, year_number)
    )
    iso_text = F.concat_ws(
        "-",
        F.lpad(year.cast("string"), 4, "0"),
        F.lpad(F.element_at(parts, 1), 2, "0"),
        F.lpad(F.element_at(parts, 2), 2, "0"),
    )
    us = F.when((F.size(parts) == 3) & year.isNotNull(), F.try_to_date(iso_text, "yyyy-MM-dd"))
    return F.coalesce(iso, us)


def parse_mixed_date(c: Column | str, pivot: int = DEFAULT_CENTURY_PIVOT) -> Column:
    """Flow B's tolerant date: the leading token read as ISO first, then month/day/year.

    A text that starts like an ISO day is cast, which is faster than reading it by a date
    format. For all others the token is cut by one regular expression; the rest is plain
    string functions. The token is put into an array of one, so that it is cut
    once, however often it is used, and generated code stays small enough for
    the JVM to compile.
    """
    text = F.trim(_col(c))
    others = F.transform(F.array(extract_date_prefix(c)), lambda token: _token_to_date(token, pivot)).getItem(0)
    return F.when(text.rlike(ISO_START_PATTERN), F.substring(text, 1, 10).try_cast("date")).otherwise(others)


def review_month(c: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text; NULL for a NULL date."""
    return F.date_format(_col(c), "yyyy-MM")
