"""The two cleaning flows over raw review rows, and their building blocks.

Flow A keeps complete, *verified* reviews and reads dates strictly as
``yyyy-MM-dd`` (an unreadable date stays as NULL). It feeds the verified
summaries. Flow B keeps complete reviews, verified or not, whose date parses
in any supported shape. It feeds the serving tables and rankings.

All steps are narrow transformations (filters and projections): no shuffle,
and Catalyst merges them into one scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewkit.functions.dates import parse_iso_date, parse_mixed_date
from reviewkit.functions.numbers import lenient_int
from reviewkit.schema import (
    INTEGER_COLUMNS,
    REQUIRED_FLOW_A,
    REQUIRED_FLOW_B,
    REVIEW_COLUMNS,
    REVIEW_RECORD_COLUMNS,
)


def required_columns(flow: str) -> list[str]:
    if flow == "a":
        return list(REQUIRED_FLOW_A)
    if flow == "b":
        return list(REQUIRED_FLOW_B)
    raise ValueError(f"flow must be 'a' or 'b', got {flow!r}")


def is_complete(flow: str = "b") -> Column:
    """True when none of the flow's required raw fields is NULL (empty text counts as present)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required_columns(flow)])


def drop_incomplete(raw: DataFrame, flow: str = "b") -> DataFrame:
    """Raw rows with every required field present; all columns unchanged."""
    return raw.where(is_complete(flow))


def is_verified() -> Column:
    return F.coalesce(lenient_int("verified_purchase") == 1, F.lit(False))


def filter_verified(raw: DataFrame) -> DataFrame:
    """Raw rows whose verified flag reads as the integer 1 ('1', ' 1', '1.0')."""
    return raw.where(is_verified())


def filter_valid_date(raw: DataFrame) -> DataFrame:
    """Raw rows whose date parses under flow B's rules; review_date becomes that date."""
    parsed = parse_mixed_date("review_date")
    return raw.where(parsed.isNotNull()).withColumn("review_date", parsed)


def cast_integer_fields(df: DataFrame) -> DataFrame:
    """Rating, vote counts and verified flag as lenient integers (junk becomes NULL)."""
    return df.withColumns({c: lenient_int(c) for c in INTEGER_COLUMNS})


def clean_verified_rows(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Flow A: complete, verified rows with integer fields and a strict ISO date (or NULL).

    ``extra`` names further columns to carry through unchanged.
    """
    kept = raw.where(is_complete("a") & is_verified())
    return cast_integer_fields(kept).withColumn("review_date", parse_iso_date("review_date")).select(
        *REVIEW_COLUMNS, *extra
    )


def clean_all_rows(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Flow B: complete rows with a readable date, verified or not, with typed fields.

    ``extra`` names further columns to carry through unchanged (a batch id, say).
    """
    parsed = parse_mixed_date("review_date")
    kept = raw.where(is_complete("b") & parsed.isNotNull())
    return cast_integer_fields(kept.withColumn("review_date", parsed)).select(*REVIEW_COLUMNS, *extra)


def rejection_reason() -> Column:
    """Why flow B drops a raw row: 'missing_field', 'bad_date', or NULL when it is kept."""
    return (
        F.when(~is_complete("b"), F.lit("missing_field"))
        .when(parse_mixed_date("review_date").isNull(), F.lit("bad_date"))
    )


def quarantine_rejected(raw: DataFrame) -> DataFrame:
    """The raw rows flow B drops, unchanged, each with its reason."""
    return (
        raw.select(*REVIEW_COLUMNS)
        .withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
    )


def filter_low_ratings(clean: DataFrame) -> DataFrame:
    """Cleaned rows rated 1 or 2 stars."""
    return clean.where(F.col("star_rating").isin(1, 2))


def filter_high_ratings(clean: DataFrame) -> DataFrame:
    """Cleaned rows rated 4 or 5 stars."""
    return clean.where(F.col("star_rating").isin(4, 5))


def project_review(clean: DataFrame) -> DataFrame:
    """Review records of six fields; rows without an integer rating are left out."""
    return clean.where(F.col("star_rating").isNotNull()).select(*REVIEW_RECORD_COLUMNS)


def row_counts(raw: DataFrame) -> DataFrame:
    """One row: raw rows, rows kept by flow A and rows kept by flow B, in a single scan."""
    kept_a = is_complete("a") & is_verified()
    kept_b = is_complete("b") & parse_mixed_date("review_date").isNotNull()
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(kept_a).alias("flow_a_rows"),
        F.count_if(kept_b).alias("flow_b_rows"),
    )
