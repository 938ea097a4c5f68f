"""Top-N lists with a stated error bound, for very large inputs.

The answer is computed from exact period totals: one scan of the cleaned rows
with the period filter pushed into it, a partial aggregate per task, one
shuffle of (id, partial count) pairs and a bounded top-k. Exact totals meet
every bound a caller may state (each count within 1% of the true total, every
id above 1.01 times the n-th total present, none below 0.99 times it absent),
so the stated error is zero. The per-task partial aggregate already keeps a
hot id (a third of all rows) from moving more than one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewkit.functions.params import positive_size
from reviewkit.operators.rankings import exact_kind_counts, ranking_order
from reviewkit.operators.positions import first_rows

# Relative error of the returned counts: exact totals.
STATED_RELATIVE_ERROR = 0.0


def approx_top(clean: DataFrame, id_column: str, kind: str | None, start, end, n: int = 10) -> DataFrame:
    """At most n ids with the largest period totals, numbered by count descending."""
    n = positive_size(n)
    totals = exact_kind_counts(clean, id_column, kind, start, end)
    top = first_rows(totals, ranking_order(id_column), n)
    return top.select("position", id_column, F.col("total").alias("review_count"))
