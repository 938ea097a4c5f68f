"""The cleaned-CSV folder round trip and Spark's type-inferring reader."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reviewkit.operators import cleaning
from reviewkit.schema import CLEAN_REVIEW_SCHEMA
from reviewkit.sources.cleaned_csv import read_cleaned_csv, write_cleaned_csv
from reviewkit.sources.raw_csv import read_csv_inferred
from reviewkit.sources.tables import read_raw_reviews


def comparable(df):
    """Text compared without outer spaces, with empty text as NULL (what CSV may lose)."""
    return df.select(
        [
            F.when(F.trim(F.col(f.name)) == "", None).otherwise(F.trim(F.col(f.name))).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in CLEAN_REVIEW_SCHEMA.fields
        ]
    )


def test_round_trip_keeps_every_row(spark, odd_dir, scratch):
    rows = cleaning.clean_verified_rows(read_raw_reviews(spark, odd_dir))
    folder = os.path.join(scratch, "cleaned")
    write_cleaned_csv(rows, folder)
    write_cleaned_csv(rows, folder)
    back = read_cleaned_csv(spark, folder)
    assert back.schema == CLEAN_REVIEW_SCHEMA
    a, b = comparable(rows), comparable(back)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_inferred_types(spark, scratch):
    folder = os.path.join(scratch, "inferred")
    os.makedirs(folder)
    # Made-up rows: an id of digits loses its leading zeros once inferred as a number.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as handle:
        handle.write('review_id,product_id,star_rating,review_body\nR1,0012,5,"multi\nline"\nR2,0013,4,plain\n')
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as handle:
        handle.write("star_rating,review_id,review_body,product_id\n3,R3,other order,0014\n")
    df = read_csv_inferred(spark, folder).records
    types = dict(df.dtypes)
    assert types["star_rating"] == "int" and types["product_id"] == "int" and types["review_id"] == "string"
    assert sorted(r["review_body"] for r in df.collect()) == ["multi\nline", "other order", "plain"]
    assert sorted(r["product_id"] for r in df.collect()) == [12, 13, 14]


def test_control_characters_and_empty_text_survive(spark, scratch):
    texts = ["\u0001", "", None, "\u0001\u0001", "\x00", "a\u0001", "\"\"", "NULL"]
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in CLEAN_REVIEW_SCHEMA if f.name not in ("review_id", "review_body")]
    table = spark.createDataFrame([(str(i), text) for i, text in enumerate(texts)], "review_id string, review_body string")
    write_cleaned_csv(table.select("*", *columns).select(*CLEAN_REVIEW_SCHEMA.fieldNames()), f"{scratch}/cleaned")
    found = {row.review_id: row.review_body for row in read_cleaned_csv(spark, f"{scratch}/cleaned").collect()}
    assert found == {str(i): text for i, text in enumerate(texts)}
