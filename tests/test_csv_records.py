"""The CSV record reader against Python's csv module, on made-up files with defects."""

from __future__ import annotations

import csv
import io
import os

import pyarrow.parquet as pq
import pytest

from reviewkit.operators.cleaning import clean_all_rows
from reviewkit.schema import REVIEW_COLUMNS
from reviewkit.sources.csv_records import read_csv_folder, read_csv_lines_table

# Made-up files: reordered header with extra columns and a byte-order mark,
# quoted commas, doubled quotes, line breaks inside quotes, blank lines,
# records with too few or too many fields, and a quoted empty field.
FILE_A = (
    "﻿marketplace,review_id,product_id,customer_id,star_rating,helpful_votes,total_votes,"
    "verified_purchase,review_headline,review_body,review_date,product_category\n"
    'US,R1,0001,7,5,0,1,1,Nice,"a, b",2024-01-01,Toys\n'
    'US,R2,0002,8,4,0,0,1,"Quote ""here""","line one\nline two\n\nline four",2024-01-02,Toys\n'
    "\n"
    "US,R3,0003,9\n"
    'US,R4,0004,9,3,0,0,0,"  padded  ",,2024-01-03,Toys,extra\n'
    'US,R5,0005,10,2,0,0,0,"",body,1/2/24,Toys\n'
)
FILE_B = (
    "review_date,review_body,review_headline,verified_purchase,total_votes,helpful_votes,star_rating,"
    "customer_id,product_id,review_id\n"
    '2023-05-05,"multi\nline ""quoted""\nbody",H,1,2,3,4,52,BX00000001,R6\n'
    "2023-05-06,plain,H2,0,0,0,5,7,BX00000002,R7\n"
)


def python_csv(files: dict[str, str]):
    out, bad = [], 0
    for name, text in files.items():
        reader = csv.reader(io.StringIO(text.lstrip("﻿")))
        header = next(reader)
        for rec in reader:
            if not rec:
                continue
            if len(rec) != len(header):
                bad += 1
                continue
            fields = dict(zip(header, rec))
            out.append(tuple(fields.get(c) if fields.get(c) not in ("",) else None for c in REVIEW_COLUMNS))
    return sorted(out, key=repr), bad


@pytest.fixture()
def folder(scratch):
    path = os.path.join(scratch, "csv")
    os.makedirs(path)
    for name, text in (("a.csv", FILE_A), ("b.csv", FILE_B)):
        with open(os.path.join(path, name), "w", encoding="utf-8") as handle:
            handle.write(text)
    return path


def test_folder_read_matches_python_csv(spark, folder):
    read = read_csv_folder(spark, folder)
    got = sorted((tuple(r[c] for c in REVIEW_COLUMNS) for r in read.records.collect()), key=repr)
    expected, bad = python_csv({"a": FILE_A, "b": FILE_B})
    # A quoted empty field stays an empty text; Python's reader cannot tell it from an empty one.
    got = [tuple(None if v == "" else v for v in row) for row in got]
    assert got == expected
    assert read.quarantine.count() == bad == 2
    r2 = [r for r in read.records.collect() if r["review_id"] == "R2"][0]
    assert r2["review_body"] == "line one\nline two\n\nline four" and r2["review_headline"] == 'Quote "here"'


def test_lines_table_matches_python_csv(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "review_csv_lines.parquet"))
    read = read_csv_lines_table(lines)
    table = pq.read_table(os.path.join(sf001, "review_csv_lines.parquet")).to_pandas()
    table = table.drop_duplicates(["file_id", "line_no"]).sort_values(["file_id", "line_no"])
    files = {fid: "\n".join(g.line) for fid, g in table.groupby("file_id")}
    expected, bad = python_csv(files)
    got = sorted((tuple(r[c] for c in REVIEW_COLUMNS) for r in read.records.collect()), key=repr)
    assert got == expected
    assert read.quarantine.count() == bad


def test_quarantine_names_file_and_line(spark, folder):
    read = read_csv_folder(spark, folder)
    bad = sorted((os.path.basename(r["file_path"]), r["line_no"], r["reason"]) for r in read.quarantine.collect())
    assert bad == [("a.csv", 8, "field_count"), ("a.csv", 9, "field_count")]


HEADER = ",".join(REVIEW_COLUMNS)


def write_file(folder: str, name: str, lines: list[str], end: str = "\n") -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
        handle.write(end.join(lines) + end)


def plain(number: int, headline: str = "fine") -> str:
    return f"R{number},P1,7,5,0,0,1,{headline},text,2024-01-01"


@pytest.mark.parametrize(
    ("headline", "lost", "later"),
    [
        ('5" pipe', 0, "fine"),  # a quote inside an unquoted field is text
        ('"never closed', 1, "fine"),
        ('"closed by the next quoted field', 1, '"a, b"'),
    ],
)
def test_stray_quote_costs_one_record_at_most(spark, scratch, headline, lost, later):
    # Made-up file: the first record holds the stray quote, the 50th a quoted field or none.
    lines = [HEADER, plain(0, headline)] + [plain(i, later if i == 50 else "fine") for i in range(1, 100)]
    write_file(scratch, "a.csv", lines)
    read = read_csv_folder(spark, scratch)
    rows = {r["review_id"]: r["review_headline"] for r in read.records.collect()}
    assert len(rows) == 100 - lost and rows["R50"] == later.strip('"')
    assert [(r["line_no"], r["reason"]) for r in read.quarantine.collect()] == [(2, "malformed_quotes")] * lost
    if not lost:
        assert rows["R0"] == '5" pipe'


def test_split_size_changes_nothing(spark, scratch):
    # Made-up file whose quoted fields run over many splits.
    body = '"first ""part""\n\n' + "\n".join(f"line {i}, with a comma" for i in range(60)) + '"'
    write_file(scratch, "a.csv", [HEADER] + [plain(i, body if i % 7 == 0 else "fine") for i in range(40)])
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    results = []
    try:
        for size in (default, "300", "1711"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            read = read_csv_folder(spark, scratch)
            results.append(sorted(read.records.collect()))
            assert read.quarantine.count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    assert len(results[0]) == 40 and results[0] == results[1] == results[2]


def test_line_ends_with_carriage_returns(spark, scratch):
    write_file(scratch, "a.csv", [HEADER, plain(1, '"two\r\nlines"'), "", plain(2)], end="\r\n")
    read = read_csv_folder(spark, scratch)
    assert {r["review_id"]: (r["review_headline"], r["review_date"]) for r in read.records.collect()} == {
        "R1": ("two\r\nlines", "2024-01-01"),
        "R2": ("fine", "2024-01-01"),
    }
    assert read.quarantine.count() == 0


def test_short_records_do_not_break_later_filters(spark, scratch):
    write_file(scratch, "a.csv", [HEADER, plain(1), "R2,P1", plain(3)])
    read = read_csv_folder(spark, scratch)
    assert sorted(r["review_id"] for r in clean_all_rows(read.records).collect()) == ["R1", "R3"]
