"""Parsing raw export lines: headers, field counts, numbers, strict failure."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tastemap.sources import export_lines as el

LINE_SCHEMA = "line_id long, file string, line_no long, line string"


def lines_df(spark, rows):
    return spark.createDataFrame(
        [(i, f, n, text) for i, (f, n, text) in enumerate(rows)], LINE_SCHEMA
    )


# The export lines below are made up for the test.
SAMPLE = [
    ("train_review_0.csv", 1, "user_id,business_id,stars"),
    ("train_review_0.csv", 2, "a,x,4.0"),
    ("train_review_0.csv", 3, "user_id,business_id,stars"),
    ("train_review_0.csv", 4, "a,y, 3.5\r"),
    ("train_review_0.csv", 5, "b,x,4.0,"),
    ("train_review_0.csv", 6, "b,y,"),
    ("train_review_0.csv", 7, "b,z,4 stars"),
    ("train_review_0.csv", 8, "b,w,4.0,useful"),
    ("train_review_0.csv", 9, ""),
    ("train_review_0.csv", 10, "c,x,1e999"),
    ("train_review_0.csv", 11, '"c,q",x,2'),
    ("train_review_0.csv", 12, "c,v,-1.5E0"),
    ("train_review_0.csv", 13, "\ufeffuser_id,business_id,stars"),
    ("test_review_0.csv", 1, "\ufeffuser_id,business_id,stars"),
    ("test_review_0.csv", 2, "user_id,business_id,stars"),
    ("test_review_0.csv", 3, "USER_ID,x,5"),
]


def test_header_lines_dropped_per_file(spark):
    kept = el.drop_header_lines(lines_df(spark, SAMPLE)).select("file", "line_no").collect()
    kept = {(r[0], r[1]) for r in kept}
    assert ("train_review_0.csv", 1) not in kept
    assert ("train_review_0.csv", 3) not in kept
    assert ("train_review_0.csv", 13) in kept  # a BOM makes it a different line
    assert ("test_review_0.csv", 1) not in kept
    assert ("test_review_0.csv", 2) in kept  # plain header in a file whose header has a BOM


def test_marked_lines_dropped(spark):
    kept = el.drop_marked_lines(lines_df(spark, SAMPLE)).select("file", "line_no").collect()
    kept = {(r[0], r[1]) for r in kept}
    assert ("test_review_0.csv", 3) in kept  # case-sensitive
    assert ("train_review_0.csv", 13) not in kept
    assert ("test_review_0.csv", 1) not in kept


def test_classification(spark):
    got = {(r["file"], r["line_no"]): r for r in el.classify_lines(lines_df(spark, SAMPLE)).collect()}
    good = {k: (r["user_id"], r["business_id"], r["rating"]) for k, r in got.items() if r["reason"] is None}
    assert good == {
        ("train_review_0.csv", 2): ("a", "x", 4.0),
        ("train_review_0.csv", 4): ("a", "y", 3.5),
        ("train_review_0.csv", 5): ("b", "x", 4.0),
        ("train_review_0.csv", 12): ("c", "v", -1.5),
        ("test_review_0.csv", 3): ("USER_ID", "x", 5.0),
    }
    reasons = {k: r["reason"] for k, r in got.items() if r["reason"] is not None}
    assert reasons[("train_review_0.csv", 6)] == el.REASON_FIELD_COUNT
    assert reasons[("train_review_0.csv", 7)] == el.REASON_NOT_A_NUMBER
    assert reasons[("train_review_0.csv", 8)] == el.REASON_FIELD_COUNT
    assert reasons[("train_review_0.csv", 9)] == el.REASON_FIELD_COUNT
    assert reasons[("train_review_0.csv", 10)] == el.REASON_NOT_FINITE
    assert reasons[("train_review_0.csv", 11)] == el.REASON_FIELD_COUNT
    assert reasons[("train_review_0.csv", 13)] == el.REASON_NOT_A_NUMBER
    assert reasons[("test_review_0.csv", 2)] == el.REASON_NOT_A_NUMBER


def test_counts_add_up(spark):
    lines = lines_df(spark, SAMPLE)
    counts = el.line_counts(el.classify_lines(lines), lines).collect()[0]
    assert counts["n_good"] + counts["n_quarantined"] + counts["n_header"] == len(SAMPLE)
    assert counts["n_header"] == 3


def test_strict_read_fails_naming_the_line(spark):
    with pytest.raises(PySparkException) as info:
        el.read_ratings_strict(lines_df(spark, SAMPLE)).collect()
    assert "train_review_0.csv:" in str(info.value) or "test_review_0.csv:" in str(info.value)


def test_strict_read_fails_even_when_only_counted(spark):
    bad = [("f.csv", 1, "user_id,business_id,stars"), ("f.csv", 2, "a,x")]
    with pytest.raises(PySparkException):
        el.read_ratings_strict(lines_df(spark, bad)).count()


def test_strict_read_of_clean_lines(spark):
    clean = [
        ("f.csv", 1, "user_id,business_id,stars"),
        ("f.csv", 2, "a,x,4.0"),
        ("f.csv", 3, "user_id,business_id,stars"),
        ("f.csv", 4, "a,x,4.0"),
        ("f.csv", 5, "b,y,2"),
    ]
    rows = el.read_ratings_strict(lines_df(spark, clean)).orderBy(F.col("user_id")).collect()
    assert [(r[1], r[2], r[3]) for r in rows] == [("a", "x", 4.0), ("a", "x", 4.0), ("b", "y", 2.0)]


def test_reading_csv_export_files(spark, scratch):
    # Made-up export files: a BOM header, a carriage return, a repeated header.
    files = {
        "train_review_0.csv": "\ufeffuser_id,business_id,stars\na,x,4.0\r\nuser_id,business_id,stars\nb,x,2\n",
        "test_review_0.csv": "user_id,business_id,stars\na,y,5.0\n\nc,x,four\n",
    }
    folder = os.path.join(scratch, "export")
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    lines = el.read_export_files(spark, folder)
    got = sorted((r["file"], r["line_no"], r["line"]) for r in lines.collect())
    # The reader drops a byte-order mark at the very start of a file.
    expected = sorted(
        (name, i + 1, text.removeprefix("\ufeff") if i == 0 else text)
        for name, body in files.items()
        for i, text in enumerate(body.split("\n")[:-1])
    )
    assert got == expected
    assert sorted(r["line_id"] for r in lines.collect()) == list(range(len(expected)))
    good = {(r["user_id"], r["business_id"], r["rating"]) for r in el.good_lines(el.classify_lines(lines)).collect()}
    assert good == {("a", "x", 4.0), ("b", "x", 2.0), ("a", "y", 5.0)}
