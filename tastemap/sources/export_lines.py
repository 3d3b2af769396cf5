"""Raw CSV export lines: header removal, parsing, strict and quarantine reads.

The input is a table of text lines ``line_id, file, line_no, line`` (one row
per line of each export file). A data line is ``user,business,stars``:
comma-separated, unquoted (a quote is a plain character), with no header
binding; fields are taken by position.

Parsing rules:

* per file, every line equal byte for byte to the file's first line (its
  header) is dropped, wherever it stands;
* a line is split on commas and trailing empty fields are ignored, so
  ``a,b,4.0,`` has three fields and ``a,b,`` has two;
* exactly three fields must remain;
* the third field, with leading and trailing characters up to U+0020
  removed, must be a finite decimal number with optional sign, fraction and
  exponent.

All of it is built-in column expressions; the header of each file is found
with a join on ``file`` against the lines numbered 1, one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.session import stage_table

# A finite decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Characters removed around the rating field: U+0000 through U+0020.
EDGE_CONTROL_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Reasons a data line is quarantined.
REASON_FIELD_COUNT = "field_count"
REASON_NOT_A_NUMBER = "rating_not_a_number"
REASON_NOT_FINITE = "rating_not_finite"

HEADER_MARKER = "user_id"


def file_headers(lines: DataFrame) -> DataFrame:
    """``file, header``: the text of line 1 of every file."""
    return lines.filter(F.col("line_no") == 1).select("file", F.col("line").alias("header"))


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Lines that differ from their file's first line (so line 1 itself goes too).

    The headers are written first: with their size known, they go to the
    lines where they are few, and no file's lines have to meet in one task.
    """
    headers = stage_table(file_headers(lines), "file-headers")
    joined = lines.join(headers, "file", "left")
    keep = F.col("header").isNull() | (F.col("line") != F.col("header"))
    return joined.filter(keep).select(*lines.columns)


def drop_marked_lines(lines: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Lines that do not contain ``marker`` anywhere (byte for byte, case-sensitive)."""
    return lines.filter(~F.col("line").contains(F.lit(marker)))


def _fields(line: Column) -> Column:
    """Comma fields with trailing empty fields removed."""
    return F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with ``user_id, business_id, rating, reason``.

    ``reason`` is null for a good line and names the fault otherwise; the
    parsed fields are null for a bad line.
    """
    return parse_body_lines(drop_header_lines(lines))


def parse_body_lines(body: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse lines already known not to be headers (see :func:`classify_lines`).

    ``keep`` names further columns of ``body`` to carry along.
    """
    fields = _fields(F.col("line"))
    n_fields = F.size(fields)
    third = F.regexp_replace(F.element_at(fields, 3), EDGE_CONTROL_PATTERN, "")
    is_number = third.rlike(DECIMAL_PATTERN)
    value = F.when(is_number, third.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    reason = (
        F.when(n_fields != 3, F.lit(REASON_FIELD_COUNT))
        .when(~is_number, F.lit(REASON_NOT_A_NUMBER))
        .when(~finite, F.lit(REASON_NOT_FINITE))
    )
    good = reason.isNull()
    return body.select(
        "line_id",
        "file",
        "line_no",
        "line",
        F.when(good, F.element_at(fields, 1)).alias("user_id"),
        F.when(good, F.element_at(fields, 2)).alias("business_id"),
        F.when(good, value).alias("rating"),
        reason.alias("reason"),
        *(keep or []),
    )


def good_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(
        "line_id", "file", "line_no", "user_id", "business_id", "rating"
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        "line_id", "file", "line_no", F.col("line").alias("text"), "reason"
    )


def read_ratings_strict(lines: DataFrame) -> DataFrame:
    """``file, user_id, business_id, rating``; any malformed data line fails the job.

    All lines are checked and written before any row is returned. The check
    is a filter that raises on a bad row, naming the file and line number. It refers to the file's
    header, so the optimizer cannot move it below the header join (where it
    would see the header lines themselves).
    """
    headers = stage_table(file_headers(lines), "file-headers")
    joined = lines.join(headers, "file", "left")
    is_header = F.coalesce(F.col("line") == F.col("header"), F.lit(False))
    body = joined.filter(~is_header).select(*lines.columns, "header")
    parsed = parse_body_lines(body, keep=["header"])
    message = F.concat(
        F.lit("malformed rating line "),
        F.col("file"),
        F.lit(":"),
        F.col("line_no").cast("string"),
        F.lit(" ("),
        F.col("reason"),
        F.lit(")"),
    )
    ok = is_header | F.col("reason").isNull()
    checked = parsed.filter(F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    return stage_table(checked.select("file", "user_id", "business_id", "rating"), "strict-ratings")


def is_train_file(file: Column) -> Column:
    return file.startswith("train_review")


def is_test_file(file: Column) -> Column:
    return file.startswith("test_review")


def ratings_from_good_lines(good: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and test rating tables from good lines (``review_id`` is the line id)."""
    cols = [
        F.col("line_id").cast("string").alias("review_id"),
        "user_id",
        "business_id",
        "rating",
        F.lit(None).cast("timestamp").alias("reviewed_at"),
    ]
    train = good.filter(is_train_file(F.col("file"))).select(*cols)
    test = good.filter(is_test_file(F.col("file"))).select(*cols)
    return train, test


def line_counts(classified_all: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: good, quarantined and header line counts."""
    parsed = classified_all.agg(
        F.count_if(F.col("reason").isNull()).alias("n_good"),
        F.count_if(F.col("reason").isNotNull()).alias("n_quarantined"),
        F.count(F.lit(1)).alias("_n_body"),
    )
    total = lines.agg(F.count(F.lit(1)).alias("_n_all"))
    merged = parsed.unionByName(total, allowMissingColumns=True).agg(
        F.max("n_good").alias("n_good"), F.max("n_quarantined").alias("n_quarantined"),
        F.max("_n_body").alias("_n_body"), F.max("_n_all").alias("_n_all"),
    )
    return merged.select("n_good", "n_quarantined", (F.col("_n_all") - F.col("_n_body")).alias("n_header"))


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV export files under ``path`` as ``line_id, file, line_no, line``.

    Lines are split on ``\\n`` only, so a trailing carriage return stays part
    of the line, as the parser expects. Like Hadoop's line reader, Spark drops
    a UTF-8 byte-order mark at the very start of a file; a mark anywhere else
    stays. ``file`` is
    the file name, ``line_no`` counts from 1 in each file and ``line_id``
    numbers all lines in (file name, position) order. Each input split is
    read in order by one task, so a split's lines carry consecutive ids; a
    line's number is the count of lines in the file's earlier splits plus its
    place in its own split. Only the per-split counts (one row per split) go
    through windows.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    splits = raw.groupBy("file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.unboundedPreceding, -1
    in_file = Window.partitionBy("file").orderBy("_start").rowsBetween(*earlier)
    overall = Window.orderBy("file", "_start").rowsBetween(*earlier)
    offsets = splits.select(
        "file",
        "_start",
        "_first",
        F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_in_file"),
        F.coalesce(F.sum("_n").over(overall), F.lit(0)).alias("_overall"),
    )
    position = F.col("_mid") - F.col("_first")
    return raw.join(offsets, ["file", "_start"], "inner").select(
        (F.col("_overall") + position).cast("bigint").alias("line_id"),
        "file",
        (F.col("_in_file") + position + 1).cast("bigint").alias("line_no"),
        "line",
    )
