"""Integer codes for string IDs, for factorisation.

``dense_index`` numbers distinct values 0..n-1 in byte order without a
single-task window (see :func:`~tastemap.operators.ordering.ranked`).
2^31 or more values fail the job instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.operators.ordering import ranked

INT_LIMIT = 2**31


def dense_index(values: DataFrame, column: str, index_name: str = "idx") -> DataFrame:
    """``column, idx`` with one row per distinct non-null value and idx 0..n-1 in byte order.

    Fails rather than wrap when there are 2^31 or more values.
    """
    distinct = values.select(column).filter(F.col(column).isNotNull()).distinct()
    numbered = ranked(distinct, [column], name="_pos", start=0)
    checked = F.when(F.col("_pos") < F.lit(INT_LIMIT), F.col("_pos").cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"too many distinct values of {column} for a 32-bit code"))).cast("int")
    )
    return numbered.select(column, checked.alias(index_name))


def id_dictionary(train: DataFrame, test: DataFrame, column: str) -> DataFrame:
    """Codes for every distinct value of ``column`` in train or test."""
    values = train.select(column).unionByName(test.select(column))
    return dense_index(values, column)


def encode_ratings(ratings: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Replace user and business IDs by their codes (inner joins on the dictionaries)."""
    return (
        ratings.join(users.withColumnRenamed("idx", "user_idx"), "user_id", "inner")
        .join(businesses.withColumnRenamed("idx", "business_idx"), "business_id", "inner")
    )


def decode_pairs(coded: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Restore string IDs from ``user_idx`` and ``business_idx``."""
    return (
        coded.join(users.withColumnRenamed("idx", "user_idx"), "user_idx", "inner")
        .join(businesses.withColumnRenamed("idx", "business_idx"), "business_idx", "inner")
    )


def ordered_codes(values: DataFrame, column: str, name: str = "code") -> DataFrame:
    """``column, code``: a unique long per distinct value, ordered like the values' bytes.

    The distinct values are range-partitioned and sorted, and the code is
    ``monotonically_increasing_id`` (partition index in the high bits, row
    within the partition in the low bits), so comparing codes compares the
    strings. Codes are not dense and depend on the partitioning: write the
    table once and use that copy for both encoding and decoding.
    """
    n_parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        values.select(column)
        .filter(F.col(column).isNotNull())
        .distinct()
        .repartitionByRange(n_parts, column)
        .sortWithinPartitions(column)
        .select(column, F.monotonically_increasing_id().alias(name))
    )


def to_codes(df: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by its code (inner join with an :func:`ordered_codes` table)."""
    cols = [F.col("_code").alias(column) if c == column else F.col(c) for c in df.columns]
    return df.join(codes.select(column, F.col(codes.columns[1]).alias("_code")), column, "inner").select(*cols)


def from_codes(df: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """Replace the code in ``column`` by the original value."""
    mapping = codes.select(F.col(codes.columns[1]).alias("_code"), F.col(column).alias("_value"))
    joined = df.join(mapping, df[column] == mapping["_code"], "inner")
    cols = [F.col("_value").alias(column) if c == column else df[c] for c in df.columns]
    return joined.select(*cols)
