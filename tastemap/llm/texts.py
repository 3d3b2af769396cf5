"""Reading text tables and walking them in bounded pieces inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from tastemap.session import stage_table

# A piece holds at most this much text, unless one text alone is longer.
PIECE_BYTES = 1 << 20
ROW_KEY = "_row"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Writes the table once with a unique ``ROW_KEY``, which stays the same however often it is read."""
    return stage_table(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-rows")


def row_texts(keyed: DataFrame) -> DataFrame:
    """The texts under their row key, for operators that tell documents apart by ``doc_id``."""
    return keyed.select(F.col(ROW_KEY).alias("doc_id"), "text")


def pieces(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts have about ``PIECE_BYTES`` together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    begin = 0
    while begin < batch.num_rows:
        before = int(ends[begin - 1]) if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + PIECE_BYTES, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def map_texts(
    table: DataFrame, key: str, text: str, schema: str, rows: Callable[[list[Any], list[str]], list[Any]]
) -> DataFrame:
    """Applies ``rows(keys, texts)`` to bounded pieces of a table.

    ``rows`` returns one column (array or list) for each field of ``schema``.
    A null text arrives as the empty string. Nothing is shuffled.
    """
    fields: StructType = _parse_datatype_string(schema)
    types = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1):
                columns = rows(piece.column(0).to_pylist(), piece.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, types, strict=True)], schema=types
                )

    return table.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias(text)).mapInArrow(run, fields)
