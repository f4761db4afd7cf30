"""Small helpers shared by the text operators."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pingreport.session import tidy_shuffles, work_dir

NO_ID = 2**63 - 1


def order_key(id_col: str = "doc_id") -> Column:
    """The id as a non-null long by which documents are ordered; a null id comes last."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))


def keyed_texts(docs: DataFrame, id_col: str, text_col: str, keep_rows: bool) -> DataFrame:
    """Each document's text, after its id or, with ``keep_rows``, after its whole row as ``doc``."""
    key = F.struct("*").alias("doc") if keep_rows else F.col(id_col).cast("long").alias(id_col)
    return docs.select(key, F.col(text_col).alias("text"))


def with_key(texts: DataFrame, columns: str) -> StructType:
    """The schema of ``columns`` after the first column of ``texts``."""
    key = texts.schema[0]
    return StructType([StructField(key.name, key.dataType), *StructType.fromDDL(columns)])


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared folder.

    They are never computed again, and Spark knows their size: it broadcasts them in a
    join if they are few, and can filter the other side by their keys if they aren't.
    """
    path = work_dir(df.sparkSession, name)
    with tidy_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def byte_buckets(df: DataFrame, text_col: str, bucket_bytes: int) -> int:
    """How many buckets of about ``bucket_bytes`` the texts fill; one aggregate over their lengths."""
    total = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(1, math.ceil(total / bucket_bytes))


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in short parts, so that a worker holds the Python objects of few rows at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def blobs(column: pa.Array) -> list[bytes]:
    """The values of a text column as UTF-8 bytes, null as empty."""
    return [v or b"" for v in column.cast(pa.binary()).to_pylist()]
