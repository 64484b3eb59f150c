"""Steps between stages: tables written to the session's shared folder and read again.

A written table survives lost executors, cuts the lineage and is stored by column, so a later
stage reads only the columns it needs. Each run writes a folder of its own.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kassa.session import shared_dir
from kassa.sources.tables import read_table

__all__ = ["fresh_folder", "read_table", "rows_of", "stored", "text_column",
           "tokenizer_path"]


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run alone, under the folder that all executors share."""
    return f"{shared_dir(spark)}/kassa/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once and read from a written table."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(path: str | None) -> str:
    """``path``, or the word tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """A text column without nulls (null: empty), with 64-bit offsets."""
    return batch.column(name).cast(pa.large_string()).fill_null("")


def rows_of(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that results stay small."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)
