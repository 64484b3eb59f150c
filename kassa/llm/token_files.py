"""Token ids of documents as flat binary files that training jobs map into memory.

``write_token_files`` lays the documents out in ascending id order over numbered shards. A shard is
two files: ``tokens-N.bin`` holds nothing but ids (unsigned 16-bit if the vocabulary fits, else
32-bit, little-endian), ``tokens-N.docs`` a pair of 64-bit integers per document: its id and the
offset of its first token in the shard. A small manifest table lists the shards with the number of
tokens before each, a prefix sum over the shards, so offset plus base is a document's place in the
whole corpus.

Null texts are empty and hold only the end id. Rows that repeat a document id are all kept, next to
each other, ordered by their ids; a null id comes first and reads back as the smallest 64-bit
integer. An empty table gives an empty manifest. Other columns are not read.
"""

from __future__ import annotations

import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.encoding import encoder
from kassa.llm.tables import (fresh_folder, read_table, rows_of, stored, text_column,
                              tokenizer_path)

NO_ID = np.iinfo("int64").min
MANIFEST = ("shard int, folder string, n_docs long, n_tokens long, width int")
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _encoded(path: str, end_id: int, edges: list[int], width: int):
    """(shard, doc_id, ids) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        end = np.array([end_id], f"<u{width}").tobytes()
        for batch in rows_of(batches, 2000):
            docs = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy(False)
            ids = [np.frombuffer(encode(text), "<u4").astype(f"<u{width}").tobytes() + end
                   for text in text_column(batch).to_pylist()]
            shards = np.searchsorted(np.array(edges, "int64"), docs, "left").astype("int32")
            yield pa.record_batch([pa.array(shards), pa.array(docs), pa.array(ids, pa.binary())],
                                  ["shard", "doc_id", "ids"])

    return run


def _written(folder: str, width: int):
    """Write each shard, whose rows arrive sorted; one manifest row per shard. A file gets its
    name only when it is whole, so an attempt that is lost or runs twice does no harm."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        shard, files, n_docs, n_bytes = None, None, 0, 0

        def close() -> Iterator[pa.RecordBatch]:
            if files is None:
                return
            for kind, (stream, name) in files.items():
                stream.close()
                store.move(name, posixpath.join(root, f"tokens-{shard}.{kind}"))
            yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([folder]),
                                   pa.array([n_docs]), pa.array([n_bytes // width]),
                                   pa.array([width], pa.int32())],
                                  ["shard", "folder", "n_docs", "n_tokens", "width"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    yield from close()
                    shard, n_docs, n_bytes = row["shard"], 0, 0
                    names = {kind: posixpath.join(root, f"part-{uuid.uuid4().hex}.{kind}")
                             for kind in ("bin", "docs")}
                    files = {kind: (store.open_output_stream(name), name)
                             for kind, name in names.items()}
                files["docs"][0].write(np.array([row["doc_id"], n_bytes // width], "<i8").tobytes())
                files["bin"][0].write(row["ids"])
                n_docs, n_bytes = n_docs + 1, n_bytes + len(row["ids"])
        yield from close()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None,
                      end_id: int = 1, shards: int | None = None) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) to ``folder``; returns the manifest, one row per
    shard: shard, folder, n_docs, n_tokens, width in bytes and base, the tokens before it."""
    spark, path = docs.sparkSession, tokenizer_path(tokenizer)
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = 2 if max(encoder(path).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    # Edges come from the ids alone, so no text is encoded twice, as a range partitioning would.
    cuts = [i / shards for i in range(1, shards)]
    edges = docs.agg(F.percentile_approx("doc_id", cuts, 100 * shards)).first()[0] if cuts else []
    ids = docs.select("doc_id", "text").mapInArrow(
        _encoded(path, end_id, sorted(set(edges or [])), width),
        "shard int, doc_id long, ids binary")
    laid_out = ids.repartitionById(shards, "shard").sortWithinPartitions("shard", "doc_id", "ids")
    manifest = stored(laid_out.mapInArrow(_written(folder, width), MANIFEST), "token-manifest")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # few rows
    return manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def open_shard(folder: str, shard: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a shard and its (document id, first token) pairs: mapped into memory where the
    folder is on a file system of this machine, else read."""
    store, root = fs.FileSystem.from_uri(folder)
    names = [posixpath.join(root, f"tokens-{shard}.{kind}") for kind in ("bin", "docs")]
    if isinstance(store, fs.LocalFileSystem):
        tokens, pairs = (np.memmap(name, kind, "r") if os.path.getsize(name) else np.empty(0, kind)
                         for name, kind in zip(names, (f"<u{width}", "<i8")))
    else:
        tokens, pairs = (np.frombuffer(store.open_input_file(name).read(), kind)
                         for name, kind in zip(names, (f"<u{width}", "<i8")))
    return tokens, pairs.reshape(-1, 2)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            tokens, pairs = open_shard(row["folder"], row["shard"], row["width"])
            ends = np.append(pairs[1:, 1], len(tokens))
            sums = np.fromiter((zlib.crc32(tokens[a:b].astype("<u4").tobytes())
                                for a, b in zip(pairs[:, 1], ends)), "int64", len(pairs))
            yield pa.record_batch(
                [pa.array(np.array(x)) for x in
                 (pairs[:, 0], pairs[:, 1] + row["base"], ends - pairs[:, 1], sums)],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document, from the files: doc_id, start (tokens of all documents before it), n_tokens
    and the crc32 of its ids as little-endian unsigned 32-bit integers."""
    shards = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartitionById(shards, F.col("shard")).mapInArrow(_read, DOCUMENTS)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write token files of all documents and list the documents as the files hold them."""
    docs = read_table(spark, tables_dir, "documents")
    return read_token_files(write_token_files(docs, fresh_folder(spark, "token-files")))
