"""Passages of ``PASSAGE`` or more words that occur more than once, by a sparse suffix array.

A suffix array of all words would hold every position of the corpus. Here a suffix is retained only
where its first ``GRAM`` words have the smallest hash in the reach of a passage: a choice made from
the content alone, so equal passages retain the same places. The retained suffixes are sorted by
their beginnings over the whole corpus and compared with their neighbours; those that share it with
none are done. From the others, matches are extended left and right: every stretch of ``PASSAGE``
words that covers such a place and has it as its smallest is looked up, and stretches that occur
twice grow together to the longest repeated passages. No two documents are ever paired, so a passage
that a third of them share costs no more than any other.

Case and punctuation don't count. A passage may repeat within one text. Null texts and texts of fewer
words have none; rows that repeat a document share all they hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.tables import read_table, stored, text_column
from kassa.llm.words import blocks, run_hashes, words_of

PASSAGE, GRAM = 50, 16
_REACH = PASSAGE - GRAM + 1


def _suffixes(extended: bool):
    """The retained suffixes of each text: a hash of the beginning (gram), the row and the place of
    the first stretch that has it as its smallest; if ``extended``, a hash of each such stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, row = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            texts = text_column(batch)
            for a, b in blocks(texts):
                words = words_of(texts[a:b])
                text = np.repeat(np.arange(b - a), np.maximum(words.counts - PASSAGE + 1, 0))
                number = np.bincount(text, minlength=b - a)
                begin = np.arange(len(text)) + np.repeat(
                    words.first[:-1] - np.cumsum(number) + number, number)
                if len(begin):
                    at = np.arange(len(words.hashes) - GRAM + 1)
                    grams = run_hashes(words.hashes, at, at + GRAM)
                    reach = np.lib.stride_tricks.sliding_window_view(grams, _REACH)
                    place = begin + reach[begin].argmin(1)
                    new = np.ones(len(place), bool)
                    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
                    first = np.flatnonzero(new)
                    columns = {"gram": pa.array(grams[place[first]].view(np.int64)),
                               "row": pa.array(task + row + text[first]),
                               "begin": pa.array((begin - words.first[text])[first], pa.int32())}
                    if extended:
                        stretch = run_hashes(words.hashes, begin, begin + PASSAGE)
                        columns["doc_id"] = batch.column("doc_id")[a:b].take(pa.array(text[first]))
                        columns["lead"] = pa.array((place - begin)[first], pa.int32())
                        columns["stretches"] = pa.ListArray.from_arrays(
                            pa.array(np.append(first, len(text)), pa.int32()),
                            pa.array((stretch >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                    yield pa.record_batch(list(columns.values()), list(columns))
                row += b - a

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes: the beginnings that two neighbours share, and as edges those of the first
    and the last, whose other neighbour is in another task."""
    last, edges = None, []
    for batch in batches:
        grams = batch.column("gram").to_numpy()
        if not len(grams):
            continue
        if last is None:
            edges.append(grams[0])
            last = ~grams[0]
        row = np.append(last, grams)
        shared = np.unique(grams[row[1:] == row[:-1]])
        last = grams[-1]
        yield pa.record_batch([pa.array(shared), pa.array(np.zeros(len(shared), bool))],
                              ["gram", "edge"])
    if last is not None:
        yield pa.record_batch([pa.array(np.array([*edges, last])), pa.array([True, True])],
                              ["gram", "edge"])


def shared_beginnings(docs: DataFrame) -> DataFrame:
    """Hashes of the beginnings that two or more retained suffixes have in common."""
    suffixes = stored(docs.select("text").mapInArrow(_suffixes(False),
                                                     "gram long, row long, begin int"), "suffixes")
    order = ["gram", "row", "begin"]  # a beginning that very many share spans several tasks
    found = stored(suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("gram").mapInArrow(_neighbours, "gram long, edge boolean"), "beginnings")
    # A task with one suffix names it as both edges; that only sends one more on to the next step.
    edges = found.where("edge").groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return found.where("not edge").select("gram").union(edges.select("gram")).distinct()


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per longest repeated passage of ``docs`` (doc_id, text): doc_id, first_word (from 0) and
    n_words."""
    suffixes = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _suffixes(True), "gram long, row long, begin int, doc_id long, lead int, stretches array<int>")
    near = suffixes.join(stored(shared_beginnings(docs), "shared-beginnings"), "gram", "left_semi")
    # A stretch is known by its smallest gram, how far that lies from its start, and its own hash.
    stretches = stored(near.select("doc_id", "row", "begin", "gram", "lead",
                                   F.posexplode("stretches").alias("step", "hash")).select(
        "doc_id", "row", (F.col("begin") + F.col("step")).alias("begin"),
        F.xxhash64("gram", F.col("lead") - F.col("step"), "hash").alias("stretch")), "stretches")
    twice = stretches.groupBy("stretch").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    found = stretches.join(twice, "stretch", "left_semi").select("doc_id", "row", "begin")
    in_text = Window.partitionBy("row").orderBy("begin")  # as many rows as one text has words
    parts = found.withColumn("gap", (F.col("begin") - F.lag("begin").over(in_text) > PASSAGE)
                             .cast("int"))
    parts = parts.withColumn("part", F.sum(F.coalesce("gap", F.lit(0))).over(in_text))
    return parts.groupBy("row", "part").agg(
        F.first("doc_id").alias("doc_id"), F.min("begin").alias("first_word"),
        (F.max("begin") - F.min("begin") + PASSAGE).alias("n_words")).drop("row", "part")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
