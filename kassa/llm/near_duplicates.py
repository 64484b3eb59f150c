"""Groups of near-duplicate documents, by BagMinHash signatures of their word shingles.

Two documents are linked when their shingles of five words, counted as often as they occur, overlap
to ``SIMILARITY`` or more (weighted Jaccard). A group is everything that links connect.

1. Sketch. Every unit of weight of a shingle - its first, second, ... occurrence - sends points in
   the course of time to random registers; a register keeps the earliest. Documents agree in a
   register with the probability of their similarity. Units are drawn together in levels that double
   in width, so a shingle that occurs a thousand times costs ten processes, not a thousand, and time
   ends when all registers are surely filled, so a long document costs little more than a short one.
2. Copies with the same words fall together at once; one of each goes on.
3. Bands of registers give buckets. In each bucket, all are compared with one document, another in
   each band, by their true overlap. Where a bucket still holds several groups, those outside its
   largest are compared with all others in blocks, so no link between bucket mates is missed, while
   the usual bucket costs one comparison for each document.

Documents without words (null and empty ones too) are not compared and stay apart. Rows that repeat
a document id are compared like others. Case and punctuation don't count. Other columns are not
read. At similarity 0.8 a pair shares no bucket with a probability of 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from kassa.llm.components import components
from kassa.llm.tables import read_table, rows_of, stored, text_column
from kassa.llm.words import Words, blocks, mixed, shingles, words_of

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 4
REGISTERS = BANDS * ROWS
SKETCHES = ("row long, doc_id long, text_key long, copy binary, buckets array<long>, "
            "units binary, room long")
# Bytes of the texts in a block, each with what it takes besides its units; units compared at a time.
_BLOCK, _EACH, _COLUMNS = 1 << 21, 1024, 1024
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _counted(bag: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, shingle) with counts, and each occurrence as a unit of its own."""
    text = bag.owners()
    order = np.lexsort((bag.hashes, text))
    text, value = text[order], bag.hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(text)))
    nth = np.arange(len(text)) - np.repeat(at, count)
    return text[at], value[at], count, mixed(value + nth.astype(np.uint64) * _STEP)


def signatures(text: np.ndarray, value: np.ndarray, count: np.ndarray, n: int,
               registers: int = REGISTERS) -> np.ndarray:
    """BagMinHash of ``n`` texts, given as distinct (text, value) with counts: the point that came
    first to each register (0 in texts without values)."""
    weight = np.bincount(text, count, n)
    with np.errstate(divide="ignore"):
        horizon = (np.log(registers) + 6) / weight
    first = np.full((n, registers), np.inf)
    point = np.zeros((n, registers), np.uint64)
    todo = weight > 0
    while todo.any():
        own = todo[text]
        parts = []  # a level holds the units above ``low``, up to twice as many
        t, v, c, low, width = text[own], value[own], count[own], 0, 1
        while len(t):
            parts.append((t, mixed(v + np.uint64(low * int(_STEP) % (1 << 64))), c - low, np.full(len(t), width)))
            low, width = (1, 1) if not low else (2 * low, 2 * low)
            more = c > low
            t, v, c = t[more], v[more], c[more]
        t, seed, inside, width = (np.concatenate(x) for x in zip(*parts))
        time, cells, times, points = np.zeros(len(t)), [], [], []
        while len(t):
            seed = mixed(seed + _STEP)
            time = time - np.log(((seed >> np.uint64(12)) + 0.5) / 2.0**52) / (registers * width)
            live = time <= horizon[t]
            t, seed, inside, width, time = (x[live] for x in (t, seed, inside, width, time))
            draw = mixed(seed ^ _STEP)
            unit = (draw >> np.uint64(32)) % width.astype(np.uint64)
            hit = unit < inside  # a point of the level can lie above the shingle's own weight
            register = (draw & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
            cells.append((t * registers + register.astype(np.int64))[hit])
            times.append(time[hit])
            points.append(draw[hit])
        cell, when, which = (np.concatenate(x) for x in (cells, times, points))
        np.minimum.at(first.reshape(-1), cell, when)
        won = when == first.reshape(-1)[cell]
        point.reshape(-1)[cell[won]] = which[won]
        todo &= np.isinf(first).any(1)  # rarely, a register is still empty: look on for longer
        horizon[todo] *= 2
        first[todo] = np.inf
    return point


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    band = np.arange(BANDS, dtype=np.uint64) * _STEP
    for batch in batches:
        texts = text_column(batch)
        for a, b in blocks(texts):
            words = words_of(texts[a:b])
            bag = shingles(words, SHINGLE)
            text, value, count, units = _counted(bag)
            points = signatures(text, value, count, b - a).reshape(b - a, BANDS, ROWS)
            bucket = np.broadcast_to(band, (b - a, BANDS))
            for i in range(ROWS):
                bucket = mixed(bucket * _STEP + points[:, :, i])
            copies, buckets, own = [], [], []
            for i in range(b - a):
                u = np.unique((units[bag.first[i] : bag.first[i + 1]] >> np.uint64(32))
                              .astype("<u4"))
                full = len(u) > 0
                own.append(u.tobytes())
                spoken = words.hashes[words.first[i] : words.first[i + 1]]
                place = mixed(np.arange(len(spoken), dtype=np.uint64))
                copies.append(np.array([(spoken * (place | np.uint64(1))).sum(),
                                        mixed(spoken ^ place).sum()]).tobytes() if full else None)
                buckets.append(bucket[i].view(np.int64) if full else None)
            yield pa.record_batch(
                [pa.array(np.arange(row, row + b - a)), batch.column("doc_id")[a:b],
                 batch.column("text_key")[a:b], pa.array(copies, pa.binary()), pa.array(buckets, pa.list_(pa.int64())),
                 pa.array(own, pa.binary()), pa.array([len(u) + _EACH for u in own], pa.int64())],
                ["row", "doc_id", "text_key", "copy", "buckets", "units", "room"])
            row += b - a


@F.pandas_udf(DoubleType())
def _overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity: shared units over all units."""
    out = []
    for x, y in zip(left, right):
        a, b = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
        both = np.sort(np.concatenate([a, b]), kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        out.append(shared / (len(a) + len(b) - shared))
    return pd.Series(out, dtype="float64")


def _linked(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of rows that are similar enough."""
    pairs = stored(pairs, "pairs")
    rows = stored(pairs.select("a").union(pairs.select("b")).distinct(), "paired-rows")
    units = sketches.join(rows, sketches["row"] == rows["a"], "left_semi").select("row", "units")
    left, right = (units.select(F.col("row").alias(c), F.col("units").alias(f"units_{c}"))
                   for c in "ab")
    both = pairs.join(left, "a").join(right, "b")
    return stored(both.where(_overlap("units_a", "units_b") >= similarity).select("a", "b"),
                  "similar")


def _matrix_parts(units: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Which texts hold which units, as 0/1 matrices of at most ``_COLUMNS`` units each. Units of a
    single text are left out, as no two texts share them."""
    text = np.repeat(np.arange(len(units)), [len(u) for u in units])
    value = np.concatenate(units)
    order = np.argsort(value, kind="stable")
    text, value = text[order], value[order]
    again = np.append(value[1:] == value[:-1], False)
    common = again | np.append(False, again[:-1])
    text, value = text[common], value[common]
    unit = np.cumsum(np.append(True, value[1:] != value[:-1])[: len(value)]) - 1
    known = int(unit[-1]) + 1 if len(unit) else 0
    for low in range(0, known, _COLUMNS):
        a, b = np.searchsorted(unit, (low, low + _COLUMNS))
        held = np.zeros((len(units), min(_COLUMNS, known - low)), np.float32)
        held[text[a:b], unit[a:b] - low] = 1
        yield held


def _compared(similarity: float):
    """Similar pairs between two blocks of a bucket, one for each text and group it is linked to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches, 1):  # one pair of blocks as Python objects at a time
            links = set()
            for pair in batch.to_pylist():
                left, right = pair["few"], pair["all"]
                units = [np.frombuffer(x["units"], "<u4") for x in left + right]
                size, k = np.array([len(u) for u in units]), len(left)
                shared = np.zeros((k, len(right)), np.float32)
                for part in _matrix_parts(units):
                    shared += part[:k] @ part[k:].T
                close = shared >= similarity * (size[:k, None] + size[k:] - shared)
                for i, j in zip(*np.nonzero(close)):
                    if left[i]["root"] != right[j]["root"]:
                        links.add((left[i]["row"], right[j]["root"]))
            yield pa.record_batch([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)],
                                  ["a", "b"])

    return run


def _links_across(split: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Links (row, root) between the groups in each bucket of ``split``: the rows outside the
    largest group against all others, a block of each at a time, so that no pair is ever a row."""
    rows = stored(split.select("row").distinct(), "split-rows")
    units = sketches.join(rows, "row", "left_semi").select("row", "units")
    full = split.join(units, "row").withColumn(
        "block", F.pmod(F.xxhash64("row"), F.ceil(F.col("rooms") / _BLOCK)))
    held = F.collect_list(F.struct("row", "root", "units"))
    few = full.where("root <> largest").groupBy("bucket", "block").agg(held.alias("few"))
    every = full.groupBy("bucket", "block").agg(held.alias("all"))
    pairs = few.select("bucket", "few").join(every.select("bucket", "all"), "bucket")
    return stored(pairs.select("few", "all").mapInArrow(_compared(similarity), "a long, b long")
                  .distinct(), "links-across")


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, text_key, a hash of its text, group_id, the
    smallest document id of its group, and keep, true for one row of each group."""
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    sketches = stored(texts.mapInArrow(_sketched, SKETCHES), "sketches")
    same = stored(sketches.where("copy is not null").groupBy("copy")
                  .agg(F.min("row").alias("row")), "texts")
    members = (sketches.join(same.select("row"), "row", "left_semi")
               .select("row", "room", F.explode("buckets").alias("bucket")))
    hubs = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("room").alias("rooms"),
        F.min_by("row", F.xxhash64("row", "bucket")).alias("hub")).where("n > 1")
    mates = stored(members.drop("room").join(hubs, "bucket"), "bucket-mates")
    seen = mates.where("row <> hub").select(F.greatest("row", "hub").alias("a"),
                                            F.least("row", "hub").alias("b")).distinct()
    links = _linked(seen, sketches, similarity)

    found = components(links)
    grouped = mates.where("n > 2").select("bucket", "row", "rooms").join(
        found, F.col("row") == F.col("node"), "left").select(
        "bucket", "row", "rooms", F.coalesce("root", "row").alias("root"))
    sizes = grouped.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("own"))
    largest = sizes.groupBy("bucket").agg(F.max_by("root", F.struct("own", "root")).alias("largest"),
                                          F.count(F.lit(1)).alias("roots")).where("roots > 1")
    more = _links_across(stored(grouped.join(largest, "bucket"), "split-buckets"), sketches,
                         similarity)
    found = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    text_groups = same.join(found, F.col("row") == F.col("node"), "left").select(
        "copy", F.coalesce("root", "row").alias("root"))
    rows = sketches.select("row", "doc_id", "text_key", "copy").join(
        text_groups, "copy", "left").select("row", "doc_id", "text_key", F.coalesce("root", "row").alias("root"))
    names = rows.groupBy("root").agg(F.min("doc_id").alias("group_id"),
                                     F.min_by("row", F.struct("doc_id", "row")).alias("kept"))
    return rows.join(names, "root").select("doc_id", "text_key", "group_id",
                                           (F.col("row") == F.col("kept")).alias("keep"))


def one_of_each_group(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` for each group, that with the smallest document id, as it came."""
    rows = docs.select(F.struct(*docs.columns).alias("_row"))
    fates = near_duplicate_groups(docs, similarity).groupBy("doc_id", "text_key").agg(
        F.max("keep").alias("keep"), F.count(F.lit(1)).alias("n")).where("not keep or n > 1")
    fates = stored(fates, "repeats")
    same = (F.col("_row.doc_id").eqNullSafe(F.col("doc_id"))
            & (F.xxhash64("_row.text") == F.col("text_key")))
    kept = rows.join(fates, same, "left_anti")
    if not fates.where("keep").isEmpty():  # equal rows, of which one stays
        equal = rows.join(fates.where("keep"), same).dropDuplicates(["doc_id", "text_key"])
        kept = kept.union(equal.select("_row"))
    return kept.select("_row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")).drop("text_key")
