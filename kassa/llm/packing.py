"""Pack documents into as few sequences of a fixed number of tokens as possible.

Only lengths matter for a plan, and there are no more lengths than tokens in a sequence. So the
plan is made from how many pieces there are of each length, however many documents there are:

1. Dominance, after Martello and Toth: a small set of pieces is fixed for good when no other set
   with the same piece can be better - a piece that fills a sequence or that nothing fits beside, a
   pair that fills one exactly, or, where only one piece fits beside another, the largest that does.
   Fixing sets shrinks the instance, which can make more of them provable.
2. Best fit, longest first, for the rest: a piece goes where it leaves the least room.

Pieces are then numbered within their length, in parallel, and look up their place in the plan.

A document is its ids and an end id; null texts are empty and hold the end id alone. Only documents
longer than a sequence are cut. Rows that repeat a document id are packed each for itself, and an
empty table packs into nothing. Other columns are not read.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.encoding import encoder
from kassa.llm.tables import read_table, rows_of, stored, text_column, tokenizer_path

SEQUENCE = 2048
PIECES = ("doc_id long, piece int, start long, length long, ids binary, ids_crc32 long, "
          "task int, nth long")

# (sequences, lengths in one sequence as (length, times) in order)
Group = tuple[int, tuple[tuple[int, int], ...]]


def _dominating(left: Counter, size: int) -> list[Group]:
    """Take from ``left`` (pieces by length) the sets that dominate all others with their piece."""
    fixed: list[Group] = []

    def fix(times: int, *lengths: int) -> None:
        fixed.append((times, tuple((length, 1) for length in lengths)))
        for length in lengths:
            left[length] -= times
            if not left[length]:
                del left[length]
                order.remove(length)

    order = sorted(left)
    changed = True
    while changed:
        changed = False
        for piece in sorted(left, reverse=True):
            while left.get(piece):
                room = size - piece
                others = [x for x in order[:3] for _ in range(min(2, left[x] - (x == piece)))][:2]
                if not others or others[0] > room:
                    fix(left[piece], piece)
                elif left.get(room, 0) > (room == piece):
                    fix(left[piece] // 2 if room == piece else min(left[piece], left[room]),
                        piece, room)
                elif len(others) == 1 or sum(others) > room:
                    best = order[bisect_left(order, room + 1) - 1]
                    if best == piece:
                        if left[piece] > 1:
                            fix(left[piece] // 2, piece, piece)
                            changed = True
                            continue
                        best = order[order.index(piece) - 1]
                    fix(min(left[piece], left[best]), piece, best)
                else:
                    break
                changed = True
    return fixed


def _best_fit(left: Counter, size: int) -> list[Group]:
    """Best fit, longest pieces first, for many equal pieces and equal sequences at a time."""
    open_at: dict[int, list[Group]] = defaultdict(list)  # by room left
    rooms: list[int] = []

    def put(room: int, group: Group) -> None:
        if not open_at[room]:
            insort(rooms, room)
        open_at[room].append(group)

    for length in sorted(left, reverse=True):
        todo = left[length]
        while todo:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = size // length
                put(size, (max(1, todo // each), ()))
                continue
            room = rooms[at]
            times, held = open_at[room].pop()
            if not open_at[room]:
                rooms.pop(at)
            each = min(room // length, todo)
            used = min(times, todo // each)
            if times > used:
                put(room, (times - used, held))
            put(room - each * length, (used, (*held, (length, each))))
            todo -= used * each
    return [group for groups in open_at.values() for group in groups if group[1]]


def plan(lengths: dict[int, int], size: int = SEQUENCE) -> list[Group]:
    """Groups of equal sequences that together hold ``lengths`` (how many pieces by length)."""
    left = Counter({length: n for length, n in lengths.items() if n})
    return _dominating(left, size) + _best_fit(left, size)


class Places:
    """Where the n-th piece of a length goes: for each run of pieces, the first sequence it fills
    (one piece in each) and the place in it. The number of runs depends on lengths alone."""

    def __init__(self, groups: list[Group]):
        runs, next_of, sequence = [], Counter(), 0
        for times, held in groups:
            offset = 0
            for length, each in held:
                for _ in range(each):
                    runs.append((length, next_of[length], sequence, offset))
                    next_of[length] += times
                    offset += length
            sequence += times
        runs.sort()
        table = np.array(runs, np.int64).reshape(-1, 4)
        self.first, self.sequence, self.offset = table[:, 1], table[:, 2], table[:, 3]
        self.begin = np.searchsorted(table[:, 0], np.arange(table[:, 0].max(initial=0) + 2))

    def find(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.empty(len(length), np.int64)
        for one in np.unique(length):
            own, begin = length == one, self.begin[one]
            at[own] = begin + np.searchsorted(self.first[begin : self.begin[one + 1]], nth[own],
                                              "right") - 1
        return self.sequence[at] + nth - self.first[at], self.offset[at]


def _pieces(path: str, end_id: int, size: int):
    """The pieces of each document, numbered within the task by length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path).encode, np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), Counter()
        names = [part.split()[0] for part in PIECES.split(", ")]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(),
                 pa.int32(), pa.int64()]
        for batch in rows_of(batches, 200):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(),
                                 text_column(batch).to_pylist()):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    length = len(part) // 4
                    rows.append((doc, piece, at // 4, length, part, zlib.crc32(part), task,
                                 seen[length]))
                    seen[length] += 1
            yield pa.record_batch([pa.array(x, kind) for x, kind in
                                   zip(zip(*rows) if rows else [()] * 8, kinds)], names)

    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0,
                   size: int = SEQUENCE) -> DataFrame:
    """Pack ``docs`` (doc_id, text): per piece doc_id, piece (from 0), start in its document,
    length, ids (little-endian unsigned 32-bit integers), ids_crc32, sequence_id and offset."""
    spark = docs.sparkSession
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer_path(tokenizer), end_id, size), PIECES), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    lengths = {row["length"]: row["n"]
               for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(Places(plan(lengths, size)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.find(length.to_numpy(), nth.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = (Window.partitionBy("length").orderBy("task")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = per_task.select("length", "task",
                             F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["length", "task"]).withColumn(
        "_at", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "ids_crc32",
                         "_at.sequence_id", "_at.offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents")).drop("ids")
