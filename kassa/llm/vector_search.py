"""Exact search for the vectors with the largest inner products, through KD-trees.

Vectors are cut into shards of a bounded number, and each shard is a tree: split at the median of
its widest dimension until a leaf is small, each leaf with a tight bounding box. For a query, the
largest inner product that any point of a box could have bounds what its leaf can hold. Leaves are
visited from the most promising on, until the bound falls below the k-th best score so far; that
score is carried from shard to shard. Queries come in blocks, and all queries of a block that want
the same leaf next are scored together.

Components are scaled and rounded down to whole numbers, so scores are exact. Vectors that are null
or empty or hold a null, infinite or not-a-number component take no part; only vectors of the same
length are compared. Rows that share a query's id are left out of its result; ties go to the
smaller id. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.tables import read_table, rows_of, stored

SHARD, LEAF = 4096, 256
# Queries that are sent to all tasks at a time: 32 MB at 64 components. More queries go in turns.
QUERIES_PER_PASS = 65_536
SCALE = 256
_LEAST = -np.inf


def tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the vectors by leaf, and where the leaves begin and end."""
    order, cuts, todo = np.arange(len(vectors)), [0, len(vectors)], [(0, len(vectors))]
    while todo:
        a, b = todo.pop()
        if b - a > LEAF:
            own = vectors[order[a:b]]
            widest = np.argmax(own.max(0) - own.min(0))
            middle = (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(own[:, widest], middle)]
            cuts.append(a + middle)
            todo += [(a, a + middle), (a + middle, b)]
    return order, np.sort(cuts)


class Best:
    """The k best (score, id) of each query so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.own, self.vectors = ids, vectors
        self.scores = np.full((len(ids), k), _LEAST)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Look through one shard."""
        order, cuts = tree(vectors)
        ids, vectors = ids[order], vectors[order]
        low = np.minimum.reduceat(vectors, cuts[:-1])
        high = np.maximum.reduceat(vectors, cuts[:-1])
        bound = np.maximum(self.vectors, 0) @ high.T + np.minimum(self.vectors, 0) @ low.T
        turns = np.argsort(-bound, axis=1)
        for turn in range(len(cuts) - 1):
            leaf = turns[:, turn]
            hopeful = np.flatnonzero(bound[np.arange(len(leaf)), leaf] >= self.scores[:, -1])
            if not len(hopeful):
                break
            for one in np.unique(leaf[hopeful]):
                a, b = cuts[one], cuts[one + 1]
                self._add(hopeful[leaf[hopeful] == one], ids[a:b], vectors[a:b])

    def _add(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors[rows] @ vectors.T
        scores[self.own[rows][:, None] == ids] = _LEAST
        better = (scores >= self.scores[rows, -1:]).any(1)
        rows, scores = rows[better], scores[better]
        k = self.scores.shape[1]
        scores = np.concatenate([self.scores[rows], scores], 1)
        names = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], 1)
        top = np.lexsort((names, -scores), axis=1)[:, :k]
        self.scores[rows] = np.take_along_axis(scores, top, 1)
        self.ids[rows] = np.take_along_axis(names, top, 1)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Vectors of one length as whole numbers in floats, which hold them exactly to 2**53."""
    flat = batch.column("vector").flatten().to_numpy(False)
    return flat.reshape(batch.num_rows, -1)


def _searched(queries, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, Best]] = {}
        for length, (number, ids, vectors) in queries.value.items():
            best[length] = number, Best(ids, vectors, k)
        for batch in rows_of(batches, SHARD):
            lengths = np.array(batch.column("length"))
            for length in np.unique(lengths):
                if int(length) in best:
                    own = batch.filter(pa.array(lengths == length))
                    best[int(length)][1].search(np.array(own.column("vec_id")), _matrix(own))
        for number, found in best.values():
            row, place = np.nonzero(found.scores > _LEAST)
            yield pa.record_batch(
                [pa.array(number[row]), pa.array(found.own[row]), pa.array(found.ids[row, place]),
                 pa.array(found.scores[row, place].astype(np.int64))],
                ["number", "query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, is_query: str, k: int = 5, scale: int = SCALE) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that meets the condition ``is_query``, its k
    best other rows: query_id, rank from 1, vec_id and score."""
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = stored(vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound)
                    .select(F.col("vec_id").cast("long"), whole.alias("vector"),
                            F.size("embedding").alias("length")), "vectors")
    part, n, found = {}, 0, None

    def passed(found: DataFrame | None) -> DataFrame:
        queries = {length: (np.array([r[0] for r in rows]), np.array([r[1] for r in rows]),
                            np.array([r[2] for r in rows])) for length, rows in part.items()}
        own = usable.mapInArrow(_searched(spark.sparkContext.broadcast(queries), k),
                                "number long, query_id long, vec_id long, score long")
        return own if found is None else found.union(own)

    for row in usable.where(is_query).toLocalIterator():
        part.setdefault(row["length"], []).append((n, row["vec_id"], row["vector"]))
        n += 1
        if n % QUERIES_PER_PASS == 0:
            found = passed(found)
            part.clear()
    if part or found is None:
        found = passed(found)
    by_score = Window.partitionBy("number", "query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")
