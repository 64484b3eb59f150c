"""Hard negatives: rows of other labels that score a little below an anchor's positives.

An anchor's positives are its nearest rows of the same label. For each positive, the hardest
negatives are the highest scoring rows of other labels within a share of the positive's score. The
windows of one anchor overlap, so they are not searched one by one:

1. The upper limits of an anchor's windows cut all scores into disjoint slots.
2. Each task keeps the best rows of every slot, and the results of all tasks are merged slot by slot.
3. Read from the highest slot down, the kept rows are in order; a window's answer begins at the slot
   that its own limit opens. No row outside the best of a slot can be among the best of a window.

Anchors and vectors are packed into blocks. Every block of vectors meets every block of anchors in
some task, so neither has to fit into one place, and a label or vector that many rows share spreads
over all blocks.

Components are scaled and rounded down to whole numbers, so scores are exact. Rows take no part when
their id, label or vector is null or a component is null, infinite or not a number; only vectors of
the same length are compared. Rows that share an anchor's id are not its positives or negatives.
Ties go to the smaller id. A positive with a negative score or with an empty window has no
negatives. An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.tables import rows_of, stored

BLOCK = 16_384
SCALE = 256
_ANCHORS, _FIRST, _MOST = 256, 64, 4096  # anchors and vectors that are scored at a time


class Best:
    """The ``k`` best entries of each group so far: higher scores first, then smaller ids."""

    def __init__(self, groups: int, k: int):
        self.k, self.least = k, np.full(groups, -np.inf)
        self.kept = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        group, score, ids = (np.concatenate(x) for x in zip(self.kept, (group, score, ids)))
        order = np.lexsort((ids, -score, group))
        place = np.arange(len(order)) - np.searchsorted(group[order], group[order])
        last = order[place == self.k - 1]
        self.least[group[last]] = score[last]
        self.kept = tuple(x[order[place < self.k]] for x in (group, score, ids))


def _packed(columns: list[str]) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        out = {c: rows[c][:1] for c in ("length", "block")}
        for c in columns:
            own = rows[c].combine_chunks()
            own = own.flatten() if pa.types.is_list(own.type) else own
            out[c] = pa.array([own.to_numpy(zero_copy_only=False).tobytes()], pa.binary())
        return pa.table(out)

    return run


def _blocks(rows: DataFrame, size: int, columns: list[str]) -> tuple[DataFrame, int]:
    """``rows`` in blocks of about ``size``, each column as the bytes of its numbers."""
    count = -(-rows.count() // size) or 1
    dealt = rows.select("length", F.pmod(F.xxhash64("row"), F.lit(count)).alias("block"), *columns)
    return dealt.groupBy("length", "block").applyInArrow(
        _packed(columns), "length int, block long, " + ", ".join(f"{c} binary" for c in columns)), count


def _scored(k: int, same_label: bool, slots: int):
    """The ``k`` best rows for each anchor and slot within a pair of blocks; with ``same_label``
    among the rows of its own label, in a single slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in rows_of(batches, 1):
            def numbers(name, kind=np.int64):
                return np.frombuffer(pair.column(name)[0].as_buffer(), kind)

            rows, own_ids, own_labels = (numbers(f"a_{c}") for c in ("row", "vec_id", "label"))
            ids, labels = numbers("vec_id"), numbers("label")
            anchors = numbers("a_vector", float).reshape(len(rows), -1)
            vectors = numbers("vector", float).reshape(len(ids), -1)
            limits = None if same_label else numbers("a_limits", float).reshape(len(rows), -1)
            for a in range(0, len(rows), _ANCHORS):
                part, best = slice(a, a + _ANCHORS), Best(_ANCHORS * slots, k)
                first = np.arange(len(rows[part]))[:, None] * slots
                b, width = 0, _FIRST
                while b < len(ids):
                    tile = slice(b, b + width)
                    score = anchors[part] @ vectors[tile].T
                    group = np.broadcast_to(first, score.shape)
                    fits = (own_labels[part, None] == labels[tile]) == same_label
                    fits &= own_ids[part, None] != ids[tile]
                    if not same_label:
                        slot = sum((score <= limit[:, None]).astype(np.int64) for limit in limits[part].T)
                        fits &= slot > 0
                        group = first + np.maximum(slot - 1, 0)
                    fits &= score >= best.least[group]
                    row, column = np.nonzero(fits)
                    best.add(group[row, column], score[row, column], ids[tile][column])
                    b, width = b + width, min(2 * width, _MOST)
                group, score, found = best.kept
                yield pa.record_batch(
                    [pa.array(rows[part][group // slots]), pa.array(group % slots),
                     pa.array(found), pa.array(score.astype(np.int64))],
                    ["row", "slot", "vec_id", "score"])

    return run


def _searched(anchors: DataFrame, vectors: DataFrame, lanes: int, k: int, same_label: bool,
              slots: int = 1) -> DataFrame:
    """The ``k`` best rows for each anchor and slot: row, slot, vec_id, score and rank."""
    names = [c for c in anchors.columns if c not in ("length", "block")]
    everywhere = anchors.select("length", *[F.col(c).alias(f"a_{c}") for c in names],
                                F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    pairs = vectors.withColumnRenamed("block", "lane").join(everywhere, ["length", "lane"])
    found = pairs.drop("length", "lane").mapInArrow(
        _scored(k, same_label, slots), "row long, slot long, vec_id long, score long")
    order = Window.partitionBy("row", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = SCALE) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding, label) that meets the condition ``is_anchor``
    and each of its ``positives`` nearest rows of the same label, the ``negatives`` best rows of
    other labels that score ``low`` to ``high`` percent of the positive: anchor_id, positive_id,
    rank from 1, negative_id, positive_score and negative_score."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = stored(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                      & (F.size("embedding") > 0) & sound)
        .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"),
                F.col("label").cast("long"), whole.alias("vector"), F.size("embedding").alias("length"),
                F.coalesce(F.expr(is_anchor), F.lit(False)).alias("anchor")), "vectors")
    every, lanes = _blocks(usable, BLOCK, ["vec_id", "label", "vector"])
    every = stored(every, "vector-blocks")
    anchors = usable.where("anchor")
    names = ["row", "vec_id", "label", "vector"]

    near = stored(_searched(_blocks(anchors, BLOCK, names)[0], every, lanes, positives, True)
                  .select("row", F.col("vec_id").alias("positive_id"),
                          F.col("score").alias("positive_score")), "positives")
    # The upper limits of an anchor's windows, equal ones once; unused slots stay empty.
    limit = F.expr(f"({high} * positive_score) div 100").cast("double")
    limits = near.where("positive_score >= 0").groupBy("row").agg(
        F.sort_array(F.collect_set(limit), False).alias("limits"))
    empty = F.array_repeat(F.lit(float("-inf")), positives)
    limited = anchors.join(limits, "row").withColumn(
        "limits", F.slice(F.concat("limits", empty), 1, positives))
    kept = _searched(_blocks(limited, BLOCK, [*names, "limits"])[0], every, lanes, negatives, False,
                     positives)

    # Slots follow each other from the highest score down, so one order serves all windows.
    ordered = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "slot", (-F.col("score")).alias("below"), "vec_id"))).alias("kept"))
    window = F.filter("kept", lambda x: (-100 * x["below"]).between(
        low * F.col("positive_score"), high * F.col("positive_score")))
    return (anchors.select("row", F.col("vec_id").alias("anchor_id")).join(near, "row")
            .join(ordered, "row")
            .select("anchor_id", "positive_id", "positive_score",
                    F.posexplode(F.slice(window, 1, negatives)).alias("place", "found"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"),
                    F.col("found.vec_id").alias("negative_id"), "positive_score",
                    (-F.col("found.below")).alias("negative_score")))
