"""Log-probabilities of whole texts under an n-gram model with deleted interpolation.

A token is a word - anything between white space, A-Z counted as a-z - or the end that closes every
text. The probability of a token is a mixture, order by order: the maximum-likelihood estimate of
the n-gram with weight w, and the probability of the next lower order with weight 1 - w. At the
bottom all known words and one unknown word are equally likely. The weight depends on how often the
context was seen, in buckets that double in width. One in ``DELETED`` training texts is left out of
the counts while expectation-maximisation looks for the weights under which those texts are most
likely; the counts that texts are scored with have them in again.

Texts are worked on in pieces of at most about ``PIECE`` bytes:

1. Each piece is stored as its distinct words and the order in which they come.
2. Each piece asks for its distinct n-grams, dealt out by hash to as many buckets as the corpus
   needs, with the number of times it has them. A bucket adds up the counts of each n-gram and
   answers every piece in the order it was asked. An n-gram that is everywhere is asked for once by
   each piece, so no bucket grows with it.
3. Each piece puts its answers back in place. The count of a context is the count of the n-gram one
   place earlier, so nothing else is looked up.

Words are told apart by 64-bit hashes, longer n-grams by as many bits as keep the share of those
that meet another's count at about one in a million, whatever the size of the corpus.

Null and empty texts have one token, their end. Rows that repeat an id or a text are learned from
and scored like others. An empty table gives an empty result; with no text to learn from, every
word is unknown. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import read_table, rows_of, stored, text_column
from kassa.llm.words import blocks, mixed, words_of

ORDER = 3
DELETED = 20
PIECE, _ROWS = 6 << 20, 4096
BUCKET = 2_000_000  # n-grams of all pieces together that one bucket counts
ADDED = 0.1  # to every count, in the plain word probabilities that scores are compared with
ROUNDS = 100
_STEPS = 16  # parts of a doubling, in which EM tells ratios of estimates apart
_END, _START = np.uint64(1), np.uint64(2)
_BASE = np.uint64(0x9E3779B97F4A7C15)

PIECES = ("piece long, deleted boolean, doc_ids array<long>, held_out array<boolean>, "
          "lengths array<int>, words binary, places binary")
ASKED = "bucket long, piece long, keys binary, counts binary, deleted binary"
ANSWERED = "bucket long, piece long, counts binary, deleted binary, known long"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def _token_bytes() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 255  # a byte that UTF-8 doesn't use, as 0 stands for white space
    table[[9, 10, 11, 12, 13, 32]] = 0
    return table


TOKEN_BYTES = _token_bytes()


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as their lowest bytes, then the next ones and so on, compressed: hashes keep
    their size, while small and repeated numbers take next to nothing."""
    parts = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return zstandard.compress(parts[:, :width].T.tobytes() + bytes([width]), 1)


def unpacked(data: bytes) -> np.ndarray:
    data = zstandard.decompress(data)
    width = data[-1]
    parts = np.frombuffer(data, np.uint8, len(data) - 1).reshape(width, -1)
    values = np.zeros((parts.shape[1], 8), np.uint8)
    values[:, :width] = parts.T
    return values.view("<u8").ravel()


# ---------------------------------------------------------------------------------- 1. pieces


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    piece = TaskContext.get().partitionId() << 32
    for batch in rows_of(batches, _ROWS):
        texts = text_column(batch)
        left_out = np.array(batch.column("deleted"))
        for deleted in (True, False):
            rows = pa.array(np.flatnonzero(left_out == deleted))
            own, of = texts.take(rows), batch.select(["doc_id", "held_out"]).take(rows)
            for a, b in blocks(own, PIECE):
                words = words_of(own[a:b], TOKEN_BYTES)
                known, place = np.unique(np.insert(words.hashes, words.first[1:], _END),
                                         return_inverse=True)
                yield pa.record_batch(
                    [pa.array([piece]), pa.array([deleted]),
                     *[pa.array([of.column(c)[a:b].to_pylist()], pa.list_(kind)) for c, kind in
                       (("doc_id", pa.int64()), ("held_out", pa.bool_()))],
                     pa.array([words.counts + 1], pa.list_(pa.int32())),
                     pa.array([packed(np.diff(known, prepend=np.uint64(0)))]),
                     pa.array([packed(place)])],
                    ["piece", "deleted", "doc_ids", "held_out", "lengths", "words", "places"])
                piece += 1


class Piece:
    """The tokens of a piece and its distinct n-grams, sorted, words before longer ones."""

    def __init__(self, row: dict, shift: int):
        self.lengths = np.array(row["lengths"], np.int64)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.held_out = np.array(row["held_out"], bool)
        self.deleted = row["deleted"]
        self.words = np.cumsum(unpacked(row["words"]), dtype=np.uint64)
        self.places = [unpacked(row["places"]).astype(np.int64)]
        tokens = self.words[self.places[0]]
        grams, gram = [], tokens
        for order in range(2, ORDER + 1):
            gram = mixed(self.before(gram, _START) * _BASE + tokens + np.uint64(order))
            grams.append(gram >> np.uint64(shift))
        self.grams, place = np.unique(np.concatenate(grams), return_inverse=True)
        self.places += list(place.reshape(ORDER - 1, -1) + len(self.words))

    def before(self, values: np.ndarray, start) -> np.ndarray:
        """What stands one token earlier in the same text; ``start`` at a text's first token."""
        out = np.roll(values, 1)
        out[self.first] = start
        return out

    def counts(self) -> np.ndarray:
        """How often the training texts of the piece have each of its n-grams."""
        learned = np.repeat(~self.held_out, self.lengths)
        places = np.concatenate([place[learned] for place in self.places])
        return np.bincount(places, minlength=len(self.words) + len(self.grams))


# -------------------------------------------------------------------------- 2. asks and answers


def _asking(buckets: int, shift: int) -> Callable:
    edges = (np.arange(1, buckets, dtype=np.float64) / buckets * 2.0**63).astype(np.uint64) << np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches, 1):
            row = batch.to_pylist()[0]
            piece = Piece(row, shift)
            counts, first = piece.counts(), 0
            out = []
            for kind, keys, by in ((0, piece.words, edges),
                                   (buckets, piece.grams, edges >> np.uint64(shift))):
                cuts = [0, *np.searchsorted(keys, by), len(keys)]
                for bucket in np.flatnonzero(np.diff(cuts)):
                    a, b = cuts[bucket], cuts[bucket + 1]
                    own = counts[first + a : first + b]
                    out.append((kind + bucket, row["piece"],
                                packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(own),
                                packed(own * piece.deleted)))
                first = len(keys)
            yield pa.record_batch([pa.array(x) for x in zip(*out)],
                                  ["bucket", "piece", "keys", "counts", "deleted"])

    return run


def _answered(asked: pa.Table) -> pa.Table:
    """The counts of all pieces for the n-grams of one bucket, for each piece in the order asked,
    and in a row without a piece, how many different n-grams were learned."""
    keys = [np.cumsum(unpacked(x), dtype=np.uint64) for x in asked["keys"].to_pylist()]
    cuts = np.cumsum([0] + [len(x) for x in keys])
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    del keys
    out = []
    for name in ("counts", "deleted"):
        own = np.concatenate([unpacked(x) for x in asked[name].to_pylist()])
        total = np.bincount(place, own).astype(np.int64)
        out.append([packed(total[place[a:b]]) for a, b in zip(cuts, cuts[1:])] + [b""])
        if name == "counts":
            learned = int((total > 0).sum())
    n = len(cuts) - 1
    return pa.table({"bucket": pa.array([asked["bucket"][0].as_py()] * (n + 1), pa.int64()),
                     "piece": pa.array(asked["piece"].to_pylist() + [None], pa.int64()),
                     "counts": pa.array(out[0], pa.binary()),
                     "deleted": pa.array(out[1], pa.binary()),
                     "known": pa.array([0] * n + [learned], pa.int64())})


# ------------------------------------------------------------------------ 3. weights and scores


def _estimates(piece: Piece, answers: pa.Table, tokens: int, without_deleted: bool
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, how often each token's n-gram and its context were seen."""
    answers = answers.sort_by("bucket")
    counts = np.concatenate([unpacked(x) for x in answers["counts"].to_pylist()]).astype(np.int64)
    if without_deleted:
        for_all = np.concatenate([unpacked(x) for x in answers["deleted"].to_pylist()])
        counts = counts - for_all.astype(np.int64)
    context = np.full(len(piece.places[0]), tokens)
    for place in piece.places:
        seen = counts[place]
        yield seen, context
        if place is piece.places[0]:
            texts = seen[piece.first[0] + piece.lengths[0] - 1]  # every text has one end
        context = piece.before(seen, texts)


def _level(seen: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximum-likelihood estimate, and the bucket of the context (0: never seen)."""
    return seen / np.maximum(context, 1), np.frexp(context.astype(float))[1]


def _mixture(levels, weights: np.ndarray, vocabulary: int) -> np.ndarray:
    """Probability of each token under the orders that ``weights`` are given for."""
    chance = 1 / (vocabulary + 1)
    for own, (seen, context) in zip(weights, levels):
        estimate, bucket = _level(seen, context)
        weight = np.where(bucket > 0, own[bucket], 0)
        chance = weight * estimate + (1 - weight) * chance
    return chance


def _ratios(weights: np.ndarray, tokens: int, vocabulary: int, shift: int) -> Callable:
    """How often the estimate of the next order is so many times the probability without it, by
    context bucket, in the texts that the counts leave out."""

    def run(pieces: pa.Table, answers: pa.Table) -> pa.Table:
        found = []
        for row in pieces.to_pylist():
            piece = Piece(row, shift)
            levels = list(_estimates(piece, answers, tokens, without_deleted=True))
            lower = _mixture(levels, weights, vocabulary)
            estimate, bucket = _level(*levels[len(weights)])
            with np.errstate(divide="ignore"):
                ratio = np.round(np.log2(estimate / lower) * _STEPS)
            ratio = np.where(estimate > 0, ratio, -1e6).astype(np.int64)
            pairs, n = np.unique(np.stack([bucket, ratio])[:, bucket > 0], axis=1, return_counts=True)
            found.append((*pairs, n))
        bucket, ratio, n = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
        return pa.table({"bucket": pa.array(bucket, pa.int64()), "ratio": pa.array(ratio, pa.int64()),
                         "n": pa.array(n, pa.int64())})

    return run


def mixture_weights(bucket: np.ndarray, ratio: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weight of each context bucket by expectation-maximisation: ``n`` tokens are ``ratio``
    times as likely by the estimate as without it. One token of either kind is added, so that no
    weight reaches 0 or 1."""
    weight = np.full(65, 0.5)
    total = np.bincount(bucket, n, 65) + 2
    for _ in range(ROUNDS):
        mine = weight[bucket] * ratio
        weight = (np.bincount(bucket, n * mine / (mine + 1 - weight[bucket]), 65) + 1) / total
    return weight


def _scoring(weights: np.ndarray, tokens: int, vocabulary: int, shift: int) -> Callable:
    def run(pieces: pa.Table, answers: pa.Table) -> pa.Table:
        parts = []
        for row in pieces.to_pylist():
            piece = Piece(row, shift)
            levels = list(_estimates(piece, answers, tokens, without_deleted=False))
            seen = levels[0][0]
            base = np.log10((seen + ADDED) / (tokens + ADDED * (vocabulary + 1)))
            score = np.log10(_mixture(levels, weights, vocabulary))
            sums = [np.add.reduceat(x, piece.first) for x in ((seen > 0).astype(np.int64), base, score)]
            parts.append(pa.table({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(piece.held_out),
                "n_tokens": pa.array(piece.lengths), "n_known": pa.array(sums[0]),
                "train_tokens": pa.array(np.full(len(piece.first), tokens)),
                "base_score": pa.array(sums[1]), "score": pa.array(sums[2])}))
        return pa.concat_tables(parts) if parts else None

    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens (all tokens learned from), base_score (from word counts alone, with
    ``ADDED``) and score, both log10 probabilities of the whole text. Rows for which ``held_out``
    is true are not learned from."""
    held_out = F.coalesce(held_out, F.lit(False))
    deleted = ~held_out & (F.pmod(F.xxhash64("doc_id", F.lit("deleted")), F.lit(DELETED)) == 0)
    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"),
                                deleted.alias("deleted")).mapInArrow(_pieces, PIECES), "pieces")
    length = F.aggregate(F.zip_with("lengths", "held_out", lambda n, out: F.when(out, 0).otherwise(n)),
                         F.lit(0).cast("long"), lambda a, n: a + n)
    every = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    whole, tokens, kept = pieces.agg(
        *[F.coalesce(F.sum(x), F.lit(0)) for x in
          (every, length, F.when(~F.col("deleted"), length))]).first()
    buckets = -(-whole * ORDER // BUCKET) or 1
    shift = max(0, 64 - 20 - int(whole * ORDER).bit_length())

    answers = stored(pieces.mapInArrow(_asking(buckets, shift), ASKED).groupBy("bucket")
                     .applyInArrow(_answered, ANSWERED), "n-gram-counts")
    vocabulary = answers.where((F.col("bucket") < buckets) & F.col("piece").isNull()).agg(
        F.coalesce(F.sum("known"), F.lit(0))).first()[0]

    weights = np.empty((0, 65))
    left_out = pieces.where("deleted")
    asked = answers.join(left_out.select("piece"), "piece", "left_semi")
    for _ in range(ORDER):
        seen = (left_out.groupBy("piece").cogroup(asked.groupBy("piece"))
                .applyInArrow(_ratios(weights, kept, vocabulary, shift), "bucket long, ratio long, n long")
                .groupBy("bucket", "ratio").agg(F.sum("n").alias("n")).toPandas())
        own = mixture_weights(seen["bucket"].to_numpy(np.int64), 2.0 ** (seen["ratio"] / _STEPS),
                              seen["n"].to_numpy(float))
        weights = np.concatenate([weights, own[None]])
    return (pieces.groupBy("piece").cogroup(answers.where("piece is not null").groupBy("piece"))
            .applyInArrow(_scoring(weights, tokens, vocabulary, shift), SCORES))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, scored by a model of those outside a tenth that its id chooses."""
    tenth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(read_table(spark, tables_dir, "documents"), tenth)
