"""Score the quality of texts with word vectors from random indexing and a small network.

Every form of word - its letters, capitals, digits and marks in short, such as "Aa." or "a***" - has
a fixed random vector. The vector of a word, and of a form, sums those of the forms around it in
labelled texts, so words that keep the same company are alike. A text is the mean vector of its
words; words never seen before count by their form, and a word that only repeats the one before it
has a form of its own. A network of two layers gives a score, and a temperature, fitted on texts that
the network has not learned from, makes it a probability.

The model is learned from at most ``LABELLED`` labelled documents. Null texts are empty; an empty
text has the mean vector zero and a score like any other. Repeated rows repeat their score. Without
labels of both kinds, all scores are the share of label 1, or 0.5 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import read_table, rows_of, stored, text_column
from kassa.llm.words import Words, blocks, mixed, run_hashes, runs, text_bytes

LABELLED = 8000  # labelled documents to learn from, and
VOCABULARY = 20_000  # words and forms that have a vector, the most frequent ones in them
DIMENSIONS, AROUND = 64, 2
HIDDEN, STEPS, RATE = 24, 1500, 0.01
GOOD = 0.7
_REPEATED = np.uint64(0x5EED)
_ROWS = 1024  # that are scored and handed back at a time
_BYTES = 1 << 17  # of text whose words have their vectors in memory at a time, or one longer text


def _signs() -> tuple[np.ndarray, np.ndarray]:
    """For each byte: itself or 0 for white space; and its sign in a form or 0 for none."""
    symbols = np.arange(256, dtype=np.uint8)
    symbols[:33] = 0
    signs = symbols.copy()
    signs[48:58], signs[65:91], signs[97:123], signs[128:] = ord("0"), ord("A"), ord("a"), 0
    return symbols, signs


_SYMBOLS, _SIGNS = _signs()


def words_and_forms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Hashes of the words between white space, as written, and of their forms."""
    data, places = text_bytes(texts)
    symbols = _SYMBOLS[data]
    begin, end = runs(symbols, places)
    words = run_hashes(symbols, begin, end)
    signs = _SIGNS[data]
    kept = signs != 0
    if len(begin):
        first = np.zeros(len(data), bool)
        first[begin] = True
        kept[1:] &= (signs[1:] != signs[:-1]) | first[1:]
    at = np.concatenate([[0], np.cumsum(kept)])
    forms = run_hashes(signs[kept], at[begin], at[end])
    words = Words(words, np.searchsorted(begin, places))
    same = np.zeros(len(forms), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.first[:-1][words.counts > 0]] = False
    forms[same] = _REPEATED
    return words, forms


def index_vectors(forms: np.ndarray) -> np.ndarray:
    """The fixed random vector of each form: a few entries of 1 or -1."""
    vectors = np.zeros((len(forms), DIMENSIONS), np.float32)
    rows, draw = np.arange(len(forms)), forms
    for _ in range(4):
        draw = mixed(draw + np.uint64(0x9E3779B97F4A7C15))
        vectors[rows, (draw >> np.uint64(8)) % np.uint64(DIMENSIONS)] += np.where(
            draw & np.uint64(1), 1, -1)
    return vectors


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and each form occurs, per block of texts."""
    for batch in batches:
        texts = text_column(batch)
        for a, b in blocks(texts):
            words, forms = words_and_forms(texts[a:b])
            keys, seen = np.unique(np.concatenate([words.hashes, forms]), return_counts=True)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(seen)], ["key", "seen"])


def _company(keys: np.ndarray):
    """The sum of what surrounds each of ``keys`` in a task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(keys), DIMENSIONS))
        for batch in batches:
            texts = text_column(batch)
            for a, b in blocks(texts, _BYTES):
                words, forms = words_and_forms(texts[a:b])
                unique, at = np.unique(forms, return_inverse=True)
                vectors, owner = index_vectors(unique)[at], words.owners()
                near = vectors.copy()
                for step in range(1, AROUND + 1):
                    same = (owner[step:] == owner[:-step])[:, None]
                    near[step:] += vectors[:-step] * same
                    near[:-step] += vectors[step:] * same
                for tokens in (words.hashes, forms):
                    at = np.minimum(np.searchsorted(keys, tokens), len(keys) - 1)
                    known = np.flatnonzero(keys[at] == tokens)
                    known = known[np.argsort(at[known], kind="stable")]
                    own, first = np.unique(at[known], return_index=True)
                    if len(own):
                        sums[own] += np.add.reduceat(near[known], first)
        yield pa.record_batch([pa.array(keys.view(np.int64)),
                               *(pa.array(sums[:, i].copy()) for i in range(DIMENSIONS))],
                              ["key", *(f"v{i}" for i in range(DIMENSIONS))])

    return run


class Vectors(NamedTuple):
    """Word vectors by sorted key; the last row, of zeros, is for unknown keys."""

    keys: np.ndarray
    rows: np.ndarray

    def _find(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, len(self.rows) - 1)

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """The mean vector of each text: half from its words, half from their forms."""
        words, forms = words_and_forms(texts)
        out = np.zeros((len(texts), DIMENSIONS), np.float32)
        full = words.counts > 0
        if full.any() and len(self.keys):
            vectors = self.rows[self._find(words.hashes)] + self.rows[self._find(forms)]
            sums = np.add.reduceat(vectors, words.first[:-1][full])
            out[full] = sums / words.counts[full][:, None]
        return out


def learn_vectors(texts: DataFrame) -> Vectors:
    """Random indexing over ``texts``: vectors of its most frequent words and forms."""
    seen = texts.select("text").mapInArrow(_seen, "key long, seen long")
    frequent = (seen.groupBy("key").agg(F.sum("seen").alias("seen"))
                .orderBy(F.desc("seen"), "key").limit(VOCABULARY).toPandas())
    keys = np.sort(frequent["key"].to_numpy("int64").view(np.uint64))
    if not len(keys):
        return Vectors(keys, np.zeros((1, DIMENSIONS), np.float32))
    names = [f"v{i}" for i in range(DIMENSIONS)]
    company = texts.select("text").mapInArrow(
        _company(keys), "key long, " + ", ".join(f"{v} double" for v in names))
    rows = company.groupBy("key").agg(*(F.sum(v).alias(v) for v in names)).toPandas()
    order = np.argsort(rows["key"].to_numpy("int64").view(np.uint64))
    vectors = rows[names].to_numpy("float32")[order]
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return Vectors(keys, np.vstack([vectors, np.zeros((1, DIMENSIONS), np.float32)]))


class Network(NamedTuple):
    """Two layers over standardised features, and the temperature of the result."""

    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh((features - self.mean) / self.spread @ w1 + b1) @ w2 + b2)[:, 0]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def train_network(features: np.ndarray, labels: np.ndarray, seed: int = 7) -> Network:
    """Fit the layers on four fifths of the rows and the temperature on the others."""
    dims = features.shape[1]
    if len(np.unique(labels)) < 2:
        share = np.clip(labels.mean() if len(labels) else 0.5, 1e-6, 1 - 1e-6)
        layers = (np.zeros((dims, 1)), np.zeros(1), np.zeros((1, 1)),
                  np.array([np.log(share / (1 - share))]))
        return Network(np.zeros(dims), np.ones(dims), layers, 1.0)
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(labels))
    held, own = np.split(order, [len(order) // 5])
    mean, spread = features[own].mean(0), features[own].std(0) + 1e-3
    x, y = (features[own] - mean) / spread, labels[own].astype(float)[:, None]
    layers = [draw.normal(0, dims**-0.5, (dims, HIDDEN)), np.zeros(HIDDEN),
              draw.normal(0, HIDDEN**-0.5, (HIDDEN, 1)), np.zeros(1)]
    slow, square = ([np.zeros_like(p) for p in layers] for _ in range(2))
    for step in range(1, STEPS + 1):
        rows = draw.integers(0, len(x), min(len(x), 256))
        hidden = np.tanh(x[rows] @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3]))) - y[rows]) / len(rows)
        back = error @ layers[2].T * (1 - hidden**2)
        slopes = [x[rows].T @ back + 1e-3 * layers[0], back.sum(0),
                  hidden.T @ error + 1e-3 * layers[2], error.sum(0)]
        for i, slope in enumerate(slopes):
            slow[i] = 0.9 * slow[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope**2
            layers[i] = layers[i] - RATE * slow[i] / (1 - 0.9**step) / (
                np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, spread, tuple(layers), 1.0)
    if not len(held):
        return network
    logits, truth = network.logits(features[held]), labels[held]
    loss = lambda t: np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean()
    return network._replace(temperature=float(min(np.geomspace(0.25, 8, 60), key=loss)))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for judging the model and never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def _features(vectors):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch)
            for a, b in blocks(texts, _BYTES):
                features = vectors.value.pooled(texts[a:b]).astype(float)
                yield pa.record_batch(
                    [batch.column("label")[a:b], pa.array(list(features), pa.list_(pa.float64()))],
                    ["label", "features"])

    return run


def learn_quality(docs: DataFrame, labels: DataFrame) -> tuple[Vectors, Network]:
    """Learn from documents (doc_id, text) whose label (doc_id, quality) isn't held out."""
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()
                          & ~held_out(F.col("doc_id")))
    chosen = (usable.select("doc_id", F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(LABELLED))
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select("label", "text"), "labelled-texts")
    vectors = learn_vectors(texts)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    rows = texts.mapInArrow(_features(shared), "label int, features array<double>").collect()
    rows.sort()  # the same network whatever the order of the tasks
    features = np.array([r["features"] for r in rows]).reshape(len(rows), DIMENSIONS)
    return vectors, train_network(features, np.array([r["label"] for r in rows], int))


def score_quality(docs: DataFrame, model: tuple[Vectors, Network], score: str = "score") -> DataFrame:
    """``docs`` with the probability that its text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c != score]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for batch in rows_of(batches, _ROWS):
            texts = text_column(batch)
            scores = [network.scores(vectors.pooled(texts[a:b])) for a, b in blocks(texts, _BYTES)]
            yield pa.record_batch(
                [*(batch.column(c) for c in columns),
                 pa.array(np.concatenate(scores) if scores else np.empty(0), pa.float64())],
                [*columns, score])

    return docs.select(*columns).mapInArrow(
        run, docs.select(*columns, F.lit(0.0).alias(score)).schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))
