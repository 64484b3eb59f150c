"""Find passages of benchmark items in documents: an exact set join with a rarity prefix.

An item is looked for through its windows: every run of ``WINDOW`` consecutive words, or all its
words if it has fewer. A document that holds a window holds each of its words, so it is enough to
start from one of them, and the rarest makes the fewest candidates. How often a word occurs is
counted over all documents. A candidate then has to fit into the document at the place the word has
in the window, and all its words are compared.

Words are runs of ASCII letters and digits and of characters beyond ASCII; A-Z count as a-z. Texts
that are null or without words hold nothing and are hit by nothing. Rows that repeat a document id
are judged one by one; items without an id are left out, and items that share an id count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import read_table, text_column
from kassa.llm.words import Words, blocks, words_of

WINDOW = 10
# Items per pass over the documents. A pass holds its items' windows in memory, about 100 bytes for
# each word of theirs; more items make more passes, each of which adds to what the last one found.
ITEMS_PER_PASS = 100_000


class Windows:
    """The distinct windows of some items, found through the rarest word of each."""

    def __init__(self, items: list[tuple[str, str]]):
        names, texts = zip(*items) if items else ((), ())
        words = words_of(pa.array(texts, pa.large_string()))
        self.names = np.array(names, object)
        self.vocabulary = np.unique(words.hashes)
        size = np.minimum(words.counts, WINDOW)
        number = np.where(size, words.counts - size + 1, 0)
        self.item = np.repeat(np.arange(len(texts)), number)
        self.size = size[self.item]
        inner = np.arange(len(self.item)) - np.repeat(np.cumsum(number) - number, number)
        begin = words.first[self.item] + inner
        at = np.minimum(begin[:, None] + np.arange(WINDOW), max(len(words.hashes) - 1, 0))
        self.words = words.hashes[at] if len(at) else np.empty((0, WINDOW), np.uint64)

    def order(self, counts: dict[int, int]) -> Windows:
        """Sort the windows by their rarest word, so that a word leads to its windows."""
        seen = np.array([counts.get(w, 0) for w in self.vocabulary.tolist()], np.int64)
        rarity = seen[np.searchsorted(self.vocabulary, self.words)] if len(self.words) else \
            np.empty((0, WINDOW), np.int64)
        rarity[np.arange(WINDOW) >= self.size[:, None]] = np.iinfo(np.int64).max
        self.offset = rarity.argmin(1) if len(rarity) else np.empty(0, np.int64)
        key = self.words[np.arange(len(self.words)), self.offset]
        by_key = np.argsort(key, kind="stable")
        self.key = key[by_key]
        for name in ("item", "size", "words", "offset"):
            setattr(self, name, getattr(self, name)[by_key])
        return self

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of every occurrence of a window in the texts."""
        low = np.searchsorted(self.key, words.hashes, "left")
        found = np.searchsorted(self.key, words.hashes, "right") - low
        at = np.flatnonzero(found)
        times = found[at]
        window = np.repeat(low[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
        place = np.repeat(at, times)
        text = np.searchsorted(words.first, place, "right") - 1
        begin = place - self.offset[window]
        fits = (begin >= words.first[text]) & (begin + self.size[window] <= words.first[text + 1])
        begin, window = begin[fits], window[fits]
        for step in range(WINDOW):
            last = np.minimum(begin + step, len(words.hashes) - 1)
            same = (step >= self.size[window]) | (words.hashes[last] == self.words[window, step])
            begin, window = begin[same], window[same]
        return begin, window


def _counted(vocabulary: np.ndarray):
    """How often each word of ``vocabulary`` occurs in a task's documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            texts = text_column(batch)
            for a, b in blocks(texts):
                hashes = words_of(texts[a:b]).hashes
                at = np.searchsorted(vocabulary, hashes)
                at[vocabulary[np.minimum(at, len(vocabulary) - 1)] != hashes] = len(vocabulary)
                counts += np.bincount(at, minlength=len(counts))
        yield pa.record_batch([pa.array(vocabulary.view(np.int64)), pa.array(counts[:-1])],
                              ["word", "seen"])

    return run


def _marked(windows, columns: list[str]):
    """Add to each document the words hit by these windows and the items they belong to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = windows.value
        for batch in batches:
            texts = text_column(batch)
            n_words, hits, items = [], [], []
            before = zip(batch.column("_hits").to_pylist(), batch.column("_items").to_pylist())
            for a, b in blocks(texts):
                words = words_of(texts[a:b])
                begin, window = index.find(words)
                edge = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(edge, begin, 1)
                np.add.at(edge, begin + index.size[window], -1)
                hit = np.cumsum(edge)[:-1] > 0
                text = np.searchsorted(words.first, begin, "right") - 1
                found: dict[int, set] = {}
                for t, item in set(zip(text.tolist(), index.item[window].tolist())):
                    found.setdefault(t, set()).add(index.names[item])
                places = np.flatnonzero(hit)
                cuts = np.searchsorted(places, words.first)
                for t, (old_hits, old_items) in zip(range(b - a), before):
                    own = places[cuts[t] : cuts[t + 1]] - words.first[t]
                    hits.append(np.union1d(own, old_hits) if old_hits else own)
                    items.append(sorted(found.get(t, set()) | set(old_items)))
                n_words += words.counts.tolist()
            made = {"_words": pa.array(n_words, pa.int64()),
                    "_hits": pa.array(hits, pa.list_(pa.int32())),
                    "_items": pa.array(items, pa.list_(pa.string()))}
            yield pa.record_batch([made.get(c, batch.column(c) if c in batch.schema.names else None)
                                   for c in columns], columns)

    return run


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with three more columns: _words, the number of words of the text; _hits, the places
    (from 0) of the words inside benchmark windows; _items, the ids of the items found, sorted."""
    spark = docs.sparkSession
    schema = docs.withColumns({"_words": F.lit(0).cast("long"),
                               "_hits": F.lit(None).cast("array<int>"),
                               "_items": F.lit(None).cast("array<string>")}).schema
    marked = docs.withColumns({"_hits": F.array().cast("array<int>"),
                               "_items": F.array().cast("array<string>")})
    columns = schema.fieldNames()
    part: list[tuple[str, str]] = []

    def passed(marked: DataFrame) -> DataFrame:
        windows = Windows(part)
        counts = {}
        if len(windows.vocabulary):
            seen = docs.select("text").mapInArrow(_counted(windows.vocabulary),
                                                  "word long, seen long")
            counts = {row["word"] % (1 << 64): row["seen"]
                      for row in seen.groupBy("word").agg(F.sum("seen").alias("seen")).collect()}
        return marked.mapInArrow(_marked(spark.sparkContext.broadcast(windows.order(counts)),
                                         columns), schema)

    named = items.where("item_id is not null").select(F.col("item_id").cast("string"), "text")
    for row in named.toLocalIterator():
        part.append((row[0], row[1] or ""))
        if len(part) == ITEMS_PER_PASS:
            marked = passed(marked)
            part.clear()
    return passed(marked) if part or "_words" not in marked.columns else marked


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages and a digest of the items found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.size("_hits").cast("long")
    return found.select(
        "doc_id", F.col("_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no passage of a benchmark item, as they came."""
    rows = docs.select("text", F.struct(*docs.columns).alias("_row"))
    return find_passages(rows, items).where(F.size("_hits") == 0).select("_row.*")
