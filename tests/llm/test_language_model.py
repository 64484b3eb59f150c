"""Scores equal those of a plain model over dictionaries, and words in familiar order score better."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kassa.llm import language_model
from tests.llm.cases import documents, odd_texts

_LOWER = {i: i + 32 for i in range(65, 91)}


def tokens_of(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER)), None]


def grams(tokens, order):
    padded = ["<s>"] * (order - 1) + tokens
    return [tuple(padded[i : i + order]) for i in range(len(tokens))]


class PlainModel:
    """The same mixture, with exact ratios in the search for its weights."""

    def __init__(self, learned, left_out, vocabulary):
        self.vocabulary, self.weights = vocabulary, []
        self.count(learned)
        for order in range(1, language_model.ORDER + 1):
            seen = []
            for text in left_out:
                level = list(self.seen(text))[order - 1]
                for lower, (n, context) in zip(self.chances(text), level):
                    if context:
                        seen.append((context.bit_length(), n / context / lower))
            own = {}
            for bucket in {b for b, _ in seen}:
                ratios, w = [r for b, r in seen if b == bucket], 0.5
                for _ in range(language_model.ROUNDS):
                    w = (sum(w * r / (w * r + 1 - w) for r in ratios) + 1) / (len(ratios) + 2)
                own[bucket] = w
            self.weights.append(own)

    def count(self, texts):
        self.n = [Counter(g for t in texts for g in grams(t, k))
                  for k in range(1, language_model.ORDER + 1)]
        self.texts, self.tokens = len(texts), sum(map(len, texts))

    def seen(self, text):
        """For each order, the counts of each token's n-gram and of its context."""
        for order, own in enumerate(self.n):
            seen = [own[g] for g in grams(text, order + 1)]
            yield list(zip(seen, [self.texts, *before[:-1]] if order else [self.tokens] * len(text)))
            before = seen

    def chances(self, text):
        out = [1 / (self.vocabulary + 1)] * len(text)
        for own, level in zip(self.weights, self.seen(text)):
            for i, (n, context) in enumerate(level):
                if context:
                    w = own.get(context.bit_length(), 0.5)
                    out[i] = w * n / context + (1 - w) * out[i]
        return out


@pytest.mark.parametrize("bucket", [language_model.BUCKET, 500])
def test_scores_equal_a_plain_model(spark, monkeypatch, bucket):
    monkeypatch.setattr(language_model, "BUCKET", bucket)
    draw = random.Random(4)
    habits = {w: draw.sample("abcdefghij", 3) for w in "abcdefghij"}

    def text():
        out = [draw.choice("abcdefghij")]
        for _ in range(draw.randint(0, 30)):
            out.append(draw.choice(habits.get(out[-1], "abcdefghij")) if draw.random() < 0.9 else f"x{draw.random()}")
        return " ".join(out)

    texts = odd_texts() + [(100 + i, text()) for i in range(300)] + [(500, "A b\x00 \x0bC\x1c")]
    docs = documents(spark, texts).repartition(5)
    got = language_model.score_texts(docs, F.col("doc_id") % 7 == 0).collect()
    assert len(got) == len(texts)

    left_out = {r[0] for r in docs.where(
        f"pmod(xxhash64(doc_id, 'deleted'), {language_model.DELETED}) = 0").select("doc_id").collect()}
    train = [(i, tokens_of(t)) for i, t in texts if i is None or i % 7]
    words = Counter(w for _, t in train for w in t)
    total, known = sum(words.values()), len(words)
    model = PlainModel([t for i, t in train if i not in left_out],
                       [t for i, t in train if i in left_out], known)
    model.count([t for _, t in train])
    want = []
    for i, text in texts:
        own = tokens_of(text)
        base = sum(math.log10((words[w] + 0.1) / (total + 0.1 * (known + 1))) for w in own)
        want.append((i or -1, i is not None and i % 7 == 0, len(own), sum(w in words for w in own),
                     total, base, sum(map(math.log10, model.chances(own)))))
    rows = sorted((r["doc_id"] or -1, *r[1:]) for r in got)
    for mine, plain in zip(rows, sorted(want), strict=True):
        assert mine[:5] == plain[:5]
        assert mine[5] == pytest.approx(plain[5], abs=1e-6)
        assert mine[6] == pytest.approx(plain[6], rel=5e-3, abs=1e-2)


def test_unseen_texts_in_familiar_order_score_better(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(200)]

    def text(ordered):
        at, out = draw.randrange(200), []
        for _ in range(100):
            out.append(words[at])
            at = (at + draw.randint(1, 2)) % 200 if ordered else draw.randrange(200)
        return " ".join(out)

    texts = [(i, text(True)) for i in range(1, 200)] + [(1000, text(True)), (2000, text(False))]
    rows = {r["doc_id"]: r for r in language_model.score_texts(
        documents(spark, texts), F.col("doc_id") >= 1000).collect()}
    assert rows[1000]["score"] > rows[1000]["base_score"] + 100
    assert rows[1000]["score"] > rows[2000]["score"] + 100


def test_empty_table_and_nothing_to_learn_from(spark):
    docs = documents(spark, [(1, "a b")])
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
    row = language_model.score_texts(docs, F.lit(True)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert row["score"] == pytest.approx(0)
