"""Near duplicates, repeated passages and benchmark passages against brute-force versions."""

import itertools
import random
from collections import Counter

import numpy as np

from kassa.llm import decontamination, near_duplicates, repeated_passages
from tests.llm.cases import documents, odd_texts, prose, shingles, words


def edited(own, seed, edits):
    draw, own = random.Random(seed), list(own)
    for _ in range(edits):
        own[draw.randrange(len(own))] = "edited"
    return " ".join(own)


def similar(a, b):
    a, b = shingles(a), shingles(b)
    return bool(a and b) and sum((a & b).values()) >= 0.8 * sum((a | b).values())


def test_signatures_estimate_weighted_similarity():
    draw, errors = np.random.default_rng(0), []
    for _ in range(60):
        n = draw.integers(3, 60)
        value = draw.integers(1, 1 << 62, n).astype(np.uint64)
        a, b = draw.integers(1, 40, n), draw.integers(1, 40, n)
        b = np.where(draw.random(n) < 0.6, a, b)
        got = near_duplicates.signatures(np.repeat([0, 1], n), np.tile(value, 2),
                                         np.concatenate([a, b]), 2, 1024)
        errors.append((got[0] == got[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.006 and np.std(errors) < 0.03


def test_groups_are_all_that_links_connect(spark):
    texts = odd_texts()
    for g in range(12):
        own = prose(g, 60 + 20 * g)
        texts += [(100 * g + 100 + i, edited(own, i, i % 5)) for i in range(12)]
    texts.append((5000, edited(prose(0, 60), 0, 0).upper() + "!"))
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(range(len(texts)), 2):
        if similar(texts[a][1], texts[b][1]):
            root[find(b)] = find(a)
    groups = {}
    for i, (doc, _) in enumerate(texts):
        groups.setdefault(find(i), []).append(doc)
    want = Counter((doc, min((d for d in g if d is not None), default=None))
                   for g in groups.values() for doc in g)
    assert Counter((r["doc_id"], r["group_id"]) for r in rows) == want
    assert sum(r["keep"] for r in rows) == len(groups)
    kept = near_duplicates.one_of_each_group(documents(spark, texts))
    assert kept.count() == len(groups)


def test_repeated_passages(spark):
    passage, short = prose(50, 70), prose(51, 49)
    texts = odd_texts() + [
        (20, " ".join(prose(2, 90) + passage + prose(3, 10))), (21, " ".join(passage + prose(4, 80))),
        (22, " ".join(prose(5, 40) + passage[5:60])), (23, " ".join(short + prose(6, 60))),
        (24, " ".join(prose(7, 60) + short)), (25, " ".join(passage + prose(8, 3) + passage))]
    texts += [(30 + i, " ".join(prose(9, 300))) for i in range(20)]
    seen = Counter(tuple(own[i : i + 50]) for _, t in texts for own in [words(t)]
                   for i in range(len(own) - 49))
    want = Counter()
    for doc, text in texts:
        own = words(text)
        places = [i for i in range(len(own) - 49) if seen[tuple(own[i : i + 50])] > 1]
        for _, run in itertools.groupby(enumerate(places), lambda x: x[1] - x[0]):
            run = [place for _, place in run]
            want[doc, run[0], run[-1] - run[0] + 50] += 1
    rows = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    assert Counter(map(tuple, rows)) == want and (23, 0, 49) not in want


def test_benchmark_passages(spark, monkeypatch):
    items = [(i, " ".join(prose(200 + i, 8 + 3 * i))) for i in range(9)]
    items += [(20, None), (21, ""), (22, "lone"), (None, "no id"), (0, items[0][1])]
    texts = odd_texts() + [(100 + i, " ".join(prose(i, 50)) + " " + items[i % 9][1].upper() + ". lone")
                           for i in range(30)]
    texts += [(200, " ".join(words(items[8][1])[3:14])), (201, " ".join(words(items[8][1])[3:12]))]
    windows = {}
    for item, text in items:
        own = words(text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own and item is not None else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add(str(item))
    want = Counter()
    for doc, text in texts:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(own[i : i + size])]
        want[doc, len(own), tuple(sorted(hit)), tuple(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    for per_pass in (100_000, 4):  # in one pass, and in several that add up
        monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", per_pass)
        rows = decontamination.find_passages(docs, benchmark).collect()
        assert Counter((r["doc_id"], r["_words"], tuple(r["_hits"]), tuple(r["_items"]))
                       for r in rows) == want
    clean = decontamination.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(
        n for (*_, hit, _), n in want.items() if not hit)
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == len(texts)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert near_duplicates.one_of_each_group(none).count() == 0
    assert repeated_passages.repeated_passages(none).count() == 0
