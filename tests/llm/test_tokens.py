"""Token files and packing give back exactly the tokenizer's own ids."""

import os
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from kassa.llm import encoding, packing, token_files
from kassa.llm.tables import tokenizer_path
from tests.llm.cases import documents, odd_texts, prose


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_of_many_scripts_have_the_tokenizer_s_ids(ids_of):
    encode = encoding.encoder(tokenizer_path(None)).encode
    known = ["ΟΔΟΣ", "ΟΔΟΣ.", "হয়", "হয়.", "क़लम", "שׁלום,", "J\u030cJ\u030c", "İstanbul", "e\u0301", "ﬁn",
             "Ǆ", "ǅ", "K", "Å", "가", "ᄀ\u1161", "ẞ", "ŉ", "a\u0345", "Ω'S", "ΑΣ ΑΣΑ Σ"]
    draw = random.Random(3)
    blocks = [range(0x41, 0x250), range(0x370, 0x530), range(0x590, 0x700), range(0x900, 0xE00),
              range(0x1E00, 0x2000), range(0x2C00, 0x2E00), range(0xA720, 0xA800),
              range(0xFB00, 0xFB50), range(0x10400, 0x10450), range(0x300, 0x370)]
    for _ in range(20_000):
        block = draw.choice(blocks)
        word = "".join(chr(draw.choice(block)) for _ in range(draw.randint(1, 5)))
        known.append(word + draw.choice(["", "", ".", "!?", "'s", " Σ", "\u0301"]))
    wrong = [w for w in known if np.frombuffer(encode(w), "<u4").tolist() != ids_of(w)]
    assert not wrong, wrong[:20]


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_token_files_hold_all_ids_in_document_order(spark, scratch_dir, ids_of):
    texts = odd_texts() + [(100 + i, " ".join(prose(i, i)) + ".") for i in range(60)]
    manifest = token_files.write_token_files(documents(spark, texts), scratch_dir, shards=4)
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r["start"])
    want = [(token_files.NO_ID if i is None else i, ids_of(t) + [1]) for i, t in texts]
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in rows) == Counter(
        (i, len(ids), crc(ids)) for i, ids in want)
    assert [r["doc_id"] for r in rows] == sorted(i for i, _ in want)
    starts = np.cumsum([0, *(r["n_tokens"] for r in rows)])
    assert [r["start"] for r in rows] == starts[:-1].tolist()
    one = manifest.first()
    tokens, pairs = token_files.open_shard(one["folder"], one["shard"], one["width"])
    assert isinstance(tokens, np.memmap) and len(pairs) == one["n_docs"]


def test_empty_table(spark, scratch_dir):
    none = documents(spark, [])
    assert token_files.read_token_files(
        token_files.write_token_files(none, scratch_dir, shards=2)).count() == 0
    assert packing.pack_documents(none).count() == 0


def test_packing_keeps_every_token_and_fills_sequences(spark, ids_of):
    texts = odd_texts() + [(100 + i, " ".join(prose(i, 9 * i))) for i in range(60)]
    rows = packing.pack_documents(documents(spark, texts)).collect()
    want = Counter()
    for i, text in texts:
        ids = ids_of(text) + [0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at : at + 2048]
            want[i, piece, at, len(part), crc(part)] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"])
                   for r in rows) == want
    ends: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]] and crc(
            np.frombuffer(r["ids"], "<u4").tolist()) == r["ids_crc32"]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 2048
    assert len(ends) <= -(-sum(ends.values()) // 2048) + 1


def best_fit_decreasing(lengths, size):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(size - length)
    return len(rooms)


def fewest(lengths, size):
    """The optimum, by trying every place for every piece."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j in range(len(rooms)):
            if rooms[j] >= lengths[i]:
                place(i + 1, [*rooms[:j], rooms[j] - lengths[i], *rooms[j + 1 :]])
        place(i + 1, [*rooms, size - lengths[i]])

    place(0, [])
    return best


def test_plans_hold_every_piece_and_fixed_sets_cost_nothing():
    draw = random.Random(1)
    for _ in range(300):
        size = draw.choice([10, 20, 50])
        lengths = [draw.randint(1, size) for _ in range(draw.randint(0, 80))]
        groups = packing.plan(Counter(lengths), size)
        held: Counter = Counter()
        for times, parts in groups:
            assert sum(length * each for length, each in parts) <= size
            for length, each in parts:
                held[length] += times * each
        assert held == Counter(lengths)
        assert sum(times for times, _ in groups) <= best_fit_decreasing(lengths, size) + 1
    for _ in range(150):
        lengths = sorted((draw.randint(1, 12) for _ in range(7)), reverse=True)
        left = Counter(lengths)
        fixed = sum(times for times, _ in packing._dominating(left, 12))
        assert fixed + fewest(sorted(left.elements(), reverse=True), 12) == fewest(lengths, 12)
