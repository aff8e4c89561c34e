"""Retrieval packing: round trips, BM25 against its formula, and related texts side by side."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import tokenizers

from reelsim.llm import byte_bpe, retrieval_packing

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
LIBRARY = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("space", ["\x0b", "\xa0", "　", " ", "\n"])
def test_very_long_white_space(space):
    for tail in ("", "x", "<|endoftext|>", " x"):
        text = "a" + space * 1_100_000 + tail + space * 3
        assert byte_bpe.token_ids(byte_bpe.byte_bpe(RANKS), text).tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def packed(spark, texts, capacity=64):
    docs = spark.createDataFrame([(i if t != "no id" else None, t, 1, "k", b"i") for i, t in enumerate(texts)], "doc_id long, text string, task int, key string, ids binary")
    tokens = retrieval_packing.document_tokens(docs, RANKS).checkpoint()
    return retrieval_packing.pack_related(tokens, capacity).collect()


def test_every_id_has_one_place_and_windows_are_full(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "same", "same", "no id", "<|endoftext|>", "日本 \U0001f600", "long " * 3000]
    texts += [" ".join(rng.choice(["sun", "moon", "tide", "oak", "elm"]) for _ in range(rng.randint(1, 90))) for _ in range(700)]
    rows, found, windows = packed(spark, texts), {}, {}
    for r in rows:
        found.setdefault(r.doc_id, []).append(r)
        windows.setdefault(r.sequence_id, []).append(r)
        assert len(r.ids) == 4 * r.length
    for i, text in enumerate(texts):
        pieces = sorted(found[i if text != "no id" else None], key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == LIBRARY.encode(text or "", add_special_tokens=False).ids + [0] and pieces[0].doc_tokens == len(ids)
    sizes = []
    for pieces in windows.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        sizes.append(sum(r.length for r in pieces))
    assert max(sizes) == 64 and all(s.bit_count() == 1 for s in sizes)
    assert sum(s < 64 for s in sizes) <= 6 * 4  # six smaller powers of two in each of four tasks at most
    assert packed(spark, []) == []


def test_scores_follow_the_formula():
    rng = np.random.default_rng(4)
    docs = [rng.zipf(1.5, rng.integers(1, 60)).clip(0, 500).astype("<u2") for _ in range(80)]
    having = Counter(t for d in docs for t in set(d.tolist()))
    mean = sum(map(len, docs)) / len(docs)
    weights = retrieval_packing.TermWeights(np.array([having[t] for t in range(600)]), len(docs), mean)
    index = retrieval_packing.Index(docs, weights)
    for query in docs[:10]:
        want = []
        for doc in docs:
            times, total = Counter(doc.tolist()), 0
            for t in set(query.tolist()) & set(times):
                rarity = max(0, math.log((len(docs) - having[t] + 0.5) / (having[t] + 0.5)))
                total += rarity * times[t] * 2.2 / (times[t] + 1.2 * (0.25 + 0.75 * len(doc) / mean))
            want.append(total)
        assert np.allclose(index.scores(weights.of(query)[0]), want)


def test_related_documents_share_windows(spark):
    rng = random.Random(5)
    topics = [[f"{a}{b}{c}" for b in "aeiou" for c in "lmnr"] for a in "bdfgkpst"]
    texts = [" ".join(rng.choice(topics[i % 8]) for _ in range(30)) for i in range(800)]
    windows = {}
    for r in packed(spark, texts, 256):
        windows.setdefault(r.sequence_id, set()).add(r.doc_id % 8)
    assert sum(len(w) == 1 for w in windows.values()) > 0.8 * len(windows)
