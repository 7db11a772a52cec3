"""Counts and base scores against plain counting; the mixture must be better on held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from regmarket.llm import perplexity


@pytest.fixture()
def stories():
    """Texts in which every word depends on the one before, made up for the test."""
    rng = random.Random(1)
    after = {n: [rng.randrange(200) for _ in range(4)] for n in range(200)}
    rows = []
    for key in range(400):
        word, words = rng.randrange(200), []
        for _ in range(rng.randint(1, 90)):
            words.append(f"W{word}é" if rng.random() < 0.98 else f"rare{rng.randrange(10**6)}")
            word = rng.choice(after[word])
        rows.append((key, " ".join(words), "x"))
    return rows + [(900, None, "x"), (901, "", "x"), (902, "Unseen \x0b words", "x"), (None, "w1é", "x"), (5, "w1é", "x")]


@pytest.mark.parametrize("chunk_bytes", [2000, 5_000_000])
def test_scores(spark, tmp_path, stories, chunk_bytes, monkeypatch):
    monkeypatch.setattr(perplexity, "CHUNK_BYTES", chunk_bytes)
    spark.createDataFrame(stories, "doc_id long, text string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    got = perplexity.document_scores(spark, str(tmp_path)).collect()
    assert len(got) == len(stories)
    tokens = {}
    for key, text, _ in stories:
        tokens.setdefault(key, []).append([*(text or "").lower().split(), None])
    held = {key: key is None or zlib.crc32(str(key).encode()) % 7 == 2 for key in tokens}
    counts = Counter(token for key, texts in tokens.items() if not held[key] for one in texts for token in one)
    total = sum(counts.values())
    better, length = 0.0, 0
    for row in got:
        assert row.held_out == held[row.doc_id] and row.train_tokens == total
        found = [(len(one), sum(counts[t] > 0 for t in one), sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in one))
                 for one in tokens[row.doc_id]]
        assert any((row.n_tokens, row.n_known) == one[:2] and row.base_score == pytest.approx(one[2]) for one in found)
        assert -400 < row.score < 0
        if row.held_out:
            better, length = better + row.score - row.base_score, length + row.n_tokens
    assert better / length > 0.5


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, True, "a b")], "key long, held_out boolean, text string")
    row, = perplexity.scored(docs).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert perplexity.scored(docs.limit(0)).collect() == []


@pytest.mark.parametrize("kind", [np.uint32, np.uint64])
def test_numbers_survive_packing(kind):
    values = np.array([0, 1, 255, 2**31, 7, 7], kind)
    assert (perplexity.unsqueeze(perplexity.squeeze(values), kind) == values).all()
    assert len(perplexity.unsqueeze(perplexity.squeeze(values[:0]), kind)) == 0
