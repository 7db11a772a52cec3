"""The source audit against a plain version, and the transducer against a sorted list."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regmarket.llm import divergence
from regmarket.llm.transducer import Transducer

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string"


def plain_audit(rows, least, top):
    """The audit in plain Python with unbounded whole numbers."""
    rows = [tuple(value or "" for value in row[1:]) for row in rows]
    found = set()
    for lang in {row[1] for row in rows}:
        texts = [(TERM.findall(text.translate(LOWER)), source) for text, of, source in rows if of == lang]
        held = Counter(term for terms, _ in texts for term in set(terms))
        kept = [term for term, times in held.items() if times >= least]

        def shares(counts, kept=kept):
            total = sum(counts[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10**9 * (counts[term] + 2) // total for term in kept}
        usual = shares(Counter(term for terms, _ in texts for term in terms))
        counts = {source: Counter(term for terms, of in texts if of == source for term in terms) for _, source in texts}
        each = {source: shares(one) for source, one in counts.items()}
        for source, p in each.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other.encode()) for other, q in each.items() if other != source]
            terms = [(-((p[t] - usual[t]) ** 2 // (p[t] + usual[t])), t.encode()) for t in kept if counts[source][t] and p[t] > usual[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


def made_up(n, seed, sources=("a", "b", "é", "", None, "only here")):
    rng = random.Random(seed)
    words = ["the", "The", "over", "ÜBER", "über", "naïve", "x1y", "don't", "日本", "rare" * 40, *[f"w{chr(97 + k)}" for k in range(20)]]
    return [(k, rng.choice([None, "", "12 !", *[" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(9)]]),
             rng.choice(["en", "fr", None, ""]), rng.choice(sources)) for k in range(n)]


@pytest.mark.parametrize(("tile_terms", "tile_sources", "block"), [(4096, 64, 250_000), (3, 2, 5)])
def test_equals_the_plain_audit(spark, monkeypatch, tile_terms, tile_sources, block):
    monkeypatch.setattr(divergence, "TILE_TERMS", tile_terms)
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile_sources)
    monkeypatch.setattr(divergence.transducers, "__defaults__", (block,))
    rows = [*made_up(300, 5), (900, "alone", "de", "a"), (901, None, "de", "b"), (902, "", "it", None)]
    documents = spark.createDataFrame(rows, SCHEMA).select("*", F.lit("x").alias("place"), F.lit("x").alias("share"))
    got = [tuple(row) for row in divergence.source_divergence(documents).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(rows, 10, 10)


def test_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_of_huge_counts(spark):
    """Counts beyond the range in which a product with a billion fits 64 bits."""
    row = spark.createDataFrame([(3 * 10**12 + 1, 7 * 10**12, 10**6)], "count long, words long, terms long")
    assert row.select(divergence.share("count", "words", "terms")).first()[0] == 1 + 10**9 * (3 * 10**12 + 3) // (7 * 10**12 + 2 * 10**6)


def test_transducer_gives_ordinals():
    rng = random.Random(4)
    terms = sorted({bytes(rng.choices(b"abc\xc3\xa9", k=rng.randint(1, 9))) for _ in range(3000)} | {b"", b"a" * 5000})
    built = Transducer.from_bytes(Transducer.build(terms).to_bytes())
    assert built.ordinals(terms).tolist() == list(range(len(terms)))
    others = [b"d", b"a" * 4999, b"a" * 5001, b"abcx", b"\xc3" * 20]
    assert built.ordinals(others).tolist() == [terms.index(one) if one in terms else -1 for one in others]


def test_transducer_is_minimal():
    """Sixteen terms with equal halves need one state per place, not one per term."""
    terms = sorted(a + b + c + d for a in (b"a", b"b") for b in (b"c", b"d") for c in (b"e", b"f") for d in (b"g", b"h"))
    assert len(Transducer.build(terms).final) == 5
    empty = Transducer.build([])
    assert empty.ordinals([b"", b"a"]).tolist() == [-1, -1] and empty.ordinals([]).tolist() == []
