"""Passages planted with edits are found, and unrelated texts are left alone."""

import random
import tracemalloc

import numpy as np
import pytest

from regmarket.llm import passages


def edited(text, edits, seed):
    rng, chars = random.Random(seed), list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        kind = rng.choice("sid")
        chars[at:at + (kind != "i")] = [] if kind == "d" else [rng.choice("qxz")]
    return "".join(chars)


def distance(a, b):
    """Fewest edits between ``a`` and any part of ``b``, by the full table."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j - 1] + (x != y), before[j] + 1, row[-1] + 1))
    return min(row)


@pytest.mark.parametrize("edits", [0, 1, 5, 9, 14, 30])
def test_found_exactly_within_the_budget(prose, edits):
    item = prose(30, seed=3)
    index = passages.PassageIndex([(1, prose(30, seed=9)), (7, item)])
    inside = edited(item, edits, seed=edits)
    text = f"{prose(40, seed=4)} {inside} {prose(40, seed=5)}"
    found = index.search(text.encode())
    plain = ["".join(map(chr, passages.fold(one.encode())[0])) for one in (item, text)]
    expected = distance(*plain)
    if expected <= index.edits[1]:
        (key, start, end, cost), = found
        assert (key, cost) == (7, expected)
        assert abs(start - text.index(inside)) <= expected + 1 and abs(end - start - len(inside)) <= 2 * expected + 2
    else:
        assert found == []


def test_case_spacing_and_symbols_do_not_hide_a_passage(prose):
    item = "Été " + prose(25, seed=11)
    index = passages.PassageIndex([(2, item)])
    text = "%% ".join(("ß " + item.upper()).split(" "))
    (key, start, end, cost), = index.search(text.encode())
    assert (key, cost, end) == (2, 0, len(text)) and text[start:start + 3] == "ÉTÉ"


def test_repeats_at_both_ends(prose):
    item = prose(25, seed=12)
    found = passages.PassageIndex([(2, item), (3, item)]).search(f"{item} and {item}".encode())
    assert [one[:3] for one in found] == [(key, start, start + len(item)) for key in (2, 3)
                                          for start in (0, len(item) + 5)]


@pytest.mark.parametrize("block_chars", [50, 10_000])
def test_tables(spark, prose, block_chars):
    items = spark.createDataFrame([(1, prose(30, seed=1)), (2, None), (3, "ab"), (4, prose(30, seed=2)), (4, "")],
                                  "item_id long, text string")
    clean = prose(200, seed=8)
    rows = [(10, clean, 1), (11, clean + " " + prose(30, seed=2), 2), (12, None, 3), (13, "", 4),
            (None, prose(30, seed=1), 5), (11, clean + " " + prose(30, seed=2), 2), (14, "word " * 60_000, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    found = passages.contaminated_regions(docs, items, block_chars=block_chars).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.edits) for r in found) == [(0, 1, 0), (11, 4, 0), (11, 4, 0)]
    kept = passages.without_passages(docs, items, block_chars=block_chars)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [10, 12, 13, 14]
    assert passages.contaminated_regions(docs, items.limit(0)).count() == 0
    assert passages.without_passages(docs.limit(0), items).count() == 0


def test_qgrams_depend_on_their_characters_alone():
    chars = np.array([5, 6, 7, 8, 9, 10, 11, 12, 13] * 2, np.uint32)
    grams = passages.qgrams(chars)
    assert len(grams) == 11 and grams[0] == grams[9] and len(set(grams.tolist())) == 9


@pytest.mark.parametrize(("item", "text"), [("ha " * 30, "So they laughed: " + "ha " * 60), ("ha " * 30, "ha " * 31), ("ha " * 30, "a " + "ha " * 29)])
def test_repetitive_passage_at_the_end_of_a_text(item, text):
    found = passages.PassageIndex([(1, item)]).search(text.encode())
    assert found and all(0 <= start < end <= len(text) for _, start, end, _ in found)


def test_periodic_texts_agree_with_the_full_table():
    """Made-up texts of few letters in short periods, which share q-grams on many diagonals."""
    rng, hits = random.Random(6), 0
    for seed in range(300):
        period = "".join(rng.choices("ab", k=rng.randint(1, 6)))
        item = edited((period * 60)[:rng.randint(20, 60)], rng.randint(0, 3), seed)
        text = edited((period * 60)[:rng.randint(10, 120)], rng.randint(0, 12), seed + 1000)
        index = passages.PassageIndex([(1, item)])
        found, expected = index.search(text.encode()), distance(item, text)
        assert bool(found) == (expected <= index.edits[0])
        if found:
            hits += 1
            assert min(one[3] for one in found) == expected and all(0 <= one[1] < one[2] <= len(text) for one in found)
            assert all(distance(item, text[start:end]) == cost for _, start, end, cost in found)
            assert all(a[2] <= b[1] for a, b in zip(found, found[1:], strict=False))
    assert 50 < hits < 290


def test_memory_for_a_million_equal_characters():
    index = passages.PassageIndex([(1, "0" * 1000)])
    tracemalloc.start()
    found = index.search(b"0" * 1_000_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 1000 and peak < 1_000_000_000
