"""Fingerprints against a bit-by-bit version, links against all pairs."""

import random

import numpy as np
import pytest
import xxhash

from regmarket.llm import simhash
from regmarket.llm.components import smallest_reachable


def slow_fingerprint(text, size=3):
    words = text.lower().split(" ") if text.strip() else []
    grams = [" ".join(words[n:n + size]) for n in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram.encode(), 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """{node: smallest reachable node} by plain search."""
    root = {}
    for start in sorted(nodes):
        queue = [start] if start not in root else []
        while queue:
            node = queue.pop()
            if node not in root:
                root[node] = start
                queue += [other for other in nodes if other not in root and linked(node, other)]
    return root


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 50, 700])
def test_fingerprint(prose, count):
    text = prose(count, seed=count)
    assert simhash.simhash(text.encode()) == slow_fingerprint(text)


def close_numbers(rng, groups, size, flips=2):
    found = set()
    for _ in range(groups):
        value = rng.getrandbits(64)
        for _ in range(size):
            found.add(value)
            for _ in range(rng.randint(0, flips)):
                value ^= 1 << rng.randrange(64)
    return sorted(found)


@pytest.mark.parametrize("groups,size", [(1, 2), (3, 9), (2, 400), (150, 3)])
def test_bucket_links_connect_what_is_close(groups, size):
    values = close_numbers(random.Random(size), groups, size)
    a, b = simhash.bucket_links(np.array(values, np.uint64), 3)
    assert len(a) < len(values)
    root = components(values, lambda x, y: (x ^ y).bit_count() <= 3)
    got = {value: value for value in values} | dict(zip(a.tolist(), b.tolist(), strict=True))
    groups_of = lambda mapping: sorted(sorted(v for v in values if mapping[v] == r) for r in set(mapping.values()))
    assert groups_of(got) == groups_of(root)


@pytest.mark.parametrize("limit", [8, 20_000])
def test_linked_fingerprints_equal_all_pairs(spark, limit):
    values = close_numbers(random.Random(5), 12, 40, flips=3) + [0, 1, 2**63, 2**64 - 1]
    signed = {value - (1 << 64) if value >> 63 else value for value in values}
    frame = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    got = {row.node: row.root for row in smallest_reachable(simhash.linked_fingerprints(frame, 3, limit)).collect()}
    root = components(signed, lambda x, y: ((x ^ y) & (2**64 - 1)).bit_count() <= 3)
    assert {value: got.get(value, value) for value in signed} == root


def test_chain_ends_at_its_smallest_node(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(60)] + [(100, 200), (7, 7)], "a long, b long")
    got = {row.node: row.root for row in smallest_reachable(links).collect()}
    assert got == {n: 0 for n in range(1, 61)} | {200: 100}


def test_rows_of_every_kind(spark, prose):
    text = prose(300, seed=1)
    near = text.replace(text.split()[100], "changed")
    rows = [(5, text, "x"), (3, text, "x"), (9, near, "y"), (1, prose(300, seed=2), None), (4, None, None),
            (2, " \t\n", None), (None, text, "z"), (3, text, "x"), (8, "only", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.component_members(frame).collect()),
                 key=lambda pair: (pair[0] is None, pair))
    linked = (slow_fingerprint(text) ^ slow_fingerprint(near)).bit_count() <= 3
    assert got == [(1, 1), (2, 2), (3, 3), (3, 3), (4, 2), (5, 3), (8, 8), (9, 3 if linked else 9), (None, 3)]
    assert simhash.component_members(frame.limit(0)).collect() == []
    kept = simhash.one_of_each(frame)
    assert kept.columns == frame.columns
    wanted = [1, 2, 3, 8] if linked else [1, 2, 3, 8, 9]
    assert sorted(row.doc_id for row in kept.collect()) == wanted
    assert simhash.one_of_each(frame.where("doc_id is null")).count() == 1
    assert simhash.one_of_each(frame.limit(0)).count() == 0
