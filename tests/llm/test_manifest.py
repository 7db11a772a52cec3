"""The hash tree over a table against one built plainly in Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from regmarket.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, step string, place string"


def plain_hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return plain_hash(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]])


def plain_tree(hashes):
    """The top of a tree and, per leaf, its (sibling, whether it is on the left) on each level."""
    paths, spots = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for path, spot in zip(paths, spots, strict=True):
            path += [(hashes[spot ^ 1], bool(spot & 1))] if spot ^ 1 < len(hashes) else [(None, False)]
        hashes = [plain_hash(*hashes[at:at + 2]) for at in range(0, len(hashes), 2)]
        spots = [spot // 2 for spot in spots]
    return hashes[0], paths


def plain_manifest(rows):
    """Per row its leaf, subroot, root, the hash of its proof and the whole way up."""
    groups = {}
    for row in sorted(rows, key=lambda row: ((row[2] is not None, (row[2] or "").encode()), row[0], plain_leaf(row))):
        groups.setdefault(row[2], []).append(row)
    tops = {lang: plain_tree([plain_leaf(row) for row in group]) for lang, group in groups.items()}
    root, above = plain_tree([top for top, _ in tops.values()])
    return {row[0]: (plain_leaf(row), tops[lang][0], root, plain_hash(*[one for one, _ in way if one]), way)
            for (lang, group), up in zip(groups.items(), above, strict=True)
            for row, path in zip(group, tops[lang][1], strict=True) for way in [path + up]}


def fold(start, way):
    for sibling, left in way:
        start = plain_hash(sibling, start) if left else plain_hash(start, sibling or "")
    return start


def made_up(sizes, seed=0):
    rng = random.Random(seed)
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    keys = rng.sample(range(100_000), len(langs))
    return [(key, rng.choice([None, "", "a", "ß:-"]), lang, rng.choice([None, 0, 9999]), rng.choice([None, "", "-", "é\n" * 9, "x" * 5000]),
             "x", "y") for key, lang in zip(keys, langs, strict=True)]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 1}, {"en": 700, "de": 256, "é": 257, "": 1, None: 3},
                                   {f"l{n}": 1 + n % 3 for n in range(300)}], ids=len)
def test_equals_a_plain_tree(spark, sizes):
    rows = made_up(sizes)
    documents = spark.createDataFrame(rows, SCHEMA)
    changed = documents.withColumn("n_chars", F.expr("if(doc_id % 3 = 0, n_chars + 1, n_chars)"))
    got = manifest.check_rows(manifest.build_manifest(documents), changed).collect()
    expected, now = plain_manifest(rows), {row[0]: plain_leaf(row) for row in map(tuple, changed.collect())}
    assert len(got) == len(rows)
    for row in got:
        leaf, subroot, root, proof, way = expected[row.doc_id]
        assert (row.leaf, row.subroot, row.root, row.proof_sha256) == (leaf, subroot, root, proof)
        assert row.folded_root == fold(now[row.doc_id], way)
        assert row.verified == (now[row.doc_id] == leaf)


def test_new_missing_and_repeated_rows(spark):
    rows = [*made_up({"en": 40, "fr": 5}), *[(None, None, None, None, None, "", "")] * 3, *[(100_001, "a", "en", 1, "t", "", "")] * 2]
    documents = spark.createDataFrame(rows, SCHEMA)
    known = manifest.build_manifest(documents)
    assert all(row.verified for row in manifest.check_rows(known, documents).collect())
    now = spark.createDataFrame([*rows[1:], (100_002, "new", "en", 1, "", "", "")], SCHEMA)
    found = {row.doc_id: row for row in manifest.check_rows(known, now).collect() if not row.verified}
    assert set(found) == {rows[0][0], 100_002}
    assert found[rows[0][0]].leaf and found[rows[0][0]].folded_root is None and found[100_002].leaf is None


def test_no_rows(spark):
    documents = spark.createDataFrame([], SCHEMA)
    known = manifest.build_manifest(documents)
    assert known.count() == 0 and manifest.check_rows(known, documents).count() == 0
