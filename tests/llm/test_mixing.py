"""The mix against targets worked out in plain Python."""

import pytest

from pyspark.sql import functions as F

from regmarket.llm import mixing


def plain_targets(sizes):
    """{source: target} by sharing out the excess until no source is above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {source: (1, 2, 3)[n % 3] for n, source in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in sizes if s not in full)
        above = {s for s in sizes if s not in full and rest * weight[s] / free > 3 * sizes[s]}
        if not above:
            return {s: 3 * sizes[s] if s in full else rest * weight[s] / free for s in sizes}
        full |= above


@pytest.fixture()
def collection(prose):
    rows, key = [], 0
    for source, docs, words in [("a", 300, 90), ("B", 2, 40), (None, 30, 200), ("é", 60, 150), ("empty", 3, 0),
                                ("z", 1, 9000), ("\U0001f600", 40, 31)]:
        for n in range(docs):
            rows.append((key, prose(words, seed=key) if words else ("", None, " \n")[n], source, n))
            key += 1
    return rows


def test_taken_words_meet_the_targets(spark, tmp_path, collection):
    spark.createDataFrame(collection, "doc_id long, text string, source string, size int").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = mixing.source_mix(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows) == [row[0] for row in collection]
    sizes, taken = {}, {}
    for row in rows:
        _, text, source, _ = collection[row.doc_id]
        assert row.size == len((text or "").split()) and 0 <= row.taken <= 3 * row.size
        sizes[source], taken[source] = (before.get(source, 0) + now for before, now in
                                        ((sizes, row.size), (taken, row.taken)))
    targets = plain_targets(sizes)
    for row in rows:
        source = collection[row.doc_id][2]
        assert row.source_size == sizes[source] and row.target == pytest.approx(targets[source])
        assert abs(taken[source] - row.target) <= 1.5 * mixing.BLOCK_WORDS
    again = mixing.source_mix(spark, str(tmp_path))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_every_stretch_of_the_mix_has_its_share(spark, collection):
    docs = spark.createDataFrame(collection, "doc_id long, text string, source string, extra int")
    mix = mixing.mixed_texts(docs.unionAll(docs.limit(5))).collect()
    by_id = {row[0]: (row[1] or "").split() for row in collection}
    for row in mix:
        assert row.text == " ".join(by_id[row.doc_id][row.first_word:row.first_word + row.n_words])
    half = max(row.slot for row in mix) / 2
    for source in ("a", "é", None):
        early, all_words = (sum(row.n_words for row in mix if row.source == source and row.slot <= until)
                            for until in (half, 2 * half))
        assert abs(early - all_words / 2) <= 3 * mixing.BLOCK_WORDS


def test_pieces_keep_line_breaks(spark):
    text = "\n ".join(f"line {n}\tends\n\nhere" for n in range(100))
    mix = mixing.mixed_texts(spark.createDataFrame([(1, f" {text}\n", "a")], "doc_id long, text string, source string"))
    pieces = {row.first_word: row.text for row in mix.collect()}
    at = 0
    for first in sorted(pieces):
        at = text.index(pieces[first], at) + len(pieces[first])
    assert at == len(text) and "".join("".join(pieces[first].split()) for first in sorted(pieces)) == "".join(text.split())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mixed_texts(docs).collect() == []
    blank = spark.createDataFrame([(1, None, None), (1, None, None)], docs.schema)
    sized = mixing.sized_documents(blank, F.lit(0).cast("long"), ["doc_id"])
    assert [row.target for row in mixing.source_targets(sized).collect()] == [0.0]
