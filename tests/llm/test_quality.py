"""Held-out accuracy of the classifier on documents made for the test."""

import random
import zlib

import numpy as np
import pytest

from regmarket.llm import quality


@pytest.fixture()
def labelled(prose):
    rng = random.Random(2)
    rows = []
    for n in range(700):
        good, text = rng.random() < 0.7, prose(rng.randint(5, 120), seed=n)
        spoil = rng.choice((lambda t: t.upper() + "!!", lambda t: t.replace(" ", "%% "), lambda t: (t.split()[0] + " ") * 50))
        rows.append((n, text if good else spoil(text), int(good)))
    return rows


def test_scores_of_held_out_documents(spark, tmp_path, labelled):
    extra = [(None, "no id", None), (9000, None, None), (9001, "", 1), (9002, "word " * 100_000, None)]
    docs = [(key, text, 0.5, "x") for key, text, _ in labelled + extra]
    spark.createDataFrame(docs, "doc_id long, text string, label double, statistics string").write.parquet(
        f"{tmp_path}/documents.parquet")
    labels = [(key, label, 0) for key, _, label in labelled + extra] + [(0, labelled[0][2], 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = quality.document_quality(spark, str(tmp_path)).collect()
    assert len(rows) == len(docs) and all(0 <= row.score <= 1 for row in rows)
    truth, right = {key: label for key, _, label in labelled}, []
    for row in rows:
        if row.doc_id is not None:
            assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.5)
        if row.held_out and row.doc_id in truth:
            right.append(row.predicted == truth[row.doc_id])
    assert np.mean(right) > 0.95

    frame = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = quality.good_documents(frame, spark.read.parquet(f"{tmp_path}/labels.parquet"))
    assert kept.columns == frame.columns
    good = {key for key, label in truth.items() if label}
    ids = {row.doc_id for row in kept.collect()}
    assert len(good - ids) < 0.03 * len(good) and len(ids & (set(truth) - good)) < 12


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.good_documents(docs, labels).count() == 2
    assert quality.good_documents(docs.limit(0), labels).count() == 0


def test_isotonic_levels_are_the_best_that_never_fall():
    places, levels = quality.isotonic([(0, 0.1, 1), (1, 0.5, 2), (2, 0.2, 1), (3, 0.3, 1), (4, 0.9, 3)])
    assert np.allclose(levels, [0.1, 0.375, 0.9]) and np.allclose(places, [0, 1.75, 4])
