"""Figures of the rules against plain counting, and the cascade against trying every rule."""

import random

import pytest

from regmarket.llm import rules


def plain(text):
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    windows = [tuple(words[n:n + 8]) for n in range(len(words) - 7)]
    covered = {n + k for n, one in enumerate(windows) if windows.count(one) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:n] for n, line in enumerate(lines)), len(covered))


def texts(prose):
    rng = random.Random(4)
    made = [None, "", " \n\t", "one", "é ß # <b>", "a " * 8, "a " * 9, "x\n\nx\ny\nx \nx", "A B C D E F G H I " * 2]
    for n in range(120):
        parts = [prose(rng.randint(1, 12), seed=rng.randrange(9), vocabulary=40) for _ in range(rng.randint(1, 25))]
        made.append(rng.choice(("\n", " ", " | ")).join(parts) if n % 4 else " ".join(parts).upper())
    return made


def test_figures_and_verdict(spark, tmp_path, prose):
    rows = [(n, text, n) for n, text in enumerate(texts(prose))] + [(None, "no id", 0), (0, None, 0)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words int").write.parquet(f"{tmp_path}/documents.parquet")
    got = rules.document_rules(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is None:
            continue
        text = rows[row.doc_id][1] or ""
        expected = plain(text)
        assert tuple(row)[1:6] == expected, text
        assert row.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        view = rules.Text(text.encode())
        assert row.kept == (not any([rule.rejects(view) for rule in rules.RULES]))
        assert not (row.base_failed and row.kept)


def test_rules_that_reject_more_for_less_come_first(spark, prose):
    slow = rules.Rule("slow", lambda t: sum(range(20_000)) < 0)
    quick = rules.Rule("quick", lambda t: len(t.text) % 2 == 0)
    docs = spark.createDataFrame([(n, prose(30 + n, seed=n), "x") for n in range(40)], "doc_id long, text string, rule string")
    assert [rule.name for rule in rules.cheapest_order(docs, (slow, quick))] == ["quick", "slow"]
    kept = rules.kept_by_rules(docs, (slow, quick))
    assert kept.columns == docs.columns and all(len(row.text) % 2 for row in kept.collect())
    assert rules.kept_by_rules(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["few words", "symbols"])
def test_prose_passes(prose, name):
    assert rules.passes(rules.Text(("Élan " + prose(300)).encode()), rules.RULES)
    assert not rules.passes(rules.Text({"few words": b"too short", "symbols": prose(300).replace(" ", "$$$ ").encode()}[name]),
                            rules.RULES)
