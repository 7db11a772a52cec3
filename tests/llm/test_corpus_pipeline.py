"""Each stage's decision shows in the result. All documents are made up for the test."""

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path, prose):
    texts = {n: prose(60 + n, seed=n) for n in range(120)}
    item = prose(30, seed=999)
    junk = range(100, 120)
    texts.update({n: texts[n].upper().replace(" ", "!! ") for n in junk})
    texts[50] = texts[10]
    texts[51] = f"{texts[51]} {item} {texts[52]}"
    texts[53] = f"{texts[53]} write to some.one@mail.example now"
    docs = [(n, text, "en", "web", len(text)) for n, text in texts.items()] + [(7, texts[7], "en", "web", len(texts[7]))]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, int(n not in junk)) for n in texts], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    read = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, read, str(tmp_path)).columns == read.columns, name
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in rows} == set(range(100)) - {50, 51}
    # One source is taken whole and once.
    words = {}
    for row in sorted(rows, key=lambda row: row.first_word):
        words.setdefault(row.doc_id, []).append(row.text)
    assert " ".join(words[53]) == texts[53].replace("some.one@mail.example", "[EMAIL]")
    assert " ".join(words[7]) == texts[7]


def test_empty_collection(spark, tmp_path):
    for name, schema in [("documents", "doc_id long, text string, lang string, source string, n_chars int"),
                         ("labels", "doc_id long, quality int"), ("benchmark", "item_id long, text string")]:
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
