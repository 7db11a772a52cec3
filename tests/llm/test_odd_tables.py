"""Every operator and stage on NULLs, blank texts, repeated rows, no rows and columns named like its own."""

import pytest

import corpus_pipeline
from pyspark.sql import functions as F

from regmarket.llm import divergence, languages, licences, manifest, mixing, passages, perplexity, pii, quality, repeats, rules, simhash, webpages

NAMES = ("key _key hash _hash text_hash fingerprint component_id root smallest missing copies stay statistics label part score "
         "found figures spans row size offset chunk digest start end item_id edits html url host main templates value").split()
KEEPING = {
    "one of each": simhash.one_of_each, "rules": rules.kept_by_rules, "personal data": pii.without_personal_data}
REPORTING = {
    "passages": repeats.shared_passages, "components": simhash.component_members, "mix": mixing.mixed_texts,
    "licences": licences.licence_lines,
    "manifest": lambda documents: manifest.check_rows(manifest.build_manifest(documents), documents)}
QUERIES = [webpages.page_texts, repeats.repeated_passages, simhash.near_duplicates, mixing.source_mix, quality.document_quality,
           rules.document_rules, perplexity.document_scores, licences.licence_notices, pii.personal_data_spans,
           passages.benchmark_passages, languages.document_languages, divergence.source_audit]


@pytest.fixture(scope="module", params=["rows", "no rows"])
def folder(request, spark, tmp_path_factory):
    """A folder of small tables made up for the test."""
    root = str(tmp_path_factory.mktemp("odd"))
    text = " ".join(f"word{n % 89} and{n % 31}" for n in range(80))
    documents = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0), (2, " \n\t", None, None, 3),
                 (3, text, "en", "b", 9), (3, text, "en", "b", 9), (None, text, "en", "b", 9), (4, text * 50, "en", "", 9)]
    tables = {
        "documents": (documents, "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": ([(None, 1), (3, None), (3, 0), (4, 1), (9, 1)], "doc_id long, quality int"),
        "benchmark": ([(None, None), (1, ""), (2, "tiny"), (3, "not in any of the documents")], "item_id long, text string"),
        "pages": ([(None, None, None), (1, "x", ""), (1, "x", "")], "page_id long, url string, html string")}
    for name, (rows, schema) in tables.items():
        table = spark.createDataFrame(rows if request.param == "rows" else [], schema)
        more = [F.lit("x").alias(one) for one in NAMES if one not in table.columns]
        table.select("*", *more).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_queries_return_a_row_for_every_row(spark, folder, query):
    got = query(spark, folder).collect()
    source = "pages" if query is webpages.page_texts else "documents"
    if query not in (repeats.repeated_passages, licences.licence_notices, passages.benchmark_passages, divergence.source_audit):
        assert len(got) == spark.read.parquet(f"{folder}/{source}.parquet").count()


@pytest.mark.parametrize("name", [*KEEPING, *REPORTING])
def test_operators(spark, folder, name):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    got = (KEEPING | REPORTING)[name](documents)
    assert len(got.collect()) <= 10_000
    assert name in REPORTING or got.columns == documents.columns


def test_pipeline(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, folder)
        assert kept.columns == documents.columns and kept.count() <= documents.count()
    assert set(corpus_pipeline.run(spark, folder).columns) >= {"slot", "doc_id", "text"}
