"""How far the sources of a corpus differ in their words, language by language.

The vocabulary of a language are the terms that enough of its documents hold. It
is stored as minimal acyclic transducers, built from the sorted terms, which turn
a term into its lexicographic ordinal. All texts are streamed through them, so
that from then on the counts of every source are pairs of numbers. Two sources,
or a source and its language, are compared by their shares of each term; all
arithmetic is in whole numbers, so every run gives the same figures.

Terms are runs of letters, A-Z in lower case; every character beyond ASCII is a
letter.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regmarket.llm.texts import as_bytes, each_text, stored
from regmarket.llm.transducer import Transducer
from regmarket.operators.ordering import number_rows
from regmarket.session import work_path
from regmarket.sources.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
BLOCK_TERMS = 250_000
BLOCKS_AT_ONCE = 4
TILE_SOURCES = 64
TILE_TERMS = 4096
_TERMS_WAITING = 1_000_000
_LETTERS = bytes(code + 32 if 65 <= code <= 90 else code if 97 <= code <= 122 or code >= 128 else 32 for code in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_LETTERS).split()


def vocabulary(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, term, ordinal): the terms in at least ``min_documents`` documents of a language, numbered from 0 in byte order."""
    def counted(batches):
        waiting, size = defaultdict(Counter), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), each_text(batch.column("text")), strict=True):
                size += _add(waiting[lang], set(terms_of(text)))
                if size > _TERMS_WAITING:
                    yield from _term_rows(waiting)
                    waiting, size = defaultdict(Counter), 0
        yield from _term_rows(waiting)
    kept = (documents.select("lang", "text").mapInArrow(counted, "lang string, term binary, documents long")
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
            .where(F.col("documents") >= min_documents).select("lang", "term"))
    numbered = number_rows(kept, [F.col("lang"), F.col("term")], "number")
    first = numbered.groupBy("lang").agg(F.min("number").alias("first"))
    return stored(numbered.join(first, "lang").select("lang", "term", (F.col("number") - F.col("first")).alias("ordinal")),
                  "vocabulary")


def transducers(terms: DataFrame, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(lang, first, transducer): the vocabulary in blocks of successive terms, each built by one task."""
    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("ordinal")
        packed = Transducer.build(one.as_py() for one in block["term"]).to_bytes()
        return pa.table({"lang": block["lang"][:1], "first": block["ordinal"][:1], "transducer": pa.array([packed], pa.binary())})
    return stored(terms.withColumn("block", F.expr(f"ordinal div {block_terms}")).groupBy("lang", "block")
                  .applyInArrow(build, "lang string, first long, transducer binary"), "transducers")


def recounted(documents: DataFrame, blocks: DataFrame, blocks_at_once: int = BLOCKS_AT_ONCE) -> DataFrame:
    """(lang, source, ordinal, count): how often each source has each term of the vocabulary, where it has it at all.

    The texts are streamed through a few blocks at a time, and each pass is
    written before the next, so that memory is bounded for any vocabulary.
    """
    spark, path, schema = documents.sparkSession, work_path(documents.sparkSession, "recounts"), (
        "lang string, source string, ordinal long, count long")
    spark.createDataFrame([], schema).write.parquet(path)
    for some in _in_groups(blocks.toLocalIterator(), blocks_at_once):
        def count(batches, some=some):
            known = [(lang, first, Transducer.from_bytes(packed)) for lang, first, packed in some]
            waiting, size = defaultdict(Counter), 0
            for batch in batches:
                for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(),
                                              each_text(batch.column("text")), strict=True):
                    size += _add(waiting[lang, source], terms_of(text))
                    if size > _TERMS_WAITING:
                        yield from _count_rows(waiting, known)
                        waiting, size = defaultdict(Counter), 0
            yield from _count_rows(waiting, known)
        (documents.where(F.col("lang").isin(sorted({lang for lang, _, _ in some}))).select("lang", "source", "text")
         .mapInArrow(count, schema).groupBy("lang", "source", "ordinal").agg(F.sum("count").alias("count"))
         .write.mode("append").parquet(path))
    return spark.read.parquet(path)


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per source of a language: its difference to every other source, and the terms it favours most.

    A term's share in a source is its count plus two, in billionths of all
    counts so raised, plus one. Two shares differ by their squared difference
    over their sum. Rows: lang, source, part, item, value, rank. In part
    ``pair``, item is another source and value the sum over all terms of the
    vocabulary; in part ``term``, item is a term whose share is above that in
    the whole language. The largest values rank first, ties by item in byte
    order. NULL in any column counts as an empty text.
    """
    documents = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")],
                                 as_bytes("text").alias("text"))
    terms = vocabulary(documents, min_documents)
    counts = recounted(documents, transducers(terms))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    words = counts.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    sources = number_rows(documents.select("lang", "source").distinct().join(sizes, "lang", "left").join(words, ["lang", "source"], "left")
                          .fillna(0, ["terms", "words"]), [F.col("lang"), F.col("source")], "number")
    first = sources.groupBy("lang").agg(F.min("number").alias("first"), F.count("*").alias("sources"), F.sum("words").alias("all_words"))
    sources = stored(sources.join(first, "lang").withColumn("place", F.col("number") - F.col("first")).drop("number", "first"), "sources")
    shares = counts.join(sources, ["lang", "source"]).withColumn("share", share("count", "words", "terms"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pair_values(shares, sources).withColumn("rank", F.row_number().over(order))

    whole = counts.groupBy("lang", "ordinal").agg(F.sum("count").alias("all_count"))
    favoured = (shares.join(whole, ["lang", "ordinal"]).withColumn("usual", share("all_count", "all_words", "terms"))
                .where("share > usual")
                .select("lang", "source", "ordinal", difference("share", "usual").alias("value"))
                .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")))
                .where(F.col("rank") <= top_terms))
    named = favoured.join(terms, ["lang", "ordinal"]).withColumn("item", F.col("term").cast("string"))
    return pairs.withColumn("part", F.lit("pair")).select("lang", "source", "part", "item", "value", "rank").unionAll(
        named.withColumn("part", F.lit("term")).select("lang", "source", "part", "item", "value", "rank"))


def share(count: str, words: str, terms: str) -> Column:
    """A term's share in billionths; exact for counts of any size, as it divides whole decimals."""
    return F.expr(f"1 + coalesce(({UNIT} * (cast({count} as decimal(20, 0)) + 2)) div "
                  f"nullif(cast({words} as decimal(20, 0)) + 2 * {terms}, 0), 0)").cast("long")


def difference(one: str, other: str) -> Column:
    return F.expr(f"(({one} - {other}) * ({one} - {other})) div ({one} + {other})")


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of ``documents`` differ, see :func:`source_divergence`."""
    return source_divergence(read_table(spark, folder, "documents"))


def _pair_values(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """The summed differences of all pairs of sources of a language: lang, source, item, value.

    The table of sources by terms is cut into tiles of bounded size. Each task
    compares the sources of two tiles over the same terms.
    """
    parts = F.explode(F.expr(f"sequence(0, greatest(terms - 1, 0) div {TILE_TERMS})"))
    absent = sources.select("lang", "place", "sources", "terms", parts.alias("part"), F.lit(-1).cast("long").alias("column"),
                            share("0", "words", "terms").alias("share"))
    cells = absent.unionByName(shares.select(
        "lang", "place", "sources", "terms", F.expr(f"ordinal div {TILE_TERMS}").alias("part"),
        (F.col("ordinal") % TILE_TERMS).alias("column"), "share"))
    tile = F.expr(f"place div {TILE_SOURCES}")
    other = F.explode(F.expr(f"sequence(0, (sources - 1) div {TILE_SOURCES})"))
    cells = (cells.select("*", tile.alias("tile"), other.alias("other"))
             .select("lang", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), "part",
                     F.least(F.lit(TILE_TERMS), F.col("terms") - F.col("part") * TILE_TERMS).alias("width"),
                     "place", "column", "share"))

    def compared(cells: pa.Table) -> pa.Table:
        place, column, share = (cells[name].to_numpy() for name in ("place", "column", "share"))
        width = cells["width"][0].as_py()
        absent = column < 0
        order = np.argsort(place[absent])
        places = place[absent][order]
        table = np.repeat(share[absent][order][:, None], width, axis=1)
        table[np.searchsorted(places, place[~absent]), column[~absent]] = share[~absent]
        tiles, found = places // TILE_SOURCES, []
        for row, tile in zip(range(len(places)), tiles.tolist(), strict=True):
            others = np.flatnonzero(tiles != tile) if tiles[0] != tiles[-1] else np.delete(np.arange(len(places)), row)
            value = ((table[others] - table[row]) ** 2 // (table[others] + table[row])).sum(axis=1)
            found.append(np.column_stack((np.full(len(others), places[row]), places[others], value)))
        found = np.concatenate(found)
        return pa.table({"lang": pa.array([cells["lang"][0].as_py()] * len(found), pa.string()), "place": found[:, 0],
                         "other": found[:, 1], "value": found[:, 2]})
    values = (cells.groupBy("lang", "a", "b", "part").applyInArrow(compared, "lang string, place long, other long, value long")
              .groupBy("lang", "place", "other").agg(F.sum("value").alias("value")))
    names = sources.select("lang", "place", "source")
    return (values.join(names, ["lang", "place"])
            .join(names.select("lang", F.col("place").alias("other"), F.col("source").alias("item")), ["lang", "other"])
            .select("lang", "source", "item", "value"))


def _add(counts: Counter, terms) -> int:
    """Counts the terms and returns how many of them are new."""
    before = len(counts)
    counts.update(terms)
    return len(counts) - before


def _in_groups(rows: Iterator, size: int) -> Iterator[list]:
    some = []
    for row in rows:
        some.append(tuple(row))
        if len(some) == size:
            yield some
            some = []
    if some:
        yield some


def _term_rows(waiting: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    for lang, counts in waiting.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
            ["lang", "term", "documents"])


def _count_rows(waiting: dict[tuple, Counter], known: list[tuple]) -> Iterator[pa.RecordBatch]:
    """The counts of each source as ordinals, through every block of its language."""
    for (lang, source), counts in waiting.items():
        terms, times = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
        for _, first, transducer in (block for block in known if block[0] == lang):
            ordinals = transducer.ordinals(terms)
            hit = ordinals >= 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * int(hit.sum()), pa.string()), pa.array([source] * int(hit.sum()), pa.string()),
                 pa.array(ordinals[hit] + first), pa.array(times[hit])], ["lang", "source", "ordinal", "count"])
