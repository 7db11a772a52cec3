"""Mixing document sources to target weights with an even, repeatable schedule.

Each source gets a share of all words by its weight, but no more than
``max_passes`` times what it has; the excess goes to the others by weight.

The documents of a source are shuffled by hash and their words cut into blocks
of equal length. The schedule is a sequence of slots, one block each. Slot t is
at the van der Corput point of t, its binary digits mirrored behind the point,
and belongs to the source whose part of the cumulative shares holds that point.
This spreads every source evenly over the mix at every length. The n-th slot of
a source takes its n-th block, starting over after the last.

Since mirroring the digits is its own inverse, the slots of a source are
produced directly from its part of the points, in bounded pieces.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from regmarket.llm.texts import checkpointed, word_bounds, word_count
from regmarket.operators.ordering import number_rows, running_total
from regmarket.sources.tables import read_table

BLOCK_WORDS = 128
MAX_PASSES = 3
WEIGHTS = (1, 2, 3)
_POINTS_AT_ONCE = 1 << 14


def sized_documents(documents: DataFrame, size: Column, keep: list[str | Column]) -> DataFrame:
    """The documents in the order their sources are read: source by source, shuffled by hash.

    Adds ``row``, an id; ``size``; and ``offset``, the words before the document.
    """
    shuffled = F.xxhash64(F.lit("mix"), *keep)
    sized = checkpointed(documents.select(*keep, "source", size.alias("size"), shuffled.alias("shuffled"),
                                          F.monotonically_increasing_id().alias("row")))
    return running_total(sized, [F.col("source").asc_nulls_last(), F.col("shuffled"), F.col("row")], "size", "offset")


def source_targets(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Per source: ``place`` by code point, ``source_size``, ``start`` offset and ``target`` words.

    The weights repeat over the sources; a NULL source is a source, the last one.
    """
    sources = documents.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("offset").alias("start"))
    sources = number_rows(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    sources = checkpointed(sources.withColumn("weight", weight.cast("double")))
    most = max_passes * F.col("source_size")
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * level > most
        now = sources.agg(F.count(F.when(above, 1)), F.sum(F.when(~above, F.col("weight"))),
                          F.sum("source_size"), F.sum(F.when(above, most))).first()
        if now[0] == full or not now[1]:
            break
        full, level = now[0], (now[2] - (now[3] or 0)) / now[1]
    return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * level))


def mixing_schedule(documents: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS,
                    max_passes: int = MAX_PASSES) -> DataFrame:
    """The mix as pieces of documents: (slot, row, first_word, n_words).

    ``documents`` come from :func:`sized_documents`, ``targets`` from
    :func:`source_targets`. Documents without words are in no slot.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    targets = targets.where("source_size > 0").withColumn("blocks", blocks)
    targets = targets.withColumn("slots", F.col("target") * F.col("blocks") / F.col("source_size"))
    targets = running_total(targets, [F.col("place")], "slots", "earlier")
    targets = checkpointed(targets.withColumn("first", F.round("earlier").cast("long")).withColumn(
        "last", F.round(F.col("earlier") + F.col("slots")).cast("long")))
    digits = max(1, math.ceil(math.log2(max(2, targets.agg(F.max("last")).first()[0] or 2))))

    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.explode(F.sequence(F.expr(f"first div {_POINTS_AT_ONCE}"), F.expr(f"(last - 1) div {_POINTS_AT_ONCE}")))
    point = F.explode(F.sequence(F.greatest("first", F.col("part") * _POINTS_AT_ONCE),
                                 F.least("last", (F.col("part") + 1) * _POINTS_AT_ONCE) - 1))
    mirrored = F.conv(F.reverse(F.lpad(F.bin("point"), digits, "0")), 2, 10).cast("long")
    slots = (targets.where("last > first").select("place", "first", "last", "blocks", part.alias("part"))
             .repartition(tasks, "place", "part").select("place", "first", "blocks", point.alias("point"))
             .select("place", "first", "blocks", mirrored.alias("slot")))
    rank = F.col("number") - 1 - F.col("first")
    slots = (number_rows(slots, [F.col("place"), F.col("slot")], "number")
             .where(rank < max_passes * F.col("blocks"))
             .select("place", "slot", (rank % F.col("blocks")).alias("block")))

    begin, end = F.col("offset") - F.col("start"), F.col("offset") - F.col("start") + F.col("size")
    places = targets.select(F.col("source").alias("of"), "place", "start")
    from_word = F.greatest("begin", F.col("block") * block_words)
    pieces = (documents.where("size > 0").join(places, F.col("source").eqNullSafe(F.col("of")))
              .select("place", "row", begin.alias("begin"), end.alias("end"))
              .withColumn("block", F.explode(F.sequence(F.expr(f"begin div {block_words}"),
                                                        F.expr(f"(end - 1) div {block_words}"))))
              .select("place", "block", "row", (from_word - F.col("begin")).alias("first_word"),
                      (F.least("end", (F.col("block") + 1) * block_words) - from_word).alias("n_words")))
    return pieces.join(slots, ["place", "block"]).select("slot", "row", "first_word", "n_words")


def mixed_texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """The mixed collection: the scheduled pieces of all documents with their texts.

    One row per piece: ``slot`` (the mix is read in this order), doc_id, source,
    text, ``first_word`` and ``n_words``. A piece keeps the white space between
    its words, line breaks included. Identical rows are mixed as one document. A
    row's further columns stay out.
    """
    # Two hashes, as among billions of documents some would share one and be lost.
    key = F.struct(F.xxhash64("doc_id", "source", text).alias("one"),
                   F.xxhash64(F.lit("other"), "doc_id", "source", text).alias("other"))
    distinct = documents.select("doc_id", "source", key.alias("key"), word_count(F.col(text)).alias("words")).distinct()
    sized = sized_documents(distinct, F.col("words"), ["doc_id", "key"])
    pieces = (mixing_schedule(sized, source_targets(sized)).groupBy("row")
              .agg(F.collect_list(F.struct("slot", "first_word", "n_words")).alias("pieces")))
    pieces = pieces.join(sized.select("row", "key"), "row").select("key", "pieces")
    texts = (documents.select(key.alias("key"), "doc_id", "source", F.col(text).alias("text"))
             .groupBy("key").agg(*[F.first(name).alias(name) for name in ("doc_id", "source", "text")]))

    @arrow_udf("array<string>")
    def cut(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        found = []
        for text, pieces in zip(texts, wanted, strict=True):
            text = text.as_py()
            starts, ends = word_bounds(text)
            found.append([text[starts[one["first_word"]]:ends[one["first_word"] + one["n_words"] - 1]].decode()
                          for one in pieces.as_py()])
        return pa.array(found, pa.list_(pa.string()))
    cuts = F.arrays_zip("pieces", cut(F.col("text").cast("binary"), F.col("pieces")).alias("text"))
    return (texts.join(pieces, "key").select("doc_id", "source", F.explode(cuts).alias("piece"))
            .select("piece.pieces.slot", "doc_id", "source", "piece.text", "piece.pieces.first_word", "piece.pieces.n_words"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, beside its source's size and target."""
    sized = sized_documents(read_table(spark, folder, "documents"), word_count(F.col("text")), ["doc_id"])
    targets = checkpointed(source_targets(sized))
    taken = mixing_schedule(sized, targets).groupBy("row").agg(F.sum("n_words").alias("taken"))
    per_source = targets.select(F.col("source").alias("of"), "source_size", "target")
    return (sized.join(taken, "row", "left").join(per_source, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
