"""Passages that several documents share, found by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends where its top bits
are zero. That depends on the last 16 bytes alone, so a passage is cut at the
same places wherever it stands and text inserted before it only shifts them.
Chunks are compared by digest. Where neighbouring chunks also occur in other
documents, the text is compared with that of each chunk's first holder, from the
chunk on in both directions as far as the two agree. So each passage is reported
from its first to its last character, and one other document holds all of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from regmarket.llm.texts import as_bytes, each_text, stored
from regmarket.session import release_shuffles
from regmarket.sources.tables import read_table

MIN_CHARS = 160
MIN_CHUNK = 16
MAX_CHUNK = 256
CUT_BITS = 4
_GEAR = np.random.default_rng(5).integers(0, 1 << 16, 256).astype(np.uint16)


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end, in bytes."""
    rolling = _GEAR[np.frombuffer(text, np.uint8)]
    for span in (1, 2, 4, 8):
        rolling[span:] += rolling[:-span] << np.uint16(span)
    ends, last = [], 0
    for cut in (np.flatnonzero(rolling >> np.uint16(16 - CUT_BITS) == 0) + 1).tolist():
        if cut - last >= MIN_CHUNK:
            while cut - last > MAX_CHUNK:
                last += MAX_CHUNK
                ends.append(last)
            if cut > last:
                ends.append(cut)
            last = cut
    ends += [*range(last + MAX_CHUNK, len(text), MAX_CHUNK), len(text)] if last < len(text) else []
    return ends


def chunks(text: str) -> Column:
    """Array of (digest, start, end) over a text column, in code points."""
    kind = pa.struct([("digest", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])

    @arrow_udf("array<struct<digest:long,start:int,end:int>>")
    def of_batch(texts: pa.Array) -> pa.Array:
        digests, places, counts = [], [np.zeros((0, 2), np.int32)], [0]
        for one in each_text(texts):
            ends = chunk_ends(one)
            digests += [xxhash.xxh64_intdigest(one[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
            chars = np.concatenate(([0], np.cumsum(np.frombuffer(one, np.int8) >= -64)))[[0, *ends]]
            places.append(np.column_stack((chars[:-1], chars[1:])).astype(np.int32))
            counts.append(len(ends))
        place = np.concatenate(places)
        rows = pa.StructArray.from_arrays(
            [pa.array(np.array(digests, np.uint64).view(np.int64)), pa.array(place[:, 0]), pa.array(place[:, 1])],
            fields=list(kind))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), rows)
    return of_batch(as_bytes(text))


def common_length(a: str, b: str, at: int, other: int) -> int:
    """How many characters two texts have in common from these places on."""
    length, step = 0, 64
    while step:
        if (part := a[at + length:at + length + step]) and len(part) == step and b.startswith(part, other + length):
            length, step = length + step, step * 2
        else:
            step //= 2
    return length


def common_passages(text: str, other: str, places: list[tuple[int, int]], min_chars: int) -> list[tuple[int, int]]:
    """(start, end) in ``text`` of what it shares with ``other`` around pairs of places, from ``min_chars`` up.

    White space at both ends is left out.
    """
    found, reached, turned = set(), {}, (text[::-1], other[::-1])
    for at, there in sorted(places):
        if at < reached.get(at - there, 0) or at > len(text) or there > len(other):
            continue
        end = at + common_length(text, other, at, there)
        start = at - common_length(*turned, len(text) - at, len(other) - there)
        reached[at - there] = end
        passage = text[start:end]
        start, length = start + len(passage) - len(passage.lstrip()), len(passage.strip())
        if end > at and length >= min_chars:
            found.add((start, start + length))
    return sorted(found)


def shared_passages(documents: DataFrame, text: str = "text", key: str = "doc_id",
                    min_chars: int = MIN_CHARS) -> DataFrame:
    """(key, start, end, first_id) for every passage that another document has too.

    Positions are code points, the end exclusive. The document ``first_id`` holds
    the whole passage: one whose own key it is may keep the passage, the others
    repeat it. Passages overlap where a document shares more with a later one than
    with the first. A passage can be missed where each of its chunks also stands
    by itself in an earlier document. What a text repeats only within itself, and documents without a
    key, are not reported; rows with one key are one document.

    The shared chunks and the pairs of documents are written as tables, and the
    shuffle files of each step are deleted before the next one fills the disks.
    """
    keyed = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    cut = (keyed.select("key", F.explode(chunks("text")).alias("chunk"))
           .select("key", "chunk.digest", (F.col("chunk.start") * F.lit(2 * MAX_CHUNK).cast("long")
                                           + F.col("chunk.end") - F.col("chunk.start")).alias("span")))
    place = F.struct("key", "span")
    shared = stored(cut.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                    .where("first.key != last.key"), "shared-chunks")
    release_shuffles(documents.sparkSession)
    holder = F.when(F.col("first.key") == F.col("key"), F.col("last")).otherwise(F.col("first"))
    held = (cut.join(shared, "digest").withColumn("holder", holder)
            .select("key", _start("span").alias("start"), F.expr(f"cast(span % {2 * MAX_CHUNK} as int)").alias("length"),
                    F.struct("holder.key", _start("holder.span").alias("start")).alias("holder"))
            .withColumn("end", F.col("start") + F.col("length")))
    earlier = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opens = (F.coalesce(reached, F.lit(-1)) < F.col("start")).cast("int")
    run = Window.partitionBy("key", "run")
    # Of chunks that follow each other in both texts, the first leads to all, since the comparison goes on from there.
    together = Window.partitionBy("key", "holder.key", F.col("start") - F.col("holder.start")).orderBy("start")
    # The chunks at both edges of a passage usually reach beyond it, so shorter runs are compared too.
    pairs = (held.withColumn("opens", opens)
             .withColumn("run", F.sum("opens").over(earlier))
             .withColumn("length", F.max("end").over(run) - F.min("start").over(run))
             .where(F.col("length") >= min_chars // 3)
             .withColumn("follows", F.lag("end").over(together) == F.col("start"))
             .where("follows IS NOT TRUE")
             .groupBy("key", F.col("holder.key").alias("holder"))
             .agg(F.collect_list(F.struct("start", F.col("holder.start").alias("other"))).alias("places")))
    prints = keyed.groupBy("key").agg(F.min(F.unhex(F.md5("text"))).alias("print"))
    there = prints.select(F.col("key").alias("holder"), F.col("print").alias("other_print"))
    pairs = stored(pairs.join(prints, "key").join(there, "holder")
                   .select("key", "holder", "places", (F.col("print") == F.col("other_print")).alias("copies")), "pairs")
    release_shuffles(documents.sparkSession)

    @arrow_udf("array<struct<start:int,end:int>>")
    def compared(texts: pa.Array, others: pa.Array, all_places: pa.Array) -> pa.Array:
        found = []
        for one, other, places in zip(each_text(texts), each_text(others), all_places, strict=True):
            pairs = [(place["start"], place["other"]) for place in places.as_py()]
            one, other = (zstandard.ZstdDecompressor().decompress(text) for text in (one, other))
            found.append([{"start": start, "end": end} for start, end in common_passages(
                one.decode("utf-8", "replace"), other.decode("utf-8", "replace"), pairs, min_chars)])
        return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    @arrow_udf("binary")
    def squeezed(texts: pa.Array) -> pa.Array:
        return pa.array([zstandard.ZstdCompressor(level=7).compress(one) for one in each_text(texts)], pa.binary())
    packed = keyed.select("key", squeezed(as_bytes("text")).alias("text"))
    ones, others = (packed.select(F.col("key").alias(of), F.col("text").alias(name)) for of, name in (("key", "one"), ("holder", "other")))
    # A copy is compared with itself, which saves sending its text to the other.
    copies = pairs.where("copies").join(ones, "key").withColumn("other", F.col("one"))
    apart = pairs.where("NOT copies").join(ones, "key").join(others, "holder")
    return (copies.unionByName(apart)
            .select("key", F.least("key", "holder").alias("first_id"),
                    F.explode(compared("one", "other", "places")).alias("passage"))
            .groupBy("key", "passage").agg(F.min("first_id").alias("first_id"))
            .select(F.col("key").alias(key), "passage.start", "passage.end", "first_id"))


def _start(span: str) -> Column:
    return F.expr(f"cast({span} div {2 * MAX_CHUNK} as int)")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that another document shares."""
    return shared_passages(read_table(spark, folder, "documents"))
