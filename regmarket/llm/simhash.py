"""SimHash near-duplicates: fingerprints linked at a small Hamming distance.

Every text gets a 64-bit fingerprint of its word shingles. Two fingerprints are
linked when at most ``max_bits`` bits differ, and documents reachable over
links form one component.

Finding the links. Equal fingerprints are first reduced to one row. The 64 bits
are cut into ``max_bits + 2`` segments; fingerprints within the distance agree
in at least two of them, so each is dealt to one bucket for every pair of
segments and no link is lost. A bucket holding more than ``bucket_limit``
fingerprints is dealt again by segments of its free bits, which is exact for
the same reason, until every bucket is small. Inside a bucket the fingerprints
are sorted by Gray rank, which puts those with common bits side by side. Groups
of neighbours become nodes holding the bits that all members share; what a
parent holds is taken out of its children. A search adds up the differing bits
on the way down and drops a whole group as soon as they exceed the distance.

A bucket reports one link per fingerprint to the group it joins, never all
pairs, and the components are put together from those links in Spark.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from regmarket.llm.components import smallest_reachable
from regmarket.llm.texts import as_bytes, checkpointed, each_text
from regmarket.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BUCKET_LIMIT = 20_000
_FANOUT = 16
_BITS = np.array([[value >> bit & 1 for bit in range(8)] for value in range(256)])


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], HASH_SEED) for start, end in spans], np.dtype("<u8"))
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(lanes[:, lane], minlength=256) @ _BITS for lane in range(8)])
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of text column ``text`` as a signed long with the same bits."""
    @arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        found = np.array([simhash(one, shingle_words) for one in each_text(texts)], np.uint64)
        return pa.array(found.view(np.int64))
    return of_batch(as_bytes(text))


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS,
                        bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links between the distinct values of column ``fingerprint``, as (a, b).

    The links connect exactly the fingerprints that are connected over
    distances of at most ``max_bits``; pairs already connected are left out.
    """
    bucket_limit = max(bucket_limit, 2 ** max_bits)
    segments = _segments(range(64), max_bits + 2)
    keys = [_mask(a + b) for a, b in combinations(segments, 2)]
    dealt = fingerprints.select("fingerprint", F.explode(F.array(*map(F.lit, keys))).alias("mask"))
    small = None
    while True:
        dealt = dealt.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        members = dealt.groupBy("mask", "bits")
        sizes = checkpointed(members.agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
        fitting = (dealt.join(sizes.where(F.col("size") <= bucket_limit), ["mask", "bits"])
                   .groupBy("mask", "bits").agg(F.collect_list("fingerprint").alias("members"))
                   .select("members"))
        small = fitting if small is None else small.unionAll(fitting)
        crowded = sizes.where(F.col("size") > bucket_limit)
        masks = [row.mask for row in crowded.select("mask").distinct().collect()]
        if not masks:
            return small.mapInArrow(lambda batches: _bucket_links(batches, max_bits), "a long, b long").distinct()
        finer = F.create_map(*[part for mask in masks for part in (
            F.lit(mask), F.array(*[F.lit(_signed(mask & (1 << 64) - 1 | more)) for more in _finer(mask, max_bits)]))])
        dealt = (dealt.join(crowded.select("mask", "bits"), ["mask", "bits"])
                 .select("fingerprint", F.explode(finer[F.col("mask")]).alias("mask")))


def fingerprint_components(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, component_id): the smallest ``key`` reachable from each fingerprint of ``rows``."""
    smallest = checkpointed(rows.groupBy("fingerprint").agg(F.min("key").alias("smallest")))
    joined = smallest_reachable(linked_fingerprints(smallest.select("fingerprint"), max_bits))
    rooted = smallest.join(joined, smallest["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    heads = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return rooted.join(heads, "root").select("fingerprint", "component_id", "root")


def component_members(documents: DataFrame, text: str = "text", key: str = "doc_id",
                      shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``documents``.

    ``component_id`` is the smallest key in the row's component. A NULL or
    wordless text has fingerprint 0 and is linked like any other. A NULL key
    stays NULL and is the smallest only where no row of the component has one.
    """
    rows = checkpointed(documents.select(F.col(key).alias("key"), fingerprint(text, shingle_words).alias("fingerprint")))
    return (rows.join(fingerprint_components(rows, max_bits), "fingerprint")
            .select(F.col("key").alias(key), "fingerprint", "component_id"))


def one_of_each(documents: DataFrame, text: str = "text", key: str = "doc_id",
                shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component, with all its columns: that of the smallest key, NULL last.

    Of several rows with that key, the one whose text has the smallest hash
    stays, and of rows that agree in both, any one.
    """
    rows = checkpointed(documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"),
                                         fingerprint(text, shingle_words).alias("fingerprint")))
    counted = (rows.join(fingerprint_components(rows, max_bits), "fingerprint")
               .groupBy("root", "key", "text_hash").agg(F.count(F.lit(1)).alias("copies")))
    order = F.struct(F.col("key").isNull().alias("missing"), "key", "text_hash", "copies")
    stay = checkpointed(counted.groupBy("root").agg(F.min(order).alias("stay")).select("stay.*"))

    def rows_of(chosen: DataFrame) -> DataFrame:
        same = documents[key].eqNullSafe(chosen["key"]) & (F.xxhash64(documents[text]) == chosen["text_hash"])
        return documents.join(chosen, same, "left_semi")
    repeated = stay.where("copies > 1")
    if repeated.isEmpty():
        return rows_of(stay)
    return rows_of(stay.where("copies = 1")).unionAll(rows_of(repeated).dropDuplicates([key, text]))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document; the fingerprint as 16 hex digits."""
    found = component_members(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _bucket_links(batches, max_bits: int):
    for batch in batches:
        links = [bucket_links(members.values.to_numpy().view(np.uint64), max_bits) for members in batch.column(0)]
        if links:
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*links, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def bucket_links(members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the distinct ``members`` that joins another, itself and the first of its group."""
    index = GrayIndex(members)
    sorted_members = index.members
    first = np.full(len(members), -1)
    for start in range(len(members)):
        if first[start] >= 0:
            continue
        first[start], queue = start, np.array([start])
        while len(queue):
            found = index.within(sorted_members[queue[:_FANOUT]], max_bits, first < 0)
            first[found] = start
            queue = np.concatenate((queue[_FANOUT:], found))
    moved = np.flatnonzero(first != np.arange(len(members)))
    return sorted_members[moved], sorted_members[first[moved]]


class GrayIndex:
    """Fingerprints in Gray order under nodes that hold the bits their members share."""

    def __init__(self, members: np.ndarray):
        self.members = members[np.argsort(_gray_rank(members), kind="stable")]
        everything = np.uint64(2**64 - 1)
        mask, pattern = np.full(len(members), everything), self.members
        self.levels = []
        while True:
            if len(mask) == 1:
                self.levels.append((mask, pattern))
                break
            starts = np.arange(0, len(mask), _FANOUT)
            same = ~(np.bitwise_or.reduceat(pattern, starts) ^ np.bitwise_and.reduceat(pattern, starts))
            above = np.bitwise_and.reduceat(mask, starts) & same
            self.levels.append((mask & ~np.repeat(above, _FANOUT)[:len(mask)], pattern))
            mask, pattern = above, pattern[starts] & above

    def within(self, queries: np.ndarray, max_bits: int, wanted: np.ndarray) -> np.ndarray:
        """Positions of ``wanted`` members at most ``max_bits`` bits from any of ``queries``."""
        alive = [wanted]
        for mask, _ in self.levels[1:]:
            alive.append(np.logical_or.reduceat(alive[-1], np.arange(0, len(alive[-1]), _FANOUT)))
        query, node, gathered = np.arange(len(queries)), np.zeros(len(queries), np.int64), 0
        for level in range(len(self.levels) - 1, -1, -1):
            mask, pattern = self.levels[level]
            gathered = gathered + np.bitwise_count((queries[query] ^ pattern[node]) & mask[node]).astype(np.int64)
            keep = (gathered <= max_bits) & alive[level][node]
            query, node, gathered = query[keep], node[keep], gathered[keep]
            if level:
                below = len(self.levels[level - 1][0])
                children = (node[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
                query, gathered = np.repeat(query, _FANOUT), np.repeat(gathered, _FANOUT)
                real = children < below
                query, node, gathered = query[real], children[real], gathered[real]
        return np.unique(node)


def _gray_rank(values: np.ndarray) -> np.ndarray:
    """The position of each value in the order where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _segments(bits, count: int) -> list[list[int]]:
    bits = list(bits)
    return [bits[len(bits) * n // count:len(bits) * (n + 1) // count] for n in range(count)]


def _mask(bits: list[int]) -> int:
    return _signed(sum(1 << bit for bit in bits))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _finer(mask: int, max_bits: int) -> list[int]:
    """Masks of the free bits' segments: fingerprints within the distance agree in one of them."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    return [sum(1 << bit for bit in part) for part in _segments(free, max_bits + 1) if part]
