"""Benchmark passages inside documents, found by q-gram counting.

Texts are compared by their letters and digits alone, in lower case, so case,
spacing and punctuation don't hide a passage. A passage of n characters counts
as present where at most ``edit_rate`` of them would have to be edited.

Such a region shares at least n + 1 - q (k + 1) of its q-grams with the passage
when k edits are allowed, and edits shift it by at most k diagonals (text
position less passage position). The q-grams of a document are therefore looked
up in the passages' q-grams and counted in overlapping bands of diagonals. Only
bands that reach the bound are aligned, inside the band. Where a passage repeats
a q-gram, its places count as one per k + 1 characters, which may let a band too
many through but never drops one.
"""

from __future__ import annotations

from bisect import bisect, bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructField, StructType

from regmarket.llm.texts import as_bytes, checkpointed, each_text
from regmarket.session import work_path
from regmarket.sources.tables import read_table

Q = 8
EDIT_RATE = 0.1
BLOCK_CHARS = 2_000_000
_FILTER_BITS = 20
_HITS_AT_ONCE = 2_000_000


class PassageIndex:
    """The q-grams of a block of passages, for looking up those of a document."""

    def __init__(self, passages: list[tuple[object, str]], edit_rate: float = EDIT_RATE):
        folded = [(key, fold(text.encode())[0]) for key, text in passages if text]
        kept = [(key, chars) for key, chars in folded if len(chars) >= Q]
        self.keys = [key for key, _ in kept]
        self.passages = [chars for _, chars in kept]
        lengths = np.array([len(chars) for chars in self.passages], np.int64)
        self.edits = np.minimum((lengths * edit_rate).astype(np.int64), lengths // Q - 1)
        self.needed = lengths + 1 - Q * (self.edits + 1)
        grams = [qgrams(chars) for chars in self.passages] or [np.array([], np.uint64)]
        owner = np.repeat(np.arange(len(kept)), [len(one) for one in grams[:len(kept)]])
        block = np.concatenate([np.arange(len(one)) for one in grams]) // (self.edits[owner] + 1)
        grams = np.concatenate(grams)
        order = np.lexsort((block, owner, grams))
        grams, owner, block = grams[order], owner[order], block[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1]) | (block[1:] != block[:-1])
        self.owner, self.block = owner[new], block[new]
        self.grams, self.first, self.times = np.unique(grams[new], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, text: bytes) -> list[tuple[object, int, int, int]]:
        """(key, start, end, edits) of every passage found; code points, end exclusive."""
        if not self.passages:
            return []
        chars, origin = fold(text)
        plain, found = _as_text(chars), []
        for item, bands in groupby(self._bands(chars), key=lambda one: one[0]):
            regions = self._exact(item, plain)
            # Finds that overlap are reported once, the closest, so only the gaps between exact ones are left.
            shortest, edits = len(self.passages[item]) - int(self.edits[item]), int(self.edits[item])
            ends, starts = [one[1] for one in regions] + [len(chars)], [0] + [one[2] for one in regions]
            gaps = [(start, end) for start, end in zip(starts, ends, strict=True) if end - start >= shortest]
            for _, band in bands:
                low = band * (edits + 1) - edits
                gap = bisect_left(gaps, low + shortest, key=lambda one: one[1])
                if gap < len(gaps) and gaps[gap][0] < low + 4 * (edits + 1) and (region := self._align(item, band, chars)):
                    regions.append(region)
            found += [(self.keys[item], int(origin[start]), int(origin[end - 1]) + 1, edits)
                      for edits, start, end in _apart(regions)]
        return found

    def _exact(self, item: int, text: str) -> list[tuple[int, int, int]]:
        """Where the text holds the passage without edits, from left to right."""
        passage, regions = _as_text(self.passages[item]), []
        start = text.find(passage)
        while start >= 0:
            regions.append((0, start, start + len(passage)))
            start = text.find(passage, start + len(passage))
        return regions

    def _bands(self, chars: np.ndarray) -> list[tuple[int, int]]:
        """The bands (item, number) that share enough q-grams with the item, in order.

        A text with very many hits is counted in overlapping stretches, so that
        memory is bounded.
        """
        grams = qgrams(chars)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(64 - _FILTER_BITS)])
        slot = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[slot] == grams[at]
        at, slot = at[same], slot[same]
        hits, longest = np.cumsum(self.times[slot]), max(len(one) for one in self.passages) * 2
        found: set[tuple[int, int]] = set()
        start = 0
        while start < len(at):
            end = max(start + 1, int(np.searchsorted(hits, (hits[start - 1] if start else 0) + _HITS_AT_ONCE, "right")))
            first = int(np.searchsorted(at, at[start] - longest))
            found.update(self._counted(at[first:end], slot[first:end], len(chars)))
            start = end
        return sorted(found)

    def _counted(self, at: np.ndarray, slot: np.ndarray, size: int) -> list[tuple[int, int]]:
        times = self.times[slot]
        posting = np.repeat(self.first[slot] - np.cumsum(times) + times, times) + np.arange(times.sum())
        owner, at = self.owner[posting], np.repeat(at, times)
        enough = (np.bincount(owner, minlength=len(self.needed)) >= self.needed)[owner]
        owner, step = owner[enough], self.edits[owner[enough]] + 1
        # The places of a block lie on diagonals of two neighbouring bands, which are in three overlapping pairs.
        band = (at[enough] - (self.block[posting[enough]] + 1) * step + 1) // step + size + 2
        ids = owner * (2 * size + 6) + band
        ids, counts = np.unique(np.concatenate((ids - 1, ids, ids + 1)), return_counts=True)
        items, bands = ids // (2 * size + 6), ids % (2 * size + 6) - size - 2
        reached = counts >= self.needed[items]
        return list(zip(items[reached].tolist(), bands[reached].tolist(), strict=True))

    def _align(self, item: int, band: int, chars: np.ndarray) -> tuple[int, int, int] | None:
        passage, edits = self.passages[item], int(self.edits[item])
        low, width = band * (edits + 1) - edits, 2 * (edits + 1) + 2 * edits
        cost = banded_edits(passage, chars, low, np.zeros(width, np.int64))
        cost[max(0, len(chars) - len(passage) - low + 1):] = len(passage)
        best = int(cost.argmin())
        if cost[best] > edits:
            return None
        end = len(passage) + low + best
        back = banded_edits(passage[::-1], chars[:end][::-1], 0 - edits, np.abs(np.arange(2 * edits + 1) - edits))
        start = end - (len(passage) - edits + int(back[:max(1, end - len(passage) + edits + 1)].argmin()))
        return int(cost[best]), max(0, start), end


def banded_edits(passage: np.ndarray, text: np.ndarray, low: int, cost: np.ndarray) -> np.ndarray:
    """Edits needed to align the whole passage along each diagonal from ``low`` on.

    ``cost`` holds the price of starting on each diagonal.
    """
    width = len(cost)
    padded = np.zeros(len(passage) + width, np.uint32)
    start, end = max(0, low), min(len(text), low + len(padded))
    padded[start - low:max(start, end) - low] = text[start:max(start, end)]
    steps = np.arange(width)
    for place, char in enumerate(passage):
        after = cost + (padded[place:place + width] != char)
        np.minimum(after[:-1], cost[1:] + 1, out=after[:-1])
        cost = np.minimum.accumulate(after - steps) + steps
    return cost


def fold(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The letters and digits of a UTF-8 text in lower case, and their positions in it."""
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    table = _folding()
    codes = np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], codes)
    kept = np.flatnonzero(codes)
    return codes[kept], kept


def qgrams(chars: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of Q characters."""
    grams = chars.astype(np.uint64) + np.uint64(1)
    for span, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        grams = grams[:-span] * np.uint64(factor) + grams[span:] if len(grams) > span else grams[:0]
    return (grams ^ grams >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def passage_blocks(passages: DataFrame, key: str = "item_id", text: str = "text",
                   block_chars: int = BLOCK_CHARS, edit_rate: float = EDIT_RATE) -> Iterator[PassageIndex]:
    """Indexes over the passages, each of about ``block_chars`` characters at most.

    The documents are scanned once for every block, so memory is bounded for
    benchmark collections of any size.
    """
    block, chars = [], 0
    for row in passages.select(F.col(key).alias("key"), F.col(text).alias("text")).toLocalIterator():
        size = len(row.text or "")
        if block and chars + size > block_chars:
            yield PassageIndex(block, edit_rate)
            block, chars = [], 0
        block.append((row.key, row.text))
        chars += size
    yield PassageIndex(block, edit_rate)


def passages_in(text: str, index: PassageIndex, key_type: DataType) -> Column:
    """Array of (item_id, start, end, edits) found in text column ``text``."""
    names = ("item_id", "start", "end", "edits")
    region = StructType([StructField(name, kind) for name, kind in zip(
        names, (key_type, IntegerType(), IntegerType(), IntegerType()), strict=True)])
    arrow_type = to_arrow_type(ArrayType(region))

    @arrow_udf(ArrayType(region))
    def of_batch(texts: pa.Array) -> pa.Array:
        found = [[dict(zip(names, one, strict=True)) for one in index.search(text)] for text in each_text(texts)]
        return pa.array(found, arrow_type)
    return of_batch(as_bytes(text))


def contaminated_regions(documents: DataFrame, passages: DataFrame, text: str = "text", key: str = "doc_id",
                         **options) -> DataFrame:
    """One row for each passage found in a document: key, item_id, start, end, edits.

    Passages that are NULL or have fewer than Q letters and digits identify
    nothing and are never found; NULL and empty documents contain nothing.
    Overlapping finds of one passage are reported once, the closest. The finds of
    each block of passages are written before the next block is read.
    """
    kind, path = passages.schema["item_id"].dataType, work_path(documents.sparkSession, "passages-found")
    for index in passage_blocks(passages, **options):
        (documents.select(F.col(key).alias("doc_id"), F.inline(passages_in(text, index, kind)))
         .write.mode("append").parquet(path))
    return documents.sparkSession.read.parquet(path)


def without_passages(documents: DataFrame, passages: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that contain none of the passages, with all their columns."""
    kind = passages.schema["item_id"].dataType
    for number, index in enumerate(passage_blocks(passages, **options)):
        documents = checkpointed(documents) if number else documents
        documents = documents.where(F.size(passages_in(text, index, kind)) == 0)
    return documents


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its region and number of edits."""
    return contaminated_regions(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def _as_text(chars: np.ndarray) -> str:
    return chars.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _apart(regions: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The regions (edits, start, end) without those that overlap a closer one."""
    kept: list[tuple[int, int, int]] = []
    for edits, start, end in sorted(set(regions)):
        place = bisect(kept, start, key=lambda one: one[1])
        if (not place or kept[place - 1][2] <= start) and (place == len(kept) or end <= kept[place][1]):
            kept.insert(place, (edits, start, end))
    return kept


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """For each code point of the basic plane, its lower-case letter or digit, else 0."""
    codes = np.zeros(1 << 16, np.uint32)
    for code in range(len(codes)):
        char = chr(code)
        if char.isalnum():
            codes[code] = ord(char.lower()) if len(char.lower()) == 1 else code
    return codes
