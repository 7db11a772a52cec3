"""Language identification by character n-grams in one bit-sliced Bloom filter.

The n-grams that a language's texts commonly hold go into a Bloom filter of that
language. The filters of all languages are stored side by side, one bit each in
the words of a single array, so looking up an n-gram returns every language that
has it at once. The bits are counted over all n-grams of a text. How many of
them are false positives follows from how full a language's filter is, and the
language with most n-grams after this correction is the answer.

Texts are compared by their letters in lower case; whatever stands between words
counts as one space. The filters' size is fixed, whatever the corpus.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from regmarket.llm.texts import as_bytes, each_text, stored
from regmarket.sources.tables import read_table

GRAM = 4
MIN_SHARE = 0.01
FILTER_BITS = 19
UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_AT_ONCE = 4_000_000


def letters(text: bytes) -> np.ndarray:
    """The lower-case letters of a UTF-8 text as code points, each run of others as one 0, with zeros around."""
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    codes = _lower_letters()[codes]
    codes = codes[(codes != 0) | (np.concatenate(([1], codes[:-1])) != 0)] if len(codes) else codes
    edge = np.zeros(GRAM // 2, np.uint32)
    return np.concatenate((edge, codes, edge)) if codes.any() else codes[:0]


def grams(text: bytes) -> np.ndarray:
    """A 64-bit hash of each n-gram of a text, in order and with repeats; none for a text without letters."""
    codes = letters(text).astype(np.uint64)
    found = codes[:max(0, len(codes) - GRAM + 1)]
    for place in range(1, GRAM):
        found = found * _FACTORS[0] + codes[place:place + len(found)]
    return (found ^ found >> np.uint64(31)) * _FACTORS[1]


def places(hashes: np.ndarray) -> np.ndarray:
    """The filter's places of each n-gram, one row per hash function."""
    mixed = hashes ^ hashes >> np.uint64(29)
    return (mixed * _FACTORS[:, None] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


class LanguageFilter:
    """The filters of all languages: ``words[n, place]`` has bit b set if language 64 n + b has it."""

    def __init__(self, languages: list[str], words: np.ndarray):
        self.languages, self.words = languages, words
        full = self._counts(words) / words.shape[1]
        self.false_positives = full ** len(_FACTORS)

    def _counts(self, words: np.ndarray) -> np.ndarray:
        """How often each language's bit is set, in one pass over the bytes whatever their number."""
        lanes = words.view(np.uint8).reshape(len(words), -1, 8)
        bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
        counts = [np.bincount(lanes[lane // 8, :, lane % 8], minlength=256) @ bits for lane in range(-(-len(self.languages) // 8))]
        return np.concatenate(counts)[:len(self.languages)] if counts else np.zeros(0)

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language of a text and the share of its n-grams that the language has."""
        hashes = grams(text)
        if not len(hashes) or not self.languages:
            return UNKNOWN, 0.0
        having = np.full((len(self.words), len(hashes)), -1, np.int64).view(np.uint64)
        for at in places(hashes):
            for word, found in zip(self.words, having, strict=True):
                found &= word.take(at)
        counts = (self._counts(having) - len(hashes) * self.false_positives) / (1 - np.minimum(self.false_positives, 0.99))
        best = int(counts.argmax())
        return self.languages[best], float(min(1, max(0, counts[best] / len(hashes))))


def learned_filter(documents: DataFrame, text: str = "text", lang: str = "lang", min_share: float = MIN_SHARE) -> LanguageFilter:
    """The filter learned from texts with a known language.

    A language has the n-grams found in at least ``min_share`` of its texts,
    which also bounds their number. Languages are ordered by how many texts they
    have, so that a tie goes to the commonest. Rows without a language, and
    texts without letters, teach nothing.
    """
    def counted(batches):
        seen: dict[str, list[np.ndarray]] = {}
        waiting = 0
        for batch in batches:
            for one, name in zip(each_text(batch.column("text")), batch.column("lang").to_pylist(), strict=True):
                found = np.unique(grams(one))
                if len(found):
                    seen.setdefault(name, []).append(found)
                    waiting += len(found)
                if waiting > _AT_ONCE:
                    yield from _gram_rows(seen)
                    seen, waiting = {}, 0
        yield from _gram_rows(seen)
    known = documents.where(F.col(lang).isNotNull()).select(as_bytes(text).alias("text"), F.col(lang).alias("lang"))
    counts = stored(known.mapInArrow(counted, "lang string, gram long, texts long")
                    .groupBy("lang", "gram").agg(F.sum("texts").alias("texts")), "grams")
    totals = counts.where("gram IS NULL").orderBy(F.desc("texts"), "lang").collect()
    bits = documents.sparkSession.createDataFrame(
        [(row.lang, row.texts * min_share, number // 64, 1 << number % 64 if number % 64 < 63 else -(1 << 63))
         for number, row in enumerate(totals)], "lang string, least double, word int, bit long")

    @arrow_udf("array<int>")
    def at(hashes: pa.Array) -> pa.Array:
        return pa.array(list(places(hashes.to_numpy().view(np.uint64)).T.astype(np.int32)), pa.list_(pa.int32()))
    filled = (counts.where("gram IS NOT NULL").join(F.broadcast(bits), "lang").where("texts >= least")
              .select("word", "bit", F.explode(at("gram")).alias("place"))
              .groupBy("word", "place").agg(F.bit_or("bit").alias("bits")).toArrow())
    words = np.zeros((max(1, -(-len(totals) // 64)), 1 << FILTER_BITS), np.uint64)
    words[filled["word"].to_numpy(), filled["place"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return LanguageFilter([row.lang for row in totals], words)


def predicted(text: str, known: LanguageFilter) -> Column:
    """(lang_pred, score) for text column ``text``; a NULL text, or one without letters, is ``und`` with score 0."""
    @arrow_udf("struct<lang_pred:string,score:double>")
    def of_batch(texts: pa.Array) -> pa.Array:
        found = [known.predict(one) for one in each_text(texts)]
        return pa.StructArray.from_arrays([pa.array([one[0] for one in found], pa.string()),
                                           pa.array([one[1] for one in found], pa.float64())], ["lang_pred", "score"])
    return of_batch(as_bytes(text))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Held out are documents whose id has a CRC-32 that leaves 2 by 4, and those
    without an id.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    documents = read_table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    known = learned_filter(documents.where(~F.col("held_out")))
    return documents.select("doc_id", "held_out", predicted("text", known).alias("found")).select("doc_id", "held_out", "found.*")


def _gram_rows(seen: dict[str, list[np.ndarray]]):
    """How many texts of each language have each n-gram; the row without an n-gram counts all texts."""
    for name, texts in seen.items():
        found, times = np.unique(np.concatenate(texts), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * (len(found) + 1), pa.string()), pa.array([*found.view(np.int64).tolist(), None], pa.int64()),
             pa.array([*times.tolist(), len(texts)], pa.int64())], ["lang", "gram", "texts"])


@lru_cache(maxsize=1)
def _lower_letters() -> np.ndarray:
    """For each code point its lower-case letter, 0 if it is none."""
    lower = np.zeros(0x110000, np.uint32)
    for code in range(len(lower)):
        char = chr(code)
        if char.isalpha():
            lower[code] = ord(char.lower()[0])
    return lower
