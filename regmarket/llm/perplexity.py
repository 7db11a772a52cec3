"""Log-probabilities of texts under an interpolated word bigram model.

The probability of a word after another mixes three estimates: how often the
pair occurs among the training texts relative to the first word, how often the
word occurs at all, and an even share for every known word and one unknown. The
weights of the mixture depend on how often the first word was seen, in buckets
by powers of two. They are learned by expectation-maximisation on a part of the
training texts that is left out of the counts for this purpose (deleted
interpolation). Scores then use the counts of all training texts.

Counting. Texts are packed into chunks of bounded size whose words are numbered.
Every chunk asks for the counts of its distinct words and pairs, as sorted
64-bit hashes cut into ranges. One task per range adds up the counts of all
chunks and answers each with the totals in the order it asked. No table of all
words or pairs is ever in one place, and none is pruned.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from regmarket.llm.texts import as_bytes, stored
from regmarket.sources.tables import read_table

CHUNK_BYTES = 4_000_000
RANGE_TOKENS = 2_000_000
LEFT_OUT = 20
EM_ROUNDS = 50
BUCKETS = 40
_END = xxhash.xxh64_intdigest(b" ")
_STEPS = 4


def packed(documents: DataFrame) -> DataFrame:
    """Chunks of the documents (key, held_out, deleted, text), as a stored table.

    ``words`` holds the hashes of a chunk's words, commonest first, ``tokens``
    the number of each token's word. Every document ends in one end token.
    """
    key = documents.schema["key"].dataType.simpleString()

    def slices(batch):
        part = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)) // CHUNK_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        return (batch.slice(start, end - start) for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=False))

    def pack(batches):
        for batch in batches:
            for part in slices(batch):
                counted = part.filter(pc.invert(part.column("deleted")))
                if counted.num_rows:
                    yield _chunk(counted, False)
            for part in slices(batch.filter(batch.column("deleted"))):
                yield _chunk(part, True)
    chunks = documents.select("key", "held_out", "deleted", as_bytes("text").alias("text")).mapInArrow(
        pack, f"deleted boolean, keys array<{key}>, held_out array<boolean>, tokens binary, words binary, n_tokens long")
    return stored(chunks.withColumn("chunk", F.monotonically_increasing_id()), "chunks")


def _chunk(rows: pa.RecordBatch, deleted: bool) -> pa.RecordBatch:
    numbers = defaultdict(count(1).__next__)
    tokens: list[int] = []
    for text in rows.column("text"):
        tokens += map(numbers.__getitem__, text.as_py().lower().split())
        tokens.append(0)
    tokens = np.array(tokens, np.uint32)
    order = np.argsort(-np.bincount(tokens, minlength=len(numbers) + 1), kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order))
    words = np.array([_END, *map(xxhash.xxh64_intdigest, numbers)], np.uint64)[order]
    whole = pa.array([0, rows.num_rows], pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array([deleted]), pa.ListArray.from_arrays(whole, rows.column("key")),
        pa.ListArray.from_arrays(whole, rows.column("held_out")), pa.array([squeeze(place[tokens])], pa.binary()),
        pa.array([squeeze(words)], pa.binary()), pa.array([len(tokens)])],
        ["deleted", "keys", "held_out", "tokens", "words", "n_tokens"])


def squeeze(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of equal rank together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unsqueeze(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class Chunk:
    """The distinct words and pairs of a chunk, sorted by hash, and where they occur."""

    def __init__(self, tokens: bytes, words: bytes):
        self.tokens, self.words = unsqueeze(tokens, np.uint32), unsqueeze(words, np.uint64)
        order = np.argsort(self.words)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        hashes = self.words[self.tokens]
        self.end = place[np.flatnonzero(self.words == np.uint64(_END))[0]]
        self.last = np.flatnonzero(hashes == np.uint64(_END))
        before = np.concatenate((np.array([_END], np.uint64), hashes[:-1]))
        pairs = (before ^ before >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + hashes
        pairs = (pairs ^ pairs >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        self.grams = [(self.words[order], place[self.tokens]), np.unique(pairs, return_inverse=True)]


def gram_counts(chunks: DataFrame) -> DataFrame:
    """Training counts for every chunk: (order, part, chunk, total, kept, types, tokens), stored.

    ``total`` has the counts among all training texts, in the order of the
    chunk's sorted words (order 1) or pairs (order 2); ``kept``, for chunks
    left out, the counts without those. ``types`` and ``tokens`` add up to the
    numbers of distinct and of all training words or pairs.
    """
    tasks = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(tasks, (chunks.agg(F.sum("n_tokens")).first()[0] or 0) // RANGE_TOKENS)
    edges = np.array([(1 << 64) * n // parts for n in range(1, parts)], np.uint64)

    def ask(batches):
        for batch in batches:
            for row in _rows(batch):
                chunk = Chunk(row["tokens"], row["words"])
                learned = np.repeat(~np.array(row["held_out"], bool), np.diff(chunk.last, prepend=-1))
                for order, (keys, index) in enumerate(chunk.grams, 1):
                    seen = np.bincount(index, learned, len(keys)).astype(np.uint32)
                    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                    blobs = [(part, squeeze(keys[a:b]), squeeze(seen[a:b]))
                             for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
                    n = len(blobs)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([order] * n, pa.int32()), pa.array([one[0] for one in blobs], pa.int32()),
                         pa.array([row["chunk"]] * n), pa.array([row["deleted"]] * n),
                         pa.array([one[1] for one in blobs], pa.binary()), pa.array([one[2] for one in blobs], pa.binary())],
                        ["gram", "part", "chunk", "deleted", "keys", "seen"])

    def answer(table: pa.Table) -> pa.Table:
        keys = [unsqueeze(one.as_py(), np.uint64) for one in table["keys"]]
        seen = np.concatenate([unsqueeze(one.as_py(), np.uint32) for one in table["seen"]]).astype(float)
        deleted = table["deleted"].to_pylist()
        index = np.unique(np.concatenate(keys), return_inverse=True)[1]
        total = np.bincount(index, seen)
        kept = np.bincount(index, seen * np.repeat(~np.array(deleted), [len(one) for one in keys]))
        cuts = np.cumsum([len(one) for one in keys])[:-1]
        wanted = np.split(index, cuts)
        first = np.arange(len(keys)) == 0
        return pa.table({
            "gram": table["gram"], "part": table["part"], "chunk": table["chunk"],
            "total": pa.array([squeeze(total[one].astype(np.uint64)) for one in wanted], pa.binary()),
            "kept": pa.array([squeeze(kept[one].astype(np.uint64)) if left else b"" for one, left in zip(
                wanted, deleted, strict=True)], pa.binary()),
            "types": pa.array(first * int((total > 0).sum())), "tokens": pa.array(first * int(total.sum()))})

    asked = chunks.select("chunk", "deleted", "held_out", "tokens", "words").mapInArrow(
        ask, "gram int, part int, chunk long, deleted boolean, keys binary, seen binary")
    return stored(asked.groupBy("gram", "part").applyInArrow(
        answer, "gram int, part int, chunk long, total binary, kept binary, types long, tokens long"), "counts")


def _with_counts(chunks: DataFrame, counts: DataFrame, column: str) -> DataFrame:
    """The chunks with their answers in the order of the hash ranges."""
    answers = counts.groupBy("chunk").agg(F.array_sort(F.collect_list(
        F.struct("gram", "part", F.col(column).alias("counts")))).alias("answers"))
    return chunks.join(answers, "chunk")


def _estimates(tokens: bytes, words: bytes, answers: list[dict], total: int) -> tuple[Chunk, np.ndarray, ...]:
    """Per token: count of its word, count of the word before, and both relative frequencies."""
    chunk = Chunk(tokens, words)
    single, pair = (np.concatenate([unsqueeze(one["counts"], np.uint64) for one in answers if one["gram"] == order])
                    .astype(float) for order in (1, 2))
    word = single[chunk.grams[0][1]]
    before = np.concatenate((single[[chunk.end]], word[:-1]))
    return chunk, word, before, pair[chunk.grams[1][1]] / np.maximum(before, 1), word / max(1, total)


def mixture_weights(chunks: DataFrame, counts: DataFrame, types: int) -> np.ndarray:
    """Weights of (pair, word, even share) for each bucket of the first word's count.

    The texts left out are reduced to how often each combination of bucket and
    rounded estimates occurs, a table of bounded size, on which the
    expectation-maximisation runs. Buckets that never occur weigh evenly.
    """
    left_out = chunks.where("deleted")
    answers = counts.join(left_out.select("chunk"), "chunk", "left_semi")
    learned = ((counts.where("gram = 1").agg(F.sum("tokens")).first()[0] or 0)
               - (left_out.agg(F.sum("n_tokens")).first()[0] or 0))

    def combinations(batches):
        for batch in batches:
            for row in _rows(batch):
                _, _, before, pair, word = _estimates(row["tokens"], row["words"], row["answers"], learned)
                keys, times = np.unique(np.stack((_bucket(before), _rounded(pair), _rounded(word))), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(one) for one in (*keys.astype(np.int64), times)],
                                                 ["bucket", "pair", "word", "times"])
    table = (_with_counts(left_out, answers, "kept").select("tokens", "words", "answers")
             .mapInArrow(combinations, "bucket long, pair long, word long, times long")
             .groupBy("bucket", "pair", "word").agg(F.sum("times").alias("times"))
             .orderBy("bucket", "pair", "word").toPandas())
    weights = np.full((BUCKETS, 3), 1 / 3)
    for bucket, rows in table.groupby("bucket"):
        parts = np.column_stack((_value(rows["pair"]), _value(rows["word"]), np.full(len(rows), 1 / (types + 1))))
        for _ in range(EM_ROUNDS):
            shares = parts * weights[bucket]
            shares /= shares.sum(axis=1, keepdims=True)
            weights[bucket] = np.maximum(rows["times"].to_numpy() @ shares / rows["times"].sum(), 1e-6)
        weights[bucket] /= weights[bucket].sum()
    return weights


def scored(documents: DataFrame) -> DataFrame:
    """Scores of all documents (key, held_out, text), learned from those not held out.

    Per document: n_tokens, n_known (seen in training), train_tokens,
    ``base_score`` under add-one smoothed word counts and ``score`` under the
    mixture, both as log10. A NULL or empty text is its end token alone.
    """
    left_out = ~F.col("held_out") & (F.pmod(F.xxhash64("key", "text"), F.lit(LEFT_OUT)) == 0)
    chunks = packed(documents.withColumn("deleted", left_out))
    counts = gram_counts(chunks)
    types, total = (int(value or 0) for value in counts.where("gram = 1").agg(F.sum("types"), F.sum("tokens")).first())
    weights = mixture_weights(chunks, counts, types)
    names = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}

    @arrow_udf("array<struct<n_tokens:long,n_known:long,base_score:double,score:double>>")
    def score(tokens: pa.Array, words: pa.Array, answers: pa.Array) -> pa.Array:
        offsets, columns = [0], []
        for one, hashes, found in zip(tokens, words, answers, strict=True):
            chunk, word, before, pair, share = _estimates(one.as_py(), hashes.as_py(), found.as_py(), total)
            weight = weights[_bucket(before)]
            mixed = weight[:, 0] * pair + weight[:, 1] * share + weight[:, 2] / (types + 1)
            starts = np.concatenate(([0], chunk.last[:-1] + 1))
            columns.append((np.diff(chunk.last, prepend=-1), np.add.reduceat((word > 0).astype(np.int64), starts),
                            np.add.reduceat(np.log10((word + 1) / (total + types + 1)), starts),
                            np.add.reduceat(np.log10(mixed), starts)))
            offsets.append(offsets[-1] + len(starts))
        values = [pa.array(np.concatenate(one), kind) for one, kind in zip(zip(*columns, strict=True), names.values(), strict=True)
                  ] if columns else [pa.array([], kind) for kind in names.values()]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(values, list(names)))

    rows = F.explode(F.arrays_zip("keys", "held_out", score("tokens", "words", "answers").alias("figures"))).alias("row")
    return (_with_counts(chunks, counts, "total").select(rows)
            .select(F.col("row.keys").alias("key"), "row.held_out", "row.figures.*")
            .withColumn("train_tokens", F.lit(total).cast("long")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them.

    Held out are documents whose id has a CRC-32 that leaves 2 by 7, and those
    without an id.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(True))
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").alias("key"), held_out.alias("held_out"), "text")
    return scored(documents).select(F.col("key").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens",
                                    "base_score", "score")


def _rows(batch: pa.RecordBatch):
    """The rows of a batch as dictionaries, copied to Python one at a time."""
    return (batch.slice(number, 1).to_pylist()[0] for number in range(batch.num_rows))


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(before + 1).astype(np.int64), BUCKETS - 1)


def _rounded(estimate: np.ndarray) -> np.ndarray:
    """A probability as a whole number of quarter powers of two, 1 for zero."""
    return np.where(estimate > 0, np.rint(np.log2(np.maximum(estimate, 1e-300)) * _STEPS), 1).astype(np.int64)


def _value(rounded) -> np.ndarray:
    return np.where(rounded == 1, 0.0, np.exp2(np.minimum(rounded, 0) / _STEPS))
