"""A quality classifier over document statistics.

Each text is reduced to a few statistics. Random Fourier features turn a linear
model over them into an approximation of one with a Gaussian kernel. Every
partition of labelled rows adds up its part of the normal equations, those are
summed in Spark, and a ridge regression is solved from the total, whose size
does not depend on the number of rows. Isotonic regression on labelled rows
kept out of the fit turns the raw scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from regmarket.llm.texts import as_bytes, checkpointed, each_text
from regmarket.sources.tables import read_table

FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
SEED = 11
CALIBRATION_STEPS = 512
TIE_SHARE = 1e-3
SUMMING_TASKS = 16

_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:'\"-", b"!?", b"|", b"#*$%&<>")
_CLASS_OF = np.array([[byte in members for members in _CLASSES] for byte in range(256)], float)
N_STATISTICS = len(_CLASSES) + 8


def statistics(text: bytes) -> np.ndarray:
    """The document statistics; all 0 for an empty text."""
    words = text.split()
    if not words:
        return np.zeros(N_STATISTICS)
    n = len(words)
    bytes_seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = bytes_seen / len(text)
    present = shares[shares > 0]
    lines = [line for line in text.split(b"\n") if line.strip()]
    distinct = len(set(words))
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    return np.concatenate((shares @ _CLASS_OF, (
        np.log1p(n), np.log1p((len(text) - n) / n), np.log1p(distinct), distinct / n, repeated / n,
        1 - len(set(lines)) / len(lines), np.log1p(n / len(lines)), -(present * np.log(present)).sum())))


def text_statistics(text: str) -> Column:
    """The statistics of a text column as an array."""
    @arrow_udf("array<double>")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(one) for one in each_text(texts)], pa.list_(pa.float64()))
    return of_batch(as_bytes(text))


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the statistics, ridge weights and calibration steps."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw_steps: np.ndarray
    levels: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant, one line per row of statistics."""
        rng = np.random.default_rng(SEED)
        directions = rng.normal(0, 1 / KERNEL_WIDTH, (rows.shape[1], FEATURES))
        waves = np.cos((rows - self.mean) / self.spread @ directions + rng.uniform(0, 2 * np.pi, FEATURES))
        return np.column_stack((waves * np.sqrt(2 / FEATURES), np.ones(len(rows))))

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a good document; ties of the calibration keep the order of the raw scores."""
        raw = self.raw(rows)
        return (1 - TIE_SHARE) * np.interp(raw, self.raw_steps, self.levels) + TIE_SHARE / (1 + np.exp(-raw))


def model_score(statistics_column: str, model: QualityModel, calibrated: bool = True) -> Column:
    """The model's score of a column of statistics."""
    @arrow_udf("double")
    def of_batch(rows: pa.Array) -> pa.Array:
        return pa.array((model.score if calibrated else model.raw)(_matrix(rows)))
    return of_batch(F.col(statistics_column))


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fits the model to rows of (statistics, label, part).

    Rows of part 0 calibrate, all others fit. Without rows to fit or calibrate
    every score is close to 0.5.
    """
    places = range(N_STATISTICS)
    moments = labelled.agg(*[f(F.col("statistics")[n]) for f in (F.avg, F.stddev_pop) for n in places]).first()
    mean = np.array([moments[n] or 0.0 for n in places])
    spread = np.array([moments[N_STATISTICS + n] or 1.0 for n in places])
    model = QualityModel(mean, spread, np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))

    def equations(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                lines = model.features(_matrix(batch.column(0)))
                total += lines.T @ np.column_stack((lines, batch.column(1).to_numpy()))
        yield _packed(total)

    def added(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_py()).reshape(total.shape)
        yield _packed(total)

    parts = (labelled.where("part != 0").select("statistics", F.col("label").cast("double"))
             .mapInArrow(equations, "total binary").repartition(SUMMING_TASKS).mapInArrow(added, "total binary"))
    total = sum(np.frombuffer(row.total).reshape(FEATURES + 1, FEATURES + 2) for row in parts.collect())
    count = max(1.0, total[-1, -2])
    weights = np.linalg.solve(total[:, :-1] + RIDGE * count / FEATURES * np.eye(FEATURES + 1), total[:, -1])
    model = QualityModel(mean, spread, weights, model.raw_steps, model.levels)

    raw = model_score("statistics", model, calibrated=False)
    steps = (labelled.where("part = 0").select(raw.alias("raw"), "label")
             .groupBy(F.floor(F.least(F.greatest("raw", F.lit(-1.0)), F.lit(2.0)) * CALIBRATION_STEPS / 3).alias("step"))
             .agg(F.avg("raw").alias("raw"), F.avg("label").alias("label"), F.count("label").alias("rows"))
             .orderBy("step").collect())
    if not steps:
        return model
    return QualityModel(mean, spread, weights, *isotonic([(row.raw, row.label, row.rows) for row in steps]))


def isotonic(steps: list[tuple[float, float, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares non-decreasing levels of (position, value, weight), as positions and levels."""
    pooled: list[tuple[float, float, float]] = []
    for place, value, weight in steps:
        while pooled and pooled[-1][1] >= value:
            before, level, mass = pooled.pop()
            place, value = ((before * mass + place * weight) / (mass + weight),
                            (level * mass + value * weight) / (mass + weight))
            weight += mass
        pooled.append((place, value, weight))
    return np.array([one[0] for one in pooled]), np.array([one[1] for one in pooled])


def fitted_on(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> QualityModel:
    """The model for ``documents`` (doc_id, statistics), from those with a label in ``labels``.

    ``learn_from`` restricts the documents used. Repeated labels of a document
    are averaged; a NULL label or document id teaches nothing.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    chosen = documents if learn_from is None else documents.where(learn_from)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(5)).alias("part")
    return fit_quality(checkpointed(chosen.join(known, "doc_id").select("statistics", "label", part)))


def good_documents(documents: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """The documents that the classifier does not reject, with all their columns."""
    model = fitted_on(documents.select("doc_id", text_statistics(text).alias("statistics")), labels)

    @arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(one) for one in each_text(texts)]).reshape(-1, N_STATISTICS)
        return pa.array(model.score(rows) >= 0.5)
    return documents.where(good(as_bytes(text)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones.

    The third whose id has a CRC-32 that leaves 1 by 3 is held out, as are
    documents without an id.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True)).alias("held_out")
    documents = checkpointed(read_table(spark, folder, "documents").select(
        "doc_id", held_out, text_statistics("text").alias("statistics")))
    model = fitted_on(documents, read_table(spark, folder, "labels"), ~F.col("held_out"))
    return (documents.select("doc_id", "held_out", model_score("statistics", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def _packed(total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])
