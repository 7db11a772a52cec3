"""What the text operators share: reading columns as bytes, words, checkpoints.

A word is a run of characters other than the space and the control characters
from tab to carriage return. Python's ``bytes.split`` cuts at exactly those
characters, and ``bytes.lower`` changes exactly A-Z, so texts are handled as
UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmarket.session import checkpoint_root, work_path

SPACES = r"[\x20\x09-\x0D]+"


def as_bytes(name: str) -> Column:
    """A text column as UTF-8 bytes, NULL as empty."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b""))


def each_text(column: pa.Array):
    """The texts of an Arrow batch, one at a time, so that only one is copied to Python."""
    return (value.as_py() or b"" for value in column)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end, in bytes."""
    codes = np.frombuffer(text, np.uint8)
    in_word = np.concatenate(([False], (codes != 32) & ((codes < 9) | (codes > 13)), [False]))
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    return edges[::2], edges[1::2]


def word_count(text: Column) -> Column:
    """Number of words of a text column, 0 for NULL; runs in the JVM."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), rf"^{SPACES}|{SPACES}$", "")
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, SPACES))).cast("long")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there from now on."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table to the shared folder; smaller than a checkpoint for many rows."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
