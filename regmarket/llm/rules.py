"""Quality rules as a cascade that stops at the first rule a document fails.

The order decides what the cascade costs, not what it keeps. Each rule's time
and share of rejected documents are therefore measured on a sample, and the
rules run in the order of rejections per second, most first.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from time import perf_counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from regmarket.llm.texts import as_bytes, each_text
from regmarket.sources.tables import read_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 2000
_SYMBOLS = list(b"#*$%&|<>")
_SPACES = list(b" \t\n\v\f\r")


class Text:
    """A text with the figures that rules ask for, each worked out when first needed."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def seen(self) -> np.ndarray:
        """How often each byte occurs."""
        return np.bincount(np.frombuffer(self.text, np.uint8), minlength=256)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words: all bytes but spaces and the later ones of a character."""
        return int(self.seen.sum() - self.seen[0x80:0xC0].sum() - self.seen[_SPACES].sum())

    @cached_property
    def symbols(self) -> int:
        return int(self.seen[_SYMBOLS].sum())

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.text.split(b"\n") if line.split(None, 1)]

    @cached_property
    def repeated_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words in windows of ``WINDOW`` words that occur twice or more in the text."""
        if len(self.words) <= WINDOW:
            return 0
        hashes = np.fromiter(map(hash, self.words), np.int64, len(self.words)).view(np.uint64)
        for span, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
            hashes = (hashes[:-span] ^ hashes[:-span] >> np.uint64(31)) * np.uint64(factor) + hashes[span:]
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        if not same.any():
            return 0
        starts = np.union1d(order[1:][same], order[:-1][same])
        cover = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + WINDOW, -1)
        return int((cover.cumsum() > 0).sum())


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document."""

    name: str
    rejects: Callable[[Text], bool]


RULES = (
    Rule("few words", lambda t: len(t.words) < MIN_WORDS),
    Rule("repeated passages", lambda t: 100 * t.repeated_words > MAX_REPEATED_PERCENT * len(t.words)),
    Rule("symbols", lambda t: 10 * t.symbols > t.word_chars),
    Rule("repeated lines", lambda t: 3 * t.repeated_lines > len(t.lines)),
    Rule("capitals", lambda t: t.seen[65:91].sum() > t.seen[97:123].sum()),
    Rule("word length", lambda t: not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words)),
    Rule("words without letters", lambda t: 3 * sum(map(_lettered, t.words)) < 2 * len(t.words)),
)


def cheapest_order(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                   sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by rejections per second on a sample of about ``sample_rows`` documents."""
    def measured(batches):
        cost, rejected = np.zeros(len(rules)), np.zeros(len(rules))
        for batch in batches:
            for one in each_text(batch.column(0)):
                for number, rule in enumerate(rules):
                    start = perf_counter()
                    rejected[number] += bool(rule.rejects(Text(one)))
                    cost[number] += perf_counter() - start
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules))), pa.array(cost), pa.array(rejected)],
                                         ["rule", "cost", "rejected"])
    share = min(1.0, sample_rows / max(1, documents.count()))
    figures = (documents.select(as_bytes(text)).sample(share, seed=1)
               .mapInArrow(measured, "rule long, cost double, rejected double")
               .groupBy("rule").agg(F.try_divide(F.sum("rejected"), F.sum("cost")).alias("gain")).collect())
    gain = {row.rule: row.gain or 0.0 for row in figures}
    return tuple(rules[number] for number in sorted(range(len(rules)), key=lambda n: -gain.get(n, 0.0)))


def passes(text: Text, rules: tuple[Rule, ...]) -> bool:
    """Whether no rule rejects the text; later rules aren't tried after a rejection."""
    return not any(rule.rejects(text) for rule in rules)


def kept_by_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The documents that pass all rules, with all their columns. NULL texts count as empty."""
    ordered = cheapest_order(documents, rules, text)

    @arrow_udf("boolean")
    def keep(texts: pa.Array) -> pa.Array:
        return pa.array([passes(Text(one), ordered) for one in each_text(texts)], pa.bool_())
    return documents.where(keep(as_bytes(text)))


def rule_figures(text: str, rules: tuple[Rule, ...]) -> Column:
    """The counts the first two rules rest on, and the cascade's verdict, of a text column."""
    kinds = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
             "n_repeat_words": pa.int64(), "kept": pa.bool_()}

    @arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, kept boolean")
    def of_batch(texts: pa.Array) -> pa.Array:
        rows = []
        for one in map(Text, each_text(texts)):
            rows.append((len(one.words), one.word_chars, one.symbols, one.repeated_lines, one.repeated_words,
                         passes(one, rules)))
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(values, kind) for values, kind in zip(
            columns, kinds.values(), strict=True)], list(kinds))
    return of_batch(as_bytes(text))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document; ``base_failed`` is the verdict of the first two rules."""
    documents = read_table(spark, folder, "documents")
    figures = documents.select("doc_id", rule_figures("text", cheapest_order(documents)).alias("figures"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return figures.select("doc_id", "figures.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "kept")


def _lettered(word: bytes) -> bool:
    """Whether a word has a letter; any character beyond ASCII counts as one."""
    return word.isalpha() or any(byte > 127 or 65 <= byte <= 90 or 97 <= byte <= 122 for byte in word)
