"""Licence notices in texts, by the Dice coefficient of their word bigrams.

Every line is compared with the wording of known notices after both are reduced
to lower-case words. A line of a bigrams and a notice of b have a coefficient of
at most 2 min(a, b) / (a + b), so lines whose length rules out every notice are
dropped before their words are even taken apart, and only notices within that
bound are compared. All of it are column expressions.

Longer wordings, and notices inside a paragraph or over several lines, are found by
:func:`licence_passages`. It looks up the bigrams of whole texts among those of all
templates, and compares every stretch of them with the templates it may be close to.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regmarket.llm.licence_texts import templates
from regmarket.sources.tables import read_table

MIN_DICE = 0.8

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0.",
    "BSD": "Released under the BSD License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
}


def notice_words(notice: str) -> list[str]:
    return re.findall("[a-z0-9]+", notice.lower())


def line_words(line: Column) -> Column:
    """The lower-case ASCII words and numbers of a line."""
    return F.regexp_extract_all(F.lower(line), F.lit("[a-z0-9]+"), F.lit(0))


def bigrams(words: Column | str) -> Column:
    """The pairs of neighbouring words, of at least two words."""
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, 1 << 30),
                      lambda a, b: F.concat_ws(" ", a, b))


def licence_lines(documents: DataFrame, text: str = "text", key: str = "doc_id",
                  notices: dict[str, str] = NOTICES, min_dice: float = MIN_DICE) -> DataFrame:
    """(key, line_number, licence, dice) for each line that words a licence notice; lines count from 1.

    The coefficient is twice the distinct bigrams in common over the bigrams of
    both. A line gets the notice it is closest to, the first by name of equally
    close ones. NULL and empty texts have none, and rows are reported as often as they
    repeat.
    """
    known = {name: sorted({" ".join(pair) for pair in zip(words, words[1:], strict=False)})
             for name, words in sorted((name, notice_words(notice)) for name, notice in notices.items())}
    sizes = [len(pairs) for pairs in known.values()]
    least, most = min_dice / (2 - min_dice), (2 - min_dice) / min_dice

    def closeness(name: str) -> Column:
        pairs, size = known[name], F.size("pairs")
        dice = 2 * F.size(F.array_intersect("pairs", F.array(*map(F.lit, pairs)))) / (size + len(pairs))
        near = size.between(len(pairs) * least, len(pairs) * most)
        return F.struct(F.when(near, dice).otherwise(0.0).alias("dice"), F.lit(name).alias("licence"))

    best = F.reduce(F.array(*map(closeness, known)), F.struct(F.lit(0.0).alias("dice"), F.lit("").alias("licence")),
                    lambda a, b: F.when(b["dice"] > a["dice"], b).otherwise(a))
    every = F.array(*map(F.lit, sorted({pair for pairs in known.values() for pair in pairs})))
    # As a generator's output the pairs are worked out once, not again for every use of them.
    pairs = F.inline(F.array(F.struct(bigrams(line_words(F.col("line"))).alias("pairs"))))
    return (documents.select(F.col(key).alias("key"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
            .where((F.regexp_count("line", F.lit("[A-Za-z0-9]+")) - 1).between(
                max(1.0, min(sizes) * least), max(sizes) * most))
            .select("key", "place", pairs)
            .where(F.arrays_overlap("pairs", every))
            .select("key", "place", best.alias("best"))
            .where(F.col("best.dice") >= min_dice)
            .select(F.col("key").alias(key), (F.col("place") + 1).alias("line_number"), "best.licence", "best.dice"))


# Words that many texts have, so that looking for them would sort out few.
FREQUENT = set("""a above all and any are as at by charge conditions either file following for free from general if in
    included including is may of option or other person provided public purpose released rights source subject terms that
    the this to under use version with without work you""".split())


def telling_words(wordings: list[tuple[str, str]], min_dice: float = MIN_DICE) -> list[str]:
    """Words one of which every text has that words a licence closely enough.

    A passage can only reach ``min_dice`` with a certain share of a wording's
    bigrams. Words are added until fewer than that are left without any of them.
    """
    chosen: list[str] = []
    for words in sorted((notice_words(text) for _, text in wordings), key=len):
        pairs = {*zip(words, words[1:], strict=False)}
        least = len(pairs) * min_dice / (2 - min_dice)
        for word in sorted({*words}, key=lambda one: (one not in chosen, one in FREQUENT or one.isdigit(), -len(one), one)):
            if not pairs or len(pairs) < least:
                break
            chosen += [word] if word not in chosen else []
            pairs = {pair for pair in pairs if word not in pair}
    return chosen


def apart(finds: Column) -> Column:
    """The finds (first_word, last and others) of an array, less those that overlap one kept before them."""
    return F.aggregate(finds, F.filter(finds, lambda _: F.lit(False)), lambda kept, find: F.when(
        F.exists(kept, lambda one: (one["first_word"] <= find["last"]) & (find["first_word"] <= one["last"])), kept)
        .otherwise(F.array_append(kept, find)))


def closest_passages(hits: Column, pairs: Column, min_dice: float) -> Column:
    """(first_word, last, common, dice) of the passages closest to a wording of ``pairs`` distinct bigrams.

    ``hits`` are the places ``at`` of its bigrams in a text, in order, with the
    ``number`` of each. From every place on, all ends are tried that can still
    reach ``min_dice``.
    """
    longest = F.floor(pairs * ((2 - min_dice) / min_dice)).cast("int") + 1

    def from_here(first: Column, place: Column) -> Column:
        def step(state: Column, hit: Column) -> Column:
            seen = F.array_union(state["seen"], F.array(hit["number"]))
            return F.struct(seen.alias("seen"), F.greatest(state["best"], F.struct(
                (2 * F.size(seen) / (pairs + hit["at"] - first["at"] + 1)).alias("dice"), F.size(seen).alias("common"),
                hit["at"].alias("last"))).alias("best"))
        start = F.struct(F.array().cast("array<int>").alias("seen"), F.struct(
            F.lit(0.0).alias("dice"), F.lit(0).alias("common"), F.lit(0).alias("last")).alias("best"))
        best = F.aggregate(F.slice(hits, place + 1, longest), start, step, lambda state: state["best"])
        return F.struct((-best["dice"]).alias("far"), first["at"].alias("first_word"), best["last"].alias("last"),
                        best["common"].alias("common"))
    return apart(F.array_sort(F.filter(F.transform(hits, from_here), lambda find: find["far"] <= -min_dice)))


def licence_passages(documents: DataFrame, text: str = "text", key: str = "doc_id",
                     wordings: list[tuple[str, str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """(key, first_word, n_words, licence, dice) for each passage that words a licence, across line breaks.

    Words are runs of ASCII letters and digits, counted from 0. A passage is
    compared with a template by the distinct bigrams they have in common, twice
    their number over the bigrams of both. Of finds that overlap, the one with most
    bigrams in common is reported. NULL and empty texts have no find, and rows are
    reported as often as they repeat.
    """
    wordings, rows = wordings or templates(), []
    for template, (licence, wording) in enumerate(wordings):
        words = notice_words(wording)
        distinct = sorted({" ".join(pair) for pair in zip(words, words[1:], strict=False)})
        rows += [(pair, template, licence, number, len(distinct)) for number, pair in enumerate(distinct)]
    known = documents.sparkSession.createDataFrame(rows, "pair string, template int, licence string, number int, pairs int")
    speaking = F.lower(text).rlike(rf"\b({'|'.join(telling_words(wordings, min_dice))})\b")
    pairs = (documents.where(speaking).select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                                              line_words(F.col(text)).alias("words"))
             .select("row", "key", F.posexplode(bigrams("words")).alias("at", "pair")))
    finds = (pairs.join(F.broadcast(known), "pair").groupBy("row", "key", "template", "licence", "pairs")
             .agg(F.collect_list(F.struct("at", "number")).alias("hits"))
             .where(F.size(F.array_distinct("hits.number")) >= F.col("pairs") * (min_dice / (2 - min_dice)) - 1e-9)
             .withColumn("hits", F.array_sort("hits"))
             .select("row", "key", "template", "licence", F.inline(closest_passages(F.col("hits"), F.col("pairs"), min_dice))))
    ranked = F.struct((-F.col("common")).alias("fewer"), "far", "template", "first_word", "last", "licence")
    return (finds.groupBy("row", "key").agg(F.array_sort(F.collect_list(ranked)).alias("finds"))
            .select(F.col("key").alias(key), F.inline(apart(F.col("finds"))))
            .select(key, "first_word", (F.col("last") - F.col("first_word") + 2).alias("n_words"), "licence", (-F.col("far")).alias("dice")))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence texts, headers and notices in all documents."""
    return licence_passages(read_table(spark, folder, "documents"))
