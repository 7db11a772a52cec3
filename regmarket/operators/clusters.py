"""Grouping offices by market mix, and maker-name spellings by a normalised key."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regmarket.functions import strip_unicode
from regmarket.operators.quality import alias_closure
from regmarket.session import checkpoint_root

OTHER = "(other)"


def _shares(df: DataFrame, key: str, feature: Column, prefix: str) -> DataFrame:
    """Per key, each feature value's share of the key's total count."""
    per = df.groupBy(key, feature.alias("_feature")).agg(F.sum("count").alias("_n"))
    total = F.sum("_n").over(Window.partitionBy(key))
    return per.select(key, F.concat(F.lit(prefix), F.col("_feature")).alias("feature"),
                      F.try_divide(F.col("_n").cast("double"), total.cast("double")).alias("share"))


def office_mix_features(stored: DataFrame, facts: DataFrame) -> DataFrame:
    """(rto, feature, share) rows: the office's shares by raw fuel label and by maker, without either as '(other)'."""
    fuels = stored.filter(F.col("rto").isNotNull() & (F.col("count") > 0))
    makers = facts.filter(F.col("rto").isNotNull() & (F.col("count") > 0))
    return (_shares(fuels, "rto", F.coalesce(F.col("fuel"), F.lit(OTHER)), "fuel:")
            .unionByName(_shares(makers, "rto", F.coalesce(F.col("brand"), F.lit(OTHER)), "maker:")))


def cluster_offices(features: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """k-means over the offices' share vectors (Spark ML, distributed).

    Feature positions come from a dense rank over the distinct feature names,
    and each office's vector is built from its own rows, so no
    office-by-feature table is pivoted on the driver. With fewer than two
    offices or clusters everything is cluster 0, and there are never more
    clusters than offices.
    """
    checkpoint_root(features.sparkSession)
    names = features.select("feature").distinct()
    index = names.withColumn("_i", F.dense_rank().over(Window.orderBy("feature")) - 1)
    width = names.count()
    indexed = features.join(index, "feature")
    per_office = indexed.groupBy("rto").agg(F.map_from_entries(F.collect_list(F.struct("_i", "share"))).alias("_m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                        lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0)))
    vectors = per_office.select("rto", array_to_vector(dense).alias("features")).cache()
    offices = vectors.count()
    if offices < 2 or k < 2:
        clustered = vectors.select("rto", F.lit(0).alias("cluster"))
    else:
        model = KMeans(k=min(k, offices), seed=seed, maxIter=max_iter, featuresCol="features",
                       predictionCol="cluster").fit(vectors)
        clustered = model.transform(vectors).select("rto", F.col("cluster").cast("int").alias("cluster"))
    clustered = clustered.checkpoint(eager=True)
    vectors.unpersist()
    return clustered


def office_fuel_mix_clusters(stored: DataFrame, facts: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Each office's cluster with the figures that describe it: EV share, leading fuel label and maker."""
    checkpoint_root(facts.sparkSession)
    features = office_mix_features(stored, facts).checkpoint()
    clusters = cluster_offices(features, k, seed)
    ev = (facts.filter(F.col("rto").isNotNull()).groupBy("rto")
          .agg(F.sum("count").alias("total_vehicles"),
               F.try_divide(F.sum(F.when(F.col("fuel") == "EV", F.col("count"))).cast("double"),
                            F.sum("count").cast("double")).alias("ev_share")))
    lead = (features.groupBy("rto", F.split("feature", ":").getItem(0).alias("_kind"))
            .agg(F.max_by(F.regexp_extract("feature", r"^[^:]*:(.*)$", 1), F.struct("share", "feature")).alias("_top")))
    leads = lead.groupBy("rto").agg(
        F.max(F.when(F.col("_kind") == "fuel", F.col("_top"))).alias("top_fuel"),
        F.max(F.when(F.col("_kind") == "maker", F.col("_top"))).alias("top_maker"))
    return (clusters.join(ev, "rto", "left").join(leads, "rto", "left")
            .withColumn("cluster_size", F.count(F.lit(1)).over(Window.partitionBy("cluster")))
            .select("rto", "cluster", "cluster_size", "total_vehicles", "ev_share", "top_fuel", "top_maker")
            .orderBy("cluster", "rto"))


# Legal-form and filler words that do not tell makers apart, in upper case.
NAME_NOISE_WORDS = ("LTD", "LIMITED", "PVT", "PRIVATE", "INC", "CORP", "CORPORATION", "CO", "COMPANY", "THE")
# Shorter words differ by one letter too often to be taken for misspellings.
MISSPELT_WORD_LETTERS = 6


def name_key(name) -> Column:
    """A maker name reduced to its distinguishing words.

    Upper-cased, '&' read as 'AND', punctuation turned into spaces (letters of
    every script stay), legal-form words dropped and spaces collapsed.
    """
    text = F.upper(strip_unicode(name))
    text = F.regexp_replace(text, "&", " AND ")
    text = F.regexp_replace(text, r"[^\p{L}\p{M}\p{N} ]", " ")
    words = F.filter(F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " "),
                     lambda w: (w != "") & ~w.isin(list(NAME_NOISE_WORDS)))
    key = F.array_join(words, " ")
    return F.when(key != "", key)


def one_letter_less(key) -> Column:
    """The key itself and every form of it with one letter missing from a longer word.

    Two keys have a form in common when one letter is missing, added, replaced
    or swapped with the next. Digits stay, as they tell names apart.
    """
    words = F.split(key, " ")

    def without(word: Column, place: Column) -> Column:
        def shortened(at: Column) -> Column:
            less = F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word)))
            return F.array_join(F.transform(words, lambda other, n: F.when(n == place, less).otherwise(other)), " ")
        letters = F.filter(F.sequence(F.lit(1), F.length(word)), lambda at: F.substring(word, at, F.lit(1)).rlike(r"\p{L}"))
        return F.when(F.length(word) >= MISSPELT_WORD_LETTERS, F.transform(letters, shortened)).otherwise(F.array())
    return F.array_distinct(F.concat(F.array(key), F.flatten(F.transform(words, without))))


def misspelt_keys(keys: DataFrame) -> DataFrame:
    """(alias, final) for every key of ``keys`` (key, known, rows) that looks like a misspelling of ``final``.

    A key is taken for a misspelling of the most frequent key one letter away,
    known ones first; known keys are right as they are. Each form is reduced to
    its leading key, so keys are never paired with each other.
    """
    rank = F.struct("known", "rows", "key")
    forms = keys.select("key", "known", rank.alias("rank"), F.explode(one_letter_less(F.col("key"))).alias("form"))
    leads = forms.groupBy("form").agg(F.max("rank").alias("lead"))
    nearest = forms.filter(~F.col("known")).join(leads, "form").groupBy("key").agg(F.max("lead").alias("lead"))
    return alias_closure(nearest.filter(F.col("key") != F.col("lead.key"))
                         .select(F.col("key").alias("alias"), F.col("lead.key").alias("canonical"))).select("alias", "final")


def maker_name_clusters(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Proposed alias entries: raw spellings whose key is that of another spelling, or a letter away from it.

    ``names`` has (name, rows), one row per distinct raw spelling. Within a
    key the proposed name is the canonical name of a spelling that is already
    an alias, else a spelling that is already a canonical name, else the most
    frequent spelling without a misspelling (ties by name). One row per spelling
    that is neither an alias already nor the proposed name itself. The spellings
    are used many times, so they are checkpointed: what counts them runs once.
    """
    checkpoint_root(names.sparkSession)
    names = names.checkpoint()
    canon = aliases.select(F.col("alias").alias("name"), F.col("canonical").alias("_canonical"))
    canonical_names = aliases.select(F.col("canonical").alias("name")).distinct().withColumn("_is_canonical",
                                                                                             F.lit(True))
    spelt = (names.withColumn("_key", name_key(F.col("name"))).filter(F.col("_key").isNotNull())
             .join(canon, "name", "left").join(canonical_names, "name", "left"))
    known = F.max(F.col("_canonical").isNotNull() | F.col("_is_canonical").isNotNull())
    misspelt = misspelt_keys(spelt.groupBy(F.col("_key").alias("key")).agg(known.alias("known"), F.sum("rows").alias("rows")))
    keyed = (spelt.join(misspelt, spelt["_key"] == misspelt["alias"], "left")
             .withColumn("cluster_key", F.coalesce("final", "_key")))
    per_key = Window.partitionBy("cluster_key")
    choice = F.coalesce(
        F.min("_canonical").over(per_key),
        F.min(F.when(F.col("_is_canonical"), F.col("name"))).over(per_key),
        F.first("name").over(per_key.orderBy(F.col("final").isNotNull(), F.desc("rows"), "name")
                             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    proposals = (keyed.withColumn("proposed_canonical", choice)
                 .withColumn("spellings", F.count(F.lit(1)).over(per_key)))
    return (proposals.filter((F.col("spellings") >= 2) & F.col("_canonical").isNull()
                             & (F.col("name") != F.col("proposed_canonical")))
            .select("name", "proposed_canonical", "cluster_key", F.col("rows").cast("bigint").alias("rows"), "spellings")
            .orderBy("cluster_key", "name"))
