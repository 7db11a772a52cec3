"""From the stored table to the analysis frame (``facts``).

One output row per stored row: no de-duplication and no re-aggregation. The
maker alias lookup is an equi-join against the alias table; that table is a
fixed, tiny lookup, so the optimizer's size estimate puts it under the
broadcast threshold and the join runs map-side without shuffling the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmarket import defaults
from regmarket.functions import fuel_class, period_label
from regmarket.functions.dates import date_from_parts, month_number, year_number


def canonical_brand(rows: DataFrame, aliases: DataFrame, brand_col: str = "brand",
                    out_col: str | None = None) -> DataFrame:
    """Replace (or add as ``out_col``) the maker name by its canonical name.

    Exact, case- and space-sensitive match, one step only; names that are not
    aliases pass through and NULL stays NULL. ``aliases`` has columns
    ``alias`` and ``canonical``.
    """
    # One row per alias (the smallest canonical name if an alias repeats), so
    # the lookup can never multiply fact rows.
    lookup = aliases.groupBy(F.col("alias").alias("_alias")).agg(F.min("canonical").alias("_canonical"))
    joined = rows.join(lookup, rows[brand_col] == lookup["_alias"], "left")
    target = out_col or brand_col
    mapped = F.coalesce(F.col("_canonical"), F.col(brand_col))
    cols = []
    for name in rows.columns:
        cols.append(mapped.alias(name) if name == target else F.col(name))
    if target not in rows.columns:
        cols.append(mapped.alias(target))
    return joined.select(*cols)


def enrich_facts(stored: DataFrame, aliases: DataFrame, ev_fuels=defaults.EV_FUELS) -> DataFrame:
    """The analysis frame: canonical makers, EV/ICE class, first-of-month date and its label.

    The date is parsed per row: a numeric month or a three-letter English
    abbreviation with an integer year gives a date; anything else gives NULL,
    and such rows still count in every total.
    """
    base = stored.select("rto", "brand", "fuel", "count", "month", "year")
    mapped = canonical_brand(base, aliases)
    # Staged projections keep the parsed parts from being re-evaluated inside
    # every expression that uses them.
    parts = mapped.select(
        "rto", "brand", fuel_class(F.col("fuel"), ev_fuels).alias("fuel"),
        F.col("count").cast("bigint").alias("count"), "month", "year",
        year_number("year").alias("_y"), month_number("month").alias("_m"))
    dated = parts.select("rto", "brand", "fuel", "count", "month", "year",
                         date_from_parts("_y", "_m").alias("date"))
    return dated.select("*", period_label("date").alias("month_year"))


def brand_mapping(stored: DataFrame, aliases: DataFrame) -> DataFrame:
    """How each raw maker name maps to its reported name, with its row count."""
    counts = (stored.filter(F.col("brand").isNotNull())
              .groupBy(F.col("brand").alias("brand_raw")).agg(F.count(F.lit(1)).alias("rows")))
    mapped = canonical_brand(counts, aliases, brand_col="brand_raw", out_col="brand")
    return mapped.select("brand_raw", "brand", "rows")
