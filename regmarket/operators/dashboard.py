"""Dashboard figures and chart tables over the analysis frame (``facts``).

Every function is a lazy ``DataFrame -> DataFrame`` plan. Sums use partial
(map-side) aggregation, so a maker or office holding a large share of the rows
is pre-aggregated in every task before the shuffle. Top-k steps use
``orderBy(...).limit(n)``, which Spark runs as a per-partition top-k merged on
one task (``TakeOrderedAndProject``), never a global sort of the data. Ties are
broken by name ascending with NULL names last, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regmarket import defaults
from regmarket.functions import calendar_parts


def _total(name: str = "total_vehicles") -> Column:
    return F.sum("count").cast("bigint").alias(name)


def _sum_or_zero(cond: Column | None, name: str) -> Column:
    value = F.col("count") if cond is None else F.when(cond, F.col("count"))
    return F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for key in keys:
        part = left[key].eqNullSafe(right[key])
        cond = part if cond is None else cond & part
    return cond


def headline_kpis(facts: DataFrame, brand: str) -> DataFrame:
    """The four headline figures in one pass: total, EV, one maker's total and its EV total.

    Empty sums are 0; NULL counts are skipped.
    """
    is_ev = F.col("fuel") == "EV"
    is_brand = F.col("brand") == F.lit(brand)
    return facts.agg(
        _sum_or_zero(None, "total"),
        _sum_or_zero(is_ev, "ev_total"),
        _sum_or_zero(is_brand, "brand_total"),
        _sum_or_zero(is_brand & is_ev, "brand_ev_total"),
    )


def kpi_total(facts: DataFrame) -> DataFrame:
    return facts.agg(_sum_or_zero(None, "total_vehicles"))


def kpi_ev_total(facts: DataFrame) -> DataFrame:
    return facts.agg(_sum_or_zero(F.col("fuel") == "EV", "total_vehicles"))


def kpi_brand_total(facts: DataFrame, brand: str) -> DataFrame:
    return facts.agg(_sum_or_zero(F.col("brand") == F.lit(brand), "total_vehicles"))


def kpi_brand_ev_total(facts: DataFrame, brand: str) -> DataFrame:
    return facts.agg(_sum_or_zero((F.col("brand") == F.lit(brand)) & (F.col("fuel") == "EV"), "total_vehicles"))


def kpis_by_year(facts: DataFrame, brand: str) -> DataFrame:
    """The four headline figures per calendar year of the date (undated rows left out)."""
    is_ev = F.col("fuel") == "EV"
    is_brand = F.col("brand") == F.lit(brand)
    return (facts.filter(F.col("date").isNotNull())
            .groupBy(F.year("date").cast("int").alias("year"))
            .agg(_sum_or_zero(None, "total"), _sum_or_zero(is_ev, "ev_total"),
                 _sum_or_zero(is_brand, "brand_total"), _sum_or_zero(is_brand & is_ev, "brand_ev_total"))
            .orderBy("year"))


def fuel_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("fuel").agg(_total())


def share_of_total(totals: DataFrame, value: str = "total_vehicles", name: str = "percent") -> DataFrame:
    """Each row's percentage of the column total.

    Meant for small aggregated tables (a handful of slices): the window has no
    partition key, so all rows meet in one task.
    """
    whole = F.sum(value).over(Window.partitionBy())
    return totals.withColumn(name, F.try_divide(F.col(value).cast("double") * 100.0, whole.cast("double")))


def fuel_share(facts: DataFrame) -> DataFrame:
    return share_of_total(fuel_totals(facts))


def brand_totals(facts: DataFrame) -> DataFrame:
    """Totals per maker, largest first, then name ascending (NULL last)."""
    return (facts.groupBy("brand").agg(_total())
            .orderBy(F.desc("total_vehicles"), F.asc_nulls_last("brand")))


def _ranked_first(totals: DataFrame, key: str, n: int) -> DataFrame:
    return totals.orderBy(F.desc("total_vehicles"), F.asc_nulls_last(key)).limit(n)


def top_brands(facts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest makers, largest first; column ``total``."""
    totals = facts.groupBy("brand").agg(_total())
    return _ranked_first(totals, "brand", n).select("brand", F.col("total_vehicles").alias("total"))


def top_brands_with_others(facts: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` largest makers and one 'Others' row with the rest, if the rest is above 0.

    The first ``n`` come from a top-k; the remainder is an anti-join against
    them followed by one global sum, so the maker totals are never gathered
    into a single task. Percent is of the output rows' sum.
    """
    totals = facts.groupBy("brand").agg(_total())
    first = _ranked_first(totals, "brand", n)
    rest = totals.join(first, _null_safe_keys(totals, first, ["brand"]), "left_anti")
    others = (rest.agg(F.sum("total_vehicles").cast("bigint").alias("total_vehicles"))
              .filter(F.col("total_vehicles") > 0)
              .select(F.lit(defaults.OTHERS).alias("brand"), "total_vehicles"))
    ordered = (first.withColumn("_order", F.lit(0))
               .unionByName(others.withColumn("_order", F.lit(1))))
    with_share = share_of_total(ordered)
    return (with_share.orderBy("_order", F.desc("total_vehicles"), F.asc_nulls_last("brand"))
            .select("brand", "total_vehicles", "percent"))


def top_makers_ascending(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest makers, listed smallest first (then name descending)."""
    totals = facts.groupBy("brand").agg(_total())
    return (_ranked_first(totals, "brand", n)
            .orderBy(F.asc("total_vehicles"), F.desc_nulls_first("brand")))


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Totals per month in date order; undated rows form one group, last."""
    return (facts.groupBy("month_year", "date").agg(_total())
            .orderBy(F.asc_nulls_last("date")))


def fuel_monthly_totals(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("month_year", "date", "fuel").agg(_total())
            .orderBy(F.asc_nulls_last("date"), "fuel"))


def top_brands_monthly(facts: DataFrame, n: int = 5) -> DataFrame:
    """Monthly totals of the ``n`` largest makers overall (not per month).

    The top set is a top-k of at most ``n`` rows and is semi-joined to the
    facts; any maker name works, quotes included, and NULL matches NULL.
    """
    top = top_brands(facts, n).select("brand")
    kept = facts.join(top, _null_safe_keys(facts, top, ["brand"]), "left_semi")
    return (kept.groupBy("month_year", "date", "brand").agg(_total())
            .orderBy(F.asc_nulls_last("date"), F.asc_nulls_last("brand")))


def office_brand_totals(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("rto", "brand").agg(_total())
            .orderBy(F.asc_nulls_last("rto"), F.desc("total_vehicles"), F.asc_nulls_last("brand")))


def focus_group(brand: Column, focus) -> Column:
    """The maker itself when in the focus list, else 'Others' (NULL included)."""
    return F.when(brand.isin(list(focus)), brand).otherwise(F.lit(defaults.OTHERS))


def office_focus_brands(facts: DataFrame, focus) -> DataFrame:
    """Per office, the focus makers and one 'Others' row for every other maker.

    An office with focus makers only has no 'Others' row; nothing is zero-filled.
    """
    return (facts.groupBy("rto", focus_group(F.col("brand"), focus).alias("brand")).agg(_total())
            .orderBy(F.asc_nulls_last("rto"), "brand"))


def office_totals(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("rto").agg(_total())
            .orderBy(F.asc("total_vehicles"), F.asc_nulls_last("rto")))


def top_offices(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest offices, listed smallest first (then office descending)."""
    totals = facts.groupBy("rto").agg(_total())
    return (_ranked_first(totals, "rto", n)
            .orderBy(F.asc("total_vehicles"), F.desc_nulls_first("rto")))


def top_offices_brand_mix(facts: DataFrame, focus, n: int = 10) -> DataFrame:
    """The focus-maker mix of the ``n`` largest offices, smallest office first.

    The chosen offices (at most ``n`` rows) are joined to the per-office mix
    to carry each office's total for the ordering.
    """
    chosen = (_ranked_first(facts.groupBy("rto").agg(_total()), "rto", n)
              .select(F.col("rto").alias("_rto"), F.col("total_vehicles").alias("_office_total")))
    mix = facts.groupBy("rto", focus_group(F.col("brand"), focus).alias("brand")).agg(_total())
    joined = mix.join(chosen, mix["rto"].eqNullSafe(chosen["_rto"]), "inner")
    return (joined.orderBy("_office_total", F.asc_nulls_last("rto"), "brand")
            .select("rto", "brand", "total_vehicles"))


def year_overlay(facts: DataFrame) -> DataFrame:
    """Monthly totals as one series per year over calendar months, January first."""
    year_text, month_name, month_index = calendar_parts(F.col("date"))
    return (monthly_totals(facts)
            .select("month_year", "date", "total_vehicles", year_text.alias("Year"),
                    month_name.alias("Month"), month_index.alias("month_num"))
            .orderBy("month_num", F.asc_nulls_last("Year")))


def filter_years(facts: DataFrame, years) -> DataFrame:
    """Keep the chosen calendar years of the date; an empty choice keeps every row."""
    years = [int(y) for y in (years or [])]
    if not years:
        return facts
    return facts.filter(F.col("date").isNotNull() & F.year("date").isin(years))


def filter_periods(facts: DataFrame, labels) -> DataFrame:
    """Keep the chosen 'MMM-yy' labels exactly; an empty choice keeps every row."""
    labels = list(labels or [])
    if not labels:
        return facts
    return facts.filter(F.col("month_year").isin(labels))


def distinct_years(facts: DataFrame) -> DataFrame:
    return (facts.filter(F.col("date").isNotNull())
            .select(F.year("date").cast("int").alias("year")).distinct().orderBy("year"))


def distinct_periods(facts: DataFrame, years) -> DataFrame:
    dated = facts.filter(F.col("date").isNotNull())
    return filter_years(dated, years).select("month_year", "date").distinct().orderBy("date")
