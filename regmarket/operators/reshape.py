"""From decoded sheets to the long fact table.

A decoded workbook (one ``sheets`` row) is turned into its facts with array
expressions on that same row: the fuel columns are the positions of the header
row, other than the maker column, whose header cell is not empty; each data
row with a maker gives one ``(brand, fuel, count)`` per fuel column; counts are
coerced and only positive ones kept. Nothing here shuffles: a report's title,
office and period are parsed once per file and travel with its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from regmarket import defaults
from regmarket.functions import clean_header, coerce_count, office_from_title, period_from_title

FACT_ITEM = StructType([
    StructField("brand", StringType()),
    StructField("fuel", StringType()),
    StructField("count", LongType()),
])

RAW_COLUMNS = ["title", "rto", "brand", "fuel", "count", "month", "year"]


def fuel_positions(headers: Column, maker_column: int = defaults.MAKER_COLUMN) -> Column:
    """0-based positions of the fuel columns: every non-empty header cell except the maker column's."""
    positions = F.sequence(F.lit(0), F.size(headers) - 1)
    return F.filter(positions, lambda i: (i != maker_column) & F.get(headers, i).isNotNull())


def facts_array(headers: Column, rows: Column, maker_column: int = defaults.MAKER_COLUMN,
                keep_non_positive: bool = False) -> Column:
    """The facts of one sheet as ``array<struct<brand, fuel, count>>``.

    Rows without a maker (spacers, unlabelled totals) are dropped before the
    unpivot; counts are truncated toward zero and only counts above 0 are
    kept unless ``keep_non_positive`` is set.
    """
    fuels = fuel_positions(headers, maker_column)
    data_rows = F.filter(rows, lambda r: F.get(r["cells"], maker_column).isNotNull())
    per_row = F.transform(
        data_rows,
        lambda r: F.transform(
            fuels,
            lambda i: F.struct(
                F.get(r["cells"], maker_column).alias("brand"),
                clean_header(F.get(headers, i)).alias("fuel"),
                coerce_count(F.get(r["cells"], i)).alias("count"),
            ),
        ),
    )
    flat = F.flatten(per_row)
    if keep_non_positive:
        return flat
    return F.filter(flat, lambda f: f["count"] > 0)


def file_facts(sheets: DataFrame, state: str) -> DataFrame:
    """One row per report file with its parsed title parts and its facts array.

    Columns: path, modification_time, readable, error, title, rto, month,
    year, headers, facts. ``facts`` is NULL for a failed file and empty for a
    readable file without data rows.
    """
    month, year = period_from_title(F.col("title"))
    ok = F.col("error").isNull()
    return sheets.select(
        "path", "modification_time", "readable", "error", "title",
        F.when(ok, office_from_title(F.col("title"), state)).alias("rto"),
        F.when(ok, month).alias("month"),
        F.when(ok, year).alias("year"),
        "headers",
        F.when(ok, facts_array(F.col("headers"), F.col("rows"))).alias("facts"),
    )


def unpivot_facts(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Long facts from :func:`file_facts` rows: one row per kept cell, duplicates kept.

    ``keep`` lists extra per-file columns (such as ``path``) to carry along.
    """
    extra = list(keep or [])
    # inline_outer plus a maker filter, rather than inline: inline makes the
    # optimizer add a size(facts) > 0 filter that evaluates the array twice.
    exploded = (files.filter(F.col("error").isNull())
                .select(*extra, "title", "rto", "month", "year", F.inline_outer("facts"))
                .filter(F.col("brand").isNotNull()))
    return exploded.select(*extra, *RAW_COLUMNS)


def failed_reports(files: DataFrame) -> DataFrame:
    """One row per report that could not be converted: path and the reason."""
    return files.filter(F.col("error").isNotNull()).select("path", "error")


def ingest_summary(files: DataFrame) -> DataFrame:
    """Files attempted (failures and copies included), files failed, and fact rows produced.

    One aggregation over the per-file rows; the fact count is the sum of the
    per-file array sizes, so the facts are not exploded for it.
    """
    return files.agg(
        F.count(F.lit(1)).cast("bigint").alias("files_processed"),
        F.count_if(F.col("error").isNotNull()).cast("bigint").alias("files_with_errors"),
        F.coalesce(F.sum(F.when(F.col("error").isNull(), F.size("facts"))), F.lit(0))
        .cast("bigint").alias("total_rows"),
    )


def crosstab_to_raw(wide: DataFrame, id_cols: list[str], fuel_cols: list[str]) -> DataFrame:
    """Unpivot an ordinary wide maker-by-fuel table into ``(..., fuel, count)`` rows with count > 0.

    Value columns are cast to ``bigint`` first, as ``unpivot`` needs one type.
    """
    typed = wide.select(*id_cols, *[F.col(c).cast("bigint").alias(c) for c in fuel_cols])
    long = typed.unpivot(id_cols, fuel_cols, "fuel", "count")
    return long.filter(F.col("count") > 0)

