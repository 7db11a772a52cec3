"""Keep the dashboard's figures current from what each load or merge changes.

The cube holds the stored rows and the registrations of every office, month,
maker and fuel class. Both only ever add up, so a new batch is added and a
replaced report is taken away again, without reading the rest of the stored
table.

The stored table and the cube record each step together with its change. A job
that was stopped is simply run again: what it had finished is not repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmarket import schemas
from regmarket.operators.enrich import enrich_facts
from regmarket.plans import ingest, settings, stored
from regmarket.sources.versions import VersionedTable

KEYS = ["rto", "date", "brand", "fuel"]


def cube_of(rows: DataFrame, aliases: DataFrame, sign: int = 1) -> DataFrame:
    """The figures of stored rows; with ``sign`` -1 those that take the rows away again."""
    return enrich_facts(rows, aliases).groupBy(*KEYS).agg(
        (F.count(F.lit(1)) * sign).alias("rows"),
        (F.coalesce(F.sum("count"), F.lit(0)) * sign).cast("bigint").alias("total_vehicles"))


def update_cube(cube: VersionedTable, step: str, changes: DataFrame) -> DataFrame:
    """Adds figures to the cube once per ``step``; a combination without stored rows disappears."""
    if cube.written_by(step) is not None:
        return cube.read()
    every = cube.read().unionByName(changes) if cube.exists() else changes
    sums = every.groupBy(*KEYS).agg(F.sum("rows").alias("rows"), F.sum("total_vehicles").alias("total_vehicles"))
    return cube.replace(sums.where("rows > 0"), step)


def load_batch(table: VersionedTable, cube: VersionedTable, rows: DataFrame, batch_id: str, aliases: DataFrame) -> DataFrame:
    """Appends one batch to the stored table and brings the cube up to date; earlier batches stay unread."""
    added = table.written_by(batch_id)
    if added is None:
        added = table.append(rows.select(*[f.name for f in schemas.STORED.fields]), batch_id)
    return update_cube(cube, batch_id, cube_of(added, aliases))


def merge_downloads(spark: SparkSession, table: VersionedTable, cube: VersionedTable, files: DataFrame, batch_id: str,
                    aliases: DataFrame, state: str = settings.STATE) -> DataFrame:
    """Merges new report downloads into the stored table and withdraws the figures of the reports they replace.

    The cube comes first, since the replaced rows are found in the stored table as it was before.
    """
    if table.written_by(batch_id) is None:
        before = table.read() if table.exists() else spark.createDataFrame([], schemas.STORED)
        kept, replaced, new = stored.report_changes(before, ingest.decoded_once(spark, files, state), batch_id)
        update_cube(cube, batch_id, cube_of(new, aliases).unionByName(cube_of(replaced, aliases, sign=-1)))
        table.replace(kept.unionByName(new), batch_id)
    return cube.read()
