"""Incremental ingest: load only report files that no earlier run has loaded.

A file is identified by (path, modification_time), so a rewritten file counts
as new. The durable record is a ledger table of the files each run loaded.
A run writes its facts into its own ``batch_id`` partition of the stored table
first and appends its ledger rows second; the ledger append is the commit.
Readers see only batches present in the ledger, so a run stopped between the
two writes leaves facts nobody reads, and the next run loads those files again
under its own batch id: no file is lost or counted twice. Re-running a batch
id overwrites its own partition, so that is safe too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from regmarket import schemas
from regmarket.operators import reshape
from regmarket.plans import ingest, settings

LEDGER = StructType([
    StructField("batch_id", StringType()),
    StructField("path", StringType()),
    StructField("modification_time", TimestampNTZType()),
])

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def file_time(ts: Column) -> Column:
    """A file time as microseconds since 1970-01-01, wall clock, no time zone."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


@dataclass
class IngestStore:
    """Locations of the stored table (partitioned by batch id) and of its ledger."""

    stored_path: str
    ledger_path: str

    def ledger(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(LEDGER).parquet(self.ledger_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], LEDGER)
            raise

    def committed_rows(self, spark: SparkSession, ingested_only: bool = True) -> DataFrame:
        """Stored rows of committed batches (only those of ingest runs unless ``ingested_only`` is false)."""
        ledger = self.ledger(spark)
        if ingested_only:
            ledger = ledger.filter(F.col("path").isNotNull())
        batches = ledger.select("batch_id").distinct()
        rows = spark.read.schema(schemas.STORED).parquet(self.stored_path)
        return rows.join(batches, "batch_id", "left_semi").select(*[f.name for f in schemas.STORED.fields])

    def seed(self, spark: SparkSession, stored: DataFrame) -> None:
        """Start the store from existing stored rows, committing their batches."""
        (stored.select(*[f.name for f in schemas.STORED.fields]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.stored_path))
        marks = stored.select("batch_id").distinct().select(
            "batch_id", F.lit(None).cast("string").alias("path"),
            F.lit(None).cast("timestamp_ntz").alias("modification_time"))
        marks.write.mode("append").parquet(self.ledger_path)


@dataclass
class RunResult:
    batch_id: str
    files: int
    failures: DataFrame
    facts: DataFrame


def ingest_new_files(spark: SparkSession, listing: DataFrame, store: IngestStore, batch_id: str,
                     state: str = settings.STATE, stop_before_commit: bool = False) -> RunResult:
    """Load the report files of ``listing`` not yet in the ledger as batch ``batch_id``.

    ``stop_before_commit`` ends the run after its facts are written and before
    the ledger commit, as a run that is killed at that point would.
    """
    seen = store.ledger(spark).filter(F.col("path").isNotNull()).select("path", "modification_time")
    reports = listing.filter(F.col("path").endswith(".xlsx"))
    # The ledger meets only the files' names; contents are fetched for what is new.
    new_names = reports.select("path", "modification_time").join(seen, ["path", "modification_time"], "left_anti")
    new_files = reports.join(new_names, ["path", "modification_time"], "left_semi")
    batch = ingest.run_batch_transform(spark, new_files, state)
    files = batch.files.count()
    if files == 0:
        return RunResult(batch_id, 0, batch.failures, batch.facts)
    stamped = batch.facts.withColumn("batch_id", F.lit(batch_id))
    (stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(store.stored_path))
    if stop_before_commit:
        return RunResult(batch_id, files, batch.failures, batch.facts)
    ledger_rows = batch.files.select(F.lit(batch_id).alias("batch_id"), "path", "modification_time")
    ledger_rows.write.mode("append").parquet(store.ledger_path)
    return RunResult(batch_id, files, batch.failures, reshape.unpivot_facts(batch.files))
