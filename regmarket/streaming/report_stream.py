"""Report ingest as a Structured Streaming job.

The landing area is watched either as the workbooks themselves (a binary-file
stream over the landing folders) or as a stream of report-file listings,
where each new Parquet file in the listing folder holds rows shaped like a
binary-file scan (path, modification_time, length, content). Every
micro-batch is decoded and reshaped by the same batch code, then written to
the stored table and to a side table of failed files. Both writes replace the micro-batch's own
partition (``epoch``), so a micro-batch replayed after a restart rewrites its
rows instead of adding them again; together with the checkpointed source log
each listing row is counted exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from regmarket import schemas
from regmarket.operators import reshape
from regmarket.plans import ingest, settings


@dataclass
class ReportStreamStore:
    """Output locations of the report stream."""

    facts_path: str
    failures_path: str
    decoded_path: str
    checkpoint_path: str

    def facts(self, spark: SparkSession) -> DataFrame:
        """The stored facts so far (raw columns)."""
        return spark.read.schema(schemas.RAW).parquet(self.facts_path).select(*reshape.RAW_COLUMNS)

    def failures(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.FAILURES).parquet(self.failures_path).select("path", "error")

    def dead_letters(self, spark: SparkSession) -> DataFrame:
        """The failed files, to be fetched again, with the number of the micro-batch that saw each."""
        failed = spark.read.schema("path string, error string, epoch long").parquet(self.failures_path)
        return failed.select("path", "error", F.col("epoch").alias("micro_batch"))


def _overwrite_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    (df.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))


def start_report_stream(spark: SparkSession, listing_folder: str, store: ReportStreamStore,
                        state: str = settings.STATE, available_now: bool = True,
                        max_files_per_trigger: int | None = None,
                        processing_time: str = "1 minute") -> StreamingQuery:
    """Stream a folder of listing files (Parquet rows shaped like a binary-file scan)."""
    reader = spark.readStream.schema(schemas.REPORT_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _start(reader.parquet(listing_folder), store, state, available_now, processing_time)


BINARY_FILE_SCHEMA = StructType([
    StructField("path", StringType(), False),
    StructField("modificationTime", TimestampType(), False),
    StructField("length", LongType(), False),
    StructField("content", BinaryType(), True),
])


def start_landing_stream(spark: SparkSession, landing_folder: str, store: ReportStreamStore,
                         state: str = settings.STATE, glob: str = "*.xlsx", recursive: bool = True,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         processing_time: str = "1 minute") -> StreamingQuery:
    """Stream the workbooks themselves as they land in a folder (binary-file source).

    The source tracks the files it has read in the checkpoint; it matches
    ``glob`` case-sensitively and, like the batch binary-file source, returns
    no row for a zero-byte file.
    """
    reader = (spark.readStream.schema(BINARY_FILE_SCHEMA).format("binaryFile").option("pathGlobFilter", glob)
              .option("recursiveFileLookup", str(recursive).lower()))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing_folder).select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"), "length", "content")
    return _start(files, store, state, available_now, processing_time)


def _start(listings: DataFrame, store: ReportStreamStore, state: str, available_now: bool,
           processing_time: str) -> StreamingQuery:
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        result = ingest.run_batch_transform(batch.sparkSession, batch, state,
                                            files_table=f"{store.decoded_path}/epoch={epoch_id}")
        _overwrite_epoch(result.facts, store.facts_path, epoch_id)
        _overwrite_epoch(result.failures, store.failures_path, epoch_id)

    writer = listings.writeStream.foreachBatch(write_batch).option("checkpointLocation", store.checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
