"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORED_TABLE = "loaded_facts"
ALIASES_TABLE = "maker_aliases"
OFFICES_TABLE = "rto_offices"
REPORT_FILES_TABLE = "report_files"
REGISTRATIONS_TABLE = "registrations"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored long table, every batch."""
    return read_table(spark, folder, STORED_TABLE)


def maker_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ALIASES_TABLE)


def offices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OFFICES_TABLE)


def report_files(spark: SparkSession, folder: str) -> DataFrame:
    """The listing of downloaded report files (path, modification_time, length, content)."""
    return read_table(spark, folder, REPORT_FILES_TABLE)


def registrations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REGISTRATIONS_TABLE)
