"""Report ingestion jobs: workbooks to facts, failures, summaries and report checks.

The decode is the expensive step, so the batch job decodes once, writes the
per-file result to a Parquet table under the shared work folder (which also
cuts the lineage: a lost executor re-reads that table instead of re-decoding),
and derives facts, failures and the summary from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmarket.operators import estimates, reports, reshape
from regmarket.operators import registrations as reg
from regmarket.plans import settings
from regmarket.session import work_path
from regmarket.sources import storage, tables, workbooks


def decoded_files(files: DataFrame, state: str = settings.STATE) -> DataFrame:
    """Per-file decode of the report workbooks of a listing (paths ending '.xlsx')."""
    return reshape.file_facts(workbooks.decode_reports(workbooks.report_files_only(files)), state)


def decoded_reports(spark: SparkSession, folder: str, state: str = settings.STATE) -> DataFrame:
    """Every report workbook of the folder's listing decoded: one row per file with its facts array."""
    return decoded_once(spark, tables.report_files(spark, folder), state)


def report_decodes(spark: SparkSession, folder: str, state: str = settings.STATE) -> DataFrame:
    """Like :func:`decoded_reports`, for jobs that read the result once: nothing is written."""
    return decoded_files(tables.report_files(spark, folder), state)


def decoded_once(spark: SparkSession, files: DataFrame, state: str = settings.STATE, path: str | None = None) -> DataFrame:
    """The decoded files as a table, so that a job that uses them several times decodes them once.

    Written to ``path``, by default a new folder under the shared work folder.
    """
    path = path or work_path(spark, "decoded-reports")
    decoded_files(files, state).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@dataclass
class BatchResult:
    """What one batch transform produced."""

    facts: DataFrame
    failures: DataFrame
    summary: DataFrame
    files: DataFrame


def run_batch_transform(spark: SparkSession, files: DataFrame, state: str = settings.STATE,
                        output_csv: str | None = None, files_table: str | None = None,
                        run_report_path: str | None = None) -> BatchResult:
    """Decode every report once and derive facts, failures and the run summary.

    The per-file decode is written to ``files_table`` (default: a new folder
    under the shared work folder) and read back, so the three outputs share
    one decode. With ``output_csv`` the facts are also written there as one
    consolidated CSV with a header, replacing what was there; with
    ``run_report_path`` the failed files and the summary (files processed,
    files failed, rows written) are written there as ``failures`` and
    ``summary``.
    """
    stored = decoded_once(spark, files, state, files_table)
    facts = reshape.unpivot_facts(stored)
    if output_csv:
        storage.write_csv(facts, output_csv)
    result = BatchResult(facts=facts, failures=reshape.failed_reports(stored),
                         summary=reshape.ingest_summary(stored), files=stored)
    if run_report_path:
        result.failures.write.mode("overwrite").parquet(f"{run_report_path}/failures")
        result.summary.write.mode("overwrite").parquet(f"{run_report_path}/summary")
    return result


def batch_transform(spark: SparkSession, folder: str, state: str = settings.STATE,
                    output_csv: str | None = None) -> DataFrame:
    """Every report workbook of the listing as long, positive maker-by-fuel facts."""
    files = tables.report_files(spark, folder)
    target = output_csv or work_path(spark, "consolidated-csv")
    return run_batch_transform(spark, files, state, output_csv=target,
                               run_report_path=work_path(spark, "batch-run-report")).facts


def report_failures(spark: SparkSession, folder: str, state: str = settings.STATE) -> DataFrame:
    return reshape.failed_reports(report_decodes(spark, folder, state))


def ingest_summary(spark: SparkSession, folder: str, state: str = settings.STATE) -> DataFrame:
    return reshape.ingest_summary(report_decodes(spark, folder, state))


def convert_report(spark: SparkSession, folder: str, path: str | None = None, state: str = settings.STATE,
                   output_csv: str | None = None) -> DataFrame:
    """The facts of one named report file.

    ``path`` must be a listing path; a path not in the listing raises
    ``ValueError``, and a failing file raises ``ValueError`` naming the file
    and the reason. With ``output_csv`` the facts are written there as CSV
    (a ``<name>_tabular.csv`` folder is the usual choice). Without ``path`` the
    latest download that can be converted is taken: files are tried from the
    newest on, so that hardly more than one is decoded.
    """
    listing = workbooks.report_files_only(tables.report_files(spark, folder))
    if path is None:
        newest = listing.select("path", "modification_time").orderBy(F.desc("modification_time"), F.desc("path"))
        for row in newest.toLocalIterator():
            if decoded_files(listing.filter(F.col("path") == row["path"]), state).filter("error IS NULL").take(1):
                path = row["path"]
                break
        else:
            raise ValueError("no report file could be converted")
    one = decoded_files(listing.filter(F.col("path") == F.lit(path)), state)
    status = one.select("error").collect()
    if not status:
        raise ValueError(f"report file not found: {path}")
    if status[0]["error"] is not None:
        raise ValueError(f"report file {path} could not be converted: {status[0]['error']}")
    facts = reshape.unpivot_facts(one)
    if output_csv:
        storage.write_csv(facts, output_csv)
    return facts


def report_titles(files: DataFrame) -> DataFrame:
    """(path, title) of every readable report workbook: cell A1 as text."""
    return workbooks.decode_reports(workbooks.report_files_only(files)).filter(F.col("readable")).select(
        "path", "title")


def union_reports(*raws: DataFrame) -> DataFrame:
    """Stack fact tables of separate report sets, keeping duplicates."""
    result = raws[0].select(*reshape.RAW_COLUMNS)
    for more in raws[1:]:
        result = result.unionByName(more.select(*reshape.RAW_COLUMNS))
    return result


def write_csv_per_report(files: DataFrame, root: str) -> None:
    """Write each report's facts as its own CSV folder under ``root``, named ``<file stem>_tabular.csv``.

    One partitioned write: the report's folder and its file stem are the
    partition columns, so every report's rows land in their own folder without
    a per-file loop, and reports of one name in two folders stay apart.
    """
    facts = reshape.unpivot_facts(files, keep=["path"])
    stem = F.regexp_replace(F.regexp_extract("path", r"([^/]*)$", 1), r"\.xlsx$", "")
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    storage.write_csv(facts.withColumn("folder", folder).withColumn("report", F.concat(stem, F.lit("_tabular.csv")))
                      .drop("path"), root, partition_by=["folder", "report"])


def convert_landing_files(spark: SparkSession, files: DataFrame, csv_root: str, failures_path: str,
                          state: str = settings.STATE) -> DataFrame:
    """Convert every report of a landing listing to its own CSV and account for every file.

    Returns (path, outcome, rows, units), one row per file found: ``skipped``
    if it is no ``.xlsx`` file, ``failed``, ``no_rows`` or ``converted``. The
    failed files are written to ``failures_path`` with the reason.
    """
    decoded = decoded_once(spark, files, state)
    write_csv_per_report(decoded, csv_root)
    reshape.failed_reports(decoded).write.mode("overwrite").parquet(failures_path)
    units = F.aggregate("facts", F.lit(0).cast("bigint"), lambda total, fact: total + fact["count"])
    results = decoded.select("path", "error", F.coalesce(F.size("facts"), F.lit(0)).alias("n"), units.alias("units"))
    outcome = (F.when(~F.col("path").endswith(".xlsx"), "skipped").when(F.col("error").isNotNull(), "failed")
               .when(F.col("n") > 0, "converted").otherwise("no_rows"))
    return files.select("path").join(results, "path", "left").select(
        "path", outcome.alias("outcome"), F.greatest(F.coalesce("n", F.lit(0)), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))


def tabular_csv_path(report_path: str) -> str:
    """The CSV written next to a report: its name with '.xlsx' replaced by '_tabular.csv'."""
    return report_path.replace(".xlsx", "_tabular.csv")


def latest_report_files(spark: SparkSession, folder: str, state: str = settings.STATE) -> DataFrame:
    return reports.latest_report_files(report_decodes(spark, folder, state))


def report_revisions(spark: SparkSession, folder: str, state: str = settings.STATE) -> DataFrame:
    return reports.report_revisions(decoded_reports(spark, folder, state))


def report_download_delay(spark: SparkSession, folder: str, state: str = settings.STATE) -> DataFrame:
    """Per office, days from the end of each report's month to its first download."""
    return reports.report_download_delay(report_decodes(spark, folder, state))


def report_catalog(spark: SparkSession, folder: str, state: str = settings.STATE) -> DataFrame:
    return reports.report_catalog(report_decodes(spark, folder, state))


def fuel_label_inventory(spark: SparkSession, folder: str, state: str = settings.STATE) -> DataFrame:
    return reports.fuel_label_inventory(report_decodes(spark, folder, state))


def _manifest(spark: SparkSession, folder: str, state: str, months) -> DataFrame:
    (y0, m0), (y1, m1) = months
    return reports.report_manifest(tables.offices(spark, folder), state, reports.month_list(y0, m0, y1, m1))


def report_manifest(spark: SparkSession, folder: str, state: str = settings.STATE,
                    months=settings.REQUESTED_MONTHS) -> DataFrame:
    return _manifest(spark, folder, state, months).orderBy("office_code", "year", "month")


def missing_reports(spark: SparkSession, folder: str, state: str = settings.STATE,
                    months=settings.REQUESTED_MONTHS) -> DataFrame:
    return reports.missing_reports(_manifest(spark, folder, state, months), report_decodes(spark, folder, state))


def download_plan(spark: SparkSession, folder: str, state: str = settings.STATE,
                  months=settings.REQUESTED_MONTHS) -> DataFrame:
    """The office-month reports to download next, and why."""
    return reports.download_plan(_manifest(spark, folder, state, months), decoded_reports(spark, folder, state),
                                 reg.dedup_registrations(tables.registrations(spark, folder)))


def office_report_completeness(spark: SparkSession, folder: str, state: str = settings.STATE,
                               months=settings.REQUESTED_MONTHS) -> DataFrame:
    return reports.office_report_completeness(_manifest(spark, folder, state, months),
                                              report_decodes(spark, folder, state))


def report_registration_reconciliation(spark: SparkSession, folder: str, state: str = settings.STATE,
                                       first=settings.RECONCILE_FROM, last=settings.RECONCILE_TO) -> DataFrame:
    """Report counts against counts rebuilt from the registration records, differences only."""
    return reports.reconcile_with_records(decoded_reports(spark, folder, state), tables.offices(spark, folder),
                                          reg.dedup_registrations(tables.registrations(spark, folder)), state,
                                          first, last)


def maker_fuel_crosstab(spark: SparkSession, folder: str, state: str = settings.STATE, fuels=None) -> DataFrame:
    """The maker-by-fuel report of every office and month, rebuilt from the current registration records.

    The feed is de-duplicated and counted once. Without ``fuels`` the fuel
    columns are the labels among the counts.
    """
    path = work_path(spark, "maker-fuel-counts")
    reg.maker_fuel_counts(reg.dedup_registrations(tables.registrations(spark, folder)), state).write.parquet(path)
    counts = spark.read.parquet(path)
    if fuels is None:
        fuels = sorted(r["fuel"] for r in counts.select("fuel").distinct().collect())
    return reg.crosstab_of_counts(counts, list(fuels))


def report_in_force(spark: SparkSession, folder: str, state: str = settings.STATE) -> DataFrame:
    """Every record of the feed with the report that was in force when it arrived."""
    return reports.reports_in_force(tables.registrations(spark, folder), report_decodes(spark, folder, state),
                                    tables.offices(spark, folder), state)


def missing_report_estimates(spark: SparkSession, folder: str, state: str = settings.STATE,
                             months=settings.REQUESTED_MONTHS) -> DataFrame:
    """Estimated maker-by-fuel counts for the office-months whose report never arrived."""
    files, manifest = decoded_reports(spark, folder, state), _manifest(spark, folder, state, months)
    return estimates.estimated_reports(estimates.counting_reports(manifest, files), reports.missing_reports(manifest, files))


def estimate_errors(spark: SparkSession, folder: str, state: str = settings.STATE,
                    months=settings.REQUESTED_MONTHS) -> DataFrame:
    """How far such estimates are off for reports that did arrive, a tenth of which are left out in turn."""
    files, manifest = decoded_reports(spark, folder, state), _manifest(spark, folder, state, months)
    return estimates.held_out_errors(estimates.counting_reports(manifest, files))
