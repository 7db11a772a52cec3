"""regmarket: vehicle-registration market analysis on Apache Spark.

The library turns folders of maker-by-fuel spreadsheet reports into one long
fact table, stores it, normalises its periods, fuels and maker names, and
answers the dashboard and market queries over it as lazy DataFrame plans.

Sub-packages:

* ``functions``  Column -> Column expressions (title parsing, counts, dates,
  fuel classes).
* ``sources``    table reads, the distributed workbook decoder, CSV, Parquet
  and JDBC storage.
* ``operators``  DataFrame -> DataFrame building blocks (reshape, enrich,
  aggregates, top-k, windows, registration-feed operators, report checks).
* ``plans``      whole jobs over a folder of tables, one function per query.
* ``streaming``  Structured Streaming versions of the feed and ingest jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
