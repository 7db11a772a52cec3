"""Sources and sinks: data-folder tables, report workbooks, CSV, Parquet and JDBC."""
