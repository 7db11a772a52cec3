"""Declared schemas: every table is read and written with these, never inferred."""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType, BinaryType)

# Long fact table produced from the reports.
RAW = StructType([
    StructField("title", StringType()),
    StructField("rto", StringType()),
    StructField("brand", StringType()),
    StructField("fuel", StringType()),
    StructField("count", LongType()),
    StructField("month", StringType()),
    StructField("year", StringType()),
])

# The stored table: the fact table plus the load stamp.
STORED = StructType(RAW.fields + [StructField("batch_id", StringType())])

# The analysis frame read by every dashboard query.
FACTS = StructType([
    StructField("rto", StringType()),
    StructField("brand", StringType()),
    StructField("fuel", StringType()),
    StructField("count", LongType()),
    StructField("month", StringType()),
    StructField("year", StringType()),
    StructField("date", DateType()),
    StructField("month_year", StringType()),
])

# A listing of report files, as a binary-file scan returns it.
REPORT_FILES = StructType([
    StructField("path", StringType(), False),
    StructField("modification_time", TimestampNTZType(), False),
    StructField("length", LongType(), False),
    StructField("content", BinaryType(), False),
])

# One decoded workbook: the first sheet's title, header row and data rows.
# Both arrays start at column A and hold NULL for an empty cell; cells are
# padded or cut to the width of the header row.
SHEET_ROW = StructType([
    StructField("row_no", IntegerType()),
    StructField("cells", ArrayType(StringType())),
])

SHEETS = StructType([
    StructField("path", StringType()),
    StructField("modification_time", TimestampNTZType()),
    StructField("readable", BooleanType()),
    StructField("error", StringType()),
    StructField("title", StringType()),
    StructField("headers", ArrayType(StringType())),
    StructField("rows", ArrayType(SHEET_ROW)),
])

# The registration feed.
REGISTRATIONS = StructType([
    StructField("reg_id", LongType()),
    StructField("registered_at", TimestampNTZType()),
    StructField("received_at", TimestampNTZType()),
    StructField("office_code", StringType()),
    StructField("state", StringType()),
    StructField("vehicle_class", StringType()),
    StructField("maker", StringType()),
    StructField("fuel", StringType()),
])

FAILURES = StructType([
    StructField("path", StringType()),
    StructField("error", StringType()),
])
