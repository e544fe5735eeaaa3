"""Column names and fixed values of the visit data model."""

from pyspark.sql import types as T

# The eight documented visit columns, in the order of the CSV header.
VISIT_COLUMNS = (
    "transaction_id",
    "site_id",
    "user_id",
    "vehicle_id",
    "payment_status",
    "entry_time",
    "exit_time",
    "price",
)

# Header line of every landed visit CSV file.
CSV_HEADER = ",".join(VISIT_COLUMNS)

# Columns that must be present for a visit to enter any report.
REQUIRED_COLUMNS = (
    "transaction_id",
    "site_id",
    "user_id",
    "vehicle_id",
    "payment_status",
    "entry_time",
)

ID_COLUMNS = ("transaction_id", "site_id", "user_id", "vehicle_id")
TIME_COLUMNS = ("entry_time", "exit_time")

# Known payment statuses, lower case; statuses compare ignoring case only.
COMPLETED_STATUS = "payment completed"
FOREGONE_STATUS = "payment foregone"
KNOWN_STATUSES = ("payment completed", "payment foregone", "payment not required")

# Validation rule names, in the order they are listed on a row.
RULES = ("missing_required", "unknown_status", "duplicate_id", "price_without_exit")

# ISO day numbers (1 Monday ... 7 Sunday).
SATURDAY = 6
SUNDAY = 7
WEEKEND_DAYS = (SATURDAY, SUNDAY)

MONEY = T.DecimalType(18, 2)

# The typed visit table: eight columns plus the entry's wall clock as written.
TYPED_VISIT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("entry_time", T.TimestampType()),
        T.StructField("exit_time", T.TimestampType()),
        T.StructField("price", MONEY),
        T.StructField("entry_local", T.TimestampNTZType()),
    ]
)

# Landed visit rows as stored in a visits table.
VISITS_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("entry_time", T.TimestampType()),
        T.StructField("exit_time", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("utc_offset_min", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Change feed rows: later versions of visits.
VISIT_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("entry_time", T.TimestampType()),
        T.StructField("exit_time", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("utc_offset_min", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Raw landed CSV: one row per physical line.
VISIT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SITES_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("opened_on", T.DateType()),
    ]
)
