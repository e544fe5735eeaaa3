"""Parse landed CSV visit lines into typed visit rows.

Landed files are kept as one row per physical line (``file_name, line_no,
line``). Parsing works on whole lines with built-in string expressions, so
whether a line is kept never depends on which columns a later query selects
(Spark's CSV reader only converts the columns a query needs, which lets bad
lines leak into narrow queries).

Rules, applied to every line:

* one leading byte-order mark and one trailing carriage return are removed;
* empty lines are *blank* and lines equal to the header are *headers*; both are
  skipped;
* every other line is a *data* line, split on commas; a field wrapped in double
  quotes loses them; an empty field is null;
* eight fields are required, in header order;
* ids are an optional minus and ASCII digits within 64 bits; the status is any
  text; times are ``yyyy-MM-ddTHH:mm:ss``, an optional fraction, then ``Z`` or
  ``+HH:MM``/``-HH:MM``, stored as UTC instants; the price is an optional sign,
  digits and optional decimals, rounded to cents half away from zero;
* a data line is *malformed* when its field count is wrong or a non-empty field
  breaks its rule; missing and breaking fields are null.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clocks import wall_instant, zone_wall
from ..schema import CSV_HEADER, ID_COLUMNS, MONEY, TIME_COLUMNS, VISIT_COLUMNS

ID_PATTERN = r"\A-?[0-9]+\z"
# A written time: date, 'T', clock, optional fraction, then 'Z' or an offset of hours 00-23 and
# minutes 00-59. The calendar and clock values are checked when the text is cast.
TIME_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
    r"(Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])\z"
)
PRICE_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"

FIELD_COUNT = len(VISIT_COLUMNS)

# Columns of a parsed line as returned by csv_scan.
SCAN_COLUMNS = (
    "file_name",
    "line_no",
    *VISIT_COLUMNS,
    "entry_local",
    "malformed",
)


def clean_text(line: Column) -> Column:
    """The line without one leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(line.startswith("\ufeff"), line.substr(F.lit(2), F.length(line))).otherwise(line)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def line_kind(text: Column) -> Column:
    """'blank', 'header' or 'data' for a cleaned line."""
    return (
        F.when(text == F.lit(""), F.lit("blank"))
        .when(text == F.lit(CSV_HEADER), F.lit("header"))
        .otherwise(F.lit("data"))
    )


def _field_text(fields: Column, position: int, null_text: str | None) -> Column:
    """Field ``position`` (1-based) unquoted; null when missing, empty or the null text."""
    raw = F.try_element_at(fields, F.lit(position))
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    value = F.when(quoted, raw.substr(F.lit(2), F.length(raw) - 2)).otherwise(raw)
    is_null = raw.isNull() | (value == F.lit(""))
    if null_text is not None:
        is_null = is_null | (raw == F.lit(null_text))
    return F.when(~is_null, value)


def _parse_id(text: Column) -> Column:
    return F.when(text.rlike(ID_PATTERN), text.try_cast(T.LongType()))


def _time_parts(text: Column) -> Column:
    """``struct(instant, wall, offset_min)`` of a time field, all null unless it matches the rule.

    The pattern is matched once; the written wall clock is the text before
    the zone designator and the offset is read from it ('Z' is 0).
    """
    matches = text.rlike(TIME_PATTERN)
    zulu = text.endswith("Z")
    zone_len = F.when(zulu, F.lit(1)).otherwise(F.lit(6))
    wall = text.substr(F.lit(1), F.length(text) - zone_len).try_cast(T.TimestampNTZType())
    zone = text.substr(F.length(text) - F.lit(5), F.lit(6))
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (zone.substr(2, 2).try_cast(T.IntegerType()) * 60 + zone.substr(5, 2).try_cast(T.IntegerType()))
    offset = F.when(zulu, F.lit(0)).otherwise(minutes).cast(T.IntegerType())
    return F.when(
        matches,
        F.struct(
            wall_instant(wall, offset).alias("instant"),
            wall.alias("wall"),
            offset.alias("offset_min"),
        ),
    )


def _parse_price(text: Column) -> Column:
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast(MONEY))


def _materialize(*columns: Column) -> Column:
    """Compute ``columns`` once per row as separate output columns.

    ``inline(array(struct(...)))`` is a generator, which the optimizer does not
    merge into the projections above it, so each field expression is evaluated
    and compiled once instead of being inlined into every later use.
    """
    return F.inline(F.array(F.struct(*columns)))


def parse_lines(lines: DataFrame, null_text: str | None = None) -> DataFrame:
    """Classify and parse every line; the building block of the CSV queries.

    Returns one row per input line with ``file_name``, ``line_no``, ``line``
    (unchanged), ``kind`` ('blank', 'header', 'data'), the eight typed visit
    columns, ``entry_local``, ``entry_offset_min``, ``malformed`` and
    ``reason`` ('field_count' or the first column whose field breaks its rule;
    null when the line parses). Typed columns are null on non-data lines.
    ``null_text``, when given, is a field text read as null (e.g. 'NULL').
    """
    text = clean_text(F.col("line"))
    split = lines.select("file_name", "line_no", "line", _materialize(
        line_kind(text).alias("kind"), F.split(text, ",", -1).alias("_fields")
    ))
    fields = F.col("_fields")
    raw = split.select(
        "file_name",
        "line_no",
        "line",
        "kind",
        _materialize(
            F.size(fields).alias("_n_fields"),
            *[_field_text(fields, i + 1, null_text).alias(f"_raw_{name}")
              for i, name in enumerate(VISIT_COLUMNS)],
        ),
    )

    parsed: dict[str, Column] = {}
    for name in ID_COLUMNS:
        parsed[name] = _parse_id(F.col(f"_raw_{name}"))
    parsed["payment_status"] = F.col("_raw_payment_status")
    parsed["price"] = _parse_price(F.col("_raw_price"))
    times = raw.select(
        "*",
        _materialize(*[_time_parts(F.col(f"_raw_{name}")).alias(f"_time_{name}") for name in TIME_COLUMNS]),
    )
    for name in TIME_COLUMNS:
        parsed[name] = F.col(f"_time_{name}.instant")
    values = times.select(
        "file_name",
        "line_no",
        "line",
        "kind",
        "_n_fields",
        *[f"_raw_{name}" for name in VISIT_COLUMNS],
        _materialize(
            *[parsed[name].alias(f"_val_{name}") for name in VISIT_COLUMNS],
            F.col("_time_entry_time.wall").alias("_val_entry_local"),
            F.col("_time_entry_time.offset_min").alias("_val_offset"),
        ),
    )

    breaks = {
        name: F.col(f"_raw_{name}").isNotNull() & F.col(f"_val_{name}").isNull()
        for name in VISIT_COLUMNS
    }
    is_data = F.col("kind") == F.lit("data")
    wrong_count = F.col("_n_fields") != F.lit(FIELD_COUNT)
    reason = reduce(
        lambda acc, name: acc.when(breaks[name], F.lit(name)),
        VISIT_COLUMNS,
        F.when(wrong_count, F.lit("field_count")),
    )
    checked = values.select(
        "file_name",
        "line_no",
        "line",
        "kind",
        *[F.when(is_data & ~breaks[name], F.col(f"_val_{name}")).alias(name) for name in VISIT_COLUMNS],
        F.when(is_data & ~breaks["entry_time"], F.col("_val_entry_local")).alias("entry_local"),
        F.when(is_data & ~breaks["entry_time"], F.col("_val_offset")).alias("entry_offset_min"),
        F.when(is_data, reason).alias("reason"),
    )
    return checked.withColumn("malformed", is_data & F.col("reason").isNotNull())


def csv_scan(lines: DataFrame, null_text: str | None = None) -> DataFrame:
    """One row per data line: the typed fields, ``entry_local`` and ``malformed``."""
    parsed = parse_lines(lines, null_text=null_text)
    return parsed.where(F.col("kind") == F.lit("data")).select(*SCAN_COLUMNS)


def kept_lines(parsed: DataFrame) -> DataFrame:
    """Of parsed lines, the data lines that parse, with their typed fields."""
    return parsed.where((F.col("kind") == F.lit("data")) & ~F.col("malformed")).select(*SCAN_COLUMNS[:-1])


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Of parsed lines, the malformed ones, unchanged, with where they came from and why."""
    return parsed.where(F.col("malformed")).select("file_name", "line_no", "line", "reason")


def count_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines per file: lines read, headers, blanks, kept and malformed data lines."""
    kind = F.col("kind")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == F.lit("header")).alias("headers"),
        F.count_if(kind == F.lit("blank")).alias("blanks"),
        F.count_if((kind == F.lit("data")) & ~F.col("malformed")).alias("kept"),
        F.count_if(F.col("malformed")).alias("malformed"),
    )


def landed_columns(parsed: DataFrame) -> DataFrame:
    """Parsed lines as they are stored for further steps; only malformed ones keep their text."""
    line = F.when(F.col("malformed"), F.col("line")).alias("line")
    return parsed.select(*SCAN_COLUMNS, "kind", line, "reason")


def csv_drop_malformed(lines: DataFrame, null_text: str | None = None) -> DataFrame:
    """Data lines that parse completely; empty required fields are still kept."""
    return kept_lines(parse_lines(lines, null_text=null_text))


def malformed_line_quarantine(lines: DataFrame, null_text: str | None = None) -> DataFrame:
    """Every malformed data line, unchanged, with where it came from and why."""
    return quarantined_lines(parse_lines(lines, null_text=null_text))


def ingest_row_count(lines: DataFrame, null_text: str | None = None) -> DataFrame:
    """Per file: lines read, headers, blanks, kept and malformed data lines.

    Always ``lines = headers + blanks + kept + malformed``.
    """
    return count_lines(parse_lines(lines, null_text=null_text))


def offset_timestamps(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Entry and exit times of kept lines on one clock, with the written clock and offset.

    ``entry_wall`` and ``exit_wall`` are the instants' wall clocks in ``zone``;
    ``entry_local`` is the clock as written and ``offset_min`` its offset.
    """
    parsed = parse_lines(lines)
    kept = parsed.where((F.col("kind") == F.lit("data")) & ~F.col("malformed"))
    return kept.select(
        "file_name",
        "line_no",
        "entry_time",
        zone_wall(F.col("entry_time"), F.lit(zone)).alias("entry_wall"),
        "entry_local",
        F.col("entry_offset_min").alias("offset_min"),
        zone_wall(F.col("exit_time"), F.lit(zone)).alias("exit_wall"),
    )
