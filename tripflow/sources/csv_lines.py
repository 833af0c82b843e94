"""Trip exports as CSV: stored lines of export files, or the files themselves.

A table of lines (``file_name``, ``line_no``, ``line``) keeps every line's
identity, which the plain CSV reader loses.  Lines are split with
``from_csv``, Spark's own CSV parser applied to a column, so parsing stays in
the JVM and runs in parallel over the lines of every file at once.

Three dialects exist: a quoted header with spaced names, an unquoted
snake_case header, and no header.  A file has a header when its first line's
first field is ``tripduration``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.joins import join_stored
from tripflow.schema import TRIP_COLUMNS, from_text_fields

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Schema for from_csv, as DDL text: the fifteen trip fields by position.
_POSITIONAL = ", ".join(f"{c} string" for c in TRIP_COLUMNS)


def _text() -> Column:
    # The line without a trailing carriage return.
    return F.regexp_replace(F.col("line"), "\r$", "")


def _closed(text: Column) -> Column:
    """A line without its last field where a cut leaves that field's quotes open."""
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    return F.when(quotes % 2 == 1, F.regexp_replace(text, '(^|,)"(?:[^"]++|"")*+$', "$1")).otherwise(text)


def _is_blank(text: Column) -> Column:
    return F.trim(text) == F.lit("")


def _first_field(text: Column) -> Column:
    return F.from_csv(text, "f0 string", CSV_OPTIONS)["f0"]


def is_header_line() -> Column:
    """The first line of a file whose first field is ``tripduration``."""
    return (F.col("line_no") == F.lit(1)) & (_first_field(_text()) == F.lit("tripduration"))


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~_is_blank(_text()) & ~is_header_line())


def positional_rows(lines: DataFrame) -> DataFrame:
    """Export lines read by position into the fifteen typed trip columns.

    Header lines and blank lines are skipped; a field that does not convert
    becomes null, and so does one that a cut line leaves open; missing fields are
    null and extra fields are ignored.
    """
    return _by_position(_data_lines(lines), "file_name", "line_no")


def _by_position(lines: DataFrame, *keep: str) -> DataFrame:
    parsed = lines.select(*keep, F.from_csv(_closed(_text()), _POSITIONAL, CSV_OPTIONS).alias("r"))
    names = {c: f"r.{c}" for c in TRIP_COLUMNS}
    return parsed.select(*keep, *from_text_fields(parsed, names))


def normalise_header_name(name: Column) -> Column:
    """Header name to canonical name: spaces become underscores; birth year is
    spelled ``birth_year``."""
    snake = F.regexp_replace(name, " ", "_")
    return F.when(snake == F.lit("birthyear"), F.lit("birth_year")).otherwise(snake)


def _with_fields(df: DataFrame, width: int, *keep: str) -> DataFrame:
    """Splits each line once into a struct of ``width`` fields, then lays its fields out as an array.

    The parse is its own projection, so the per-field reads below it reuse one
    parsed struct instead of parsing the line once per field.
    """
    fields = ", ".join(f"f{i} string" for i in range(width))
    parsed = df.select(*keep, F.from_csv(_text(), fields, CSV_OPTIONS).alias("_parsed"))
    return parsed.select(*keep, F.array(*[F.col(f"_parsed.f{i}") for i in range(width)]).alias("fields"))


def named_rows(lines: DataFrame) -> DataFrame:
    """Data lines of headed files, every value as text, columns named by each
    file's own header.

    The header table has one row per file; it meets the data lines by a join
    on ``file_name``.  Lines are split as wide as the widest header.
    """
    commas = F.length("line") - F.length(F.replace("line", F.lit(","), F.lit("")))
    width = (lines.filter(is_header_line()).agg(F.max(commas)).first()[0] or 0) + 1
    headers = _with_fields(lines.filter(is_header_line()), width, "file_name").select(
        "file_name", F.transform(F.col("fields"), normalise_header_name).alias("names")
    )
    data = _with_fields(lines.filter((F.col("line_no") > F.lit(1)) & ~_is_blank(_text())), width, "file_name", "line_no")
    joined = join_stored(data, headers, ["file_name"], "inner")
    values = [
        F.get(F.col("fields"), F.array_position(F.col("names"), F.lit(c)).cast("int") - F.lit(1)).alias(c)
        for c in TRIP_COLUMNS
    ]
    return joined.select("file_name", "line_no", *values)


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads export files of any dialect, also mixed in one folder, into canonical trips.

    Fields are taken by position, the same in all dialects.  A header is told by its first
    field, so files need no line numbers and large ones are read in parallel.
    """
    lines = spark.read.schema("line string").text(path)
    named = F.coalesce(_first_field(_text()) == F.lit("tripduration"), F.lit(False))
    return _by_position(lines.filter(~_is_blank(_text()) & ~named))


def read_named_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads headed export files with every value as text and canonical names.

    Spark's CSV reader names the columns from the first file's header and
    skips the first line of every file, so all files must share one header;
    ``named_rows`` reads each file by its own header instead.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path, header=True, inferSchema=False)
    renamed = {}
    for name in raw.columns:
        snake = name.replace(" ", "_")
        renamed[name] = "birth_year" if snake == "birthyear" else snake
    return raw.withColumnsRenamed(renamed)
