"""Trip messages: the message-bus layout, decoding, rejects and encoding.

Messages use a message bus's columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``), whether they come from a live topic
or a folder of Parquet files in the same layout.  Two topics carry trips:

* the text topic: JSON objects whose keys are the spaced field names and whose
  values are all strings, missing birth year ``\\N``;
* the typed topic: JSON objects with snake_case keys, numbers as JSON numbers,
  missing birth year ``-1``.

Decoding is a projection (``from_json`` and casts), so it runs the same way on
a batch table and on a stream.  A message that is not a JSON object in UTF-8
gets a reject reason instead of a trip; a stream routes those rows to a
rejects output and keeps going.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.schema import (
    DOUBLE_COLUMNS,
    INT_COLUMNS,
    MISSING_YEAR_NUMBER,
    MISSING_YEAR_TEXT,
    SPACED_NAMES,
    STRING_COLUMNS,
    TIME_COLUMNS,
    TRIP_COLUMNS,
    from_text_fields,
    parse_time,
    whole_int,
)

BUS_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

TEXT_TOPIC = "bike-trips-text"
TYPED_TOPIC = "bike-trips-typed"
# Constant message key of the typed topic.
TYPED_KEY = "nyc"

# Canonical column for each spaced field name of the text topic.
SPACED_TO_CANONICAL = dict(zip(SPACED_NAMES, TRIP_COLUMNS))

_TEXT_JSON = T.StructType([T.StructField(n, T.StringType()) for n in SPACED_NAMES])

# Typed topic schema.  Integer fields are read as doubles so that a whole
# number in any notation converts and a fraction or a non-number does not;
# text fields keep their JSON type, so that only strings fill them.
_TYPED_JSON = T.StructType(
    [
        T.StructField(
            c,
            T.DoubleType() if (c in INT_COLUMNS or c in DOUBLE_COLUMNS or c == "birth_year") else T.VariantType(),
        )
        for c in TRIP_COLUMNS
    ]
)

# Enough to tell whether a message is an object; the parser skips its other fields.
_ANY_OBJECT = T.StructType([T.StructField(TRIP_COLUMNS[0], T.StringType())])

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# ---------------------------------------------------------------- reading


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A folder (or single file) of messages in the bus layout, as a table."""
    return spark.read.schema(BUS_SCHEMA).parquet(path)


def read_message_stream(
    spark: SparkSession,
    path: str | None = None,
    format: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Messages as a stream, from the earliest available position.

    With ``format='kafka'`` the options go to the Kafka source (``subscribe``,
    ``kafka.bootstrap.servers``, ...) and reading starts at the earliest
    offsets.  Otherwise ``path`` is a folder of files in the bus layout; a path
    to a single file streams that file from its folder.
    """
    if format == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        return reader.options(**options).load()
    reader = spark.readStream.format(format).schema(BUS_SCHEMA).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path is not None and os.path.isfile(path):
        folder, name = os.path.split(os.path.abspath(path))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


# ---------------------------------------------------------------- decoding


def _value_text() -> Column:
    return F.col("value").cast("string")


def _json_value(kind: T.DataType) -> Column:
    """An array of the message's one JSON value and an empty object, of another size or null for other text.

    Spark's parser stops after a complete value.  With the array around it, text that
    follows the value breaks the array or changes its size.
    """
    return F.from_json(F.concat(F.lit("["), _value_text(), F.lit(",{}]")), T.ArrayType(kind), _JSON_OPTIONS)


def _is_one_value(parsed: Column) -> Column:
    return F.coalesce(F.size(parsed) == 2, F.lit(False))


def reject_reason() -> Column:
    """Why a message cannot become a trip, or null when it can."""
    found = _json_value(_ANY_OBJECT)
    return (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(~F.is_valid_utf8(_value_text()), F.lit("value is not UTF-8"))
        .when(
            ~_is_one_value(found) | F.get(found, F.lit(0)).isNull(),
            F.when(_is_one_value(_json_value(T.VariantType())), F.lit("JSON value is not an object")).otherwise(
                F.lit("value is not valid JSON")
            ),
        )
    )


def _meta() -> list[Column]:
    return [
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("arrival_ts"),
    ]


def text_fields(parsed: Column) -> list[Column]:
    """Canonical trip columns (still text) from a parsed text-topic value."""
    out = []
    for spaced, canonical in SPACED_TO_CANONICAL.items():
        out.append(parsed[spaced].alias(canonical))
    return out


def typed_fields(parsed: Column) -> list[Column]:
    """Canonical trip columns from a parsed typed-topic value."""
    out = []
    for c in TRIP_COLUMNS:
        v = parsed[c]
        if c == "birth_year":
            year = whole_int(v)
            out.append(F.when(year != F.lit(MISSING_YEAR_NUMBER), year).alias(c))
        elif c in INT_COLUMNS:
            out.append(whole_int(v).alias(c))
        elif c in TIME_COLUMNS:
            out.append(parse_time(_json_string(v)).alias(c))
        elif c in STRING_COLUMNS:
            out.append(_json_string(v).alias(c))
        else:
            # JSON has no such number, so it was the string "NaN" or "Infinity".
            out.append(F.when(F.abs(v) < F.lit(float("inf")), v).alias(c))
    return out


def _json_string(value: Column) -> Column:
    """The text of a JSON string; null for a value of another type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _meta_names() -> list[str]:
    return ["topic", "partition", "offset", "arrival_ts"]


def _parsed_once(messages: DataFrame, kind: T.DataType) -> DataFrame:
    """Each message with its object as ``_parsed``, or with its ``value`` and a reject ``reason``."""
    found = messages.select(*_meta(), "value", _json_value(kind).alias("_found"))
    sound = F.is_valid_utf8(_value_text()) & _is_one_value(F.col("_found")) & F.get("_found", F.lit(0)).isNotNull()
    # Only a message that gave no object is parsed again, to tell why.
    checked = found.withColumn("reason", F.when(~F.coalesce(sound, F.lit(False)), reject_reason()))
    return checked.select(
        *_meta_names(),
        F.when(F.col("reason").isNull(), F.get("_found", F.lit(0))).alias("_parsed"),
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "reason",
    )


def classify_text_messages(messages: DataFrame) -> DataFrame:
    """Every text-topic message once: as a canonical trip, or with its ``value`` and a reject ``reason``."""
    kept = [*_meta_names(), "value", "reason"]
    raw = _parsed_once(messages, _TEXT_JSON).select(*kept, *text_fields(F.col("_parsed")))
    return raw.select(*kept, *from_text_fields(raw))


def classify_typed_messages(messages: DataFrame) -> DataFrame:
    """Every typed-topic message once: as a canonical trip, or with its ``value`` and a reject ``reason``."""
    return _parsed_once(messages, _TYPED_JSON).select(
        *_meta_names(), "value", "reason", *typed_fields(F.col("_parsed"))
    )


def decode_text_messages(messages: DataFrame) -> DataFrame:
    """Text-topic messages that are JSON objects, as canonical trips.

    Keeps ``topic``, ``partition``, ``offset`` and ``arrival_ts``.  Unknown keys
    are ignored; a missing key or a value that does not convert gives null.
    """
    good = messages.filter(reject_reason().isNull())
    parsed = good.select(*_meta(), F.get(_json_value(_TEXT_JSON), F.lit(0)).alias("_parsed"))
    raw = parsed.select(*_meta_names(), *text_fields(F.col("_parsed")))
    return raw.select(*_meta_names(), *from_text_fields(raw))


def decode_typed_messages(messages: DataFrame) -> DataFrame:
    """Typed-topic messages that are JSON objects, as canonical trips.

    The message key is ignored.  Numbers fill numeric columns (integer columns
    only with a whole number in range), birth year -1 means unknown.
    """
    good = messages.filter(reject_reason().isNull())
    parsed = good.select(*_meta(), F.get(_json_value(_TYPED_JSON), F.lit(0)).alias("_parsed"))
    return parsed.select(*_meta_names(), *typed_fields(F.col("_parsed")))


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded into a trip object, with a reason."""
    return (
        messages.select(*_meta(), F.col("value"), reject_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


# ---------------------------------------------------------------- encoding


def _text_value(c: str) -> Column:
    col = F.col(c)
    if c == "birthyear":
        return F.coalesce(col, F.lit(MISSING_YEAR_TEXT))
    return F.coalesce(col.cast("string"), F.lit(""))


def encode_text_messages(raw_trips: DataFrame) -> DataFrame:
    """One text-topic message per trip row: JSON of strings, spaced keys, no key.

    Input is the trip table as stored (times and birth year as text).  A null
    birth year becomes ``\\N``, any other null the empty string.
    """
    fields = []
    for spaced, canonical in SPACED_TO_CANONICAL.items():
        src = "birthyear" if canonical == "birth_year" else canonical
        fields.append(_text_value(src).alias(spaced))
    value = F.to_json(F.struct(*fields))
    return raw_trips.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


def encode_typed_messages(raw_trips: DataFrame, key: Column | str = TYPED_KEY) -> DataFrame:
    """One typed-topic message per trip row: typed JSON, snake_case keys.

    ``key`` is a constant text or a column; a column spreads the messages over
    the bus partitions.  Birth year is -1 when unknown; other nulls stay JSON
    nulls.
    """
    fields = []
    for c in TRIP_COLUMNS:
        if c == "birth_year":
            year = F.col("birthyear").try_cast(T.IntegerType())
            fields.append(F.coalesce(year, F.lit(MISSING_YEAR_NUMBER)).alias(c))
        else:
            fields.append(F.col(c).alias(c))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    key_col = F.lit(key) if isinstance(key, str) else key
    return raw_trips.select(F.encode(key_col, "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"))


def with_bus_columns(encoded: DataFrame, topic: str, first_offset: int = 0) -> DataFrame:
    """Adds bus columns to encoded rows: each task is one bus partition and its
    rows get consecutive offsets from ``first_offset``, stamped with the publishing time."""
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return encoded.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (within + F.lit(first_offset)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def _next_offset(spark: SparkSession, path: str, format: str) -> int:
    """The offset after all that a folder holds; 0 for a new folder."""
    try:
        stored = spark.read.schema(BUS_SCHEMA).format(format).load(path)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return 0
    highest = stored.agg(F.max("offset")).first()[0]
    return 0 if highest is None else highest + 1


def write_messages(encoded: DataFrame, topic: str, path: str | None = None, format: str = "parquet", **options: str) -> None:
    """Publishes encoded rows to a topic, or to a folder in the bus layout.

    With ``format='kafka'`` the rows go to the topic through the Kafka sink;
    otherwise they are appended as files with the bus columns, with offsets
    above those that the folder already holds.
    """
    if format == "kafka":
        (
            encoded.select("key", "value")
            .write.format("kafka")
            .option("topic", topic)
            .options(**options)
            .save()
        )
        return
    first_offset = _next_offset(encoded.sparkSession, path, format)
    with_bus_columns(encoded, topic, first_offset).write.mode("append").format(format).options(**options).save(path)
