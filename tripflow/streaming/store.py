"""A topic kept as lasting tables of decoded trips and of rejects.

One streaming query reads the topic, decodes each message once and stores it: as a trip
under ``kind=trips`` or, if it can't be decoded, as a reject under ``kind=rejects``, both
partitioned by the UTC hour of arrival.  Spark's file sink keeps a log of the files that
belong to the table, so a stopped or failed query goes on without losing or repeating a
message.  Other jobs read the tables, as a whole, by time or as a stream, and never the
topic again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripflow.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tripflow.sources import messages as msg

META_COLUMNS = ["topic", "partition", "offset", "arrival_ts"]
STORE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        *TRIP_SCHEMA.fields,
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("arrival_hour", T.StringType()),
    ]
)
TRIPS, REJECTS = "trips", "rejects"


def hour_name(micros: Column) -> Column:
    """The UTC hour of an instant in microseconds, as ``2013-09-02T08``; names sort as the hours do."""
    hours = F.floor(micros / F.lit(3_600_000_000)).cast("long")
    day = F.date_from_unix_date(F.floor(hours / F.lit(24)).cast("int")).cast("string")
    return F.concat(day, F.lit("T"), F.lpad(F.pmod(hours, F.lit(24)).cast("string"), 2, "0"))


def trigger(writer, available_now: bool, every: str = "2 seconds"):
    """Takes in what is there and ends, or goes on until stopped."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)


@dataclass
class TripStore:
    """The stored trips and rejects of one topic.

    ``classify`` decodes its messages (``classify_text_messages`` or
    ``classify_typed_messages``); ``source`` is a folder in the bus layout, or None
    where ``source_options`` name a topic of a message bus.
    """

    path: str
    classify: Callable[[DataFrame], DataFrame]
    source: str | None = None
    source_format: str = "parquet"
    source_options: dict = field(default_factory=dict)
    max_files_per_trigger: int | None = None

    @property
    def tables(self) -> str:
        return f"{self.path}/messages"

    def start(self, spark: SparkSession, available_now: bool = True) -> StreamingQuery:
        """Stores the topic's messages from where the last run stopped."""
        self._make_folder(spark)
        messages = msg.read_message_stream(
            spark,
            self.source,
            format=self.source_format,
            max_files_per_trigger=self.max_files_per_trigger,
            **self.source_options,
        )
        rows = self.classify(messages).withColumns(
            {
                "kind": F.when(F.col("reason").isNull(), TRIPS).otherwise(REJECTS),
                "arrival_hour": hour_name(F.unix_micros("arrival_ts")),
            }
        )
        writer = (
            rows.select(*STORE_SCHEMA.names)
            .writeStream.format("parquet")
            .partitionBy("kind", "arrival_hour")
            .option("path", self.tables)
            .option("checkpointLocation", f"{self.path}/checkpoint")
        )
        return trigger(writer, available_now).start()

    def _make_folder(self, spark: SparkSession) -> None:
        """Readers may start before the first message has come."""
        nothing = spark.createDataFrame([], STORE_SCHEMA)
        nothing.write.mode("ignore").partitionBy("kind", "arrival_hour").parquet(self.tables)

    def run_available(self, spark: SparkSession) -> None:
        """Stores what the topic holds now."""
        self.start(spark).awaitTermination()

    def trips(
        self, spark: SparkSession, start: dt.datetime | None = None, end: dt.datetime | None = None
    ) -> DataFrame:
        """Stored trips with ``start <= arrival_ts < end``; only the folders of those hours are read."""
        rows = spark.read.schema(STORE_SCHEMA).parquet(self.tables).filter(F.col("kind") == TRIPS)
        for bound, after in ((start, True), (end, False)):
            if bound is not None:
                at = F.lit(round(bound.timestamp() * 1_000_000))
                hour, arrival = F.col("arrival_hour"), F.unix_micros("arrival_ts")
                rows = rows.filter(
                    (hour >= hour_name(at)) & (arrival >= at) if after else (hour <= hour_name(at)) & (arrival < at)
                )
        return rows.select(*META_COLUMNS, *TRIP_COLUMNS)

    def trip_stream(self, spark: SparkSession) -> DataFrame:
        """Stored trips as a stream, in the order in which they were stored."""
        reader = spark.readStream.schema(STORE_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        rows = reader.parquet(self.tables).filter(F.col("kind") == TRIPS)
        return rows.select(*META_COLUMNS, *TRIP_COLUMNS)

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Stored messages that can't be decoded, with their reasons."""
        rows = spark.read.schema(STORE_SCHEMA).parquet(self.tables).filter(F.col("kind") == REJECTS)
        return rows.select(*META_COLUMNS, "value", "reason")

    def holdings(self, spark: SparkSession) -> DataFrame:
        """Per topic and partition: trips, rejects, their range of offsets and arrivals, and offsets missing there."""
        rows = spark.read.schema(STORE_SCHEMA).parquet(self.tables)
        held = rows.groupBy("topic", "partition").agg(
            F.count_if(F.col("kind") == TRIPS).alias("trips"),
            F.count_if(F.col("kind") == REJECTS).alias("rejects"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        span = F.col("last_offset") - F.col("first_offset") + 1
        return held.withColumn("missing_offsets", span - F.col("trips") - F.col("rejects"))
