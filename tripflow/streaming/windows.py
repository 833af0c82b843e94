"""Tumbling-window statistics over trips, for tables and streams alike.

Every builder takes decoded trips with an event-time column (``arrival_ts`` by
default) and returns one row per window, so the same code runs as a batch job
over a stored topic and as a Structured Streaming query with a watermark.
Windows are epoch-aligned.

Top-k per window is two aggregations: counts per (window, station), then, per
window, a sorted list of the station counts.  The list holds one entry per
station that occurs in the window, so its size is bounded by the station set
however many trips a window receives; the per-station partial aggregates are
what moves through the shuffle, never the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.filters import destination_contains
from tripflow.operators.ranking import pair_columns

TIME_COL = "arrival_ts"


def _duration():
    return F.col("tripduration")


def window_of(every: str, time_col: str = TIME_COL) -> Column:
    return F.window(F.col(time_col), every).alias("window")


def _bounds() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def with_window(df: DataFrame, every: str, time_col: str = TIME_COL, delay: str | None = None) -> DataFrame:
    """Adds the ``window`` struct; ``delay`` sets a watermark for streams."""
    if delay is not None:
        df = df.withWatermark(time_col, delay)
    return df.withColumn("window", window_of(every, time_col))


def window_destination_counts(trips: DataFrame, every: str = "2 seconds", time_col: str = TIME_COL) -> DataFrame:
    """Trips per window and end station (null is a station of its own)."""
    return trips.groupBy(window_of(every, time_col), "end_station_name").agg(
        F.count(F.lit(1)).alias("trips")
    ).select(*_bounds(), "end_station_name", "trips")


def windowed_duration_stats(
    trips: DataFrame, contains: str = "Avenue", every: str = "2 seconds", time_col: str = TIME_COL
) -> DataFrame:
    """Max, min, count and population deviation of duration per window over
    trips whose end station contains ``contains``; no row for a window
    without such a trip."""
    return (
        trips.filter(destination_contains(contains) & _duration().isNotNull())
        .groupBy(window_of(every, time_col))
        .agg(
            F.max(_duration()).alias("max_duration"),
            F.min(_duration()).alias("min_duration"),
            F.count(F.lit(1)).alias("trips"),
            F.stddev_pop(_duration()).alias("stddev_pop_duration"),
        )
        .select(
            *_bounds(),
            F.lit(contains).alias("end_station"),
            "max_duration",
            "min_duration",
            "trips",
            "stddev_pop_duration",
        )
    )


def _ranked_names(name: Column, count: Column) -> Column:
    """Aggregate: (-count, name, count) structs of non-null names, sorted."""
    entry = F.when(name.isNotNull(), F.struct((-count).alias("neg"), name.alias("name"), count.alias("trips")))
    return F.sort_array(F.collect_list(entry))


def windowed_top_destinations(
    trips: DataFrame, k: int = 3, every: str = "2 seconds", time_col: str = TIME_COL
) -> DataFrame:
    """Per window with a trip: the ``k`` most frequent end stations, padded
    with ('', 0); ties by name in binary order; a null name never ranks."""
    per_station = trips.groupBy(window_of(every, time_col), "end_station_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_window = per_station.groupBy("window").agg(
        _ranked_names(F.col("end_station_name"), F.col("n")).alias("ranked")
    )
    return per_window.select(*_bounds(), *pair_columns(F.col("ranked"), k))


def _pooled_variance(parts: Column, total: Column, mean: Column) -> Column:
    """Population variance pooled from per-group (n, mean, var_pop) structs."""
    spread = F.aggregate(
        parts,
        F.lit(0.0),
        lambda acc, p: acc + p["n"] * (p["var"] + (p["mean"] - mean) * (p["mean"] - mean)),
    )
    return spread / total


def windowed_summary(
    trips: DataFrame,
    contains: str = "Ave",
    k: int = 3,
    every: str = "5 seconds",
    time_col: str = TIME_COL,
) -> DataFrame:
    """Per window, over trips ending at a station containing ``contains``:
    min, max, mean and population deviation of duration, and the ``k`` most
    frequent of those stations.

    Each (window, station) keeps count, sum, min, max, mean and population
    variance; the window row pools them exactly:
    ``var = sum(n_i * (var_i + (mean_i - mean)^2)) / sum(n_i)``.
    """
    per_station = (
        trips.filter(destination_contains(contains) & _duration().isNotNull())
        .groupBy(window_of(every, time_col), "end_station_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(_duration().cast("bigint")).alias("s"),
            F.min(_duration()).alias("mn"),
            F.max(_duration()).alias("mx"),
            F.avg(_duration()).alias("mean"),
            F.var_pop(_duration()).alias("var"),
        )
    )
    per_window = per_station.groupBy("window").agg(
        F.sum("n").alias("n"),
        F.sum("s").alias("s"),
        F.min("mn").alias("min_duration"),
        F.max("mx").alias("max_duration"),
        F.collect_list(F.struct("n", "mean", "var")).alias("parts"),
        _ranked_names(F.col("end_station_name"), F.col("n")).alias("ranked"),
    )
    mean = F.col("s") / F.col("n")
    return per_window.select(
        *_bounds(),
        "min_duration",
        "max_duration",
        mean.alias("mean_duration"),
        F.sqrt(_pooled_variance(F.col("parts"), F.col("n"), mean)).alias("stddev_pop_duration"),
        *pair_columns(F.col("ranked"), k),
    )


def trip_statistics(
    trips: DataFrame,
    contains: str = "Avenue",
    k: int = 3,
    every: str = "2 seconds",
    time_col: str = TIME_COL,
) -> DataFrame:
    """Duration statistics of trips ending at a station containing
    ``contains`` and the top ``k`` destinations of all trips, from one pass.

    Both results group by station first, and whether a trip matches depends
    only on its station name, so one set of per-(window, station) partials
    serves both.  ``avenue_trips`` is 0 for a window without a matching trip.
    """
    matches = destination_contains(contains)
    per_station = trips.groupBy(window_of(every, time_col), "end_station_name").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count(_duration()).alias("n"),
        F.sum(_duration().cast("bigint")).alias("s"),
        F.min(_duration()).alias("mn"),
        F.max(_duration()).alias("mx"),
        F.avg(_duration()).alias("mean"),
        F.var_pop(_duration()).alias("var"),
    )
    hit = F.coalesce(matches, F.lit(False)) & (F.col("n") > 0)
    per_window = per_station.groupBy("window").agg(
        _ranked_names(F.col("end_station_name"), F.col("n_all")).alias("ranked"),
        F.sum(F.when(hit, F.col("n")).otherwise(F.lit(0))).alias("avenue_trips"),
        F.sum(F.when(hit, F.col("s"))).alias("avenue_sum"),
        F.max(F.when(hit, F.col("mx"))).alias("avenue_max_duration"),
        F.min(F.when(hit, F.col("mn"))).alias("avenue_min_duration"),
        F.collect_list(F.when(hit, F.struct("n", "mean", "var"))).alias("parts"),
    )
    mean = F.col("avenue_sum") / F.col("avenue_trips")
    return per_window.select(
        *_bounds(),
        *pair_columns(F.col("ranked"), k),
        F.lit(contains).alias("end_station"),
        F.col("avenue_trips").cast("bigint").alias("avenue_trips"),
        "avenue_max_duration",
        "avenue_min_duration",
        F.when(
            F.col("avenue_trips") > 0,
            F.sqrt(_pooled_variance(F.col("parts"), F.col("avenue_trips"), mean)),
        ).alias("avenue_stddev_pop_duration"),
    )


MIDDLE_FIELDS = [
    "start_station_latitude",
    "start_station_longitude",
    "end_station_latitude",
    "end_station_longitude",
    "tripduration",
]


def middle_trip(trips: DataFrame, every: str = "2 seconds", time_col: str = TIME_COL) -> DataFrame:
    """Per window, the trip at zero-based position ``n // 2`` in
    (arrival, partition, offset) order, with its coordinates and duration.

    Trips are first counted per window and arrival millisecond, which finds the
    millisecond that holds the position.  Only the trips of that millisecond
    are ranked, so no task sorts a whole window.
    """
    order = [time_col, "partition", "offset"]
    rows = trips.select(window_of(every, time_col), *order, *MIDDLE_FIELDS).select(
        *_bounds(), F.unix_millis(F.col(time_col)).alias("milli"), *order, *MIDDLE_FIELDS
    )
    counts = rows.groupBy(F.col("window_start").alias("start"), F.col("milli").alias("at")).agg(
        F.count(F.lit(1)).alias("held")
    )
    whole = Window.partitionBy("start")
    earlier = whole.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("held").over(earlier), F.lit(0))
    wanted = (
        counts.withColumn("n", F.sum("held").over(whole))
        .withColumn("place", F.floor(F.col("n") / F.lit(2)) - before)
        .filter((F.col("place") >= 0) & (F.col("place") < F.col("held")))
        .drop("held")
    )
    in_order = Window.partitionBy("window_start").orderBy(*order)
    picked = (
        rows.join(wanted, (F.col("window_start") == F.col("start")) & (F.col("milli") == F.col("at")))
        .withColumn("turn", F.row_number().over(in_order) - F.lit(1))
        .filter(F.col("turn") == F.col("place"))
    )
    return picked.select("window_start", "window_end", "n", "partition", "offset", *MIDDLE_FIELDS)


def window_starts(spark, rows: DataFrame, seconds: int, time_col: str = TIME_COL) -> DataFrame:
    """Every ``seconds``-long window start from the first to the last row.

    Only the two bounds reach the driver; the starts themselves are generated
    by ``spark.range`` across tasks, however long the span.
    """
    micros = F.unix_micros(F.col(time_col))
    bounds = rows.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.range(0).select(F.timestamp_micros(F.col("id")).alias("window_start"))
    step = seconds * 1_000_000
    first, last = (bounds["lo"] // step) * step, (bounds["hi"] // step) * step
    count = (last - first) // step + 1
    parts = max(1, min(spark.sparkContext.defaultParallelism, int(count // 100_000) + 1))
    return spark.range(0, count, numPartitions=parts).select(
        F.timestamp_micros(F.lit(first) + F.col("id") * F.lit(step)).alias("window_start")
    )


def fill_empty_windows(top: DataFrame, starts: DataFrame, seconds: int, k: int = 3) -> DataFrame:
    """Top-destination rows for every window start; a window without trips
    gets ('', 0) pairs.  Both sides hold one row per window, so the join
    shuffles window rows, never trips."""
    pairs = [c for i in range(1, k + 1) for c in (f"station_{i}", f"trips_{i}")]
    joined = starts.join(top.select("window_start", *pairs), "window_start", "left")
    return joined.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {int(seconds)} SECONDS")).alias("window_end"),
        *[
            F.coalesce(F.col(c), F.lit("") if c.startswith("station") else F.lit(0).cast("bigint")).alias(c)
            for c in pairs
        ],
    )
