"""Operators over histories: successors, running balances, exact medians, seasonal forecasts.

Each works a history off in short spans (an hour, a day) and joins the spans by one small row
each, so neither a hub station nor a much-used bike becomes one task's work.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.sources.tables import utc_date

HOURS_A_WEEK = 168
#: Weeks of the common pattern that a station's own history is weighed against.
PATTERN_WEEKS = 20.0


def with_next(rows: DataFrame, entity: str, order: Sequence[str], span: Column) -> DataFrame:
    """Adds ``next``, the row that follows in the entity's history, and leaves out each last row.

    Rows go by ``order``, nulls last.  ``span`` cuts the history in parts that are sorted
    apart; it must grow with the order.  The last row of a part is followed by the first row
    of the entity's next part.
    """
    key = F.struct(*(column for c in order for column in (F.isnull(c).alias(f"no_{c}"), F.col(c))))
    keyed = rows.select("*", span.alias("_span"), key.alias("_key"))
    parts = keyed.groupBy(entity, "_span").agg(F.min("_key").alias("_first"))
    after = F.lead("_first").over(Window.partitionBy(entity).orderBy("_span")).alias("_after")
    parts = parts.select(entity, "_span", after)
    within = F.lead("_key").over(Window.partitionBy(entity, "_span").orderBy("_key"))
    linked = keyed.withColumn("_within", within).join(parts, [entity, "_span"])
    return linked.select(*rows.columns, F.coalesce("_within", "_after").alias("next")).filter("next IS NOT NULL")


def idle_gaps(trips: DataFrame) -> DataFrame:
    """Per bike and pair of successive trips: how long it stood at a station, and whether it was moved meanwhile."""
    order = ["starttime", "stoptime", "start_station_id", "end_station_id"]
    known = trips.select("bikeid", *order).dropna(subset=["bikeid", "starttime", "stoptime"]).distinct()
    linked = with_next(known, "bikeid", order, utc_date("starttime"))
    return linked.select(
        "bikeid",
        F.col("end_station_id").alias("station_id"),
        F.col("stoptime").alias("docked_at"),
        F.col("next.start_station_id").alias("next_station_id"),
        F.col("next.starttime").alias("next_start"),
        (F.unix_seconds("next.starttime") - F.unix_seconds("stoptime")).alias("idle_seconds"),
        (F.col("end_station_id") != F.col("next.start_station_id")).alias("moved"),
    )


def station_balance(trips: DataFrame) -> DataFrame:
    """Per station and UTC day: how far its stock of bikes falls and rises, from 0 at midnight.

    Changes are summed by second, then run through by hour; an hour is one row of the day's run.
    """
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.unix_seconds("starttime").alias("second"), F.lit(-1).alias("change")),
        F.struct(F.col("end_station_id").alias("station_id"), F.unix_seconds("stoptime").alias("second"), F.lit(1).alias("change")),
    )
    changes = trips.select(F.inline(ends)).dropna(subset=["station_id", "second"])
    seconds = changes.groupBy("station_id", "second").agg(F.sum("change").alias("change"))
    hour = F.floor(F.col("second") / 3600)
    stock = F.sum("change").over(Window.partitionBy("station_id", "hour").orderBy("second"))
    hours = (
        seconds.withColumn("hour", hour)
        .withColumn("stock", stock)
        .groupBy("station_id", "hour")
        .agg(F.sum("change").alias("change"), F.min("stock").alias("low"), F.max("stock").alias("high"))
    )
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    earlier = F.sum("change").over(
        Window.partitionBy("station_id", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.coalesce(F.col("before"), F.lit(0))
    return (
        hours.withColumn("day", day)
        .withColumn("before", earlier)
        .groupBy("day", "station_id")
        .agg(
            F.greatest(F.lit(0), -F.min(before + F.col("low"))).alias("bikes_needed"),
            F.greatest(F.lit(0), F.max(before + F.col("high"))).alias("docks_needed"),
            F.sum("change").alias("closing_balance"),
        )
    )


def exact_medians(rows: DataFrame, group: Sequence[str], value: str, at_least: int = 1) -> DataFrame:
    """The exact median of ``value`` per group with enough non-null values, as ``median``.

    Equal values are counted first, so a group's rows are never gathered, only its distinct values
    run through in order.
    """
    counts = rows.dropna(subset=[*group, value]).groupBy(*group, value).agg(F.count("*").alias("held"))
    totals = counts.groupBy(*group).agg(F.sum("held").alias("n")).filter(F.col("n") >= at_least)
    reached = F.sum("held").over(Window.partitionBy(*group).orderBy(value))
    placed = counts.withColumn("reached", reached).join(totals, list(group))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("reached") >= place) & (F.col("reached") - F.col("held") < place), F.col(value)))

    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    return placed.groupBy(*group).agg(((at(lower) + at(upper)) / 2).alias("median"))


def departure_forecast(trips: DataFrame, start: dt.datetime, split: dt.datetime, end: dt.datetime) -> DataFrame:
    """Trips that start at each station in each hour from ``split`` to ``end``, expected and real.

    The forecast rests on trips from ``start`` to ``split`` alone: a station's mean in this hour
    of the week, drawn towards its overall mean times the city's weekly pattern.  The fewer
    weeks there are, the more the pattern counts; a sparse station follows it closely.
    """
    first, middle, last = (int(at.timestamp()) // 3600 for at in (start, split, end))
    hour = F.floor(F.unix_seconds("starttime") / 3600)
    starts = (
        trips.select("start_station_id", hour.alias("at"))
        .filter(F.col("start_station_id").isNotNull() & (F.col("at") >= first) & (F.col("at") < last))
        .groupBy("start_station_id", "at")
        .agg(F.count("*").alias("trips"))
    )
    of_week = F.pmod(F.col("at"), F.lit(HOURS_A_WEEK))
    history = starts.filter(F.col("at") < middle).groupBy("start_station_id", of_week.alias("slot")).agg(F.sum("trips").alias("seen"))
    stations = history.groupBy("start_station_id").agg((F.sum("seen") / (middle - first)).alias("mean"))
    # How often each hour of the week occurs in the history.
    times = F.floor((F.lit(middle - 1) - F.col("slot")) / HOURS_A_WEEK) - F.floor((F.lit(first - 1) - F.col("slot")) / HOURS_A_WEEK)
    slots = history.groupBy("slot").agg(F.sum("seen").alias("city")).withColumn("times", times)
    # One row per hour of the week, so a single window over all of them is small.
    city_mean = F.sum("city").over(Window.partitionBy(F.lit(0))) / (middle - first)
    pattern = slots.select("slot", (F.col("city") / F.col("times") / city_mean).alias("pattern"))
    grid = stations.select("start_station_id", "mean", F.explode(F.sequence(F.lit(middle), F.lit(last - 1))).alias("at"))
    slotted = grid.withColumn("slot", of_week).join(history, ["start_station_id", "slot"], "left").join(pattern, "slot", "left")
    expected = F.coalesce("seen", F.lit(0)) + PATTERN_WEEKS * F.col("mean") * F.coalesce("pattern", F.lit(0.0))
    real = starts.filter(F.col("at") >= middle)
    return slotted.join(real, ["start_station_id", "at"], "left").select(
        F.col("start_station_id").alias("station_id"),
        F.timestamp_seconds(F.col("at") * 3600).alias("hour"),
        F.coalesce("trips", F.lit(0)).alias("departures"),
        (expected / (times + PATTERN_WEEKS)).alias("forecast"),
    )
