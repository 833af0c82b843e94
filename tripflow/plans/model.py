"""Rider-type model jobs: training on the headed exports, scoring the trip
table and the text topic, and the per-window monitoring points."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import ml
from tripflow.plans.ingest import csv_lines_table, rides_from_text_messages
from tripflow.plans.reports import TRIPS_CTE, table, trips
from tripflow.plans.streams import TEXT, window_job
from tripflow.session import job_dir, model_path
from tripflow.sinks.metrics import metric_lines, write_metric_points
from tripflow.sources import csv_lines
from tripflow.sources import messages as msg
from tripflow.streaming import windows as win
from tripflow.streaming.jobs import EPOCH, WindowJob
from tripflow.streaming.store import TripStore


def rider_features(spark: SparkSession, folder: str) -> DataFrame:
    return ml.assemble_features(trips(spark, folder))


def rider_type_labels(spark: SparkSession, folder: str) -> DataFrame:
    return ml.index_labels(rider_features(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    decoded = rides_from_text_messages(spark, folder)
    return ml.hash_split(decoded, ["partition", "offset"]).select("partition", "offset", "split")


def _training_split(spark: SparkSession, folder: str) -> DataFrame:
    named = csv_lines.named_rows(csv_lines_table(spark, folder))
    return ml.hash_split(ml.training_rows(named), ["file_name", "line_no"])


def train(spark: SparkSession, folder: str) -> tuple[PipelineModel, DataFrame]:
    """Fits the model on the training share; returns it with the split rows."""
    rows = _training_split(spark, folder).persist()
    model = ml.train_classifier(rows.filter(F.col("split") == "train"), rows)
    return model, rows


def rider_type_training(spark: SparkSession, folder: str) -> DataFrame:
    """Trains, evaluates on the hold-out share, saves the model (overwriting)."""
    model, rows = train(spark, folder)
    test = rows.filter(F.col("split") == "test")
    scores = ml.evaluate_classifier(ml.score_trips(test, model))
    counts = rows.groupBy().agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    ).first()
    ml.save_model(model, model_path(spark, folder))
    rows.unpersist()
    return spark.createDataFrame(
        [(counts["n_train"], counts["n_test"], float(scores["auc_hard"]), float(scores["auc"]))],
        "n_train bigint, n_test bigint, auc_hard double, auc double",
    )


def saved_model(spark: SparkSession, folder: str, model: str | None = None) -> PipelineModel:
    """The saved model at the path ``model``, which must be there.

    Without a path, the model that belongs to this folder's exports, trained on first use.
    """
    if model is not None:
        return ml.load_model(model)
    path = model_path(spark, folder)
    try:
        return ml.load_model(path)
    except FileNotFoundError:
        rider_type_training(spark, folder)
        return ml.load_model(path)


def score_rides(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    loaded = saved_model(spark, folder, model)
    return ml.score_trips(rider_features(spark, folder).drop("features"), loaded).select(
        *ml.FEATURE_COLUMNS, "usertype", "label", "prediction", "probability"
    )


def prediction_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Scored, correct and accuracy per rider type and overall (``overall`` true)."""
    scored = score_rides(spark, folder, model)
    counts = scored.rollup("usertype").agg(
        F.count("prediction").alias("scored"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        F.grouping_id().alias("g"),
    )
    return counts.select(
        "usertype",
        (F.col("g") == F.lit(1)).alias("overall"),
        "scored",
        "correct",
        F.try_divide(F.col("correct"), F.col("scored")).cast("double").alias("accuracy"),
    )


def rider_type_model_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Scores with the model in memory, saves it, loads it, scores again."""
    model, rows = train(spark, folder)
    path = model_path(spark, folder)
    features = rider_features(spark, folder).drop("features")
    before = ml.score_trips(features, model).select(
        *ml.FEATURE_COLUMNS, "usertype", F.col("prediction").alias("prediction_before")
    )
    ml.save_model(model, path)
    reloaded = ml.load_model(path)
    rows.unpersist()
    return ml.score_trips(before, reloaded).select(
        *ml.FEATURE_COLUMNS, "usertype", "prediction_before", F.col("prediction").alias("prediction_after")
    )


# ---------------------------------------------------------------- scoring streams


def scored_window_counts(model: PipelineModel, every: str = "2 seconds"):
    """Builder of per-window counts for the monitoring stream.

    The stream keeps aggregation buffers only: decoded trips, scored trips,
    correct predictions and the topic name per window.
    """

    def build(decoded: DataFrame) -> DataFrame:
        scored = ml.score_trips(decoded, model)
        return (
            scored.groupBy(win.window_of(every))
            .agg(
                F.count("prediction").alias("scored"),
                F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
                F.max("topic").alias("measurement"),
            )
            .select(
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "measurement",
                "scored",
                "correct",
                F.try_divide(F.col("correct"), F.col("scored")).cast("double").alias("accuracy"),
            )
        )

    return build


def middle_samples(store: TripStore, every: str = "2 seconds"):
    """Adds each closed window's middle trip, from the stored trips.

    The closed windows of a batch span a short time; only the stored hours of that time
    are read, and the middle trip of each window is picked as in ``window_middle_trip``,
    so no window's trips are ever held in the stream's state.
    """
    fields = ",".join(f"{c}:{'int' if c == 'tripduration' else 'double'}" for c in win.MIDDLE_FIELDS)
    sample_type = f"struct<{fields}>"

    def enrich(rows: DataFrame) -> DataFrame:
        # As numbers, since Spark hands timestamps to Python as local times without a zone.
        bounds = rows.agg(F.min(F.unix_micros("window_start")), F.max(F.unix_micros("window_end"))).first()
        if bounds[0] is None:
            return rows.withColumn("sample", F.lit(None).cast(sample_type))
        lo, hi = (EPOCH + dt.timedelta(microseconds=micros) for micros in bounds)
        middle = win.middle_trip(store.trips(rows.sparkSession, lo, hi), every)
        samples = middle.select("window_start", F.struct(*win.MIDDLE_FIELDS).alias("sample"))
        return rows.join(samples, "window_start", "left")

    return enrich


def scoring_job(
    spark: SparkSession,
    source: str | None,
    state: str,
    model: str | PipelineModel,
    every: str = "2 seconds",
    **reading,
) -> WindowJob:
    """A stream job scoring text-topic trips, one row and one monitoring point per window.

    ``model`` is a saved model's path or a model; it is loaded once, before the query starts.
    The stream's state holds counts per window; when windows close, their middle trips are
    added from the stored trips, and their monitoring points go to the metrics folder.
    """
    loaded = ml.load_model(model) if isinstance(model, str) else model
    build = scored_window_counts(loaded, every)
    job = window_job(spark, msg.classify_text_messages, source, state, build, every, **reading)
    job.enrich = middle_samples(job.store, every)
    job.publish = lambda rows, version: write_metric_points(monitoring_points(rows), metrics_folder(state), version)
    return job


def metrics_folder(state: str) -> str:
    """Where a scoring job with this state folder writes its monitoring points."""
    return f"{state}/metrics"


def _scoring_run(spark: SparkSession, folder: str, name: str, model: str | None) -> WindowJob:
    state = job_dir(spark, name, folder, fresh=True)
    job = scoring_job(spark, table(folder, TEXT), state, saved_model(spark, folder, model))
    job.run_available(spark)
    return job


def window_prediction_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Per 2 s window of the text topic: trips scored, correct, and accuracy."""
    loaded, every = saved_model(spark, folder, model), "2 seconds"
    state = job_dir(spark, "window_prediction_counts", folder, fresh=True)
    job = window_job(
        spark,
        msg.classify_text_messages,
        table(folder, TEXT),
        state,
        lambda t: ml.windowed_scoring(t, loaded, every),
        every,
    )
    job.run_available(spark)
    return job.read_results(spark).select("window_start", "window_end", "scored", "correct", "accuracy")


def monitoring_points(results: DataFrame) -> DataFrame:
    return results.select(
        "window_start",
        "measurement",
        *[F.col(f"sample.{c}").alias(c) for c in win.MIDDLE_FIELDS],
        F.col("scored").alias("predictions"),
        "correct",
        "accuracy",
    )


def rider_type_scoring_stream(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """One monitoring point per 2 s window: the middle trip and the counts.

    Points also go to the metrics folder as time-series text lines, as windows close.
    """
    job = _scoring_run(spark, folder, "rider_type_scoring_stream", model)
    return monitoring_points(job.read_results(spark))


def metric_point_lines(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The monitoring points rendered as time-series text-protocol lines."""
    job = _scoring_run(spark, folder, "metric_point_lines", model)
    return metric_lines(monitoring_points(job.read_results(spark)))


# ---------------------------------------------------------------- DuckDB statements

RIDER_FEATURES_SQL = TRIPS_CTE + """
SELECT start_station_latitude, start_station_longitude, usertype,
       [start_station_latitude, start_station_longitude] AS features
FROM trips
WHERE start_station_latitude IS NOT NULL AND NOT isnan(start_station_latitude)
  AND start_station_longitude IS NOT NULL AND NOT isnan(start_station_longitude)"""

RIDER_TYPE_LABELS_SQL = TRIPS_CTE + """
, counts AS (
  SELECT usertype, count(*)::BIGINT AS trips FROM trips
  WHERE start_station_latitude IS NOT NULL AND NOT isnan(start_station_latitude)
    AND start_station_longitude IS NOT NULL AND NOT isnan(start_station_longitude)
    AND usertype IS NOT NULL
  GROUP BY usertype
)
SELECT usertype, trips, (row_number() OVER (ORDER BY trips DESC, usertype) - 1)::DOUBLE AS label FROM counts"""


# The jobs this module offers, by name.
JOBS = [
    "rider_features",
    "rider_type_labels",
    "train_test_split",
    "rider_type_training",
    "score_rides",
    "prediction_counts",
    "rider_type_model_reload",
    "window_prediction_counts",
    "rider_type_scoring_stream",
    "metric_point_lines",
]
