"""Rider-type classifier: features, labels, split, training, scoring, evaluation.

The model predicts whether a trip was taken by a subscriber or a day-pass
customer from where it started.  One saved ``PipelineModel`` holds the fitted
label index, the feature assembler and the logistic regression, so scoring
jobs number rider types exactly as training did.  For scoring, the label
index maps a type it never saw (or a null) to the extra label 2.0, which no
binary prediction can equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.schema import parse_double

FEATURE_COLUMNS = ["start_station_latitude", "start_station_longitude"]
SEED = 1337
TRAIN_SHARE = 0.8
# Resolution of the hash-based split.
_BUCKETS = 1_000_000


def usable() -> Column:
    """Both start coordinates present and numeric."""
    conds = [F.col(c).isNotNull() & ~F.isnan(F.col(c)) for c in FEATURE_COLUMNS]
    return conds[0] & conds[1]


def assemble_features(trips: DataFrame) -> DataFrame:
    """Usable trips with ``features = [start latitude, start longitude]``."""
    return trips.filter(usable()).select(
        *FEATURE_COLUMNS, "usertype", F.array(*FEATURE_COLUMNS).alias("features")
    )


def index_labels(features: DataFrame) -> DataFrame:
    """Rider types numbered by descending frequency, ties by text ascending.

    The ranking numbers the distinct rider types, a handful of rows.
    """
    counts = features.filter(F.col("usertype").isNotNull()).groupBy("usertype").agg(
        F.count(F.lit(1)).alias("trips")
    )
    order = Window.orderBy(F.col("trips").desc(), F.col("usertype").asc())
    return counts.select(
        "usertype", "trips", (F.row_number().over(order) - F.lit(1)).cast("double").alias("label")
    )


def hash_split(df: DataFrame, keys: Sequence[str], seed: int = SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Adds ``split`` ('train' or 'test') from a seeded hash of the row's keys.

    The assignment depends on the seed and the keys only, so reruns and any
    partitioning give the same split.
    """
    bucket = F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys]), F.lit(_BUCKETS))
    return df.withColumn(
        "split",
        F.when(bucket < F.lit(int(train_share * _BUCKETS)), F.lit("train")).otherwise(F.lit("test")),
    )


def split_trips(
    df: DataFrame, keys: Sequence[str], weights: tuple[float, float] = (0.8, 0.2), seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Training and test shares by the seeded hash of ``keys`` (see ``hash_split``)."""
    share = weights[0] / (weights[0] + weights[1])
    marked = hash_split(df, keys, seed, share)
    train = marked.filter(F.col("split") == "train").drop("split")
    test = marked.filter(F.col("split") == "test").drop("split")
    return train, test


def windowed_scoring(trips: DataFrame, model: PipelineModel, every: str = "2 seconds", time_col: str = "arrival_ts") -> DataFrame:
    """Per window: trips scored (usable coordinates), predicted correctly, and
    their ratio; windows with no scorable trip give no row.  Works on a table
    and on a stream."""
    scored = score_trips(trips, model)
    return (
        scored.groupBy(F.window(F.col(time_col), every).alias("window"))
        .agg(
            F.count("prediction").alias("scored"),
            F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        )
        .filter(F.col("scored") > 0)
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "scored",
            "correct",
            F.try_divide(F.col("correct"), F.col("scored")).cast("double").alias("accuracy"),
        )
    )


def two_main_types(rows: DataFrame) -> DataFrame:
    """Keeps rows of the two most frequent rider types (ties by text).

    Only the two winning type names reach the driver.
    """
    top = (
        rows.groupBy("usertype")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("usertype").asc())
        .limit(2)
        .collect()
    )
    return rows.filter(F.col("usertype").isin([r["usertype"] for r in top]))


def training_rows(named_text_rows: DataFrame) -> DataFrame:
    """Headed-export rows as text into numeric features, rider type and keys."""
    rows = named_text_rows.select(
        "file_name",
        "line_no",
        *[parse_double(c).alias(c) for c in FEATURE_COLUMNS],
        "usertype",
    )
    return two_main_types(rows.filter(usable() & F.col("usertype").isNotNull()))


def classifier() -> Pipeline:
    """Label index, feature vector and elastic-net logistic regression."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="usertype", outputCol="label", stringOrderType="frequencyDesc"),
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features_vec", handleInvalid="keep"),
            LogisticRegression(
                featuresCol="features_vec",
                labelCol="label",
                maxIter=100,
                regParam=0.02,
                elasticNetParam=0.8,
                fitIntercept=True,
            ),
        ]
    )


def train_classifier(train: DataFrame, kept: DataFrame | None = None) -> PipelineModel:
    """Fits the pipeline, then lets its label index map unseen types to 2.0.

    The label index orders types by frequency over ``kept``, all rows before
    the split, or over ``train`` if not given.
    """
    counted = train if kept is None else kept
    stages = [s.fit(counted) if isinstance(s, StringIndexer) else s for s in classifier().getStages()]
    model = Pipeline(stages=stages).fit(train)
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            stage.setHandleInvalid("keep")
    return model


def score_trips(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds ``label``, ``prediction`` and ``probability`` (of class 1.0).

    Rows without usable coordinates keep null scores; their label is still set.
    """
    scored = model.transform(df)
    ok = usable()
    return scored.select(
        *df.columns,
        "label",
        F.when(ok, F.col("prediction")).alias("prediction"),
        F.when(ok, F.get(vector_to_array("probability"), 1)).alias("probability"),
        F.when(ok, F.get(vector_to_array("rawPrediction"), 1)).alias("raw_score"),
    )


def evaluate_classifier(scored: DataFrame) -> dict[str, float]:
    """Area under ROC of hard 0/1 predictions and of the model's scores."""
    hard = BinaryClassificationEvaluator(rawPredictionCol="prediction", labelCol="label")
    soft = BinaryClassificationEvaluator(rawPredictionCol="raw_score", labelCol="label")
    rows = scored.filter(F.col("prediction").isNotNull())
    return {"auc_hard": hard.evaluate(rows), "auc": soft.evaluate(rows)}


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """The model saved at a path; ``FileNotFoundError`` where there is none."""
    try:
        return PipelineModel.load(path)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        raise FileNotFoundError(f"no saved model at {path}; train one first, for example with rider_type_training") from missing
