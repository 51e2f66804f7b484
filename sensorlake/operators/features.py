"""Model features from readings and a linear model of a reading's value.

Features of a reading come from its sensor's history: the previous value,
the mean of the previous three values and the UTC hour of day.  Scalers and
categories are fitted on a training period only and then applied to every
row.  Fitting reduces the data to a handful of numbers with one aggregation;
the numbers travel to the driver as model parameters and come back as
literals, so applying a model is a plain projection.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sensorlake.functions.payload import non_finite
from sensorlake.functions.time import MICROS_PER_HOUR, ts_literal
from sensorlake.operators.readings import distinct_rows
from sensorlake.operators.sequence import day_chunk, previous_values

POSITION = ["topic", "log_partition", "log_offset"]
ORDER = ["timestamp", "log_partition", "log_offset"]
NUMERIC = ["prev_value", "prev3_mean", "hour_of_day"]


def hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def reading_features(readings: DataFrame, unique: bool = False) -> DataFrame:
    """One row per reading with a finite value, a sensor id and a family,
    except each sensor's first: previous value, mean of up to three previous
    values and hour of day.  Late records take their place by record time."""
    rows = readings.where(
        F.col("id").isNotNull() & F.col("sensor_type").isNotNull() & F.col("value").isNotNull()
        & ~non_finite(F.col("value"))
    )
    rows = distinct_rows(rows, [*POSITION, "id", "sensor_type", "timestamp", "value"], unique)
    hist = previous_values(rows, ["id"], ORDER, day_chunk("timestamp"), "value", k=3, prefix="_p")
    prev = [F.col(f"_p_{i}").cast("double") for i in range(1, 4)]
    present = sum((F.when(p.isNotNull(), 1).otherwise(0) for p in prev), F.lit(0))
    total = sum((F.coalesce(p, F.lit(0.0)) for p in prev), F.lit(0.0))
    return hist.where(F.col("_p_1").isNotNull()).select(
        *POSITION, "id", "sensor_type", "timestamp", "value",
        F.col("_p_1").alias("prev_value"),
        (total / present).alias("prev3_mean"),
        hour_of_day(F.col("timestamp")).alias("hour_of_day"),
    )


def training_rows(features: DataFrame, train_end: str) -> Column:
    """Rows of the training period: record time at or before ``train_end``."""
    return F.col("timestamp") <= ts_literal(train_end)


@dataclass
class Standardizer:
    """Subtract the training mean and divide by the training sample standard
    deviation; a constant column scales to 0."""

    columns: list[str]
    mean: list[float]
    sd: list[float]

    @classmethod
    def fit(cls, rows: DataFrame, columns: list[str]) -> "Standardizer":
        aggs = []
        for c in columns:
            aggs += [F.avg(F.col(c).cast("double")), F.stddev_samp(F.col(c).cast("double"))]
        got = rows.agg(*aggs).first()
        return cls(columns, [got[2 * i] for i in range(len(columns))], [got[2 * i + 1] for i in range(len(columns))])

    def expressions(self, suffix: str) -> list[Column]:
        out = []
        for c, m, s in zip(self.columns, self.mean, self.sd):
            if s is None or s == 0 or m is None or math.isnan(s):
                out.append(F.lit(0.0).alias(c + suffix))
            else:
                out.append(((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c + suffix))
        return out


@dataclass
class RangeScaler:
    """Map the training range to [0, 1]; a constant column maps to 0.5.
    Rows outside the training range are not clipped."""

    columns: list[str]
    lo: list[float]
    hi: list[float]

    @classmethod
    def fit(cls, rows: DataFrame, columns: list[str]) -> "RangeScaler":
        aggs = []
        for c in columns:
            aggs += [F.min(F.col(c).cast("double")), F.max(F.col(c).cast("double"))]
        got = rows.agg(*aggs).first()
        return cls(columns, [got[2 * i] for i in range(len(columns))], [got[2 * i + 1] for i in range(len(columns))])

    def expressions(self, suffix: str) -> list[Column]:
        out = []
        for c, lo, hi in zip(self.columns, self.lo, self.hi):
            if lo is None or hi is None or hi == lo:
                out.append(F.lit(0.5).alias(c + suffix))
            else:
                out.append(((F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)).alias(c + suffix))
        return out


@dataclass
class OneHot:
    """Indicator vector over the training categories in code-point order,
    plus a last slot for categories not seen in training."""

    column: str
    categories: list[str] = field(default_factory=list)

    @classmethod
    def fit(cls, rows: DataFrame, column: str) -> "OneHot":
        # The categories are the model: one entry per distinct training value.
        cats = [r[0] for r in rows.where(F.col(column).isNotNull()).select(column).distinct().collect()]
        return cls(column, sorted(cats))

    def expression(self) -> Column:
        c = F.col(self.column)
        slots = [F.when(c == F.lit(cat), 1.0).otherwise(0.0) for cat in self.categories]
        unseen = F.when(c.isin(*self.categories), 0.0).otherwise(1.0) if self.categories else F.lit(1.0)
        return F.array(*slots, unseen)


def standardize(features: DataFrame, train_end: str) -> DataFrame:
    scaler = Standardizer.fit(features.where(training_rows(features, train_end)), NUMERIC)
    z = scaler.expressions("_z")
    return features.select(*POSITION, z[0].alias("prev_value_z"), z[1].alias("prev3_mean_z"), z[2].alias("hour_z"))


def normalize(features: DataFrame, train_end: str) -> DataFrame:
    scaler = RangeScaler.fit(features.where(training_rows(features, train_end)), NUMERIC)
    n = scaler.expressions("_n")
    return features.select(*POSITION, n[0].alias("prev_value_n"), n[1].alias("prev3_mean_n"), n[2].alias("hour_n"))


def one_hot_family(features: DataFrame, train_end: str) -> DataFrame:
    enc = OneHot.fit(features.where(training_rows(features, train_end)), "sensor_type")
    return features.select(*POSITION, "sensor_type", enc.expression().alias("family_vector"))


@dataclass
class FeatureSpec:
    """The fitted preprocessing: scaler of the numeric features and the
    family categories.  Vectors are the z-scores followed by the indicators."""

    scaler: Standardizer
    families: OneHot

    @classmethod
    def fit(cls, features: DataFrame, train_end: str) -> "FeatureSpec":
        train = features.where(training_rows(features, train_end))
        return cls(Standardizer.fit(train, NUMERIC), OneHot.fit(train, "sensor_type"))

    def vector(self) -> Column:
        return F.concat(F.array(*self.scaler.expressions("_z")), self.families.expression())


def feature_table(features: DataFrame, train_end: str, spec: FeatureSpec | None = None) -> DataFrame:
    """Label, standardised history features followed by family indicators,
    and the training flag, per reading."""
    spec = spec or FeatureSpec.fit(features, train_end)
    vector = spec.vector()
    return features.select(
        *POSITION, "id", "sensor_type", "timestamp",
        F.col("value").cast("double").alias("label"),
        vector.alias("features"),
        training_rows(features, train_end).alias("is_train"),
    )


def _outer_sums(width: int):
    """Sums of the outer products of a partition's rows, each an array of ``width`` numbers."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width))
        for batch in batches:
            rows = batch["z"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            sums += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width, dtype=np.int32)), pa.array(sums.ravel())], names=["place", "total"])

    return add_up


@dataclass
class LinearModel:
    """Least-squares linear model with an intercept.  Coefficients are the
    minimum-norm solution on centred features, so a feature that is constant
    (or zero) in training gets coefficient 0."""

    intercept: float
    coefficients: list[float]
    n_train: int

    @classmethod
    def fit(cls, rows: DataFrame, features: str = "features", label: str = "label") -> "LinearModel":
        first = rows.select(F.size(features)).first()
        if first is None:
            return cls(0.0, [], 0)
        width = int(first[0])
        # The outer product of (1, features, label) with itself, summed over all
        # rows, holds every sum the normal equations need.
        d = width + 2
        z = F.concat(F.array(F.lit(1.0)), F.col(features), F.array(F.col(label).cast("double")))
        parts = rows.select(z.alias("z")).mapInArrow(_outer_sums(d), "place int, total double")
        sums = np.zeros(d * d)
        for place, total in parts.groupBy("place").agg(F.sum("total")).collect():  # d * d rows
            sums[place] = total
        sums = sums.reshape(d, d)
        n = int(sums[0, 0])
        if n == 0:
            return cls(0.0, [0.0] * width, 0)
        sx, sy = sums[0, 1:1 + width], sums[0, 1 + width]
        sxx, sxy = sums[1:1 + width, 1:1 + width], sums[1:1 + width, 1 + width]
        mx, my = sx / n, sy / n
        cov_xx = sxx - n * np.outer(mx, mx)
        cov_xy = sxy - n * mx * my
        coef = np.linalg.pinv(cov_xx, rcond=1e-10, hermitian=True) @ cov_xy if width else np.zeros(0)
        intercept = float(my - mx @ coef) if width else float(my)
        return cls(intercept, [float(c) for c in coef], n)

    def prediction(self, features: str = "features") -> Column:
        expr = F.lit(self.intercept)
        for i, c in enumerate(self.coefficients):
            expr = expr + F.coalesce(F.element_at(F.col(features), i + 1), F.lit(0.0)) * F.lit(c)
        return expr

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "model string").coalesce(1).write.mode(
            "overwrite"
        ).text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(**json.loads(spark.read.text(path).first()[0]))


def training_error(rows: DataFrame, model: LinearModel) -> DataFrame:
    err = F.col("label") - model.prediction()
    return rows.agg(
        F.count(F.lit(1)).alias("n_train"), F.sqrt(F.avg(err * err)).alias("train_rmse")
    )


def score(rows: DataFrame, model: LinearModel) -> DataFrame:
    return rows.select(
        *POSITION, "id", "timestamp", F.col("label").alias("value"), model.prediction().alias("prediction")
    )


def evaluate(scored: DataFrame, table: DataFrame) -> DataFrame:
    """Held-out error per family and, with family null, over all rows."""
    fam = table.select(*POSITION, "sensor_type")
    joined = scored.join(fam, on=POSITION)
    err = F.col("value") - F.col("prediction")
    grouped = joined.rollup("sensor_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.grouping("sensor_type").alias("_total"),
    )
    return grouped.select(F.when(F.col("_total") == 1, F.lit(None)).otherwise(F.col("sensor_type")).alias("sensor_type"),
                          "n", "rmse", "mae")


def baseline_line(features: DataFrame, train_end: str) -> tuple[float, float]:
    """Intercept and slope of value on previous value over the training rows;
    slope 0 and the mean value when the previous value is constant."""
    train = features.where(training_rows(features, train_end))
    x, y = F.col("prev_value").cast("double"), F.col("value").cast("double")
    got = train.agg(F.avg(x), F.avg(y), F.covar_pop(x, y), F.var_pop(x)).first()
    mx, my, cxy, vx = got
    if my is None:
        return 0.0, 0.0
    if vx is None or vx == 0:
        return float(my), 0.0
    b = cxy / vx
    return float(my - b * mx), float(b)


def baseline_scores(features: DataFrame, train_end: str) -> DataFrame:
    a, b = baseline_line(features, train_end)
    return features.select(
        *POSITION, F.col("value").cast("double").alias("value"),
        (F.lit(a) + F.lit(b) * F.col("prev_value").cast("double")).alias("prediction"),
    )


def score_with(rows: DataFrame, make_predict, features: str = "features", batch_size: int = 4096) -> DataFrame:
    """Score rows with a model from outside Spark.

    ``make_predict`` is called once per Python worker and returns a function
    from a 2-D numpy array of features to a 1-D array of predictions; rows
    reach it in Arrow batches of ``batch_size`` (``predict_batch_udf``)."""
    width = rows.select(F.size(features)).first()
    if width is None:
        return rows.withColumn("prediction", F.lit(None).cast("double"))
    predict = predict_batch_udf(make_predict, return_type=DoubleType(), batch_size=batch_size,
                                input_tensor_shapes=[[int(width[0])]])
    return rows.withColumn("prediction", predict(F.col(features)))
