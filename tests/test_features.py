import datetime as dt
import json
import math

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.functions.payload import encode_announcement, encode_reading
from sensorlake.operators import features as fe
from sensorlake.operators import readings as rd
from sensorlake.schemas import ENVELOPE

UTC = dt.timezone.utc


def _feature_rows(spark):
    t0 = dt.datetime(2025, 3, 1, tzinfo=UTC)
    rows = [("t", 0, i, "x", cat, t0 + dt.timedelta(days=i), v, v, v, int(v))
            for i, (v, cat) in enumerate([(1.0, "b"), (2.0, "a"), (3.0, "b"), (5.0, "q")])]
    return spark.createDataFrame(rows, "topic string, log_partition int, log_offset long, id string, "
                                       "sensor_type string, timestamp timestamp, value float, prev_value float, "
                                       "prev3_mean double, hour_of_day int")


TRAIN_END = "2025-03-03 00:00:00"


def test_standardize_normalize_and_one_hot_fit_on_training_rows(spark):
    f = _feature_rows(spark)
    z = [r.prev_value_z for r in fe.standardize(f, TRAIN_END).orderBy("log_offset").collect()]
    n = [r.prev_value_n for r in fe.normalize(f, TRAIN_END).orderBy("log_offset").collect()]
    oh = [r.family_vector for r in fe.one_hot_family(f, TRAIN_END).orderBy("log_offset").collect()]
    assert z == pytest.approx([-1.0, 0.0, 1.0, 3.0])
    assert n == pytest.approx([0.0, 0.5, 1.0, 2.0])
    assert oh == [[0.0, 1.0, 0.0], [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]


def test_constant_columns_scale_to_zero_and_half(spark):
    f = _feature_rows(spark).withColumn("hour_of_day", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(7))
    assert {r.hour_z for r in fe.standardize(f, TRAIN_END).collect()} == {0.0}
    assert {r.hour_n for r in fe.normalize(f, TRAIN_END).collect()} == {0.5}


def test_linear_model_is_least_squares_and_minimum_norm(spark):
    rng = np.random.default_rng(7)
    n = 400
    x1 = rng.normal(size=n)
    fam = rng.integers(0, 3, size=n)
    onehot = np.eye(4)[fam]  # last slot never used in training
    y = 2.0 + 3.0 * x1 + np.array([0.5, -1.0, 2.0])[fam] + rng.normal(scale=0.1, size=n)
    feats = np.column_stack([x1, onehot])
    rows = [(float(y[i]), [float(v) for v in feats[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    model = fe.LinearModel.fit(df)
    fitted = model.intercept + feats @ np.array(model.coefficients)
    design = np.column_stack([np.ones(n), feats])
    best, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.mean((y - fitted) ** 2) == pytest.approx(np.mean((y - design @ best) ** 2), rel=1e-9)
    assert model.coefficients[-1] == pytest.approx(0.0, abs=1e-9)
    assert abs(sum(model.coefficients[1:4])) < 1e-6


def test_baseline_line_with_constant_previous_value(spark):
    f = _feature_rows(spark).withColumn("prev_value", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(1.0))
    a, b = fe.baseline_line(f, TRAIN_END)
    assert b == 0.0 and a == pytest.approx(2.0)


def test_publish_round_trip(spark):
    rows = [("s1", 'lab "A" ü', 21.1234, "Temperature"), ("s2", None, 2.675, "Distance"), ("s3", "n", None, None)]
    df = spark.createDataFrame(rows, "id string, name string, value float, sensor_type string")
    enc = df.select(encode_reading(df.id, df.name, df.value, df.sensor_type).alias("enc"),
                    "id", "name", "value", "sensor_type")
    for r in enc.collect():
        obj = json.loads(bytes(r.enc).decode("utf-8"))
        assert set(obj) == {"id", "name", "value", "sensor_type"}
        assert obj["id"] == r.id and obj["name"] == r.name and obj["sensor_type"] == r.sensor_type
        if r.value is not None:
            assert math.isclose(obj["value"], round(r.value, 3), abs_tol=1e-3)
    # Decoding the encoded records gives the fields back.
    log = spark.createDataFrame(
        [(b"k", bytes(r.enc), "t", 0, i, dt.datetime(2025, 3, 3, tzinfo=UTC), 0) for i, r in enumerate(enc.collect())],
        ENVELOPE)
    back = {r.id: r for r in rd.decode_readings(log).collect()}
    assert back["s1"].name == 'lab "A" ü' and back["s2"].name is None and back["s3"].value is None


def test_announcement_encoding(spark):
    df = spark.createDataFrame([("x", "O'Neill Łódź"), ("", "")], "id string, name string")
    for r in df.select(encode_announcement(df.id, df.name).alias("v"), "id", "name").collect():
        assert json.loads(bytes(r.v).decode()) == {"id": r.id, "name": r.name}


def test_outside_model_scores_in_batches(spark):
    rows = spark.createDataFrame([([1.0, 2.0],), ([3.0, -1.0],), ([0.0, 0.0],)], "features array<double>")

    def make_predict():
        weights = np.array([2.0, 1.0])

        def predict(x):
            return x @ weights + 0.5

        return predict

    got = sorted(r.prediction for r in fe.score_with(rows, make_predict).collect())
    assert got == pytest.approx([0.5, 4.5, 5.5])


def test_fitting_sends_one_row_per_sum_however_many_rows_there_are():
    rng = np.random.default_rng(1)
    rows = [rng.normal(size=(n, 3)) for n in (4, 0, 5)]
    batches = [pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64()))], names=["z"]) for x in rows]
    (sums,) = fe._outer_sums(3)(iter(batches))
    every = np.concatenate(rows)
    assert sums["place"].to_pylist() == list(range(9))
    assert sums["total"].to_pylist() == pytest.approx(list((every.T @ every).ravel()))
