"""Round trips and stream-against-batch laws on the odd tables."""

import math
import tempfile

from pyspark.sql import functions as F

from sensorlake.functions.payload import encode_reading
from sensorlake.operators import features as fe
from sensorlake.operators import readings as rd
from sensorlake.schemas import ENVELOPE
from sensorlake.sources.log import read_log_stream
from sensorlake.sources.readings_table import distinct_in_ranges
from sensorlake.streaming import scoring as sc


def test_publish_then_decode_gives_the_fields_back(spark, odd_log):
    decoded = rd.decode_readings(odd_log).where(F.col("id").isNotNull())
    published = decoded.select(
        "topic", "log_partition", "log_offset", "id", "name", "sensor_type", F.col("value").alias("orig"),
        encode_reading(F.col("id"), F.col("name"), F.col("value"), F.col("sensor_type")).alias("payload"),
    )
    env = published.select(
        F.col("id").cast("binary").alias("key"), F.col("payload").alias("value"), "topic",
        F.col("log_partition").alias("partition"), F.col("log_offset").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    back = rd.decode_readings(spark.createDataFrame(env.rdd, ENVELOPE))
    joined = published.join(back.select("topic", "log_partition", "log_offset", F.col("id").alias("id2"),
                                        F.col("name").alias("name2"), F.col("sensor_type").alias("type2"),
                                        F.col("value").alias("value2")),
                            on=["topic", "log_partition", "log_offset"])
    bad = 0
    for r in joined.collect():
        if r.orig is not None and not math.isfinite(r.orig):
            continue
        same_value = (r.orig is None and r.value2 is None) or (
            r.orig is not None and r.value2 is not None and math.isclose(r.orig, r.value2, abs_tol=6e-4))
        if not (r.id == r.id2 and r.name == r.name2 and r.sensor_type == r.type2 and same_value):
            bad += 1
    assert bad == 0


def test_streamed_scores_equal_batch_scores(spark, odd_dir, odd_log):
    train_end = "2025-03-24 00:00:00"
    feats = fe.reading_features(rd.decode_readings(odd_log))
    spec = fe.FeatureSpec.fit(feats, train_end)
    table = fe.feature_table(feats, train_end, spec)
    model = fe.LinearModel.fit(table.where(F.col("is_train")))
    batch = {(r.topic, r.log_partition, r.log_offset): r.prediction for r in fe.score(table, model).collect()}
    work = tempfile.mkdtemp(prefix="score-test-")
    sc.score_stream(read_log_stream(spark, odd_dir, file_name="reading_log.parquet"), spec, model,
                    f"{work}/out", f"{work}/ckpt")
    streamed = {(r.topic, r.log_partition, r.log_offset): r.prediction
                for r in sc.read_scores(spark, f"{work}/out").collect()}
    assert set(streamed) == set(batch)
    for k, v in batch.items():
        assert math.isclose(streamed[k], v, rel_tol=1e-9, abs_tol=1e-9)


def test_scores_continue_across_arrivals_and_a_restart(spark, tmp_path):
    # Made-up readings: one busy sensor, more than an Arrow batch at a time.
    n = 25_000
    log = spark.range(2 * n).select(
        F.lit(b"a").alias("key"), F.format_string('{"id":"a","sensor_type":"T","value":%d}', F.pmod(F.col("id") * 37, F.lit(101))).cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(F.col("id") * 5 + 1_741_000_000).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    feats = fe.reading_features(rd.decode_readings(log))
    spec = fe.FeatureSpec(fe.Standardizer(fe.NUMERIC, [50.0, 50.0, 12.0], [29.0, 17.0, 7.0]), fe.OneHot("sensor_type", ["T"]))
    model = fe.LinearModel(1.0, [2.0, 3.0, 5.0, 7.0, 11.0], 1)
    for arrival in range(2):
        log.where(F.floor(F.col("offset") / n) == arrival).write.parquet(f"{tmp_path}/log/arrival={arrival}")
        for _ in range(2):  # the second start finds nothing new
            sc.score_stream(read_log_stream(spark, f"{tmp_path}/log"), spec, model, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    streamed = sc.read_scores(spark, f"{tmp_path}/out").select("log_offset", F.round("prediction", 6))
    batch = fe.score(fe.feature_table(feats, "2025-03-24 00:00:00", spec), model).select("log_offset", F.round("prediction", 6))
    assert streamed.count() == 2 * n - 1
    assert streamed.exceptAll(batch).isEmpty()


def test_rows_to_store_are_made_distinct_and_sorted_in_one_shuffle(spark):
    rows = [("b", 1.0, 1), ("a", None, 2), ("b", 1.0, 1), (None, math.nan, 3), (None, math.nan, 3), ("b", 2.0, 1)]
    got = distinct_in_ranges(spark.createDataFrame(rows, "id string, value float, log_offset long").repartition(3), ["id"])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
    assert sorted(map(str, got.collect())) == sorted({str(r) for r in spark.createDataFrame(rows, got.schema).collect()})
