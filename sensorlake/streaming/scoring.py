"""Scoring readings as they arrive.

History features need the previous readings of the same sensor.  Each
micro-batch is joined to a small table with the last three readings of every
sensor so far and goes through the same feature and model code as a stored
table, so a busy sensor is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.payload import non_finite
from sensorlake.operators.features import ORDER, FeatureSpec, LinearModel, reading_features, score
from sensorlake.operators.readings import decode_readings
from sensorlake.schemas import POSITION
from sensorlake.session import materialize
from sensorlake.streaming.ingest import run
from sensorlake.streaming.stateful import use_disk_state

HISTORY = 3


def score_stream(log_stream: DataFrame, spec: FeatureSpec, model: LinearModel, sink: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Score each usable reading (id, family and finite value) once it has a
    previous reading of its sensor.

    Within a micro-batch readings follow one another by record time; all of
    them follow those of earlier micro-batches.  Scores go to
    ``{sink}/scores/epoch=N`` and the sensors' last readings to
    ``{sink}/history/epoch=N``.  A repeated micro-batch overwrites its own
    folders, so a restart scores nothing twice.
    """
    use_disk_state(log_stream.sparkSession)
    usable = decode_readings(log_stream).where(
        F.col("id").isNotNull() & F.col("sensor_type").isNotNull() & F.col("value").isNotNull()
        & ~non_finite(F.col("value"))
    ).dropDuplicates(POSITION).select(*POSITION, "id", "sensor_type", "timestamp", "value")

    def write(batch: DataFrame, epoch: int) -> None:
        rows = materialize(batch, "arrived").withColumn("arrived", F.lit(True))
        if epoch > 0:
            rows = rows.unionByName(batch.sparkSession.read.schema(rows.schema).parquet(f"{sink}/history/epoch={epoch - 1}"))
        features = reading_features(rows.drop("arrived"), unique=True).where(F.col("timestamp") >= F.timestamp_micros(F.lit(0)))
        scored = score(features.withColumn("label", F.col("value").cast("double")).withColumn("features", spec.vector()), model)
        scored.write.mode("overwrite").parquet(f"{sink}/scores/epoch={epoch}")
        age = F.row_number().over(Window.partitionBy("id").orderBy(*[F.desc(c) for c in ORDER]))
        # Times just before 1970 put the history ahead of every later reading.
        last = rows.withColumn("age", age).where(F.col("age") <= HISTORY).withColumn("timestamp", F.timestamp_micros(-F.col("age")))
        last.drop("age").write.mode("overwrite").parquet(f"{sink}/history/epoch={epoch}")

    return run(usable.writeStream.foreachBatch(write), checkpoint, trigger)


def read_scores(spark, sink: str) -> DataFrame:
    """All scores written so far."""
    return spark.read.parquet(f"{sink}/scores").drop("epoch")
