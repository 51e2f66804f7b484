"""Hand-computed cases that once lost rows or could not finish."""

import datetime as dt

from pyspark.sql import functions as F

from sensorlake.operators.activity import family_sensor_counts
from sensorlake.operators.requests import answer_requests, revised_answers
from sensorlake.operators.readings import decode_readings
from sensorlake.operators.registry import decode_announcements
from sensorlake.schemas import ENVELOPE
from sensorlake.sources.log import write_log
from sensorlake.sources.readings_table import append_new, read_readings, replace_dates

READINGS = "id string, sensor_type string, timestamp timestamp, value float, topic string, log_partition int, log_offset long"


def readings(spark):
    at = lambda hour: dt.datetime(2025, 3, 10, hour)
    return spark.createDataFrame([("a", "Light", at(1), 1.0, "t", 0, 0), ("a", "Light", at(5), 3.0, "t", 0, 1), ("b", "Light", at(5), 8.0, "t", 0, 2)], READINGS)


def test_a_request_over_all_years_is_answered(spark):
    requests = [(1, "sensor", "a", dt.datetime(1, 1, 2), dt.datetime(9999, 12, 30)), (2, "family", "Light", dt.datetime(2025, 3, 10, 1), dt.datetime(2030, 1, 1)),
                (3, "sensor", "a", dt.datetime(2026, 1, 1), dt.datetime(2027, 1, 1))]
    valid = spark.createDataFrame(requests, "request_id long, scope string, target string, start_ts timestamp, end_ts timestamp")
    found = {r.request_id: (r.n_readings, r.avg_value, r.median_value) for r in answer_requests(valid, readings(spark)).collect()}
    assert found == {1: (2, 2.0, 1.0), 2: (2, 5.5, 3.0)}
    assert answer_requests(valid, readings(spark).limit(0)).collect() == []


def test_repeated_publishing_uses_new_positions(spark, tmp_path):
    records = spark.createDataFrame([(b"k", b"v", "t")] * 4, "key binary, value binary, topic string")
    for _ in range(3):
        write_log(records, f"{tmp_path}/log")
    assert spark.read.parquet(f"{tmp_path}/log").select("topic", "partition", "offset").distinct().count() == 12


def test_a_family_without_ids_is_counted(spark):
    catalog = spark.createDataFrame([("", "Pressure"), (None, "Pressure"), ("a", "Light"), ("a", "Light")], "id string, sensor_type string")
    found = sorted(map(tuple, family_sensor_counts(catalog, readings(spark)).collect()))
    assert found == [("Light", 1, 2, 3), ("Pressure", 0, 0, 0)]


def test_only_whole_json_objects_are_decoded(spark):
    # Deliberately damaged or odd payloads, made up for this test.
    nothing = (None, None, None, None)
    payloads = {
        '{"id":"a","value":1} trailing': nothing, '{"id":"a"}{"id":"b"}': nothing, "{'id':'a'}": nothing, '[{"id":"a"}]': nothing,
        '{"id":5,"name":{"x":1},"value":2}': ("5", '{"x":1}', None, 2.0),
        '{"id":"a","sensor_type":"T","value":"12","extra":NaN}': ("a", None, "T", None),
        '{"id":"a","extra":{"value":"x"},"value":Infinity}': ("a", None, None, float("inf")),
    }
    at = dt.datetime(2025, 3, 10)
    log = spark.createDataFrame([(None, p.encode(), "t", 0, i, at, 0) for i, p in enumerate(payloads)], ENVELOPE)
    decoded = decode_readings(log).orderBy("log_offset").collect()
    assert [(r.id, r.name, r.sensor_type, r.value) for r in decoded] == list(payloads.values())
    announced = decode_announcements(log).orderBy("log_offset").collect()
    assert [(r.id, r.name) for r in announced] == [x[:2] for x in payloads.values()]


def test_rebuilding_a_date_without_records_empties_it(spark, tmp_path):
    payload = b'{"id":"a","sensor_type":"T","value":1}'
    rows = [(None, payload, "t", 0, i, dt.datetime(2025, 3, 10 + i, 12), 0) for i in range(3)]
    stored = decode_readings(spark.createDataFrame(rows, ENVELOPE))
    append_new(stored, f"{tmp_path}/readings")
    replace_dates(stored.where("log_offset = 1"), f"{tmp_path}/readings", [dt.date(2025, 3, 10), dt.date(2025, 3, 11)])
    assert sorted(r.log_offset for r in read_readings(spark, f"{tmp_path}/readings").collect()) == [1, 2]


def test_revised_answers_do_not_pair_requests_with_readings(spark):
    # Reading i is made at second i.  The last one, of second 0, comes after all others.
    n = 8000
    made = F.when(F.col("id") == n, F.lit(0)).otherwise(F.col("id")).cast("timestamp").alias("timestamp")
    rows = spark.range(1, n + 1).select(F.lit("a").alias("id"), F.lit("Light").alias("sensor_type"), made, F.col("id").cast("float").alias("value"),
                                        F.lit("t").alias("topic"), F.lit(0).alias("log_partition"), F.col("id").alias("log_offset"))
    valid = spark.range(1, n - 1).select(F.col("id").alias("request_id"), F.lit("sensor").alias("scope"), F.lit("a").alias("target"),
                                         F.lit(-1).cast("timestamp").alias("start_ts"), F.col("id").cast("timestamp").alias("end_ts"), F.col("id").cast("timestamp").alias("submitted_at"))
    found = revised_answers(valid, rows)
    right = f"n_late = 1 AND n_readings_then = request_id AND n_readings_now = request_id + 1 AND max_value_then = request_id AND max_value_now = {n}"
    assert found.where(right).count() == found.count() == n - 2
