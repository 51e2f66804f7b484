"""Streaming jobs: restarts add nothing twice, late files arrive, and the
streamed results equal the batch ones."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import readings as rd
from sensorlake.operators import stats as st
from sensorlake.plans import jobs
from sensorlake.schemas import ENVELOPE
from sensorlake.sources import readings_table as rt
from sensorlake.sources import snapshots
from sensorlake.sources.log import read_log_stream
from sensorlake.streaming import ingest as ing
from sensorlake.streaming import stateful as sf

UTC = dt.timezone.utc


def _records(spark, offsets):
    """Made-up readings log records at the given offsets of partition 0."""
    base = dt.datetime(2024, 1, 1, 10, tzinfo=UTC)
    rows = []
    for o in offsets:
        payload = f'{{"id":"s{o % 3}","sensor_type":"T","value":{o}.5}}'.encode()
        rows.append((b"k", payload, "readings", 0, o, base + dt.timedelta(minutes=o * 7), 0))
    return spark.createDataFrame(rows, ENVELOPE)


def test_ingest_survives_restarts_and_copies(spark):
    work = tempfile.mkdtemp(prefix="ingest-test-")
    src, table, ckpt = f"{work}/src", f"{work}/readings", f"{work}/ckpt"
    first = _records(spark, range(8))
    first.unionByName(first.where("offset < 3")).write.parquet(f"{src}/arrival=1")
    ing.ingest_readings(read_log_stream(spark, src), table, ckpt)
    assert rt.read_readings(spark, table).count() == 8
    ing.ingest_readings(read_log_stream(spark, src), table, ckpt)
    assert rt.read_readings(spark, table).count() == 8
    _records(spark, range(5, 17)).write.parquet(f"{src}/arrival=2")
    ing.ingest_readings(read_log_stream(spark, src), table, ckpt)
    stored = rt.read_readings(spark, table)
    assert stored.count() == 17
    assert stored.select("topic", "log_partition", "log_offset").distinct().count() == 17


def test_replayed_batch_writes_nothing_twice(spark):
    work = tempfile.mkdtemp(prefix="replay-test-")
    batch = rd.decode_readings(_records(spark, range(6)))
    rt.append_new(batch, f"{work}/readings")
    again = rt.append_new(batch, f"{work}/readings", return_rows=True)
    assert again.count() == 0
    assert rt.read_readings(spark, f"{work}/readings").count() == 6


def test_streamed_statistics_equal_batch(spark, odd_dir, odd_log):
    work = tempfile.mkdtemp(prefix="live-test-")
    sf.live_family_stats(read_log_stream(spark, odd_dir, file_name="reading_log.parquet"), f"{work}/out",
                         f"{work}/ckpt")
    live = {r.sensor_type: r for r in snapshots.read_latest(spark, f"{work}/out").collect()}
    batch = {r.sensor_type: r for r in
             st.reading_stats(rd.decode_readings(odd_log), "family", None, "2000-01-01", "2100-01-01").collect()}
    assert set(live) == set(batch)
    for k in batch:
        assert live[k].n_readings == batch[k].n_readings
        assert live[k].min_value == batch[k].min_value


def test_stream_dedupe_equals_batch_dedupe(spark, odd_dir, odd_log):
    work = tempfile.mkdtemp(prefix="dedupe-test-")
    sf.dedupe_stream(read_log_stream(spark, odd_dir, file_name="reading_log.parquet"), f"{work}/out", f"{work}/ckpt")
    got = spark.read.schema(ENVELOPE).parquet(f"{work}/out")
    assert got.count() == rd.dedupe_log(odd_log).count()
    assert got.exceptAll(rd.dedupe_log(odd_log)).count() == 0


def test_quarantine_and_readings_partition_the_positions(spark, odd_dir, odd_log):
    work = tempfile.mkdtemp(prefix="quarantine-test-")
    ing.ingest_with_quarantine(read_log_stream(spark, odd_dir, file_name="reading_log.parquet"), f"{work}/r",
                               f"{work}/q", f"{work}/ckpt")
    good = rt.read_readings(spark, f"{work}/r").count()
    bad = ing.read_quarantine(spark, f"{work}/q").count()
    assert good + bad == rd.dedupe_log(odd_log).count()


def _timed_records(spark, minutes):
    """Made-up records of one sensor at the given minutes after 10:00."""
    base = dt.datetime(2024, 1, 1, 10, tzinfo=UTC)
    rows = [(b"k", f'{{"id":"s","sensor_type":"T","value":{i}.0}}'.encode(), "readings", 0, i,
             base + dt.timedelta(minutes=m), 0) for i, m in enumerate(minutes)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_windowed_stream_closes_windows_behind_the_watermark(spark):
    work = tempfile.mkdtemp(prefix="window-test-")
    _timed_records(spark, [1, 5, 10, 11, 40]).write.parquet(f"{work}/src/arrival=1")
    sf.windowed_sensor_stats(read_log_stream(spark, f"{work}/src"), f"{work}/out", f"{work}/ckpt")
    got = {(r.window_end.hour, r.window_end.minute): r.n_readings for r in spark.read.parquet(f"{work}/out").collect()}
    assert got[(10, 10)] == 3
    assert got[(10, 20)] == 1
    assert (10, 40) not in got


def test_registry_stream_equals_batch_registry(spark, odd_dir):
    from sensorlake.operators import registry as reg
    from sensorlake.sources.tables import read_envelopes

    work = tempfile.mkdtemp(prefix="registry-test-")
    stream = read_log_stream(spark, odd_dir, file_name="announcement_log.parquet")
    sf.registry_stream(stream, f"{work}/out", f"{work}/ckpt")
    sf.registry_stream(read_log_stream(spark, odd_dir, file_name="announcement_log.parquet"), f"{work}/out",
                       f"{work}/ckpt")
    got = {r.id: r.name for r in snapshots.read_latest(spark, f"{work}/out").collect()}
    want = {r.id: r.name for r in
            reg.latest_registry(reg.decode_announcements(read_envelopes(spark, odd_dir, "announcement_log"))).collect()}
    assert got == want


def test_rebuilding_days_leaves_other_partitions_untouched(spark):
    work = tempfile.mkdtemp(prefix="rebuild-test-")
    table = f"{work}/readings"
    decoded = rd.decode_readings(_records(spark, range(0, 600, 20)))
    rt.append_new(decoded, table)
    days = sorted({r.reading_date for r in rt.read_readings(spark, table).select("reading_date").collect()})
    assert len(days) >= 3
    before = {d: rt.partition_files(table, d) for d in days}
    target = days[1]
    rt.replace_dates(decoded, table, [target])
    after = {d: rt.partition_files(table, d) for d in days}
    for d in days:
        if d != target:
            assert after[d] == before[d]
    assert after[target] != before[target]
    assert rt.read_readings(spark, table).count() == decoded.count()


def test_unannounced_readings_wait_for_late_announcements(spark):
    """Made-up sensors: "early" announced before its reading, "soon" an hour after
    it, "late" a second later than that, "never" not at all."""
    work = tempfile.mkdtemp(prefix="unannounced-test-")
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)

    def arrive(number, readings, announcements):
        for log, rows in (("r", readings), ("a", announcements)):
            records = [(None, f'{{"id":"{sensor}"}}'.encode(), log, 0, offset, start + dt.timedelta(seconds=seconds), 0) for offset, sensor, seconds in rows]
            spark.createDataFrame(records, ENVELOPE).coalesce(1).write.parquet(f"{work}/{log}/part={number}")
        sf.unannounced_stream(read_log_stream(spark, f"{work}/r"), read_log_stream(spark, f"{work}/a"), f"{work}/out", f"{work}/checkpoint")
        return sorted((r.log_offset, r.id) for r in spark.read.schema("log_offset long, id string").parquet(f"{work}/out").collect())

    hour, week = 3600, 7 * 24 * 3600
    readings = [(0, "early", 100), (1, "soon", 100), (2, "late", 100), (3, "never", 100), (3, "never", 100), (4, "never", 2 * hour)]
    assert arrive(1, readings, [(0, "early", 0)]) == []
    assert arrive(2, [(5, "early", week)], [(1, "soon", 100 + hour), (2, "late", 101 + hour)]) == []
    assert arrive(3, [(6, "early", week + 101)], [(3, "early", week + 100)]) == []  # exactly seven days: still waiting
    assert arrive(4, [(7, "early", week + 102)], [(4, "early", week + 101)]) == [(2, "late"), (3, "never")]
    assert arrive(5, [(3, "never", 100)], [(5, "early", 3 * week)]) == [(2, "late"), (3, "never")]  # a replayed copy


@pytest.fixture(scope="module")
def folder_tables(spark):
    """Made-up logs, each stored as a folder of several files: twelve readings of three
    sensors, a later one without a value and one that moves the clock on; only "s0"
    announced itself in time."""
    root = tempfile.mkdtemp(prefix="folder-test-")
    moved = F.expr("timestamp + INTERVAL '441 03' DAY TO HOUR")  # into the weeks that reports cover
    readings = _records(spark, range(12)).withColumn("timestamp", moved)
    end = dt.datetime(2025, 3, 30, tzinfo=UTC)
    last = [(b"k", b'{"id":"s1","sensor_type":"T"}', "readings", 0, 12, end, 0), (b"k", b'{"id":"s1","sensor_type":"T","value":1}', "readings", 0, 13, end, 0)]
    readings.unionByName(spark.createDataFrame(last, ENVELOPE)).repartition(3).write.parquet(f"{root}/reading_log.parquet")
    announced = [(None, b'{"id":"s0","name":"n"}', "a", 0, 0, dt.datetime(2025, 3, 1, tzinfo=UTC), 0), (None, b'{"id":"s1","name":"n"}', "a", 0, 1, end, 0)]
    spark.createDataFrame(announced, ENVELOPE).repartition(2).write.parquet(f"{root}/announcement_log.parquet")
    return root


STREAMED_ROWS = {
    "ingest_reading_log": 14,
    "family_drilldown": 4,
    "live_family_stats": 1,
    "stream_daily_rollup": 4,
    "stream_ingest_stats": 1,
    "stream_labelled_readings": 14,
    "stream_quarantine_readings": 1,
    "stream_score_readings": 10,
    "stream_sensor_registry": 2,
    "stream_unannounced_readings": 8,
    "windowed_sensor_stats_stream": 12,
    "stream_dedupe_readings": 14,
}


@pytest.mark.parametrize("name", STREAMED_ROWS)
def test_streams_read_logs_stored_as_folders(spark, folder_tables, name):
    assert getattr(jobs, name)(spark, folder_tables).count() == STREAMED_ROWS[name]
