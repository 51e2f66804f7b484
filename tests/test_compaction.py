"""Compaction keeps every row readable, whatever it is broken off by."""

import datetime as dt

import pytest

from sensorlake.schemas import READING_COLUMNS
from sensorlake.sources import compaction, readings_table

SCHEMA = ("key string, timestamp timestamp, id string, name string, sensor_type string, value float, "
          "topic string, log_partition int, log_offset long, reading_date date")


def readings(spark, offsets, day=1):
    """Made-up readings of one day."""
    time = dt.datetime(2025, 3, day, 12, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(None, time + dt.timedelta(seconds=o), f"s{o % 5}", None, "T", float(o), "r", 0, o, time.date()) for o in offsets],
                                 SCHEMA).coalesce(1)


def files(path, day):
    return readings_table.partition_files(path, f"2025-03-{day:02d}")


def contents(spark, path):
    return sorted(r.log_offset for r in readings_table.read_readings(spark, path).select(*READING_COLUMNS).collect())


@pytest.fixture
def table(spark, tmp_path):
    path = f"{tmp_path}/readings"
    for start in range(0, 40, 10):
        readings_table.append_new(readings(spark, range(start, start + 10)), path)
    readings_table.append_new(readings(spark, range(40, 50), day=2), path)
    return path


def test_only_crowded_dates_are_merged(spark, table):
    compaction._replace(compaction.stored_rows(spark, table).where("log_offset >= 40").coalesce(1), table)
    whole = files(table, 2)
    assert len(files(table, 1)) >= 4 and len(whole) == 1
    assert compaction.compact(spark, table) == [dt.date(2025, 3, 1)]
    merged = files(table, 1)
    assert len(merged) == 1 and files(table, 2) == whole
    assert compaction.compact(spark, table) == [] and files(table, 1) == merged
    assert contents(spark, table) == list(range(50))


def test_large_dates_get_several_files(spark, table):
    compaction._replace(compaction.stored_rows(spark, table).where("log_offset < 40").repartition(40), table)
    crowded = len(files(table, 1))
    compaction.compact(spark, table, target_bytes=20_000)  # a file of one row has about 2,500 bytes
    assert 1 < len(files(table, 1)) < crowded
    assert contents(spark, table) == list(range(50))


@pytest.mark.parametrize("broken_at", ["copied", "recorded"])
def test_broken_off_compaction(spark, table, broken_at):
    def break_off(step):
        if step == broken_at:
            raise RuntimeError("broken off")

    with pytest.raises(RuntimeError, match="broken off"):
        compaction.compact(spark, table, on_step=break_off)
    assert contents(spark, table) == list(range(50))
    readings_table.append_new(readings(spark, [*range(30, 40), *range(50, 60)]), table)  # 30 to 39 are replayed
    assert contents(spark, table) == list(range(60))
    compaction.compact(spark, table)
    assert len(files(table, 1)) == 1


def test_readers_take_dates_without_files_from_the_copy(spark, table, monkeypatch):
    """The exchange breaks off after the old files have gone."""
    replace = compaction._replace

    def lose(rows, path):
        replace(rows.limit(1), path)
        raise RuntimeError("broken off")

    monkeypatch.setattr(compaction, "_replace", lose)
    with pytest.raises(RuntimeError, match="broken off"):
        compaction.compact(spark, table)
    assert contents(spark, table) == list(range(50))
    monkeypatch.setattr(compaction, "_replace", replace)
    compaction.finish_exchange(spark, table)
    assert contents(spark, table) == list(range(50)) and len(files(table, 1)) == 1
