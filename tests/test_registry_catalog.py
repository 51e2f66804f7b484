import datetime as dt

from sensorlake.operators import catalog as cat
from sensorlake.operators import registry as reg
from sensorlake.operators import requests as rq
from sensorlake.schemas import ENVELOPE

UTC = dt.timezone.utc


def _announcements(spark):
    """The hand-written announcements log (made up for the test)."""
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    payloads = ['{"id":"t1","name":"attic"}', '{"id":"d1","name":"garage"}', '{"id":"t1","name":"loft"}',
                '{"id":"e1","name":""}', "not json", '{"id":"t1","name":"loft"}']
    offsets = [0, 1, 2, 3, 4, 2]
    rows = [(b"k", p.encode(), "ann", 0, o, t + dt.timedelta(minutes=10 - o), 0) for p, o in zip(payloads, offsets)]
    return reg.decode_announcements(spark.createDataFrame(rows, ENVELOPE))


def test_registry_last_announcement_wins(spark):
    ann = _announcements(spark)
    assert ann.count() == 5
    got = {r.id: r.name for r in reg.latest_registry(ann).collect()}
    assert got == {"t1": "loft", "d1": "garage", "e1": ""}


def test_labels(spark):
    registry = reg.latest_registry(_announcements(spark))
    rows = spark.createDataFrame([("h1",), ("e1",), ("t1",)], "id string")
    got = {r.id: r.label for r in reg.with_labels(rows, registry).collect()}
    assert got == {"h1": "h1", "e1": "", "t1": "loft"}


def test_history_marks_the_current_name(spark):
    hist = {(r.log_offset): r for r in reg.registry_history(_announcements(spark)).collect()}
    assert hist[2].is_current and not hist[0].is_current
    assert hist[0].replaced_at == hist[2].announced_at


def test_merge_keeps_the_later_announcement(spark):
    ann = _announcements(spark)
    first = reg.latest_registry(ann.where("log_offset <= 1"))
    merged = {r.id: (r.name, r.last_offset) for r in reg.merge_registry(first, ann.where("log_offset > 1")).collect()}
    assert merged == {"t1": ("loft", 2), "d1": ("garage", 1), "e1": ("", 3)}


def _configs(spark):
    rows = [
        ("a.toml", "s1", "n1", "ann", "data", "2", "Temperature"),
        ("b.toml", "s2", None, "ann", None, None, "Distance"),
        ("c.toml", "s3", "n3", None, "data", "fast", "temperature"),
        ("d.toml", None, "n4", "ann", "data", "0", None),
        ("e.toml", "s1", "n5", "ann", "data", "-1", "Pressure"),
        ("f.toml", "s6", "n6", "ann", "data", " 1e1 ", " Distance"),
        ("g.toml", "s7", "n7", "ann", "data", "", "Distance"),
    ]
    configs = spark.createDataFrame(rows, "config_path string, id string, name string, topic string, "
                                          "data_topic string, frequency string, type string")
    families = spark.createDataFrame([("Temperature", "degC"), ("Distance", "cm")], "family string, unit string")
    return configs, families


def test_clean_catalog(spark):
    configs, families = _configs(spark)
    got = {r.config_path: r for r in cat.clean_catalog(configs, families).collect()}
    assert (got["a.toml"].sensor_type, got["a.toml"].frequency, got["a.toml"].period_s) == ("Temperature", 2.0, 0.5)
    assert (got["b.toml"].name, got["b.toml"].data_topic, got["b.toml"].frequency) == ("", "", 1.0)
    assert (got["c.toml"].sensor_type, got["c.toml"].frequency, got["c.toml"].period_s) == ("unclassified", 1.0, 1.0)
    assert (got["d.toml"].id, got["d.toml"].frequency, got["d.toml"].period_s) == ("", 0.0, None)
    assert (got["e.toml"].sensor_type, got["e.toml"].frequency, got["e.toml"].period_s) == ("unclassified", -1.0, None)
    assert (got["f.toml"].sensor_type, got["f.toml"].frequency) == ("unclassified", 10.0)
    assert got["g.toml"].frequency == 1.0
    assert {r.sensor_type for r in cat.catalog_families(cat.clean_catalog(configs, families)).collect()} == {
        "Temperature", "Distance", "unclassified"}


def test_catalog_issues(spark):
    configs, families = _configs(spark)
    got = {r.config_path: r.issues for r in cat.catalog_issues(configs, families).collect()}
    assert got["a.toml"] == ["duplicate_id"]
    assert got["b.toml"] == ["bad_frequency", "missing_data_topic", "missing_name"]
    assert got["c.toml"] == ["bad_frequency", "missing_topic", "unlisted_family"]
    assert got["d.toml"] == ["missing_id", "nonpositive_frequency", "unlisted_family"]
    assert got["e.toml"] == ["duplicate_id", "nonpositive_frequency", "unlisted_family"]
    assert got["f.toml"] == ["unlisted_family"]
    assert got["g.toml"] == ["bad_frequency"]


def test_request_validation(spark):
    rows = [
        (1, "t1", "sensor", "2025-03-10 00:00:00", "2025-03-10 01:00:00"),
        (2, "t1", "fleet", "2025-03-10 00:00:00", "2025-03-10 01:00:00"),
        (3, None, "sensor", "2025-03-10", "2025-03-11"),
        (4, "Temperature", "family", " 2025-03-10T01:00:00.250+01:00 ", "2025-03-10 01:00Z"),
        (5, "Temperature", "family ", "2025-03-10", "soon"),
        (6, "Temperature", "family", "04/03/25 - 10:15", "2025-03-10"),
        (7, "Temperature", "family", "2025-03-10", "2025-02-30"),
        (8, "Temperature", "family", "2025-03-10 02:00:00", "2025-03-10 01:00:00"),
    ]
    req = spark.createDataFrame(rows, "request_id long, sensor_name string, sensor_type string, "
                                      "start_datetime string, end_datetime string")
    got = {r.request_id: r for r in rq.validate_requests(req).collect()}
    assert got[1].valid and got[1].reason is None
    assert got[2].reason == "bad_scope"
    assert got[3].reason == "missing_target"
    assert got[4].valid
    assert got[5].reason == "bad_scope"
    assert got[6].reason == "bad_start"
    assert got[7].reason == "bad_end" and got[7].start_ts is not None and got[7].end_ts is None
    assert got[8].valid


def test_request_bounds_are_utc(spark):
    req = spark.createDataFrame([(1, "x", "sensor", "2025-03-10T01:00:00.250+01:00", "2025-03-10")],
                                "request_id long, sensor_name string, sensor_type string, "
                                "start_datetime string, end_datetime string")
    row = rq.validate_requests(req).selectExpr("unix_micros(start_ts) s", "unix_micros(end_ts) e").first()
    midnight = int(dt.datetime(2025, 3, 10, tzinfo=UTC).timestamp()) * 1_000_000
    assert row.e == midnight
    assert row.s == midnight + 250_000
