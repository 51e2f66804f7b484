from sensorlake.operators.readings import classify_readings, decode_readings
from sensorlake.operators.registry import decode_announcements
from sensorlake.schemas import ENVELOPE
from sensorlake.sources.tables import read_envelopes
from tests.plain_python import decode_payload, reason, same


def test_decode_matches_plain_python_on_odd_log(spark, odd_dir):
    log = read_envelopes(spark, odd_dir, "reading_log")
    got = {(r.topic, r.log_partition, r.log_offset): r for r in classify_readings(log).collect()}
    want = {}
    for r in log.collect():
        dec = decode_payload(r.value)
        want[(r.topic, r.partition, r.offset)] = (dec, reason(r.value, dec))
    assert set(got) == set(want)
    bad = []
    for pos, (dec, why) in want.items():
        g = got[pos]
        for col in ("id", "name", "sensor_type", "value"):
            if not same(dec[col], g[col]):
                bad.append((pos, col, dec[col], g[col]))
        if why != g.reason:
            bad.append((pos, "reason", why, g.reason))
    assert not bad, bad[:20]


def test_decode_keeps_copies(spark, odd_dir):
    log = read_envelopes(spark, odd_dir, "reading_log")
    assert decode_readings(log).count() == log.count()


# payloads made up for the test
ODD_PAYLOADS = {
    '{"id":"a","sensor_type":"T","value":1}] x': None,
    '{"id":"a"}]': None,
    '{"id":"a"}],[{"id":"b"}': None,
    '{"id":"a"},{"id":"b"}': None,
    '{"id":"a"} {"id":"b"}': None,
    "null": None,
    '[{"id":"a"}]': None,
    '{"id":5,"name":{"x":[1,true]},"sensor_type":false,"value":"12.5"}': ("5", '{"x":[1,true]}', "false", None),
    '{"id":"a","value":"NaN"}': ("a", None, None, None),
    '{"id":"a","name":"\\"value\\": \\"NaN\\"","value":-Infinity}': ("a", '"value": "NaN"', None, float("-inf")),
    '{"id":"a","value":7} ': ("a", None, None, 7.0),
}


def test_only_whole_objects_are_payloads(spark):
    rows = [(None, p.encode(), "t", 0, i, None, 0) for i, p in enumerate(ODD_PAYLOADS)]
    log = spark.createDataFrame(rows, ENVELOPE)
    readings = {r.log_offset: r for r in classify_readings(log).collect()}
    announcements = {r.log_offset: r for r in decode_announcements(log).collect()}
    for i, want in enumerate(ODD_PAYLOADS.values()):
        assert (readings[i].id, readings[i].name, readings[i].sensor_type, readings[i].value) == (want or (None,) * 4)
        assert (readings[i].reason == "unparsable") == (want is None)
        assert (announcements[i].id, announcements[i].name) == (want or (None, None))[:2]


def test_copies_are_dropped_before_payloads_are_read(odd_log):
    plan = classify_readings(odd_log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")  # the plan's last step comes first
