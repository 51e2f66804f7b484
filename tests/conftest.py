import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from sensorlake.session import local_session

    session = local_session(cores="4", shuffle_partitions=8, app="sensorlake-tests")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_log(spark, odd_dir):
    from sensorlake.sources.tables import read_envelopes

    return read_envelopes(spark, odd_dir, "reading_log")


@pytest.fixture(scope="session")
def odd_readings_py(odd_log):
    """Distinct positions of the odd log decoded in plain Python."""
    from tests.plain_python import decode_payload, reason

    seen = {}
    for r in odd_log.collect():
        pos = (r.topic, r.partition, r.offset)
        if pos in seen:
            continue
        dec = decode_payload(r.value)
        seen[pos] = {
            "topic": r.topic, "log_partition": r.partition, "log_offset": r.offset,
            "timestamp": r.timestamp, "key": None if r.key is None else bytes(r.key).decode("utf-8", "replace"),
            "raw": r.value, "id": dec["id"], "name": dec["name"], "sensor_type": dec["sensor_type"],
            "value": dec["value"], "reason": reason(r.value, dec),
        }
    return list(seen.values())
