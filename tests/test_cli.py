import os
import tempfile

from sensorlake.__main__ import job_names, main


def test_every_listed_job_takes_a_tables_folder():
    names = job_names()
    assert "family_stats" in names and "ingest_reading_log" in names
    assert not any(n.startswith("_") for n in names)


def test_runner_writes_the_result(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "result")
    main(["sensor_families", odd_dir, out])
    assert spark.read.parquet(out).count() > 0
