"""Statistics of many ranges against a plain search through all readings."""

import math
import random

import pytest

from sensorlake.operators import ranges

READING = "key long, time long, arrived long, value float"
QUERY = "query long, key long, begin long, end long, known long"


def expected(queries, readings):
    out = {}
    for query, key, begin, end, known in queries:
        found = [v for k, t, arrived, v in readings if k == key and begin < t <= end and arrived <= known]
        values = sorted((v for v in found if v is not None), key=lambda v: (math.isnan(v), v))
        n = len(values)
        if found:
            out[query] = (len(found), n, math.fsum(values) / n if n else None, *((values[(n - 1) // 2], values[0], values[-1]) if n else (None,) * 3))
    return out


@pytest.mark.parametrize("open_pairs", [ranges.OPEN_PAIRS, 1])
def test_range_statistics_equal_a_plain_search(spark, monkeypatch, open_pairs):
    monkeypatch.setattr(ranges, "OPEN_PAIRS", open_pairs)
    rng = random.Random(5)
    values = [None, 0.0, 0.5, -3.25, 7.0, 7.0, 1024.5, 2.0**-20, math.nan]
    readings = [(rng.choice([1, 1, 1, 2]), t := rng.randrange(100), t + rng.choice([0, 0, 0, 5, 60]), rng.choice(values)) for _ in range(600)]
    readings += [(3, 1, 1, 2.0**100), (3, 2, 2, 0.25), (3, 3, 3, 0.5), (4, 1, 1, None)]
    queries = [(i, rng.choice([1, 2]), b := rng.randrange(-5, 100), b + rng.randrange(1, 60), rng.choice([2**63 - 1, rng.randrange(110)])) for i in range(150)]
    queries += [(200, 3, 1, 9, 2**63 - 1), (201, 4, 0, 9, 2**63 - 1), (202, 5, 0, 9, 2**63 - 1)]
    stats = ranges.range_stats(spark.createDataFrame(queries, QUERY), spark.createDataFrame(readings, READING).repartition(5))
    found = {r[0]: tuple(r)[1:] for r in stats.collect()}
    assert repr(sorted(found.items())) == repr(sorted(expected(queries, readings).items()))
    assert found[200][2] == 0.375


def test_no_task_joins_a_range_with_its_readings(spark):
    readings = spark.range(20_000).selectExpr("1L AS key", "id AS time", "id AS arrived", "CAST(id AS float) AS value")
    queries = spark.range(20_000).selectExpr("id AS query", "1L AS key", "-1L AS begin", "id AS end", f"{2**63 - 1}L AS known")
    stats = ranges.range_stats(queries, readings)  # 200 million pairs, if they were joined
    assert stats.where("matched = query + 1 AND max_value = query AND median_value = query div 2 AND min_value = 0").count() == 20_000
