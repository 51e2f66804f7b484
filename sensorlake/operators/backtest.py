"""Day-by-day test of a least-squares value model, from daily sums alone.

What a fit needs of a day's readings are their number, sums and sums of products per
family.  They are added up over the days, so no day is read twice, and even the
model's error on a day follows from that day's sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import MICROS_PER_DAY, ceil_bucket, ts_literal

INPUTS = ("prev_value", "prev3_mean", "hour_of_day")
COLUMNS = ("value", *INPUTS)
PAIRS = list(combinations_with_replacement(range(len(COLUMNS)), 2))


def daily_moments(features: DataFrame) -> DataFrame:
    """``(sensor_type, bucket_end, n, s0.., p0.., squares)``: sums and sums of products of
    the value and the inputs, and the squared change since the previous value."""
    columns = [F.col(c).cast("double") for c in COLUMNS]
    return features.groupBy("sensor_type", ceil_bucket(F.col("timestamp"), MICROS_PER_DAY).alias("bucket_end")).agg(
        F.count("*").alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(columns)],
        *[F.sum(columns[a] * columns[b]).alias(f"p{k}") for k, (a, b) in enumerate(PAIRS)],
        F.sum((columns[0] - columns[1]) ** 2).alias("squares"),
    )


def _spread(n, sums, products) -> list:
    """Sums of products around the family's means, which an intercept per family leaves to explain."""
    return [products[k] - sums[a] * sums[b] / n for k, (a, b) in enumerate(PAIRS)]


def backtest(features: DataFrame, first_day) -> DataFrame:
    """``(bucket_end, n_train, n_test, rmse, baseline_rmse)`` for each day from ``first_day``
    on: the error of a model fitted on all earlier days.

    The model predicts the value from ``INPUTS`` with one intercept per family.  Rows
    of families without earlier rows are left out; a day without others has no row.
    The baseline predicts the previous value.  Days exclude their start and include
    their end."""
    sums, products = [f"s{i}" for i in range(len(COLUMNS))], [f"p{k}" for k in range(len(PAIRS))]
    daily = daily_moments(features)
    so_far = Window.partitionBy("sensor_type").orderBy("bucket_end").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select("*", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(f"past_{c}") for c in ("n", *sums, *products)])

    # a family changes the fit only on days with rows, so its changes can be added up by day
    after = _spread(F.col("past_n") + F.col("n"), [F.col(f"past_{c}") + F.col(c) for c in sums], [F.col(f"past_{c}") + F.col(c) for c in products])
    before = _spread(F.col("past_n"), [F.col(f"past_{c}") for c in sums], [F.col(f"past_{c}") for c in products])
    change = [F.sum(x - F.when(F.col("past_n") > 0, y).otherwise(0.0)).alias(f"d{k}") for k, (x, y) in enumerate(zip(after, before))]
    by_day = daily.groupBy("bucket_end").agg(F.sum("n").alias("n"), *change)
    earlier = Window.orderBy("bucket_end").rowsBetween(Window.unboundedPreceding, -1)
    fits = by_day.select("bucket_end", F.sum("n").over(earlier).alias("n_train"), F.array(*[F.sum(f"d{k}").over(earlier) for k in range(len(PAIRS))]).alias("moments"))

    tested = daily.where((F.col("past_n") > 0) & (F.col("bucket_end") >= ts_literal(first_day))).join(fits.where("n_train > 0"), "bucket_end")
    wanted = ["n", "past_n", *sums, *products, *(f"past_{c}" for c in sums)]
    errors = tested.select("bucket_end", "n_train", "n", "squares", "moments", F.array(*[F.col(c).cast("double") for c in wanted]).alias("own"))
    errors = errors.mapInPandas(_squared_errors, "bucket_end timestamp, n_train long, n long, squares double, errors double")
    n = F.sum("n")
    return errors.groupBy("bucket_end", "n_train").agg(n.alias("n_test"), F.sqrt(F.sum("errors") / n).alias("rmse"), F.sqrt(F.sum("squares") / n).alias("baseline_rmse"))


def _symmetric(values: np.ndarray) -> np.ndarray:
    out = np.zeros((len(COLUMNS), len(COLUMNS)))
    for x, (a, b) in zip(values, PAIRS):
        out[a, b] = out[b, a] = x
    return out


def _squared_errors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each family's summed squared error on a day, with the day's fit."""
    size = len(COLUMNS)
    for frame in frames:
        errors = []
        for moments, own in zip(frame["moments"], frame["own"]):
            fit = _symmetric(np.asarray(moments))
            scale = np.sqrt(np.maximum(np.diag(fit)[1:], 1e-300))
            slopes = np.linalg.pinv(fit[1:, 1:] / np.outer(scale, scale), rcond=1e-10, hermitian=True) @ (fit[1:, 0] / scale) / scale
            n, past_n, own = own[0], own[1], np.asarray(own[2:])
            sums, products, past = own[:size], _symmetric(own[size : size + len(PAIRS)]), own[size + len(PAIRS) :]
            # around the family's earlier means the model has no intercept
            mean = past / past_n
            around = products - np.outer(sums, mean) - np.outer(mean, sums) + n * np.outer(mean, mean)
            signs = np.append(1.0, -slopes)
            errors.append(max(signs @ around @ signs, 0.0))
        yield frame[["bucket_end", "n_train", "n", "squares"]].assign(errors=errors)
