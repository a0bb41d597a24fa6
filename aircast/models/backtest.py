"""Walk-forward test of the ridge forecaster: one fit a month on everything known before it.

The train rows of a month are those of the month before plus the rows whose
targets became known in between.  So the cross products of ``[1, X, Y]`` are
summed once by the month in which a row's targets are known; running totals of
these sums give the normal equations of every fold.  A second pass over the rows
adds up the leave-one-out errors of every fold and penalty and the errors on the
fold's own month.  Both passes leave a few hundred numbers a month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast import config
from aircast.session import ensure_package_on_executors

FEATURES, TARGETS = list(config.FEATURE_COLUMNS), list(config.TARGET_COLUMNS)
BASELINE = "aqi_rolling_24"


@dataclass
class Fold:
    """The normal equations of one month's train rows, on scaled inputs, for every penalty."""

    n: float
    mean: np.ndarray
    scale: np.ndarray
    mean_y: np.ndarray
    axes: np.ndarray            # eigenvectors of the scaled, centred cross products
    sides: np.ndarray           # targets' cross products along these axes
    shrink: np.ndarray          # (penalties, axes)

    def rotated(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.axes

    def fitted(self, z: np.ndarray, penalty: int) -> np.ndarray:
        return self.mean_y + z @ (self.sides * self.shrink[penalty][:, None])


def make_fold(cross: np.ndarray, low: np.ndarray, high: np.ndarray, alphas: np.ndarray) -> Fold:
    """A fold from the summed cross products of ``[1, X, Y]`` and the inputs' ranges."""
    p = len(FEATURES)
    n, mean, mean_y = cross[0, 0], cross[0, 1:1 + p] / cross[0, 0], cross[0, 1 + p:] / cross[0, 0]
    gram = cross[1:1 + p, 1:1 + p] - n * np.outer(mean, mean)
    variance = np.diag(gram) / n
    # The range tells a constant input, whose variance is only rounding.
    scale = np.where((low < high) & (variance > 0), np.sqrt(np.maximum(variance, 0.0)), 1.0)
    sizes, axes = np.linalg.eigh(gram / np.outer(scale, scale))
    sides = axes.T @ ((cross[1:1 + p, 1 + p:] - n * np.outer(mean, mean_y)) / scale[:, None])
    return Fold(n, mean, scale, mean_y, axes, sides, 1.0 / (np.clip(sizes, 0.0, None)[None, :] + alphas[:, None]))


def _sums_by_month(rows: DataFrame, summarize: Callable[[pd.DataFrame], Iterator[tuple[dt.date, np.ndarray]]], how: str = "sum") -> dict[dt.date, np.ndarray]:
    """Add up (or take the largest of) arrays that tasks compute for months; executors combine them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[dt.date, np.ndarray] = {}
        for batch in batches:
            for month, values in summarize(batch):
                held[month] = values if month not in held else held[month] + values if how == "sum" else np.maximum(held[month], values)
        if held:
            yield pd.DataFrame({"month": list(held), "values": [v.tolist() for v in held.values()]})

    parts = rows.mapInPandas(run, "month date, values array<double>").select("month", F.posexplode("values").alias("pos", "value"))
    combined = parts.groupBy("month", "pos").agg((F.sum if how == "sum" else F.max)("value").alias("value"))
    months = combined.groupBy("month").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("cells")).collect()
    return {r.month: np.array([c.value for c in r.cells]) for r in months}


def monthly_backtest(labelled: DataFrame, fewest: int = 100, alphas: list[float] | None = None) -> DataFrame:
    """Errors of a ridge forecaster trained on everything known before each month, and of persistence.

    ``labelled`` holds the model inputs, the targets, ``date`` and ``known_date``.
    Scaling and penalty come from a fold's train rows only.  Months without rows,
    or with fewer than ``fewest`` train rows, are left out.
    """
    alphas = np.array(alphas or config.RIDGE_ALPHAS)
    spark = labelled.sparkSession
    ensure_package_on_executors(spark)
    rows = labelled.select(F.to_date(F.date_trunc("month", "date")).alias("row_month"), F.to_date(F.date_trunc("month", "known_date")).alias("known_month"),
                           *[F.col(c).cast("double").alias(c) for c in FEATURES + TARGETS]).persist(StorageLevel.MEMORY_AND_DISK)
    width = 1 + len(FEATURES) + len(TARGETS)

    def cross(batch: pd.DataFrame) -> Iterator[tuple[dt.date, np.ndarray]]:
        for month, group in batch.groupby("known_month"):
            a = np.hstack([np.ones((len(group), 1)), group[FEATURES + TARGETS].to_numpy(np.float64)])
            yield month, (a.T @ a).ravel()

    def ranges(batch: pd.DataFrame) -> Iterator[tuple[dt.date, np.ndarray]]:
        for month, group in batch.groupby("known_month"):
            x = group[FEATURES].to_numpy(np.float64)
            yield month, np.concatenate([x.max(axis=0), -x.min(axis=0)])

    sums, limits = _sums_by_month(rows, cross), _sums_by_month(rows, ranges, "max")
    folds: dict[dt.date, Fold] = {}
    total, reach = np.zeros(width * width), np.full(2 * len(FEATURES), -np.inf)
    for known in sorted(sums):
        total, reach = total + sums[known], np.maximum(reach, limits[known])
        month = (known + dt.timedelta(days=31)).replace(day=1)
        while month <= max(sums) and total[0] >= fewest:
            folds[month] = make_fold(total.reshape(width, width), -reach[len(FEATURES):], reach[:len(FEATURES)], alphas)
            if month in sums:
                break
            month = (month + dt.timedelta(days=31)).replace(day=1)

    def errors(batch: pd.DataFrame) -> Iterator[tuple[dt.date, np.ndarray]]:
        x, y = batch[FEATURES].to_numpy(np.float64), batch[TARGETS].to_numpy(np.float64)
        month, known = (batch[c].to_numpy().astype("datetime64[D]") for c in ("row_month", "known_month"))
        for first_day, fold in folds.items():
            train, test = known < np.datetime64(first_day), month == np.datetime64(first_day)
            if not (train.any() or test.any()):
                continue
            z, z_test = fold.rotated(x[train]), fold.rotated(x[test])
            leverage = 1.0 / fold.n + (z * z) @ fold.shrink.T
            out = []
            for a in range(len(alphas)):
                left_out = (y[train] - fold.fitted(z, a)) / (1.0 - leverage[:, a:a + 1])
                miss = np.clip(fold.fitted(z_test, a), 0.0, config.AQI_CEILING) - y[test]
                out += [[(left_out ** 2).sum()], (miss ** 2).sum(axis=0), np.abs(miss).sum(axis=0)]
            naive = np.clip(x[test][:, [FEATURES.index(BASELINE)]], 0.0, config.AQI_CEILING) - y[test]
            yield first_day, np.concatenate([*out, (naive ** 2).sum(axis=0), [test.sum()]])

    found = _sums_by_month(rows, errors) if folds else {}
    rows.unpersist()
    results = []
    for month, values in sorted(found.items()):
        h, n = len(TARGETS), values[-1]
        if not n:
            continue
        per_alpha = values[:-1 - h].reshape(len(alphas), 1 + 2 * h)
        best = min(range(len(alphas)), key=lambda a: (per_alpha[a, 0], alphas[a]))
        for horizon in range(h):
            rmse, baseline = (float(np.sqrt(s / n)) for s in (per_alpha[best, 1 + horizon], values[-1 - h + horizon]))
            results.append((month, horizon, int(folds[month].n), int(n), float(alphas[best]), rmse, float(per_alpha[best, 1 + h + horizon] / n),
                            baseline, 1.0 - rmse / baseline if baseline else None))
    return spark.createDataFrame(results, "month date, horizon int, train_rows long, test_rows long, alpha double, rmse double, mae double, "
                                          "baseline_rmse double, skill double")
