"""Calibration of log-likelihood ratios into probabilities."""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Histogram bins have this width near zero and grow by 1/32 per bin, so ratios up to
# 1,000 need about 1,000 bins.
_MIN_BIN_WIDTH = 1e-5
_BINS_PER_LOG_UNIT = 32


class Calibration(NamedTuple):
    """A logistic calibration curve with probability 0.5 at `threshold`."""

    threshold: float
    slope: float

    def probability(self, ratio: Column) -> Column:
        """Return the probability of the positive class, or 0 for a null ratio (no evidence)."""
        return F.coalesce(
            1 / (1 + F.exp(self.slope * (self.threshold - ratio))), F.lit(0.0)
        )


ALWAYS_NEGATIVE = Calibration(math.inf, 1.0)


def calibrate(scored: DataFrame) -> Calibration:
    """Fit a calibration curve to a histogram of all (ratio, positive) rows.

    The threshold minimises classification errors, so it is robust to mislabelled rows far from it.
    The slope is the maximum-likelihood estimate for that threshold. Returns `ALWAYS_NEGATIVE` unless
    both classes are present and some threshold outperforms predicting every row as negative.
    """
    bin_index = F.round(
        _BINS_PER_LOG_UNIT
        * F.asinh(F.col("ratio") / (_MIN_BIN_WIDTH * _BINS_PER_LOG_UNIT))
    )
    histogram = scored.groupBy(bin_index).agg(
        F.min("ratio").alias("low"),
        F.max("ratio").alias("high"),
        F.count_if("positive").alias("positives"),
        F.count_if(~F.col("positive")).alias("negatives"),
    )
    bins = sorted(
        (row for row in histogram.collect() if row.low is not None),
        key=lambda row: row.low,
    )
    error_deltas = list(accumulate(row.positives - row.negatives for row in bins))
    min_delta = min(error_deltas, default=0)
    best_splits = [i for i, delta in enumerate(error_deltas) if delta == min_delta]
    if not any(row.negatives for row in bins) or best_splits[-1] == len(bins) - 1:
        return ALWAYS_NEGATIVE
    split_index = best_splits[len(best_splits) // 2]
    threshold = (bins[split_index].high + bins[split_index + 1].low) / 2
    return Calibration(threshold, _fit_slope(bins, threshold))


def _fit_slope(bins: Sequence[Row], threshold: float) -> float:
    """Bisect on the log-likelihood gradient. Platt's label smoothing keeps the slope finite on separable data."""
    positive_target = 1 - 1 / (sum(row.positives for row in bins) + 2)
    negative_target = 1 / (sum(row.negatives for row in bins) + 2)

    def gradient(row: Row, slope: float) -> float:
        distance = (row.low + row.high) / 2 - threshold
        prob = (1 + math.tanh(slope * distance / 2)) / 2
        return distance * (
            row.positives * (positive_target - prob)
            + row.negatives * (negative_target - prob)
        )

    lower, upper = 1e-3, 1e6
    while upper / lower > 1.001:
        slope = math.sqrt(lower * upper)
        lower, upper = (
            (slope, upper)
            if sum(gradient(row, slope) for row in bins) > 0
            else (lower, slope)
        )
    return lower
