"""Detect height outliers relative to their own series, so no surveyed position is required."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orbitloom.analytics.offsets import get_valid_fixes, with_position_labels
from orbitloom.operators.quantiles import by_histograms, median
from orbitloom.operators.skew import lookup_join, split_by_group_size

# Scales the median absolute deviation (MAD) to estimate the standard deviation of normally distributed errors.
MAD_TO_SIGMA = 1.4826
OUTLIER_SCORE_THRESHOLD = 5
MIN_SERIES_FIXES = 8

_SERIES_KEYS = ["name", "day"]

# Takes (rows, column, name) and adds the per-series median of `column` as `name` and the row count as `fixes`.
_MedianAdder = Callable[[DataFrame, str, str], DataFrame]


def _with_window_median(rows: DataFrame, column: str, name: str) -> DataFrame:
    series_window = Window.partitionBy(_SERIES_KEYS)
    return rows.withColumns(
        {
            name: F.median(column).over(series_window),
            "fixes": count("*").over(series_window),
        }
    )


def _with_histogram_median(rows: DataFrame, column: str, name: str) -> DataFrame:
    medians = by_histograms(
        rows, _SERIES_KEYS, {name: median(column)}, others=[count("*").alias("fixes")]
    )
    return lookup_join(rows.drop("fixes"), medians, _SERIES_KEYS)


def _find_height_outliers(heights: DataFrame, with_median: _MedianAdder) -> DataFrame:
    heights_with_median = with_median(heights, "height", "median_height")
    return (
        with_median(
            heights_with_median.selectExpr(
                "*", "abs(height - median_height) AS deviation"
            ),
            "deviation",
            "mad",
        )
        .selectExpr(
            "*", f"try_divide(height - median_height, {MAD_TO_SIGMA}D * mad) AS score"
        )
        .filter(
            f"fixes >= {MIN_SERIES_FIXES} AND abs(score) > {OUTLIER_SCORE_THRESHOLD}"
        )
        .select("name", "timestamp", "height", "median_height", "score")
    )


def find_position_outliers(positions: DataFrame) -> DataFrame:
    """Return fixes more than five robust standard deviations from the median height for their name and day."""
    heights = get_valid_fixes(positions).select(*_SERIES_KEYS, "timestamp", "height")
    small_groups, large_groups = split_by_group_size(
        heights, _SERIES_KEYS, superset=with_position_labels(positions)
    )
    outliers = _find_height_outliers(small_groups, _with_window_median)
    return (
        outliers
        if large_groups is None
        else outliers.union(_find_height_outliers(large_groups, _with_histogram_median))
    )
