"""Exponential smoothing as a window aggregate."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, row_number

from fleetframe.operators.timeline import Timeline, drop_overlap_rows

# Blocks are short enough to keep the weights well clear of overflow, and overlap by enough rows
# that the contribution of any earlier row is far below double precision.
_MAX_WEIGHT = 1e240
_NEGLIGIBLE_WEIGHT = 1e-30


def exponential_moving_average(
    df: DataFrame, keys: Sequence[str], position_col: str, value_col: str, alpha: float
) -> DataFrame:
    """Add ``smoothed``: the value at position 0, then ``(1 - alpha) * previous + alpha * value``.

    Positions must be zero-based and contiguous within ``keys``. The recurrence is unrolled into a running
    sum with geometric weights, which avoids both a Python UDF and a sequential pass over the full series.
    """
    decay = 1 - alpha
    block_rows = int(math.log(1 / _MAX_WEIGHT, decay))
    overlap_rows = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay))
    timeline = Timeline(tuple(keys), position_col, block_rows)
    running_window = timeline.in_slice.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weighted = (
        timeline.overlapped(df, overlap_rows)
        .withColumn("_step", row_number().over(timeline.in_slice) - 1)
        .withColumn(
            "_weight", expr(f"IF(_step = 0, 1, {alpha}D * pow({decay}D, -_step))")
        )
    )
    mean = F.sum(col(value_col) * col("_weight")).over(running_window) / F.sum(
        "_weight"
    ).over(running_window)
    # Clamp the mean so that rounding in the division cannot push a constant series outside its range.
    clamped = least(
        greatest(mean, F.min(value_col).over(running_window)),
        F.max(value_col).over(running_window),
    )
    return drop_overlap_rows(weighted.withColumn("smoothed", clamped)).drop(
        "_step", "_weight"
    )
