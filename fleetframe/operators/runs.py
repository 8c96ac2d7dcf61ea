"""Gaps-and-islands detection of runs of consecutive rows, such as trips, idle episodes and stuck sensors.

Partial runs (*pieces*) are first detected within each time slice. Only a slice's first and last piece
can belong to a longer run, so the step that partitions by key alone receives at most two rows per
slice. This supports arbitrarily long runs and heavily skewed keys.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from fleetframe.operators.timeline import SLICE, Measure, Timeline

_LANE = "_lane"


@dataclass(frozen=True)
class Runs:
    """Split rows into runs at gaps larger than ``max_gap``, or where ``value`` changes according to ``differs``.

    Timestamps must be unique within a key, and values must not be null.
    """

    timeline: Timeline
    max_gap: int
    value: str = "0"
    differs: Callable[[Column, Column], Column] = operator.ne

    @property
    def across_pieces(self) -> WindowSpec:
        """Window over stitched pieces in time order; all pieces of a run are in the same partition."""
        return Window.partitionBy(*self.timeline.keys, _LANE).orderBy("piece_start")

    def _continues(
        self,
        window: WindowSpec,
        start_col: str,
        first_value: str,
        end_col: str,
        last_value: str,
    ) -> Column:
        is_within_gap = col(start_col) - lag(end_col).over(window) <= self.max_gap
        is_unchanged = ~self.differs(
            lag(expr(last_value)).over(window), expr(first_value)
        )
        return coalesce(is_within_gap & is_unchanged, lit(False))

    def cut(self, df: DataFrame) -> DataFrame:
        """Add ``piece_start``, the start time of the row's run within its slice."""
        time_col = self.timeline.time
        window = self.timeline.in_slice
        continues_run = self._continues(
            window, time_col, self.value, time_col, self.value
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self.timeline.sliced(df).withColumns(
            {
                "piece_start": F.max(when(~continues_run, col(time_col))).over(
                    running_window
                ),
                "_at_border": isnull(lag(time_col).over(window))
                | isnull(lead(time_col).over(window)),
            }
        )

    def pieces(self, segmented: DataFrame, **measures: Measure) -> DataFrame:
        """Aggregate to one row per piece. The input is already partitioned by slice, so no shuffle is needed."""
        time_col = self.timeline.time
        return segmented.groupBy(*self.timeline.keys, SLICE, "piece_start").agg(
            F.max(time_col).alias("run_end"),
            count("*").alias("run_rows"),
            F.max("_at_border").alias("_at_border"),
            expr(f"min_by({self.value}, {time_col}) AS _first_value"),
            expr(f"max_by({self.value}, {time_col}) AS _last_value"),
            *(
                measure.combine(measure.value).alias(name)
                for name, measure in measures.items()
            ),
        )

    def stitch(self, pieces: DataFrame) -> DataFrame:
        """Add ``run_start``. A key's boundary pieces share a window partition; the rest stay partitioned by slice."""
        window = self.across_pieces
        continues_run = self._continues(
            window, "piece_start", "_first_value", "run_end", "_last_value"
        )
        starts_run = ~continues_run | (lag(SLICE).over(window) == col(SLICE))
        keyed_pieces = pieces.withColumn(_LANE, expr(f"IF(_at_border, NULL, {SLICE})"))
        return keyed_pieces.withColumn(
            "run_start", F.max(when(starts_run, col("piece_start"))).over(window)
        )

    def merge(self, stitched: DataFrame, **measures: Measure) -> DataFrame:
        """Aggregate stitched pieces to one row per run."""
        runs = stitched.groupBy(*self.timeline.keys, _LANE, "run_start").agg(
            F.max("run_end").alias("run_end"),
            F.sum("run_rows").alias("run_rows"),
            *(measure.combine(name).alias(name) for name, measure in measures.items()),
        )
        return runs.drop(_LANE)

    def summarise(
        self, df: DataFrame, keep: str = "true", **measures: Measure
    ) -> DataFrame:
        """Return keys, ``run_start``, ``run_end``, ``run_rows`` and measures for runs matching the ``keep`` filter."""
        pieces = self.pieces(self.cut(df), **measures)
        candidates = pieces.withColumn("run_start", col("piece_start")).filter(
            f"_at_border OR ({keep})"
        )
        return self.merge(self.stitch(candidates), **measures).filter(keep)

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``run_start`` and the zero-based ``run_position`` to every row."""
        keys = self.timeline.keys
        segmented = self.cut(df)
        run_window = Window.partitionBy(*keys, _LANE, "run_start").orderBy(
            "piece_start"
        )
        row_offset = F.sum("run_rows").over(
            run_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continuations = (
            self.stitch(self.pieces(segmented).filter("_at_border"))
            .withColumn("_rows_before", row_offset)
            .filter("run_start < piece_start")
            .select(
                *keys,
                SLICE,
                struct("piece_start", "run_start", "_rows_before").alias("_head"),
            )
        )
        piece_window = Window.partitionBy(SLICE, *keys, "piece_start").orderBy(
            self.timeline.time
        )
        numbered = segmented.withColumn("_number", row_number().over(piece_window))
        return numbered.join(continuations, [SLICE, *keys], "left").selectExpr(
            *df.columns,
            "IF(_head.piece_start = piece_start, _head.run_start, piece_start) AS run_start",
            "IF(_head.piece_start = piece_start, _head._rows_before, 0) + _number - 1 AS run_position",
        )
