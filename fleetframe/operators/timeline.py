"""Skew-safe window functions over a key's full history.

``Window.partitionBy("vin")`` sends all rows of a vehicle to one task, even if they are a third of the feed.
A ``Timeline`` splits each history into time slices, evaluates the window per slice, and corrects the slice
boundaries using a few rows per slice. The results are identical to those of the unsliced window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lag, last, lead, when

from fleetframe.functions.clock import MILLISECOND, MINUTE

SLICE = "_slice"
IS_OVERLAP = "_borrowed"


class Measure(NamedTuple):
    """An aggregate that can be applied to its own partial results: ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[Column | str], Column]
    value: Column


@dataclass(frozen=True)
class Timeline:
    """Time-sliced windows partitioned by ``keys``, ordered by the non-null integer column ``time``, then ``ties``."""

    keys: tuple[str, ...]
    time: str
    slice_width: int
    ties: tuple[str, ...] = ()

    def _slice_at(self, offset: int = 0) -> str:
        return f"({self.time} + {offset}L) DIV {self.slice_width}L"

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice number, unless an earlier step on this timeline has already added it."""
        return (
            df if SLICE in df.columns else df.withColumn(SLICE, expr(self._slice_at()))
        )

    @property
    def in_slice(self) -> WindowSpec:
        return Window.partitionBy(SLICE, *self.keys).orderBy(self.time, *self.ties)

    def with_neighbours(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        before: int = 1,
        after: int = 0,
    ) -> DataFrame:
        """Add window columns that depend on at most ``before`` preceding and ``after`` following rows.

        The time gap between neighbours is unbounded, but timestamps must be unique within a key. Rows with
        neighbours in another slice are recomputed over only the rows at the slice boundaries.
        """

        def is_missing_neighbour(back: int, ahead: int) -> Column:
            return isnull(lag(self.time, back).over(self.in_slice)) | isnull(
                lead(self.time, ahead).over(self.in_slice)
            )

        span = before + after
        flags = {
            "_cut_off": is_missing_neighbour(before, after),
            "_at_end": is_missing_neighbour(span, span),
        }
        per_slice = self.sliced(df).withColumns(
            {**build_columns(self.in_slice), **flags}
        )
        key_window = Window.partitionBy(*self.keys).orderBy(self.time)
        recomputed = (
            per_slice.filter("_at_end")
            .withColumns(build_columns(key_window))
            .filter("_cut_off")
        )
        return (
            per_slice.filter("NOT _cut_off").unionByName(recomputed).drop(SLICE, *flags)
        )

    def with_earlier(
        self, df: DataFrame, slices_per_group: int | None = None, **measures: Measure
    ) -> DataFrame:
        """Add running aggregates over all preceding rows of the key; they are null for its first row.

        An offset row holding the total of all earlier slices is prepended to each slice. If there are too
        many slices for one task, set ``slices_per_group`` to accumulate the slice totals in groups as well.
        """

        def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                name: measure.combine(name).over(preceding_window)
                for name, measure in measures.items()
            }

        df = self.sliced(df).withColumns(
            {name: measure.value for name, measure in measures.items()}
        )
        slice_totals = df.groupBy(*self.keys, col(SLICE).alias("_number")).agg(
            *(measure.combine(name).alias(name) for name, measure in measures.items())
        )
        if slices_per_group:
            total_measures = {
                name: Measure(measure.combine, col(name))
                for name, measure in measures.items()
            }
            offsets = Timeline(self.keys, "_number", slices_per_group).with_earlier(
                slice_totals, **total_measures
            )
        else:
            offsets = slice_totals.withColumns(
                aggregate_preceding(Window.partitionBy(*self.keys).orderBy("_number"))
            )
        offsets = offsets.select(*self.keys, col("_number").alias(SLICE), *measures)
        with_offsets = df.unionByName(offsets, allowMissingColumns=True)
        return with_offsets.withColumns(aggregate_preceding(self.in_slice)).filter(
            f"{self.time} IS NOT NULL"
        )

    def overlapped(self, df: DataFrame, back: int, ahead: int = 0) -> DataFrame:
        """Assign rows to overlapping slices that extend ``back`` before their start and ``ahead`` after their end.

        A window over ``in_slice`` that stays within these bounds is correct for all rows not flagged ``IS_OVERLAP``.
        Slices are widened to the overlap size if necessary, so each row is copied to at most two other slices.
        """
        widened = replace(self, slice_width=max(self.slice_width, back, ahead))
        slices_expr = f"explode(sequence({widened._slice_at(-ahead)}, {widened._slice_at(back)})) AS {SLICE}"
        return df.selectExpr("*", slices_expr).withColumn(
            IS_OVERLAP, expr(f"{SLICE} <> {widened._slice_at()}")
        )

    def with_previous(
        self, df: DataFrame, columns: Sequence[str], max_gap: int
    ) -> DataFrame:
        """Add ``previous_<name>`` from the preceding row, or null if the gap to that row exceeds ``max_gap``."""
        is_within_gap = col(self.time) - lag(self.time).over(self.in_slice) <= max_gap
        lag_cols = {
            f"previous_{name}": when(is_within_gap, lag(name).over(self.in_slice))
            for name in columns
        }
        return drop_overlap_rows(self.overlapped(df, max_gap).withColumns(lag_cols))

    def as_of(self, df: DataFrame, columns: Sequence[str], max_age: int) -> DataFrame:
        """Forward-fill ``columns`` with values at most ``max_age`` old, adding each value's time as ``<name>_at``."""
        running_window = self.in_slice.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        latest_cols, unexpired_cols = {}, {}
        for name in columns:
            latest_cols[f"{name}_at"] = F.max(
                expr(f"IF({name} IS NULL, NULL, {self.time})")
            ).over(running_window)
            latest_cols[name] = last(name, ignorenulls=True).over(running_window)
            for column in (name, f"{name}_at"):
                unexpired_cols[column] = expr(
                    f"IF({self.time} - {name}_at <= {max_age}, {column}, NULL)"
                )
        return drop_overlap_rows(
            self.overlapped(df, max_age).withColumns(latest_cols)
        ).withColumns(unexpired_cols)


def drop_overlap_rows(df: DataFrame) -> DataFrame:
    """Drop the overlap rows copied from neighbouring slices."""
    return df.filter(f"NOT {IS_OVERLAP}").drop(SLICE, IS_OVERLAP)


_SLICE_LENGTH = 10 * MINUTE


def sample_timeline(*keys: str) -> Timeline:
    """Return a timeline of samples ordered by ``ts_ms``. Timestamps are unique, so a slice has at most 600,000 rows."""
    return Timeline(("vin", *keys), "ts_ms", _SLICE_LENGTH // MILLISECOND)


def reading_timeline(ties: tuple[str, ...] = ()) -> Timeline:
    """Return a timeline of each vehicle's readings ordered by ``ts_us``."""
    return Timeline(("vin",), "ts_us", _SLICE_LENGTH, ties)
