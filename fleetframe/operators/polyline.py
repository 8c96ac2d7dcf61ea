"""Douglas-Peucker simplification of many lines at once."""

import sys
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    explode,
    expr,
    greatest,
    hypot,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
)

from fleetframe.operators.lookup import skew_safe_join
from fleetframe.sources.scratch import materialise

# Tasks receive this module's code with their closure, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SECTION_POINTS = 200_000

_ROUNDING_MARGIN = (
    1 - 1e-9
)  # a point that lies on the tolerance is kept, whichever way its distance is rounded


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Points are complex numbers."""
    chord, offset = end - start, point - start
    squared_length = (chord * chord.conj()).real
    along = np.divide(
        (offset * chord.conj()).real,
        squared_length,
        out=np.zeros(len(point)),
        where=squared_length > 0,
    )
    return np.abs(offset - along.clip(0, 1) * chord)


def _douglas_peucker_mask(
    points: np.ndarray, starts_line: np.ndarray, tolerance: float
) -> np.ndarray:
    """Which points to keep. Each pass splits every segment that still has a point too far from it."""
    keep = starts_line | np.append(starts_line[1:], True)
    undecided = np.flatnonzero(~keep)
    anchors = np.flatnonzero(keep)
    following = np.searchsorted(anchors, undecided)
    left = anchors[following - 1]
    right = anchors[following]
    while len(undecided):
        distance = _distance_to_segment(points[undecided], points[left], points[right])
        opens_segment = np.diff(left, prepend=-1) > 0
        first = np.flatnonzero(opens_segment)
        segment = np.cumsum(opens_segment) - 1
        worst = np.maximum.reduceat(distance, first)[segment]
        split = np.minimum.reduceat(
            np.where(distance == worst, undecided, len(points)), first
        )[segment]
        too_far = worst > tolerance * _ROUNDING_MARGIN
        keep[split[too_far]] = True
        left = np.where(undecided > split, split, left)
        right = np.where(undecided < split, split, right)
        remaining = too_far & (undecided != split)
        undecided = undecided[remaining]
        left = left[remaining]
        right = right[remaining]
    return keep


def _rebatch_by_section(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no section is divided between two of them."""
    unfinished = []
    for batch in batches:
        starts = np.flatnonzero(batch["_starts_section"].to_numpy(zero_copy_only=False))
        if len(starts):
            yield pa.Table.from_batches([*unfinished, batch.slice(0, starts[-1])])
            unfinished, batch = [], batch.slice(starts[-1])
        unfinished.append(batch)
    if unfinished:
        yield pa.Table.from_batches(unfinished)


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], x: str, y: str, tolerance: float
) -> Iterator[pa.RecordBatch]:
    for sections in _rebatch_by_section(batches):
        if sections.num_rows:
            points = sections[x].to_numpy() + 1j * sections[y].to_numpy()
            keep = _douglas_peucker_mask(
                points, sections["_starts_section"].to_numpy(), tolerance
            )
            yield from sections.filter(keep).to_batches()


def _distance_to_chord(x: str, y: str) -> Column:
    """``_distance_to_segment`` as an expression, for rows that have been given their section's chord."""
    offset_x = col(x) - col("_x")
    offset_y = col(y) - col("_y")
    dx = col("_dx")
    dy = col("_dy")
    along = least(
        greatest(try_divide(offset_x * dx + offset_y * dy, dx * dx + dy * dy), lit(0)),
        lit(1),
    )
    return hypot(offset_x - along * dx, offset_y - along * dy)


def _split_large_sections(
    points: DataFrame,
    line: Sequence[str],
    position: str,
    x: str,
    y: str,
    tolerance: float,
    section_points: int,
) -> Iterator[DataFrame]:
    """Take the first steps of the algorithm as aggregates, until every section of a line fits into a task.

    A ``_section`` is named after its first position. The point at which one is split goes into both halves.
    """
    section = [*line, "_section"]
    place = col(position)
    chord = [F.max(place).alias("_last")]
    for axis, name in (("x", x), ("y", y)):
        start = min_by(name, place)
        chord += [
            start.alias(f"_{axis}"),
            (max_by(name, place) - start).alias(f"_d{axis}"),
        ]
    is_inner = (place > col("_section")) & (place < col("_last"))
    off_centre = F.abs(2 * place - col("_section") - col("_last"))
    farthest = max_by(
        place, struct(_distance_to_chord(x, y), -off_centre, place)
    ).alias("_split")

    points = materialise(
        points.withColumn("_section", lit(0).cast("bigint")), "sections"
    )
    while not (
        long := points.groupBy(*section)
        .agg(*chord)
        .filter(f"_last - _section >= {section_points}")
    ).isEmpty():
        placed = skew_safe_join(points, materialise(long, "chords"), section, "left")
        too_far = placed.filter(
            is_inner & (_distance_to_chord(x, y) > tolerance * _ROUNDING_MARGIN)
        )
        decided = skew_safe_join(
            placed,
            materialise(too_far.groupBy(*section).agg(farthest), "splits"),
            section,
            "left",
        )
        yield decided.filter(isnull("_split") & (isnull("_last") | ~is_inner)).select(
            *points.columns
        )
        halves = f"array(IF({position} <= _split, _section, NULL), IF({position} >= _split, _split, NULL))"
        halved = decided.withColumn("_section", explode(array_compact(expr(halves))))
        points = materialise(halved.select(*points.columns), "sections")
    yield points


def simplify(
    points: DataFrame,
    line: Sequence[str],
    position: str,
    x: str,
    y: str,
    tolerance: float,
    section_points: int = SECTION_POINTS,
) -> DataFrame:
    """Keep each line's ends, and enough points that all others lie within ``tolerance`` of the kept path.

    ``position`` counts a line's points from 0. A task holds about ``section_points`` of a line at most,
    however long that is; no point is kept for the sake of this limit.
    """
    parts = _split_large_sections(
        points, line, position, x, y, tolerance, section_points
    )
    sections = reduce(DataFrame.unionByName, parts).withColumn(
        "_starts_section", col(position) == col("_section")
    )
    in_order = sections.repartition(*line, "_section").sortWithinPartitions(
        *line, "_section", position
    )
    kept = in_order.mapInArrow(
        partial(_simplify_batches, x=x, y=y, tolerance=tolerance), in_order.schema
    )
    return kept.filter("_section = 0 OR NOT _starts_section").select(*points.columns)
