"""Four-point rainflow counting for sequences that are too long for one task.

A cycle that closes within a chunk is also a cycle of the full sequence. Chunks are therefore counted independently,
and only their *residues* are merged into progressively larger chunks. A residue's ranges first increase and then
decrease, so it contains at most two points per possible signal value.
"""

import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 10_000


def _push_point(residue: list[tuple[int, int]], time: int, value: int) -> Iterator[int]:
    """Add a point to a residue of ``(time, value)`` pairs and yield the ranges of the cycles it closes."""
    if residue and value == residue[-1][1]:
        return
    if len(residue) > 1 and (value > residue[-1][1]) == (
        residue[-1][1] > residue[-2][1]
    ):
        residue.pop()
    residue.append((time, value))
    while len(residue) > 3:
        (_, a), (_, b), (_, c), (_, d) = residue[-4:]
        if abs(b - c) > min(abs(a - b), abs(c - d)):
            return
        del residue[-3:-1]
        yield abs(b - c)


def _count_chunk_cycles(
    rows: Iterable[tuple], bucket_width: int, is_whole: bool
) -> Iterator[tuple]:
    """Yield each chunk's full-cycle counts, followed by its residue, or by its half cycles if ``is_whole``.

    Input rows with a null value are partial counts from an earlier pass; all others are points.
    """
    for (_, key), chunk in groupby(rows, key=itemgetter(0, 1)):
        residue, cycle_counts = [], Counter()
        for _, _, time, value, bucket, count, _ in chunk:
            if value is None:
                cycle_counts[bucket] += count
                continue
            for cycle_range in _push_point(residue, time, value):
                cycle_counts[cycle_range - cycle_range % bucket_width] += 1
        yield from (
            (key, residue[0][0], None, bucket, count, 0)
            for bucket, count in cycle_counts.items()
        )
        if is_whole:
            ranges = (abs(start - end) for (_, start), (_, end) in pairwise(residue))
            yield from (
                (key, None, None, cycle_range - cycle_range % bucket_width, 0, 1)
                for cycle_range in ranges
            )
        else:
            yield from ((key, time, value, None, 0, 0) for time, value in residue)


def _count_cycles_in_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, **options
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    output_rows = _count_chunk_cycles(rows, **options)
    while batch_rows := list(islice(output_rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, pa.struct(schema)))


def count_cycles(
    points: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    bucket_width: int,
    chunk_widths: Sequence[int],
) -> DataFrame:
    """Count ``full_cycles`` and ``half_cycles`` per key and ``range_bucket``, over integer values in time order.

    Timestamps must be unique within a key, and each of ``chunk_widths`` must be a multiple of the previous one.
    """
    df = points.selectExpr(
        key_col,
        time_col,
        f"bigint({value_col}) AS value",
        "int(NULL) AS range_bucket",
        "0L AS full_cycles",
        "0L AS half_cycles",
    )
    schema = df.schema.toNullable()
    for width in (*chunk_widths, None):
        chunked = df.selectExpr(
            f"{time_col} DIV {width} AS stretch" if width else "0 AS stretch", "*"
        )
        count_fn = partial(
            _count_cycles_in_batches,
            schema=to_arrow_schema(schema),
            bucket_width=bucket_width,
            is_whole=width is None,
        )
        df = (
            chunked.repartition("stretch", key_col)
            .sortWithinPartitions("stretch", key_col, time_col)
            .mapInArrow(count_fn, schema)
        )
    return df.groupBy(key_col, "range_bucket").agg(
        *(F.sum(name).alias(name) for name in ("full_cycles", "half_cycles"))
    )
