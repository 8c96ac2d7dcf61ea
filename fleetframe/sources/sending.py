"""Batched delivery of published records to a streaming service."""

import sys
import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, substring

from fleetframe.sources.scratch import materialise

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDS_PER_SENDER = 1_000_000

Message = tuple[str, bytes]  # (vin, payload); the vin is the service's partition key
Put = Callable[
    [list[Message]], list[Message]
]  # sends messages and returns the rejected ones


class RecordsRejectedError(OSError):
    """Raised when the streaming service still rejects records after all retries."""


def _put_with_retries(
    put: Put, messages: list[Message], retries: int, pause_seconds: float
) -> int:
    """Send the messages, retrying rejected ones with exponential backoff, and return the number of calls."""
    for attempt in range(retries + 1):
        if attempt:
            time.sleep(pause_seconds * 2 ** (attempt - 1))
        messages = put(messages)
        if not messages:
            return attempt + 1
    raise RecordsRejectedError(
        f"{len(messages)} records were still refused after {retries} retries"
    )


def _send_partition(
    chunks: Iterator[pa.RecordBatch],
    connect: Callable[[], Put],
    retries: int,
    pause_seconds: float,
) -> Iterator[pa.RecordBatch]:
    put, record_count, call_count = connect(), 0, 0
    rows = (
        row for chunk in chunks for row in zip(*chunk.to_pydict().values(), strict=True)
    )
    for _, batch in groupby(rows, key=itemgetter(0)):
        messages = [(vin, payload) for _, vin, payload in batch]
        call_count += _put_with_retries(put, messages, retries, pause_seconds)
        record_count += len(messages)
    yield pa.record_batch({"records": [record_count], "calls": [call_count]})


def _split_into_rounds(delivery: DataFrame) -> Iterator[DataFrame]:
    """Split the delivery into task-sized ranges and yield rounds, where round n holds each vehicle's n-th range."""
    records = delivery.selectExpr(
        "send_batch",
        "vin",
        "payload",
        "record_id",
        f"send_batch DIV {RECORDS_PER_SENDER} AS stretch",
    )
    round_number = row_number().over(Window.partitionBy("vin").orderBy("stretch"))
    round_assignments = (
        records.select("vin", "stretch").distinct().withColumn("turn", round_number)
    )
    staged = materialise(
        records.join(round_assignments, ["vin", "stretch"]),
        "turns",
        partition_by=["turn"],
    )
    for round_index in range(staged.agg(F.max("turn")).first()[0] or 0):
        round_records = staged.filter(col("turn") == round_index + 1).repartition(
            "stretch"
        )
        # The first 8 bytes of the payload are its timestamp.
        yield round_records.sortWithinPartitions(
            "send_batch", "vin", substring("payload", 1, 8), "record_id"
        )


def send_records(
    delivery: DataFrame,
    connect: Callable[[], Put],
    retries: int = 6,
    pause_seconds: float = 0.1,
) -> dict[str, int]:
    """Send one producer delivery, batched by ``send_batch``, and return the ``records`` and ``calls`` counts.

    Vehicles are processed in parallel, but each vehicle's records are submitted in timestamp order, even
    across multiple tasks. Each task calls ``connect`` once. Delivery is at-least-once: a retried task
    resends its records, and downstream deduplication jobs remove the duplicates.
    """
    send = partial(
        _send_partition, connect=connect, retries=retries, pause_seconds=pause_seconds
    )
    totals = Counter(records=0, calls=0)
    for records in _split_into_rounds(delivery):
        task_counts = records.select("send_batch", "vin", "payload").mapInArrow(
            send, "records bigint, calls bigint"
        )
        totals.update(
            task_counts.agg(*(F.sum(name).alias(name) for name in totals))
            .first()
            .asDict()
        )
    return dict(totals)
