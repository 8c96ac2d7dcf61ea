"""Test publishing readings as records and sending them to a fake streaming service."""

import time
from collections import Counter
from itertools import groupby
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from fleetframe.functions.layout import FRAME_BYTES, SENSORS
from fleetframe.plans.producer import (
    SEND_BATCH_RECORDS,
    DeliveryConflictError,
    produce_frames,
)
from fleetframe.sources.sending import send_records
from fleetframe.sources.warehouse import RECORDS_TABLE, Warehouse
from tests.compare import get_single_row
from tests.made_up import make_reading, write_tables


@pytest.fixture(scope="module")
def produced(spark, odd_dir, tmp_path_factory) -> Warehouse:
    output_dir = str(tmp_path_factory.mktemp("produced"))
    produce_frames(spark, odd_dir, output_dir)
    return Warehouse(spark, output_dir)


@pytest.fixture(scope="module")
def records(produced) -> list[dict]:
    """Return the published records in file order."""
    files = sorted(
        Path(produced.table(RECORDS_TABLE).folder().path).glob("*/*.parquet")
    )
    return pa.concat_tables(pq.ParquetFile(path).read() for path in files).to_pylist()


def test_records_are_sorted_by_vin_and_timestamp(records):
    sort_keys = [(record["vin"].encode(), record["payload"][:8]) for record in records]
    assert sort_keys == sorted(sort_keys)


def test_send_batches_are_contiguous_and_within_size_limit(records):
    batch_ids = [record["send_batch"] for record in records]
    batch_sizes = [len(list(batch)) for _, batch in groupby(batch_ids)]
    assert len(batch_sizes) == len(set(batch_ids))
    assert max(batch_sizes) == SEND_BATCH_RECORDS


def test_every_frame_is_written_or_counted_as_unencodable(produced, records, odd_rows):
    assert get_single_row(produced.read("reports/produced")) == {
        "delivery": 0,
        "frames": len(records),
        "unencodable": len(SENSORS) * len(odd_rows["sensor_readings"]) - len(records),
        "megabytes": len(records) * FRAME_BYTES / 2**20,
    }


def test_produce_frames_is_idempotent_per_delivery_id(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path, sensor_readings=[make_reading(1, "A", 0, speed_kmh=5.0)]
    )
    assert [
        produce_frames(spark, data_dir, output_dir, delivery_id).count()
        for delivery_id in (0, 0, 1)
    ] == [1, 1, 2]


def test_different_input_creates_new_delivery_and_cannot_reuse_id(
    spark, tmp_path, output_dir
):
    first_dir, second_dir = (
        write_tables(
            tmp_path / vin, sensor_readings=[make_reading(1, vin, 0, speed_kmh=5.0)]
        )
        for vin in "AB"
    )
    assert [
        produce_frames(spark, data_dir, output_dir).count()
        for data_dir in (first_dir, second_dir, first_dir)
    ] == [1, 2, 2]
    with pytest.raises(DeliveryConflictError, match="other readings"):
        produce_frames(spark, second_dir, output_dir, delivery=0)


def test_send_preserves_per_vehicle_order_and_retries_rejected_records(
    produced, records, tmp_path
):
    def connect():
        def put_records(messages):
            assert len(messages) <= SEND_BATCH_RECORDS
            accepted = messages[:400]
            rejected = messages[400:]
            call_log_path = tmp_path / f"{time.time_ns()}-{uuid4().hex}"
            call_log_path.write_text(
                "".join(
                    f"{vin.encode().hex()} {data.hex()}\n" for vin, data in accepted
                )
            )
            return rejected

        return put_records

    send_stats = send_records(
        produced.table(RECORDS_TABLE).read_commit(0), connect, pause_seconds=0
    )
    calls = [path.read_text().splitlines() for path in sorted(tmp_path.iterdir())]
    assert send_stats == {"records": len(records), "calls": len(calls)}
    assert Counter(line for call in calls for line in call) == Counter(
        f"{record['vin'].encode().hex()} {record['payload'].hex()}"
        for record in records
    )
    received = [
        (vin, payload[:16])
        for call in calls
        for vin, payload in (line.split(" ") for line in call)
    ]
    assert sorted(received, key=lambda message: message[0]) == sorted(received)


def test_send_fails_when_retries_are_exhausted(produced):
    with pytest.raises(PythonException, match="still refused after 2 retries"):
        send_records(
            produced.table(RECORDS_TABLE).read_commit(0),
            lambda: list,
            retries=2,
            pause_seconds=0,
        )
