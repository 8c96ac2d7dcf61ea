"""Feed metrics: ingest volume, distribution across sensors and shards, and arrival lag."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lag,
    lit,
    pmod,
    unix_micros,
)

from fleetframe.functions.clock import DAY, MINUTE, SECOND, period_start, utc_date
from fleetframe.functions.numbers import BYTES_PER_MB, percent
from fleetframe.operators.frames import readable_frames, decode_valid_frames
from fleetframe.operators.lookup import skew_safe_join
from fleetframe.operators.timeline import Measure, Timeline
from fleetframe.sources.inputs import read_input
from fleetframe.sources.scratch import materialise

LAG_PERCENTILES = (50, 95, 99)
CANDIDATE_DELAYS_SECONDS = (1, 30, 60, 600, 3600, 86400)
FRAMES_PER_BUCKET = 4_000_000

_HASH_SPACE_SIZE = 1 << 128
_SLICE_ROWS = 1 << 16


def sensor_balance(records: DataFrame) -> DataFrame:
    """Compute each sensor's readable frame count, distinct vehicle count and share of all readable frames."""
    sensor_stats = (
        readable_frames(records)
        .groupBy("sensor_type")
        .agg(count("*").alias("frame_count"), count_distinct("vin").alias("vehicles"))
    )
    # The unpartitioned window has at most seven rows: the six sensors and UNKNOWN.
    return sensor_stats.withColumn(
        "share_pct", percent("frame_count", "sum(frame_count) OVER ()")
    )


def sensor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's share of the feed. A healthy fleet sends the same number of frames from each.

    Returns the readable frame count, share of frames and distinct vehicle count per sensor.
    """
    return sensor_balance(read_input(spark, data_dir, "can_frames"))


def volume_per_minute(records: DataFrame) -> DataFrame:
    """Count records and bytes per arrival minute, with running totals and the mean rate since the first minute."""
    minute_totals = (
        records.groupBy(period_start("processed_at", MINUTE).alias("minute_start"))
        .agg(
            expr("count(*) AS records"),
            expr("sum(coalesce(length(payload), 0)) AS payload_bytes"),
        )
        .withColumn("start_us", unix_micros("minute_start"))
    )
    running_totals = Timeline((), "start_us", DAY).with_earlier(
        minute_totals,
        earlier_records=Measure(F.sum, col("records")),
        earlier_bytes=Measure(F.sum, col("payload_bytes")),
        first_us=Measure(F.min, col("start_us")),
    )
    return running_totals.selectExpr(
        "minute_start",
        "records",
        "payload_bytes",
        "records + coalesce(earlier_records, 0) AS total_records",
        f"(payload_bytes + coalesce(earlier_bytes, 0)) / {BYTES_PER_MB} AS total_mb",
        f"total_records / ((start_us + {MINUTE} - coalesce(first_us, start_us)) / {SECOND}) AS avg_records_per_sec",
    )


def ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stream throughput as records and bytes per arrival minute, with running totals.

    Corrupt and duplicate records are included because they also consume capacity.
    """
    return volume_per_minute(read_input(spark, data_dir, "can_frames"))


def _shard_id(digest_col: str, shards: int) -> Column:
    """Map an MD5 digest to one of ``shards`` equal hash ranges. Fixed-length hex strings sort in numeric order."""
    range_starts = (
        ceil(Fraction(shard * _HASH_SPACE_SIZE, shards)) for shard in range(shards)
    )
    return (
        expr(
            " + ".join(f"int({digest_col} >= '{start:032x}')" for start in range_starts)
        )
        - 1
    )


def load_per_shard(records: DataFrame, shards: int) -> DataFrame:
    """Compute each shard's record count, vehicle count, peak records per second and top sender."""
    sharded = (
        records.filter("vin IS NOT NULL")
        .selectExpr("vin", "unix_seconds(processed_at) AS second", "md5(vin) AS digest")
        .withColumn("shard", _shard_id("digest", shards))
    )
    # Grouping sets compute the counts per (shard, vin) and per (shard, second) in a single pass.
    subtotals = sharded.groupingSets(
        [["shard", "vin"], ["shard", "second"]], "shard", "vin", "second"
    ).agg(
        expr("IF(vin IS NULL, NULL, count(*)) AS of_sender"),
        expr("IF(vin IS NULL, count(*), NULL) AS in_second"),
    )
    return subtotals.groupBy("shard").agg(
        expr("sum(of_sender) AS records"),
        expr("count(vin) AS vehicles"),
        expr("max(in_second) AS peak_records_per_sec"),
        expr(
            "min_by(vin, struct(-of_sender, vin)) FILTER (WHERE vin IS NOT NULL) AS top_vin"
        ),
        expr("max(of_sender) AS top_vin_records"),
    )


def shard_load(spark: SparkSession, data_dir: str, shards: int = 10) -> DataFrame:
    """Simulate the stream's load for a given number of ``shards``, routing each record by the MD5 of its VIN.

    Returns each shard's record count, vehicle count, peak rate and top sender. Adding shards will not
    relieve a hot shard that is dominated by one sender.
    """
    return load_per_shard(read_input(spark, data_dir, "can_frames"), shards)


def lag_percentiles(
    records: DataFrame, percentiles: Sequence[int] = LAG_PERCENTILES
) -> DataFrame:
    """Compute exact lag percentiles per arrival date and sensor.

    Also counts frames with a negative lag (``ahead``) and frames that arrived within a second. Percentiles
    are derived from a cumulative count over the distinct lags, so a group's values are never collected.
    """
    group_cols = ("arrival_date", "sensor_type")
    with_lag = decode_valid_frames(records).withColumns(
        {
            "arrival_date": utc_date("processed_at"),
            "lag_ms": expr("unix_millis(processed_at) - ts_ms"),
        }
    )
    lag_counts = materialise(
        with_lag.groupBy(*group_cols, "lag_ms").agg(
            count_distinct("record_id").alias("records")
        ),
        "lags",
    )
    totals = lag_counts.groupBy(*group_cols).agg(F.sum("records").alias("frame_count"))
    running_counts = Timeline(group_cols, "lag_ms", _SLICE_ROWS).with_earlier(
        lag_counts, below=Measure(F.sum, col("records"))
    )
    scaled_rank_sql = "100 * (coalesce(below, 0) + records)"
    return (
        skew_safe_join(running_counts, totals, list(group_cols))
        .groupBy(*group_cols, "frame_count")
        .agg(
            expr("sum(IF(lag_ms < 0, records, 0)) AS ahead"),
            expr("sum(IF(lag_ms BETWEEN 0 AND 1000, records, 0)) AS within_second"),
            *(
                expr(
                    f"min(IF({scaled_rank_sql} >= {p} * frame_count, lag_ms, NULL)) AS p{p}_ms"
                )
                for p in percentiles
            ),
        )
    )


def arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the vehicle-to-stream latency of valid frames per day and sensor.

    Returns the exact median, 95th and 99th percentiles in milliseconds, the number of frames that arrived
    within a second, and the number timestamped ``ahead`` of their arrival because of clock skew.
    """
    return lag_percentiles(read_input(spark, data_dir, "can_frames"))


def _with_prior_max_event_time(frames: DataFrame, frames_per_queue: int) -> DataFrame:
    """Deduplicate frames and add ``newest_ms``, the maximum ``ts_ms`` among frames that arrived earlier.

    The maximum over earlier seconds comes from a per-second aggregate, so frames are sorted only within their
    arrival second. A skewed second is split into several hash buckets (``queue``), and the maximum event time
    for each of its arrival timestamps is replicated to every bucket.
    """
    frames = frames.selectExpr(
        "record_id", "processed_at", "ts_ms", "unix_seconds(processed_at) AS second"
    )
    second_stats = frames.groupBy("second").agg(
        F.max("ts_ms").alias("own_ms"),
        F.ceil(count("*") / frames_per_queue).alias("queues"),
    )
    running_max = Timeline((), "second", _SLICE_ROWS).with_earlier(
        materialise(second_stats, "seconds"), earlier_ms=Measure(F.max, col("own_ms"))
    )
    seconds = materialise(
        running_max.select("second", "queues", "earlier_ms"), "seconds"
    )
    bucketed = skew_safe_join(
        frames, seconds.filter("queues = 1"), "second"
    ).withColumn("queue", lit(0))
    if not (skewed_seconds := seconds.filter("queues > 1")).isEmpty():
        skewed_frames = skew_safe_join(frames, skewed_seconds, "second")
        max_per_arrival = skewed_frames.groupBy("second", "queues", "processed_at").agg(
            F.max("ts_ms").alias("ts_ms")
        )
        bucketed = bucketed.unionByName(
            skewed_frames.distinct().withColumn(
                "queue", pmod(F.hash("record_id"), "queues")
            )
        )
        bucketed = bucketed.unionByName(
            max_per_arrival.selectExpr(
                "*", "explode(sequence(0, queues - 1)) AS queue"
            ),
            True,
        )
    # Sort simultaneous arrivals by event time, so that they cannot make each other late and duplicates are adjacent.
    bucket_window = Window.partitionBy("second", "queue").orderBy(
        "processed_at", "ts_ms", "record_id"
    )
    prior_max_ms = F.max("ts_ms").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_duplicate = lag("record_id").over(bucket_window).eqNullSafe(col("record_id"))
    annotated = bucketed.withColumns(
        {"newest_ms": greatest("earlier_ms", prior_max_ms), "is_copy": is_duplicate}
    )
    return annotated.filter("record_id IS NOT NULL AND NOT is_copy")


def late_frames_by_watermark_delay(
    records: DataFrame,
    delays_seconds: Sequence[int] = CANDIDATE_DELAYS_SECONDS,
    frames_per_queue: int = FRAMES_PER_BUCKET,
) -> DataFrame:
    """Count the valid frames that would be late under each watermark delay.

    A frame is late if it trails the maximum event time of earlier arrivals by more than the delay. Frames
    timestamped after their arrival are excluded, as they are in the event-time streams.
    """
    with_prior_max = _with_prior_max_event_time(
        decode_valid_frames(records).filter("event_time <= processed_at"),
        frames_per_queue,
    )
    late_count_exprs = (
        f"{delay}, count_if(newest_ms - ts_ms > {1000 * delay})"
        for delay in delays_seconds
    )
    return (
        with_prior_max.selectExpr(
            "count(*) AS frame_count", f"map({', '.join(late_count_exprs)}) AS late"
        )
        .selectExpr("frame_count", "explode(late) AS (delay_seconds, late_frames)")
        .select(
            "delay_seconds",
            "frame_count",
            "late_frames",
            percent("late_frames", "frame_count").alias("late_pct"),
        )
    )


def late_frame_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data loss for watermark delays from one second to one day, to help tune a stream's ``lateness_seconds``.

    Returns the number and percentage of valid frames that each of the six delays would drop.
    """
    return late_frames_by_watermark_delay(read_input(spark, data_dir, "can_frames"))
