"""Approximate analytics using sketches and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
    struct,
    xxhash64,
)

from fleetframe.functions.clock import (
    DAY,
    FIRST_MONDAY,
    HOUR,
    WEEK,
    period_start,
    utc_date,
)
from fleetframe.functions.numbers import floor_to, is_finite
from fleetframe.operators.frames import unpivot_signals, decode_valid_frames
from fleetframe.operators.lookup import skew_safe_join
from fleetframe.operators.readings import has_plausible_speed
from fleetframe.operators.sampling import stratified_sample
from fleetframe.plans.analysis import SPEED_BUCKET_KMH
from fleetframe.sources.inputs import read_input
from fleetframe.sources.scratch import materialise
from fleetframe.sources.warehouse import Warehouse

SKETCH_TABLE = "hourly_vehicle_sketches"
SKETCH_LOG2_REGISTERS = 14  # 16 KB per hourly sketch, with a standard error of 0.8%
QUANTILE_SKETCH_SIZE = (
    8192  # about 200 KB, with a rank error below 0.04% at 99% confidence
)
PERCENTILES = (1, 25, 50, 75, 95, 99)
HEAVY_SHARE_PCT = 1

_MERGE_BUCKETS = 1024
_GRAINS = {"hour": HOUR, "day": DAY, "week": WEEK}


def hourly_sketches(records: DataFrame) -> DataFrame:
    """Count records with a non-null VIN and build a HyperLogLog sketch of their VINs per arrival hour."""
    # Hash the VINs first because the sketch ignores empty strings, which must count like any other VIN.
    vin_sketch = hll_sketch_agg(xxhash64("vin"), SKETCH_LOG2_REGISTERS)
    return (
        records.filter("vin IS NOT NULL")
        .groupBy(period_start("processed_at", HOUR).alias("hour_start"), "vin")
        .agg(count("*").alias("records"))
        .groupBy("hour_start")
        .agg(F.sum("records").alias("records"), vin_sketch.alias("vins"))
    )


def vehicles_per_period(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate distinct vehicles per hour, day and week. Weeks start on Monday."""
    periods = (
        struct(
            lit(grain).alias("grain"),
            period_start("hour_start", duration, FIRST_MONDAY).alias("period_start"),
        )
        for grain, duration in _GRAINS.items()
    )
    return (
        sketches.select("records", "vins", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("vins")).alias("approx_vehicles"),
        )
    )


def approx_active_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct active vehicles per hour, day and week.

    One 16 KB sketch is stored per hour. The sketches can be merged to estimate any longer period to within
    about 1%, without rescanning the feed.
    """
    sketches = hourly_sketches(read_input(spark, data_dir, "can_frames"))
    sketch_table = (
        Warehouse(spark, output_dir)
        .table(SKETCH_TABLE)
        .replace(sketches, key=["hour_start"])
    )
    return vehicles_per_period(sketch_table.read())


def signal_quantiles(
    records: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate each signal's percentiles with a KLL sketch. Every estimate is an observed value.

    Each scan task builds one sketch per signal. They are merged in two stages, so no single task receives them all.
    """
    sketches = (
        unpivot_signals(decode_valid_frames(records))
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("signal_name", "lane")
        .agg(kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("signal_name")
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    return sketches.select(
        "signal_name",
        kll_sketch_get_n_double("sketch").alias("samples"),
        explode(map_from_arrays(lit(list(percentiles)), quantiles)).alias(
            "percentile", "approx_value"
        ),
    ).select("signal_name", "percentile", "samples", "approx_value")


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles for each of the ten signals, as a basis for setting thresholds.

    Sketches require a single scan of the feed and no sort. Ranks are accurate to about 0.1%.
    """
    return signal_quantiles(read_input(spark, data_dir, "can_frames"))


def find_heavy_hitters(
    records: DataFrame, share_pct: float = HEAVY_SHARE_PCT
) -> DataFrame:
    """Find vehicles that sent at least ``share_pct`` percent of an arrival date's records with a non-null VIN.

    Partial aggregation already reduces the feed to one row per vehicle and day, so the counts are exact.
    """
    by_sender = records.filter("vin IS NOT NULL").groupBy(
        utc_date("processed_at").alias("arrival_date"), "vin"
    )
    sender_counts = materialise(
        by_sender.agg(count("*").alias("approx_records")), "senders"
    )
    daily_totals = sender_counts.groupBy("arrival_date").agg(
        F.sum("approx_records").alias("day_records")
    )
    return (
        skew_safe_join(sender_counts, daily_totals, "arrival_date")
        .filter(f"100 * approx_records >= {share_pct} * day_records")
        .select("arrival_date", "vin", "day_records", "approx_records")
    )


def approx_heavy_senders(
    spark: SparkSession, data_dir: str, share_pct: float = HEAVY_SHARE_PCT
) -> DataFrame:
    """List vehicles that sent 1% or more of a day's records, usually test cars or gateways stuck in a loop."""
    return find_heavy_hitters(
        read_input(spark, data_dir, "can_frames"), share_pct=share_pct
    )


def scatter_sample(wide_df: DataFrame, points_per_bucket: int = 250) -> DataFrame:
    """Return a reproducible sample of speed and RPM, stratified by speed bucket, with each bucket's total row count."""
    eligible = (
        wide_df.filter(
            isnotnull("event_time") & has_plausible_speed() & is_finite("rpm")
        )
        .select("event_time", "speed_kmh", "rpm")
        .withColumn("speed_bucket", floor_to("speed_kmh", SPEED_BUCKET_KMH).cast("int"))
    )
    # Plausible speeds fall into only 19 buckets, so the counts are small enough to broadcast.
    bucket_counts = broadcast(
        eligible.groupBy("speed_bucket").agg(count("*").alias("bucket_rows"))
    )
    sampled = stratified_sample(eligible, "speed_bucket", points_per_bucket)
    return sampled.join(bucket_counts, "speed_bucket").select(
        "speed_bucket", "bucket_rows", "event_time", "speed_kmh", "rpm"
    )


def stratified_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 250 points per 10 km/h bucket for the engine speed chart, so that rare speeds are represented."""
    return scatter_sample(read_input(spark, data_dir, "wide_history"))
