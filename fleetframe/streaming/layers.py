"""Raw record landing and the bronze, silver and gold layers.

These streams must deduplicate records and update minute aggregates for arbitrarily late data, which
would require an unbounded state store. They are therefore stateless: each micro-batch is compared
with only the stored rows in its own time ranges, looked up through an hourly index.
"""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    current_timestamp,
    expr,
    inline,
    lit,
    max_by,
    try_divide,
)

from fleetframe.functions import decode
from fleetframe.functions.clock import MINUTE, period_start, utc_date
from fleetframe.operators.frames import (
    REJECT_REASONS,
    with_derived_columns,
    vehicle_frames,
    with_reject_reason,
)
from fleetframe.session import run_concurrently
from fleetframe.sources.tables import COMMIT, Table
from fleetframe.sources.warehouse import Warehouse
from fleetframe.streaming.hourly_index import HourlyIndex
from fleetframe.streaming.records import run_on_feed
from fleetframe.streaming.runtime import CATCH_UP, Streams, StreamSettings

LANDED_TABLE = "frames_landed"
BRONZE_TABLE = "bronze_records"
SILVER_TABLE = "silver_frames"
REJECTED_TABLE = "silver_quarantine"
RULE_TABLE = "silver_rule_counts"
GOLD_TABLE = "gold_vehicle_minutes"

RULES = (*REJECT_REASONS, "null_vin")
GOLD_KEY = ("vin", "window_start")
GOLD_MEASURES = (
    "frame_count",
    "avg_speed_kmh",
    "max_speed_kmh",
    "avg_rpm",
    "min_fuel_pct",
    "min_battery_v",
)

# Together with the vin, these fields determine a valid frame's payload.
_FRAME_KEY = ["vin", "ts_ms", "can_id", "data"]

# Partial aggregates stored in gold for incremental updates: column -> (aggregate expression, merge function).
_GOLD_PARTIAL_AGGREGATES = {
    "frame_count": ("count(*)", "sum"),
    "speed_sum": ("sum(speed_kmh)", "sum"),
    "speed_frames": ("count(speed_kmh)", "sum"),
    "max_speed_kmh": ("max(speed_kmh)", "max"),
    "rpm_sum": ("sum(rpm)", "sum"),
    "rpm_frames": ("count(rpm)", "sum"),
    "min_fuel_pct": ("min(fuel_pct)", "min"),
    "min_battery_v": ("min(battery_v)", "min"),
}


def _append_new_keys(
    table: Table, index: HourlyIndex, df: DataFrame, batch_id: int, key_cols: list[str]
) -> None:
    """Append the rows whose key is not yet in the table. ``df`` must already be deduplicated."""
    if batch_id == 0:
        table.commit(df, batch_id)
        return
    try:
        # An anti join can only broadcast the stored side. Semi join first so a small batch can be broadcast instead.
        existing = index.earlier_near(df.persist(), batch_id).join(
            df, key_cols, "left_semi"
        )
        table.commit(df.join(existing, key_cols, "left_anti"), batch_id)
    finally:
        df.unpersist()


def start_landing(streams: Streams, records: DataFrame) -> None:
    """Land raw records, deduplicated by record id. Redeliveries are identical rows, so they share a timestamp."""

    def with_landing_columns(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"landed_at": current_timestamp(), "arrival_date": utc_date("processed_at")}
        )

    records = records.drop("received_at")
    table = streams.warehouse.table(LANDED_TABLE).create(
        with_landing_columns(records).schema, partition_by=["arrival_date"]
    )
    index = HourlyIndex(streams.warehouse, LANDED_TABLE, "processed_at", ["record_id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _append_new_keys(
            table,
            index,
            with_landing_columns(batch.distinct()),
            batch_id,
            ["record_id"],
        )

    streams.each_commit(records, LANDED_TABLE, process_batch)


def _silver_rows(records: DataFrame) -> DataFrame:
    frames = (
        vehicle_frames(records)
        .groupBy(*_FRAME_KEY)
        .agg(F.min("processed_at").alias("processed_at"))
    )
    return with_derived_columns(frames).withColumn("event_date", utc_date("event_time"))


def _rejected_rows(records: DataFrame) -> DataFrame:
    reason = expr("coalesce(reason, IF(vin IS NULL, 'null_vin', NULL))")
    return (
        with_reject_reason(records)
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )


def _rule_counts(rejected: DataFrame, record_count: int) -> DataFrame:
    """Count passes and failures per rule. Each rule applies only to records that passed all earlier rules."""
    count_exprs = (
        f"named_struct('rule', '{rule}', 'passed', {record_count}L - count_if(array_position(rules, reason) <= {position}),"
        f" 'failed', count_if(reason = '{rule}'))"
        for position, rule in enumerate(RULES, start=1)
    )
    per_rule = rejected.withColumn("rules", lit(list(RULES))).selectExpr(
        f"array({', '.join(count_exprs)}) AS counts"
    )
    return per_rule.select(inline("counts"))


def start_silver(streams: Streams) -> None:
    """Deduplicate and decode valid bronze frames, quarantine invalid records, and write per-rule counts."""
    warehouse = streams.warehouse
    bronze = (
        warehouse.sink(BRONZE_TABLE).follow(**streams.read_options).drop("arrival_date")
    )
    silver = warehouse.table(SILVER_TABLE).create(
        _silver_rows(bronze).schema, partition_by=["event_date"]
    )
    rejected = warehouse.table(REJECTED_TABLE).create(_rejected_rows(bronze).schema)
    rule_counts = warehouse.table(RULE_TABLE).create(
        _rule_counts(rejected.read(), 0).schema
    )
    index = HourlyIndex(warehouse, SILVER_TABLE, "event_time", _FRAME_KEY)

    def write_valid(batch: DataFrame, batch_id: int) -> None:
        _append_new_keys(silver, index, _silver_rows(batch), batch_id, _FRAME_KEY)

    def write_rejected(batch: DataFrame, batch_id: int) -> None:
        observation = Observation()
        was_scanned = rejected.commit(
            _rejected_rows(batch.observe(observation, count("*").alias("records"))),
            batch_id,
        )
        record_count = observation.get["records"] if was_scanned else batch.count()
        rule_counts.commit(
            _rule_counts(rejected.read_commit(batch_id), record_count), batch_id
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            streams.spark,
            (partial(step, batch, batch_id) for step in (write_valid, write_rejected)),
        )

    streams.each_commit(bronze, SILVER_TABLE, process_batch)


def _gold_partial_aggregates(silver: DataFrame) -> DataFrame:
    return silver.groupBy(
        "event_date", "vin", period_start("event_time", MINUTE).alias("window_start")
    ).agg(
        *(
            expr(agg_expr).alias(name)
            for name, (agg_expr, _) in _GOLD_PARTIAL_AGGREGATES.items()
        )
    )


def _gold_rows(partials: DataFrame) -> DataFrame:
    merged = partials.groupBy("event_date", *GOLD_KEY).agg(
        *(
            expr(f"{merge_func}({name})").alias(name)
            for name, (_, merge_func) in _GOLD_PARTIAL_AGGREGATES.items()
        )
    )
    return merged.withColumns(
        {
            "avg_speed_kmh": try_divide("speed_sum", "speed_frames"),
            "avg_rpm": try_divide("rpm_sum", "rpm_frames"),
        }
    )


def start_gold(streams: Streams) -> None:
    """Merge each silver micro-batch into the per-vehicle minute aggregates and upsert the affected rows."""
    source = streams.warehouse.table(SILVER_TABLE).follow(**streams.read_options)
    silver = source.select(
        "event_date", "vin", "event_time", "speed_kmh", "rpm", "fuel_pct", "battery_v"
    )
    gold = streams.warehouse.table(GOLD_TABLE).create(
        _gold_rows(_gold_partial_aggregates(silver)).schema, GOLD_KEY, ["event_date"]
    )
    index = HourlyIndex(
        streams.warehouse,
        GOLD_TABLE,
        "window_start",
        _gold_partial_aggregates(silver).columns,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if gold.has_seen(batch_id):
            return
        partials = batch_partials = _gold_partial_aggregates(batch)
        try:
            if batch_id:
                versions = index.earlier_near(batch_partials.persist(), batch_id).join(
                    batch_partials, list(GOLD_KEY), "left_semi"
                )
                latest_values = (
                    max_by(name, COMMIT).alias(name)
                    for name in _GOLD_PARTIAL_AGGREGATES
                )
                partials = batch_partials.unionByName(
                    versions.groupBy("event_date", *GOLD_KEY).agg(*latest_values)
                )
            gold.commit(_gold_rows(partials), batch_id)
        finally:
            batch_partials.unpersist()
        streams.compact_if_due(gold, batch_id)

    streams.each_commit(silver, GOLD_TABLE, process_batch)


def start_layers(streams: Streams, records: DataFrame) -> None:
    """Start one query per layer, each with its own checkpoint so it can be stopped and resumed independently."""
    bronze = records.drop("received_at").withColumn(
        "arrival_date", utc_date("processed_at")
    )
    streams.append(bronze, BRONZE_TABLE, ["arrival_date"])
    streams.catch_up()
    start_silver(streams)
    streams.catch_up()
    start_gold(streams)


def stream_land_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Land every record exactly once, without validation, adding a landing timestamp.

    Redelivered records are deduplicated by id. Returns the landed records with hex-encoded payloads.
    """
    warehouse = Warehouse(spark, output_dir)
    run_on_feed(warehouse, data_dir, start_landing, settings)
    landed = warehouse.read(LANDED_TABLE)
    return landed.select(
        "record_id",
        "vin",
        decode.payload_hex().alias("payload_hex"),
        "processed_at",
        "landed_at",
    )


def stream_bronze_silver_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Stream raw records through bronze and silver into a summary per vehicle and minute.

    Bronze stores all raw records. Silver stores valid frames with a non-null VIN, deduplicated and
    decoded; invalid records are quarantined and counted per rule in the ``silver_rules`` report.
    Returns the gold table, whose aggregates include arbitrarily late frames.
    """
    warehouse = Warehouse(spark, output_dir)
    run_on_feed(warehouse, data_dir, start_layers, settings)
    totals = (F.sum(name).alias(name) for name in ("passed", "failed"))
    warehouse.deliver(
        silver_rules=warehouse.read(RULE_TABLE).groupBy("rule").agg(*totals)
    )
    return warehouse.read(GOLD_TABLE).select(*GOLD_KEY, *GOLD_MEASURES)
