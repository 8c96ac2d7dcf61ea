"""Registry of jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetframe.models import anomalies, battery, fuel_use, patterns
from fleetframe.plans import (
    alignment,
    analysis,
    compaction,
    decoding,
    drift,
    driving,
    end_to_end,
    erasure,
    estimates,
    feed,
    fleet,
    fuel,
    incremental,
    ingestion,
    monitoring,
    places,
    producer,
    quality,
    senders,
    sensor_health,
    status,
    summaries,
    trips,
    wear,
)
from fleetframe.streaming import (
    alerts,
    catalog_sinks,
    chain,
    layers,
    live_feed,
    rollups,
    vehicles,
    windows,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        producer.produce_frames,
        producer.encode_roundtrip_error,
        chain.stream_decode_append,
        chain.stream_summary_upsert,
        chain.stream_verification_report,
        chain.stream_progress_metrics,
        catalog_sinks.stream_catalog_sinks,
        rollups.stream_summary_rollups,
        ingestion.batch_ingestion,
        ingestion.load_summary_table,
        analysis.analysis_report,
        analysis.overall_stats,
        analysis.speed_histogram,
        analysis.summary_rounded,
        analysis.latest_gps_points,
        analysis.rpm_speed_points,
        monitoring.monitoring_report,
        monitoring.metric_profile,
        monitoring.throughput_estimate,
        monitoring.fill_rates,
        status.table_status,
        end_to_end.end_to_end_run,
        decoding.decode_frames,
        decoding.latest_frames,
        decoding.decode_all_signals,
        decoding.decode_by_dictionary,
        decoding.unpack_wide_hex,
        quality.frame_quality,
        quality.frame_quarantine,
        quality.recover_glued_frames,
        quality.signal_range_violations,
        quality.unknown_id_census,
        quality.deduplicate_frames,
        senders.vehicle_frame_quality,
        senders.unlisted_senders,
        senders.wrong_clock_senders,
        alignment.align_by_key,
        alignment.align_as_of,
        alignment.align_positional,
        alignment.positional_alignment_audit,
        alignment.vehicle_fill_rates,
        alignment.resample_speed,
        incremental.incremental_wide_upsert,
        summaries.minute_summary,
        summaries.event_time_summaries,
        summaries.window_clock_comparison,
        summaries.summary_merge,
        summaries.compact_summary_changes,
        summaries.summary_full,
        summaries.summary_hourly_rollup,
        summaries.summary_gaps,
        compaction.compact_decoded_table,
        erasure.erase_vehicle_data,
        feed.sensor_counts,
        feed.ingest_rate,
        feed.shard_load,
        feed.arrival_lag_percentiles,
        feed.late_frame_loss,
        sensor_health.sensor_dropouts,
        sensor_health.stuck_sensor_runs,
        sensor_health.gps_jumps,
        trips.trip_segments,
        trips.idle_episodes,
        driving.harsh_driving_events,
        driving.driver_scores,
        driving.braking_event_context,
        driving.rpm_speed_correlation,
        fuel.refuel_events,
        fuel.smoothed_fuel_level,
        fuel.fuel_efficiency_by_model,
        fleet.fleet_daily_usage,
        fleet.vehicle_feature_table,
        fleet.battery_health_trend,
        wear.engine_load_cycles,
        drift.signal_drift,
        places.gps_density_grid,
        places.simplify_routes,
        places.stop_hotspots,
        estimates.approx_active_vehicles,
        estimates.approx_signal_quantiles,
        estimates.approx_heavy_senders,
        estimates.stratified_scatter_sample,
        layers.stream_land_raw,
        layers.stream_bronze_silver_gold,
        windows.stream_closed_windows,
        windows.stream_fleet_sliding_speed,
        windows.stream_trip_sessions,
        vehicles.stream_align_sensors,
        vehicles.stream_vehicle_state,
        alerts.stream_low_voltage_alerts,
        alerts.stream_rpm_anomalies,
        alerts.stream_braking_locations,
        live_feed.stream_low_latency_feed,
        patterns.driving_pattern_clusters,
        battery.battery_failure_model,
        fuel_use.fuel_use_model,
        anomalies.multivariate_anomaly_scores,
    )
}
