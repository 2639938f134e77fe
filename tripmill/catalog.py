"""Registry of the built-in queries over a directory of the standard tables, keyed by name.

Each query takes ``(spark, tables_dir)``, returns a DataFrame and is described by its docstring.
"""

from tripmill.analytics import demand, estimates, fleet, flows
from tripmill.models import anomalies, duration, tariffs, tips, zone_demand
from tripmill.plans import (
    benchmark,
    clean_jobs,
    cleansing,
    compaction,
    corrections,
    exports,
    incremental,
    ingest,
    landing,
    python_jobs,
    python_rules,
    reissue,
    relabel,
    repair,
    steps,
    zone_lookup,
)
from tripmill.quality import (
    acceptance,
    deliveries,
    duplicates,
    plausibility,
    refunds,
    reissues,
)
from tripmill.runs import comparison, history, metrics
from tripmill.streaming import cutoff, monitors, parity, trips

_QUERIES = (
    clean_jobs.keyed_clean_job,
    clean_jobs.batch_clean_job,
    clean_jobs.profile_parity_job,
    benchmark.land_clean_compare_job,
    steps.require_columns,
    steps.positive_filter,
    steps.cleanse_keyed,
    steps.cleanse_scoped,
    steps.derive_features,
    steps.derive_features_batch,
    steps.stage_counts,
    landing.monthly_files_landing,
    incremental.incremental_clean_load,
    reissue.reissued_file_replace,
    corrections.corrections_upsert,
    zone_lookup.zone_lookup_upsert,
    zone_lookup.zone_csv_load,
    relabel.zone_relabel_backfill,
    repair.lost_trip_repair,
    compaction.output_compaction,
    exports.partitioned_export,
    exports.export_append,
    ingest.ingest_mixed_types,
    ingest.ingest_all_columns,
    ingest.period_select,
    ingest.local_time_features,
    cleansing.cleanse_text_times,
    cleansing.cleanse_filter_first,
    cleansing.dedup_by_key,
    cleansing.dedup_exact,
    cleansing.dedup_within_batch,
    cleansing.reject_quarantine,
    python_rules.speed_row_function,
    python_rules.speed_vector_function,
    python_rules.batch_function_cleanse,
    python_rules.batch_function_transform,
    python_jobs.implementation_parity,
    python_rules.function_overhead_benchmark,
    deliveries.schema_drift_report,
    deliveries.late_rows_by_file,
    deliveries.stage_counts_by_file,
    deliveries.column_profile,
    acceptance.delivery_acceptance,
    reissues.reissue_diff,
    duplicates.duplicate_key_conflicts,
    duplicates.dedup_gap_breakdown,
    duplicates.profile_row_diff,
    duplicates.resent_trip_clusters,
    refunds.refund_matching,
    plausibility.unmatched_locations,
    plausibility.route_speed_outliers,
    plausibility.distance_drift_by_file,
    comparison.run_comparison_job,
    comparison.run_step_table,
    metrics.run_report_load,
    metrics.run_totals_check,
    metrics.run_throughput,
    history.run_step_statistics,
    history.run_slowdown_alerts,
    history.run_scaling_fit,
    demand.zone_hour_demand,
    demand.hourly_speed_percentiles,
    demand.revenue_rollup,
    demand.daily_demand_trend,
    flows.borough_flow_matrix,
    flows.top_routes_by_borough,
    flows.zone_net_flow,
    flows.zone_flow_rank,
    flows.zone_fastest_paths,
    fleet.peak_concurrent_trips,
    fleet.next_pickup_wait,
    fleet.poolable_trips,
    estimates.approx_distinct_trips,
    estimates.approx_speed_quantiles,
    estimates.approx_heavy_routes,
    estimates.approx_rolling_routes,
    duration.duration_model,
    tariffs.fare_model,
    tips.tip_model,
    zone_demand.zone_demand_clusters,
    zone_demand.zone_demand_forecast,
    anomalies.trip_anomaly_scores,
    trips.stream_clean_enrich,
    trips.stream_key_dedup,
    trips.stream_corrections_upsert,
    monitors.stream_stage_counts,
    monitors.stream_zone_hour_counts,
    monitors.stream_sliding_speed,
    monitors.stream_zone_busy_periods,
    parity.stream_run_parity,
    cutoff.stream_late_trip_cutoff,
)

QUERIES = {query.__name__: query for query in _QUERIES}
