"""Runnable jobs: each reads the trace tables under one folder and returns its result DataFrame.

Every job takes ``(spark, root)``, where ``root`` holds ``<table>.parquet`` for each trace table.
Results are lazy DataFrames; callers decide whether to show, collect or write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans import evictions, machines, models, paths, resources, runs, workload
from fleetlens.session import job_folder
from fleetlens.sources import ingest
from fleetlens.sources import lines as raw_lines
from fleetlens.sources.tables import read_table
from fleetlens.streaming import capacity_history, ingest_stream, streams, task_state
from fleetlens.versions import read_latest, write_changed, write_version


def _me(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "machine_events")


def _je(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_events")


def _te(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_events")


def _tu(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_usage")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_event_lines")


# Ingest and warehouse ------------------------------------------------------------------------


def load_trace_tables(spark: SparkSession, root: str) -> DataFrame:
    """Writes the four deduplicated trace tables below the work folder and reports the counts."""
    return ingest.load_trace_tables(spark, root, job_folder(spark, "warehouse", root))


def clean_task_events(spark: SparkSession, root: str) -> DataFrame:
    """Writes task events without repeated rows and returns the written table."""
    return ingest.clean_task_events(spark, _te(spark, root), job_folder(spark, "clean_task_events", root))


def ingest_task_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parses raw lines, writes typed rows and the quarantine, and returns the typed rows."""
    out = job_folder(spark, "ingest_task_event_lines", root)
    ingest.write_ingested_lines(_lines(spark, root), out)
    return ingest.read_ingested(spark, out)


def quarantine_task_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parses raw lines, writes typed rows and the quarantine, and returns the quarantine."""
    out = job_folder(spark, "quarantine_task_event_lines", root)
    ingest.write_ingested_lines(_lines(spark, root), out)
    return ingest.read_quarantine(spark, out)


def substring_filter_drops(spark: SparkSession, root: str) -> DataFrame:
    return raw_lines.substring_filter_drops(_lines(spark, root))


def shard_task_events(spark: SparkSession, root: str) -> DataFrame:
    """Every shard of the raw task-event files, parsed into one typed table."""
    return raw_lines.shard_task_events(_lines(spark, root), None)


# Machines ------------------------------------------------------------------------------------


def cpu_capacity_distribution(spark: SparkSession, root: str) -> DataFrame:
    return machines.cpu_capacity_distribution(_me(spark, root))


def machines_by_current_cpu(spark: SparkSession, root: str) -> DataFrame:
    return machines.machines_by_current_cpu(_me(spark, root))


def machine_current_capacity(spark: SparkSession, root: str) -> DataFrame:
    return machines.machine_current_capacity(_me(spark, root))


def machine_capacity_history(spark: SparkSession, root: str) -> DataFrame:
    """Merges the machine log into the written capacity history and returns the table."""
    out = job_folder(spark, "machine_capacity_history", root)
    capacity_history.merge_all(spark, _me(spark, root), out)
    return capacity_history.current_history(spark, out)


def machine_event_histories(spark: SparkSession, root: str) -> DataFrame:
    return machines.machine_event_histories(_me(spark, root))


def whole_capacity_adds(spark: SparkSession, root: str) -> DataFrame:
    return machines.whole_capacity_adds(_me(spark, root))


def trace_end_time(spark: SparkSession, root: str) -> DataFrame:
    return machines.trace_end_time(_me(spark, root))


def machine_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    return machines.machine_lifetimes(_me(spark, root))


def machine_outages(spark: SparkSession, root: str) -> DataFrame:
    return machines.machine_outages(_me(spark, root))


def machine_outages_ordinal(spark: SparkSession, root: str) -> DataFrame:
    return machines.machine_outages_ordinal(_me(spark, root))


def machine_downtime_ratio(spark: SparkSession, root: str) -> DataFrame:
    return machines.machine_downtime_ratio(_me(spark, root))


def machine_power_loss(spark: SparkSession, root: str) -> DataFrame:
    return machines.machine_power_loss(_me(spark, root))


def fleet_power_loss(spark: SparkSession, root: str) -> DataFrame:
    return machines.fleet_power_loss(_me(spark, root))


def maintenance_by_cpu(spark: SparkSession, root: str) -> DataFrame:
    return machines.maintenance_by_cpu(_me(spark, root))


def maintenance_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return machines.maintenance_by_platform(_me(spark, root))


def mean_power_loss(spark: SparkSession, root: str) -> DataFrame:
    return machines.mean_power_loss(_me(spark, root))


def maintenance_by_cpu_halving(spark: SparkSession, root: str) -> DataFrame:
    return machines.maintenance_by_cpu_halving(_me(spark, root))


def fleet_capacity_timeline(spark: SparkSession, root: str) -> DataFrame:
    return machines.fleet_capacity_timeline(_me(spark, root))


def validate_machine_events(spark: SparkSession, root: str) -> DataFrame:
    return machines.validate_machine_events(_me(spark, root))


# Workload ------------------------------------------------------------------------------------


def job_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return workload.job_class_distribution(_je(spark, root))


def task_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return workload.task_class_distribution(_te(spark, root))


def job_abort_rate(spark: SparkSession, root: str) -> DataFrame:
    return workload.job_abort_rate(_je(spark, root))


def task_abort_rate(spark: SparkSession, root: str) -> DataFrame:
    return workload.task_abort_rate(_te(spark, root))


def total_evictions(spark: SparkSession, root: str) -> DataFrame:
    return workload.total_evictions(_te(spark, root))


def sampled_task_abort_rate(spark: SparkSession, root: str) -> DataFrame:
    return workload.sampled_task_abort_rate(_te(spark, root))


def job_locality_rate(spark: SparkSession, root: str) -> DataFrame:
    return workload.job_locality_rate(_te(spark, root))


def single_machine_jobs(spark: SparkSession, root: str) -> DataFrame:
    return workload.single_machine_jobs(_te(spark, root))


def multi_task_locality_rate(spark: SparkSession, root: str) -> DataFrame:
    return workload.multi_task_locality_rate(_te(spark, root))


def job_placement_summary(spark: SparkSession, root: str) -> DataFrame:
    return workload.job_placement_summary(_te(spark, root))


def job_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return workload.job_outcomes(_je(spark, root))


def job_runtime_by_class(spark: SparkSession, root: str) -> DataFrame:
    return workload.job_runtime_by_class(_je(spark, root))


def task_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return workload.task_outcomes(_te(spark, root))


def task_reschedule_distribution(spark: SparkSession, root: str) -> DataFrame:
    return workload.task_reschedule_distribution(_te(spark, root))


def task_last_class_eviction(spark: SparkSession, root: str) -> DataFrame:
    return workload.task_last_class_eviction(_te(spark, root))


def user_workload_summary(spark: SparkSession, root: str) -> DataFrame:
    return workload.user_workload_summary(_te(spark, root))


def approx_top_users_by_cpu(spark: SparkSession, root: str) -> DataFrame:
    return workload.top_users_by_cpu(_te(spark, root))


def scheduling_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return workload.scheduling_delay_percentiles(_te(spark, root))


def approx_scheduling_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return workload.approx_scheduling_delay_quantiles(_te(spark, root))


def job_task_failure_spread(spark: SparkSession, root: str) -> DataFrame:
    return workload.job_task_failure_spread(_te(spark, root))


def job_wait_to_first_schedule(spark: SparkSession, root: str) -> DataFrame:
    return workload.job_wait_to_first_schedule(_je(spark, root))


def user_resubmission_patterns(spark: SparkSession, root: str) -> DataFrame:
    return workload.user_resubmission_patterns(_je(spark, root))


def task_restart_delay(spark: SparkSession, root: str) -> DataFrame:
    return workload.task_restart_delay(_te(spark, root))


def task_runtime_by_class(spark: SparkSession, root: str) -> DataFrame:
    return workload.task_runtime_by_class(_te(spark, root))


def task_migration_components(spark: SparkSession, root: str) -> DataFrame:
    return workload.task_migration_components(_te(spark, root))


def hourly_task_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return workload.hourly_task_event_counts(_te(spark, root))


# Evictions -----------------------------------------------------------------------------------


def task_eviction_by_class(spark: SparkSession, root: str) -> DataFrame:
    return evictions.task_eviction_by_class(_te(spark, root))


def job_eviction_by_class_halving(spark: SparkSession, root: str) -> DataFrame:
    return evictions.job_eviction_by_class_halving(_te(spark, root))


def eviction_by_class_priority_event_weighted(spark: SparkSession, root: str) -> DataFrame:
    return evictions.eviction_by_class_priority_event_weighted(_te(spark, root))


def eviction_by_class_priority(spark: SparkSession, root: str) -> DataFrame:
    return evictions.eviction_by_class_priority(_te(spark, root))


def eviction_by_capacity_event_weighted(spark: SparkSession, root: str) -> DataFrame:
    return evictions.eviction_by_capacity_event_weighted(_me(spark, root), _te(spark, root))


def eviction_by_capacity(spark: SparkSession, root: str) -> DataFrame:
    return evictions.eviction_by_capacity(_me(spark, root), _te(spark, root))


def machine_peak_counts(spark: SparkSession, root: str) -> DataFrame:
    return evictions.machine_peak_counts(_tu(spark, root), _te(spark, root))


def evictions_by_peak_count(spark: SparkSession, root: str) -> DataFrame:
    return evictions.evictions_by_peak_count(_tu(spark, root), _te(spark, root))


def peak_eviction_correlation(spark: SparkSession, root: str) -> DataFrame:
    return evictions.peak_eviction_correlation(_tu(spark, root), _te(spark, root))


def preemption_evictions(spark: SparkSession, root: str) -> DataFrame:
    return evictions.preemption_evictions(_te(spark, root))


def peaks_before_evictions(spark: SparkSession, root: str) -> DataFrame:
    return evictions.peaks_before_evictions(_te(spark, root), _tu(spark, root))


def eviction_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    return evictions.eviction_rate_by_day(_te(spark, root))


def machine_eviction_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return evictions.machine_eviction_hotspots(_me(spark, root), _te(spark, root), _tu(spark, root))


def schedules_by_peak_count_halving(spark: SparkSession, root: str) -> DataFrame:
    return evictions.schedules_by_peak_count_halving(_tu(spark, root), _te(spark, root))


# Resources -----------------------------------------------------------------------------------


def machine_committed_requests(spark: SparkSession, root: str) -> DataFrame:
    return resources.machine_committed_requests(_te(spark, root))


def overcommit_rate(spark: SparkSession, root: str) -> DataFrame:
    return resources.overcommit_rate(_me(spark, root), _te(spark, root))


def overcommitted_machines(spark: SparkSession, root: str) -> DataFrame:
    return resources.overcommitted_machines(_me(spark, root), _te(spark, root))


def user_overcommit_exposure(spark: SparkSession, root: str) -> DataFrame:
    return resources.user_overcommit_exposure(_me(spark, root), _te(spark, root))


def task_request_usage_pairs(spark: SparkSession, root: str) -> DataFrame:
    return resources.task_request_usage_pairs(_te(spark, root), _tu(spark, root))


def top_requested_samples(spark: SparkSession, root: str) -> DataFrame:
    return resources.top_requested_samples(_te(spark, root), _tu(spark, root))


def top_used_samples(spark: SparkSession, root: str) -> DataFrame:
    return resources.top_used_samples(_te(spark, root), _tu(spark, root))


def top_tasks_requested(spark: SparkSession, root: str) -> DataFrame:
    return resources.top_tasks_requested(_te(spark, root), _tu(spark, root))


def top_tasks_used(spark: SparkSession, root: str) -> DataFrame:
    return resources.top_tasks_used(_te(spark, root), _tu(spark, root))


def top_k_request_usage_overlap(spark: SparkSession, root: str) -> DataFrame:
    return resources.top_k_request_usage_overlap(_te(spark, root), _tu(spark, root))


def request_usage_correlation(spark: SparkSession, root: str) -> DataFrame:
    return resources.request_usage_correlation(_te(spark, root), _tu(spark, root))


def task_usage_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return resources.task_usage_efficiency(_te(spark, root), _tu(spark, root))


def machine_load_hourly(spark: SparkSession, root: str) -> DataFrame:
    return resources.machine_load_hourly(_tu(spark, root), _me(spark, root))


def machine_utilization(spark: SparkSession, root: str) -> DataFrame:
    return resources.machine_utilization(_tu(spark, root), _me(spark, root))


def approx_cpu_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return resources.approx_cpu_rate_quantiles(_tu(spark, root))


def approx_distinct_tasks_per_machine(spark: SparkSession, root: str) -> DataFrame:
    return resources.approx_distinct_tasks_per_machine(_tu(spark, root))


def validate_task_events(spark: SparkSession, root: str) -> DataFrame:
    return resources.validate_task_events(_te(spark, root))


def validate_task_usage(spark: SparkSession, root: str) -> DataFrame:
    return resources.validate_task_usage(_tu(spark, root), _te(spark, root))


# Task runs ------------------------------------------------------------------------------------


def task_runs(spark: SparkSession, root: str) -> DataFrame:
    """Writes every run of every task with its usage, for later jobs, and returns the written table."""
    out = job_folder(spark, "task_runs", root)
    write_version(runs.task_runs(_te(spark, root), _tu(spark, root)), out)
    return read_latest(spark, out)


def cpu_time_by_ending(spark: SparkSession, root: str) -> DataFrame:
    return runs.cpu_time_by_ending(task_runs(spark, root))


def machine_overcommitted_time(spark: SparkSession, root: str) -> DataFrame:
    return runs.machine_overcommitted_time(task_runs(spark, root), _te(spark, root), _me(spark, root))


def interference_suspects(spark: SparkSession, root: str) -> DataFrame:
    return runs.interference_suspects(_tu(spark, root))


def request_right_sizing(spark: SparkSession, root: str) -> DataFrame:
    return runs.request_right_sizing(_je(spark, root), _te(spark, root), _tu(spark, root))


def machine_failure_precursors(spark: SparkSession, root: str) -> DataFrame:
    return runs.machine_failure_precursors(_me(spark, root), _tu(spark, root), _te(spark, root))


def daily_cluster_report(spark: SparkSession, root: str) -> DataFrame:
    """Brings the written report up to date with all rows, late ones included, and returns it."""
    out = job_folder(spark, "daily_cluster_report", root)
    write_changed(runs.daily_cluster_report(_te(spark, root), _tu(spark, root), _me(spark, root)), out, "day")
    return read_latest(spark, out)


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return runs.user_sessions(_je(spark, root))


def job_stragglers(spark: SparkSession, root: str) -> DataFrame:
    return runs.job_stragglers(_te(spark, root))


def user_chargeback(spark: SparkSession, root: str) -> DataFrame:
    """Brings the written bill up to date and returns it; the same input leaves it as it is."""
    out = job_folder(spark, "user_chargeback", root)
    write_changed(runs.user_chargeback(_tu(spark, root), _je(spark, root), _te(spark, root)), out, "user_name", "day")
    return read_latest(spark, out)


def frequent_task_paths(spark: SparkSession, root: str) -> DataFrame:
    return paths.frequent_task_paths(_te(spark, root))


# Maintained tables and streams ----------------------------------------------------------------


def task_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merges the task log into the task-state table (re-merging is a no-op) and returns it."""
    out = job_folder(spark, "task_state_upsert", root)
    task_state.merge_all(spark, _te(spark, root), out)
    return task_state.current_task_state(spark, out)


def streaming_task_state(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, "streaming_task_state", root)
    return task_state.stream_task_state(spark, streams.table_stream(spark, root, "task_events"), out)


def streaming_eviction_counts(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, "streaming_eviction_counts", root)
    return streams.stream_eviction_counts(spark, streams.table_stream(spark, root, "task_events"), out)


def streaming_machine_usage_hourly(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, "streaming_machine_usage_hourly", root)
    return streams.stream_machine_usage_hourly(spark, streams.table_stream(spark, root, "task_usage"), out)


def streaming_job_abort_rate(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, "streaming_job_abort_rate", root)
    return streams.stream_job_abort_rate(spark, streams.table_stream(spark, root, "job_events"), out)


def streaming_overcommit_alerts(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, "streaming_overcommit_alerts", root)
    capacity = machines.machine_current_capacity(_me(spark, root))
    return streams.stream_overcommit_alerts(spark, streams.table_stream(spark, root, "task_events"), capacity, out)


def streaming_unplaced_tasks(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, "streaming_unplaced_tasks", root)
    return streams.stream_unplaced_tasks(spark, streams.table_stream(spark, root, "task_events"), out)


def incremental_ingest_task_event_lines(spark: SparkSession, root: str) -> DataFrame:
    out = job_folder(spark, "incremental_ingest_task_event_lines", root)
    return ingest_stream.stream_ingest_lines(spark, streams.table_stream(spark, root, "task_event_lines"), out)


# Models -----------------------------------------------------------------------------------------


def eviction_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return models.eviction_risk_model(_te(spark, root), _me(spark, root))


def job_outcome_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.job_outcome_forecast(_je(spark, root), _te(spark, root))


def usage_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.usage_profile_clusters(_tu(spark, root))
