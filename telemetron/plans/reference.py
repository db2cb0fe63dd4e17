"""Reference SQL (DuckDB dialect) stating what some jobs return, for testing them.

Each file in ``sql/`` is named for what it computes and reads the raw tables as views
named ``metric_updates``, ``event_log``, ``metric_csv`` and ``executor_inventory``.  The
report time is the close of the test window, 2026-03-02 06:00 UTC.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

#: Job name -> reference SQL file stem, for jobs whose result SQL can state exactly.
JOB_SQL = {
    "gauge_values": "gauge_values",
    "counter_values": "counter_values",
    "histogram_summaries": "histogram_summaries",
    "histogram_summaries_compat": "histogram_summaries_compat",
    "meter_rates": "meter_rates",
    "timer_summaries": "timer_summaries",
    "timer_summaries_fine_units": "timer_summaries_fine_units",
    "executor_task_time_profile": "executor_task_time_profile",
    "split_metric_names": "split_metric_names",
    "executor_hosts": "executor_hosts",
    "metrics_with_host": "metrics_with_host",
    "metrics_without_context": "metrics_without_context",
    "metric_key_collisions": "metric_key_collisions",
    "series_inventory": "series_inventory",
    "idle_series": "idle_series",
    "late_metric_updates": "late_metric_updates",
    "metric_update_duplicates": "metric_update_duplicates",
    "driver_timing_updates": "driver_timing_updates",
    "read_metric_csv": "read_metric_csv",
    "read_event_log": "read_event_log",
    "event_log_rejects": "event_log_rejects",
    "select_events": "select_events",
    "build_app_context": "build_app_context",
    "route_events": "route_events",
    "route_events_compat": "route_events_compat",
    "events_with_app_context": "events_with_app_context",
    "format_timestamps": "format_timestamps",
    "format_timestamps_compat": "format_timestamps_compat",
    "stage_time_fallbacks": "stage_time_fallbacks",
    "event_counts_by_minute": "event_counts_by_minute",
    "executor_lifetimes": "executor_lifetimes",
    "job_outcomes": "job_outcomes",
    "failed_task_reasons": "failed_task_reasons",
    "task_durations_by_executor": "task_durations_by_executor",
    "executor_memory_peaks": "executor_memory_peaks",
    "metric_csv_rejects": "metric_csv_rejects",
    "latest_metric_snapshots": "latest_metric_snapshots",
    "meter_rates_from_registration": "meter_rates_from_registration",
    "histogram_summaries_decayed": "histogram_summaries_decayed",
    "timer_summaries_decayed": "timer_summaries_decayed",
    "metric_report": "metric_report",
    "assign_batches": "assign_batches",
    "assign_batches_compat": "assign_batches_compat",
}


def reference_sql(stem: str) -> str:
    return (SQL_DIR / f"{stem}.sql").read_text()
