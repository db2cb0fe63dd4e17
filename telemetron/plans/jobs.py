"""End-to-end jobs over a folder of telemetry tables.

Every job takes ``(spark, folder)`` -- ``folder`` holds ``metric_updates``,
``event_log``, ``metric_csv`` and ``executor_inventory`` as Parquet -- and returns a
DataFrame.  Metric reports are valued as of ``as_of``; by default that is the end of the
UTC hour of the latest update, i.e. the close of the telemetry window being replayed.
Jobs that write (document table, bulk files) put their output in a fresh folder under
the session's checkpoint folder unless given ``out``, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.functions.units import convert_units
from telemetron.operators import batches as bt
from telemetron.operators import context as cx
from telemetron.operators import costs as cs
from telemetron.operators import diagnostics as dg
from telemetron.operators import documents as dc
from telemetron.operators import event_views as vw
from telemetron.operators import events as ev
from telemetron.operators import intervals as iv
from telemetron.operators import metrics as mt
from telemetron.operators.report import metric_report as build_report
from telemetron.operators.report import report_over_window as build_window_reports
from telemetron.functions.names import name_parts
from telemetron.operators.updates import KINDS, counted_updates, filter_metrics as select_updates
from telemetron.session import scratch_path
from telemetron.sinks import bulk as bk
from telemetron.sinks import index as ix
from telemetron.sinks.quarantine import quarantine
from telemetron.sources import bulk_files as bf
from telemetron.sources import event_log as el
from telemetron.sources import metric_csv as mc
from telemetron.sources import tables as tb

DECAY = mt.DEFAULT_DECAY
#: Reporter value conversion that also scales histogram values (ns -> ms).
COMPAT_HISTOGRAM_SCALE = 1_000_000.0


def report_time(updates: DataFrame):
    """The close of the telemetry window: the end of the UTC hour of the latest update."""
    latest = updates.agg(F.max("ts").alias("m")).select(  # on the number: some zones are half an hour off
        F.timestamp_seconds(F.expr("(unix_seconds(m) div 3600 + 1) * 3600")).alias("t")).first()
    return latest["t"]


def _updates(spark, folder, as_of):
    updates = tb.metric_updates(spark, folder)
    return updates, (as_of if as_of is not None else report_time(updates))


def _hosts(spark, folder):
    return cx.executor_hosts(tb.executor_inventory(spark, folder))


# ---------------------------------------------------------------- metric values

def gauge_values(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Latest reading of every gauge series."""
    updates, as_of = _updates(spark, folder, as_of)
    return mt.gauge_values(updates, as_of)


def counter_values(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Running total of every counter series."""
    updates, as_of = _updates(spark, folder, as_of)
    return mt.counter_values(updates, as_of)


def histogram_summaries(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Equal-weight distribution of every histogram series."""
    updates, as_of = _updates(spark, folder, as_of)
    return mt.histogram_summaries(updates, as_of)


def histogram_summaries_decayed(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Forward-decayed distribution of every histogram series (recent values weigh more)."""
    updates, as_of = _updates(spark, folder, as_of)
    return mt.histogram_summaries(updates, as_of, decay=DECAY)


def histogram_summaries_compat(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Histogram distributions with every value statistic divided by one million."""
    updates, as_of = _updates(spark, folder, as_of)
    return mt.histogram_summaries(updates, as_of, scale=COMPAT_HISTOGRAM_SCALE)


def meter_rates(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Marks and moving rates of every meter series."""
    updates, as_of = _updates(spark, folder, as_of)
    return mt.meter_rates(updates, as_of)


def meter_rates_from_registration(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Meter rates measured from each process's inventory registration."""
    updates, as_of = _updates(spark, folder, as_of)
    hosts = _hosts(spark, folder)
    meters = counted_updates(updates, as_of, kinds=["meter"]).where(F.col("value").isNotNull())
    first = meters.groupBy("name").agg(F.min("ts").alias("_first"))
    app, executor, _ = name_parts(F.col("name"))
    registered = hosts.select(F.col("application_id").alias("_app"), F.col("executor_id").alias("_exec"),
                              "registered_at")
    started = (first.withColumns({"_app": app, "_exec": executor}).join(registered, ["_app", "_exec"], "left")
               .select("name", F.when(F.col("registered_at").isNotNull() & (F.col("registered_at") <= F.col("_first")),
                                      F.col("registered_at")).otherwise(F.col("_first")).alias("started_at")))
    return mt.meter_rates(updates, as_of, started=started)


def timer_summaries(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Calls, rates and millisecond durations of every timer series."""
    updates, as_of = _updates(spark, folder, as_of)
    return mt.timer_summaries(updates, as_of)


def timer_summaries_decayed(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Timer summaries with forward-decayed duration statistics."""
    updates, as_of = _updates(spark, folder, as_of)
    return mt.timer_summaries(updates, as_of, decay=DECAY)


def timer_summaries_fine_units(spark: SparkSession, folder: str, as_of=None,
                               rate_unit: str = "minutes", duration_unit: str = "microseconds") -> DataFrame:
    """Timer summaries with durations in microseconds and rates per minute."""
    updates, as_of = _updates(spark, folder, as_of)
    return convert_units(mt.timer_summaries(updates, as_of), rate_unit=rate_unit, duration_unit=duration_unit)


def executor_task_time_profile(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Task run-time distribution and recent task rate of every executor, with its host."""
    updates, as_of = _updates(spark, folder, as_of)
    return mt.executor_task_time_profile(updates, _hosts(spark, folder), as_of)


def metric_report(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """One report of all five kinds under one timestamp, in reporter order."""
    updates, as_of = _updates(spark, folder, as_of)
    return build_report(updates, as_of)


def report_over_window(spark: SparkSession, folder: str, start=None, as_of=None) -> DataFrame:
    """A report over every hour's updates alone, or over one window from ``start`` to ``as_of``."""
    return build_window_reports(tb.metric_updates(spark, folder), start, as_of)


def sampled_histogram_quantiles(spark: SparkSession, folder: str, as_of=None, accuracy: int = 1000) -> DataFrame:
    """Median, p95 and p99 of histograms and timers from a bounded mergeable sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per series whose rank error is
    at most ``1 / accuracy``; its partial summaries merge map-side, so the hot series is
    never gathered, and every estimate is one of the series' own values.
    """
    updates, as_of = _updates(spark, folder, as_of)
    rows = counted_updates(updates, as_of, kinds=["histogram", "timer"]).where(F.col("value").isNotNull())
    sketch = rows.groupBy("name", "kind").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    scale = F.when(F.col("kind") == "timer", F.lit(mt.NANOS_PER_MILLI)).otherwise(F.lit(1.0))
    return sketch.select("name", "kind", "count", *[(F.col("_q")[i] / scale).alias(c)
                                                    for i, c in enumerate(("p50", "p95", "p99"))])


def periodic_reports(spark: SparkSession, folder: str, until=None, period_seconds: int = 10) -> DataFrame:
    """Replay the periodic reporter over the telemetry window, every ``period_seconds``.

    Ticks run from one period after the start of the hour of the first update up to
    ``until`` (default: the end of the hour of the latest update), inclusive.
    """
    from telemetron.operators.periodic import periodic_reports as replay

    updates = tb.metric_updates(spark, folder)
    until = until if until is not None else report_time(updates)
    first = updates.agg(F.min("ts").alias("m")).select(  # the hour in UTC, as in report_time
        F.timestamp_seconds(F.expr(f"unix_seconds(m) div 3600 * 3600 + {int(period_seconds)}")).alias("t")).first()["t"]
    return replay(updates, first, until, period_seconds)


# ---------------------------------------------------------------- metric names and quality

def split_metric_names(spark: SparkSession, folder: str) -> DataFrame:
    """Application id, executor id and flattened key of every distinct metric name."""
    return cx.split_metric_names(tb.metric_updates(spark, folder))


def executor_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """The current registration of every application's driver and executors."""
    return _hosts(spark, folder)


def metrics_with_host(spark: SparkSession, folder: str) -> DataFrame:
    """Every metric name with the host and application name it reports from."""
    return cx.metrics_with_host(cx.split_metric_names(tb.metric_updates(spark, folder)), _hosts(spark, folder))


def executor_memory_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Peak heap and RSS of every driver and executor, for right-sizing."""
    return cx.executor_memory_peaks(tb.metric_updates(spark, folder), _hosts(spark, folder))


def metrics_without_context(spark: SparkSession, folder: str) -> DataFrame:
    """Metric names whose process never registered in the inventory."""
    return cx.metrics_without_context(tb.metric_updates(spark, folder), tb.executor_inventory(spark, folder))


def metric_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw names of one process that would overwrite each other's document key."""
    return cx.metric_key_collisions(cx.split_metric_names(tb.metric_updates(spark, folder)))


def driver_timing_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The raw timer and histogram updates reported by driver processes."""
    return select_updates(tb.metric_updates(spark, folder), kinds={"timer", "histogram"}, pattern=r"\.driver\.")


def metric_update_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence numbers delivered more than once, and whether the copies agree."""
    return dg.metric_update_duplicates(tb.metric_updates(spark, folder))


def series_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every series with its identity, volume, null readings and time span."""
    return dg.series_inventory(tb.metric_updates(spark, folder))


def idle_series(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Series without an update in the ten minutes before the report time."""
    updates, as_of = _updates(spark, folder, as_of)
    return dg.idle_series(updates, as_of)


def late_metric_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Updates taken more than a minute before the newest reading delivered earlier."""
    return dg.late_metric_updates(tb.metric_updates(spark, folder))


# ---------------------------------------------------------------- event logs

def _events(spark, folder):
    return el.parsed_events(tb.event_log_lines(spark, folder), persist=True)


def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable listener event with its log, position, type and JSON."""
    return el.read_event_log(tb.event_log_lines(spark, folder))


def event_log_rejects(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """Quarantine every event-log line that is not a readable listener event; return the table."""
    return quarantine(el.event_log_rejects(tb.event_log_lines(spark, folder)), _out(spark, rejects, "event-log-rejects"))


def select_events(spark: SparkSession, folder: str) -> DataFrame:
    """The listener events that become documents."""
    return ev.select_events(_events(spark, folder)).select(*el.EVENT_COLUMNS)


def build_app_context(spark: SparkSession, folder: str) -> DataFrame:
    """Application identity and driver/executor hosts of every logged application."""
    return ev.build_app_context(_events(spark, folder))


def _routed(spark, folder, compat=False):
    events = _events(spark, folder)
    return ev.route_events(events, ev.build_app_context(events), compat=compat)


def route_events(spark: SparkSession, folder: str) -> DataFrame:
    """Label, time, host and executor of every kept event."""
    return _routed(spark, folder).select(*ev.ROUTE_COLUMNS)


def route_events_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Routing with the misspelt stage-completion label."""
    return _routed(spark, folder, compat=True).select(*ev.ROUTE_COLUMNS)


def drop_event_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Kept events with the Properties map removed from job and stage submissions."""
    return ev.drop_event_properties(ev.select_events(_events(spark, folder))).select(*el.EVENT_COLUMNS)


def events_with_app_context(spark: SparkSession, folder: str) -> DataFrame:
    """Routed events stamped with their application id and name."""
    return _routed(spark, folder).select(*ev.ROUTE_COLUMNS, "applicationId", "applicationName")


def format_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Document timestamp text of every routed event."""
    return ev.format_timestamps(_routed(spark, folder))


def format_timestamps_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Document timestamp text with the week-based year."""
    return ev.format_timestamps(_routed(spark, folder), compat=True)


def stage_time_fallbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Stage events whose own time was missing, with the substituted time."""
    return vw.stage_time_fallbacks(_routed(spark, folder))


def event_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept event as an index document."""
    events = _events(spark, folder)
    return ev.event_documents(events, ev.build_app_context(events))


def _parsed_documents(spark, folder):
    events = _events(spark, folder)
    return ev.event_documents(events, ev.build_app_context(events), keep_parsed=True)


def event_counts_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Event documents per application, label and UTC minute."""
    return vw.event_counts_by_minute(event_documents(spark, folder))


def executor_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Host, lifetime and removal reason of every executor of every logged application."""
    return vw.executor_lifetimes(_parsed_documents(spark, folder))


def task_durations_by_executor(spark: SparkSession, folder: str) -> DataFrame:
    """Finished-task counts, failures and durations per executor."""
    return vw.task_durations_by_executor(_parsed_documents(spark, folder))


def job_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every job with its submission, completion, result and duration."""
    return vw.job_outcomes(_parsed_documents(spark, folder))


def executor_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """How busy every executor's cores were, minute by minute, idle minutes included."""
    return iv.executor_utilisation(_parsed_documents(spark, folder))


def job_gauge_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every job, the highest reading of each of its application's numeric gauges while it ran."""
    return iv.job_gauge_peaks(job_outcomes(spark, folder), tb.metric_updates(spark, folder))


def stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage attempt with its times, duration and number of tasks."""
    return vw.stage_durations(_parsed_documents(spark, folder))


def application_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One overview row for each application: life span, executors, jobs, tasks and their work."""
    return vw.application_summaries(_parsed_documents(spark, folder))


def slow_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """How much slower than usual tasks run on each host, and how many fail there."""
    return vw.slow_hosts(_parsed_documents(spark, folder))


def stage_task_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage attempt's slowest task against its typical one, in time and in data."""
    return cs.stage_task_skew(_parsed_documents(spark, folder))


def sql_query_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Duration, jobs, tasks, failures and bytes of every SQL query of every application."""
    events = _events(spark, folder)
    return cs.sql_query_costs(events, ev.build_app_context(events))


def application_time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every application's time with tasks, waiting for tasks and on the driver alone."""
    docs = _parsed_documents(spark, folder)
    return iv.application_time_split(docs, vw.job_outcomes(docs))


def application_run_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Every finished run of a recurring application against its earlier runs."""
    return cs.application_run_trend(application_summaries(spark, folder))


def task_failure_context(spark: SparkSession, folder: str) -> DataFrame:
    """For every failed task, the latest reading of each gauge of its executor before it failed."""
    return iv.task_failure_context(_parsed_documents(spark, folder), tb.metric_updates(spark, folder))


def failed_task_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Failed and killed tasks by application, reason and exception class."""
    return vw.failed_task_reasons(_parsed_documents(spark, folder))


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk batch and position of every event document."""
    return bt.assign_batches(event_documents(spark, folder))


def assign_batches_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk batches as a sender with a post-increment size test cuts them (1002 documents)."""
    return bt.assign_batches(event_documents(spark, folder), max_docs=bt.COMPAT_MAX_DOCS)


# ---------------------------------------------------------------- CSV metrics sink

def read_metric_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed snapshot rows of every CSV metrics-sink file."""
    return mc.read_metric_csv(tb.metric_csv_lines(spark, folder))


def metric_csv_rejects(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """Quarantine CSV metrics-sink lines that cannot become snapshot rows, with the reason; return the table."""
    return quarantine(mc.metric_csv_rejects(tb.metric_csv_lines(spark, folder)), _out(spark, rejects, "metric-csv-rejects"))


def latest_metric_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The current value board: the latest CSV snapshot of every metric."""
    return mc.latest_metric_snapshots(read_metric_csv(spark, folder))


def metric_rollup_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """The cumulative CSV snapshots as one row for each metric and minute, with the minute's increase."""
    return mc.metric_rollup_by_minute(read_metric_csv(spark, folder))


# ---------------------------------------------------------------- documents

def metric_documents(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """One report's rows as index documents."""
    updates, as_of = _updates(spark, folder, as_of)
    report = build_report(updates, as_of)
    return dc.metric_documents_with_hosts(report, _hosts(spark, folder))

def csv_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid CSV snapshot line as a metric document (``seq`` is its line number)."""
    snapshots = read_metric_csv(spark, folder)
    return dc.metric_documents_with_hosts(snapshots, _hosts(spark, folder), seq=F.col("line_no"))


def all_documents(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Event documents plus the metric documents of one report."""
    return event_documents(spark, folder).unionByName(metric_documents(spark, folder, as_of))


def to_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk action and document lines of every document, typed by metric."""
    return dc.to_bulk(all_documents(spark, folder))


def to_bulk_untyped(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk lines without document types."""
    return dc.to_bulk(all_documents(spark, folder), typed=False)


def field_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Every field path of the document corpus with its index type."""
    return dc.field_mappings(dc.to_bulk(all_documents(spark, folder)))


def _out(spark, out, name):
    return out if out is not None else scratch_path(spark, name)


def write_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append event and metric documents to a document table; return the table."""
    path = _out(spark, out, "index")
    ix.write_index(all_documents(spark, folder), path)
    return ix.read_index(spark, path)


def document_volume_by_day(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Documents per UTC day, application and document type of the written table."""
    return dc.document_volume_by_day(write_index(spark, folder, out))


def event_log_to_index(spark: SparkSession, folder: str, out: str | None = None,
                       rejects: str | None = None) -> DataFrame:
    """Load all event logs into the document table; return the table; bad lines go to ``rejects``."""
    event_log_rejects(spark, folder, rejects)
    path = _out(spark, out, "index")
    ix.write_index(event_documents(spark, folder), path)
    return ix.read_index(spark, path)


def metric_csv_to_index(spark: SparkSession, folder: str, out: str | None = None,
                        rejects: str | None = None) -> DataFrame:
    """Load all CSV metrics-sink snapshots into the document table; return the table; bad lines go to ``rejects``."""
    metric_csv_rejects(spark, folder, rejects)
    path = _out(spark, out, "index")
    ix.write_index(csv_documents(spark, folder), path)
    return ix.read_index(spark, path)


def metric_updates_report_to_index(spark: SparkSession, folder: str, out: str | None = None,
                                   as_of=None) -> DataFrame:
    """Append one report's metric documents to the document table; return the table."""
    path = _out(spark, out, "index")
    ix.write_index(metric_documents(spark, folder, as_of), path)
    return ix.read_index(spark, path)


def _event_batches(spark, folder, max_docs=bt.MAX_DOCS):
    bulk = dc.to_bulk(event_documents(spark, folder), keep=("timestamp",))
    return bt.event_bulk_batches(bulk, max_docs=max_docs)


def _report_batches(spark, folder, as_of=None):
    updates, as_of = _updates(spark, folder, as_of)
    report = build_report(updates, as_of)
    docs = dc.metric_documents_with_hosts(report, _hosts(spark, folder), keep=("position",))
    bulk = dc.to_bulk(docs.withColumn("order", F.col("position")), keep=("executorId", "timestamp", "order"))
    return bt.metric_bulk_batches(bulk)


def _csv_batches(spark, folder):
    snapshots = read_metric_csv(spark, folder)
    docs = dc.metric_documents_with_hosts(snapshots, _hosts(spark, folder), seq=F.col("line_no"),
                               keep=("kind",))
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    bulk = dc.to_bulk(docs.withColumn("order", F.struct(rank.alias("k"), F.col("name").alias("n"))),
                      keep=("executorId", "timestamp", "order"))
    return bt.metric_bulk_batches(bulk)


def event_log_to_bulk_files(spark: SparkSession, folder: str, out: str | None = None,
                            rejects: str | None = None) -> DataFrame:
    """Event logs as bulk bodies batched by size, age and application end, one file each; bad lines go to ``rejects``."""
    event_log_rejects(spark, folder, rejects)
    return bk.write_bulk_files(_event_batches(spark, folder), _out(spark, out, "bulk"))


def metric_csv_to_bulk_files(spark: SparkSession, folder: str, out: str | None = None,
                             rejects: str | None = None) -> DataFrame:
    """CSV snapshots as one bulk body per process and report time, one file each; bad lines go to ``rejects``."""
    metric_csv_rejects(spark, folder, rejects)
    return bk.write_bulk_files(_csv_batches(spark, folder), _out(spark, out, "bulk"))


def metric_updates_report_to_bulk_files(spark: SparkSession, folder: str, out: str | None = None,
                                        as_of=None) -> DataFrame:
    """One report as one bulk body per reporting process, one file each."""
    return bk.write_bulk_files(_report_batches(spark, folder, as_of), _out(spark, out, "bulk"))


def configured_report_to_bulk_files(
        spark: SparkSession, folder: str, out: str | None = None, as_of=None, index: str = bt.DEFAULT_INDEX,
        timestamp_field: str = "timestamp", rate_unit: str = "seconds", duration_unit: str = "milliseconds") -> DataFrame:
    """One report as bulk bodies for an index, time member and units of the caller's choice.

    Returns the process of every body with its status.  Write other settings to another ``out``: a
    body that is there already is not written again.
    """
    updates, as_of = _updates(spark, folder, as_of)
    report = convert_units(build_report(updates, as_of), rate_unit=rate_unit, duration_unit=duration_unit)
    docs = dc.metric_documents_with_hosts(report, _hosts(spark, folder), keep=("position",), timestamp_field=timestamp_field)
    bulk = dc.to_bulk(docs.withColumn("order", F.col("position")), keep=("executorId", "timestamp", "order"),
                      timestamp_field=timestamp_field)
    process = ("applicationId", "executorId")
    written = bk.write_bulk_files(bt.metric_bulk_batches(bulk, index, keep=process), _out(spark, out, "bulk"), keep=process)
    return written.select(*process, "batch_id", "endpoint", "docs", "body", "status")


def telemetry_report_to_bulk_files(spark: SparkSession, folder: str, out: str | None = None, as_of=None) -> DataFrame:
    """One report for an index ``telemetry``: times in ``reportedAt``, rates a minute, durations in microseconds."""
    return configured_report_to_bulk_files(spark, folder, out, as_of, index="telemetry", timestamp_field="reportedAt",
                                           rate_unit="minutes", duration_unit="microseconds")


def bulk_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every event batch and one report's metric batches: ``batch_id, endpoint, docs, body``."""
    return _event_batches(spark, folder).unionByName(_report_batches(spark, folder))


def write_bulk_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Event batches and one report's metric batches written as bulk files, with statuses."""
    return bk.write_bulk_files(bulk_batches(spark, folder), _out(spark, out, "bulk"))


def restore_index(spark: SparkSession, bodies: str, out: str | None = None, rejects: str | None = None) -> DataFrame:
    """Load archived bulk bodies below ``bodies`` into a document table; return the table.

    Restores an index, or delivers what a server missed.  Unreadable records go to ``rejects``.
    """
    records = bf.read_bulk_records(spark, bodies)
    quarantine(bf.bulk_rejects(records), _out(spark, rejects, "bulk-rejects"))
    path = _out(spark, out, "index")
    ix.write_index(bf.bulk_documents(records), path)
    return ix.read_index(spark, path)


def deliver_bulk(spark: SparkSession, folder: str, send=None) -> DataFrame:
    """Hand every event and metric batch to ``send`` on the executors (files by default)."""
    batches = bulk_batches(spark, folder)
    return bk.deliver_bulk(batches, send) if send else bk.write_bulk_files(batches, _out(spark, None, "delivered"))
