"""Operational views over event documents: volumes, executors, tasks, jobs and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetron.functions.timefmt import seconds_between
from telemetron.operators.events import PREFIX, STAGE_EVENTS
from telemetron.operators.quantiles import exact_quantiles


def _v(path: str, dtype: str):
    """A field of the event: from the parsed ``v`` column when present, else from ``payload``."""
    return F.try_variant_get(F.coalesce(F.col("v"), F.try_parse_json(F.col("payload"))), path, dtype)


def _parsed(docs: DataFrame) -> DataFrame:
    return docs if "v" in docs.columns else docs.withColumn("v", F.try_parse_json(F.col("payload")))


def event_counts_by_minute(docs: DataFrame) -> DataFrame:
    """Documents per application, label and UTC minute (a null timestamp is its own minute)."""
    return (docs.groupBy("applicationId", F.col("name").alias("label"),
                         F.date_trunc("minute", F.col("timestamp")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("events")))


def executor_lifetimes(docs: DataFrame) -> DataFrame:
    """Host, add and remove times, removal reason and lifetime of every executor."""
    docs = _parsed(docs)
    events = docs.where(F.col("name").isin("executorAdded", "executorRemoved"))
    added = F.col("name") == "executorAdded"
    removed = F.col("name") == "executorRemoved"
    host = _v("$['Executor Info'].Host", "string")
    reason = _v("$['Removed Reason']", "string")
    grouped = events.groupBy("applicationId", "executorId").agg(
        F.max(F.when(added, F.struct("seq", host.alias("host")))).alias("_add"),
        F.min(F.when(added, F.col("timestamp"))).alias("added_at"),
        F.max(F.when(removed, F.struct("timestamp", "seq", reason.alias("reason")))).alias("_rm"))
    return grouped.select(
        "applicationId", "executorId", F.col("_add.host").alias("host"), "added_at",
        F.col("_rm.timestamp").alias("removed_at"), F.col("_rm.reason").alias("reason"),
        seconds_between(F.col("_rm.timestamp"), F.col("added_at")).alias("lifetime_seconds"))


def task_durations_by_executor(docs: DataFrame) -> DataFrame:
    """Finished tasks per application, executor and host: counts, failures, wall-clock ms."""
    docs = _parsed(docs)
    tasks = docs.where(F.col("name") == "taskEnd").select(
        "applicationId", "executorId", "hostName",
        (_v("$['Task Info']['Finish Time']", "bigint") - _v("$['Task Info']['Launch Time']", "bigint"))
        .alias("duration_ms"),
        F.coalesce(_v("$['Task Info'].Failed", "boolean"), F.lit(False)).alias("failed"))
    keys = ["applicationId", "executorId", "hostName"]
    stats = tasks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tasks"), F.sum(F.col("failed").cast("long")).alias("failed"),
        F.sum("duration_ms").alias("total_ms"), F.max("duration_ms").alias("max_ms"))
    median = exact_quantiles(tasks.where(F.col("duration_ms").isNotNull()), keys, "duration_ms",
                             quantiles=(("p50_ms", 500),))
    return stats.join(median, keys, "left").select(*keys, "tasks", "failed", "total_ms", "max_ms",
                                                   F.col("p50_ms").cast("bigint").alias("p50_ms"))


def job_outcomes(docs: DataFrame) -> DataFrame:
    """Every job with its submission and completion times, result and duration."""
    docs = _parsed(docs)
    jobs = docs.where(F.col("name").isin("jobStart", "jobEnd")).select(
        "applicationId", "name", "seq", "timestamp", _v("$['Job ID']", "bigint").alias("job_id"),
        _v("$['Job Result'].Result", "string").alias("result"))
    grouped = jobs.groupBy("applicationId", "job_id").agg(
        F.min(F.when(F.col("name") == "jobStart", F.struct("seq", "timestamp"))).alias("_s"),
        F.min(F.when(F.col("name") == "jobEnd", F.struct("seq", "timestamp", "result"))).alias("_e"))
    duration = (F.unix_millis(F.col("_e.timestamp")) - F.unix_millis(F.col("_s.timestamp")))
    return grouped.select("applicationId", "job_id", F.col("_s.timestamp").alias("submitted_at"),
                          F.col("_e.timestamp").alias("completed_at"), F.col("_e.result").alias("result"),
                          duration.alias("duration_ms"))


def failed_task_reasons(docs: DataFrame) -> DataFrame:
    """Failed and killed tasks per application, failure reason and exception class."""
    docs = _parsed(docs)
    failures = docs.where(F.col("name") == "taskEnd").select(
        "applicationId", "executorId", _v("$['Task End Reason'].Reason", "string").alias("reason"),
        _v("$['Task End Reason']['Class Name']", "string").alias("class_name"))
    failures = failures.where(F.col("reason") != "Success")
    return failures.groupBy("applicationId", "reason", "class_name").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_distinct("executorId").alias("executors"))


def stage_time_fallbacks(routed: DataFrame) -> DataFrame:
    """Stage events that lacked their own time, with the time routing substituted."""
    stages = routed.where(F.col("event_type").isin([PREFIX + s for s in STAGE_EVENTS]) & F.col("time_substituted"))
    return stages.select("log_id", "seq", "label",
                         F.try_variant_get(F.col("v"), "$['Stage Info']['Stage ID']", "bigint").alias("stage_id"),
                         "time")


def stage_durations(docs: DataFrame) -> DataFrame:
    """Every stage attempt with its submission, completion, duration and number of tasks.

    Times are those of the documents; ``time_substituted`` tells whether an event lacked its own.
    Of several events of one kind the first counts.
    """
    info = "$['Stage Info']"
    stages = _parsed(docs).where(F.col("name").isin("stageSubmitted", "stageCompleted")).select(
        "applicationId", "name", "seq", "timestamp", _v(info + "['Stage ID']", "bigint").alias("stage_id"),
        _v(info + "['Stage Attempt ID']", "bigint").alias("attempt"), _v(info + "['Number of Tasks']", "bigint").alias("tasks"),
        F.when(F.col("name") == "stageSubmitted", _v(info + "['Submission Time']", "bigint").isNull())
        .otherwise(_v(info + "['Completion Time']", "bigint").isNull()).alias("late"))
    first = {side: F.min(F.when(F.col("name") == name, F.struct("seq", "timestamp", "tasks", "late"))).alias(side)
             for side, name in (("_s", "stageSubmitted"), ("_c", "stageCompleted"))}
    grouped = stages.groupBy("applicationId", "stage_id", "attempt").agg(*first.values())
    tasks = F.when(F.col("_c").isNotNull(), F.col("_c.tasks")).otherwise(F.col("_s.tasks"))
    return grouped.select(
        "applicationId", "stage_id", "attempt", F.col("_s.timestamp").alias("submitted_at"), F.col("_c.timestamp").alias("completed_at"),
        (F.unix_millis("_c.timestamp") - F.unix_millis("_s.timestamp")).alias("duration_ms"), tasks.alias("tasks"),
        (F.coalesce("_s.late", F.lit(False)) | F.coalesce("_c.late", F.lit(False))).alias("time_substituted"))


#: Work of a task, as members of its metrics that are added up.
TASK_WORK = {
    "run_ms": ("$['Executor Run Time']",),
    "gc_ms": ("$['JVM GC Time']",),
    "spilled_bytes": ("$['Disk Bytes Spilled']",),
    "input_bytes": ("$['Input Metrics']['Bytes Read']",),
    "shuffle_read_bytes": ("$['Shuffle Read Metrics']['Remote Bytes Read']", "$['Shuffle Read Metrics']['Local Bytes Read']"),
    "shuffle_write_bytes": ("$['Shuffle Write Metrics']['Shuffle Bytes Written']",),
}


def application_summaries(docs: DataFrame) -> DataFrame:
    """One row for each application: life span, executors, jobs, tasks, failures and the tasks' work."""
    name = F.col("name")
    is_task = name == "taskEnd"
    rows = _parsed(docs).select(
        "applicationId", "applicationName", "name", "seq", "timestamp",
        F.when(name == "executorAdded", F.col("executorId")).alias("executor"),
        F.when(name.isin("jobStart", "jobEnd"), _v("$['Job ID']", "bigint")).alias("job"),
        F.when(name == "jobEnd", _v("$['Job Result'].Result", "string")).alias("result"),
        F.when(is_task, _v("$['Task End Reason'].Reason", "string")).alias("reason"),
        *(F.when(is_task, sum((F.coalesce(_v("$['Task Metrics']" + path[1:], "bigint"), F.lit(0)) for path in paths), F.lit(0)))
          .alias(column) for column, paths in TASK_WORK.items()))
    first = {side: F.min(F.when(name == kind, F.struct("seq", "timestamp"))).alias(side)
             for side, kind in (("_from", "applicationStart"), ("_to", "applicationEnd"))}
    failed_job = F.when((name == "jobEnd") & ~F.col("result").eqNullSafe("JobSucceeded"), F.col("job"))
    sums = rows.groupBy("applicationId").agg(
        F.max("applicationName").alias("applicationName"), *first.values(), F.count_distinct("executor").alias("executors"),
        F.count_distinct(F.when(name == "jobStart", F.col("job"))).alias("jobs"), F.count_distinct(failed_job).alias("failed_jobs"),
        F.count_if(is_task).alias("tasks"), F.count_if(is_task & ~F.col("reason").eqNullSafe("Success")).alias("failed_tasks"),
        *(F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in TASK_WORK))
    return sums.select(
        "applicationId", "applicationName", F.col("_from.timestamp").alias("started_at"), F.col("_to.timestamp").alias("ended_at"),
        (F.unix_millis("_to.timestamp") - F.unix_millis("_from.timestamp")).alias("duration_ms"), "executors", "jobs", "failed_jobs",
        "tasks", "failed_tasks", *TASK_WORK)


def slow_hosts(docs: DataFrame) -> DataFrame:
    """Every host's tasks and failures, and how much slower than their stage's average they ran.

    ``slowdown`` is the mean of a task's duration over the mean of its stage attempt's tasks on all
    hosts, both of succeeded tasks.  Tasks are summed up by attempt and host first, so an
    attempt with very many tasks is a few rows when hosts are compared.
    """
    stage = ["applicationId", "stage_id", "attempt"]
    tasks = _parsed(docs).where(F.col("name") == "taskEnd").select(
        "applicationId", "hostName", _v("$['Stage ID']", "bigint").alias("stage_id"), _v("$['Stage Attempt ID']", "bigint").alias("attempt"),
        _v("$['Task End Reason'].Reason", "string").eqNullSafe("Success").alias("ok"),
        (_v("$['Task Info']['Finish Time']", "bigint") - _v("$['Task Info']['Launch Time']", "bigint")).alias("ms"))
    timed = F.when(F.col("ok"), F.col("ms"))
    by_host = tasks.groupBy(*stage, "hostName").agg(
        F.count("*").alias("tasks"), F.count_if(~F.col("ok")).alias("failed"), F.sum(timed).alias("ms"), F.count(timed).alias("timed"))
    of_stage = Window.partitionBy(*stage)
    average = F.sum("ms").over(of_stage) / F.sum("timed").over(of_stage)
    rated = by_host.withColumn("average", F.when(F.sum("timed").over(of_stage) > 0, average)).withColumn("rated", F.col("average") != 0)
    return rated.groupBy("hostName").agg(
        F.count_distinct("applicationId").alias("applications"), F.sum("tasks").alias("tasks"), F.sum("failed").alias("failed"),
        F.sum(F.when(F.col("rated"), F.col("ms") / F.col("average"))).alias("_ratios"),
        F.sum(F.when(F.col("rated"), F.col("timed"))).alias("_timed")).select(
        "hostName", "applications", "tasks", "failed", F.when(F.col("_timed") > 0, F.col("_ratios") / F.col("_timed")).alias("slowdown"))
