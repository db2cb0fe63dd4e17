"""What work cost and where it was held up: SQL queries, stragglers and runs over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetron.operators.event_views import TASK_WORK, _parsed, _v
from telemetron.operators.events import PREFIX, driver_context
from telemetron.operators.quantiles import exact_quantiles

_SQL_START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
_SQL_END = "SQLExecutionEnd"
_STAGE = ["applicationId", "stage_id", "attempt"]


def task_work(metrics: str = "$['Task Metrics']") -> dict:
    """The columns of ``TASK_WORK`` of a task's event; what it does not report is 0."""
    return {column: sum((F.coalesce(F.try_variant_get("v", metrics + path[1:], "bigint"), F.lit(0)) for path in paths), F.lit(0))
            for column, paths in TASK_WORK.items()}


def stage_task_skew(docs: DataFrame) -> DataFrame:
    """For every stage attempt, its slowest succeeded task against the median one.

    ``time_skew`` far above ``data_skew`` points to a slow machine, both alike to an uneven key.  The
    medians of times and bytes come from one rank selection, so an attempt with very many
    tasks is never sorted in one task.  Tasks without a start or an end are left out.
    """
    read = sum((F.coalesce(_v(f"$['Task Metrics']{path}", "bigint"), F.lit(0)) for path in (
        "['Input Metrics']['Bytes Read']", "['Shuffle Read Metrics']['Remote Bytes Read']",
        "['Shuffle Read Metrics']['Local Bytes Read']")), F.lit(0).cast("long"))
    tasks = (_parsed(docs).where((F.col("name") == "taskEnd") & (_v("$['Task End Reason'].Reason", "string") == "Success"))
             .select("applicationId", _v("$['Stage ID']", "bigint").alias("stage_id"),
                     _v("$['Stage Attempt ID']", "bigint").alias("attempt"), "seq", "hostName",
                     _v("$['Task Info']['Task ID']", "bigint").alias("task"), read.alias("bytes"),
                     (_v("$['Task Info']['Finish Time']", "bigint") - _v("$['Task Info']['Launch Time']", "bigint")).alias("ms"))
             .where("ms IS NOT NULL"))
    slowest = tasks.groupBy(*_STAGE).agg(
        F.count("*").alias("tasks"),
        F.max(F.struct("ms", (-F.col("seq")).alias("earlier"), "task", "hostName", "bytes")).alias("slowest"))
    measures = tasks.select(*_STAGE, F.explode(F.create_map(
        F.lit("ms"), F.col("ms"), F.lit("bytes"), F.col("bytes"))).alias("measure", "value"))
    middle = exact_quantiles(measures, [*_STAGE, "measure"], "value", quantiles=(("median", 500),))
    medians = middle.groupBy(*_STAGE).agg(*(
        F.max(F.when(F.col("measure") == name, F.col("median"))).cast("long").alias(f"median_{name}") for name in ("ms", "bytes")))
    skew = {name: F.when(F.col(f"median_{name}") != 0, F.col(f"slowest.{name}") / F.col(f"median_{name}")) for name in ("ms", "bytes")}
    return slowest.join(medians, _STAGE).select(
        *_STAGE, "tasks", "median_ms", "median_bytes", F.col("slowest.task").alias("slowest_task"),
        F.col("slowest.hostName").alias("slowest_host"), F.col("slowest.ms").alias("slowest_ms"),
        F.col("slowest.bytes").alias("slowest_bytes"), skew["ms"].alias("time_skew"), skew["bytes"].alias("data_skew"))


def sql_query_costs(events: DataFrame, context: DataFrame) -> DataFrame:
    """What every SQL query of every application cost: duration, jobs, tasks and their work.

    ``events`` are parsed events of all types, as those of queries become no documents; ``context`` is
    that of ``build_app_context``.  Jobs and stage attempts name their query in their
    properties.  Tasks are summed up by stage attempt before they meet it, so a query of
    many tasks is a few rows by then.  Work outside queries is not counted.
    """
    def of(path: str, dtype: str):
        return F.try_variant_get("v", path, dtype)

    kind = F.col("event_type")
    started, ended = kind == _SQL_START, kind.endswith(_SQL_END)
    job, stage, task = (kind == PREFIX + name for name in ("JobStart", "StageSubmitted", "TaskEnd"))
    apps = driver_context(context).select("log_id", "applicationId")
    rows = events.where(started | ended | job | stage | task).join(apps, "log_id")
    query = of("$.Properties['spark.sql.execution.id']", "string").alias("query")

    runs = (rows.where(started | ended)
            .select("applicationId", "seq", started.alias("starts"), of("$.executionId", "bigint").alias("execution_id"),
                    of("$.description", "string").alias("description"), F.timestamp_millis(of("$.time", "bigint")).alias("time"))
            .groupBy("applicationId", "execution_id").agg(
                F.min(F.when(F.col("starts"), F.struct("seq", "time", "description"))).alias("_from"),
                F.min(F.when(~F.col("starts"), F.struct("seq", "time"))).alias("_to"))
            .where("_from IS NOT NULL AND execution_id IS NOT NULL").withColumn("query", F.col("execution_id").cast("string")))
    jobs = (rows.where(job).select("applicationId", of("$['Job ID']", "bigint").alias("job"), query).where("query IS NOT NULL")
            .groupBy("applicationId", "query").agg(F.count_distinct("job").alias("jobs")))
    stages = (rows.where(stage)
              .select("applicationId", of("$['Stage Info']['Stage ID']", "bigint").alias("stage_id"),
                      of("$['Stage Info']['Stage Attempt ID']", "bigint").alias("attempt"), "seq", query)
              .groupBy(*_STAGE).agg(F.min(F.struct("seq", "query"))["query"].alias("query")).where("query IS NOT NULL"))
    sums = ["tasks", "failed_tasks", *TASK_WORK]
    tasks = (rows.where(task)
             .select("applicationId", of("$['Stage ID']", "bigint").alias("stage_id"), of("$['Stage Attempt ID']", "bigint").alias("attempt"),
                     F.lit(1).alias("tasks"), (~of("$['Task End Reason'].Reason", "string").eqNullSafe("Success")).cast("int").alias("failed_tasks"),
                     *(value.alias(column) for column, value in task_work().items()))
             .groupBy(*_STAGE).agg(*(F.sum(c).alias(c) for c in sums))
             .join(stages, _STAGE).groupBy("applicationId", "query").agg(*(F.sum(c).alias(c) for c in sums)))
    both = runs.join(jobs, ["applicationId", "query"], "left").join(tasks, ["applicationId", "query"], "left")
    return both.select(
        "applicationId", "execution_id", F.col("_from.description").alias("description"), F.col("_from.time").alias("started_at"),
        F.col("_to.time").alias("ended_at"), (F.unix_millis("_to.time") - F.unix_millis("_from.time")).alias("duration_ms"),
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ["jobs", *sums]))


def application_run_trend(summaries: DataFrame) -> DataFrame:
    """Every finished run of a recurring application against the mean of its earlier runs.

    Runs of one name belong together, nulls too; ``slowdown`` and ``work_growth`` of 2 mean twice the
    usual.  ``summaries`` has one row for each application, so a name's runs are few.
    """
    of_name = Window.partitionBy("applicationName").orderBy("started_at", "applicationId")
    earlier = of_name.rowsBetween(Window.unboundedPreceding, -1)
    runs = summaries.where("duration_ms IS NOT NULL").select(
        "applicationName", "applicationId", F.row_number().over(of_name).cast("long").alias("run"), "started_at", "duration_ms", "run_ms",
        F.avg("duration_ms").over(earlier).alias("usual_duration_ms"), F.avg("run_ms").over(earlier).alias("usual_run_ms"))
    return runs.select(
        "applicationName", "applicationId", "run", "started_at", "duration_ms", "usual_duration_ms",
        F.when(F.col("usual_duration_ms") != 0, F.col("duration_ms") / F.col("usual_duration_ms")).alias("slowdown"), "run_ms",
        "usual_run_ms", F.when(F.col("usual_run_ms") != 0, F.col("run_ms") / F.col("usual_run_ms")).alias("work_growth"))
