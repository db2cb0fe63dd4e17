"""Listener events: selection, routing, application context and event documents.

Thirteen kinds of scheduler event become documents.  Each gets a label, an event time,
a host and an executor id by fixed per-type rules; application id, name and the driver's
host come from the same log, so events logged before ``ApplicationStart`` get them too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.functions.timefmt import document_timestamp, document_timestamp_week_year
from telemetron.operators.joins import join_checked
from telemetron.operators.scans import running_max_before

PREFIX = "SparkListener"
#: The listener events that become documents, by type name after the prefix.
KEPT_EVENTS = ("ApplicationStart", "ApplicationEnd", "JobStart", "JobEnd", "StageSubmitted", "StageCompleted",
               "TaskStart", "TaskGettingResult", "TaskEnd", "BlockManagerAdded", "BlockManagerRemoved",
               "ExecutorAdded", "ExecutorRemoved")
#: Events whose Properties map (dotted keys) is removed from the payload.
PROPERTIES_EVENTS = ("JobStart", "StageSubmitted")
STAGE_EVENTS = ("StageSubmitted", "StageCompleted")
#: The misspelt stage-completion label some index consumers still expect.
COMPAT_STAGE_COMPLETED = "stageComleted"

# Epoch-millisecond time of each kept event, by JSON path.
_TIME_PATHS = {
    "ApplicationStart": "$.Timestamp", "ApplicationEnd": "$.Timestamp",
    "JobStart": "$['Submission Time']", "JobEnd": "$['Completion Time']",
    "StageSubmitted": "$['Stage Info']['Submission Time']", "StageCompleted": "$['Stage Info']['Completion Time']",
    "TaskStart": "$['Task Info']['Launch Time']", "TaskGettingResult": "$['Task Info']['Getting Result Time']",
    "TaskEnd": "$['Task Info']['Finish Time']",
    "BlockManagerAdded": "$.Timestamp", "BlockManagerRemoved": "$.Timestamp",
    "ExecutorAdded": "$.Timestamp", "ExecutorRemoved": "$.Timestamp",
}
# Host and executor id of events not reported by the driver.
_HOST_PATHS = {
    "TaskStart": ("$['Task Info'].Host", "$['Task Info']['Executor ID']"),
    "TaskGettingResult": ("$['Task Info'].Host", "$['Task Info']['Executor ID']"),
    "TaskEnd": ("$['Task Info'].Host", "$['Task Info']['Executor ID']"),
    "BlockManagerAdded": ("$['Block Manager ID'].Host", "$['Block Manager ID']['Executor ID']"),
    "BlockManagerRemoved": ("$['Block Manager ID'].Host", "$['Block Manager ID']['Executor ID']"),
    "ExecutorAdded": ("$['Executor Info'].Host", "$['Executor ID']"),
}
DRIVER_EXECUTOR = "driver"


def _get(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def label_of(event_type: Column, compat: bool = False) -> Column:
    """Document label: the type without the prefix, first letter lower-cased."""
    expr = None
    for short in KEPT_EVENTS:
        label = short[0].lower() + short[1:]
        if compat and short == "StageCompleted":
            label = COMPAT_STAGE_COMPLETED
        cond = event_type == PREFIX + short
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _per_type(event_type: Column, values: dict[str, Column], default: Column | None = None) -> Column:
    expr = None
    for short, value in values.items():
        cond = event_type == PREFIX + short
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(default) if default is not None else expr


def select_events(events: DataFrame) -> DataFrame:
    """Keep the thirteen event kinds that become documents (exact, case-sensitive type)."""
    return events.where(F.col("event_type").isin([PREFIX + s for s in KEPT_EVENTS]))


def build_app_context(events: DataFrame) -> DataFrame:
    """Identity of every logged application and the host of its driver and executors.

    One row per log and executor: ``driver`` for every log plus each executor added.  The
    identity comes from the log's first ``ApplicationStart`` (else the log id and an empty
    name), the driver's host from ``spark.driver.host`` in the first ``EnvironmentUpdate``,
    an executor's host from its last ``ExecutorAdded``.  It must be built before events are
    filtered, since the environment event is not kept.  Small: a few rows per application.
    """
    v = F.col("v")
    et = F.col("event_type")
    pairs = _get(v, "$['Spark Properties']", "array<array<string>>")
    pair_host = F.get(F.get(F.filter(pairs, lambda p: F.get(p, 0) == "spark.driver.host"), 0), 1)
    host = F.coalesce(pair_host, _get(v, "$['Spark Properties']['spark.driver.host']", "string"))
    # One pass per log: the first application start and the first environment update.
    per_log = events.groupBy("log_id").agg(
        F.min(F.when(et == PREFIX + "ApplicationStart",
                     F.struct("seq", _get(v, "$['App ID']", "string").alias("id"),
                              _get(v, "$['App Name']", "string").alias("name")))).alias("_s"),
        F.min(F.when(et == PREFIX + "EnvironmentUpdate", F.struct("seq", host.alias("host")))).alias("_e"))
    apps = per_log.select(
        "log_id",
        F.when(F.col("_s").isNotNull(), F.col("_s.id")).otherwise(F.col("log_id")).alias("applicationId"),
        F.when(F.col("_s").isNotNull(), F.col("_s.name")).otherwise(F.lit("")).alias("applicationName"),
        F.col("_e.host").alias("_driver_host"))
    executors = (events.where(F.col("event_type") == PREFIX + "ExecutorAdded")
                 .select("log_id", "seq", _get(v, "$['Executor ID']", "string").alias("executorId"),
                         _get(v, "$['Executor Info'].Host", "string").alias("host"))
                 .where(F.col("executorId") != DRIVER_EXECUTOR)  # a local-mode log adds its driver too
                 .groupBy("log_id", "executorId").agg(F.max(F.struct("seq", "host")).alias("_x")))
    driver_rows = apps.select("log_id", "applicationId", "applicationName",
                              F.lit(DRIVER_EXECUTOR).alias("executorId"), F.col("_driver_host").alias("hostName"))
    executor_rows = executors.join(apps, "log_id").select(
        "log_id", "applicationId", "applicationName", "executorId", F.col("_x.host").alias("hostName"))
    return driver_rows.unionByName(executor_rows)


def driver_context(context: DataFrame) -> DataFrame:
    """The driver row of each log: ``log_id, applicationId, applicationName, driver_host``."""
    return context.where(F.col("executorId") == DRIVER_EXECUTOR).select(
        "log_id", "applicationId", "applicationName", F.col("hostName").alias("driver_host"))


def route_events(events: DataFrame, context: DataFrame, compat: bool = False) -> DataFrame:
    """Label, event time, host and executor of every kept event (plus its ``payload`` and ``v``).

    Stage events without their own time take the latest time of earlier routed rows of the
    same log, via a chunked running maximum.  ``compat`` keeps the misspelt stage label.
    Also returns the application identity columns joined from ``context``.
    """
    kept = select_events(events)
    et, v = F.col("event_type"), F.col("v")
    drivers = driver_context(context)
    routed = join_checked(kept, drivers, ["log_id"])  # one row for each log: events stay where they are
    driver_host = F.col("driver_host")
    own_time = _per_type(et, {k: F.timestamp_millis(_get(v, p, "bigint")) for k, p in _TIME_PATHS.items()})
    host = _per_type(et, {**{k: _get(v, hp, "string") for k, (hp, _) in _HOST_PATHS.items()},
                          "ExecutorRemoved": F.lit("")}, default=driver_host)
    executor = _per_type(et, {**{k: _get(v, ep, "string") for k, (_, ep) in _HOST_PATHS.items()},
                              "ExecutorRemoved": _get(v, "$['Executor ID']", "string")},
                         default=F.lit(DRIVER_EXECUTOR))
    routed = routed.select("log_id", "seq", "event_type", "payload", "v", "applicationId", "applicationName",
                           label_of(et, compat).alias("label"), own_time.alias("_own_time"),
                           host.alias("hostName"), executor.alias("executorId"))
    # The running maximum only needs narrow columns; only stage events lacking their own
    # time take its value, so just those few rows are joined back.
    is_stage = F.col("event_type").isin([PREFIX + s for s in STAGE_EVENTS])
    narrow = routed.select("log_id", "seq", "_own_time", (is_stage & F.col("_own_time").isNull()).alias("_missing"))
    fallbacks = (running_max_before(narrow, ["log_id"], "seq", "_own_time", "_earlier_time")
                 .where("_missing").select("log_id", "seq", "_earlier_time"))
    joined = join_checked(routed, fallbacks, ["log_id", "seq"], "left")
    missing = is_stage & F.col("_own_time").isNull()
    time = F.when(missing, F.col("_earlier_time")).otherwise(F.col("_own_time"))
    return (joined.withColumn("time", time).withColumn("time_substituted", missing)
            .drop("_own_time", "_earlier_time"))


ROUTE_COLUMNS = ("log_id", "seq", "label", "time", "hostName", "executorId")


def drop_event_properties(events: DataFrame) -> DataFrame:
    """Remove the top-level ``Properties`` member from job-start and stage-submitted payloads.

    The payload is re-rendered from the parsed event without that member; nested members
    named Properties and all other events are left untouched.
    """
    dropped = F.to_json(F.to_variant_object(F.map_filter(F.col("v").cast("map<string,variant>"),
                                                         lambda k, _: k != "Properties")))
    is_target = F.col("event_type").isin([PREFIX + s for s in PROPERTIES_EVENTS])
    return events.withColumn("payload", F.when(is_target, dropped).otherwise(F.col("payload")))


DOCUMENT_COLUMNS = ("timestamp", "hostName", "applicationName", "applicationId", "executorId", "doc_type",
                    "name", "seq", "payload")
EVENT_DOC_TYPE = "spark_event"


def event_documents(events: DataFrame, context: DataFrame, keep_parsed: bool = False) -> DataFrame:
    """Every kept event as a uniform document: envelope, label and the event as payload.

    ``keep_parsed`` also returns ``v``, the parsed event, for views that read its fields.
    """
    routed = drop_event_properties(route_events(events, context))
    return routed.select(F.col("time").alias("timestamp"), "hostName", "applicationName", "applicationId",
                         "executorId", F.lit(EVENT_DOC_TYPE).alias("doc_type"), F.col("label").alias("name"),
                         "seq", "payload", *(["v"] if keep_parsed else []))


def format_timestamps(routed: DataFrame, compat: bool = False) -> DataFrame:
    """The document timestamp text of every routed event (week-based year when ``compat``)."""
    fmt = document_timestamp_week_year if compat else document_timestamp
    return routed.select("log_id", "seq", fmt(F.col("time")).alias("text"))
