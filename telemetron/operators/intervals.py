"""Work that lasts: time intervals against minutes and against readings.

Intervals are cut at the borders of fixed time buckets.  What lies in a bucket is then found by
equality, so no join ever compares all intervals of an application with all its readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.functions.names import name_parts
from telemetron.functions.timefmt import seconds_between
from telemetron.operators.event_views import _parsed, _v
from telemetron.operators.joins import join_checked
from telemetron.operators.scans import running_max_before
from telemetron.operators.updates import counted_updates

MINUTE_MS = 60_000
#: A number as JSON writes it, with nothing but white space around it.
_JSON_NUMBER = r"^[ \t\r\n]*-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?[ \t\r\n]*$"


def _floor(value: Column, width: int) -> Column:
    """Start of the bucket of a whole number."""
    return value - F.pmod(value, F.lit(width).cast("long"))


def time_in_buckets(rows: DataFrame, start: str, end: str, width: int, out: str) -> DataFrame:
    """A row for each bucket of ``width`` that an interval shares time with.

    Adds ``bucket``, the bucket's start, and ``out``, the time that both share; ``start``, ``end`` and
    the result are integers of one unit.  Empty and unfinished intervals give no rows.
    """
    buckets = F.sequence(_floor(F.col(start), width), _floor(F.col(end) - 1, width), F.lit(width).cast("long"))
    cut = rows.where(F.col(start) < F.col(end)).withColumn("bucket", F.explode(buckets))
    return cut.withColumn(out, F.least(F.col(end), F.col("bucket") + width) - F.greatest(F.col(start), "bucket"))


def executor_utilisation(docs: DataFrame) -> DataFrame:
    """How busy each executor's cores were in every UTC minute of its life, idle minutes included.

    An executor lives from its first addition to its last removal or else to its application's last
    event.  ``alive_ms`` is the part of the minute that it lived, ``busy_ms`` the time of its
    finished tasks in that part, tasks at once each counting.  ``utilisation`` is busy time over
    the time of all cores; it is null without cores and may exceed 1.
    """
    docs = _parsed(docs)
    keys = ["applicationId", "executorId"]
    added, removed = F.col("name") == "executorAdded", F.col("name") == "executorRemoved"
    lives = (docs.where(added | removed).groupBy(*keys).agg(
        F.min(F.when(added, F.unix_millis("timestamp"))).alias("_born"),
        F.max(F.when(removed, F.unix_millis("timestamp"))).alias("_removed"),
        F.max(F.when(added, F.struct("seq", _v("$['Executor Info']['Total Cores']", "int").alias("cores")))).alias("_last")))
    ends = docs.groupBy("applicationId").agg(F.max(F.unix_millis("timestamp")).alias("_end"))
    lives = (lives.where(F.col("_last").isNotNull()).join(ends, "applicationId")
             .select(*keys, "_born", F.coalesce("_removed", "_end").alias("_gone"), F.col("_last.cores").alias("cores")))
    tasks = docs.where(F.col("name") == "taskEnd").select(
        *keys, _v("$['Task Info']['Launch Time']", "bigint").alias("_from"), _v("$['Task Info']['Finish Time']", "bigint").alias("_to"))
    work = join_checked(tasks, lives, keys, "inner").select(
        *keys, "cores", F.greatest("_from", "_born").alias("_from"), F.least("_to", "_gone").alias("_to"))
    # Every minute with work is one of the executor's life, so one sum brings both together.
    both = (time_in_buckets(lives, "_born", "_gone", MINUTE_MS, "alive_ms").withColumn("busy_ms", F.lit(0).cast("long"))
            .unionByName(time_in_buckets(work, "_from", "_to", MINUTE_MS, "busy_ms").withColumn("alive_ms", F.lit(0).cast("long")),
                         allowMissingColumns=True))
    sums = both.groupBy(*keys, "bucket", "cores").agg(F.sum("alive_ms").alias("alive_ms"), F.sum("busy_ms").alias("busy_ms"))
    capacity = F.when(F.col("cores") != 0, F.col("cores") * F.col("alive_ms"))
    return sums.select(*keys, F.timestamp_millis("bucket").alias("minute"), "cores", "alive_ms", "busy_ms",
                       (F.col("busy_ms") / capacity).alias("utilisation"))


def numeric_readings(updates: DataFrame) -> DataFrame:
    """Gauge updates that read a JSON number, each delivery once: ``name, ts, reading``."""
    return (counted_updates(updates, kinds=["gauge"], names=F.col("gauge").rlike(_JSON_NUMBER))
            .select("name", "ts", F.trim(F.col("gauge")).cast("double").alias("reading")))


def _summed(rows: DataFrame, keys: list[str], count: Column, total: Column, best: Column) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum(count).alias("n"), F.sum(total).alias("total"), F.max(best).alias("best"))


def job_gauge_peaks(jobs: DataFrame, updates: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """The highest reading of each of an application's numeric gauges while each of its jobs ran.

    ``jobs`` are those of ``job_outcomes``; one without an end still runs.  Readings are summed up by
    gauge and time bucket first.  A job takes whole buckets as they are and looks at single
    readings only in the buckets where it starts and ends, so a long job costs no more
    than its buckets and a busy gauge is never compared with every job.
    """
    width = bucket_seconds * 1_000_000
    app, executor, _ = name_parts(F.col("name"))
    readings = (numeric_readings(updates).withColumns({"applicationId": app, "executorId": executor, "_at": F.unix_micros("ts")})
                .where(F.col("applicationId").isNotNull()).withColumn("_bucket", _floor(F.col("_at"), width)))
    # Of equal readings, the earliest has the greatest negated time.
    best = F.struct(F.col("reading"), (-F.col("_at")).alias("before"))
    series = ["applicationId", "_bucket", "name", "executorId"]
    whole = _summed(readings, series, F.lit(1), F.col("reading"), best)

    latest = readings.groupBy("applicationId").agg(F.max("_at").alias("_latest"))
    spans = (jobs.where(F.col("submitted_at").isNotNull()).join(latest, "applicationId")
             .select("applicationId", "job_id", F.unix_micros("submitted_at").alias("_from"),
                     F.least(F.coalesce(F.unix_micros("completed_at"), "_latest"), "_latest").alias("_to"))
             .where("_from <= _to")
             .withColumn("_bucket", F.explode(F.sequence(_floor(F.col("_from"), width), _floor(F.col("_to"), width), F.lit(width).cast("long"))))
             .withColumn("_inside", (F.col("_from") <= F.col("_bucket")) & (F.col("_to") >= F.col("_bucket") + width - 1)))
    at = ["applicationId", "_bucket"]
    covered = spans.where("_inside").join(whole, at)
    borders = spans.where("NOT _inside").join(readings, at).where(F.col("_at").between(F.col("_from"), F.col("_to")))
    found = ["applicationId", "job_id", "name", "executorId"]
    parts = covered.select(*found, "n", "total", "best").union(borders.select(*found, F.lit(1), "reading", best))
    return _summed(parts, found, F.col("n"), F.col("total"), F.col("best")).select(
        "applicationId", "job_id", "name", "executorId", F.col("n").alias("readings"), F.col("best.reading").alias("peak"),
        (F.col("total") / F.col("n")).alias("mean"), F.timestamp_micros(-F.col("best.before")).alias("peak_at"))


def uncovered_time(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """The gaps that no interval of a group covers, between its first start and its last end.

    Returns ``keys``, ``gap_from`` and ``gap_to``.  ``start`` and ``end`` are milliseconds.  A gap opens where an
    interval starts after all earlier ones ended; that latest end is a running maximum over
    chunks of time, so a group with a large share of all intervals is scanned by many tasks.
    """
    longest = rows.groupBy(*keys, F.col(start).alias("gap_to")).agg(F.max(end).alias("_end"))
    scanned = running_max_before(longest, keys, "gap_to", "_end", "gap_from")
    return scanned.where("gap_to > gap_from").select(*keys, "gap_from", "gap_to")


def application_time_split(docs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every application's life as time with tasks, time waiting for tasks and time on the driver alone.

    Life runs from the application's start to its last event; one without a start time has no row.
    ``busy_ms`` has at least one task running, ``waiting_ms`` a job but no task and ``driver_ms`` neither;
    more executors cannot shorten the last.  The longest stretch of driver time is given too,
    the earliest if tied.  ``jobs`` are those of ``job_outcomes``; one without an end lasts for life.
    """
    docs = _parsed(docs)
    first = F.min(F.when(F.col("name") == "applicationStart", F.struct("seq", "timestamp")))
    lives = (docs.groupBy("applicationId").agg(F.unix_millis(first["timestamp"]).alias("_born"),
                                               F.max(F.unix_millis("timestamp")).alias("_gone"))
             .where("_born IS NOT NULL"))
    tasks = docs.where(F.col("name") == "taskEnd").select(
        "applicationId", _v("$['Task Info']['Launch Time']", "bigint").alias("_from"),
        _v("$['Task Info']['Finish Time']", "bigint").alias("_to"), F.array(F.lit("task"), F.lit("any")).alias("covers")).where("_to IS NOT NULL")
    runs = jobs.select("applicationId", F.unix_millis("submitted_at").alias("_from"), F.unix_millis("completed_at").alias("_to"),
                       F.array(F.lit("any")).alias("covers"))
    work = (join_checked(tasks.unionByName(runs).where("_from IS NOT NULL"), lives, ["applicationId"], "inner")
            .select("applicationId", F.greatest("_from", "_born").alias("_from"),
                    F.least(F.coalesce("_to", "_gone"), "_gone").alias("_to"), F.explode("covers").alias("cover"))
            .where("_from < _to"))
    # Both ends of a life are intervals without length, so time before and after all work is a gap.
    ends = lives.select("applicationId", F.explode(F.array("_born", "_gone")).alias("_from"))
    ends = ends.select("applicationId", "_from", F.col("_from").alias("_to"), F.explode(F.array(F.lit("task"), F.lit("any"))).alias("cover"))
    length = F.col("gap_to") - F.col("gap_from")
    idle = F.col("cover") == "any"
    gaps = uncovered_time(work.unionByName(ends), ["applicationId", "cover"], "_from", "_to").groupBy("applicationId").agg(
        F.sum(F.when(~idle, length)).alias("_no_task"), F.sum(F.when(idle, length)).alias("_driver"),
        F.max(F.when(idle, F.struct(length.alias("ms"), (-F.col("gap_from")).alias("before")))).alias("_longest"))
    zero = F.lit(0).cast("long")
    no_task, driver, life = F.coalesce("_no_task", zero), F.coalesce("_driver", zero), F.col("_gone") - F.col("_born")
    return lives.join(gaps, "applicationId", "left").select(
        "applicationId", F.timestamp_millis("_born").alias("started_at"), life.alias("life_ms"), (life - no_task).alias("busy_ms"),
        (no_task - driver).alias("waiting_ms"), driver.alias("driver_ms"), F.coalesce("_longest.ms", zero).alias("longest_driver_ms"),
        F.timestamp_millis(-F.col("_longest.before")).alias("longest_driver_at"))


def task_failure_context(docs: DataFrame, updates: DataFrame, chunk_seconds: int = 600) -> DataFrame:
    """For every failed task, the latest reading of each gauge of its executor before it failed.

    Of readings at one time the last delivered counts; a null reading stays null.  A failed task
    without any keeps one row.  Failures stand between the readings of each gauge in order of
    time, and the latest reading so far is a running maximum over chunks of ``chunk_seconds``,
    so no failure is compared with all readings and no task holds a whole gauge.
    """
    process = ["applicationId", "executorId"]
    reason = _v("$['Task End Reason'].Reason", "string")
    failed = (_parsed(docs).where((F.col("name") == "taskEnd") & ~reason.eqNullSafe("Success"))
              .select(*process, "seq", F.col("timestamp").alias("failed_at"), reason.alias("reason")))
    app, executor, _ = name_parts(F.col("name"))
    readings = (counted_updates(updates, kinds=["gauge"]).withColumns(dict(zip(process, (app, executor))))
                .join(failed.select(*process).distinct(), process, "left_semi")
                .select(*process, "name", (2 * F.unix_micros("ts")).alias("_at"), F.struct("ts", "seq", "gauge").alias("reading")))
    asked = (failed.where("failed_at IS NOT NULL").join(readings.select(*process, "name").distinct(), process)
             .select("applicationId", "seq", "name", (2 * F.unix_micros("failed_at") + 1).alias("_at")))
    both = readings.select("name", "_at", "reading").unionByName(asked, allowMissingColumns=True)
    latest = (running_max_before(both, ["name"], "_at", "reading", "_latest", chunk_rows=2_000_000 * chunk_seconds)
              .where("seq IS NOT NULL AND _latest IS NOT NULL").select("applicationId", "seq", "name", "_latest"))
    return failed.join(latest, ["applicationId", "seq"], "left").select(
        "applicationId", "seq", "executorId", "failed_at", "reason", "name", F.col("_latest.ts").alias("read_at"),
        F.col("_latest.gauge").alias("gauge"), seconds_between(F.col("failed_at"), F.col("_latest.ts")).alias("age_seconds"))
