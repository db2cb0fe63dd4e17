"""Who reported what: executor inventory, metric-name identities and their hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.functions.names import name_parts


def executor_hosts(inventory: DataFrame) -> DataFrame:
    """One current registration per (application, executor).

    The latest ``registered_at`` wins, then the greatest host name, then the greatest
    application name (null lowest).  ``registrations`` counts distinct rows, so a row
    exported twice counts once.
    """
    columns = ["registered_at", "host_name", "application_name", "cores"]
    grouped = inventory.groupBy("application_id", "executor_id").agg(
        F.max(F.struct(*columns)).alias("_last"),
        F.count_distinct(F.struct(*columns)).alias("registrations"))
    return grouped.select("application_id", "executor_id", "_last.host_name", "_last.application_name",
                          "_last.cores", "_last.registered_at", "registrations")


def split_metric_names(updates: DataFrame) -> DataFrame:
    """One row per distinct metric name with its application id, executor id and flattened key."""
    names = updates.where(F.col("name").isNotNull()).select("name").distinct()
    app, executor, metric = name_parts(F.col("name"))
    return names.select("name", app.alias("applicationId"), executor.alias("executorId"), metric.alias("metric"))


def metrics_with_host(names: DataFrame, hosts: DataFrame) -> DataFrame:
    """Attach host and application name of the matching inventory registration to each name.

    ``names`` comes from :func:`split_metric_names`, ``hosts`` from :func:`executor_hosts`.
    Null ids match nothing.  The inventory side is small per application, so the join is
    broadcast when AQE sees it fit and shuffled otherwise.
    """
    context = hosts.select(F.col("application_id").alias("applicationId"),
                           F.col("executor_id").alias("executorId"),
                           F.col("host_name").alias("hostName"),
                           F.col("application_name").alias("applicationName"))
    return names.join(context, ["applicationId", "executorId"], "left").select(
        "name", "applicationId", "executorId", "metric", "hostName", "applicationName")


def metrics_without_context(updates: DataFrame, inventory: DataFrame) -> DataFrame:
    """Metric names whose (application, executor) has no inventory registration at all.

    ``updates`` counts distinct delivery sequence numbers of the name.
    """
    per_name = (updates.where(F.col("name").isNotNull()).dropDuplicates(["seq"])
                .groupBy("name").agg(F.count(F.lit(1)).alias("updates")))
    app, executor, _ = name_parts(F.col("name"))
    named = per_name.select("name", app.alias("applicationId"), executor.alias("executorId"), "updates")
    registered = inventory.select(F.col("application_id").alias("applicationId"),
                                  F.col("executor_id").alias("executorId")).distinct()
    return (named.where(F.col("applicationId").isNotNull() & F.col("executorId").isNotNull())
            .join(registered, ["applicationId", "executorId"], "left_anti")
            .select("name", "applicationId", "executorId", "updates"))


def metric_key_collisions(names: DataFrame) -> DataFrame:
    """Distinct raw names of one process that flatten to the same document key.

    Null ids group together; ``names`` lists the raw names in binary order.
    """
    grouped = names.groupBy("applicationId", "executorId", "metric").agg(
        F.array_sort(F.collect_set("name")).alias("names"))
    return (grouped.withColumn("n", F.size("names").cast("int")).where(F.col("n") >= 2)
            .select("applicationId", "executorId", "metric", "names", "n"))


#: Gauges of a process's memory use, by flattened metric key.
MEMORY_GAUGES = {"jvm_heap_used": "peak_heap_bytes", "ExecutorMetrics_ProcessTreeJVMRSSMemory": "peak_rss_bytes"}


def executor_memory_peaks(updates: DataFrame, hosts: DataFrame) -> DataFrame:
    """Peak JVM heap and process RSS readings of every driver and executor, with its host.

    Readings are numeric gauge JSON; anything else (null, NaN, text) is skipped.  One row
    per (application, executor) that reported either gauge; a partial aggregate per
    process, so it scales with the number of processes, not updates.
    """
    app, executor, metric = name_parts(F.col("name"))
    gauges = (updates.where((F.col("kind") == "gauge") & F.col("name").rlike(r"\.(jvm\.heap\.used|ExecutorMetrics\."
                                                                                r"ProcessTreeJVMRSSMemory)$"))
              .select(app.alias("applicationId"), executor.alias("executorId"), metric.alias("metric"),
                      F.expr("try_cast(gauge AS double)").alias("reading"))
              .where(F.col("metric").isin(list(MEMORY_GAUGES)) & F.col("reading").isNotNull()
                     & ~F.isnan("reading")))
    peaks = gauges.groupBy("applicationId", "executorId").agg(
        *[F.max(F.when(F.col("metric") == key, F.col("reading"))).alias(column)
          for key, column in MEMORY_GAUGES.items()])
    context = hosts.select(F.col("application_id").alias("applicationId"), F.col("executor_id").alias("executorId"),
                           F.col("host_name").alias("hostName"), "cores")
    return peaks.join(context, ["applicationId", "executorId"], "left").select(
        "applicationId", "executorId", "hostName", "cores", *MEMORY_GAUGES.values())
