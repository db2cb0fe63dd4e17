"""Access to the telemetry tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

METRIC_UPDATES = "metric_updates"
EVENT_LOG = "event_log"
METRIC_CSV = "metric_csv"
EXECUTOR_INVENTORY = "executor_inventory"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Parquet carries its own schema."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def metric_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, METRIC_UPDATES)


def event_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EVENT_LOG)


def metric_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, METRIC_CSV)


def executor_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXECUTOR_INVENTORY)
