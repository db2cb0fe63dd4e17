"""Streaming CSV metrics-sink lines: each file's header kept in state.

A line becomes a snapshot row as soon as its file's header and the line have both been
seen; lines that arrive before their header wait in the file's state.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from telemetron.operators.documents import metric_documents_with_hosts
from telemetron.sources.metric_csv import classify_with_kind, header_kind, reject_rows, snapshot_rows
from telemetron.session import ensure_python_workers_import

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """CSV metrics-sink lines arriving as Parquet files (``file_name, line_no, line``)."""
    return (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source))


def _with_header(key, frames, state):
    frame = pd.concat(list(frames), ignore_index=True)
    header, pending = state.get if state.exists else (None, "[]")
    waiting = pd.DataFrame(json.loads(pending), columns=["line_no", "line"])
    rows = pd.concat([waiting, frame[["line_no", "line"]]], ignore_index=True)
    first = rows[rows["line_no"] == 0]
    if header is None and len(first):
        header = first["line"].iloc[0]
    if header is None:
        state.update((None, json.dumps(rows[["line_no", "line"]].values.tolist())))
        return
    state.update((header, "[]"))
    yield pd.DataFrame({"file_name": key[0], "line_no": rows["line_no"].astype("int64"), "line": rows["line"],
                        "header": header})


def classified_stream(lines: DataFrame) -> DataFrame:
    """Lines with their file's kind and reject reason, as the batch reader classifies them."""
    ensure_python_workers_import(lines.sparkSession)
    headed = lines.groupBy("file_name").applyInPandasWithState(
        _with_header, "file_name string, line_no bigint, line string, header string",
        "header string, pending string", "append", GroupStateTimeout.NoTimeout)
    return classify_with_kind(headed.withColumn("kind", header_kind(F.col("header"))).drop("header"))


def snapshot_stream(lines: DataFrame) -> DataFrame:
    """The streaming counterpart of ``read_metric_csv``."""
    return snapshot_rows(classified_stream(lines))


def reject_stream(lines: DataFrame) -> DataFrame:
    """The streaming counterpart of ``metric_csv_rejects``."""
    return reject_rows(classified_stream(lines))


def document_stream(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    """Metric documents of CSV snapshots, stamped from the static resolved inventory."""
    return metric_documents_with_hosts(snapshot_stream(lines), hosts, seq=F.col("line_no"))
